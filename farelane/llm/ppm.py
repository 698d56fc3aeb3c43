"""Byte-level prediction by partial matching (PPM) with static statistics.

An *n-gram* is a byte and its preceding context, packed into an integer with the earliest byte lowest. Dropping the
lowest byte therefore shortens the context by one, and dropping the highest leaves just the context.
"""

from __future__ import annotations

import numpy as np

from farelane.llm.tokens import LOW_BYTES, Texts, sliding_uint64

# One level of a context tree: sorted ``grams`` with their ``bits``, and sorted ``contexts`` with their ``escape_bits``.
Level = dict[str, np.ndarray]


def extract_ngrams(texts: Texts, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte, with ``order`` bytes of context, zero-padded at the start of a text."""
    ngrams = (
        sliding_uint64(bytes(order) + texts.data)[: len(texts.data)]
        & LOW_BYTES[order + 1]
    )
    starts = texts.offsets[:-1]
    sizes = np.diff(texts.offsets)
    for position in range(order):
        ngrams[starts[sizes > position] + position] &= ~LOW_BYTES[order - position]
    return ngrams


def build_context_tree(
    ngrams: np.ndarray, counts: np.ndarray, order: int
) -> list[Level]:
    """Build the levels for contexts of 0 to ``order`` bytes from the highest-order n-gram counts.

    Uses escape method C: a context seen n times with d distinct next bytes gives each byte probability
    count / (n + d), and escapes to the next shorter context with probability d / (n + d). Bytes already predicted are
    excluded there. The exclusion depends only on the context escaped from, so it is included in its escape cost.
    """
    levels: list[Level] = []
    for depth in range(order + 1):
        level_ngrams, inverse = np.unique(
            ngrams >> np.uint64(8 * (order - depth)), return_inverse=True
        )
        level_counts = np.bincount(inverse, counts)
        _, context_ids = np.unique(level_ngrams & LOW_BYTES[depth], return_inverse=True)
        levels.append(
            build_next_level(
                levels,
                level_ngrams,
                level_counts,
                np.bincount(context_ids, level_counts + 1)[context_ids],
            )
        )
    return levels


def build_next_level(
    levels: list[Level], ngrams: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> Level:
    """Build the level above the unpruned ``levels`` from sorted n-grams, their counts and context totals (n + d).

    ``ngrams`` may be pruned, in which case the missing probability mass goes to the escape symbol.
    """
    contexts, first_idx, context_ids = np.unique(
        ngrams & LOW_BYTES[len(levels)], return_index=True, return_inverse=True
    )
    if levels:
        lower_order_bits = levels[-1]["bits"][
            np.searchsorted(levels[-1]["grams"], ngrams >> np.uint64(8))
        ]
    else:
        lower_order_bits = np.full(len(ngrams), 8.0)
    # A context followed by all 256 byte values has no remaining mass, and its escape is never used.
    remaining_mass = np.maximum(
        1 - np.bincount(context_ids, np.exp2(-lower_order_bits)), np.finfo(float).tiny
    )
    escape_bits = np.log2(
        totals[first_idx]
        / (totals[first_idx] - np.bincount(context_ids, counts))
        * remaining_mass
    )
    return {
        "grams": ngrams,
        "bits": np.log2(totals / counts),
        "contexts": contexts,
        "escape_bits": escape_bits,
    }


def code_lengths(tree: list[Level], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte, including escapes."""
    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for depth, level in reversed(list(enumerate(tree))):
        indices, is_known = _search_sorted(level["grams"], ngrams)
        bits[pending[is_known]] += level["bits"][indices[is_known]]
        pending = pending[~is_known]
        ngrams = ngrams[~is_known]
        indices, is_known = _search_sorted(level["contexts"], ngrams & LOW_BYTES[depth])
        bits[pending[is_known]] += level["escape_bits"][indices[is_known]]
        ngrams = ngrams >> np.uint64(8)
    bits[pending] += 8
    return bits


def _search_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_keys):
        return np.zeros(len(values), int), np.zeros(len(values), bool)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == values
