"""Tests for byte-level substring deduplication against a brute-force reference implementation."""

from __future__ import annotations

import hashlib
from collections import Counter
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from farelane.llm import queries, seed_ranks
from farelane.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    Rows,
    make_documents_df,
    apply_random_edits,
    assign_random_ids,
    make_edge_case_rows,
    generate_text,
    to_row_multiset,
)
from tests.settings import NO_BROADCAST_SETTINGS, temporary_settings


def brute_force_dedup(rows: Rows, length: int) -> list[tuple]:
    """Return each row's ID, size, removed byte count, removed spans and remaining bytes."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[start : start + length]
        for _, data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for doc_id, data in encoded:
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removed_mask[start : start + length] = True
        spans = tuple(
            map(
                tuple,
                np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
                .reshape(-1, 2)
                .tolist(),
            )
        )
        results.append(
            (
                doc_id,
                len(data),
                removed_mask.sum(),
                spans,
                np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
            )
        )
    return results


def make_corpus(length: int) -> Rows:
    """Build near-duplicates, near-threshold matches, periodic texts, a match split across documents and a long text."""
    rng = Random(length)
    original = generate_text(rng, 300, "de")
    shared_text = generate_text(rng, length)
    boundary_text = generate_text(rng, length)
    texts = [original, *(apply_random_edits(rng, original, 3) for _ in range(6))]
    for i in range(40):
        start = rng.randrange(length)
        texts.append(
            f"{generate_text(rng, 20)}{i}{shared_text[start : start + length + rng.randint(-2, 2)]}{i}"
        )
    texts += [
        "a" * length,
        "b" * (length + 1),
        "cd" * length,
        "|".join([generate_text(rng, length, "ru")] * 2),
    ]
    texts += ["".join(rng.choices("xy", k=400)) for _ in range(4)]
    texts += [
        boundary_text[: length // 2],
        boundary_text[length // 2 : length],
        boundary_text[:length],
    ]
    texts.append(f"{rng.randbytes(60_000).hex()} {original[:700]}")
    return assign_random_ids(rng, texts) + make_edge_case_rows(original)


@pytest.mark.parametrize(
    ("length", "seed", "in_task", "session"),
    [(200, 50, 3, {}), (13, 2, 10_000, NO_BROADCAST_SETTINGS), (9, 9, 20, {})],
)
def test_remove_repeated_bytes_matches_brute_force(
    spark, length, seed, in_task, session
):
    rows = make_corpus(length)
    with temporary_settings(spark, session), patch.object(
        seed_ranks, "MAX_VARIANTS_IN_TASK", in_task
    ):
        deduped_df = remove_repeated_bytes(make_documents_df(spark, rows), length, seed)
        actual = to_row_multiset(
            deduped_df, "doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes"
        )
    assert actual == Counter(brute_force_dedup(rows, length))


def test_query_matches_brute_force(spark, small_data):
    expected = brute_force_dedup(
        queries.read_table(spark, small_data).select("doc_id", "text").collect(), 200
    )
    digests = [
        (*counts, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *counts, spans, kept_bytes in expected
    ]
    assert sorted(queries.repeated_bytes(spark, small_data).collect()) == sorted(
        digests
    )
