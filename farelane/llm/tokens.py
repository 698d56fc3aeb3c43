"""Vectorized tokenization and hashing of Arrow text batches with NumPy, in chunks of about 1 MB."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

# Translation tables that map word bytes to 1 and delimiters to 0.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS = bytes(byte >= 0x80 or bytes([byte]).isalnum() for byte in range(256))

# LOW_BYTES[n] is a bitmask that keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# The increment and the two multipliers of the SplitMix64 generator.
_STEP, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Texts(NamedTuple):
    """Texts concatenated into one buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    def lower(self) -> Texts:
        """Return a copy with ASCII letters lowercased."""
        return self._replace(data=self.data.lower())


class RaggedArray(NamedTuple):
    """One variable-length list of numbers per text: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lists(self) -> list[np.ndarray]:
        return np.split(self.values, self.offsets[1:-1])

    def where(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return self._replace(
            values=self.values[indices], offsets=np.searchsorted(indices, self.offsets)
        )

    def to_arrow(self) -> pa.ListArray:
        """The lists of 64-bit values as Spark's ``array<bigint>``."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield chunks of whole rows along with their ``text`` column as bytes. Null texts are treated as empty.

    Processing a chunk takes many times its size in memory, so each chunk ends at the row that reaches ``size`` bytes.
    """
    for batch in batches:
        column = batch.column("text").cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(
            column.buffers()[1], np.int64, len(column) + 1, 8 * column.offset
        )
        start = 0
        while start < len(batch):
            end = min(int(np.searchsorted(offsets, offsets[start] + size)), len(batch))
            data = column.buffers()[2][offsets[start] : offsets[end]].to_pybytes()
            yield batch.slice(start, end - start), Texts(
                data, offsets[start : end + 1] - offsets[start]
            )
            start = end


def replace_text_with_arrays(rows: pa.RecordBatch, **arrays) -> pa.RecordBatch:
    """Drop the ``text`` column and add ``arrays`` as columns."""
    return pa.record_batch(
        {name: rows.column(name) for name in rows.schema.names if name != "text"}
        | arrays
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def local_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's index within its own list, for concatenated lists of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment delimited by ``offsets``. Empty segments sum to zero."""
    is_nonempty = np.diff(offsets) > 0
    totals = np.zeros(len(is_nonempty), values.dtype)
    totals[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return totals


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end of ``data``."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def word_spans(
    texts: Texts, word_bytes: bytes = NOT_SPACE
) -> tuple[RaggedArray, np.ndarray]:
    """Return the start offsets of each text's words and their lengths in bytes."""
    in_word = np.frombuffer(b"\0" + texts.data.translate(word_bytes) + b"\0", bool)
    before, after = in_word[:-1], in_word[1:]
    is_boundary = before != after
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_boundary & after)
    return (
        RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
        np.flatnonzero(is_boundary & before) - starts,
    )


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    blocks = sliding_uint64(data)

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[offsets] & LOW_BYTES[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _STEP
        )

    hashes = hash_blocks(starts, lengths)
    long_idx = np.flatnonzero(lengths > 8)
    num_extra = (lengths[long_idx] - 1) // 8
    skip = 8 * (local_indices(num_extra) + 1)
    tails = hash_blocks(
        np.repeat(starts[long_idx], num_extra) + skip,
        np.repeat(lengths[long_idx], num_extra) - skip,
    )
    hashes[long_idx] += segment_sums(tails, sizes_to_offsets(num_extra))
    return hashes


def word_hashes(texts: Texts) -> RaggedArray:
    """Split each text on ASCII whitespace and hash its words."""
    starts, lengths = word_spans(texts)
    return RaggedArray(hash_spans(texts.data, starts.values, lengths), starts.offsets)


def shingle_hashes(words: RaggedArray, width: int) -> RaggedArray:
    """Hash each shingle of ``width`` consecutive words. Shorter texts yield one shingle, or none without words."""
    sizes = words.sizes()
    remaining = np.repeat(words.offsets[1:], sizes) - np.arange(len(words.values))
    hashes = words.values.copy()
    for shift in range(1, width):
        hashes *= _STEP
        hashes[:-shift] += words.values[shift:] * (remaining[:-shift] > shift)
    return RaggedArray(mix64(hashes), words.offsets).where(
        remaining >= np.repeat(np.minimum(sizes, width), sizes)
    )


def distinct(lists: RaggedArray) -> RaggedArray:
    """Sort each list in ascending order and deduplicate it."""
    sorted_lists = lists._replace(values=lists.values.copy())
    for values in sorted_lists.lists():
        values.sort()
    is_first = np.ones(len(sorted_lists.values) + 1, bool)
    is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
    is_first[sorted_lists.offsets] = True
    return sorted_lists.where(is_first[:-1])
