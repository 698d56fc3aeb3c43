"""Content-defined anchors: sparse, minimizer-based join keys shared by all duplicates of a window.

A window is a fixed number of consecutive bytes or words. Its minimizer is the position with the lowest content hash
among its first ``reach`` positions, and its anchor is the hash of a slice that starts there and always fits inside
the window. Identical windows therefore have identical anchors regardless of offset. Adjacent windows usually share
a minimizer and form an *anchor span*, so only one row is emitted for about ``reach / 2`` windows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline

from farelane.llm import spans, tokens
from farelane.llm.documents import DOC_KEY, join_results, select_key_and_text, words
from farelane.llm.tasks import Batches
from farelane.workspace import Materializer, steps

_POSITION_MASK = np.uint64(0xFFFFFFFF)


class WindowUnit(NamedTuple):
    """The unit of a window: how tasks encode text as ``width``-byte symbols, and how Spark splits and slices it."""

    width: int
    encode: Callable[[tokens.Texts], tuple[bytes, np.ndarray]]
    split: Callable[[Column], Column]
    cut: Callable[[Column, Column, Column], Column]


def _encode_words(texts: tokens.Texts) -> tuple[bytes, np.ndarray]:
    hashes = tokens.word_hashes(texts)
    return hashes.values.tobytes(), hashes.offsets


BYTES = WindowUnit(1, tuple, lambda text: text.cast("binary"), spans.cut_bytes)
WORDS = WindowUnit(8, _encode_words, words, spans.cut_words)


def _minimizer_positions(content: np.ndarray, reach: int) -> np.ndarray:
    """For each position, return the index of the leftmost minimum hash within the next ``reach`` positions."""
    minimizers = tokens.mix64(content) & ~_POSITION_MASK | np.arange(
        len(content), dtype=np.uint64
    )
    covered = 1
    while covered < reach:
        shift = min(covered, reach - covered)
        minimizers[:-shift] = np.minimum(minimizers[:-shift], minimizers[shift:])
        covered += shift
    return minimizers.astype(np.uint32)


def _hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    slices = map(data.__getitem__, map(slice, starts.tolist(), ends.tolist()))
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, slices), np.uint64, len(starts)
    ).view(np.int64)


def explode_anchor_spans(
    df: DataFrame, unit: WindowUnit, window: int, reach: int, *, digests: bool = True
) -> DataFrame:
    """Replace each row's ``text`` with its anchor spans, one row per span.

    Windows starting in ``[start, end)`` share ``anchor``. ``digest`` hashes all the content they cover, so spans
    with the same anchor and digest are duplicates.
    """
    anchor_length = window - reach + 1
    prefix_mask = tokens.LOW_BYTES[min(8, anchor_length * unit.width)]

    def extract_spans(batches: Batches) -> Batches:
        for batch, texts in tokens.chunks(
            batches, tokens.CHUNK_BYTES * unit.width // 8
        ):
            data, offsets = unit.encode(texts)
            minimizers = _minimizer_positions(
                tokens.sliding_uint64(data)[:: unit.width] & prefix_mask, reach
            )
            start_limits = np.maximum(offsets[:-1], offsets[1:] - window + 1)
            is_boundary = np.ones(len(minimizers) + 1, bool)
            is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
            is_boundary[offsets] = is_boundary[start_limits] = True

            boundaries = np.flatnonzero(is_boundary)
            row_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
            is_complete = boundaries[:-1] < start_limits[row_idx]
            row_idx = row_idx[is_complete]
            start = boundaries[:-1][is_complete]
            end = boundaries[1:][is_complete]
            anchor_start = minimizers[start].astype(np.int64)
            span_columns = {
                "start": (start - offsets[row_idx]).astype(np.int32),
                "end": (end - offsets[row_idx]).astype(np.int32),
                "anchor": _hash_slices(
                    data,
                    anchor_start * unit.width,
                    (anchor_start + anchor_length) * unit.width,
                ),
            }
            if digests:
                span_columns["digest"] = _hash_slices(
                    data, start * unit.width, (end + window - 1) * unit.width
                )
            yield tokens.replace_text_with_arrays(
                batch.drop_columns("text").take(row_idx), **span_columns
            )

    schema = (
        f"{df.drop('text').schema.toDDL()}, start int, end int, anchor long"
        + ", digest long" * digests
    )
    return df.mapInArrow(extract_spans, schema)


def find_candidate_passages(
    docs: DataFrame, unit: WindowUnit, window: int, store: Materializer
) -> DataFrame:
    """Return the passages that may contain a duplicate window, as ``DOC_KEY``, ``origin`` and ``text``.

    A window whose anchor is unique in the corpus has no duplicate; every other window is contained in one passage.
    ``origin`` is the passage's start offset in its document. Only anchors are shuffled to find the passages.
    """
    docs = select_key_and_text(docs)
    with steps(docs.sparkSession, "anchors") as store_temp:
        anchor_spans = store_temp(
            explode_anchor_spans(
                docs, unit, window, reach=(3 * window + 4) // 5, digests=False
            )
        )
        # Adaptive query execution only splits a skewed anchor key when both sides of the join are materialized.
        duplicate_anchors = store_temp(
            anchor_spans.groupBy("anchor").count().where("count > 1").select("anchor")
        )
        candidate_spans = anchor_spans.join(
            duplicate_anchors, "anchor", "left_semi"
        ).withColumn("end", col("end") + window - 1)
        spans_by_doc = store_temp(
            spans.collect_spans(candidate_spans, DOC_KEY, "spans")
        )
        candidates = join_results(docs, spans_by_doc, "inner").withColumn(
            "symbols", unit.split(col("text"))
        )
        passage = unit.cut(col("symbols"), col("start"), col("end"))
        candidates = candidates.select(*DOC_KEY, "symbols", inline("spans"))
        return store(
            candidates.select(
                *DOC_KEY, col("start").alias("origin"), passage.alias("text")
            )
        )
