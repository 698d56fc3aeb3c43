"""Remove every long byte string that occurs more than once, by ranking suffixes with prefix doubling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    first,
    length,
    md5,
    octet_length,
    pmod,
    shiftleft,
    transform,
    unhex,
    xxhash64,
)

from farelane.llm import spans
from farelane.llm.anchors import BYTES, find_candidate_passages
from farelane.llm.documents import DOC_KEY, join_results, evaluate_once, text
from farelane.llm.prefix_doubling import find_repeated_prefixes
from farelane.workspace import materialize, steps

# Passage addresses are assigned per hash bucket, so no single task computes a cumulative sum of all passage lengths.
_ADDRESS_BUCKETS = 1 << 20
_BUCKET_OFFSET_BITS = 40


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, seed_bytes: int = 50
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs at another position.

    All occurrences are removed, within or across documents and overlapping or not. Matches never cross document
    boundaries. Adds ``removed_spans`` (maximal byte spans), ``n_bytes``, ``n_removed`` and ``kept_bytes``, which is
    binary because a span boundary can split a multibyte character. Repeated rows count as duplicates regardless of
    their ids, including null ids. Null text is treated as empty.

    Only passages with repeated anchors are ranked, and identical passages are ranked once. ``seed_bytes`` is the
    maximum initial prefix length for doubling; it affects performance but not the result.
    """
    if min(min_bytes, seed_bytes) < 1:
        raise ValueError("min_bytes and seed_bytes must be positive")
    spark = docs.sparkSession
    with steps(spark, "suffix-dedup") as store:
        with steps(spark, "passages") as store_temp:
            candidates = find_candidate_passages(
                docs, BYTES, min_bytes, store_temp
            ).withColumn("digest", unhex(md5("text")))
            passages = store(_assign_passage_addresses(candidates))
            occurrences = store(
                candidates.drop("text")
                .join(passages.select("digest", "passage"), "digest")
                .drop("digest")
            )

        starts = find_repeated_prefixes(
            passages.drop("digest"), min_bytes, seed_bytes, store
        )
        repeats = store(
            spans.merge_spans(
                starts.withColumn("end", col("end") + min_bytes - 1), ["passage"]
            )
        )
        doc_offsets = {bound: col("origin") + col(bound) for bound in ("start", "end")}
        removed = spans.collect_spans(
            occurrences.join(repeats, "passage").withColumns(doc_offsets),
            DOC_KEY,
            "removed_spans",
        )
        removed = materialize(removed, "repeated-bytes")

    removed_spans = spans.spans_or_empty(col("removed_spans"))

    def remove_spans(data: Column) -> Column:
        gaps = spans.gaps(removed_spans, length(data))
        segments = transform(
            gaps, lambda gap: spans.cut_bytes(data, gap["start"], gap["end"])
        )
        # Only strings can be concatenated in one pass. The casts and array_join preserve every byte.
        return array_join(segments.cast("array<string>"), "").cast("binary")

    output_columns = {
        "removed_spans": removed_spans,
        "n_bytes": octet_length(text()).cast("long"),
        "n_removed": spans.covered_length(removed_spans),
        "kept_bytes": evaluate_once(text().cast("binary"), remove_spans),
    }
    return join_results(docs, removed).withColumns(output_columns)


def _assign_passage_addresses(candidates: DataFrame) -> DataFrame:
    """Deduplicate passages, adding each one's occurrence count (``copies``) and start byte address (``passage``)."""
    distinct_passages = candidates.groupBy("digest").agg(
        count("*").alias("copies"), first("text").alias("text")
    )
    bucket = pmod(xxhash64("digest"), _ADDRESS_BUCKETS)
    offset = F.sum(length("text")).over(
        Window.partitionBy(bucket).orderBy("digest")
    ) - length("text")
    return distinct_passages.withColumn(
        "passage", shiftleft(bucket, _BUCKET_OFFSET_BITS) + offset
    )
