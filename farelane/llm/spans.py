"""Helpers for merging half-open ``[start, end)`` byte or word spans and extracting them from text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent spans per key. All spans for a key must belong to one document."""
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    group_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    return (
        spans.withColumn("opening", group_start)
        .withColumn(
            "opening",
            F.max("opening").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(*keys, col("opening").alias("start"))
        .agg(F.max("end").alias("end"))
    )


def collect_spans(spans: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Merge each key's spans and collect them into a sorted array."""
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    return merge_spans(spans, keys).groupBy(*keys).agg(sorted_spans.alias(output_col))


def spans_or_empty(spans: Column) -> Column:
    return coalesce(spans, array().cast(SPANS_TYPE))


def covered_length(spans: Column) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )


def gaps(spans: Column, length: Column) -> Column:
    """Return the complement of sorted, disjoint spans within ``[0, length)``. Some gaps may be empty."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length)
    return zip_with(
        starts, ends, lambda start, end: struct(start.alias("start"), end.alias("end"))
    )


def cut_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, start + 1, end - start)


def cut_words(word_list: Column, start: Column, end: Column) -> Column:
    """Return the words in a span, joined by single spaces."""
    return concat_ws(" ", F.slice(word_list, start + 1, end - start))
