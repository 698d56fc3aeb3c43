"""Column expressions for documents, and helpers for joining results back to their source rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from farelane.workspace import broadcast_if_small

# Composite document key for intermediate tables, since the id alone may be null or non-unique.
DOC_KEY = ("doc_id", "text_key")

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def text_key() -> Column:
    return xxhash64(text())


def words(of: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(of, lit(pattern), 0)


def normalized_words() -> Column:
    """Tokenize the text into lowercase alphanumeric words."""
    return words(lower(text()), r"[\p{L}\p{M}\p{N}]+")


def shingle_starts(word_list: Column, width: int) -> Column:
    """Return each shingle's start index, or null if there are no words. Fewer than ``width`` words form one shingle."""
    word_count = size(word_list)
    return when(word_count > 0, sequence(lit(0), greatest(word_count - width, lit(0))))


def shingle_words(word_list: Column, start: Column, width: int) -> list[Column]:
    """Return the words of one shingle, padded with nulls past the end of the text."""
    return [get(word_list, start + offset) for offset in range(width)]


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating ``value`` for each reference or array element."""
    return transform(array(value), lambda x: func(x))[0]


def select_key_and_text(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and the text, replacing null text with an empty string."""
    return docs.select("doc_id", text_key().alias("text_key"), text().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column."""
    temp_name = unique_column_name(df, "record")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {name: col(temp_name)[name] for name in df.schema[temp_name].dataType.names}
    ).drop(temp_name)


def join_results(docs: DataFrame, results: DataFrame, how: str = "left") -> DataFrame:
    """Join a materialized table of result columns back to the documents on ``DOC_KEY``."""
    temp_name = unique_column_name(docs, "result")
    result = col(temp_name)
    result_structs = broadcast_if_small(results).select(
        struct(*results.columns).alias(temp_name)
    )
    joined = docs.join(
        result_structs,
        result["doc_id"].eqNullSafe(col("doc_id")) & (result["text_key"] == text_key()),
        how,
    )
    return joined.withColumns(
        {name: result[name] for name in results.columns if name not in DOC_KEY}
    ).drop(temp_name)
