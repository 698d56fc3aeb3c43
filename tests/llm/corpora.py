"""Helpers for building small test corpora and checking results. All text is synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from farelane.llm.queries import reference_sql
from tests.comparing import assert_same_rows

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = {
    "en": ("th", "er", "on", "ing", "ed", "wh", "ly", "ou"),
    "de": ("sch", "ei", "ung", "keit", "ä", "pf", "zu", "ß"),
    "ru": ("ов", "ск", "ий", "да", "не", "ль", "жи", "то"),
}


def generate_text(rng: Random, num_words: int, lang: str = "en") -> str:
    """Generate text made of random nonsense words of one to four syllables."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply ``num_edits`` random edits, each of which replaces, deletes or duplicates a word."""
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[generate_text(rng, 1)], [], [words[i]] * 2])
    return " ".join(words)


def make_edge_case_rows(duplicate_text: str) -> Rows:
    """Build rows with null, blank or irregularly spaced text, and duplicates with null, extreme or repeated IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9005, "ONE\n"),
        (9006, "no break \x1c\x85 É é \x00 😀"),
        (9007, duplicate_text.replace(" ", " \n\t")),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9008, "same id, other text"),
        (None, duplicate_text),
        (None, "no id at all"),
        (None, None),
        (-(2**63), duplicate_text[len(duplicate_text) // 2 :]),
        (2**63 - 2, duplicate_text),
    ]


def assign_random_ids(rng: Random, texts: Iterable[str]) -> Rows:
    """Pair each text with a unique random ID that is independent of its position."""
    texts = list(texts)
    return list(zip(rng.sample(range(9000), len(texts)), texts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Create a multi-partition DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(("text", *extra_columns), pa.string())}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def build_shingles(words: list, width: int) -> set[tuple]:
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def to_row_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of row tuples."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def assert_matches_reference_sql(query, spark: SparkSession, data_dir: str) -> None:
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    result_df = query(spark, data_dir)
    expected = connection.sql(reference_sql(query.__name__))
    assert result_df.columns == expected.columns
    assert_same_rows(result_df, expected.fetchall())
