"""Tests that sharding preserves rows, balances sizes, assigns contiguous slots and is deterministic."""

from __future__ import annotations

import zlib
from collections import Counter
from random import Random

import pytest

from farelane.llm import queries
from farelane.llm.sharding import assign_shards, write_shards
from tests.comparing import get_executed_plan
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    to_row_multiset,
)


def assert_valid_shards(rows: list, num_shards: int, slack: float) -> None:
    """Assert that slots are contiguous and every shard is within ``slack`` bytes of the mean size."""
    assert {row.shard for row in rows} <= set(range(num_shards))
    for shard in range(num_shards):
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert (
            abs(
                sum(row.size for row in shard_rows)
                - sum(row.size for row in rows) / num_shards
            )
            <= slack
        )


@pytest.fixture(scope="module")
def docs(spark):
    """Return a corpus in which a third of the rows are duplicates of one text."""
    rng = Random(1)
    texts = [generate_text(rng, rng.randint(1, 12), "de") for _ in range(2000)] + [
        generate_text(rng, 7)
    ] * 1000
    return make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows("twice")])


@pytest.mark.parametrize("shards", [1, 8, 37])
def test_shards_are_balanced_within_max_row_size(docs, shards):
    rows = assign_shards(docs, shards, tolerance=0).collect()
    assert Counter(row[:2] for row in rows) == to_row_multiset(docs, "*")
    assert all(row.size == len((row.text or "").encode()) + 1 for row in rows)
    assert_valid_shards(rows, shards, slack=max(row.size for row in rows))


def test_duplicates_are_colocated_within_tolerance(spark):
    docs_df = make_documents_df(
        spark, ((doc_id, f"text {doc_id % 1000}") for doc_id in range(4000))
    )
    rows = assign_shards(docs_df, 8, tolerance=0.02).collect()
    assert_valid_shards(rows, 8, slack=0.04 * sum(row.size for row in rows) / 8)
    assert len({(row.text, row.shard) for row in rows}) == 1000


def test_handles_oversized_document_and_heavily_duplicated_row(spark):
    rows = assign_shards(
        make_documents_df(
            spark, [(1, "long " * 100_000), (2, None), *[(3, "x" * 999)] * 500]
        )
    ).collect()
    assert len(rows) == 502
    assert_valid_shards(rows, 8, slack=500_002)


def test_sharding_shuffles_once_and_round_trips_through_parquet(spark, docs, tmp_path):
    sharded_df = assign_shards(docs)
    assert get_executed_plan(sharded_df).count("Exchange") == 1
    write_shards(assign_shards(docs.repartition(5)), str(tmp_path / "shards"))
    assert to_row_multiset(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == to_row_multiset(sharded_df, "*")


def test_query_returns_checksum_for_every_document(spark, medium_data):
    texts = dict(
        queries.read_table(spark, medium_data).select("doc_id", "text").collect()
    )
    rows = queries.balanced_shards(spark, medium_data).collect()
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()
    }
    assert_valid_shards(rows, 8, slack=max(row.size for row in rows))
