"""Tests for source mixing: target allocation, determinism and quality-weighted sampling."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import avg, col, get, lit

from farelane.llm import queries
from farelane.llm.mixing import cyclic_weights, mix_sources, build_mixed_corpus
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    to_row_multiset,
    words_of,
)


def compute_reference_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, repeatedly capping sources at ``max_epochs`` and redistributing the excess."""
    targets, remaining = dict.fromkeys(sizes, 0.0), budget * sum(sizes.values())
    uncapped = {source for source in sizes if weights.get(source, 0) > 0}
    while uncapped:
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining, uncapped = (
            targets | capped,
            remaining - sum(capped.values()),
            uncapped - capped.keys(),
        )
    return targets


def assert_valid_mix(
    rows: list, weights: dict, budget: float, max_epochs: float
) -> None:
    rows_by_source = {
        source: [row for row in rows if row.source == source]
        for source in {row.source for row in rows}
    }
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_reference_allocation(
        sizes, weights, budget, max_epochs
    ).items():
        source_rows = rows_by_source[source]
        assert [*{(row.source_size, row.target) for row in source_rows}] == [
            (sizes[source], pytest.approx(target))
        ]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        epochs = source_rows[0].target // (sizes[source] or 1)
        assert all(
            row.copies - epochs in (0, 1) and row.taken == row.size * row.copies
            for row in source_rows
        )
        assert all(row.copies < max_epochs + 1 for row in source_rows)


def make_weights_df(spark, weights: dict):
    return spark.createDataFrame(
        zip(weights, map(float, weights.values())), "source string, weight double"
    )


@pytest.fixture(scope="module")
def docs(spark):
    rng = Random(1)
    sources = (
        ["hot"] * 300
        + ["b"] * 60
        + ["Z", "é"] * 20
        + ["tiny", "unlisted", "zero", "nan"]
    )
    rows = [
        (doc_id, generate_text(rng, rng.randint(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    return make_documents_df(
        spark,
        [
            *rows,
            (1, None, "wordless"),
            *((*row, None) for row in make_edge_case_rows("a b")),
        ],
        "source",
    )


@pytest.mark.parametrize(
    ("budget", "max_epochs"), [(1.5, 2), (0.4, 1), (1.7, 3.5), (9, 2), (0, 1)]
)
def test_sampled_source_sizes_are_close_to_targets(spark, docs, budget, max_epochs):
    weights = {
        "hot": 1,
        "b": 2,
        "Z": 0.5,
        "é": 0.5,
        "tiny": 9,
        None: 1,
        "wordless": 3,
        "absent": 7,
        "zero": 0,
    }
    weights["nan"] = float("nan")
    rows = mix_sources(
        docs, make_weights_df(spark, weights), budget, max_epochs
    ).collect()
    assert len(rows) == docs.count() and all(
        row.size == len(words_of(row.text)) for row in rows
    )
    assert_valid_mix(rows, weights, budget, max_epochs)


def test_mixed_corpus_matches_copy_counts_regardless_of_partitioning(docs):
    weights_df = cyclic_weights(docs, [3, 1, 2])
    expected = Counter()
    for row in mix_sources(docs, weights_df, 1.2).collect():
        expected[row[:3]] += row.copies
    assert (
        to_row_multiset(build_mixed_corpus(docs.repartition(7), weights_df, 1.2), "*")
        == +expected
    )
    assert (
        to_row_multiset(build_mixed_corpus(docs, weights_df, 1.2, seed=1), "*")
        != +expected
    )


def test_sampling_is_weighted_by_quality(spark):
    """With exponential sampling keys, tripling a document's quality cubes its exclusion probability."""
    docs_df = make_documents_df(
        spark, ((doc_id, "word", "only") for doc_id in range(9000)), "source"
    )
    quality = get(lit([1.0, 3.0, float("nan")]), (col("doc_id") % 3).cast("int"))
    mix_df = mix_sources(
        docs_df, make_weights_df(spark, {"only": 1}), budget=1 / 3, quality=quality
    )
    exclusion_rates = dict(
        mix_df.groupBy(col("doc_id") % 3).agg(1 - avg("copies")).collect()
    )
    assert (
        exclusion_rates[1] == pytest.approx(exclusion_rates[0] ** 3, abs=0.04)
        and exclusion_rates[2] == 1
    )


def test_query_assigns_source_weights_in_code_point_order(spark, medium_data):
    rows = queries.source_mix(spark, medium_data).collect()
    assert_valid_mix(
        rows, dict(zip(sorted({row.source for row in rows}), [3, 1, 2] * 9)), 1.5, 2
    )
