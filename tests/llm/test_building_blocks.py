"""Test tokenization, anchors, spans, counts and connected components against plain Python reference results."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.llm import anchors, spans, tasks, tokens
from farelane.llm.components import connected_components
from farelane.workspace import materialize, steps
from tests.faults import with_failing_tasks
from tests.llm.corpora import (
    find_connected_components,
    make_documents_df,
    build_shingles,
    words_of,
)

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("abé \t\n\x00", max_size=60), min_size=1, max_size=12
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 80), st.integers(1, 5))
def test_hashes_match_iff_shingles_match(texts, chunk_bytes, width):
    batch = pa.record_batch(
        {"text": pa.array(["sliced off", *texts], pa.string())}
    ).slice(1)
    actual = [
        set(hashes.tolist())
        for _, chunk in tokens.chunks([batch], chunk_bytes)
        for hashes in tokens.distinct(
            tokens.shingle_hashes(tokens.word_hashes(chunk), width)
        ).lists()
    ]
    expected = [build_shingles(words_of(text), width) for text in texts]
    assert [[len(a & b) for a in actual] for b in actual] == [
        [len(a & b) for a in expected] for b in expected
    ]


@pytest.mark.parametrize(
    ("unit", "split"), [(anchors.BYTES, str.encode), (anchors.WORDS, words_of)]
)
@pytest.mark.parametrize("reach", [1, 4, 6])
def test_spans_cover_each_window_once_and_identical_windows_share_anchor(
    spark, unit, split, reach
):
    rng = Random(1)
    texts = ["".join(rng.choices("ab ", k=size)) for size in (0, 5, 6, 7, 300, 900)] + [
        "a " * 40
    ]
    window_counts = Counter()
    anchors_by_window = defaultdict(set)
    for row in anchors.explode_anchor_spans(
        make_documents_df(spark, enumerate(texts)), unit, 6, reach
    ).collect():
        for start in range(row.start, row.end):
            window_counts[row.doc_id, start] += 1
            anchors_by_window[tuple(split(texts[row.doc_id])[start : start + 6])].add(
                row.anchor
            )
    assert window_counts == Counter(
        (i, start)
        for i, text in enumerate(texts)
        for start in range(len(split(text)) - 5)
    )
    assert {len(window_anchors) for window_anchors in anchors_by_window.values()} == {1}


def test_merges_adjacent_nested_and_duplicate_spans(spark):
    rows = [
        (1, 0, 9),
        (1, 2, 3),
        (1, 5, 6),
        (1, 9, 10),
        (1, 11, 12),
        (1, 11, 12),
        (None, 4, 5),
    ]
    merged_df = spans.collect_spans(
        spark.createDataFrame(rows, "key int, start int, end int"), ["key"], "spans"
    )
    assert dict(merged_df.collect()) == {1: [(0, 10), (11, 12)], None: [(4, 5)]}


def test_sum_over_partitions_does_not_double_count_on_task_retry(spark):
    def accumulate_counts(batches, counts):
        for batch in batches:
            np.add.at(counts, batch["id"].to_numpy() * 7 % len(counts), 1)

    total = tasks.sum_over_partitions(
        with_failing_tasks(spark.range(30_000)), accumulate_counts, 70_000, np.int64
    )
    assert (
        total == np.bincount(np.arange(30_000) * 7 % 70_000, minlength=70_000)
    ).all()


def test_count_keys_is_exact_when_keys_exceed_task_buffer(spark):
    def generate_keys(batches):
        return (
            np.arange(start, start + 700_000)
            for _ in batches
            for start in (0, 350_000, 700_000)
        )

    counts_df = tasks.count_keys(
        spark.range(0, 1, numPartitions=1), generate_keys
    ).withColumnRenamed("count", "times")
    assert dict(counts_df.groupBy("times").count().collect()) == {
        1: 700_000,
        2: 700_000,
    }


def test_most_frequent_respects_limit_with_ties(spark):
    counts_df = materialize(
        spark.range(500).selectExpr("id AS key", "IF(id < 5, 9L, 1L) AS count"),
        "counts",
    )
    top_keys = {row.key for row in tasks.most_frequent(counts_df, 50).collect()}
    assert top_keys >= set(range(5)) and 45 <= len(top_keys) <= 50


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(2)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((99, leaf) for leaf in range(60, 99)),
        (100, 100),
    ]
    edges += [tuple(rng.sample(range(101, 160), 2)) for _ in range(35)]
    with steps(spark, "components") as store:
        roots = connected_components(
            spark.createDataFrame(edges, "one long, other long"), store
        ).collect()
    expected_roots = map(min, find_connected_components(160, edges))
    assert sorted(roots) == [
        (node, root) for node, root in enumerate(expected_roots) if node != root
    ]
