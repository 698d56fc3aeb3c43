"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest

from farelane.llm import jaccard_join, queries
from farelane.llm.jaccard_join import drop_near_duplicates, similarity_classes
from tests.llm.corpora import (
    Rows,
    assert_matches_reference_sql,
    find_connected_components,
    make_documents_df,
    apply_random_edits,
    assign_random_ids,
    make_edge_case_rows,
    generate_text,
    build_shingles,
    to_row_multiset,
    words_of,
)
from tests.settings import NO_BROADCAST_SETTINGS, temporary_settings

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def brute_force_components(rows: Rows, width: int, percent: int) -> Counter:
    sets = [
        build_shingles([word.lower() for word in words_of(text)], width)
        for _, text in rows
    ]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    return Counter(
        (
            doc_id,
            len(shingles),
            min(
                (rows[i][0] for i in component if rows[i][0] is not None), default=None
            ),
        )
        for (doc_id, _), shingles, component in zip(
            rows, sets, find_connected_components(len(rows), edges)
        )
    )


def make_corpus(seed: int) -> Rows:
    """Build clusters of incrementally edited texts, plus shared-header, small-vocabulary and very long texts."""
    rng = Random(seed)
    texts = []
    for size in (12, 30, 60, 60, 120, 400):
        cluster = [generate_text(rng, size)]
        for _ in range(14):
            cluster.append(
                apply_random_edits(
                    rng, rng.choice(cluster), rng.randint(1, 1 + size // 40)
                )
            )
        texts += cluster
    header = generate_text(rng, 60)
    long_text = generate_text(rng, 20_000)
    texts += [f"{header} {generate_text(rng, size)}" for size in range(30)]
    texts += [" ".join(rng.choices("xY", k=rng.randint(1, 14))) for _ in range(30)]
    return assign_random_ids(
        rng, [*texts, long_text, apply_random_edits(rng, long_text, 100)]
    ) + make_edge_case_rows(header)


@pytest.mark.parametrize(
    ("width", "percent", "session"),
    [(3, 90, {}), (5, 80, NO_BROADCAST_SETTINGS), (1, 100, {})],
)
def test_similarity_classes_match_brute_force(spark, width, percent, session):
    rows = make_corpus(width)
    with temporary_settings(spark, session):
        classes_df = similarity_classes(
            make_documents_df(spark, rows), width, percent / 100, counters=1000
        )
        assert to_row_multiset(classes_df, *RESULT_COLUMNS) == brute_force_components(
            rows, width, percent
        )


@pytest.mark.parametrize("kept_pairs", ["false", "(node + other) % 3 = 0"])
def test_matrix_finds_all_edges_when_leader_pairs_are_dropped(spark, kept_pairs):
    rows = make_corpus(7)
    original_leader_pairs = jaccard_join._leader_pairs
    with patch.object(
        jaccard_join,
        "_leader_pairs",
        lambda *args: original_leader_pairs(*args).where(kept_pairs),
    ):
        assert to_row_multiset(
            similarity_classes(make_documents_df(spark, rows), 3, 0.85), *RESULT_COLUMNS
        ) == brute_force_components(rows, 3, 85)


def test_link_counts_match_brute_force(spark):
    rows = make_corpus(2)
    sets = [
        build_shingles([word.lower() for word in words_of(text)], 3) for _, text in rows
    ]
    expected_counts = [
        sum(5 * len(a & b) >= 4 * len(a | b) for b in sets) - 1 if a else 0
        for a in sets
    ]
    with patch.object(jaccard_join, "_BLOCK_SETS", 3):
        classes_df = similarity_classes(
            make_documents_df(spark, rows), 3, 0.8, counters=1000, count_links=True
        )
    assert to_row_multiset(classes_df, "doc_id", "n_links") == Counter(
        zip((doc_id for doc_id, _ in rows), expected_counts)
    )
    assert to_row_multiset(classes_df, *RESULT_COLUMNS) == brute_force_components(
        rows, 3, 80
    )


def test_similarity_threshold_is_inclusive(spark):
    sizes = {"a": (100, 90), "b": (100, 89)}
    texts = [
        " ".join(f"{prefix}{i}" for i in range(size))
        for prefix in sizes
        for size in sizes[prefix]
    ]
    classes_df = similarity_classes(
        make_documents_df(spark, enumerate(texts)), width=1, threshold=0.9
    )
    assert dict(classes_df.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
    }


def test_large_cluster_avoids_all_pairs_comparison(spark):
    rng = Random(3)
    base_text = generate_text(rng, 300)
    pair_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    docs = make_documents_df(
        spark, enumerate(apply_random_edits(rng, base_text, 2) for _ in range(1000))
    )
    with patch.object(jaccard_join, "_verified", count_and_verify):
        assert to_row_multiset(similarity_classes(docs), "component_id") == {(0,): 1000}
    assert sum(pair_counts) < 8 * 1000


def make_near_threshold_variants(count: int) -> Rows:
    """Build two copies of a text plus variants on both sides of the threshold. A few share an edit by chance."""
    rng = Random(5)
    base_words = [f"w{i}" for i in range(150)]
    texts = [base_words, base_words]
    for _ in range(count):
        edit_positions = rng.sample(range(150), rng.randint(3, 4))
        texts.append(
            [
                f"x{rng.randrange(100)}" if i in edit_positions else word
                for i, word in enumerate(base_words)
            ]
        )
    return assign_random_ids(rng, map(" ".join, texts))


def test_near_threshold_variants_are_not_compared_with_entire_cluster(spark):
    rows = make_near_threshold_variants(1000)
    pair_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    with patch.object(jaccard_join, "_verified", count_and_verify):
        assert to_row_multiset(
            similarity_classes(make_documents_df(spark, rows)), *RESULT_COLUMNS
        ) == brute_force_components(rows, 5, 80)
    leader_pair_count, expanded_pair_count = pair_counts
    assert leader_pair_count < 8 * len(rows) and expanded_pair_count < len(rows)


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    duplicate_text = generate_text(Random(4), 40)
    retained_ids = to_row_multiset(
        drop_near_duplicates(
            make_documents_df(spark, make_edge_case_rows(duplicate_text))
        ),
        "doc_id",
    )
    assert retained_ids == Counter(
        (doc_id,)
        for doc_id in (*range(9001, 9005), 9006, 9007, 9008, None, None, -(2**63))
    )


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_reference_sql(queries.near_duplicate_classes, spark, medium_data)
