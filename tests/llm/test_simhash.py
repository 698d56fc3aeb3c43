"""Tests for SimHash fingerprints and block-table search against brute-force reference implementations."""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from itertools import combinations
from random import Random
from unittest.mock import patch

import pytest
import xxhash

from farelane.llm import simhash
from farelane.llm.simhash import (
    fingerprint_classes,
    near_fingerprints,
    with_fingerprints,
)
from tests.llm.corpora import (
    find_connected_components,
    make_documents_df,
    apply_random_edits,
    assign_random_ids,
    make_edge_case_rows,
    generate_text,
    to_row_multiset,
)
from tests.settings import temporary_settings


def signed(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_simhash(text: str | None, width: int = 3) -> int:
    words, votes = [
        word.encode() for word in re.findall(r"[^\W_]+", (text or "").lower())
    ], [0] * 64
    for shingle in (
        words[i : i + width] for i in range(max(len(words) - width + 1, 1))
    ):
        # Spark hashes multiple values by seeding each hash with the previous one, starting from seed 42.
        bits = reduce(
            lambda seed, word: xxhash.xxh64_intdigest(word, seed), shingle, 42
        )
        weight = min(sum(map(len, shingle)), 32)
        votes = [
            vote + (weight if bits >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return signed(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_fingerprints_match_reference_simhash(spark):
    rng = Random(1)
    long_text = generate_text(rng, 10_000)
    near_duplicate = apply_random_edits(rng, long_text, 5)
    unrelated = generate_text(rng, 10_000)
    rows = assign_random_ids(
        rng,
        [
            long_text,
            near_duplicate,
            unrelated,
            "aa bb cc dd",
            generate_text(rng, 9, "ru"),
        ],
    ) + make_edge_case_rows(generate_text(rng, 30))
    actual = to_row_multiset(with_fingerprints(make_documents_df(spark, rows)), "*")
    assert actual == Counter(
        (doc_id, text, compute_reference_simhash(text)) for doc_id, text in rows
    )
    fingerprints = {text: fingerprint for _, text, fingerprint in actual}
    assert (
        hamming_distance(fingerprints[long_text], fingerprints[near_duplicate]) <= 3
        and hamming_distance(fingerprints[long_text], fingerprints[unrelated]) > 16
    )


@pytest.mark.parametrize("width", [1, 3])
def test_each_shingle_is_counted_once_for_any_text_length(spark, width):
    texts = [
        None,
        "?!",
        *(" ".join("é" * i + str(i) for i in range(count)) for count in range(13)),
    ]
    rows = [*enumerate(texts), (None, texts[9]), (9, texts[9]), (9, texts[10])]
    actual = to_row_multiset(
        with_fingerprints(make_documents_df(spark, rows), width), "*"
    )
    assert actual == Counter(
        (doc_id, text, compute_reference_simhash(text, width)) for doc_id, text in rows
    )


def test_shingles_are_batched_before_aggregation(spark):
    docs_df = spark.range(1).selectExpr(
        "id AS doc_id", "repeat('word ', int(id) + 402) AS text"
    )
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        fingerprints_df = simhash.fingerprints(docs_df, ["doc_id"])
        assert fingerprints_df.collect() == [
            (0, compute_reference_simhash("word " * 402))
        ]
    node = fingerprints_df._jdf.queryExecution().executedPlan()
    output_row_counts = []
    while node.children().nonEmpty():
        node = node.children().head()
        if "Aggregate" not in node.nodeName() and node.metrics().contains(
            "numOutputRows"
        ):
            output_row_counts.append(node.metrics().apply("numOutputRows").value())
    assert output_row_counts[0] <= 100


def make_clustered_fingerprints(rng: Random) -> list[int]:
    """Generate several sparse fingerprint clusters and a dense one that varies in only nine bits."""
    fingerprints = []
    for size, free_bits, max_flips in [(12, range(64), 4)] * 8 + [
        (150, [*range(8), 63], 9)
    ]:
        centre = rng.getrandbits(64)
        bit_flips = (
            rng.sample(free_bits, rng.randint(0, max_flips)) for _ in range(size)
        )
        fingerprints += [
            signed(centre ^ sum(1 << bit for bit in bits)) for bits in bit_flips
        ]
    return [*fingerprints, 0, -1, -(2**63)]


@pytest.mark.parametrize(
    ("radius", "max_bucket"), [(3, 256), (3, 40), (1, 2), (0, 256), (6, 256), (9, 40)]
)
def test_near_fingerprints_match_brute_force(spark, radius, max_bucket):
    fingerprints = make_clustered_fingerprints(Random(radius))
    docs_df = spark.createDataFrame(
        [(value,) for value in [*fingerprints, None]], "fingerprint long"
    )
    expected = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(fingerprints)), 2)
        if hamming_distance(*pair) <= radius
    ]
    assert sorted(near_fingerprints(docs_df, radius, max_bucket).collect()) == expected


@pytest.mark.parametrize("radius", [0, 3, 6, 7, 8, 9, 10, 12, 31, 63])
def test_pairs_within_radius_collide_in_at_least_one_table(radius):
    rng = Random(radius)
    masks = simhash._table_masks(radius)
    assert len(masks) == len(set(masks))
    for _ in range(5_000):
        difference = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(mask & difference == 0 for mask in masks)


def test_near_duplicate_search_uses_few_tables_and_comparisons():
    masks = simhash._table_masks(simhash.NEAR_COPY_RADIUS)
    comparisons_per_unrelated_pair = sum(
        2 ** -hamming_distance(mask, 0) for mask in masks
    )
    assert len(masks) < 30 and comparisons_per_unrelated_pair < 0.01


def test_large_radius_search_preserves_null_and_duplicate_rows(spark):
    rows = [(1, 0), (1, 0), (None, 2**9 - 1), (2, 2**18 - 1), (None, -1), (3, None)]
    clusters_df = fingerprint_classes(
        spark.createDataFrame(rows, "doc_id long, fingerprint long"), 9
    )
    expected = [
        (1, 2, 1),
        (1, 2, 1),
        (None, 3, 1),
        (2, 1, 1),
        (None, 0, None),
        (3, None, None),
    ]
    assert to_row_multiset(clusters_df, "doc_id", "n_links", "component_id") == Counter(
        expected
    )


def test_clustering_includes_exact_duplicates_in_link_counts(spark):
    fingerprints = make_clustered_fingerprints(Random(5))
    edges = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        (doc_id, degrees[doc_id], min(component))
        for doc_id, component in enumerate(
            find_connected_components(len(fingerprints), edges)
        )
    ]
    docs_df = spark.createDataFrame(
        [*enumerate(fingerprints), (-1, None)], "doc_id long, fingerprint long"
    )
    clusters_df = fingerprint_classes(docs_df).select(
        "doc_id", "n_links", "component_id"
    )
    assert sorted(clusters_df.collect()) == [(-1, None, None), *expected]


@pytest.mark.parametrize(("radius", "max_bucket"), [(9, 40), (4, 16)])
def test_dense_cluster_is_resolved_without_materialising_all_edges(
    spark, radius, max_bucket
):
    rng = Random(radius)
    chain = [rng.getrandbits(64)]
    for _ in range(30):
        chain.append(chain[-1] ^ sum(1 << bit for bit in rng.sample(range(64), radius)))
    fingerprints = [*make_clustered_fingerprints(rng), *map(signed, chain)]
    edges = [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= radius
    ]
    degrees = Counter(node for edge in edges for node in edge)
    expected = [
        (doc_id, degrees[doc_id], min(component))
        for doc_id, component in enumerate(
            find_connected_components(len(fingerprints), edges)
        )
    ]
    edge_counts = []
    connected_components = simhash.connected_components

    def connected_components_spy(edges_df, store):
        edge_counts.append(edges_df.distinct().count())
        return connected_components(edges_df, store)

    docs_df = spark.createDataFrame(
        enumerate(fingerprints), "doc_id long, fingerprint long"
    )
    with patch.object(simhash, "connected_components", connected_components_spy):
        clusters_df = fingerprint_classes(docs_df, radius, max_bucket).select(
            "doc_id", "n_links", "component_id"
        )
    assert sorted(clusters_df.collect()) == expected
    assert max(edge_counts) <= len(fingerprints)
