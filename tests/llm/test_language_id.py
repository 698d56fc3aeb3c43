"""Test PPM code lengths against a reference implementation, and language identification on held-out text."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import log2
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.llm import ppm, queries, tokens
from farelane.llm.language_id import (
    identify_languages,
    filter_known_languages,
    train_language_models,
)
from tests.llm.corpora import make_documents_df, generate_text, to_row_multiset


def compute_reference_ppm_bits(
    training_texts: list[bytes], text: bytes, order: int
) -> float:
    """Compute the code length in bits, one byte at a time, using PPM method C with exclusions."""
    context_counts = defaultdict(Counter)
    for padded in (bytes(order) + training_text for training_text in training_texts):
        for i in range(order, len(padded)):
            for depth in range(order + 1):
                context_counts[padded[i - depth : i]][padded[i]] += 1
    bits, padded = 0.0, bytes(order) + text
    for i in range(order, len(padded)):
        excluded = set()
        for byte_counts in filter(
            None,
            (context_counts[padded[i - depth : i]] for depth in range(order, -1, -1)),
        ):
            total = sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            bits += log2(total / byte_counts.get(padded[i], len(byte_counts)))
            if padded[i] in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += log2(256 - len(excluded))
    return bits


def grams_of(texts: list[bytes], order: int) -> np.ndarray:
    return ppm.extract_ngrams(
        tokens.Texts(
            b"".join(texts), tokens.sizes_to_offsets([len(text) for text in texts])
        ),
        order,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text("abé ", min_size=1, max_size=40).map(str.encode), min_size=1, max_size=4
    ),
    st.text("abéz ", max_size=30).map(str.encode),
    st.integers(0, 5),
)
def test_code_lengths_match_reference_and_probabilities_sum_to_one(
    training_texts, text, order
):
    tree = ppm.build_context_tree(
        *np.unique(grams_of(training_texts, order), return_counts=True), order
    )
    assert ppm.code_lengths(tree, grams_of([text], order)).sum() == pytest.approx(
        compute_reference_ppm_bits(training_texts, text, order)
    )
    next_bytes = grams_of([text + bytes([byte]) for byte in range(256)], order)[
        len(text) :: len(text) + 1
    ]
    assert np.exp2(-ppm.code_lengths(tree, next_bytes)).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def training(spark):
    rng = Random(1)
    rows = [
        (i, generate_text(rng, 100, lang), lang)
        for i, lang in enumerate(["en", "de", "ru"] * 20)
    ]
    return make_documents_df(
        spark,
        [*rows, (None, "no language", None), (99, None, "la"), (99, "", "en")],
        "lang",
    )


def test_identifies_languages_of_unseen_and_edge_case_texts(spark, training):
    rng = Random(2)
    models = train_language_models(training)
    expected = {generate_text(rng, 4, lang): lang for lang in ["en", "de", "ru"] * 5}
    expected[
        f"{generate_text(rng, 5_000, 'en')} {generate_text(rng, 30_000, 'de')}"
    ] = "de"
    non_alphabetic = dict.fromkeys([None, "", " \n", "12 + 34 = 46 😀"], "und")
    docs = make_documents_df(spark, enumerate([*expected, *non_alphabetic]))
    predictions = identify_languages(docs, models).collect()
    assert {row.text: row.lang_pred for row in predictions} == expected | non_alphabetic
    assert all(
        row.score == 0 if row.text in non_alphabetic else 0.99 < row.score <= 1
        for row in predictions
    )

    unknown_lang_df = make_documents_df(spark, [(None, "これは習っていない言語です")])
    assert {
        row.text
        for row in filter_known_languages(docs.union(unknown_lang_df), models).collect()
    } == expected.keys()


def test_model_size_is_bounded(training):
    trees = train_language_models(training, max_grams=200).trees
    assert list(trees) == ["de", "en", "ru"] and all(
        0 < len(tree[-1]["grams"]) <= 50 for tree in trees.values()
    )


@pytest.mark.parametrize("max_grams", [0, 40])
def test_pruned_model_preserves_counts_and_retains_known_language_texts(
    spark, training, max_grams
):
    full_models = train_language_models(training)
    pruned_models = train_language_models(training, max_grams=max_grams)
    for lang, tree in full_models.trees.items():
        np.testing.assert_equal(pruned_models.trees[lang][:-1], tree[:-1])
        deepest_level = pruned_models.trees[lang][-1]
        assert deepest_level["bits"] == pytest.approx(
            ppm.code_lengths(tree, deepest_level["grams"])
        )
        text = generate_text(Random(3), 20, lang).encode()
        training_texts = [
            row.text.encode() for row in training.where(training.lang == lang).collect()
        ]
        assert ppm.code_lengths(tree, grams_of([text], 4)).sum() == pytest.approx(
            compute_reference_ppm_bits(training_texts, text, 4)
        )
        for context in deepest_level["contexts"]:
            next_bytes = context | np.arange(256, dtype=np.uint64) << np.uint64(32)
            assert np.exp2(
                -ppm.code_lengths(pruned_models.trees[lang], next_bytes)
            ).sum() == pytest.approx(1)
    unseen_df = make_documents_df(
        spark,
        [
            (i, generate_text(Random(i), 5, lang))
            for i, lang in enumerate([*full_models.trees] * 10)
        ],
    )
    assert filter_known_languages(unseen_df, pruned_models).count() == 30


def test_ties_break_alphabetically_and_empty_model_predicts_und(spark):
    tied_df = make_documents_df(spark, [(1, "same", "yy"), (2, "same", "xx")], "lang")
    assert to_row_multiset(
        identify_languages(tied_df, train_language_models(tied_df)),
        "lang_pred",
        "score",
    ) == {("xx", 0.5): 2}
    assert to_row_multiset(
        identify_languages(tied_df, train_language_models(tied_df.limit(0))),
        "lang_pred",
    ) == {("und",): 2}


def test_predicts_languages_of_held_out_documents(spark, medium_data):
    predictions_df = queries.predicted_languages(spark, medium_data).join(
        queries.read_table(spark, medium_data), "doc_id"
    )
    held_out = predictions_df.toPandas().query("held_out")
    assert (held_out.lang_pred == held_out.lang).mean() > 0.99
