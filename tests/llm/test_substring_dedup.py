"""Tests for suffix automata and repeated-passage removal against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from math import inf
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelane.llm import queries
from farelane.llm.substring_dedup import remove_repeated_passages
from farelane.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    Rows,
    assert_matches_reference_sql,
    make_documents_df,
    apply_random_edits,
    assign_random_ids,
    make_edge_case_rows,
    generate_text,
    to_row_multiset,
    words_of,
)
from tests.settings import NO_BROADCAST_SETTINGS, temporary_settings

TEXT_STRATEGY = st.text("abc", max_size=25)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-2, 2), TEXT_STRATEGY), max_size=6),
    st.integers(-2, 3),
    TEXT_STRATEGY,
)
def test_matching_statistics_use_only_earlier_documents(passages, doc_id, text):
    original = SuffixAutomaton.of(
        (passage_doc_id, " ".join(passage).encode())
        for passage_doc_id, passage in passages
    )
    earlier_passages = [
        "",
        *(passage for passage_doc_id, passage in passages if passage_doc_id < doc_id),
    ]
    expected = [
        max(
            end - start
            for start in range(end + 1)
            if any(text[start:end] in passage for passage in earlier_passages)
        )
        for end in range(1, len(text) + 1)
    ]
    automaton = SuffixAutomaton.from_bytes(original.to_bytes())
    assert automaton == original
    assert (
        list(automaton.matching_statistics(" ".join(text).encode(), doc_id)) == expected
    )


def brute_force_dedup(rows: Rows, window: int) -> Counter:
    def iter_windows(text):
        words = words_of(text)
        return (
            (i, tuple(words[i : i + window])) for i in range(len(words) - window + 1)
        )

    min_doc_ids, results = {}, Counter()
    for doc_id, text in rows:
        for _, words in iter_windows(text):
            min_doc_ids[words] = min(
                min_doc_ids.get(words, inf), inf if doc_id is None else doc_id
            )
    for doc_id, text in rows:
        starts = [
            i
            for i, words in iter_windows(text)
            if min_doc_ids[words] < (inf if doc_id is None else doc_id)
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        kept_text = b" ".join(
            word for i, word in enumerate(words_of(text)) if i not in removed_positions
        ).decode()
        results[doc_id, len(words_of(text)), len(removed_positions), kept_text] += 1
    return results


def make_corpus(window: int) -> Rows:
    """Build a corpus with near-duplicates, a widely quoted passage, periodic texts and a very long text."""
    rng = Random(window)
    original = generate_text(rng, 6 * window + 6)
    shared_words = generate_text(rng, 2 * window).split()
    texts = [original, *(apply_random_edits(rng, original, 2) for _ in range(6))]
    for _ in range(60):
        excerpt = shared_words[rng.choice([0, 0, window // 2]) :][
            : rng.choice([window - 1, window, 2 * window])
        ]
        texts.append(
            f"{generate_text(rng, 30)} {' '.join(excerpt)} {generate_text(rng, 30)}"
        )
    texts += [
        "ha " * 3 * window,
        "ha " * window,
        "a b " * 2 * window,
        " ".join([generate_text(rng, window)] * 3),
    ]
    texts += [" ".join(rng.choices("xy", k=200)) for _ in range(5)]
    texts.append(f"{generate_text(rng, 30_000)} {original} {generate_text(rng, 50)}")
    return assign_random_ids(rng, texts) + make_edge_case_rows(original)


@pytest.mark.parametrize(
    ("window", "shard_words", "session"),
    [(50, 50_000, {}), (7, 100, NO_BROADCAST_SETTINGS), (1, 5_000, {})],
)
def test_remove_repeated_passages_matches_brute_force(
    spark, window, shard_words, session
):
    rows = make_corpus(window)
    with temporary_settings(spark, session):
        deduped_df = remove_repeated_passages(
            make_documents_df(spark, rows), window, shard_words
        )
        assert to_row_multiset(
            deduped_df, "doc_id", "n_words", "n_removed", "kept_text"
        ) == brute_force_dedup(rows, window)


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_reference_sql(queries.repeated_passages, spark, small_data)
