"""Test containment search against a brute-force comparison of every document with every benchmark item."""

from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from farelane.llm import decontamination, queries
from farelane.llm.decontamination import drop_contaminated, flag_contaminated
from farelane.llm.documents import select_key_and_text
from farelane.workspace import steps
from tests.comparing import get_executed_plan
from tests.llm.corpora import (
    Rows,
    assert_matches_reference_sql,
    make_documents_df,
    apply_random_edits,
    assign_random_ids,
    make_edge_case_rows,
    generate_text,
    build_shingles,
    to_row_multiset,
)
from tests.settings import NO_BROADCAST_SETTINGS, temporary_settings


def make_items_df(spark, items: Rows):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def brute_force_contamination(
    rows: Rows, items: Rows, width: int, percent: int
) -> Counter:
    def get_shingles(text):
        return build_shingles(re.findall(r"[^\W_]+", (text or "").lower()), width)

    results = Counter()
    for doc_id, text in rows:
        doc_shingles = get_shingles(text)
        overlaps = [
            (item_id, len(doc_shingles & get_shingles(item)), len(get_shingles(item)))
            for item_id, item in items
        ]
        matches = [
            (item_id, shared / size)
            for item_id, shared, size in overlaps
            if 100 * shared >= percent * size > 0
        ]
        item_ids = tuple(sorted({item_id for item_id, _ in matches} - {None}))
        results[
            doc_id,
            bool(matches),
            item_ids,
            max((containment for _, containment in matches), default=0),
        ] += 1
    return results


@pytest.mark.parametrize(
    ("width", "percent", "session"),
    [(5, 80, {}), (3, 50, NO_BROADCAST_SETTINGS), (8, 100, {})],
)
def test_contamination_flags_match_brute_force(spark, width, percent, session):
    rng = Random(width)
    questions = [
        generate_text(rng, size) for size in (6, 9, 14, 14, 24, 40, 70, 150, 400)
    ]
    texts = [
        f"{generate_text(rng, rng.choice([0, 200]))} {apply_random_edits(rng, question, num_edits)} {generate_text(rng, 3)}"
        for question in questions
        for num_edits in (0, 1, 1, 2, 4)
    ]
    texts += [
        " ".join(questions[2].split()[:prefix_length]) for prefix_length in (11, 12, 13)
    ]
    texts += [
        f"{generate_text(rng, 30_000)} {questions[1].upper().replace(' ', ', ')}!",
        generate_text(rng, 500),
    ]
    rows = assign_random_ids(rng, texts) + make_edge_case_rows(questions[4])
    items = [
        *enumerate(questions[:-1]),
        (None, questions[-1]),
        (0, questions[0]),
        (20, "One"),
        (21, None),
        (22, "?"),
    ]
    with temporary_settings(spark, session):
        flagged_df = flag_contaminated(
            make_documents_df(spark, rows),
            make_items_df(spark, items),
            width,
            percent / 100,
        )
        actual = to_row_multiset(
            flagged_df, "doc_id", "contaminated", "item_ids", "containment"
        )
    assert actual == brute_force_contamination(rows, items, width, percent)


def test_drops_only_contaminated_rows_and_none_for_empty_benchmark(spark):
    leaked_text = generate_text(Random(1), 30)
    docs = make_documents_df(spark, make_edge_case_rows(leaked_text))
    clean_df = drop_contaminated(docs, make_items_df(spark, [(1, leaked_text)]))
    assert to_row_multiset(docs, "doc_id") - to_row_multiset(clean_df, "doc_id") == {
        (9007,): 1,
        (9008,): 2,
        (None,): 1,
        (2**63 - 2,): 1,
    }
    assert to_row_multiset(
        drop_contaminated(docs, make_items_df(spark, [])), "*"
    ) == to_row_multiset(docs, "*")


def test_candidate_search_tokenizes_each_text_once(spark, small_data):
    docs, items = (
        queries.read_table(spark, small_data, name)
        for name in ("documents", "benchmark")
    )
    with steps(spark, "search") as store:
        items = store(
            decontamination._build_item_shingle_sets(items, 5, Fraction(4, 5))
        )
        plan = get_executed_plan(
            decontamination._find_candidate_pairs(
                select_key_and_text(docs), items, 5, store
            )
        )
    assert plan.count("regexp_extract_all") == 1


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_reference_sql(queries.benchmark_contamination, spark, medium_data)
