"""Test every operator on empty input and on input whose column names collide with the operators' own columns."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

import corpus_pipeline
from farelane.llm import (
    decontamination,
    jaccard_join,
    language_id,
    lm_scoring,
    mixing,
    sharding,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from farelane.schemas import quote_identifier
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    to_row_multiset,
)

# Maps each operator name to its function and the columns it adds.
OPERATORS = {
    "passages": (
        substring_dedup.remove_repeated_passages,
        "removed_spans n_words n_removed kept_text",
    ),
    "bytes": (
        suffix_dedup.remove_repeated_bytes,
        "removed_spans n_bytes n_removed kept_bytes",
    ),
    "jaccard": (jaccard_join.similarity_classes, "n_shingles component_id"),
    "language_model": (
        lambda docs: lm_scoring.score_documents(
            docs, lm_scoring.train_language_model(docs)
        ),
        "n_tokens n_known base_score score perplexity",
    ),
    "toxicity": (
        lambda docs: toxicity.score_toxicity(
            docs, toxicity.train_toxicity_model(docs, docs, 0.2)
        ),
        "score predicted",
    ),
    "language": (
        lambda docs: language_id.identify_languages(
            docs, language_id.train_language_models(docs)
        ),
        "lang_pred score bits_per_byte",
    ),
    "mixing": (
        lambda docs: mixing.mix_sources(docs, mixing.cyclic_weights(docs, [1])),
        "size source_size target copies taken",
    ),
    "decontamination": (
        lambda docs: decontamination.flag_contaminated(
            docs, docs.withColumn("item_id", col("doc_id"))
        ),
        "contaminated item_ids containment",
    ),
    "sharding": (sharding.assign_shards, "size shard slot"),
    "simhash": (
        lambda docs: simhash.fingerprint_classes(simhash.with_fingerprints(docs)),
        "fingerprint n_links component_id",
    ),
}
CONFLICTING_COLUMN_NAMES = [
    *"text_key result _result Record plan found verdict rows sort_key key_range key count weight start end".split(),
    *"node root words hash spans number draw with.dot".split(),
    *sorted(
        {
            name
            for _, added_columns in OPERATORS.values()
            for name in added_columns.split()
        }
    ),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (*row, *[("en", None), (None, "web")][i % 2])
        for i, row in enumerate(make_edge_case_rows(generate_text(Random(1), 120)))
    ]
    return make_documents_df(spark, rows * 2, "lang", "source").withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    )


def passes_other_columns_through(docs, name: str, folder: str) -> None:
    operator, added_columns = OPERATORS[name]
    result_df = operator(docs)
    passthrough = [
        quote_identifier(column)
        for column in docs.columns
        if column not in added_columns.split()
    ]
    assert result_df.columns == docs.columns
    assert to_row_multiset(result_df, *passthrough) == to_row_multiset(
        docs, *passthrough
    )
    assert "mine" not in {
        value
        for row in to_row_multiset(result_df, *added_columns.split())
        for value in row
    }
    empty_result_df = operator(docs.where("doc_id = 0"))
    assert (
        empty_result_df.dtypes == result_df.dtypes and empty_result_df.collect() == []
    )


def stage_invents_no_rows(docs, name: str, folder: str) -> None:
    spark = docs.sparkSession
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(spark, docs, folder)
    added_columns = ("size", "shard", "slot") if name == "sharding" else ()
    passthrough = [
        quote_identifier(column)
        for column in docs.columns
        if column not in added_columns
    ]
    assert result_df.columns == docs.columns
    assert (
        set()
        < to_row_multiset(result_df, *passthrough).keys()
        <= to_row_multiset(docs, *passthrough).keys()
    )
    assert stage(spark, docs.where("doc_id = 0"), folder).collect() == []


CASES = [
    *((name, passes_other_columns_through) for name in OPERATORS),
    *((name, stage_invents_no_rows) for name, _ in corpus_pipeline.STAGES),
]


@pytest.fixture(scope="module")
def findings(docs, small_data, request):
    """Run the selected cases concurrently, since they spend most of their time in query planning."""
    selected = [
        item.callspec.params["case"]
        for item in request.session.items
        if "findings" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (name, check): pool.submit(check, docs, name, small_data)
            for name, check in selected
        }


@pytest.mark.parametrize(
    "case", CASES, ids=[f"{name}-{check.__name__}" for name, check in CASES]
)
def test_handles_column_name_collisions_and_empty_input(findings, case):
    findings[case].result()


@pytest.mark.parametrize("name", ["mixing", "decontamination", "simhash", "sharding"])
def test_native_sql_operators_avoid_python_udfs_and_cross_joins(docs, name):
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args):
        captured_dfs.append(writer._df)
        original_write(writer, *args)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        captured_dfs.append(OPERATORS[name][0](docs))
    plan_text = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan_text)
