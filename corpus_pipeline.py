"""Build training shards from raw documents: filter by language, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables, and processes the full
output of the previous stage. All stages except the last preserve the schema of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.llm.decontamination import drop_contaminated
from farelane.llm.jaccard_join import drop_near_duplicates
from farelane.llm.language_id import filter_known_languages, train_language_models
from farelane.llm.mixing import cyclic_weights, build_mixed_corpus
from farelane.llm.queries import (
    MAX_EPOCHS,
    MIX_BUDGET,
    SHARDS,
    SOURCE_WEIGHTS,
    read_table,
)
from farelane.llm.sharding import assign_shards
from farelane.workspace import materialize, steps


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language models on the labeled rows and drop documents that match none of them.

    Rows whose text is null, empty or has no letters are dropped. A row with a null ``lang`` is classified by its text
    like any other. If no row has a ``lang`` label, the result is empty.
    """
    return filter_known_languages(docs, train_language_models(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates at 80% Jaccard similarity of five-word shingles, and keep one row per cluster.

    The row with the smallest id is kept, with null ids sorted last. Identical rows count as duplicates, and documents
    with no words never match.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain 80% of a ``benchmark`` item's five-word shingles. Documents with no words are kept."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), width=5, threshold=0.8
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to match its target weight."""
    return build_mixed_corpus(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the ``size``, ``shard`` and ``slot`` columns. Each copy of a repeated row gets its own slot."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to Parquet and read back as the next stage's input."""
    docs = read_table(spark, sf_dir)
    *intermediate_stages, (final_name, final_stage) = STAGES
    with steps(spark, "corpus-pipeline") as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)
