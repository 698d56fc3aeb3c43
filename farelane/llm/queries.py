"""Queries that run each corpus operator on a data directory's full ``documents`` table, one result row per document."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, lit, sha2, size

from farelane.llm.decontamination import flag_contaminated
from farelane.llm.documents import text, text_key
from farelane.llm.jaccard_join import similarity_classes
from farelane.llm.language_id import identify_languages, train_language_models
from farelane.llm.lm_scoring import score_documents, train_language_model
from farelane.llm.mixing import cyclic_weights, mix_sources
from farelane.llm.sharding import assign_shards
from farelane.llm.substring_dedup import remove_repeated_passages
from farelane.llm.suffix_dedup import remove_repeated_bytes
from farelane.llm.toxicity import score_toxicity, train_toxicity_model
from farelane.sources.files import scan_parquet
from farelane.workspace import broadcast_if_small, steps

# Weights are assigned to sources round-robin. The mix targets 1.5x the corpus size, with at most two epochs per source.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
SHARDS = 8


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return scan_parquet(spark, f"{data_dir}/{name}.parquet")


def reference_sql(name: str) -> str:
    """Return the DuckDB SQL equivalent of the named query function."""
    return (files("farelane.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _in_fold(fold: int) -> Column:
    """Check whether a row is in ``fold``, one of five assigned by the CRC-32 of its ID. A null ID is in no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that occur in an earlier document and report what remains of each document."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir), min_words=50)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at 90% Jaccard similarity of three-word shingles."""
    clusters = similarity_classes(
        read_table(spark, data_dir), width=3, threshold=0.9, count_links=True
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a model trained on 80% of the corpus and its unigram baseline."""
    docs = read_table(spark, data_dir).withColumn("held_out", _in_fold(1))
    model = train_language_model(docs.where("not held_out"))
    scored = score_documents(docs, model).withColumn(
        "train_tokens", lit(model.train_tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every occurrence of duplicated 200-byte substrings and report what remains of each document."""
    deduplicated = remove_repeated_bytes(read_table(spark, data_dir), min_bytes=200)
    n_spans = size("removed_spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's toxicity with a model trained on the confirmed toxic and unlabelled texts in 80% of the corpus.

    Negative labels in the training split are used only to estimate the class prior. Duplicate texts count once.
    """
    docs = read_table(spark, data_dir).withColumn("held_out", _in_fold(0))
    train_docs = docs.where("not held_out")
    labels = read_table(spark, data_dir, "labels").where(~_in_fold(0))
    labelled_docs = train_docs.select("doc_id", text_key().alias("text_key")).join(
        labels.hint("merge"), "doc_id"
    )
    text_labels = labelled_docs.groupBy("text_key").agg(
        F.max((col("toxic") == 1).cast("int")).alias("toxic")
    )
    prior = text_labels.agg(avg("toxic")).first()[0] or 0.0
    with steps(spark, "confirmed-toxic") as store:
        toxic_ids = broadcast_if_small(
            store(labels.where("toxic = 1").select("doc_id"))
        )
        toxic_docs = store(
            train_docs.join(toxic_ids, "doc_id", "left_semi").select("doc_id", "text")
        )
        model = train_toxicity_model(toxic_docs, train_docs, prior)
    return score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a weighted mix of the sources."""
    docs = read_table(spark, data_dir)
    mix = mix_sources(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET, MAX_EPOCHS
    )
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain 80% of a ``benchmark`` item's five-word shingles, and list the matching items."""
    flagged = flag_contaminated(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        size("item_ids").alias("n_items"),
        "containment",
        "item_ids",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size, with a checksum of the sharded text."""
    return assign_shards(read_table(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        crc32(text()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language with models trained on the labelled texts in 80% of the corpus."""
    docs = read_table(spark, data_dir).withColumn("held_out", _in_fold(0))
    predictions = identify_languages(
        docs, train_language_models(docs.where("not held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )
