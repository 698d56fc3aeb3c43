"""Language identification: predict the language whose compression model encodes a text in the fewest bits."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftright, struct, when
from pyspark.sql.types import StructType

from farelane.llm import ppm, tokens
from farelane.llm.documents import text, unique_column_name, with_struct_fields
from farelane.llm.tasks import Batches, count_keys, most_frequent, apply_text_udf
from farelane.workspace import create_small_dataframe, steps

UNDETERMINED = "und"

_GRAM_BITS = 48
_MAX_LANGUAGES = 4096


@dataclass(frozen=True)
class LanguageModels:
    """A static PPM context tree for each language."""

    order: int
    trees: dict[str, list[ppm.Level]]


def train_language_models(
    docs: DataFrame, order: int = 4, max_grams: int = 600_000
) -> LanguageModels:
    """Train one PPM model per ``lang`` on the full texts, using contexts of up to ``order`` bytes.

    All lower-order n-grams are kept, and context totals are computed before pruning. For the highest order,
    ``max_grams`` is split equally across languages and each keeps its most frequent n-grams; the pruned probability
    mass goes to the escape symbol. Rows with a null language or no text are ignored, and rows are not deduplicated.
    """
    if not 0 <= order < _GRAM_BITS // 8:
        raise ValueError(f"order must be from 0 to {_GRAM_BITS // 8 - 1}")
    spark = docs.sparkSession
    languages = sorted(
        row.lang
        for row in docs.select("lang").dropna().distinct().take(_MAX_LANGUAGES + 1)
    )
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} different values")
    if not languages:
        return LanguageModels(order, {})

    def iter_labelled_ngrams(batches: Batches) -> Iterator[np.ndarray]:
        for batch, texts in tokens.chunks(batches):
            lang_prefixes = batch.column("number").to_numpy().astype(
                np.uint64
            ) << np.uint64(_GRAM_BITS)
            yield ppm.extract_ngrams(texts, order) | np.repeat(
                lang_prefixes, np.diff(texts.offsets)
            )

    lang_ids = create_small_dataframe(
        spark, {"number": "bigint", "lang": "string"}, enumerate(languages)
    )
    labelled_texts = (
        docs.select("lang", "text").join(broadcast(lang_ids), "lang").drop("lang")
    )
    with steps(spark, "language-counts") as store:
        counts = store(count_keys(labelled_texts, iter_labelled_ngrams))
        counts = counts.withColumn("number", shiftright("key", _GRAM_BITS).cast("int"))
        ngram = col("key").bitwiseAND(int(tokens.LOW_BYTES[order + 1]))
        counts = counts.withColumns(
            {"gram": ngram, "context": ngram.bitwiseAND(int(tokens.LOW_BYTES[order]))}
        )
        lower_order = counts.groupBy("number", shiftright("gram", 8).alias("gram")).agg(
            F.sum("count").alias("count")
        )
        totals = counts.groupBy("number", "context").agg(
            F.sum(col("count") + 1).alias("total")
        )
        top_order = most_frequent(
            counts, max_grams // len(languages), by="number"
        ).join(totals, ["number", "context"])
        lower_order = _collect_by_language(
            store(lower_order), len(languages), "gram", "count"
        )
        top_order = _collect_by_language(
            store(top_order), len(languages), "gram", "count", "total"
        )

    trees = {}
    for language, (ngrams, ngram_counts), top_order_stats in zip(
        languages, lower_order, top_order
    ):
        if len(ngrams):
            levels = ppm.build_context_tree(ngrams, ngram_counts, order - 1)
            trees[language] = [*levels, ppm.build_next_level(levels, *top_order_stats)]
    return LanguageModels(order, trees)


def _collect_by_language(
    ngrams: DataFrame, num_languages: int, *columns: str
) -> list[tuple[np.ndarray, ...]]:
    """Collect ``columns`` to the driver as one tuple of arrays per language ID (``number``), sorted by ``gram``."""
    table = (
        ngrams.select("number", *columns)
        .toArrow()
        .sort_by([("number", "ascending"), ("gram", "ascending")])
    )
    split_indices = np.searchsorted(
        table["number"].to_numpy(), np.arange(1, num_languages)
    )
    return list(
        zip(
            *(
                np.split(table[name].to_numpy().view(np.uint64), split_indices)
                for name in columns
            )
        )
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict each document's language by scoring its full text with every model. No other column is used.

    Adds ``lang_pred``, its posterior probability ``score`` under a uniform prior, and the ``bits_per_byte`` under
    that model. Ties go to the first language in code point order. The result is ``und`` with score 0 and null bits
    if the text is null or has no letters, or if no language was trained.
    """
    return with_struct_fields(docs, _predict_language(docs, models))


def filter_known_languages(
    docs: DataFrame,
    models: LanguageModels,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows whose text is in a trained language, with their columns unchanged.

    A row is dropped if its prediction is ``und``, scores below ``min_score``, or exceeds ``max_bits_per_byte``,
    as happens with an unknown script or random characters.
    """
    prediction_col = unique_column_name(docs, "verdict")
    prediction = col(prediction_col)
    is_confident = (prediction["score"] >= min_score) & (
        prediction["bits_per_byte"] <= max_bits_per_byte
    )
    return (
        docs.withColumn(prediction_col, _predict_language(docs, models))
        .where(is_confident)
        .drop(prediction_col)
    )


def _predict_language(docs: DataFrame, models: LanguageModels) -> Column:
    schema = "lang_pred string, score double, bits_per_byte double"
    undetermined = struct(lit(UNDETERMINED), lit(0.0), lit(None)).cast(
        StructType.fromDDL(schema)
    )
    if not models.trees:
        return undetermined
    order = models.order
    languages = np.array(list(models.trees), object)
    trees = docs.sparkSession.sparkContext.broadcast(list(models.trees.values()))

    def predict_batch(texts: tokens.Texts) -> dict[str, np.ndarray]:
        inverse, ngrams = pd.factorize(ppm.extract_ngrams(texts, order), sort=True)
        bits = np.array(
            [
                tokens.segment_sums(
                    ppm.code_lengths(tree, ngrams)[inverse], texts.offsets
                )
                for tree in trees.value
            ]
        )
        min_bits = bits.min(axis=0)
        return {
            "lang_pred": languages[bits.argmin(axis=0)],
            "score": 1 / np.exp2(min_bits - bits).sum(axis=0),
            "bits_per_byte": min_bits / np.maximum(np.diff(texts.offsets), 1),
        }

    return when(
        text().rlike(r"\p{L}"), apply_text_udf(schema, predict_batch)
    ).otherwise(undetermined)
