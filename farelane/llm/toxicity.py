"""A toxicity classifier trained with positive-unlabelled (PU) learning, which needs no labelled negatives.

Features are the words and word prefixes found anywhere in a text. Those overrepresented in toxic texts are selected
and stored as the model's ``cues``. A logistic model over the selected features minimises the non-negative PU risk
(Kiryo, Niu, du Plessis and Sugiyama, 2017). It also has one weight per vocabulary-size bucket, since a text with many
distinct words matches more features by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, log

from farelane.llm import tokens
from farelane.llm.documents import text_key, with_struct_fields
from farelane.llm.optimizer import Adam, sigmoid
from farelane.llm.tasks import Batches, count_keys, apply_text_udf
from farelane.workspace import (
    Materializer,
    broadcast_if_small,
    with_shuffle_cleanup,
    steps,
)

_STEM_BYTES = (5, 7)
_SIZE_BANDS = 32
# A matched feature's count is averaged over blocks of _PAGE_FEATURES features, then clipped to [1, _MAX_REPEATS].
_MAX_REPEATS, _PAGE_FEATURES = 3, 2000
# Evidence is the log-likelihood ratio of a feature being more frequent in toxic texts than in unlabelled ones.
# A feature needs _MIN_EVIDENCE to be selected and _FULL_EVIDENCE to get its full initial weight.
_MIN_EVIDENCE, _FULL_EVIDENCE = 3.0, 8.0
_STEPS, _LEARNING_RATE, _PENALTY = 600, 0.1, 0.002


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose logit is ``bias`` plus the ``weights`` of a text's features (``cues``) and size bucket."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    toxic_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Train on the ``text`` of both DataFrames. ``prior`` is the fraction of distinct unlabelled texts that are toxic.

    Texts are deduplicated, and nulls are treated as empty. Feature selection uses all texts and keeps every feature
    with enough evidence. The weights are then refined on a deterministic sample of at most ``max_examples`` texts per
    input, collecting only their feature indices to the driver. If either input is empty, every text scores ``prior``.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must be from 0 to 1")
    bias = float(_log_odds(prior))
    with steps(toxic_df.sparkSession, "toxicity-training") as store:
        toxic_df, n_toxic = _deduplicate_texts(toxic_df, store)
        unlabelled_df, n_unlabelled = _deduplicate_texts(unlabelled_df, store)
        if not n_toxic or not n_unlabelled:
            return ToxicityModel(np.empty(0, np.int64), np.zeros(_SIZE_BANDS), bias)
        vocab, init_weights = _select_features(
            toxic_df, n_toxic, unlabelled_df, n_unlabelled, prior, store
        )
        positives = _sample_examples(toxic_df, n_toxic, vocab, max_examples)
        unlabelled = _sample_examples(unlabelled_df, n_unlabelled, vocab, max_examples)
    params = fit_non_negative_risk(
        positives,
        unlabelled,
        prior,
        np.hstack([init_weights, np.zeros(_SIZE_BANDS), bias]),
    )
    # Training can only lower the weight of a feature absent from the sampled positives, so restore its initial weight.
    unsampled = np.setdiff1d(np.arange(len(vocab)), positives.values)
    params[unsampled] = init_weights[unsampled]
    # Interpolate the weights of empty size buckets from the nearest buckets with examples.
    buckets = params[len(vocab) : -1]
    seen = np.unique(unlabelled.values[unlabelled.values >= len(vocab)]) - len(vocab)
    buckets[:] = np.interp(np.arange(_SIZE_BANDS), seen, buckets[seen])
    return ToxicityModel(vocab, params[:-1], float(params[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5), using only the full text.

    A null or empty text matches no features and falls in the lowest size bucket.
    """

    def score_texts(texts: tokens.Texts) -> dict[str, np.ndarray]:
        indices = _feature_indices(texts, model.cues)
        scores = sigmoid(
            model.bias
            + tokens.segment_sums(model.weights[indices.values], indices.offsets)
        )
        return {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}

    return with_struct_fields(
        docs, apply_text_udf("score double, predicted int", score_texts)
    )


def fit_non_negative_risk(
    positives: tokens.RaggedArray,
    unlabelled: tokens.RaggedArray,
    prior: float,
    params: np.ndarray,
) -> np.ndarray:
    """Fit ``params`` (the weights, then the bias) with the sigmoid loss. Each example is a list of weight indices.

    The negative-class risk is estimated as the loss of labelling all unlabelled texts negative, minus ``prior`` times
    the loss of labelling the positives negative. The true risk cannot be below zero, so a negative estimate indicates
    overfitting to the positives. In that case, take a gradient ascent step on the estimate instead of a descent step
    on the total risk.
    """

    def compute_logits(examples: tokens.RaggedArray) -> np.ndarray:
        return params[-1] + tokens.segment_sums(
            params[examples.values], examples.offsets
        )

    def mean_gradient(
        examples: tokens.RaggedArray, logit_grads: np.ndarray
    ) -> np.ndarray:
        gradient = np.bincount(
            examples.values, np.repeat(logit_grads, examples.sizes()), len(params) - 1
        )
        return np.append(gradient, logit_grads.sum()) / len(logit_grads)

    optimizer = Adam(params, _LEARNING_RATE)
    l2_penalty = _PENALTY * prior / len(positives.sizes())
    for step in range(_STEPS):
        positive_probs = sigmoid(compute_logits(positives))
        unlabelled_probs = sigmoid(compute_logits(unlabelled))
        negative_risk = unlabelled_probs.mean() - prior * positive_probs.mean()
        positive_grad = -prior * mean_gradient(
            positives, positive_probs * (1 - positive_probs)
        )
        negative_grad = (
            mean_gradient(unlabelled, unlabelled_probs * (1 - unlabelled_probs))
            + positive_grad
        )
        optimizer.rate = _LEARNING_RATE * (1 - step / _STEPS)
        optimizer.step(
            (positive_grad + negative_grad if negative_risk >= 0 else -negative_grad)
            + l2_penalty * params
        )
    return params


def _log_odds(probability: float | np.ndarray) -> np.ndarray:
    return np.log((probability + 1e-12) / (1 - probability + 1e-12))


def _extract_features(texts: tokens.Texts) -> tokens.RaggedArray:
    """Hash each text's words and the prefixes of its longer words, keeping duplicates."""
    starts, lengths = tokens.word_spans(texts, tokens.LETTERS)
    counts = 1 + np.searchsorted(_STEM_BYTES, lengths)
    max_lengths = np.array([np.iinfo(np.int64).max, *_STEM_BYTES])[
        tokens.local_indices(counts)
    ]
    hashes = tokens.hash_spans(
        texts.data.lower(),
        starts.values.repeat(counts),
        np.minimum(lengths.repeat(counts), max_lengths),
    )
    return tokens.RaggedArray(
        hashes.view(np.int64), tokens.sizes_to_offsets(counts)[starts.offsets]
    )


def _feature_indices(texts: tokens.Texts, vocab: np.ndarray) -> tokens.RaggedArray:
    """Return the weight indices of each text's matched features, with repeats, and of its size bucket."""
    features = _extract_features(texts)
    indices = pd.Index(vocab).get_indexer(features.values)
    matched = features._replace(values=indices).where(indices >= 0)
    buckets = len(vocab) + np.log2(tokens.distinct(features).sizes() + 1).astype(
        np.int64
    )
    num_weights = len(vocab) + _SIZE_BANDS
    row_starts = np.arange(len(texts.offsets)) * num_weights
    flat_indices = np.concatenate(
        [
            row_starts[:-1].repeat(matched.sizes()) + matched.values,
            row_starts[:-1] + buckets,
        ]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    num_blocks = features.sizes() // _PAGE_FEATURES + 1
    flat_indices = flat_indices.repeat(
        np.clip(counts // num_blocks[flat_indices // num_weights], 1, _MAX_REPEATS)
    )
    return tokens.RaggedArray(
        flat_indices % num_weights, np.searchsorted(flat_indices, row_starts)
    )


def _deduplicate_texts(docs: DataFrame, store: Materializer) -> tuple[DataFrame, int]:
    """Return one ``text`` per ``text_key`` and the distinct count. Only texts with duplicates are materialized."""
    texts_df = docs.select(text_key().alias("text_key"), "text")
    key_counts_df = store(texts_df.groupBy("text_key").count())
    duplicate_keys_df = broadcast_if_small(
        store(key_counts_df.where("count > 1").select("text_key"))
    )
    deduplicated_df = store(
        texts_df.join(duplicate_keys_df, "text_key", "left_semi").dropDuplicates(
            ["text_key"]
        )
    )
    return (
        texts_df.join(duplicate_keys_df, "text_key", "left_anti").union(
            deduplicated_df
        ),
        key_counts_df.count(),
    )


def _select_features(
    toxic_df: DataFrame,
    n_toxic: int,
    unlabelled_df: DataFrame,
    n_unlabelled: int,
    prior: float,
    store: Materializer,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features overrepresented in toxic texts and found in at least two, with their initial weights."""

    def extract_distinct_features(batches: Batches) -> Iterator[np.ndarray]:
        return (
            tokens.distinct(_extract_features(texts)).values
            for _, texts in tokens.chunks(batches)
        )

    candidates_df = store(
        count_keys(toxic_df, extract_distinct_features)
        .where("count > 1")
        .toDF("key", "in_toxic")
    )
    counts_df = candidates_df.join(
        count_keys(unlabelled_df, extract_distinct_features), "key", "left"
    )
    toxic_count = col("in_toxic")
    unlabelled_count = coalesce("count", lit(0)) + 0.5
    toxic_rate = toxic_count / n_toxic
    unlabelled_rate = unlabelled_count / n_unlabelled
    pooled_rate = (toxic_count + unlabelled_count) / (n_toxic + n_unlabelled)
    evidence = toxic_count * log(toxic_rate / pooled_rate) + unlabelled_count * log(
        unlabelled_rate / pooled_rate
    )
    # P(toxic | feature), by Bayes' rule.
    purity = toxic_rate * prior / unlabelled_rate
    selected_df = counts_df.where(
        (evidence >= _MIN_EVIDENCE) & (purity >= (1 + 3 * prior) / 4)
    )
    stats = (
        store(
            selected_df.select(
                "key", evidence.alias("evidence"), purity.alias("purity")
            )
        )
        .toArrow()
        .sort_by("key")
    )
    # The sigmoid loss saturates far from the decision boundary, so high-evidence features start at their own log odds.
    log_odds_ratio = _log_odds(
        np.minimum(stats["purity"].to_numpy(), 0.95)
    ) - _log_odds(prior)
    return stats["key"].to_numpy(), log_odds_ratio * np.minimum(
        stats["evidence"].to_numpy() / _FULL_EVIDENCE, 1
    )


def _sample_examples(
    texts_df: DataFrame, row_count: int, vocab: np.ndarray, limit: int
) -> tokens.RaggedArray:
    """Collect the feature indices of up to ``limit`` deduplicated texts, sampling those with the lowest hashes."""

    def encode(batches: Batches) -> Batches:
        for batch, texts in tokens.chunks(batches):
            yield tokens.replace_text_with_arrays(
                batch, inputs=_feature_indices(texts, vocab).to_arrow()
            )

    candidates_df = texts_df.select(
        (col("text_key") / 2.0**64 + 0.5).alias("draw"), "text"
    )
    prefiltered_df = candidates_df.where(col("draw") <= 1.1 * limit / row_count)
    # Fall back to all texts if none pass the threshold, which only happens with a very small limit.
    candidates_df = (
        candidates_df
        if with_shuffle_cleanup(prefiltered_df).isEmpty()
        else prefiltered_df
    )
    sample_df = (
        candidates_df.mapInArrow(encode, "draw double, inputs array<long>")
        .orderBy("draw")
        .limit(limit)
    )
    inputs = (
        with_shuffle_cleanup(sample_df)
        .toArrow()["inputs"]
        .cast(pa.large_list(pa.int64()))
        .combine_chunks()
    )
    return tokens.RaggedArray(inputs.values.to_numpy(), inputs.offsets.to_numpy())
