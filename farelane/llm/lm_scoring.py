"""Document scoring with a log-bilinear language model, trained on the corpus by noise-contrastive estimation.

Texts are tokenized into words, with A-Z lowercased, followed by one end token. A full softmax over the vocabulary of
a large corpus is infeasible, so the model predicts *units*: the end token, each of the most frequent words, and
classes that bucket all other words by prefix. A word's probability within its unit is proportional to its exact
training count plus 0.5, and each class reserves 0.5 for an out-of-vocabulary word. Probabilities therefore sum to one
over all known words and one unknown word per class.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
)

from farelane.llm import tokens
from farelane.llm.documents import DOC_KEY, join_results, select_key_and_text, text
from farelane.llm.log_bilinear import LogBilinear
from farelane.llm.optimizer import Adam
from farelane.llm.tasks import Batches, count_keys, most_frequent, sum_over_partitions
from farelane.workspace import materialize, steps

# A token is a word hash with its class in the low bits. Unit IDs are ordered: classes, end token, frequent words.
_CLASSES = 256
_END_TOKEN, _END_UNIT = 0, _CLASSES
_SMOOTHING = 0.5

# Tasks train independently and their parameters are then averaged. Short stages with a high learning rate run first
# to align the embedding dimensions across tasks. Documents are hashed into 64 slices, and each stage is
# (exclusive end slice, learning rate).
_SLICES = 64
_TRAINING_STAGES = ((8, 0.02), (64, 0.003))
_BATCH_TOKENS, _NOISE_UNITS = 1024, 32
_PENALTY = 5.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` covers all training tokens; ``frequent`` holds its top rows, most frequent first."""

    counts: DataFrame
    frequent: Broadcast
    train_tokens: int
    distinct_tokens: int
    network: LogBilinear


def train_language_model(
    docs: DataFrame,
    context: int = 3,
    dimensions: int = 16,
    word_units: int = 255,
    frequent_words: int = 1 << 18,
    seed: int = 0,
    epochs: int = 3,
) -> LanguageModel:
    """Count all tokens in the corpus, then train for ``epochs`` epochs. A null text yields only the end token.

    The top ``word_units`` words get their own embeddings. Counts for at most ``frequent_words`` words are broadcast,
    and the rest stay in a DataFrame. Rows are not deduplicated. Empty input gives a model with an empty vocabulary.
    """
    if epochs < 1:
        raise ValueError("epochs must be positive")
    counts = materialize(
        count_keys(docs.select("text"), _iter_token_chunks), "token-counts"
    )
    top_tokens = most_frequent(counts, max(frequent_words, word_units)).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("key", "ascending")])
    keys = top_tokens["key"].to_numpy()
    top_counts = top_tokens["count"].to_numpy()

    token_class = when(col("key") == _END_TOKEN, _END_UNIT).otherwise(
        pmod("key", _CLASSES)
    )
    class_stats = counts.groupBy(token_class).agg(F.sum("count"), count("*")).collect()
    train_tokens = sum(row[1] for row in class_stats)
    distinct_tokens = sum(row[2] for row in class_stats)
    mass = np.full(_END_UNIT + 1, _SMOOTHING)
    for unit, token_count, distinct_count in class_stats:
        mass[unit] = token_count + _SMOOTHING * (distinct_count + (unit != _END_UNIT))
    top_word_indices = np.flatnonzero(keys != _END_TOKEN)[:word_units]
    np.subtract.at(
        mass,
        keys[top_word_indices] % _CLASSES,
        top_counts[top_word_indices] + _SMOOTHING,
    )
    mass = np.concatenate([mass, top_counts[top_word_indices] + _SMOOTHING])

    units = _class_units(keys)
    units[top_word_indices] = _END_UNIT + 1 + np.arange(len(top_word_indices))
    vocab_bc = docs.sparkSession.sparkContext.broadcast((keys, top_counts, units, mass))
    network = LogBilinear.untrained(mass / mass.sum(), context, dimensions, seed)
    for epoch in range(epochs if train_tokens else 0):
        slice_id = pmod(xxhash64(lit(seed + epoch), text()), _SLICES)
        start = 0
        for end, rate in _TRAINING_STAGES:
            texts = docs.select("text").where(slice_id.between(start, end - 1))
            network = _trained(
                network,
                texts,
                vocab_bc,
                rate,
                _PENALTY / train_tokens,
                (seed, epoch, end),
            )
            start = end
    return LanguageModel(counts, vocab_bc, train_tokens, distinct_tokens, network)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each full text's log10 probability: ``score`` under the model, ``base_score`` under add-half unigrams.

    Also adds ``perplexity``, ``n_tokens`` and ``n_known``, the number of tokens seen in training. A null or empty
    text yields only the end token. Only rare tokens are shuffled for the join with the counts table.
    """
    vocab_bc, network = model.frequent, model.network

    def score_batches(batches: Batches) -> Batches:
        vocabulary = _Vocabulary(*vocab_bc.value)
        for batch, texts in tokens.chunks(batches):
            doc_tokens = _tokenize(texts)
            units, counts = vocabulary.look_up(doc_tokens.values)
            unit_log_probs = network.log_probabilities(
                _context_windows(units, doc_tokens, network.context), units
            )
            yield tokens.replace_text_with_arrays(
                batch,
                n_tokens=doc_tokens.sizes(),
                per_count=tokens.segment_sums(
                    unit_log_probs - vocabulary.log_mass[units], doc_tokens.offsets
                )
                / np.log(10),
                of_counts=tokens.segment_sums(
                    np.log10(counts + _SMOOTHING), doc_tokens.offsets
                ),
                rare=doc_tokens.where(counts == 0).to_arrow(),
            )

    texts = select_key_and_text(docs)
    schema = f"{texts.select(*DOC_KEY).schema.toDDL()}, n_tokens long, per_count double, of_counts double, rare array<long>"
    with steps(docs.sparkSession, "lm-scoring") as store:
        # Score rare tokens as unseen first, then correct for those found in the counts table.
        scored = store(
            texts.mapInArrow(score_batches, schema).withColumn(
                "row", monotonically_increasing_id()
            )
        )
        matches = (
            scored.select("row", explode("rare").alias("key"))
            .join(model.counts, "key")
            .groupBy("row")
        )
        matches = matches.agg(
            count("*").alias("found"),
            F.sum(log10(1 + col("count") / _SMOOTHING)).alias("gain"),
        )
        scored = (
            scored.withColumn("rare", size("rare"))
            .join(matches, "row", "left")
            .fillna(0, ["found", "gain"])
        )

        n_tokens = col("n_tokens")
        log_count_sum = col("of_counts") + col("gain")
        unigram_mass = model.train_tokens + _SMOOTHING * (model.distinct_tokens + 1)
        results = scored.dropDuplicates(list(DOC_KEY)).select(
            *DOC_KEY,
            n_tokens,
            (n_tokens - col("rare") + col("found")).alias("n_known"),
            (log_count_sum - n_tokens * float(np.log10(unigram_mass))).alias(
                "base_score"
            ),
            (log_count_sum + col("per_count")).alias("score"),
        )
        results = materialize(results, "lm-scores")
    return join_results(docs, results).withColumn(
        "perplexity", F.pow(10.0, -col("score") / n_tokens)
    )


class _Vocabulary:
    """A task-local lookup table of the frequent words."""

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, units: np.ndarray, mass: np.ndarray
    ):
        # Missing tokens get index -1, which selects the appended zero sentinel.
        self._index = pd.Index(keys)
        self._counts = np.append(counts, 0)
        self._units = np.append(units, 0)
        self.log_mass = np.log(mass)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's unit and count. The count is 0 for tokens that are not in the lookup table."""
        indices = self._index.get_indexer(keys)
        return (
            np.where(indices < 0, _class_units(keys), self._units[indices]),
            self._counts[indices],
        )


def _class_units(keys: np.ndarray) -> np.ndarray:
    return np.where(keys == _END_TOKEN, _END_UNIT, keys & (_CLASSES - 1))


def _tokenize(texts: tokens.Texts) -> tokens.RaggedArray:
    data = texts.data.lower()
    starts, lengths = tokens.word_spans(texts)
    prefixes = (
        tokens.sliding_uint64(data)[starts.values]
        & tokens.LOW_BYTES[np.minimum(lengths, 3)]
    )
    classes = tokens.mix64(prefixes) & np.uint64(_CLASSES - 1)
    keys = (
        tokens.hash_spans(data, starts.values, lengths) * np.uint64(_CLASSES) + classes
    ).view(np.int64)
    return tokens.RaggedArray(
        np.insert(keys, starts.offsets[1:], _END_TOKEN),
        tokens.sizes_to_offsets(starts.sizes() + 1),
    )


def _iter_token_chunks(batches: Batches) -> Iterator[np.ndarray]:
    return (_tokenize(texts).values for _, texts in tokens.chunks(batches))


def _context_windows(
    units: np.ndarray, doc_tokens: tokens.RaggedArray, length: int
) -> np.ndarray:
    """Return the ``length`` units before each unit, nearest first, padded with the end unit at the start of a text."""
    positions = tokens.local_indices(doc_tokens.sizes())
    return np.stack(
        [
            np.where(positions < lag, _END_UNIT, np.roll(units, lag))
            for lag in range(1, length + 1)
        ],
        axis=1,
    )


def _trained(
    start: LogBilinear,
    texts: DataFrame,
    vocab_bc: Broadcast,
    rate: float,
    l2_penalty: float,
    seed: tuple[int, ...],
) -> LogBilinear:
    """Train a copy of ``start`` on each partition and average the parameters, weighted by token count."""

    def train_partition(batches: Batches, weighted_params: np.ndarray) -> None:
        network = replace(start, parameters=start.parameters.copy())
        vocabulary = _Vocabulary(*vocab_bc.value)
        rng = np.random.default_rng([*seed, TaskContext.get().partitionId()])
        optimizer = Adam(network.parameters, rate)
        token_count = 0
        for _, chunk in tokens.chunks(batches):
            doc_tokens = _tokenize(chunk)
            units, _ = vocabulary.look_up(doc_tokens.values)
            contexts = _context_windows(units, doc_tokens, network.context)
            minibatches = np.array_split(
                rng.permutation(len(units)), -(-len(units) // _BATCH_TOKENS)
            )
            noise_samples = rng.choice(
                len(network.prior), (len(minibatches), _NOISE_UNITS), p=network.prior
            )
            for indices, noise in zip(minibatches, noise_samples):
                gradient = network.nce_gradient(
                    contexts.take(indices, axis=0), units[indices], noise
                )
                optimizer.step(gradient + l2_penalty * network.parameters)
            token_count += len(units)
        weighted_params[:-1], weighted_params[-1] = (
            token_count * network.parameters.astype(float),
            token_count,
        )

    totals = sum_over_partitions(
        texts, train_partition, len(start.parameters) + 1, np.float64
    )
    return (
        replace(start, parameters=(totals[:-1] / totals[-1]).astype(np.float32))
        if totals[-1]
        else start
    )
