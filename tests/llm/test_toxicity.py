"""Tests for the positive-unlabelled toxicity classifier, evaluated on held-out texts."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from farelane.llm import queries
from farelane.llm.optimizer import sigmoid
from farelane.llm.tokens import RaggedArray
from farelane.llm.toxicity import (
    fit_non_negative_risk,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_text

# Harmless made-up words used as placeholders for insults.
INSULTS = ("grumpkin", "snarfle", "blargwit")


@pytest.mark.parametrize("max_examples", [50_000, 400])
def test_flags_unseen_toxic_texts_but_not_clean_texts(spark, max_examples):
    rng = Random(1)
    toxic = [
        f"{generate_text(rng, 30)} {rng.choice(INSULTS)} {generate_text(rng, 9)}"
        for _ in range(200)
    ]
    clean = [generate_text(rng, 40) for _ in range(800)]
    positive_df, unlabelled_df = (
        make_documents_df(spark, enumerate(texts))
        for texts in (toxic[:50], [*toxic, *clean, None])
    )
    model = train_toxicity_model(
        positive_df, unlabelled_df, prior=0.2, max_examples=max_examples
    )

    long_text = generate_text(rng, 30_000)
    held_out_rows = [
        (1, "You GRUMPKIN!"),
        (2, f"{long_text} snarfle"),
        (3, "such blargwits"),
        (4, long_text),
        *make_edge_case_rows(clean[0]),
    ]
    scored_rows = score_toxicity(
        make_documents_df(spark, held_out_rows), model
    ).collect()
    assert len(scored_rows) == len(held_out_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert sorted(row.doc_id for row in scored_rows if row.predicted) == [1, 2, 3]


@pytest.mark.parametrize("max_examples", [50_000, 100])
def test_model_retains_all_predictive_words_in_large_vocabulary(spark, max_examples):
    rng = Random(2)
    # Synthetic numbered placeholders for insults.
    insults = [
        " ".join(f"x{i}" for i in range(start, start + 10))
        for start in range(0, 1500, 10)
    ]
    toxic = [f"{generate_text(rng, 20)} {phrase}" for phrase in insults * 6]
    clean = [generate_text(rng, 30) for _ in range(8100)]
    positive_df, unlabelled_df = (
        make_documents_df(spark, enumerate(texts)) for texts in (toxic, toxic + clean)
    )
    model = train_toxicity_model(
        positive_df, unlabelled_df, prior=0.1, max_examples=max_examples
    )
    held_out_df = make_documents_df(
        spark, enumerate(f"{generate_text(rng, 20)} {phrase}" for phrase in insults)
    )
    assert len(model.cues) >= 1500 and all(
        row.predicted for row in score_toxicity(held_out_df, model).collect()
    )


def test_scores_are_unaffected_by_heavily_duplicated_toxic_text(spark, tmp_path):
    rng = Random(3)
    toxic = [f"{generate_text(rng, 30)} {rng.choice(INSULTS)}" for _ in range(200)]
    clean = [generate_text(rng, 31) for _ in range(800)]
    long_text = " ".join([*(f"w{i}" for i in range(1300)), INSULTS[0]])

    def compute_held_out_scores(num_copies: int):
        data_dir = tmp_path / str(num_copies)
        rows = list(enumerate([*toxic, *clean, *[long_text] * num_copies]))
        labels = [(doc_id, int(not 200 <= doc_id < 1000)) for doc_id, _ in rows]
        make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
            f"{data_dir}/labels.parquet"
        )
        scores_df = queries.toxicity_scores(spark, str(data_dir)).where(
            "held_out and doc_id < 1000"
        )
        return scores_df.toPandas().sort_values("doc_id")

    scores_with_duplicates = compute_held_out_scores(3000)
    assert scores_with_duplicates.query("doc_id < 200").predicted.mean() > 0.9
    assert scores_with_duplicates.query("doc_id >= 200").predicted.mean() < 0.01
    assert [*scores_with_duplicates.score] == pytest.approx(
        [*compute_held_out_scores(5).score]
    )


def test_negative_class_risk_stays_non_negative():
    """Each positive has a unique feature, which would drive an unbiased risk estimate down to ``-prior``."""
    positives = RaggedArray(np.arange(20), np.arange(21))
    unlabelled = RaggedArray(np.arange(0), np.zeros(201, int))
    *weights, bias = fit_non_negative_risk(positives, unlabelled, 0.4, np.zeros(21))
    assert sigmoid(bias) - 0.4 * sigmoid(np.array(weights) + bias).mean() > -0.02


@pytest.mark.parametrize("confirmed", [[], [(1, None)], [(1, "once")]])
def test_flags_nothing_without_informative_positives(spark, confirmed):
    docs_df = make_documents_df(spark, make_edge_case_rows("some text"))
    model = train_toxicity_model(make_documents_df(spark, confirmed), docs_df, 0.1)
    scores = {row.score for row in score_toxicity(docs_df, model).collect()}
    assert 0 < min(scores) <= max(scores) < 0.5
    assert confirmed or [*scores] == [pytest.approx(0.1)]


def test_predictions_match_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    flag_rates = (
        scored_df.toPandas().query("held_out").groupby("toxic").predicted.mean()
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01
