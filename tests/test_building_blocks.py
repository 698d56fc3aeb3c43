"""Tests for skew-resistant running totals and quantiles against the naive implementations they replace."""

from __future__ import annotations

import math
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farelane.operators.quantiles import compute_exact_quantiles, build_histogram
from farelane.operators.running import with_running_totals
from tests.builders import make_df
from tests.comparing import assert_same_rows

SCHEMA = {"key": "string", "at": "bigint", "amount": "bigint"}


@pytest.fixture
def records():
    rng = Random(11)
    keys = ["hot", "hot", "cold", None]
    amounts = [None, *range(-20, 20)]
    rows = [
        (rng.choice(keys), rng.randint(-50, 50), rng.choice(amounts))
        for _ in range(400)
    ]
    return [
        dict(zip(SCHEMA, row, strict=True))
        for row in [*rows, ("no values", 0, None), ("one value", 0, 3)]
    ]


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_running_totals_match_window_functions(spark, records, block_size):
    df = make_df(spark, SCHEMA, records)
    window = Window.partitionBy("key").orderBy("at")
    actual_df = with_running_totals(
        df, ["key"], "at", block_size, {"amount": F.sum, "at": F.min}
    )
    assert_same_rows(
        actual_df,
        df.select("*", F.sum("amount").over(window), F.min("at").over(window)),
    )


def test_quantiles_match_nearest_rank_method(spark, records):
    percentiles = {"low": 1, "median": 50, "high": 95, "top": 100}
    expected = []
    for key in {record["key"] for record in records}:
        amounts = [record["amount"] for record in records if record["key"] == key]
        ranked = sorted(amount for amount in amounts if amount is not None)
        quantiles = [
            ranked[math.ceil(pct * len(ranked) / 100) - 1] if ranked else None
            for pct in percentiles.values()
        ]
        expected.append((key, len(amounts), len(ranked), *quantiles))
    histogram_df = build_histogram(
        make_df(spark, SCHEMA, records), ["key"], col("amount")
    )
    assert_same_rows(
        compute_exact_quantiles(histogram_df, ["key"], percentiles), expected
    )
