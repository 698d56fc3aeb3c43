"""End-to-end pipeline test on a corpus with known bad documents."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.corpora import make_documents_df, apply_random_edits, generate_text


def test_pipeline_drops_bad_documents_then_mixes_and_shards(spark, tmp_path):
    rng = Random(1)
    benchmark_text = generate_text(rng, 30)
    sources = ["a"] * 100 + ["b"] * 40 + [None] * 60
    clean_rows = [
        (i, generate_text(rng, 100, lang), lang, sources[i])
        for i, lang in enumerate(["en", "de"] * 100)
    ]
    bad_texts = [
        None,
        "1 2 3",
        clean_rows[0][1],
        apply_random_edits(rng, clean_rows[2][1], 1),
        f"{generate_text(rng, 70)} {benchmark_text}",
    ]
    rows = (
        clean_rows
        + [(1000 + i, text, "en", "a") for i, text in enumerate(bad_texts)]
        + [(2000, "未知の言語", None, "a")]
    )
    make_documents_df(spark, rows, "lang", "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_documents_df(spark, [(0, benchmark_text)]).toDF(
        "item_id", "text"
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row[:4] for row in result} == set(clean_rows)
    assert Counter(row.source for row in result) == {"a": 150, "b": 50, None: 100}
    assert len({(row.shard, row.slot) for row in result}) == 300
    shard_sizes = [
        sum(row.size for row in result if row.shard == shard) for shard in range(8)
    ]
    assert shard_sizes == pytest.approx([sum(shard_sizes) / 8] * 8, rel=0.04)
