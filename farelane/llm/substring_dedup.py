"""Remove passages that occur in an earlier document, using suffix automata built over reference shards.

Streaming every document through every shard would take quadratic time. Instead, anchors identify the one shard that
can contain a window's first occurrence, so each candidate passage is streamed through only one automaton.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    flatten,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from farelane.llm import spans
from farelane.llm.anchors import WORDS, find_candidate_passages, explode_anchor_spans
from farelane.llm.documents import (
    DOC_KEY,
    join_results,
    evaluate_once,
    text,
    with_struct_fields,
    words,
)
from farelane.llm.suffix_automaton import SuffixAutomaton
from farelane.llm.tasks import Batches
from farelane.workspace import (
    Materializer,
    broadcast_if_small,
    fits_broadcast,
    materialize,
    steps,
)

# Anchors that first occur in the same block of this many words share a bucket (``home``), which maps to one shard.
_WORDS_PER_BUCKET = 1024
# An anchor with more distinct contexts than this would skew its bucket, so its windows are routed individually.
_MAX_VARIANTS = 16
# Each task streams about this many times the shard size through one copy of the shard's automaton.
_SHARDS_PER_SLICE = 4
_MAX_ID_SENTINEL = 2**63 - 1


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, shard_words: int = 50_000
) -> DataFrame:
    """Remove each sequence of ``min_words`` or more words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Matching runs against the original input, so the first
    occurrence of a passage is kept. Adds ``removed_spans`` (maximal word spans), ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words joined by single spaces.

    Duplicates within a document or between rows with the same id are kept. Null ids sort last, and null text is
    treated as empty. ``shard_words`` is the target automaton size; it affects memory use but not the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    with steps(docs.sparkSession, "substring-dedup") as store:
        passages = find_candidate_passages(docs, WORDS, min_words, store)
        document = coalesce(col("doc_id").cast("long"), lit(_MAX_ID_SENTINEL))
        passages = passages.withColumns(
            {"document": document, "passage": xxhash64("text_key", "origin")}
        )
        segments = store(
            _extract_span_text(
                passages,
                _route_windows(passages, min_words, store),
                ["home", "is_reference"],
                min_words,
            )
        )
        removed = spans.collect_spans(
            _find_matching_spans(segments, min_words, shard_words, store),
            DOC_KEY,
            "removed_spans",
        )
        removed = materialize(removed, "repeated-passages")

    def build_result(word_list):
        retained = spans.gaps(col("removed_spans"), size(word_list))
        retained = transform(
            retained,
            lambda gap: F.slice(word_list, gap["start"] + 1, gap["end"] - gap["start"]),
        )
        return struct(
            size(word_list).cast("long").alias("n_words"),
            spans.covered_length(col("removed_spans")).alias("n_removed"),
            concat_ws(" ", flatten(retained)).alias("kept_text"),
        )

    annotated = join_results(docs, removed).withColumn(
        "removed_spans", spans.spans_or_empty(col("removed_spans"))
    )
    return with_struct_fields(annotated, evaluate_once(words(text()), build_result))


def _extract_span_text(
    passages: DataFrame, windows: DataFrame, keys: list[str], window_size: int
) -> DataFrame:
    """Extract the text covered by window spans, merging adjacent spans with the same ``keys`` into one segment."""
    merged = spans.merge_spans(windows, ["document", "passage", *keys]).withColumn(
        "end", col("end") + window_size - 1
    )
    passage_spans = merged.groupBy("document", "passage").agg(
        collect_list(struct("start", "end", *keys)).alias("spans")
    )
    segments = passages.join(passage_spans, ["document", "passage"]).withColumn(
        "words", split("text", " ")
    )
    return segments.select(
        *DOC_KEY, "document", "passage", "origin", "words", inline("spans")
    ).select(
        *DOC_KEY,
        "document",
        "passage",
        *keys,
        col("start").alias("skipped"),
        (col("origin") + col("start")).alias("origin"),
        (col("end") - col("start")).alias("size"),
        spans.cut_words(col("words"), col("start"), col("end"))
        .cast("binary")
        .alias("text"),
    )


def _route_windows(
    passages: DataFrame, window_size: int, store: Materializer
) -> DataFrame:
    """Route window spans to their ``home`` bucket, as references to index or as queries to match against them."""
    anchor_spans = store(
        explode_anchor_spans(
            passages.select("document", "passage", "text"),
            WORDS,
            window_size,
            reach=(window_size + 1) // 2,
        )
    )
    bucketed = store(_assign_anchor_buckets(anchor_spans, store))
    skewed = _extract_span_text(
        passages, bucketed.where("is_crowded"), [], window_size
    ).select("document", "passage", "skipped", "text")
    single_windows = explode_anchor_spans(skewed, WORDS, window_size, reach=1)
    single_windows = store(
        single_windows.withColumns(
            {bound: col(bound) + col("skipped") for bound in ("start", "end")}
        )
    )
    routes = bucketed.where("not is_crowded").unionByName(
        _assign_anchor_buckets(single_windows, store)
    )
    return routes.withColumn("is_reference", explode("roles"))


def _assign_anchor_buckets(anchor_spans: DataFrame, store: Materializer) -> DataFrame:
    """Return spans whose anchor occurs in several documents, with the anchor's ``home`` bucket and the span's ``roles``.

    Only the first occurrence of a span is a reference, and only if a later document contains the anchor. A span is
    a query if an earlier document contains the anchor.
    """
    position = struct("document", "passage", "start")
    variants = anchor_spans.groupBy("anchor", "digest").agg(
        F.min(position).alias("first"), F.max("document").alias("last")
    )
    variants = store(variants)
    anchors = variants.groupBy("anchor").agg(
        F.min("first").alias("source"),
        F.max("last").alias("last"),
        (count("*") > _MAX_VARIANTS).alias("is_crowded"),
    )
    shared_variants = store(
        variants.drop("last").join(anchors.where("source.document < last"), "anchor")
    )
    is_reference = (position == col("first")) & (col("document") < col("last"))
    is_query = col("document") > col("source.document")
    bucket = xxhash64(
        "source.document",
        "source.passage",
        floor(col("source.start") / _WORDS_PER_BUCKET),
    )
    roles = array_compact(array(when(is_reference, True), when(is_query, False)))
    return anchor_spans.join(shared_variants, ["anchor", "digest"]).select(
        "document",
        "passage",
        "start",
        "end",
        "is_crowded",
        bucket.alias("home"),
        roles.alias("roles"),
    )


def _find_matching_spans(
    segments: DataFrame, min_words: int, shard_words: int, store: Materializer
) -> DataFrame:
    """Build each shard's automaton once, join it to every slice of the shard's queries, and return the matched spans.

    The automata are broadcast if their measured size allows it. Otherwise each is shuffled to only the tasks that
    need it. Queries are salted into slices, so no single task gets every copy of a heavily duplicated passage.
    """
    reference_words = segments.where("is_reference").agg(F.sum("size")).first()[0] or 0
    segments = segments.withColumn(
        "shard", pmod("home", reference_words // shard_words + 1)
    )
    references = segments.where("is_reference")
    queries = segments.where("not is_reference")

    slice_counts = ceil(F.sum("size") / (_SHARDS_PER_SLICE * shard_words))
    slice_counts = store(queries.groupBy("shard").agg(slice_counts.alias("slices")))
    automata = references.select("shard", "document", "text").groupBy("shard")
    automata = store(
        automata.applyInArrow(_build_automaton, "shard long, automaton binary")
    )

    query_slices = (
        queries.join(broadcast_if_small(slice_counts), "shard")
        .groupBy("shard", pmod(xxhash64(*DOC_KEY, "origin"), "slices").alias("slice"))
        .agg(
            collect_list(struct(*DOC_KEY, "document", "origin", "text")).alias("pieces")
        )
    )
    if fits_broadcast(automata):
        query_slices = query_slices.join(broadcast(automata), "shard")
    else:
        all_salts = explode(sequence(lit(0), col("slices") - 1))
        replicas = automata.join(broadcast_if_small(slice_counts), "shard").withColumn(
            "slice", all_salts
        )
        query_slices = query_slices.join(replicas, ["shard", "slice"])

    def match_partition(batches: Batches) -> Batches:
        for batch in batches:
            for serialized, slice_segments in zip(
                batch.column("automaton"), batch.column("pieces")
            ):
                query_batch = pa.RecordBatch.from_struct_array(slice_segments.values)
                yield _match_pieces(
                    SuffixAutomaton.from_bytes(serialized.as_py()),
                    query_batch,
                    min_words,
                )

    schema = f"{segments.select(*DOC_KEY).schema.toDDL()}, start int, end int"
    return query_slices.select("automaton", "pieces").mapInArrow(
        match_partition, schema
    )


def _build_automaton(shard: pa.Table) -> pa.Table:
    automaton = SuffixAutomaton.of(
        zip(shard["document"].to_pylist(), shard["text"].to_pylist())
    )
    return pa.table({"shard": shard["shard"][:1], "automaton": [automaton.to_bytes()]})


def _match_pieces(
    automaton: SuffixAutomaton, segments: pa.RecordBatch, min_words: int
) -> pa.RecordBatch:
    row_indices, starts, ends = [], [], []
    for row_index, segment in enumerate(segments.to_pylist()):
        for start, end in automaton.matched_spans(
            segment["text"], segment["document"], min_words
        ):
            row_indices.append(row_index)
            starts.append(segment["origin"] + start)
            ends.append(segment["origin"] + end)
    doc_keys = segments.select(DOC_KEY).take(pa.array(row_indices, pa.int32()))
    return doc_keys.append_column("start", pa.array(starts, pa.int32())).append_column(
        "end", pa.array(ends, pa.int32())
    )
