"""Detect short benchmark items inside long documents using size-partitioned MinHash containment search.

Containment is the fraction of an item's shingles present in a document. A fixed-length MinHash signature cannot
measure it, because a long document's lowest hashes rarely come from the item. Instead, both item and document
sketches keep *every* hash up to a cutoff. Items are partitioned by size, and each partition uses the lowest cutoff
that leaves each of its items more hashes than a matching document may be missing. The search therefore has no false
negatives, and candidates are verified against the actual shingles.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    element_at,
    explode,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    sort_array,
    transform,
    when,
    xxhash64,
)

from farelane.llm.documents import (
    DOC_KEY,
    join_results,
    evaluate_once,
    select_key_and_text,
    normalized_words,
    shingle_starts,
    shingle_words,
)
from farelane.workspace import Materializer, broadcast_if_small, materialize, steps

# A candidate must match at least this many of an item's hashes, provided the item is long enough.
_MIN_HITS = 3
_MIN_HASH_VALUE = -(2**63)


def flag_contaminated(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Flag documents that contain at least a ``threshold`` fraction of any benchmark item's distinct shingles.

    ``items`` has ``item_id`` and ``text``. Shingles are ``width`` consecutive lowercase alphanumeric words, so
    matching ignores punctuation and whitespace. Adds ``contaminated``, ``item_ids`` (ascending, nulls excluded) and
    the maximum ``containment`` among the matched items, which is 0 for a clean document.

    An item shorter than ``width`` is a single shingle and only matches a document of exactly those words. Null texts
    and texts with no words never match. Duplicate items count once, and items with a null id still flag documents.
    """
    matches = _find_contaminated(docs, items, width, threshold)
    result_columns = {
        "item_ids": coalesce(
            "item_ids", array().cast(matches.schema["item_ids"].dataType)
        ),
        "containment": coalesce("containment", lit(0.0)),
        "contaminated": col("containment").isNotNull(),
    }
    return join_results(docs, matches).withColumns(result_columns)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    return join_results(
        docs,
        _find_contaminated(docs, items, width, threshold).select(*DOC_KEY),
        "left_anti",
    )


def _find_contaminated(
    docs: DataFrame, items: DataFrame, width: int, threshold: float
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive and threshold in (0, 1]")
    docs = select_key_and_text(docs)
    with steps(docs.sparkSession, "decontamination") as store:
        items = store(
            _build_item_shingle_sets(
                items, width, Fraction(threshold).limit_denominator(10**6)
            )
        )
        candidates = _find_candidate_pairs(docs, items, width, store)
        candidates = store(
            candidates.groupBy(*DOC_KEY).agg(collect_list("item").alias("items"))
        )
        candidate_docs = join_results(docs, candidates, "inner").withColumn(
            "held", _shingles(width, _join_words)
        )
        pairs = candidate_docs.select(*DOC_KEY, "held", explode("items").alias("item"))
        pairs = pairs.join(broadcast_if_small(items.drop("hashes")), "item")
        overlap = F.size(array_intersect("held", "shingles"))
        matches = pairs.where(overlap >= col("needed")).groupBy(*DOC_KEY)
        matches = matches.agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max(overlap / col("size")).alias("containment"),
        )
        return materialize(matches, "contaminated")


def _join_words(*words: Column) -> Column:
    return concat_ws(" ", *words)


def _shingles(width: int, encode) -> Column:
    """Return the text's shingles in order, applying ``encode`` to the words of each."""

    def build_shingles(words: Column) -> Column:
        return transform(
            shingle_starts(words, width),
            lambda start: encode(*shingle_words(words, start, width)),
        )

    return evaluate_once(normalized_words(), build_shingles)


def _build_item_shingle_sets(
    items: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each item's distinct ``shingles``, sorted ``hashes``, ``size``, ``partition`` and ``needed`` overlap."""
    size = F.size("shingles").cast("long")
    set_columns = {
        "item": monotonically_increasing_id(),
        "shingles": array_distinct(_shingles(width, _join_words)),
        "hashes": sort_array(array_distinct(_shingles(width, xxhash64))),
    }
    size_columns = {
        "size": size,
        "partition": ceil(log2(size)),
        "needed": ceil(size * threshold.numerator / threshold.denominator),
    }
    return (
        items.select("item_id", "text")
        .distinct()
        .withColumns(set_columns)
        .where(size > 0)
        .withColumns(size_columns)
        .drop("text")
    )


def _find_candidate_pairs(
    docs: DataFrame, items: DataFrame, width: int, store: Materializer
) -> DataFrame:
    """Return the ``DOC_KEY`` and ``item`` pairs whose sketches overlap enough for a match to be possible."""
    max_missing = col("size") - col("needed")
    min_cutoff = element_at(
        "hashes", least(max_missing + _MIN_HITS, F.size("hashes")).cast("int")
    )
    partitions = items.groupBy("partition").agg(
        F.max(min_cutoff).alias("ceiling"), F.min("needed").alias("least")
    )
    partitions = store(partitions)

    item_sketch = F.filter("hashes", lambda value: value <= col("ceiling"))
    index = items.join(broadcast_if_small(partitions), "partition").withColumn(
        "sketch", item_sketch
    )
    index = store(
        index.select(
            "item",
            (F.size("sketch") - max_missing).alias("hits"),
            explode("sketch").alias("hash"),
        )
    )

    # Sketch a document only for the size partitions it is long enough to match. There is one per power of two.
    words = col("words")
    shingle_count = greatest(F.size(words) - width + 1, lit(1))
    cutoffs = [
        when(shingle_count >= row.least, row.ceiling) for row in partitions.collect()
    ]
    # Filters that Spark infers from a nullable cutoff or an exploded column would tokenize each text again.
    cutoff = coalesce(
        array_max(array(*cutoffs).cast("array<long>")), lit(_MIN_HASH_VALUE)
    )
    doc_sketches = (
        docs.select(*DOC_KEY, normalized_words().alias("words"))
        .withColumn("ceiling", cutoff)
        .withColumn("start", explode(shingle_starts(words, width)))
        .withColumn("hash", xxhash64(*shingle_words(words, col("start"), width)))
        .where("hash <= ceiling")
    )
    hit_counts = (
        doc_sketches.join(broadcast_if_small(index), "hash")
        .groupBy(*DOC_KEY, "item", "hits")
        .count()
    )
    return hit_counts.where("count >= hits").select(*DOC_KEY, "item")
