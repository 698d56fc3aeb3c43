"""SimHash fingerprinting and Hamming-radius search using permuted block tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from farelane.llm.components import connected_components
from farelane.llm.documents import (
    DOC_KEY,
    join_results,
    select_key_and_text,
    normalized_words,
    shingle_starts,
    shingle_words,
    unique_column_name,
)
from farelane.workspace import (
    Materializer,
    broadcast_if_small,
    materialize,
    create_small_dataframe,
    steps,
)

BITS = 64
# Texts that share 80% of their five-word shingles fall within this radius about 90% of the time.
NEAR_COPY_RADIUS = 9
_MAX_WEIGHT = 32
# Batch terms into rows: a row's group lookup and per-bit sum updates cost far more than computing a term's votes.
_TERMS_PER_ROW = 4
_MAX_NESTED_RADIUS = 6
# Each additional unit in a part's share of the radius doubles its table count.
_MAX_SHARE = 4
_BUCKET_KEY = ["mask", "bucket"]


def with_fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` of each full text: equal for identical texts and close for similar ones.

    Terms are shingles of ``width`` lowercase alphanumeric words; a shorter text forms a single term. Each occurrence
    votes for or against every bit according to its hash, weighted by its length because short terms are more common.
    Fingerprints are independent of the rest of the corpus. A tied vote gives a 0 bit, so text that is null or has no
    words gets fingerprint 0.
    """
    return join_results(
        docs,
        materialize(
            fingerprints(select_key_and_text(docs), DOC_KEY, width), "fingerprints"
        ),
    )


def fingerprints(rows: DataFrame, keys: Sequence[str], width: int = 3) -> DataFrame:
    """Return only ``keys`` and ``fingerprint`` (see ``with_fingerprints``). The keys must determine the text."""
    if width < 1:
        raise ValueError("width must be positive")
    words, start = col("words"), col("start")
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms = (
        rows.select(*keys, normalized_words())
        .toDF(*key_aliases, "words")
        .withColumn("start", explode_outer(shingle_starts(words, width)))
        .where(start.isNull() | (start % _TERMS_PER_ROW == 0))
        .withColumns(_term_columns(words, start, width))
    )

    def sum_terms(template: str) -> Column:
        return F.sum(
            expr(" + ".join(template.format(at=i) for i in range(_TERMS_PER_ROW)))
        )

    bit_votes = (
        sum_terms(f"weight_{{at}} * getbit(hash_{{at}}, {bit})").alias(f"for_{bit}")
        for bit in range(BITS)
    )
    votes = terms.groupBy(*key_aliases).agg(
        sum_terms("weight_{at}").alias("weight"), *bit_votes
    )
    bits = (
        f"if(2 * for_{bit} > weight, shiftleft(1L, {bit}), 0L)" for bit in range(BITS)
    )
    fingerprint = aggregate(
        array(*map(expr, bits)),
        lit(0).cast("long"),
        lambda acc, bit: acc.bitwiseOR(bit),
    )
    return votes.select(*key_aliases, fingerprint).toDF(*keys, "fingerprint")


def _term_columns(words: Column, start: Column, width: int) -> dict[str, Column]:
    """Build hash and weight columns for the batch of terms at ``start``. Terms past the end of the text get weight 0.

    Weights are doubles, which sum small integers exactly and need no overflow checks.
    """
    batch_words = shingle_words(words, start, width + _TERMS_PER_ROW - 1)
    columns = {}
    for i in range(_TERMS_PER_ROW):
        term = batch_words[i : i + width]
        weight = least(
            sum(coalesce(octet_length(word), lit(0)) for word in term), lit(_MAX_WEIGHT)
        )
        if i > 0:
            weight = when(term[-1].isNotNull(), weight).otherwise(0)
        columns |= {f"hash_{i}": xxhash64(*term), f"weight_{i}": weight.cast("double")}
    return columns


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - bit_count(left.bitwiseXOR(right)) / BITS


def near_fingerprints(
    docs: DataFrame, radius: int = 3, max_bucket: int = 256
) -> DataFrame:
    """Return ``low``, ``high`` and ``distance`` for each pair of distinct fingerprints at most ``radius`` bits apart.

    The bits are split into ``radius + 3`` blocks, so a pair within the radius matches on three whole blocks. There is
    one table per combination of three, and fingerprints are compared only within its buckets. A bucket with more than
    ``max_bucket`` fingerprints is recursively reindexed on the remaining bits, which avoids an all-pairs comparison
    without missing any pair. Null fingerprints are ignored.

    Above a radius of six, each level would multiply the table count by over a hundred. A single level with fewer block
    combinations is used instead, and large buckets are salted across tasks. This also finds every pair.
    """
    _validate_search_params(radius, max_bucket)
    spark = docs.sparkSession
    with steps(spark, "block-tables") as store:
        pending = store(
            docs.select("fingerprint", lit(0).cast("long").alias("mask"))
            .dropna()
            .distinct()
        )
        if radius > _MAX_NESTED_RADIUS:
            return materialize(
                store(_find_pairs_salted(pending, radius, max_bucket, store)),
                "near-fingerprints",
            )
        masks, pairs = [0], []
        while masks:
            extensions = [
                (mask, extended_mask)
                for mask in masks
                for extended_mask in _extend_mask(mask, radius)
            ]
            tables = broadcast(
                create_small_dataframe(
                    spark, {"mask": "bigint", "wider": "bigint"}, extensions
                )
            )
            entries = pending.join(tables, "mask").select(
                "fingerprint",
                col("wider").alias("mask"),
                expr("fingerprint & wider").alias("bucket"),
            )
            small_buckets, pending = _split_by_bucket_size(
                entries, radius, max_bucket, store
            )
            pairs.append(_pairs_within_radius(small_buckets, radius))
            masks = [row.mask for row in pending.select("mask").distinct().collect()]
        return materialize(
            reduce(DataFrame.union, pairs).distinct(), "near-fingerprints"
        )


def _validate_search_params(radius: int, max_bucket: int) -> None:
    if not 0 <= radius < BITS or max_bucket < 2:
        raise ValueError(f"radius must be below {BITS} and max_bucket at least 2")


def _split_free_bits(mask: int, count: int) -> list[int]:
    """Split the bits not set in ``mask`` into at most ``count`` masks of nearly equal size."""
    free = [
        1 << bit if bit < BITS - 1 else -(1 << bit)
        for bit in range(BITS)
        if not mask >> bit & 1
    ]
    count = min(count, len(free))
    return [
        sum(free[len(free) * i // count : len(free) * (i + 1) // count])
        for i in range(count)
    ]


def _extend_mask(mask: int, radius: int) -> list[int]:
    """Return ``mask`` extended with each combination of all but ``radius`` blocks of its unset bits."""
    blocks = _split_free_bits(mask, radius + 3)
    return [mask + sum(chosen) for chosen in combinations(blocks, len(blocks) - radius)]


def _table_masks(radius: int) -> list[int]:
    """Return the masks for one level of tables. Fingerprints at most ``radius`` bits apart match on at least one.

    For a large radius, the bits are split into parts whose shares sum to ``radius + 1``. By the pigeonhole principle,
    a pair within the radius differs in fewer bits than the share in some part, so each part's tables only need to
    cover that many differences.
    """
    if radius <= _MAX_NESTED_RADIUS:
        return _extend_mask(0, radius)
    parts = _split_free_bits(0, radius // _MAX_SHARE + 1)
    shares = [(radius + 1 + i) // len(parts) for i in range(len(parts))]
    return sorted(
        {
            mask
            for part, share in zip(parts, shares)
            for mask in _covering_masks(part, share)
        }
    )


def _covering_masks(part: int, share: int) -> list[int]:
    """Return masks that each select about half the blocks of ``part``.

    Any set of fewer than ``share`` blocks is entirely excluded by at least one mask. Blocks and masks are numbered
    from 1 to ``2**share - 1``, and a mask includes a block when the bitwise AND of their ids has odd parity. Excluding
    a block is thus one linear equation modulo 2 on the ``share`` bits of the mask id, and a homogeneous system with
    fewer equations than unknowns always has a nonzero solution.
    """
    blocks = _split_free_bits(~part, 2**share - 1)
    return [
        sum(
            block
            for block_id, block in enumerate(blocks, 1)
            if (block_id & mask_id).bit_count() % 2
        )
        for mask_id in range(1, 2**share)
    ]


def _is_first_matching_table(diff_bits: Column, radius: int) -> Column:
    """Check whether this is the first table a pair matches in, to deduplicate pairs found in several tables."""
    matching_masks = (
        when(diff_bits.bitwiseAND(mask) == 0, mask) for mask in _table_masks(radius)
    )
    return coalesce(*matching_masks) == col("mask")


def _is_within_radius(left: Column, right: Column, radius: int) -> Column:
    return (bit_count(left.bitwiseXOR(right)) <= radius) & (left != right)


def _salt_buckets(
    values: DataFrame, masks: list[int], max_bucket: int, store: Materializer
) -> DataFrame:
    """Assign each row a ``bucket`` in every table, salting large buckets into slices of about ``max_bucket`` rows.

    ``slice`` is the row's salt, and ``slices`` lists all salts for its bucket.
    """
    entries = values.withColumn("mask", explode(lit(masks).cast("array<bigint>")))
    entries = entries.withColumn("bucket", expr("fingerprint & mask"))
    large_buckets = store(
        entries.groupBy(_BUCKET_KEY).count().where(col("count") > max_bucket)
    )
    entries = entries.join(broadcast_if_small(large_buckets), _BUCKET_KEY, "left")
    num_slices = ceil(coalesce("count", lit(1)) / max_bucket)
    salt = pmod(xxhash64("fingerprint"), num_slices)
    all_salts = sequence(lit(0), num_slices - 1)
    return entries.withColumns({"slice": salt, "slices": all_salts})


def _find_pairs_salted(
    values: DataFrame, radius: int, max_bucket: int, store: Materializer
) -> DataFrame:
    """Find pairs within ``radius`` using one level of tables, joining each salted slice to its whole bucket."""
    entries = _salt_buckets(
        values.select("fingerprint"), _table_masks(radius), max_bucket, store
    )
    low = entries.select(*_BUCKET_KEY, "slice", col("fingerprint").alias("low"))
    high = entries.select(
        *_BUCKET_KEY, explode("slices").alias("slice"), col("fingerprint").alias("high")
    )
    diff_bits = expr("low ^ high")
    pairs = high.join(low.hint("merge"), [*_BUCKET_KEY, "slice"]).withColumn(
        "distance", bit_count(diff_bits)
    )
    is_close = (col("distance") <= radius) & (col("low") < col("high"))
    return pairs.where(is_close & _is_first_matching_table(diff_bits, radius)).select(
        "low", "high", "distance"
    )


def _split_by_bucket_size(
    entries: DataFrame, radius: int, max_bucket: int, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Split entries into those to compare directly and those to reindex, dropping singleton buckets."""
    bucket_sizes = store(entries.groupBy("mask", "bucket").count().where("count > 1"))
    candidates = store(
        entries.join(broadcast_if_small(bucket_sizes), ["mask", "bucket"])
    )
    needs_reindex = (col("count") > max_bucket) & (BITS - bit_count("mask") > radius)
    return (
        candidates.where(~needs_reindex),
        candidates.where(needs_reindex).select("fingerprint", "mask").distinct(),
    )


def _pairs_within_radius(entries: DataFrame, radius: int) -> DataFrame:
    low, high = (
        entries.select("mask", "bucket", col("fingerprint").alias(side))
        for side in ("low", "high")
    )
    pairs = low.join(high, ["mask", "bucket"]).select(
        "low", "high", expr("bit_count(low ^ high)").alias("distance")
    )
    return pairs.where((col("low") < col("high")) & (col("distance") <= radius))


def fingerprint_classes(
    docs: DataFrame, radius: int = 3, max_bucket: int = 256
) -> DataFrame:
    """Cluster rows whose ``fingerprint`` differs in at most ``radius`` bits, without materializing every edge.

    Adds ``n_links``, the number of other rows within the radius, and ``component_id``, the smallest ``doc_id`` in the
    connected component. Duplicate rows are linked to each other. Both columns are null if the fingerprint is null.

    Edges are counted within pairs of bucket slices, and each fingerprint keeps only the edge to its lowest neighbour.
    These edges form partial components, and a second pass over the tables finds the edges that connect them. Both
    results are exact, so all distinct fingerprints in a bucket are still compared.
    """
    _validate_search_params(radius, max_bucket)
    with steps(docs.sparkSession, "fingerprint-classes") as store:
        values = docs.where(col("fingerprint").isNotNull()).groupBy("fingerprint")
        values = store(
            values.agg(F.count("*").alias("rows"), F.min("doc_id").alias("first"))
        )
        neighbours = store(
            _aggregate_neighbours(
                _join_bucket_slices(values.drop("first"), radius, max_bucket, store),
                radius,
            )
        )
        partial_components = connected_components(
            neighbours.select("node", "lowest"), store
        )
        labelled = neighbours.join(partial_components, "node", "left")
        labelled = store(
            labelled.select(
                col("node").alias("fingerprint"), coalesce("root", "node").alias("root")
            )
        )
        cross_edges = _cross_component_edges(
            _join_bucket_slices(labelled, radius, max_bucket, store), radius
        )
        roots = connected_components(partial_components.union(cross_edges), store)

        nodes = values.withColumnRenamed("fingerprint", "node")
        nodes = nodes.join(neighbours, "node", "left").join(roots, "node", "left")
        nodes = store(nodes.withColumn("root", coalesce("root", "node")))
        classes = nodes.join(
            store(nodes.groupBy("root").agg(F.min("first").alias("component_id"))),
            "root",
        )
        n_links = col("rows") - 1 + coalesce("near_rows", lit(0))
        classes = materialize(
            classes.select("node", n_links.alias("n_links"), "component_id"),
            "fingerprint-classes",
        )

    temp_col = unique_column_name(docs, "found")
    lookup = broadcast_if_small(classes).select(
        struct(*classes.columns).alias(temp_col)
    )
    joined = docs.join(lookup, col("fingerprint") == col(temp_col)["node"], "left")
    return joined.withColumns(
        {name: col(temp_col)[name] for name in ("n_links", "component_id")}
    ).drop(temp_col)


def _join_bucket_slices(
    values: DataFrame, radius: int, max_bucket: int, store: Materializer
) -> DataFrame:
    """Pair each slice with every slice in its bucket, returning their rows as the arrays ``ones`` and ``others``."""
    entries = _salt_buckets(values, _table_masks(radius), max_bucket, store).withColumn(
        "met", explode("slices")
    )
    entries = entries.withColumns(
        {"low": least("slice", "met"), "high": greatest("slice", "met")}
    )
    pair_key = [*_BUCKET_KEY, "low", "high"]
    row = struct(*values.columns)
    aggs = (
        collect_list(when(col("slice") == col(side), row)).alias(f"of_{side}")
        for side in ("low", "high")
    )
    # Repartition first to avoid the sort that partial aggregation before the shuffle would require.
    pairs = (
        entries.select(*pair_key, "slice", *values.columns)
        .repartition(*pair_key)
        .groupBy(pair_key)
        .agg(*aggs)
    )
    pairs = pairs.withColumn("side", explode(array_distinct(array("low", "high"))))
    side_exprs = (
        "if(side = low, of_low, of_high) as ones",
        "if(side = low, of_high, of_low) as others",
    )
    return pairs.selectExpr("mask", *side_exprs)


def _aggregate_neighbours(slice_pairs: DataFrame, radius: int) -> DataFrame:
    """For each fingerprint (``node``) with neighbours, return their total ``near_rows`` and the ``lowest`` one."""
    node = col("node")

    def is_counted(other: Column) -> Column:
        fingerprint = other["fingerprint"]
        return _is_within_radius(node, fingerprint, radius) & _is_first_matching_table(
            node.bitwiseXOR(fingerprint), radius
        )

    # Most entries have no neighbour in their bucket, and primitive arrays are the fastest way to filter them out.
    slice_pairs = slice_pairs.withColumn("plain", col("others.fingerprint"))
    linked = F.filter(
        "ones.fingerprint",
        lambda left: exists(
            "plain", lambda right: _is_within_radius(left, right, radius)
        ),
    )
    matches = slice_pairs.select("mask", "others", explode(linked).alias("node"))
    matches = matches.select(node, F.filter("others", is_counted).alias("near"))
    near_rows = aggregate(
        "near.rows", lit(0).cast("long"), lambda acc, rows: acc + rows
    )
    lowest = array_min("near.fingerprint")
    return matches.groupBy(node).agg(
        F.sum(near_rows).alias("near_rows"), F.min(lowest).alias("lowest")
    )


def _cross_component_edges(slice_pairs: DataFrame, radius: int) -> DataFrame:
    """Return the root pairs of components connected by an edge. Members of the same component are not compared."""

    def is_cross_edge(other: Column) -> Column:
        is_linked = exists(
            "members",
            lambda member: _is_within_radius(member, other["fingerprint"], radius),
        )
        return (other["root"] < col("root")) & is_linked

    components = slice_pairs.withColumn("root", explode(array_distinct("ones.root")))
    components = components.withColumn(
        "members", F.filter("ones", lambda x: x["root"] == col("root"))["fingerprint"]
    )
    return components.select(
        "root",
        explode(array_distinct(F.filter("others", is_cross_edge)["root"])).alias(
            "other"
        ),
    )
