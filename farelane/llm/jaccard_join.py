"""An exact Jaccard self-join on word shingles, pruned with a token-group matrix.

1. Deduplicate identical shingle sets so that each is processed once.
2. Partition similar sets into groups: a set joins a leader's group once the pair is verified to match.
3. Build a matrix with a cell per shingle (token) in the union of each group's sets. Prefix filtering indexes only
   enough of each set's rarest tokens to avoid false negatives, so ubiquitous tokens generate no candidates.
4. Probe the matrix with a set's rarest tokens to bound its overlap with any member of each other group.
5. Expand only the groups whose upper bound meets the threshold. Compare the set exactly with the members that pass
   the positional filter: they share a token early enough in both token lists for a match to be possible.

A large cluster of near duplicates forms one group, and thus one matrix column, avoiding an all-pairs comparison.
Only the optional link count compares all distinct sets in a similarity class, block by block.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from farelane.llm import tokens
from farelane.llm.components import connected_components
from farelane.llm.documents import (
    DOC_KEY,
    join_results,
    select_key_and_text,
    unique_column_name,
)
from farelane.llm.tasks import Batches, sum_over_partitions
from farelane.workspace import Materializer, broadcast_if_small, materialize, steps

COUNTERS = 1 << 24

# Sets that share the three tokens after any of six boundaries on the hash ring are candidates for the same group.
_BAND_BOUNDARIES = np.array([2**64 * band // 6 for band in range(6)], np.uint64)
_BAND_TOKENS = 3
# To tighten the bound, prefixes exceed the minimum required for exact results by two tokens plus 2% of the set size.
# Only rare tokens are added: a frequent one would pair up all documents that mostly consist of the same template.
_SPARE_TOKENS, _SPARE_DIVISOR = 2, 50
_RARE_TOKEN_THRESHOLD = 8
# Block sizes for link counting: approximate sets per block, and tokens processed at a time.
_BLOCK_SETS, _BLOCK_TOKENS = 1024, 2048


def similarity_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    counters: int = COUNTERS,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``, and label the components.

    Shingles are ``width`` consecutive words, with A-Z lowercased, compared by 64-bit hash. A shorter text forms a
    single shingle. Adds ``n_shingles`` (distinct count) and ``component_id``, the component's smallest ``doc_id``.
    ``count_links`` also adds ``n_links``, the exact number of other rows linked to each row, including duplicates.

    A text that is null or has no words yields an empty set and no links. Documents with a null id are linked as
    usual, and ``component_id`` is null only if every id in the component is null. ``counters`` sizes the table that
    estimates shingle frequencies; a larger value improves pruning on a large corpus without changing the result.
    """
    return join_results(
        docs,
        _compute_similarity_classes(docs, width, threshold, counters, count_links).drop(
            "rows", "is_first"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, counters: int = COUNTERS
) -> DataFrame:
    """Keep one unchanged row per ``similarity_classes`` component, choosing the smallest id with nulls last.

    Documents with no words are all kept, except that rows with the same id and text are always deduplicated.
    """
    count_col = unique_column_name(docs, "rows")
    canonical_keys = (
        _compute_similarity_classes(docs, width, threshold, counters)
        .where("is_first")
        .select(*DOC_KEY, col("rows").alias(count_col))
    )
    canonical_docs = join_results(docs, canonical_keys, "inner")
    deduplicated = canonical_docs.where(col(count_col) > 1).dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        canonical_docs.where(col(count_col) == 1)
        .unionByName(deduplicated)
        .drop(count_col)
    )


@dataclass(frozen=True)
class _JaccardThreshold:
    """Jaccard threshold checks and prefix lengths, in integer arithmetic so rounding never drops a borderline pair."""

    width: int
    threshold: Fraction

    def shingle_sets(self, texts: tokens.Texts) -> tokens.RaggedArray:
        return tokens.distinct(
            tokens.shingle_hashes(tokens.word_hashes(texts.lower()), self.width)
        )

    def is_reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def probed(self, size: int, rare: int) -> int:
        """Return the probe prefix length: how many of its rarest tokens a set looks up to find all smaller matches."""
        return self._prefix(
            size, rare, self.threshold.numerator, self.threshold.denominator
        )

    def entered(self, size: int, rare: int) -> int:
        """Return the index prefix length, which is shorter because matching a larger set requires more overlap."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return self._prefix(size, rare, 2 * numerator, numerator + denominator)

    @staticmethod
    def _prefix(
        size: int, rare: int, overlap_numerator: int, overlap_denominator: int
    ) -> int:
        min_length = min(
            size,
            size * (overlap_denominator - overlap_numerator) // overlap_denominator + 1,
        )
        return max(
            min_length, min(rare, min_length + _SPARE_TOKENS + size // _SPARE_DIVISOR)
        )


def _compute_similarity_classes(
    docs: DataFrame,
    width: int,
    threshold: float,
    counters: int,
    count_links: bool = False,
) -> DataFrame:
    """Return the row count (``rows``), ``n_shingles``, ``component_id`` and ``is_first`` flag for each ``DOC_KEY``."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive and threshold in (0, 1]")
    docs = select_key_and_text(docs)
    similarity = _JaccardThreshold(width, Fraction(threshold).limit_denominator(10**6))
    with steps(docs.sparkSession, "jaccard-join") as store:
        with steps(docs.sparkSession, "summaries") as store_temp:
            signatures = store_temp(_build_set_signatures(docs, similarity, counters))
            members = store(
                signatures.groupBy(*DOC_KEY, "digest", "size").agg(
                    count("*").alias("rows")
                )
            )
            representative = first(
                struct(*DOC_KEY, "size", "bands", "rarest", "entered", "rare")
            ).alias("example")
            sets = (
                signatures.where("size > 0")
                .groupBy("digest")
                .agg(representative, count("*").alias("copies"))
            )
            sets = store(
                sets.select(
                    monotonically_increasing_id().alias("node"),
                    "digest",
                    "copies",
                    "example.*",
                )
            )

        groups = connected_components(
            _verified(_leader_pairs(sets, store), sets, docs, similarity, store), store
        )
        grouped_sets = sets.join(broadcast_if_small(groups), "node", "left").withColumn(
            "root", coalesce("root", "node")
        )
        cross_group_edges = _verified(
            _cross_group_candidates(grouped_sets, groups, similarity, store),
            sets,
            docs,
            similarity,
            store,
        )
        roots = connected_components(groups.union(cross_group_edges), store)

        set_components = store(
            sets.join(roots, "node", "left").select(
                "digest", coalesce("root", "node").alias("root")
            )
        )
        if count_links:
            set_components = store(
                _count_links(
                    sets.join(set_components, "digest"), docs, similarity, store
                )
            )
        members = store(members.join(set_components, "digest", "left"))
        sort_key = struct(col("doc_id").isNull().alias("lacks_id"), *DOC_KEY)
        canonical_keys = store(
            members.groupBy("root").agg(F.min(sort_key).alias("first"))
        )
        canonical_key = coalesce("first", sort_key)
        classes = members.join(canonical_keys, "root", "left").select(
            *DOC_KEY,
            "rows",
            col("size").alias("n_shingles"),
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == sort_key).alias("is_first"),
            *([coalesce("n_links", lit(0)).alias("n_links")] if count_links else []),
        )
        return materialize(classes, "similarity-classes")


def _build_set_signatures(
    docs: DataFrame, similarity: _JaccardThreshold, counters: int
) -> DataFrame:
    """Compute each set's ``size``, ``digest``, ``bands`` and ``rarest`` tokens; the first ``entered`` are indexed.

    ``rare`` is the number of the set's tokens with a low estimated document frequency.
    """

    def bucket_indices(hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(counters)).view(np.int64)

    def count_shingles(batches: Batches, bucket_counts: np.ndarray) -> None:
        for _, texts in tokens.chunks(batches):
            np.add.at(
                bucket_counts,
                bucket_indices(similarity.shingle_sets(texts).values),
                np.float32(1),
            )

    # Any global token order gives exact results, so hash collisions and clipping counts to 16 bits are safe.
    frequencies = sum_over_partitions(docs, count_shingles, counters, np.float32)
    frequencies -= frequencies.min()
    frequencies = frequencies.clip(max=2**16 - 1, out=frequencies).astype(np.uint16)
    broadcast_frequencies = docs.sparkSession.sparkContext.broadcast(frequencies)
    # A counter stays close to the median unless one of its tokens appears in many sets.
    max_rare_frequency = 2 * int(np.median(frequencies)) + _RARE_TOKEN_THRESHOLD

    def compute_signatures(batches: Batches) -> Batches:
        for batch, texts in tokens.chunks(batches):
            sets = similarity.shingle_sets(texts)
            counts = sets._replace(
                values=broadcast_frequencies.value[bucket_indices(sets.values)]
            )
            digests = []
            bands = []
            prefixes = []
            index_lengths = []
            rare_counts = []
            for hashes, token_counts in zip(sets.lists(), counts.lists()):
                digests.append(xxhash.xxh3_128_digest(hashes))
                bands.append(_band_hashes(hashes).view(np.int64))
                # A stable sort breaks frequency ties by hash, keeping the token order consistent across sets.
                order = np.argsort(token_counts, kind="stable")
                rare_count = np.count_nonzero(token_counts <= max_rare_frequency)
                prefixes.append(
                    hashes[order[: similarity.probed(len(hashes), rare_count)]].view(
                        np.int64
                    )
                )
                index_lengths.append(similarity.entered(len(hashes), rare_count))
                rare_counts.append(rare_count)
            lengths = {
                "entered": pa.array(index_lengths, "int32"),
                "rare": pa.array(rare_counts, "int32"),
            }
            yield tokens.replace_text_with_arrays(
                batch,
                size=sets.sizes(),
                digest=digests,
                bands=bands,
                rarest=prefixes,
                **lengths,
            )

    signature_schema = "size long, digest binary, bands array<long>, rarest array<long>, entered int, rare int"
    return docs.mapInArrow(
        compute_signatures,
        f"{docs.select(*DOC_KEY).schema.toDDL()}, {signature_schema}",
    )


def _band_hashes(sorted_hashes: np.ndarray) -> np.ndarray:
    if not len(sorted_hashes):
        return sorted_hashes
    band_indices = np.searchsorted(sorted_hashes, _BAND_BOUNDARIES)[
        :, None
    ] + np.arange(_BAND_TOKENS)
    return sorted_hashes.take(band_indices, mode="wrap").sum(axis=1)


def _leader_pairs(sets: DataFrame, store: Materializer) -> DataFrame:
    """Pair each set with its centres and one leader per band: the band's most duplicated set, likely the original."""
    banded = sets.select("node", "copies", explode("bands").alias("band"))
    leader = max_by("node", col("copies") + xxhash64("node", "band") / 2.0**65)
    leaders = store(
        banded.groupBy("band")
        .agg(leader.alias("other"), count("*").alias("sets"))
        .where("sets > 1")
    )
    pairs = (
        banded.join(leaders, "band")
        .select("node", "other")
        .union(_centre_pairs(sets, store))
    )
    return pairs.where("node != other").distinct()


def _centre_pairs(sets: DataFrame, store: Materializer) -> DataFrame:
    """Pair each set with the centres of the first and last frequent tokens in its index prefix, if it has any.

    A token's centre is the set with the fewest rare tokens among those that index it. Banding misses a fixed fraction
    of every near-duplicate cluster, and each missed set would otherwise be paired with its whole cluster in the matrix.
    """
    entries = sets.where("rare < entered").select(
        "node", "copies", "rare", "entered", _explode_prefix_tokens()
    )
    entries = entries.where("at >= rare")
    centre = min_by("node", struct("rare", "at", -col("copies"), "node"))
    centres = store(
        entries.groupBy("token")
        .agg(centre.alias("other"), count("*").alias("sets"))
        .where("sets > 1")
    )
    return (
        entries.where("at in (rare, entered - 1)")
        .join(centres, "token")
        .select("node", "other")
    )


def _explode_prefix_tokens() -> Column:
    return posexplode(F.slice("rarest", 1, "entered")).alias("at", "token")


def _build_token_group_matrix(
    grouped_sets: DataFrame, groups: DataFrame, store: Materializer
) -> DataFrame:
    """For each ``token`` and ``group``, return the size range and maximum unindexed length of the members indexing it.

    ``room`` is their maximum suffix length starting at this token, and ``share`` is their fraction of the group.
    """
    entries = grouped_sets.join(
        broadcast_if_small(store(groups.groupBy("root").count())), "root", "left"
    )
    entries = entries.select("*", _explode_prefix_tokens()).select(
        "token",
        col("root").alias("group"),
        col("size").alias("smallest"),
        col("size").alias("largest"),
        (col("size") - col("entered")).alias("left_out"),
        (col("size") - col("at")).alias("room"),
        (1 / (coalesce("count", lit(0)) + 1)).alias("share"),
        col("count").isNull().alias("is_alone"),
    )
    group_cells = entries.where("not is_alone").groupBy("token", "group")
    group_cells = group_cells.agg(
        F.min("smallest"),
        F.max("largest"),
        F.max("left_out"),
        F.max("room"),
        F.sum("share"),
    )
    # Most groups are singletons, which need no aggregation and can skip the shuffle.
    return entries.where("is_alone").drop("is_alone").union(group_cells)


def _cross_group_candidates(
    grouped_sets: DataFrame,
    groups: DataFrame,
    similarity: _JaccardThreshold,
    store: Materializer,
) -> DataFrame:
    """Pair each set with candidate matches of equal or smaller size in other groups."""
    size = col("size")
    min_size = col("smallest")
    max_size = col("largest")
    probes = grouped_sets.select(
        "node",
        "root",
        size,
        (size - F.size("rarest")).alias("unprobed"),
        posexplode("rarest").alias("at", "token"),
    )
    size_filter = (min_size <= size) & similarity.is_reached(max_size, size, max_size)
    hits = probes.join(
        _build_token_group_matrix(grouped_sets, groups, store), "token"
    ).where(size_filter & (col("root") != col("group")))
    # Shared tokens that produced no hit lie beyond one of the two prefixes, and none precedes the first hit.
    overlap_bound = least(
        count("*") + greatest("unprobed", F.max("left_out")),
        size - F.min("at"),
        F.max(max_size),
    )
    # In a matching pair, both suffixes starting at the first shared token must be long enough for the whole overlap.
    suffix_length = least(size - col("at"), "room")
    positional_filter = similarity.is_reached(
        suffix_length, size, greatest(min_size, suffix_length)
    )
    bounds = hits.groupBy("node", size, "unprobed", "group").agg(
        overlap_bound.alias("bound"),
        F.min(min_size).alias("smallest"),
        F.max(when(positional_filter, col("at") + 1)).alias("early"),
        F.sum(when(positional_filter, col("share"))).alias("share"),
    )
    is_candidate = similarity.is_reached(
        col("bound"), size, greatest(min_size, "bound")
    )
    candidate_groups = store(bounds.where(is_candidate & col("early").isNotNull()))

    other_size = col("other_size")
    members = grouped_sets.withColumnsRenamed(
        {"root": "group", "node": "other", "size": "other_size"}
    )
    members = members.select("group", "other", other_size, "rarest", "entered")
    # Join members on the leading tokens only if that yields fewer rows, duplicates included, than the whole group.
    selective_groups = candidate_groups.where("share < 1")
    postings = members.join(selective_groups, "group", "left_semi").select(
        "group", "other", other_size, _explode_prefix_tokens()
    )
    postings = postings.withColumn("room", other_size - col("at")).drop("at")
    prefix_probes = selective_groups.join(grouped_sets.select("node", "rarest"), "node")
    prefix_probes = prefix_probes.select(
        *selective_groups.columns,
        posexplode(F.slice("rarest", 1, "early")).alias("at", "token"),
    )
    token_matches = prefix_probes.join(postings, ["group", "token"]).withColumn(
        "bound", least("bound", suffix_length)
    )
    pair_columns = ["node", "other", size, other_size, "bound"]
    pairs = (
        candidate_groups.where("share >= 1")
        .join(members, "group")
        .select(pair_columns)
        .union(token_matches.select(pair_columns))
    )
    pairs = pairs.where(
        (other_size <= size)
        & similarity.is_reached(least("bound", other_size), size, other_size)
    )
    return pairs.select("node", "other").distinct()


def _verified(
    pairs: DataFrame,
    sets: DataFrame,
    docs: DataFrame,
    similarity: _JaccardThreshold,
    store: Materializer,
) -> DataFrame:
    """Return the (``node``, ``other``) pairs that meet the threshold. Only candidate sets are fully materialized."""
    pairs = store(pairs.select("node", "other"))
    candidate_nodes = pairs.select(
        explode(array("node", "other")).alias("node")
    ).distinct()
    shingle_sets = _load_shingle_sets(
        sets.join(candidate_nodes, "node"), docs, similarity, store
    )
    paired_sets = pairs.join(shingle_sets, "node").join(
        shingle_sets.toDF("other", "other_shingles"), "other"
    )
    set_columns = (
        array_intersect("shingles", "other_shingles"),
        "shingles",
        "other_shingles",
    )
    return paired_sets.where(
        similarity.is_reached(*(F.size(column).cast("long") for column in set_columns))
    ).select("node", "other")


def _load_shingle_sets(
    sets: DataFrame, docs: DataFrame, similarity: _JaccardThreshold, store: Materializer
) -> DataFrame:
    """Return the ``node`` and full ``shingles`` array of each given set."""

    def compute_shingles(batches: Batches) -> Batches:
        for batch, batch_texts in tokens.chunks(batches):
            yield tokens.replace_text_with_arrays(
                batch, shingles=similarity.shingle_sets(batch_texts).to_arrow()
            )

    texts = (
        join_results(docs, store(sets.select(*DOC_KEY, "node")), "inner")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return store(texts.mapInArrow(compute_shingles, "node long, shingles array<long>"))


def _count_links(
    sets: DataFrame, docs: DataFrame, similarity: _JaccardThreshold, store: Materializer
) -> DataFrame:
    """Return each set's ``digest``, ``root`` and ``n_links``, comparing a component's block pairs once, in parallel.

    Sets are delta-encoded for the shuffle: ``changes`` holds the few tokens that differ from the component's root.
    """
    sets = store(sets.select(*DOC_KEY, "node", "root", "digest", "size", "copies"))
    clustered_sets = store(
        sets.join(
            broadcast_if_small(store(sets.groupBy("root").count().where("count > 1"))),
            "root",
        )
    )
    shingle_sets = _load_shingle_sets(clustered_sets, docs, similarity, store)
    root_sets = shingle_sets.toDF("root", "of_root").join(
        clustered_sets.where("node = root"), "root", "left_semi"
    )
    delta = concat(
        array_except("shingles", "of_root"), array_except("of_root", "shingles")
    )
    encoded_sets = clustered_sets.join(shingle_sets.hint("merge"), "node").join(
        root_sets.hint("merge"), "root"
    )
    encoded_sets = store(
        encoded_sets.select(
            "root", "count", "node", "size", "copies", delta.alias("changes")
        )
    )
    block_count = ceil(col("count") / _BLOCK_SETS)
    blocked_sets = encoded_sets.withColumn("block", pmod(xxhash64("node"), block_count))
    blocked_sets = blocked_sets.withColumn(
        "other", explode(sequence(lit(0), block_count - 1))
    )
    blocked_sets = blocked_sets.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )

    def count_block_links(key: tuple, block_pair: pa.Table) -> pa.Table:
        sides = [
            block_pair.filter(block_pair["block"].to_numpy() == block.as_py())
            for block in key[1:]
        ]
        nodes, sizes, copies = (
            [side[name].to_numpy() for side in sides]
            for name in ("node", "size", "copies")
        )
        overlaps = (
            sizes[0][:, None]
            + sizes[1]
            - _symmetric_difference_sizes(*(side["changes"] for side in sides))
        ) // 2
        adjacency = similarity.is_reached(overlaps, sizes[0][:, None], sizes[1])
        if key[1] == key[2]:
            adjacency = np.triu(adjacency, 1)
        return pa.table(
            {
                "node": np.hstack(nodes),
                "near": np.hstack([adjacency @ copies[1], copies[0] @ adjacency]),
            }
        )

    link_counts = blocked_sets.groupBy("root", "low", "high").applyInArrow(
        count_block_links, "node long, near long"
    )
    link_counts = link_counts.groupBy("node").agg(F.sum("near").alias("near"))
    n_links = col("copies") - 1 + coalesce("near", lit(0))
    return sets.join(link_counts, "node", "left").select(
        "digest", "root", n_links.alias("n_links")
    )


def _symmetric_difference_sizes(
    left: pa.ChunkedArray, right: pa.ChunkedArray
) -> np.ndarray:
    """Return the pairwise symmetric difference sizes between the token lists in ``left`` and ``right``."""
    token_lists = pa.chunked_array(left.chunks + right.chunks).combine_chunks()
    left_count = len(left)
    sizes = token_lists.value_lengths().to_numpy().astype(np.int64)
    rows = np.arange(len(sizes)).repeat(sizes)
    values = token_lists.flatten().to_numpy()
    shared_tokens = np.intersect1d(
        values[rows < left_count], values[rows >= left_count]
    )
    is_shared = np.isin(values, shared_tokens)
    rows = rows[is_shared]
    columns = np.searchsorted(shared_tokens, values[is_shared])
    differences = sizes[:left_count, None] + sizes[left_count:]
    for block_start in range(0, len(shared_tokens), _BLOCK_TOKENS):
        incidence = np.zeros(
            (len(sizes), min(_BLOCK_TOKENS, len(shared_tokens) - block_start)),
            np.float32,
        )
        in_block = (columns >= block_start) & (columns < block_start + _BLOCK_TOKENS)
        incidence[rows[in_block], columns[in_block] - block_start] = 1
        differences -= 2 * (incidence[:left_count] @ incidence[left_count:].T).astype(
            np.int64
        )
    return differences
