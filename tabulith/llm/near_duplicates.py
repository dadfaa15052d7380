"""Cluster near-duplicate documents using LSH over DartMinHash signatures.

Each document is a weighted set of ASCII-lowercased word shingles. A shingle's weight is 1 + floor(log2(count)); with
raw counts, one repeated filler phrase could make two unrelated texts look similar. Two documents are linked if their
weighted Jaccard similarity meets the threshold, and each connected component is a cluster.

1. Compute all signatures in one pass and deduplicate documents with identical weighted sets.
2. Bucket documents by band key. Oversized buckets, caused by boilerplate or many near-duplicates, are not truncated:
   their documents are regrouped by their rarest shingles (prefix filtering), which provably loses no similar pair.
3. Compare each group's members with two pivots instead of pairwise. This connects a group of duplicates in linear time.
4. Compare only the remaining pairs that are still in different clusters and not pruned by the overlap upper bound.

Every comparison is exact and uses the full texts, so there are no false positives. A link is missed only if no band
matches.
"""

import hashlib
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tabulith.llm.arrays import sizes_to_offsets, count_values, fold, row_sums, to_lists
from tabulith.llm.batches import map_texts, iter_slices, to_struct_array, sanitize_text
from tabulith.llm.components import connected_components
from tabulith.llm.darts import dart_minhash_signatures, unit_strips
from tabulith.llm.words import Words
from tabulith.operators.joins import join_salted, with_group_aggregates
from tabulith.operators.ordering import top_k_per_group
from tabulith.runtime import checkpoint_join_keys, store

# Approximate number of members per block when self-joining a group.
BLOCK_SIZE = 256
# Prevents floating-point error from pruning a pair that is exactly at the threshold.
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class DuplicateSettings:
    """Similarity and LSH banding parameters. The defaults miss three in a million pairs at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    rows_per_band: int = 5
    crowded_above: int = 16

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the sizes must be positive."
            )

    @property
    def miss_probability(self) -> float:
        """The probability that two documents exactly at the threshold share no band."""
        return (1 - self.threshold**self.rows_per_band) ** self.bands


def cluster_near_duplicates(
    docs: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Return `doc_id`, `class_id` (the smallest id in the cluster) and `is_representative` for each input row.

    A text shorter than one shingle becomes a single shingle, so null, empty and blank texts form one cluster. Rows with
    the same id count as one document. Rows with a null id are not clustered and get null in both other columns.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    signatures = docs.select(
        "doc_id", _compute_signature(docs, settings).alias("signature")
    )
    signatures = store(signatures.select("doc_id", "signature.*"), "signatures")
    with_id = signatures.filter(col("doc_id").isNotNull())
    buckets = store(
        _find_candidate_buckets(
            top_k_per_group(with_id, ["content"], ["doc_id"], 1), settings
        ),
        "buckets",
    )
    candidates = store(
        buckets.groupBy("doc_id").agg(F.max("crowded").alias("crowded")), "candidates"
    )
    texts = store(
        docs.join(checkpoint_join_keys(candidates), "doc_id").withColumn(
            "text", sanitize_text()
        ),
        "candidate_texts",
    )

    small_buckets = buckets.filter(~col("crowded")).select(
        "key", "doc_id", "size", col("size").alias("overlap")
    )
    small_buckets = small_buckets.join(candidates.toDF("doc_id", "regrouped"), "doc_id")
    groups = small_buckets.unionByName(
        _group_by_prefix_shingles(texts.filter("crowded"), settings)
    )
    groups = store(_assign_pivots(groups, settings), "groups")

    pivot_pairs = store(_pivot_candidate_pairs(groups, settings), "pairs")
    clusters = connected_components(_similar(pivot_pairs, texts, settings))
    remaining_pairs = store(
        _cross_cluster_candidate_pairs(groups, clusters, settings).join(
            pivot_pairs, pivot_pairs.columns, "left_anti"
        ),
        "pairs",
    )
    if not remaining_pairs.isEmpty():
        clusters = connected_components(
            clusters.union(_similar(remaining_pairs, texts, settings))
        )

    with_roots = with_id.select("doc_id", "content").join(
        clusters.toDF("doc_id", "root"), "doc_id", "left"
    )
    clustered = with_group_aggregates(
        with_roots,
        ["content"],
        "doc_id",
        {"class_id": F.min(coalesce("root", "doc_id"))},
    )
    without_id = signatures.filter(col("doc_id").isNull()).select("doc_id")
    result = clustered.select("doc_id", "class_id").unionByName(
        without_id, allowMissingColumns=True
    )
    return result.withColumn("is_representative", col("doc_id") == col("class_id"))


def drop_near_duplicates(
    docs: DataFrame, settings: DuplicateSettings = DuplicateSettings()
) -> DataFrame:
    """Keep one row per cluster, the one with the smallest id. All columns and all rows with a null id are preserved."""
    clusters = cluster_near_duplicates(docs, settings).filter(col("doc_id").isNotNull())
    id_stats = clusters.groupBy("doc_id").agg(
        count("*").alias("rows"), F.max("is_representative").alias("stays")
    )
    duplicates = store(id_stats.filter("rows > 1 OR NOT stays"), "duplicates")
    unique_docs = docs.join(
        checkpoint_join_keys(duplicates.select("doc_id")), "doc_id", "left_anti"
    ).select(docs["*"])
    repeated_ids = duplicates.filter("stays").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_rows = docs.select("doc_id", "text", struct("*").alias("row")).join(
        checkpoint_join_keys(repeated_ids), "doc_id", "left_semi"
    )
    return unique_docs.union(
        top_k_per_group(repeated_rows, ["doc_id"], ["text"], 1).select("row.*")
    )


def _build_weighted_shingle_sets(
    texts: pa.Array, settings: DuplicateSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, their weights, and the per-text offsets."""
    shingles, counts, offsets = count_values(
        *Words(texts).shingles(settings.shingle_words)
    )
    return shingles, 1 + np.log2(counts).astype(np.int64), offsets


def _compute_signature(docs: DataFrame, settings: DuplicateSettings) -> Column:
    """Return a struct column with the weighted set's digest (`content`), total weight (`size`) and LSH band `keys`."""
    n_hashes = settings.bands * settings.rows_per_band

    def hash_batch(texts: pa.Array) -> pa.Array:
        shingles, weights, offsets = _build_weighted_shingle_sets(texts, settings)
        signatures = dart_minhash_signatures(shingles, weights, offsets, n_hashes)
        band_keys = fold(
            signatures.view(np.uint64).reshape(len(texts), settings.bands, -1)
        ).view(np.int64)
        weighted_sets = np.split(
            np.column_stack([shingles.view(np.int64), weights]), offsets[1:-1]
        )
        return to_struct_array(
            content=pa.array(
                [
                    hashlib.blake2b(entries, digest_size=16).digest()
                    for entries in weighted_sets
                ]
            ),
            size=row_sums(weights, offsets),
            keys=to_lists(
                band_keys.ravel(), np.arange(len(texts) + 1) * settings.bands
            ),
        )

    schema = "content binary, size long, keys array<long>"
    return map_texts(docs.sparkSession, hash_batch, schema, bytes_per_row=8 * n_hashes)


def _find_candidate_buckets(
    signatures: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    members = signatures.select(explode("keys").alias("key"), "doc_id", "size")
    collisions = with_group_aggregates(
        members, ["key"], "doc_id", {"members": count("*")}, col("members") > 1
    )
    return collisions.select(
        "key",
        "doc_id",
        "size",
        (col("members") > settings.crowded_above).alias("crowded"),
    )


def _group_by_prefix_shingles(
    texts: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Group documents by each shingle that could be the rarest one shared with a similar document (prefix filtering).

    A shingle is expanded into one item per unit of weight. If an item is the rarest that two documents share, their
    intersection contains only items that are at least as frequent. `overlap` holds this upper bound on its size.
    """

    def expand_shingles(batch: pa.Array) -> pa.Array:
        shingles, weights, offsets = _build_weighted_shingle_sets(batch, settings)
        return to_lists(
            unit_strips(shingles, weights)[0].view(np.int64),
            sizes_to_offsets(weights)[offsets],
        )

    doc_items = texts.select(
        "doc_id",
        map_texts(texts.sparkSession, expand_shingles, "array<long>").alias("items"),
    )
    exploded = doc_items.select(
        "doc_id", "items", size("items").alias("size")
    ).withColumn("key", explode("items"))
    shared_items = with_group_aggregates(
        exploded.drop("items"),
        ["key"],
        "doc_id",
        {"holders": count("*")},
        col("holders") > 1,
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("holders"), "key")
    ranked = shared_items.select(
        "key", "doc_id", "size", row_number().over(frequency_window).alias("overlap")
    )
    in_prefix = col("overlap") >= settings.threshold * col("size") - _TOLERANCE
    return ranked.filter(in_prefix).withColumn("regrouped", lit(False))


def _meets_threshold(
    overlap: Column, sum_of_sizes: Column, settings: DuplicateSettings
) -> Column:
    return (
        overlap * (1 + settings.threshold)
        >= sum_of_sizes * settings.threshold - _TOLERANCE
    )


def _is_core(member: Column, settings: DuplicateSettings) -> Column:
    """Check whether the overlap bound allows an equal-sized match, as it must for the smaller of a similar pair."""
    return _meets_threshold(member["overlap"], 2 * member["size"], settings)


def _may_be_similar(left: Column, right: Column, settings: DuplicateSettings) -> Column:
    return _meets_threshold(
        least(left["overlap"], right["overlap"]), left["size"] + right["size"], settings
    )


def _assign_pivots(groups: DataFrame, settings: DuplicateSettings) -> DataFrame:
    """Return the members that could have a match in their group, along with the group's two pivots.

    The first pivot has the highest overlap-to-size ratio, which puts it at the centre of a set of near-duplicates. The
    second is chosen by hash, in case the first is not a duplicate. LSH buckets whose members were all regrouped are
    dropped.
    """
    members = groups.select(
        "key", "regrouped", struct("doc_id", "size", "overlap").alias("member")
    )
    member = col("member")
    is_core = _is_core(member, settings)
    tiebreaker = xxhash64(member["doc_id"])

    def select_pivot(sort_key: Column) -> Column:
        return F.min(when(is_core, struct(sort_key, tiebreaker, member)))["member"]

    aggregates = {
        "pivots": array_distinct(
            array(
                select_pivot(-member["overlap"] / member["size"]), select_pivot(lit(0))
            )
        ),
        "least_core_size": F.min(when(is_core, member["size"])),
        "members": count("*"),
        "superseded": F.min("regrouped"),
    }
    with_pivots = with_group_aggregates(
        members,
        ["key"],
        member["doc_id"],
        aggregates,
        expr("members > 1 AND NOT superseded"),
    )
    can_match = _meets_threshold(
        member["overlap"], member["size"] + col("least_core_size"), settings
    )
    return with_pivots.filter(can_match).select("key", "members", "member", "pivots")


def _distinct_candidate_pairs(
    rows: DataFrame, left: Column, right: Column, settings: DuplicateSettings
) -> DataFrame:
    ids = left["doc_id"], right["doc_id"]
    candidates = rows.filter(
        (ids[0] != ids[1]) & _may_be_similar(left, right, settings)
    )
    return candidates.select(
        least(*ids).alias("low_id"), greatest(*ids).alias("high_id")
    ).distinct()


def _pivot_candidate_pairs(groups: DataFrame, settings: DuplicateSettings) -> DataFrame:
    return _distinct_candidate_pairs(
        groups.withColumn("pivot", explode("pivots")),
        col("member"),
        col("pivot"),
        settings,
    )


def _cross_cluster_candidate_pairs(
    groups: DataFrame, clusters: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Return the candidate pairs that span different clusters within a group, excluding pairs with its pivots.

    Only members outside the group's largest cluster are on the probe side (`asker`), so that cluster is never joined
    with itself. Non-core members probe only core members. Probes and targets (`partner`) are joined on a grid of
    blocks, which spreads a large group across tasks.
    """
    non_pivots = groups.filter(
        (col("members") > 2) & ~array_contains("pivots", col("member"))
    )
    member_id = col("member.doc_id")
    labelled = non_pivots.join(clusters, member_id == col("node"), "left")
    labelled = store(
        labelled.select("key", "member", coalesce("root", member_id).alias("label")),
        "groups",
    )
    cluster_sizes = labelled.groupBy("key", "label").count()
    group_stats = cluster_sizes.groupBy("key").agg(
        F.max(struct("count", "label")).alias("largest"), count("*").alias("labels")
    )
    members = join_salted(
        labelled, group_stats.filter("labels > 1"), ["key"], member_id
    )

    is_core = _is_core(col("member"), settings)
    is_probe = col("label") != col("largest.label")
    roles = array(
        struct(lit(False).alias("asks"), is_core.alias("to_core")),
        when(is_probe, struct(is_probe.alias("asks"), lit(True).alias("to_core"))),
        when(
            is_probe & is_core,
            struct(is_probe.alias("asks"), lit(False).alias("to_core")),
        ),
    )
    block_counts = {
        "asker_blocks": ceil(count_if("asks") / BLOCK_SIZE),
        "partner_blocks": ceil(count_if(~col("asks")) / BLOCK_SIZE),
    }
    sides = members.select("key", "member", "label", inline(array_compact(roles)))
    sides = with_group_aggregates(
        sides, ["key", "to_core"], member_id, block_counts, least(*block_counts) > 0
    )

    def replicate_across_blocks(
        rows: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        return rows.select(
            "key",
            "to_core",
            struct("member.*", "label").alias(side),
            pmod(xxhash64(member_id), col(f"{side}_blocks")).alias(f"{side}_block"),
            explode(sequence(lit(0), col(f"{other_side}_blocks") - 1)).alias(
                f"{other_side}_block"
            ),
        )

    probes = replicate_across_blocks(sides.filter("asks"), "asker", "partner")
    targets = replicate_across_blocks(sides.filter("NOT asks"), "partner", "asker")
    join_keys = ["key", "to_core", "asker_block", "partner_block"]
    joined = probes.join(targets, join_keys).filter("asker.label <> partner.label")
    return _distinct_candidate_pairs(joined, col("asker"), col("partner"), settings)


def _similar(
    pairs: DataFrame, texts: DataFrame, settings: DuplicateSettings
) -> DataFrame:
    """Return the pairs whose exact weighted Jaccard similarity meets the threshold."""

    def iter_weighted_sets(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in iter_slices(column):
            shingles, weights, offsets = _build_weighted_shingle_sets(chunk, settings)
            yield from (
                (shingles[start:end], weights[start:end])
                for start, end in itertools.pairwise(offsets)
            )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            set_pairs = zip(
                iter_weighted_sets(batch["low_text"]),
                iter_weighted_sets(batch["high_text"]),
            )
            is_similar = (
                np.array([_weighted_jaccard(*low, *high) for low, high in set_pairs])
                >= settings.threshold
            )
            yield batch.select(["low_id", "high_id"]).filter(is_similar)

    texts = texts.select("doc_id", "text")
    text_pairs = join_salted(
        pairs, texts.toDF("high_id", "high_text"), ["high_id"], "low_id"
    )
    text_pairs = join_salted(
        text_pairs, texts.toDF("low_id", "low_text"), ["low_id"], "high_id"
    )
    return store(
        text_pairs.mapInArrow(verify_pairs, "low_id long, high_id long"), "links"
    )


def _weighted_jaccard(
    shingles: np.ndarray,
    weights: np.ndarray,
    other_shingles: np.ndarray,
    other_weights: np.ndarray,
) -> float:
    indices = other_shingles.searchsorted(shingles).clip(max=len(other_shingles) - 1)
    intersection = np.minimum(weights, other_weights[indices]).sum(
        where=other_shingles[indices] == shingles
    )
    return intersection / (weights.sum() + other_weights.sum() - intersection)
