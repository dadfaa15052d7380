"""Frequent item pair mining for market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tabulith.operators.joins import join_salted, join_skewed
from tabulith.operators.ordering import top_k_per_group
from tabulith.runtime import checkpoint_frame, store, union_all

ITEMS_PER_BLOCK = 64
# Maximum number of owners per basket joined to a pair before it is known to be frequent, to limit join fan-out.
EARLY_OWNERS = 8
_PAIR = ["item_a", "item_b"]


def frequent_pairs(
    items_df: DataFrame,
    owners_df: DataFrame,
    min_baskets: int,
    block_size: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return all pairs `item_a < item_b` in at least `min_baskets` baskets, with exact `baskets` and `owners` counts.

    `items_df` has the columns `basket` and `item`, and `owners_df` has `basket` and `owner`. Four optimisations keep
    the cost roughly proportional to the output size:

    - Items below the minimum support cannot be in a frequent pair, so they are pruned first.
    - Two items with `min_baskets` baskets in common still share one after each defers its `min_baskets - 1` largest
      baskets (prefix filtering). An oversized basket therefore generates no candidate pairs; it is only probed for
      candidates from other baskets.
    - Large baskets that do generate candidates are split into blocks, which are distributed across tasks.
    - A basket's first `EARLY_OWNERS` owners are joined in the task that generates its pairs, so pairs are shuffled
      only for aggregation. Remaining owners, and owners of deferred baskets, are joined only to frequent pairs.

    Items are encoded as integer IDs to reduce shuffle size and memory use. Every join on an item, pair or basket can
    be split across tasks, so a hot key cannot overload a single task.
    """
    items_df = checkpoint_frame(items_df.select("basket", "item").distinct())
    frequent_items_df = (
        items_df.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    # Checkpoint so that a retry cannot assign different item IDs.
    item_ids_df = checkpoint_frame(
        frequent_items_df.select("item", monotonically_increasing_id().alias("number"))
    )
    encoded_df = checkpoint_frame(
        join_salted(items_df, item_ids_df, ["item"], "basket").select(
            "basket", col("number").alias("item")
        )
    )

    pairs_df = _count_frequent_pairs(
        encoded_df,
        checkpoint_frame(owners_df.select("basket", "owner").distinct()),
        min_baskets,
        block_size,
    )
    decoded_df = join_skewed(pairs_df, item_ids_df.toDF("one", "item_a"), "item_a")
    decoded_df = join_skewed(decoded_df, item_ids_df.toDF("other", "item_b"), "item_b")
    return decoded_df.selectExpr(
        "least(one, other) AS item_a",
        "greatest(one, other) AS item_b",
        "baskets",
        "owners",
    )


def _count_frequent_pairs(
    items_df: DataFrame, owners_df: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    basket_sizes_df = items_df.groupBy("basket").agg(count("*").alias("size"))
    large_sizes_df = store(basket_sizes_df.filter(col("size") > block_size), "sizes")
    sized_df = checkpoint_frame(
        join_salted(items_df, large_sizes_df, ["basket"], "item", "left")
    )

    large_baskets_df = sized_df.filter(col("size").isNotNull())
    deferred_df = top_k_per_group(
        large_baskets_df, ["item"], [desc("size"), "basket"], min_baskets - 1
    ).select("basket", "item")
    has_deferred = not deferred_df.isEmpty()
    prefix_df = (
        sized_df.join(deferred_df, ["basket", "item"], "left_anti")
        if has_deferred
        else sized_df
    )

    early_owners_df = top_k_per_group(
        owners_df, ["basket"], ["owner"], EARLY_OWNERS
    ).join(large_sizes_df, "basket", "left")
    candidates_df = store(
        _generate_cooccurrences(prefix_df, early_owners_df, block_size), "meetings"
    )
    # Only the first row per basket and pair adds to the basket count; the other rows just contribute owners.
    cooccurrences_df = candidates_df.select(
        *_PAIR, "owner", (col("place") == 1).alias("counts")
    )
    pending_owners_df = candidates_df.filter(col("place") == EARLY_OWNERS).select(
        *_PAIR, "basket"
    )
    if has_deferred:
        deferred_pairs_df = checkpoint_frame(
            _deferred_cooccurrences(
                candidates_df.select(*_PAIR).distinct(), deferred_df, large_baskets_df
            )
        )
        cooccurrences_df = union_all(
            [
                cooccurrences_df,
                deferred_pairs_df.select(*_PAIR, lit(True).alias("counts")),
            ]
        )
        pending_owners_df = pending_owners_df.unionByName(deferred_pairs_df)

    support = count_if("counts").alias("baskets")
    is_frequent = col("baskets") >= min_baskets
    if not pending_owners_df.isEmpty():
        pairs_df = store(
            cooccurrences_df.groupBy(*_PAIR).agg(support).filter(is_frequent), "pairs"
        )
        frequent_pending_df = store(
            join_salted(pending_owners_df, pairs_df, _PAIR, "basket", "left_semi"),
            "meetings",
        )
        pair_owners_df = join_salted(
            frequent_pending_df, owners_df, ["basket"], struct(*_PAIR)
        )
        cooccurrences_df = union_all(
            [cooccurrences_df, pair_owners_df.select(*_PAIR, "owner")]
        )
    return (
        cooccurrences_df.groupBy(*_PAIR)
        .agg(support, count_distinct("owner").alias("owners"))
        .filter(is_frequent)
    )


def _generate_cooccurrences(
    items_df: DataFrame, owners_df: DataFrame, block_size: int
) -> DataFrame:
    """Return one row per basket, item pair and `owner`, with the owner's rank in `place`.

    A basket with no owners produces one row per pair, with a null owner and `place` set to 1.
    """
    num_blocks = ceil(coalesce("size", lit(block_size)) / block_size)
    all_blocks = explode(sequence(lit(0), num_blocks - 1))
    item_block = pmod(xxhash64("item"), num_blocks)
    left_df = items_df.select(
        "basket", all_blocks.alias("block"), col("item").alias("item_a")
    )
    right_df = items_df.select(
        "basket", item_block.alias("block"), col("item").alias("item_b")
    )
    pairs_df = left_df.join(right_df, ["basket", "block"]).filter("item_a < item_b")
    pair_owners_df = pairs_df.join(
        owners_df.withColumn("block", all_blocks), ["basket", "block"], "left"
    )
    return pair_owners_df.select(
        *_PAIR, "basket", "owner", coalesce("place", lit(1)).alias("place")
    )


def _deferred_cooccurrences(
    pairs_df: DataFrame, deferred_df: DataFrame, items_df: DataFrame
) -> DataFrame:
    """For each pair, return the baskets that contain both items and were deferred for at least one of them."""

    def probe_deferred(item_col: str, other_col: str) -> DataFrame:
        other_items_df = items_df.select("basket", col("item").alias(other_col))
        candidates_df = join_salted(
            pairs_df,
            deferred_df.withColumnRenamed("item", item_col),
            [item_col],
            other_col,
        )
        return candidates_df.join(other_items_df, ["basket", other_col], "left_semi")

    return (
        probe_deferred("item_a", "item_b")
        .unionByName(probe_deferred("item_b", "item_a"))
        .distinct()
    )
