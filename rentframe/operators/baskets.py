"""Market basket analysis: find item pairs that co-occur in at least two baskets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)

from rentframe.operators.joins import join_lookup
from rentframe.session import shuffle_partitions
from rentframe.sources.scratch import pin

DEFAULT_BLOCK_SIZE = 64
# The column suffix of each side of a pair, with the item column of the opposite side.
PAIR_SIDES = (("a", "item_b"), ("b", "item_a"))


def find_frequent_pairs(
    entries: DataFrame,
    basket_columns: Sequence[str],
    item_column: str,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Return pairs with ``item_a`` < ``item_b``, the number of ``baskets`` containing both, and their ``lift``.

    Baskets of up to ``block_size`` items are expanded into pairs directly. Larger ones are pruned first: each
    item is excluded from its largest basket. A pair that shares two baskets is still generated from the smaller
    one, and a lookup adds back the co-occurrence that may have been missed. A single huge basket therefore
    generates no pairs at all, and the counts stay exact.
    """
    entries = pin(
        entries.select(
            struct(*basket_columns).alias("basket"), col(item_column).alias("item")
        ).distinct()
    )
    basket_sizes = entries.groupBy("basket").agg(count("*").alias("size"))
    basket_count, max_size = basket_sizes.agg(
        count("*"), coalesce(F.max("size"), lit(0))
    ).first()

    if max_size <= block_size:
        pairs = _count(_generate_small_basket_pairs(entries))
    else:
        pairs = _count_pairs_with_large_baskets(
            entries, pin(basket_sizes.where(col("size") > block_size)), block_size
        )

    pairs = frequent_pairs = pin(pairs.where("baskets >= 2"))
    for side, other_column in PAIR_SIDES:
        item_counts = (
            entries.groupBy("item").count().toDF(f"item_{side}", f"baskets_{side}")
        )
        pairs = join_lookup(
            pairs,
            item_counts,
            f"item_{side}",
            spread_by=other_column,
            keys_like=frequent_pairs,
        )
    lift = (
        col("baskets")
        * float(basket_count)
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return pairs.select("item_a", "item_b", "baskets", lift.alias("lift"))


def _count_pairs_with_large_baskets(
    entries: DataFrame, large_baskets: DataFrame, block_size: int
) -> DataFrame:
    small_entries = join_lookup(
        entries, large_baskets, "basket", "left_anti", spread_by="item"
    )
    large_entries = pin(join_lookup(entries, large_baskets, "basket", spread_by="item"))
    excluded = pin(
        large_entries.groupBy("item").agg(
            F.max(struct("size", "basket")).alias("sat_out")
        )
    )
    pruned = large_entries.join(
        excluded.select("item", "sat_out.basket"), ["item", "basket"], "left_anti"
    )
    pairs = candidates = pin(
        _count(
            _generate_small_basket_pairs(small_entries).union(
                _generate_large_basket_pairs(pruned, block_size)
            )
        )
    )

    for side, other_column in PAIR_SIDES:
        excluded_lookup = excluded.toDF(f"item_{side}", f"out_{side}")
        pairs = join_lookup(
            pairs,
            excluded_lookup,
            f"item_{side}",
            "left",
            spread_by=other_column,
            keys_like=candidates,
        )
    # Only the smaller of the two excluded baskets can also contain the other item.
    missed_entry = expr(
        "struct(least(out_a, out_b).basket AS basket, if(out_a <= out_b, item_b, item_a) AS item)"
    )
    both_excluded = expr("out_a IS NOT NULL AND out_b IS NOT NULL")
    corrected = (
        pairs.where(both_excluded)
        .join(
            large_entries.selectExpr("struct(basket, item) AS entry"),
            missed_entry == col("entry"),
            "left",
        )
        .selectExpr("item_a", "item_b", "baskets + int(entry IS NOT NULL) AS baskets")
    )
    return pairs.where(~both_excluded).select(*candidates.columns).union(corrected)


def _generate_small_basket_pairs(entries: DataFrame) -> DataFrame:
    """Generate item pairs for baskets that are known to fit in one block."""
    baskets = entries.groupBy("basket").agg(collect_list("item").alias("items"))
    return _explode_pairs(baskets.selectExpr("items", "items AS partners"))


def _generate_large_basket_pairs(entries: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs for large baskets by hashing items into blocks and partitioning the work by block pair."""
    blocks = pin(
        entries.withColumn("blocks", ceil(col("size") / block_size))
        .groupBy("basket", "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(collect_list("item").alias("items"))
    )
    all_block_ids = "explode(sequence(0, blocks - 1))"
    join_keys = ["basket", "own", "other"]
    left = blocks.selectExpr(
        "basket", "block AS own", f"{all_block_ids} AS other", "items"
    )
    right = blocks.selectExpr(
        "basket", f"{all_block_ids} AS own", "block AS other", "items AS partners"
    )
    return _explode_pairs(
        left.join(right.hint("merge"), join_keys).repartition(
            shuffle_partitions(blocks.sparkSession), *join_keys
        )
    )


def _explode_pairs(block_pairs: DataFrame) -> DataFrame:
    exploded = block_pairs.select(explode("items").alias("item_a"), "partners")
    return exploded.select("item_a", explode("partners").alias("item_b")).where(
        "item_a < item_b"
    )


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets"))
