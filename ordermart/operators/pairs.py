"""Exact co-occurrence counts for item pairs, without a full self-join of each basket.

This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) with an overlap threshold of two.
An item's primary basket (the ``home`` column) is the largest basket that contains it. Two items
that share several baskets co-occur in at least one that is primary for neither, so candidate
pairs are generated only from non-primary baskets. An item that occurs once is never paired, and
the largest basket, whatever its size, is primary for all its items and yields no pairs. At most
one shared basket per pair is left uncounted, and a lookup join recovers it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    struct,
)

from ordermart.operators.joins import join_groups
from ordermart.session import scratch_table

TILE_SIZE = 64


def find_cooccurring_pairs(
    items_df: DataFrame, min_shared: int = 2, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_shared`` baskets.

    ``items_df`` has one row per ``basket`` and ``item``. It is read several times, so persist it
    first. ``shared`` counts the baskets with both items, and ``baskets_a`` and ``baskets_b`` are
    each item's total basket count.
    """
    if min_shared < 2:
        raise ValueError(
            "min_shared must be at least 2; below that, every pair would qualify"
        )
    candidates_df = (
        _generate_tiled_pairs(_exclude_primary_baskets(items_df), tile_size)
        .groupBy(
            "lesser_item",
            "greater_item",
            "lesser_home",
            "lesser_baskets",
            "greater_baskets",
        )
        .count()
    )
    # No item is in a basket larger than its primary, so only the smaller primary needs a lookup.
    lookup_df = items_df.selectExpr(
        "basket AS lesser_home", "item AS greater_item", "1 AS met_at_home"
    )
    counts_df = candidates_df.join(
        lookup_df, ["lesser_home", "greater_item"], "left"
    ).selectExpr(
        "least(lesser_item, greater_item) AS item_a",
        "greatest(lesser_item, greater_item) AS item_b",
        "count + coalesce(met_at_home, 0) AS shared",
        "if(lesser_item < greater_item, lesser_baskets, greater_baskets) AS baskets_a",
        "if(lesser_item < greater_item, greater_baskets, lesser_baskets) AS baskets_b",
    )
    return counts_df.where(col("shared") >= min_shared)


def _with_basket_size(items_df: DataFrame) -> DataFrame:
    sizes_df = items_df.groupBy("basket").agg(count("*").alias("size"))
    return join_groups(items_df, sizes_df, ["basket"])


def _exclude_primary_baskets(items_df: DataFrame) -> DataFrame:
    primary_df = (
        _with_basket_size(items_df)
        .groupBy("item")
        .agg(F.max(struct("size", "basket")).alias("home"), count("*").alias("baskets"))
        .where("baskets > 1")
    )
    return scratch_table(
        join_groups(items_df, primary_df, ["item"]).where("basket <> home.basket")
    )


def _generate_tiled_pairs(non_primary_df: DataFrame, tile_size: int) -> DataFrame:
    """Pair each basket's items in tiles of about ``tile_size`` squared, spread across tasks."""
    blocks_df = (
        _with_basket_size(non_primary_df)
        .where("size > 1")
        .selectExpr(
            "basket",
            f"ceil(size / {tile_size}) AS blocks",
            "struct(home, item, baskets) AS guest",
        )
        .groupBy(
            "basket", "blocks", expr("pmod(xxhash64(guest.item), blocks) AS block")
        )
        .agg(collect_list("guest").alias("guests"))
    )
    tiles_df = (
        blocks_df.selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
        .groupBy("basket", least("block", "other"), greatest("block", "other"))
        .agg(
            expr("any_value(guests) FILTER (WHERE block <= other) AS across"),
            expr("any_value(guests) FILTER (WHERE block >= other) AS down"),
            expr("every(block = other) AS on_diagonal"),
        )
    )
    return (
        tiles_df.selectExpr("explode(across) AS one", "down", "on_diagonal")
        .selectExpr("one", "explode(down) AS another", "on_diagonal")
        .where("NOT on_diagonal OR one.item < another.item")
        .selectExpr(
            "least(one, another) AS lesser", "greatest(one, another) AS greater"
        )
        .selectExpr(
            "lesser.item AS lesser_item",
            "greater.item AS greater_item",
            "lesser.home.basket AS lesser_home",
            "lesser.baskets AS lesser_baskets",
            "greater.baskets AS greater_baskets",
        )
    )
