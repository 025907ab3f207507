"""Co-purchased product pairs and analysis of the co-purchase graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from ordermart.operators.graphs import find_connected_components, pagerank
from ordermart.operators.joins import join_groups
from ordermart.operators.pairs import find_cooccurring_pairs
from ordermart.session import scratch_table
from ordermart.warehouse.star import Star

# Minimum shared orders for an edge; a single co-occurrence is treated as noise.
MIN_SHARED_ORDERS = 2


def build_product_baskets(star: Star) -> DataFrame:
    """Materialize the distinct products (``item``) of each sale (``basket``) for reuse."""
    return scratch_table(
        star.sales().orders("product_id").toDF("basket", "item"), "baskets"
    )


def products_bought_together(
    star: Star, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Return co-purchased product pairs with their lift (observed / expected co-occurrence)."""
    basket_items = build_product_baskets(star)
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    lift = col("shared") / col("baskets_a") * basket_count / col("baskets_b")
    return find_cooccurring_pairs(basket_items, min_orders).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("shared").alias("pair_orders"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        lift.alias("lift"),
    )


def compute_product_components(
    star: Star, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Assign each sold product to a connected component, labelled by its smallest product id."""
    basket_items = build_product_baskets(star)
    roots = find_connected_components(
        find_cooccurring_pairs(basket_items, min_orders).select("item_a", "item_b")
    )
    component_sizes = roots.groupBy("root").agg((count("*") + 1).alias("family_size"))
    root_nodes = component_sizes.withColumn("node", col("root"))
    connected_nodes = join_groups(roots, component_sizes, ["root"]).unionByName(
        root_nodes
    )
    products = basket_items.selectExpr("item AS node").distinct()
    return products.join(connected_nodes, "node", "left").selectExpr(
        "node AS product_id",
        "coalesce(root, node) AS family_id",
        "coalesce(family_size, 1) AS family_size",
    )


def compute_product_pagerank(
    star: Star, min_orders: int = MIN_SHARED_ORDERS
) -> DataFrame:
    """Compute PageRank for each connected product, weighting edges by shared order count."""
    edges = find_cooccurring_pairs(build_product_baskets(star), min_orders).select(
        "item_a", "item_b", "shared"
    )
    return pagerank(edges).toDF("product_id", "link_count", "score")
