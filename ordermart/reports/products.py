"""Sales performance reports by product, seller and category hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, when

from ordermart.functions.money import coalesce_zero, percent, total
from ordermart.functions.orders import has_valid_score
from ordermart.operators.graphs import find_ancestors
from ordermart.operators.ordering import (
    GroupWindow,
    group_sum,
    group_row_number,
    running_sum,
)
from ordermart.operators.ranks import with_dense_rank
from ordermart.schemas import TOTAL
from ordermart.warehouse.star import LiveStar, Star


def top_products_by_category(star: Star, top: int = 3) -> DataFrame:
    """Return products in the first ``top`` revenue ranks of each category. Ties share a rank."""
    products = star.sales().totals(
        "category_english", "product_id", total_revenue=col("price"), units_sold=lit(1)
    )
    top_products = with_dense_rank(
        products, ["category_english"], "total_revenue", "rank_in_category", top
    )
    return top_products.orderBy("category_english", "rank_in_category", "product_id")


def compute_product_revenue_pareto(star: Star) -> DataFrame:
    """Rank all products by revenue and compute the cumulative share of the total."""
    products = star.sales().totals("product_id", revenue=coalesce("price", lit(0)))
    revenue = col("revenue")
    ranked_products = GroupWindow(
        group_by=[], order_by=[revenue.desc(), "product_id"]
    ).add(
        products,
        revenue_rank=group_row_number(),
        so_far=running_sum(revenue),
        overall=group_sum(revenue),
    )
    running_total = col("so_far").cast(TOTAL)
    return ranked_products.select(
        "product_id",
        "revenue",
        "revenue_rank",
        running_total.alias("cumulative_revenue"),
        percent(running_total, col("overall").cast(TOTAL), 2).alias("cumulative_pct"),
    )


def compute_seller_scorecard(star: Star, sellers: DataFrame) -> DataFrame:
    """Compute each seller's sales, late rate, review score and revenue rank within their state.

    ``sellers`` is the seller dimension. The late rate and mean review score count each of a
    seller's orders once.
    """
    seller_orders = star.sales().orders(
        "seller_id", "is_late", "review_score", items=count("*"), amount=total("price")
    )
    seller_metrics = seller_orders.groupBy("seller_id").agg(
        F.sum("items").alias("items_sold"),
        count("*").alias("order_count"),
        total("amount").alias("revenue"),
        avg(col("is_late").cast("int")).alias("late_share"),
        avg(when(has_valid_score(), col("review_score"))).alias("avg_review_score"),
    )
    scorecards = (
        sellers.selectExpr("seller_id", "state AS seller_state")
        .join(seller_metrics, "seller_id", "left")
        .fillna(0, ["items_sold", "order_count"])
        .withColumn("revenue", coalesce_zero("revenue"))
    )
    return with_dense_rank(scorecards, ["seller_state"], "revenue", "rank_in_state")


def compute_category_tree_revenue(
    star: LiveStar, category_tree: DataFrame
) -> DataFrame:
    """Roll up sales through the source category hierarchy, counting each item once per ancestor.

    The hierarchy is maintained manually, so duplicate edges, multiple parents and cycles are
    all tolerated.
    """
    sales = star.sales().totals(
        "product_category_name", items=lit(1), amount=col("price")
    )
    return (
        find_ancestors(
            category_tree.selectExpr("category_name AS node", "parent_name AS parent")
        )
        .join(sales.withColumnRenamed("product_category_name", "node"), "node", "left")
        .groupBy(col("ancestor").alias("category_name"))
        .agg(
            count("*").alias("covered_nodes"),
            coalesce(F.sum("items"), lit(0)).alias("items_sold"),
            coalesce_zero(total("amount")).alias("revenue"),
        )
    )
