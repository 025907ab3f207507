"""Sketches to estimate distinct buyers and monthly overlap without rescanning the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
)

from ordermart.reports.customers import PERSON_ID_COLUMN
from ordermart.warehouse.star import Star


def build_buyer_hll_sketches(star: Star, precision: int = 14) -> DataFrame:
    """Count items sold and build a HyperLogLog sketch of buyers per month and category.

    A sketch takes at most ``2 ** precision`` bytes; the default has a standard error of 0.8%.
    """
    items = (
        star.sales()
        .items(PERSON_ID_COLUMN, "month", "category_english")
        .where(isnotnull(PERSON_ID_COLUMN))
    )
    return items.groupBy("month", "category_english").agg(
        count("*").alias("items_sold"),
        hll_sketch_agg(PERSON_ID_COLUMN, precision).alias("sketch"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge HyperLogLog sketches to estimate distinct buyers at each rollup level.

    ``rollup_level`` is 0 for month and category, 1 for month, 2 for category and 3 for the total.
    """
    estimates = sketches.cube("month", "category_english").agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("items_sold").alias("items_sold"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("buyers"),
    )
    return estimates.select(
        "rollup_level", "month", "category_english", "items_sold", "buyers"
    )


def build_monthly_buyer_theta_sketches(star: Star, precision: int = 16) -> DataFrame:
    """Build a theta sketch of each month's buyers, retaining about ``2 ** precision`` hashes.

    Unlike HyperLogLog, theta sketches estimate intersections well even when the overlap is small.
    """
    items = star.sales().items(PERSON_ID_COLUMN, "month").dropna()
    sketch = theta_sketch_agg(PERSON_ID_COLUMN, precision).alias("sketch")
    return items.groupBy("month").agg(sketch)


def estimate_month_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the number of buyers common to each pair of months."""
    # The collected list is bounded by the date range. Generate month pairs before joining sketches.
    month_pairs = (
        sketches.selectExpr("sort_array(collect_list(month)) AS months")
        .selectExpr("months", "posexplode(months) AS (at, later_month)")
        .selectExpr("explode(slice(months, 1, at)) AS earlier_month", "later_month")
        .repartition(sketches.sparkSession.sparkContext.defaultParallelism)
    )
    for side in ("earlier", "later"):
        aliased_sketches = sketches.selectExpr(
            f"month AS {side}_month", f"sketch AS {side}_buyers"
        )
        month_pairs = month_pairs.join(aliased_sketches, f"{side}_month")
    overlap = theta_sketch_estimate(
        theta_intersection("earlier_buyers", "later_buyers")
    )
    return month_pairs.select(
        "earlier_month", "later_month", overlap.alias("shared_buyers")
    )
