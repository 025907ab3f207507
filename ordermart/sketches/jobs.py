"""Approximate report jobs that run on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.reports.customers import compute_rfm_measures
from ordermart.session import new_result_path
from ordermart.sketches import best_sellers, buyers, quantiles
from ordermart.sources.store import Store
from ordermart.warehouse.star import LiveStar


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Store an HLL sketch per month and category, and estimate distinct buyers per subtotal."""
    store = Store(spark, dest or new_result_path(spark, "sketches"))
    sketches = buyers.build_buyer_hll_sketches(LiveStar.open(spark, data_dir))
    return buyers.estimate_distinct_buyers(store.put("buyer_count_sketches", sketches))


def approx_month_overlap(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Store a theta sketch per month, and estimate the buyer overlap for each pair of months."""
    store = Store(spark, dest or new_result_path(spark, "sketches"))
    sketches = buyers.build_monthly_buyer_theta_sketches(LiveStar.open(spark, data_dir))
    return buyers.estimate_month_overlap(store.put("monthly_buyer_sketches", sketches))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RFM scores from approximate quartile cutoffs, giving equal values equal scores."""
    return quantiles.estimate_rfm_scores(
        compute_rfm_measures(LiveStar.open(spark, data_dir))
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery delay by customer state."""
    return quantiles.estimate_delay_percentiles(LiveStar.open(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products and sellers with about 0.2% or more of all units sold."""
    return best_sellers.estimate_best_sellers(LiveStar.open(spark, data_dir))
