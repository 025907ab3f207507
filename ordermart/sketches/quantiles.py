"""Approximate scores and percentiles from mergeable quantile sketches, avoiding a full sort."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, percentile_approx, when

from ordermart.reports.delivery import MIN_STATE_ITEMS
from ordermart.warehouse.star import Star

# The relative rank error of a quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
DELAY_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def estimate_rfm_scores(rfm_measures: DataFrame, num_buckets: int = 4) -> DataFrame:
    """Score recency, frequency and monetary value by approximate cutoffs; higher is better.

    Equal values get equal scores, so buckets may be uneven. A null measure gets a null score.
    ``rfm_measures`` is the output of `compute_rfm_measures`.
    """
    metrics = {
        "recency_score": -col("recency_days").cast("double"),
        "frequency_score": col("frequency").cast("double"),
        "monetary_score": col("monetary").cast("double"),
    }
    probabilities = [bucket / num_buckets for bucket in range(1, num_buckets)]
    cutoffs = rfm_measures.agg(
        *(
            percentile_approx(metric, probabilities, PERCENTILE_ACCURACY).alias(name)
            for name, metric in metrics.items()
        )
    ).collect()[0]

    def compute_score(name: str) -> Column:
        above_cutoff_flags = (
            (metrics[name] > cutoff).cast("int") for cutoff in cutoffs[name] or []
        )
        return when(metrics[name].isNotNull(), reduce(add, above_cutoff_flags, lit(1)))

    return rfm_measures.withColumns({name: compute_score(name) for name in metrics})


def estimate_delay_percentiles(
    star: Star, min_items: int = MIN_STATE_ITEMS
) -> DataFrame:
    """Estimate the p50, p90 and p99 item delivery delay by customer state."""
    state_stats = (
        star.where(isnotnull("delay"))
        .items("customer_state", "delay")
        .groupBy(col("customer_state").alias("state"))
        .agg(
            count("*").alias("delivered_items"),
            percentile_approx(
                "delay", list(DELAY_QUANTILES.values()), PERCENTILE_ACCURACY
            ).alias("days"),
        )
    )
    quantile_columns = (
        col("days")[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)
    )
    return state_stats.where(col("delivered_items") >= min_items).select(
        "state", "delivered_items", *quantile_columns
    )
