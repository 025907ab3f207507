"""Forecast weekly unit sales per category.

Most categories have too few sales to fit a reliable trend, so the forecast is top-down. A trend is
fitted to total sales by recency-weighted least squares, then allocated to categories by their share
of recent sales.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, expr, greatest, lit

from ordermart.models.training import publish_with_metrics
from ordermart.session import scratch_table
from ordermart.sources.store import Store
from ordermart.warehouse.star import Star

FORECAST = "forecast"
DEFAULT_CUTOFF = date(2018, 9, 3)
HALF_LIFE_WEEKS = 13
MIN_WEEKS_FOR_TREND = 8


def _fit_overall_trend(units_by_week: dict[int, int]) -> tuple[float, float]:
    """Return the week-0 level and the slope of past weekly totals. Missing weeks count as zero."""
    weeks = np.arange(min(units_by_week, default=-1), 0)
    units = np.array([units_by_week.get(week, 0) for week in weeks], dtype=float)
    weights = 2.0 ** (weeks / HALF_LIFE_WEEKS)
    if len(weeks) < MIN_WEEKS_FOR_TREND:
        return float(np.average(units, weights=weights)), 0.0
    slope, level = np.polyfit(weeks, units, deg=1, w=np.sqrt(weights))
    return float(level), float(slope)


def forecast_demand(
    star: Star, dest: str, cutoff: date = DEFAULT_CUTOFF, horizon_weeks: int = 4
) -> DataFrame:
    """Write forecast and actual units per category for the weeks starting at ``cutoff``.

    The published metrics compare the error with a baseline of each category's mean weekly units.
    """
    if horizon_weeks < 1:
        raise ValueError("horizon_weeks must be at least 1")
    weekly = scratch_table(
        star.sales()
        .items("category_english", "date_key")
        .selectExpr("*", f"int(floor(datediff(date_key, DATE'{cutoff}') / 7)) AS week")
        .where(col("week") < horizon_weeks)
        .groupBy("category_english", "week")
        .agg(count("*").alias("units"), F.min("date_key").alias("first_day"))
    )
    history = weekly.where("week < 0")
    totals = history.groupBy("week").agg(F.sum("units"), F.min("first_day")).collect()
    level, slope = _fit_overall_trend({week: units for week, units, _ in totals})
    weighted_total = (
        sum(units * 2 ** (week / HALF_LIFE_WEEKS) for week, units, _ in totals) or 1.0
    )
    history_weeks = max(((cutoff - day).days for _, _, day in totals), default=7) / 7

    categories = history.groupBy("category_english").agg(
        (expr(f"sum(units * pow(2, week / {HALF_LIFE_WEEKS}))") / weighted_total).alias(
            "share"
        ),
        (F.sum("units") / history_weeks).alias("baseline_items"),
    )
    future_weeks = categories.selectExpr(
        "*", f"explode(sequence(0, {horizon_weeks - 1})) AS week"
    )
    total_units = greatest(level + slope * col("week"), lit(0.0))
    forecast = future_weeks.join(weekly, ["category_english", "week"], "left").select(
        "category_english",
        date_add(lit(cutoff), col("week") * 7).alias("week_start"),
        coalesce("units", lit(0)).alias("actual_items"),
        (col("share") * total_units).alias("forecast_items"),
        "baseline_items",
    )
    draft = Store(weekly.sparkSession, dest).current().draft()
    stored = draft.write(FORECAST, forecast)
    errors = stored.selectExpr(
        "sum(abs(actual_items - forecast_items)) AS total_absolute_error",
        "sum(abs(actual_items - baseline_items)) AS baseline_total_absolute_error",
    )
    publish_with_metrics(draft, **errors.collect()[0].asDict())
    return stored.drop("baseline_items")
