"""Revenue reports over time and by category.

The monthly trend and cumulative reports define revenue as price plus freight. Category reports
use price only. Window functions run after aggregation to months or days, so partition size is
bounded by the date range regardless of the number of items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_first,
    grouping,
    lag,
    lit,
    when,
    year,
)

from ordermart.functions.money import coalesce_zero, percent, ratio, total
from ordermart.functions.orders import DELIVERED_STATUS
from ordermart.operators.timelines import fill_missing_dates
from ordermart.schemas import TOTAL
from ordermart.session import materialize
from ordermart.warehouse.dimensions import DEFAULT_CALENDAR, Calendar
from ordermart.warehouse.star import Star


def _aggregate_monthly_revenue_with_freight(star: Star) -> DataFrame:
    return star.sales().totals("month", revenue=col("price") + col("freight_value"))


def _month_asc_nulls_last() -> Column:
    return asc_nulls_last("month")


def monthly_revenue_trend(star: Star, months: int = 3) -> DataFrame:
    """Compute monthly revenue, month-over-month growth and a moving average over ``months`` rows.

    Months without sales are not filled in, so the previous month is the last one with sales.
    """
    month_window = Window.orderBy(_month_asc_nulls_last())
    rolling_window = month_window.rowsBetween(1 - months, 0)
    previous_revenue = lag("revenue").over(month_window)
    moving_average = ratio(
        F.sum("revenue").over(rolling_window), count("revenue").over(rolling_window), 2
    )
    trend = _aggregate_monthly_revenue_with_freight(star).select(
        "month",
        "revenue",
        previous_revenue.alias("prev_month_revenue"),
        percent(col("revenue") - previous_revenue, previous_revenue, 1).alias(
            "mom_growth_pct"
        ),
        moving_average.alias(f"revenue_{months}mo_moving_avg"),
    )
    return trend.orderBy(_month_asc_nulls_last())


def cumulative_revenue(star: Star) -> DataFrame:
    """Compute the running total of monthly revenue and each month's share of the grand total."""
    running_total = F.sum("revenue").over(Window.orderBy(_month_asc_nulls_last()))
    grand_total = F.sum("revenue").over(Window.partitionBy())
    monthly_shares = _aggregate_monthly_revenue_with_freight(star).select(
        "month",
        "revenue",
        running_total.cast(TOTAL).alias("cumulative_revenue"),
        percent(col("revenue"), grand_total, 2).alias("pct_of_total_revenue"),
    )
    return monthly_shares.orderBy(_month_asc_nulls_last())


def monthly_category_revenue(star: Star, ordered: bool = True) -> DataFrame:
    """Aggregate revenue and items sold by month and category."""
    totals = star.sales().totals(
        "month", "category_english", revenue=col("price"), items_sold=lit(1)
    )
    return (
        totals.orderBy(_month_asc_nulls_last(), "category_english")
        if ordered
        else totals
    )


def delivered_category_revenue(star: Star, status: str = DELIVERED_STATUS) -> DataFrame:
    """Aggregate items and revenue by category for orders in ``status``, highest revenue first."""
    return (
        star.where(col("order_status") == status)
        .totals("category_english", items_sold=lit(1), revenue=col("price"))
        .orderBy(desc_nulls_first("revenue"), "category_english")
    )


def category_revenue_share(star: Star) -> DataFrame:
    """Compute each category's revenue and its share of total revenue, highest revenue first."""
    sales = star.sales()
    category_totals = materialize(
        sales.totals("category_english", category_revenue=col("price"))
    )
    grand_total = category_totals.agg(F.sum("category_revenue")).scalar()
    share = percent(col("category_revenue"), grand_total, 2)
    return category_totals.withColumn("pct_of_total_revenue", share).orderBy(
        desc_nulls_first("category_revenue"), "category_english"
    )


def compute_daily_revenue_calendar(
    star: Star, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Compute gap-filled daily revenue by category, with rolling 7-day and year-to-date totals."""
    daily_sales = (
        star.sales()
        .where(calendar.contains())
        .totals("category_english", "date_key", items=lit(1), amount=col("price"))
        .withColumnRenamed("date_key", "sold_on")
    )
    has_sales = col("date_key") == col("sold_on")
    filled_sales = fill_missing_dates(
        daily_sales, "category_english", "sold_on", calendar.first, calendar.last
    )
    category_window = Window.partitionBy("category_english").orderBy("date_key")
    ytd_window = Window.partitionBy("category_english", year("date_key")).orderBy(
        "date_key"
    )
    return filled_sales.select(
        "date_key",
        "category_english",
        when(has_sales, col("items")).otherwise(0).alias("items_sold"),
        coalesce_zero(when(has_sales, col("amount"))).alias("revenue"),
    ).withColumns(
        {
            "revenue_7d": F.sum("revenue")
            .over(category_window.rowsBetween(-6, 0))
            .cast(TOTAL),
            "revenue_ytd": F.sum("revenue").over(ytd_window).cast(TOTAL),
        }
    )


def compute_revenue_cube(star: Star) -> DataFrame:
    """Compute a cube of revenue, items and exact distinct orders by month, state and category.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: month = 4, state = 2, category = 1.
    An order has one month and one state, so distinct order counts are additive across both.
    Orders are therefore counted only with and without the category, and those counts are summed
    to produce all eight grouping sets.
    """
    order_categories = star.sales().orders(
        "month",
        "customer_state",
        "category_english",
        amount=total("price"),
        items=count("*"),
    )
    order_keys = ["order_id", "month", "state"]
    order_totals = (
        order_categories.withColumnRenamed("customer_state", "state")
        .groupingSets(
            [[*order_keys, "category_english"], order_keys],
            *order_keys,
            "category_english",
        )
        .agg(
            grouping("category_english").alias("all_categories"),
            total("amount").alias("amount"),
            F.sum("items").alias("items"),
        )
    )
    category_keys = ["all_categories", "category_english"]
    base_totals = order_totals.groupBy("month", "state", *category_keys).agg(
        total("amount").alias("amount"),
        F.sum("items").alias("items"),
        count("*").alias("orders"),
    )
    grouping_sets = [
        [*keys, *category_keys]
        for keys in (["month", "state"], ["month"], ["state"], [])
    ]
    rollup_level = grouping("month") * 4 + grouping("state") * 2 + col("all_categories")
    measures = {
        "revenue": total("amount"),
        "items_sold": F.sum("items"),
        "order_count": F.sum("orders"),
    }
    return (
        base_totals.groupingSets(grouping_sets, "month", "state", *category_keys)
        .agg(
            rollup_level.alias("rollup_level"),
            *(expr.alias(name) for name, expr in measures.items()),
        )
        .select("rollup_level", "month", "state", "category_english", *measures)
    )
