"""Delivery performance reports: delays, fulfilment times, backlog and impact on review scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    desc,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from ordermart.functions.money import percent, ratio
from ordermart.functions.orders import (
    day_of,
    has_valid_score,
    is_sale,
    month_of,
    derive_order_dates,
)
from ordermart.operators.ranks import get_order_statistics
from ordermart.operators.timelines import fill_missing_dates
from ordermart.warehouse.dimensions import DEFAULT_CALENDAR, Calendar
from ordermart.warehouse.geography import with_distance
from ordermart.warehouse.star import LiveStar, Star

# Minimum sample size: states with fewer delivered items are excluded as unreliable.
MIN_STATE_ITEMS = 30

# Maps each fulfilment stage to its start and end timestamp columns.
FULFILMENT_STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}


def late_delivery_by_state(star: Star, min_items: int = MIN_STATE_ITEMS) -> DataFrame:
    """Compute the late rate and mean delay by customer state, highest late rate first.

    Includes all delivered items, regardless of order status.
    """
    delay_counts = star.where(isnotnull("delay")).totals(
        "customer_state", "delay", items=lit(1)
    )
    item_count = F.sum("items")
    late_count = expr("sum(if(delay > 0, items, 0))")
    total_delay = expr("sum(items * delay)")
    total_days_late = expr("sum(items * greatest(delay, 0))")
    return (
        delay_counts.groupBy(col("customer_state").alias("state"))
        .agg(
            item_count.alias("delivered_items"),
            late_count.alias("late_items"),
            percent(late_count, item_count, 1, digits=4).alias("pct_late"),
            ratio(total_delay, item_count, 1, digits=10).alias("avg_days_vs_estimate"),
            ratio(total_days_late, late_count, 1, digits=10).alias(
                "avg_days_late_when_late"
            ),
        )
        .where(col("delivered_items") >= min_items)
        .orderBy(desc("pct_late"), "state")
    )


def compute_review_score_by_delay(star: Star) -> DataFrame:
    """Compute the mean order review score by delivery delay in days (negative if early)."""
    valid_score = when(has_valid_score(), col("review_score"))
    return (
        star.orders("delay", "review_score")
        .groupBy(col("delay").alias("days_vs_estimate"))
        .agg(
            count("*").alias("order_count"),
            count(valid_score).alias("scored_orders"),
            avg(valid_score).alias("avg_review_score"),
        )
    )


def compute_delivery_by_distance(
    star: LiveStar, locations: DataFrame, band_km: int = 250
) -> DataFrame:
    """Compute late counts and mean freight of delivered items by seller-customer distance band."""
    delivered_items = star.items(
        "seller_zip_code_prefix", "customer_zip_code_prefix", "is_late", "freight_value"
    ).where("is_late IS NOT NULL")
    distance_band = (floor(col("distance_km") / band_km) * band_km).cast("int")
    mean_freight = try_divide(
        F.sum("freight_value").cast("double"), count("freight_value")
    )
    return (
        with_distance(delivered_items, locations)
        .groupBy(distance_band.alias("band_km"))
        .agg(
            count("*").alias("delivered_items"),
            count_if("is_late").alias("late_items"),
            mean_freight.alias("avg_freight"),
        )
    )


def compute_fulfilment_percentiles(orders: DataFrame) -> DataFrame:
    """Compute the exact p50 and p90 duration in seconds of each fulfilment stage, by month."""
    stack_args = ", ".join(
        f"'{stage}', if({end} >= {start}, bigint({end} - {start}), NULL)"
        for stage, (start, end) in FULFILMENT_STAGES.items()
    )
    durations = orders.select(
        month_of(day_of("order_purchase_timestamp")).alias("month"),
        expr(f"stack({len(FULFILMENT_STAGES)}, {stack_args}) AS (stage, seconds)"),
    )
    return get_order_statistics(
        durations,
        ["month", "stage"],
        "seconds",
        p50_seconds=lambda size: size / 2,
        p90_seconds=lambda size: size * 9 / 10,
    ).withColumnRenamed("size", "order_count")


def compute_open_order_backlog(
    orders: DataFrame, customers: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count open (undelivered) and overdue sales orders by day and customer state.

    To avoid exploding orders into one row per open day, each order emits a +1 delta when it opens
    or becomes overdue and a -1 delta on delivery. A running sum of the deltas gives daily counts.
    """
    sales = (
        orders.where(is_sale())
        .withColumns(derive_order_dates())
        .where("date_key IS NOT NULL")
    )
    open_date = greatest("date_key", lit(calendar.first))
    intervals = sales.join(customers, "customer_id").select(
        col("customer_state").alias("state"),
        open_date.alias("opens"),
        when(
            isnotnull("estimated_delivery_date"),
            greatest(open_date, date_add("estimated_delivery_date", 1)),
        ).alias("falls_due"),
        least("delivered_date", date_add(lit(calendar.last), 1)).alias("closes"),
    )
    deltas = intervals.where("opens < closes").selectExpr(
        "state",
        """stack(3,
            opens, 1, 0,
            if(falls_due < closes, falls_due, NULL), 0, 1,
            closes, -1, if(falls_due < closes, -1, 0)
        ) AS (day, opened, overdue)""",
    )

    def cumulative_sum(delta_column: str) -> Column:
        return F.sum(F.sum(delta_column)).over(
            Window.partitionBy("state").orderBy("day")
        )

    backlog = (
        deltas.where(calendar.contains("day"))
        .groupBy("state", "day")
        .agg(
            cumulative_sum("opened").alias("open_orders"),
            cumulative_sum("overdue").alias("overdue_orders"),
        )
    )
    return (
        fill_missing_dates(backlog, "state", "day", calendar.first, calendar.last)
        .where("date_key >= day AND open_orders > 0")
        .drop("day")
    )
