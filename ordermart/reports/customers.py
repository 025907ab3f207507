"""Customer retention, lifetime value and segmentation reports.

A ``customer_id`` is issued per order, so buyers are identified by ``customer_unique_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    lit,
    struct,
    when,
)

from ordermart.functions.money import coalesce_zero, percent, ratio, total
from ordermart.functions.orders import is_sale, months_apart
from ordermart.operators.numbering import with_ntiles
from ordermart.operators.ordering import (
    GroupWindow,
    group_row_number,
    lag_value,
    running_sum,
)
from ordermart.schemas import TOTAL
from ordermart.session import materialize
from ordermart.warehouse.star import LiveStar, Star

PERSON_ID_COLUMN = "customer_unique_id"


def _aggregate_cohort_activity(orders_df: DataFrame, *amount_cols: str) -> DataFrame:
    """Count active buyers and sum ``amount_cols`` by first-purchase month and month offset.

    Orders are pre-aggregated to one row per buyer and month, so even a high-volume buyer's window
    partition is bounded by the number of months.
    """
    sum_exprs = [total(name).alias(name) for name in amount_cols]
    active_months_df = (
        orders_df.where(isnotnull(PERSON_ID_COLUMN))
        .groupBy(PERSON_ID_COLUMN, "month")
        .agg(count("*").alias("orders"), *sum_exprs)
    )
    cohorts_df = (
        active_months_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(PERSON_ID_COLUMN))
        )
        .where("cohort_month IS NOT NULL")
        .groupBy(
            "cohort_month", months_apart("month", "cohort_month").alias("month_offset")
        )
        .agg(count("*").alias("active_customers"), *sum_exprs)
    )
    cohort_size = F.max(when(col("month_offset") == 0, col("active_customers")))
    return cohorts_df.withColumn(
        "cohort_customers", cohort_size.over(Window.partitionBy("cohort_month"))
    )


def cohort_retention(star: Star) -> DataFrame:
    """Compute the retention rate of each first-purchase cohort by month offset.

    Undated purchases appear under a null offset, and offsets with no buyers are omitted.
    """
    retention_pct = percent(
        col("active_customers"), col("cohort_customers"), 1, digits=4
    )
    return (
        _aggregate_cohort_activity(star.sales().orders(PERSON_ID_COLUMN, "month"))
        .withColumn("retention_pct", retention_pct)
        .orderBy("cohort_month", asc_nulls_last("month_offset"))
    )


def compute_cohort_lifetime_value(star: Star) -> DataFrame:
    """Compute cumulative revenue per buyer for each first-purchase cohort by month offset."""
    orders_df = star.sales().orders(
        PERSON_ID_COLUMN, "month", revenue=coalesce_zero(total("price"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("month_offset")
    cumulative_revenue = F.sum("revenue").over(cohort_window).cast(TOTAL)
    return _aggregate_cohort_activity(
        orders_df.where("month IS NOT NULL"), "revenue"
    ).select(
        "cohort_month",
        "month_offset",
        "cohort_customers",
        "revenue",
        cumulative_revenue.alias("cumulative_revenue"),
        ratio(cumulative_revenue, col("cohort_customers"), 2).alias(
            "revenue_per_customer"
        ),
    )


def compute_rfm_measures(star: Star) -> DataFrame:
    """Compute each buyer's days since last purchase, order count and total spend.

    Recency is measured from the latest order of any status, not from today, so scores on
    historical data are stable. One pass over the fact table yields both that date and the
    per-buyer totals; the result is materialized.
    """
    orders_df = star.orders(
        PERSON_ID_COLUMN, "order_status", "date_key", amount=total("price")
    )
    buyers_df = materialize(
        orders_df.groupBy(PERSON_ID_COLUMN).agg(
            F.max("date_key").alias("last_order"),
            F.max(when(is_sale(), col("date_key"))).alias("last_sale"),
            count_if(is_sale()).alias("frequency"),
            total(when(is_sale(), col("amount"))).alias("monetary"),
        )
    )
    as_of_date = buyers_df.agg(F.max("last_order")).collect()[0][0]
    recency = datediff(lit(as_of_date).cast("date"), "last_sale")
    return buyers_df.where(f"{PERSON_ID_COLUMN} IS NOT NULL AND frequency > 0").select(
        PERSON_ID_COLUMN, recency.alias("recency_days"), "frequency", "monetary"
    )


def compute_rfm_scores(buyers_df: DataFrame, buckets: int = 4) -> DataFrame:
    """Assign buyers to equal-sized buckets on each RFM measure. Higher scores are better.

    Ties are broken by ``customer_unique_id``, so the scores are deterministic.
    """

    def build_sort_key(value: Column, nulls_last: bool = False) -> Column:
        null_flag = value.isNull() if nulls_last else lit(False)
        return struct(
            null_flag.alias("goes_last"),
            value.cast("bigint").alias("value"),
            PERSON_ID_COLUMN,
        )

    # Spend is ranked in integer cents, which sort faster than high-precision decimals.
    sort_keys = {
        "recency_score": build_sort_key(-col("recency_days")),
        "frequency_score": build_sort_key(col("frequency")),
        "monetary_score": build_sort_key(col("monetary") * 100, nulls_last=True),
    }
    scored_df = with_ntiles(buyers_df, sort_keys, buckets)
    return scored_df.selectExpr("*", f"{' + '.join(sort_keys)} AS rfm_total")


def rfm_segmentation(star: Star, buckets: int = 4) -> DataFrame:
    """Score each buyer on recency, frequency and spend, sorted by descending total score."""
    return compute_rfm_scores(compute_rfm_measures(star), buckets).orderBy(
        desc("rfm_total"), PERSON_ID_COLUMN
    )


def compute_repeat_purchase_gaps(star: LiveStar) -> DataFrame:
    """Number each buyer's orders and add days since the previous order and cumulative revenue."""
    time_col = "order_purchase_timestamp"
    orders_df = materialize(
        star.sales()
        .orders(
            PERSON_ID_COLUMN,
            time_col,
            "date_key",
            order_revenue=coalesce_zero(total("price")),
        )
        .dropna(subset=[PERSON_ID_COLUMN, time_col])
    )
    sequenced_df = GroupWindow.fitted_to(
        orders_df, [PERSON_ID_COLUMN], [time_col, "order_id"]
    ).add(
        orders_df,
        order_no=group_row_number(),
        day_before=lag_value(col("date_key")),
        spent=running_sum(col("order_revenue")),
    )
    return sequenced_df.select(
        "order_id",
        PERSON_ID_COLUMN,
        col("order_no").cast("int"),
        datediff("date_key", "day_before").alias("days_since_previous"),
        "order_revenue",
        col("spent").cast(TOTAL).alias("revenue_to_date"),
    )
