"""Reports at order and payment grain, where the item-level fact table would double-count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit

from ordermart.functions.money import coalesce_zero, percent, ratio, total
from ordermart.functions.orders import day_of, is_sale, month_of
from ordermart.operators.ordering import (
    GroupWindow,
    group_sum,
    group_row_number,
    running_sum,
)
from ordermart.schemas import TOTAL
from ordermart.session import materialize
from ordermart.warehouse.star import Star


def compute_order_summary(star: Star) -> DataFrame:
    """Aggregate the fact table to order grain to avoid double-counting payments and scores."""
    measures = {
        "item_count": count("*"),
        "seller_count": count_distinct("seller_id"),
        "price_total": total("price"),
        "freight_total": total("freight_value"),
    }
    header_columns = ["customer_unique_id", "order_status", "date_key"]
    outcome_columns = ["order_payment_total", "review_score", "is_late"]
    orders = star.orders(
        *header_columns, *outcome_columns, using=["seller_id"], **measures
    )
    return orders.select("order_id", *header_columns, *measures, *outcome_columns)


def compute_payment_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate sales payments by month and type, with each type's share of the monthly total."""
    month = month_of(day_of("order_purchase_timestamp")).alias("month")
    order_payments = payments.groupBy("order_id", "payment_type").agg(
        count("*").alias("payments"), total("payment_value").alias("amount")
    )
    monthly_payments = (
        order_payments.join(
            orders.where(is_sale()).select("order_id", month), "order_id"
        )
        .groupBy("month", "payment_type")
        .agg(
            F.sum("payments").alias("payment_count"),
            count("*").alias("order_count"),
            total("amount").alias("paid"),
        )
    )
    month_total = F.sum("paid").over(Window.partitionBy("month"))
    return monthly_payments.withColumn(
        "pct_of_month", percent(col("paid"), month_total, 2)
    )


def allocate_payments(star: Star) -> DataFrame:
    """Allocate each order's payment total across its items, making it an additive measure.

    Items are weighted by price plus freight, or equally if all weights are zero. Each allocation
    is the difference between consecutive rounded cumulative amounts, so the allocations sum to
    the order's payment total to the cent.
    """
    items = star.items(
        "order_id", "order_item_id", "price", "freight_value", "order_payment_total"
    )
    charged_amount = greatest(
        coalesce_zero("price") + coalesce_zero("freight_value"), lit(0)
    )
    items = materialize(
        items.withColumn("cents", (charged_amount * 100).cast("bigint"))
    )
    cents = col("cents")
    items_with_totals = GroupWindow.fitted_to(
        items, ["order_id"], ["order_item_id"]
    ).add(
        items,
        cents_so_far=running_sum(cents),
        all_cents=group_sum(cents),
        place=group_row_number(),
        all_items=group_sum(lit(1)),
    )
    weighted_items = items_with_totals.selectExpr(
        "*",
        "if(all_cents > 0, cents, 1) AS weight",
        "if(all_cents > 0, cents_so_far, place) AS weight_so_far",
        "if(all_cents > 0, all_cents, all_items) AS all_weight",
    )

    def prorate_payment(weight: Column) -> Column:
        return ratio(col("order_payment_total") * weight, col("all_weight"), 2)

    cumulative_weight = col("weight_so_far")
    allocation = (
        prorate_payment(cumulative_weight)
        - prorate_payment(cumulative_weight - col("weight"))
    ).cast(TOTAL)
    return weighted_items.select(
        "order_id", "order_item_id", allocation.alias("allocated_payment")
    )
