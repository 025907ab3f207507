"""SCD Type 2 history tables for order status and customer address."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ordermart.functions.orders import cdc_order_status
from ordermart.operators.timelines import build_validity_periods
from ordermart.schemas import ORDERS
from ordermart.session import materialize
from ordermart.sources.staging import Staging
from ordermart.warehouse.dimensions import customer_rows


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build each order's status validity periods, using event time rather than arrival order."""
    events = (
        updates.where("order_id IS NOT NULL AND changed_at IS NOT NULL")
        .select(
            "order_id", "changed_at", "update_id", cdc_order_status().alias("status")
        )
        .distinct()
    )
    history = build_validity_periods(
        materialize(events), "order_id", "changed_at", "update_id", ["status"]
    )
    return history.drop("event_count")


def build_address_history(staging: Staging) -> DataFrame:
    """Build the validity periods of each person's shipping city and state."""
    events = (
        staging[ORDERS]
        .join(customer_rows(staging), "customer_id")
        .where(
            "customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL"
        )
        .select(
            "customer_unique_id",
            "order_purchase_timestamp",
            "order_id",
            "city",
            "state",
        )
    )
    history = build_validity_periods(
        materialize(events),
        entity="customer_unique_id",
        time="order_purchase_timestamp",
        tie_break="order_id",
        tracked=["city", "state"],
    )
    return history.withColumnRenamed("event_count", "order_count")
