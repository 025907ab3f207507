"""Streams that incrementally maintain stored aggregates.

Each batch is aggregated into a delta, which is added to the stored totals. Joins run inside the
batch rather than before a streaming aggregation, where Spark would disable adaptive query
execution and therefore skew join handling. Static tables are bucketed before the stream starts,
so each batch reads only the buckets containing its keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.money import total
from ordermart.functions.orders import day_of, derive_order_dates, cdc_order_status
from ordermart.operators.joins import anti_join_stored, union_all
from ordermart.reports.customers import PERSON_ID_COLUMN
from ordermart.schemas import CUSTOMERS, ORDERS, PRODUCTS, SELLERS
from ordermart.session import scratch_table
from ordermart.sources.buckets import LookupKeys
from ordermart.sources.staging import Staging
from ordermart.sources.store import DraftVersion, Store, Version
from ordermart.streaming.runner import start_store_stream
from ordermart.warehouse.matching import prune_staging_to_items
from ordermart.warehouse.order_changes import (
    record_newer_updates,
    apply_changes,
    write_initial_orders,
)
from ordermart.warehouse.snapshot import SNAPSHOT, SNAPSHOT_KEY, compute_snapshot_rows
from ordermart.warehouse.star import LiveStar

BUYER_TOTALS = "buyer_totals"
STATUS_COUNTS = "daily_status_counts"
LATE_COUNTS = "late_orders_by_state"
_COUNTED_ORDERS = "counted_orders"
_COUNTED_UPDATES = "counted_updates"
_ITEM_PARENT_TABLES = (ORDERS, CUSTOMERS, PRODUCTS, SELLERS)


def _apply_aggregate_delta(
    draft: DraftVersion, name: str, delta: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a small stored aggregate with ``delta`` added to each of its measures."""
    if name not in draft:
        return delta
    sums = (
        F.sum(column).cast(dtype).alias(column)
        for column, dtype in delta.dtypes[len(key) :]
    )
    return delta.unionByName(draft.read(name)).groupBy(*key).agg(*sums)


def stream_monthly_category_revenue(
    items: DataFrame, staging: Staging, dest: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update the stored monthly category aggregate as items arrive."""
    sources = staging.arranged_for(dest, _ITEM_PARENT_TABLES)

    def process_batch(draft: DraftVersion, batch: DataFrame) -> None:
        delta = compute_snapshot_rows(LiveStar(prune_staging_to_items(sources, batch)))
        draft.write(
            SNAPSHOT, _apply_aggregate_delta(draft, SNAPSHOT, delta, SNAPSHOT_KEY)
        )

    return start_store_stream(items, dest, process_batch, trigger_interval)


def stream_buyer_totals(
    items: DataFrame, staging: Staging, dest: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update each buyer's last purchase date, order count and spend as items arrive.

    An order's items can span batches, so counted orders are tracked to avoid double counting. Only
    the buyers in a batch are upserted.
    """
    sources = staging.arranged_for(dest, _ITEM_PARENT_TABLES)

    def process_batch(draft: DraftVersion, batch: DataFrame) -> None:
        sales = LiveStar(prune_staging_to_items(sources, batch)).sales()
        orders = sales.orders(
            PERSON_ID_COLUMN, "date_key", amount=total("price")
        ).where(isnotnull(PERSON_ID_COLUMN))
        orders = new_orders = scratch_table(orders, "orders")
        partial_totals = []
        if BUYER_TOTALS in draft:
            already_counted = draft.lookup(
                _COUNTED_ORDERS, LookupKeys(orders, "order_id")
            )
            new_orders = orders.join(already_counted, "order_id", "left_anti")
            partial_totals.append(
                draft.lookup(BUYER_TOTALS, LookupKeys(orders, PERSON_ID_COLUMN))
            )
        newly_counted = draft.append(
            _COUNTED_ORDERS,
            new_orders.select("order_id", PERSON_ID_COLUMN),
            ORDERS.layout,
        )
        columns = (PERSON_ID_COLUMN, "last_purchase_date", "frequency", "monetary")
        partial_totals.append(
            orders.selectExpr(PERSON_ID_COLUMN, "date_key", "0", "amount").toDF(
                *columns
            )
        )
        partial_totals.append(
            newly_counted.selectExpr(PERSON_ID_COLUMN, "NULL", "1", "NULL").toDF(
                *columns
            )
        )
        totals = (
            union_all(partial_totals)
            .groupBy(PERSON_ID_COLUMN)
            .agg(F.max("last_purchase_date"), F.sum("frequency"), total("monetary"))
        )
        draft.merge(BUYER_TOTALS, totals.toDF(*columns), [PERSON_ID_COLUMN])

    return start_store_stream(items, dest, process_batch, trigger_interval)


def stream_daily_status_counts(
    updates: DataFrame,
    dest: str,
    trigger_interval: str | None = None,
    delayed_after_hours: int = 24,
) -> StreamingQuery:
    """Count order changes per event date and status, deduplicating redelivered events."""
    is_delayed = expr(
        f"received_at - changed_at > INTERVAL {delayed_after_hours} HOURS"
    )
    events = updates.where("changed_at IS NOT NULL").select(
        "update_id",
        day_of("changed_at").alias("change_date"),
        cdc_order_status().alias("status"),
        is_delayed.alias("delayed"),
    )

    def process_batch(draft: DraftVersion, batch: DataFrame) -> None:
        new_updates = batch.distinct()
        if _COUNTED_UPDATES in draft:
            # Ids mostly increase, so filtering on the batch minimum skips nearly all stored files.
            min_update_id = lit(batch.agg(F.min("update_id")).collect()[0][0])
            recent = draft.read(_COUNTED_UPDATES).where(
                col("update_id") >= min_update_id
            )
            new_updates = anti_join_stored(new_updates, recent, ["update_id"])
        key = ["change_date", "status"]
        delta = (
            draft.append(_COUNTED_UPDATES, new_updates)
            .groupBy(*key)
            .agg(
                count("*").alias("update_count"),
                count_if("delayed").alias("delayed_updates"),
            )
        )
        draft.write(
            STATUS_COUNTS, _apply_aggregate_delta(draft, STATUS_COUNTS, delta, key)
        )

    return start_store_stream(events, dest, process_batch, trigger_interval)


def _get_weighted_deliveries(orders: DataFrame, weight: int) -> DataFrame:
    late_flags = orders.select(
        "customer_id", derive_order_dates()["is_late"].alias("is_late")
    )
    return late_flags.where("is_late IS NOT NULL").withColumn("weight", lit(weight))


def _count_late_orders_by_state(
    deliveries: DataFrame, customers: DataFrame
) -> DataFrame:
    return (
        deliveries.join(customers, "customer_id")
        .groupBy(col("customer_state").alias("state"))
        .agg(
            expr("sum(weight) AS delivered_orders"),
            expr("sum(if(is_late, weight, 0)) AS late_orders"),
        )
    )


def publish_late_counts(staging: Staging, dest: str) -> Version:
    """Publish the staged orders and their late counts as the baseline for `stream_late_counts`."""
    draft = Store(staging.spark, dest).current().draft()
    orders = write_initial_orders(draft, staging[ORDERS])
    draft.write(
        LATE_COUNTS,
        _count_late_orders_by_state(
            _get_weighted_deliveries(orders, 1), staging[CUSTOMERS]
        ),
    )
    return draft.publish()


def stream_late_counts(
    updates: DataFrame, staging: Staging, dest: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Update delivered and late order counts per customer state from the change feed.

    A changed order's old row is retracted and its new row is added, so corrections and deletes
    reverse the order's previous contribution.
    """
    sources = staging.arranged_for(dest, [CUSTOMERS])

    def process_batch(draft: DraftVersion, batch: DataFrame) -> None:
        changes = record_newer_updates(draft, batch)
        old_rows = draft.lookup(ORDERS.name, LookupKeys(changes, "order_id"))
        new_rows = apply_changes(draft, changes)
        adjustments = scratch_table(
            _get_weighted_deliveries(old_rows, -1).union(
                _get_weighted_deliveries(new_rows, 1)
            ),
            "moves",
        )
        delta = _count_late_orders_by_state(
            adjustments,
            sources.lookup(CUSTOMERS, LookupKeys(adjustments, "customer_id")),
        )
        counts = _apply_aggregate_delta(draft, LATE_COUNTS, delta, ["state"])
        draft.write(LATE_COUNTS, counts.where("delivered_orders > 0"))

    return start_store_stream(updates, dest, process_batch, trigger_interval)
