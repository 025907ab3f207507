"""Materialized view of monthly revenue by category, read by dashboards instead of the fact table.

The snapshot is stale until refreshed. A refresh is validated and then published atomically.
Existing readers keep the previous version, which also stays current if the refresh fails.

Each row also stores a ``priced_items`` count. This lets sales be subtracted exactly, including
whether the remaining revenue is zero or null, so changes to a few orders can be applied
incrementally without reading any other orders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from ordermart.functions.money import total
from ordermart.operators.constraints import enforce_unique
from ordermart.operators.joins import join_groups, matching
from ordermart.schemas import (
    CUSTOMERS,
    DIM_PRODUCT,
    FACT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
)
from ordermart.session import run_concurrently, scratch_table, temporary_scratch
from ordermart.sources.buckets import LookupKeys
from ordermart.sources.staging import Staging
from ordermart.sources.store import DraftVersion, Store, Version
from ordermart.warehouse.matching import prune_staging_to_items
from ordermart.warehouse.order_changes import record_newer_updates, apply_changes
from ordermart.warehouse.star import LiveStar, Star, StoredStar

SNAPSHOT = "mv_monthly_category_revenue"
SNAPSHOT_KEY = ["month", "category_english"]
# The staging tables that `refresh_changed_months` uses for key lookups.
LOOKUP_TABLES = (ORDER_ITEMS, CUSTOMERS, PRODUCTS, SELLERS)
_SOURCE_METADATA_KEY = "snapshot_source"


def read_snapshot(spark: SparkSession, dest: str) -> DataFrame:
    """Read the latest published snapshot without recomputing it."""
    return read_snapshot_version(Store(spark, dest).current())


def read_snapshot_version(version: Version) -> DataFrame:
    """Read month, category, revenue and items sold from the snapshot in ``version``."""
    return version.read(SNAPSHOT).drop("priced_items")


def compute_snapshot_rows(star: Star) -> DataFrame:
    """Aggregate the sales in ``star`` by month and category."""
    measures = {"revenue": col("price"), "items_sold": lit(1)}
    has_price = isnotnull("price").cast("int")
    return star.sales().totals(*SNAPSHOT_KEY, **measures, priced_items=has_price)


def refresh_snapshot(star: Star, dest: str) -> DataFrame:
    """Create or fully refresh the snapshot, leaving other tables at ``dest`` unchanged."""
    snapshot_df = compute_snapshot_rows(star)
    draft = Store(snapshot_df.sparkSession, dest).current().draft()
    enforce_unique(SNAPSHOT, draft.write(SNAPSHOT, snapshot_df), SNAPSHOT_KEY)
    draft.notes[_SOURCE_METADATA_KEY] = (
        _get_source_parts(star.warehouse) if isinstance(star, StoredStar) else None
    )
    return read_snapshot_version(draft.publish())


def apply_snapshot_delta(
    draft: DraftVersion, added_df: DataFrame, removed_df: DataFrame | None = None
) -> None:
    """Add and subtract `compute_snapshot_rows` results, rewriting only the affected months."""
    if SNAPSHOT not in draft:
        draft.write(SNAPSHOT, added_df)
        return
    if removed_df is not None:
        negated_measures = (
            -col(name) for name in removed_df.columns[len(SNAPSHOT_KEY) :]
        )
        added_df = added_df.union(removed_df.select(*SNAPSHOT_KEY, *negated_measures))
    delta_df = scratch_table(added_df, "effect")
    grouped = (
        matching(draft.read(SNAPSHOT), delta_df, ["month"])
        .union(delta_df)
        .groupBy(*SNAPSHOT_KEY)
    )
    revenue = when(_sum_column("priced_items") > 0, total("revenue")).alias("revenue")
    monthly_totals = grouped.agg(
        revenue, _sum_column("items_sold"), _sum_column("priced_items")
    )
    written_df = draft.merge(
        SNAPSHOT, monthly_totals.where("items_sold > 0"), ["month"], clear=delta_df
    )
    enforce_unique(SNAPSHOT, written_df, SNAPSHOT_KEY)


def sync_snapshot_with_fact(
    draft: DraftVersion, before: Version, removed: Star, added: Star
) -> None:
    """Update a warehouse's snapshot to reflect fact table changes since ``before``.

    Apply the changes incrementally if the snapshot was current in ``before``; otherwise recompute.
    """
    if SNAPSHOT not in before or before.notes.get(
        _SOURCE_METADATA_KEY
    ) != _get_source_parts(before):
        written_df = draft.write(SNAPSHOT, compute_snapshot_rows(StoredStar(draft)))
        enforce_unique(SNAPSHOT, written_df, SNAPSHOT_KEY)
    elif _get_source_parts(draft) != _get_source_parts(before):
        apply_snapshot_delta(
            draft, compute_snapshot_rows(added), compute_snapshot_rows(removed)
        )
    draft.notes[_SOURCE_METADATA_KEY] = _get_source_parts(draft)


def refresh_changed_months(
    staging: Staging, updates: DataFrame, dest: str
) -> DataFrame:
    """Merge order updates and incrementally refresh the changed orders' old and new months.

    ``dest`` holds both the orders table and the snapshot, which are committed atomically. Only the
    changed orders' items are read: their old totals are subtracted and their new totals added.
    """
    current = Store(staging.spark, dest).current()
    draft = current.draft()
    with temporary_scratch():
        changes = record_newer_updates(draft, updates)
        changed_ids = LookupKeys(changes, "order_id")
        if changed_ids.is_empty:
            return read_snapshot_version(current)
        items = scratch_table(staging.lookup(ORDER_ITEMS, changed_ids), "items")

        def aggregate_sales(orders: DataFrame) -> DataFrame:
            pruned_staging = prune_staging_to_items(
                staging.replacing(ORDERS, orders), items
            )
            return compute_snapshot_rows(LiveStar(pruned_staging))

        new_and_old_orders = apply_changes(draft, changes), current.lookup(
            ORDERS.name, changed_ids
        )
        apply_snapshot_delta(
            draft, *run_concurrently(staging.spark, aggregate_sales, new_and_old_orders)
        )
    return read_snapshot_version(draft.publish())


def compare_with_live(snapshot_df: DataFrame, star: Star) -> DataFrame:
    """Join live totals to the snapshot, flagging missing rows and item count mismatches as stale."""
    live_df = compute_snapshot_rows(star).withColumnsRenamed(
        {"revenue": "live_revenue", "items_sold": "live_items_sold"}
    )
    return join_groups(live_df, snapshot_df, SNAPSHOT_KEY, "left").select(
        *SNAPSHOT_KEY,
        col("revenue").alias("snapshot_revenue"),
        col("items_sold").alias("snapshot_items_sold"),
        "live_revenue",
        "live_items_sold",
        expr("items_sold IS DISTINCT FROM live_items_sold AS is_stale"),
    )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


def _get_source_parts(warehouse: Version) -> list[str]:
    """Return the fact and product dimension parts that the snapshot depends on."""
    return [
        part
        for table in (FACT, DIM_PRODUCT)
        for part in warehouse.tables[table.name].parts
    ]
