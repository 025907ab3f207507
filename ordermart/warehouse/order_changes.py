"""Apply the order change feed (CDC), handling late, duplicate and out-of-order updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from ordermart.operators.constraints import enforce_keys
from ordermart.operators.joins import join_with_prefilter
from ordermart.schemas import FACT, ORDERS
from ordermart.sources.buckets import LookupKeys
from ordermart.sources.staging import Staging
from ordermart.sources.store import DestinationInUseError, DraftVersion, Store, Version

# The latest applied update for each updated order. Deletes are retained as tombstones, so a
# late-arriving older update can't restore a deleted order.
APPLIED_UPDATES = "applied_order_updates"
_UPDATE_SEQUENCE_SQL = "struct(changed_at, update_id)"


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per order by ``changed_at`` (null is oldest), then ``update_id``.

    Using an aggregate allows partial aggregation before the shuffle and also works on streams.
    """
    latest_update = F.max(
        struct("changed_at", "update_id", "is_deleted", *ORDERS.columns[1:])
    )
    per_order = (
        updates.where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(latest_update.alias("last"))
    )
    return per_order.select("order_id", "last.*")


def get_non_deleted_orders(changes: DataFrame) -> DataFrame:
    """Return the non-deleted orders in ``changes``, which must have one update per order."""
    return changes.where("is_deleted IS NOT TRUE").selectExpr(
        *ORDERS.columns, "update_id AS last_update_id"
    )


def with_applied_updates(staging: Staging, version: Version) -> Staging:
    """Return the staging layer with the updates recorded in ``version`` applied to its orders."""
    if APPLIED_UPDATES not in version:
        return staging
    return staging.taking(
        [ORDERS],
        Staging(
            staging.spark,
            lambda table: get_orders_after_changes(
                staging[table], version.read(APPLIED_UPDATES)
            ),
            finder=lambda table, ids: get_orders_after_changes(
                staging.lookup(table, ids), version.lookup(APPLIED_UPDATES, ids)
            ),
        ),
    )


def get_orders_after_changes(
    orders: DataFrame, changes: DataFrame, sieve: bool = False
) -> DataFrame:
    """Return the orders after applying ``changes``, which must have one update per order.

    ``sieve`` enables a prefilter that scans the orders twice to avoid shuffling unchanged rows.
    """
    if sieve:
        unchanged_df = join_with_prefilter(
            orders, changes.select("order_id"), ORDERS.key, "left_anti"
        )
    else:
        unchanged_df = orders.join(changes, "order_id", "left_anti")
    return unchanged_df.unionByName(
        get_non_deleted_orders(changes).select(*ORDERS.columns)
    )


def record_newer_updates(draft: DraftVersion, updates: DataFrame) -> DataFrame:
    """Record and return each order's latest update if it is newer than the one already applied.

    The draft is left unchanged if there are no newer updates.
    """
    newer_updates = get_latest_updates(updates)
    tables_before = dict(draft.tables)
    if APPLIED_UPDATES in draft:
        applied_sequences = draft.lookup(
            APPLIED_UPDATES, LookupKeys(updates, "order_id")
        ).selectExpr("order_id", f"{_UPDATE_SEQUENCE_SQL} AS in_force")
        newer_updates = (
            newer_updates.join(applied_sequences, "order_id", "left")
            .where(f"in_force IS NULL OR {_UPDATE_SEQUENCE_SQL} > in_force")
            .drop("in_force")
        )
    accepted_updates = draft.merge(APPLIED_UPDATES, newer_updates, ORDERS.key)
    if accepted_updates.isEmpty():
        draft.tables = tables_before
    return accepted_updates


def write_initial_orders(draft: DraftVersion, orders: DataFrame) -> DataFrame:
    """Write the initial load of orders, with no updates applied, to a draft.

    A store has a single applied-updates table, so this rejects a store that already tracks
    updates for other tables or may do so later.
    """
    if APPLIED_UPDATES in draft or FACT.name in draft:
        raise DestinationInUseError(
            f"{draft.store.folder.location} has its own orders already"
        )
    initial_df = orders.selectExpr(*ORDERS.columns, "bigint(NULL) AS last_update_id")
    written_df = draft.write(ORDERS.name, initial_df, ORDERS.layout, orders.count())
    enforce_keys(ORDERS, written_df)
    return written_df


def apply_changes(draft: DraftVersion, changes: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes to the draft's orders and return the upserted rows."""
    return draft.merge(
        ORDERS.name,
        get_non_deleted_orders(changes),
        ORDERS.key,
        clear=changes.where("is_deleted"),
    )


def store_orders(orders: DataFrame, dest: str) -> Version:
    """Publish the orders table that later changes are merged into."""
    draft = Store(orders.sparkSession, dest).current().draft()
    write_initial_orders(draft, orders)
    return draft.publish()


def merge_orders(updates: DataFrame, dest: str) -> Version:
    """Merge any subset of the change feed into the stored orders, writing only changed orders."""
    current = Store(updates.sparkSession, dest).current()
    draft = current.draft()
    changes = record_newer_updates(draft, updates)
    if draft.tables == current.tables:
        return current
    apply_changes(draft, changes)
    enforce_keys(ORDERS, draft.lookup(ORDERS.name, LookupKeys(changes, "order_id")))
    return draft.publish()
