"""Join a batch of items to its orders and dimensions, reading only the required rows."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ordermart.operators.constraints import Violation, find_violations
from ordermart.operators.joins import join_groups, apply_bloom_filter
from ordermart.schemas import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    DIMENSIONS,
    FACT,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Table,
)
from ordermart.session import scratch_table
from ordermart.sources.buckets import LookupKeys
from ordermart.sources.staging import Staging
from ordermart.sources.store import Store, Version
from ordermart.warehouse.fact import keyed_orders
from ordermart.warehouse.order_changes import APPLIED_UPDATES, with_applied_updates

# Maps each table used to load the fact table to the table it is joined from and the join key.
_JOIN_PATHS = {
    **dict.fromkeys([ORDERS, PAYMENTS, REVIEWS, FACT], (ORDER_ITEMS, "order_id")),
    **dict.fromkeys([CUSTOMERS, DIM_CUSTOMER], (ORDERS, "customer_id")),
    **dict.fromkeys([PRODUCTS, DIM_PRODUCT], (ORDER_ITEMS, "product_id")),
    **dict.fromkeys([SELLERS, DIM_SELLER], (ORDER_ITEMS, "seller_id")),
}
_KEYED_ORDERS = "keyed_orders"
_MISSING_PARENTS_SQL = """nullif(concat_ws(',',
    if(has_order, if(customer_key IS NULL, 'customer', NULL), 'order'),
    if(product_key IS NULL, 'product', NULL),
    if(seller_key IS NULL, 'seller', NULL)), '')"""


def prune_staging_to_items(
    staging: Staging, items: DataFrame, order_ids: LookupKeys | None = None
) -> Staging:
    """Restrict staging to ``items`` and prune the related tables by join key.

    For a small batch, the keys drive bucket pruning and scan filters, which avoids large shuffles.
    A large batch, such as a backfill, uses Bloom filters instead, so false positives may remain.
    Pass ``order_ids`` if the items' order IDs have already been computed.
    """
    unpruned, order_ids = staging.replacing(
        ORDER_ITEMS, items
    ), order_ids or LookupKeys(items, "order_id")

    @cache
    def get_lookup_keys(source: Table, join_key: str) -> LookupKeys:
        return (
            order_ids
            if join_key == order_ids.column
            else LookupKeys(read_pruned(source), join_key)
        )

    @cache
    def read_orders() -> DataFrame:
        return scratch_table(unpruned.lookup(ORDERS, order_ids), "orders")

    def read_pruned(table: Table) -> DataFrame:
        if table not in _JOIN_PATHS:
            return unpruned[table]
        source, join_key = _JOIN_PATHS[table]
        if not order_ids.is_small:
            return apply_bloom_filter(unpruned[table], read_pruned(source), [join_key])
        return (
            read_orders()
            if table is ORDERS
            else unpruned.lookup(table, get_lookup_keys(source, join_key))
        )

    return Staging(staging.spark, read_pruned)


def stored_orders(staging: Staging, warehouse: Version, fingerprint: str) -> DataFrame:
    """Return all orders with their fact columns, materialized for reuse across large batches.

    The result is stored alongside the warehouse and recomputed when the staging ``fingerprint``,
    the customer dimension or the applied order updates change.
    """
    dependencies = [
        warehouse.tables.get(name) for name in (DIM_CUSTOMER.name, APPLIED_UPDATES)
    ]
    cache_key = [
        fingerprint,
        *(part for table in dependencies if table for part in table.parts),
    ]
    cached_version = Store(
        staging.spark, warehouse.store.folder.path("_orders")
    ).current()
    if cached_version.notes.get("inputs") != cache_key:
        customers = warehouse.read(DIM_CUSTOMER.name)
        orders = keyed_orders(
            with_applied_updates(staging, warehouse), customers, "left"
        )
        fact_columns = (name for name in FACT.columns if name in orders.columns)
        draft = cached_version.draft(keep=())
        draft.write(_KEYED_ORDERS, orders.select("customer_id", *fact_columns))
        draft.notes["inputs"] = cache_key
        cached_version = draft.publish()
    return cached_version.read(_KEYED_ORDERS)


class ItemBatch:
    """A batch of items to load into the fact table, with the warehouse's order updates applied.

    Large batches read orders from ``all_orders``, an optional callable that wraps `stored_orders`.
    """

    def __init__(
        self,
        staging: Staging,
        warehouse: Version,
        items: DataFrame,
        all_orders: Callable[[], DataFrame] | None = None,
    ):
        sources = with_applied_updates(staging, warehouse)
        self._whole = sources.taking([*DIMENSIONS, FACT], Staging.of_version(warehouse))
        self._items, self._all_orders = items, all_orders
        self._order_ids = LookupKeys(items, "order_id")
        self._tables = prune_staging_to_items(self._whole, items, self._order_ids)

    def matched(self) -> DataFrame:
        """Return each item with its fact columns, ``customer_id`` and any ``missing`` parents."""

        def with_surrogate_key(df: DataFrame, dimension: Table) -> DataFrame:
            key_lookup = self._tables[dimension].select(
                *dimension.key, *dimension.natural_key
            )
            return df.join(key_lookup, list(dimension.natural_key), "left")

        if self._all_orders and not self._order_ids.is_small:
            orders = apply_bloom_filter(self._all_orders(), self._items, ["order_id"])
        else:
            orders = keyed_orders(self._tables, self._tables[DIM_CUSTOMER], "left")
        items = with_surrogate_key(
            with_surrogate_key(self._items, DIM_SELLER), DIM_PRODUCT
        )
        orders = orders.withColumn("has_order", lit(True))
        joined_df = join_groups(items, orders, ["order_id"], "left")
        columns = dict.fromkeys(
            [*self._items.columns, "customer_id", *FACT.columns[1:]]
        )
        return joined_df.selectExpr(*columns, f"{_MISSING_PARENTS_SQL} AS missing")

    def stored(self) -> DataFrame:
        """Return the existing fact rows for the batch's orders, possibly with other rows."""
        return self._tables[FACT]

    def violations(self, written_df: DataFrame) -> list[Violation]:
        """Check constraints on the written rows and all stored rows with the same natural key."""
        if not self._order_ids.is_small:
            # Skip the semi-join shuffle if all fact rows for these orders are valid.
            parents = {dim: self._whole[dim] for dim in DIMENSIONS}
            if not find_violations({FACT: self.stored()}, parents):
                return []
        same_key_df = self.stored().join(
            written_df, list(FACT.natural_key), "left_semi"
        )
        return find_violations(
            {FACT: same_key_df}, {dim: self._tables[dim] for dim in DIMENSIONS}
        )
