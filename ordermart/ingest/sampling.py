"""Sample buyers and all their related rows into a small, complete staging layer for testing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from ordermart.operators.joins import matching, union_all
from ordermart.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TRANSLATIONS,
    Table,
)
from ordermart.session import run_concurrently
from ordermart.sources.staging import Staging
from ordermart.sources.store import Store

_HASH_BUCKETS = 1_000_000_000


def is_sampled(fraction: float, seed: int) -> Column:
    """Check whether a buyer is sampled. Hashing only the id keeps this stable as data is added."""
    hash_bucket = pmod(xxhash64(lit(seed), "customer_unique_id"), lit(_HASH_BUCKETS))
    return col("customer_unique_id").isNotNull() & (
        hash_bucket < fraction * _HASH_BUCKETS
    )


def sample_buyers(
    staging: Staging, dest: str, fraction: float, seed: int = 0
) -> Staging:
    """Write a staging layer with the full order history of about ``fraction`` of all buyers."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must be between 0 and 1, not {fraction}")
    draft = Store(staging.spark, dest).current().draft(keep=())

    def write_tables(tables: dict[Table, DataFrame]) -> None:
        run_concurrently(
            staging.spark, lambda table: draft.write(table.name, tables[table]), tables
        )

    customers = staging[CUSTOMERS].where(is_sampled(fraction, seed))
    sampled_orders = staging[ORDERS].join(customers, "customer_id", "left_semi")
    write_tables(
        {
            ORDERS: sampled_orders.select(*ORDERS.columns),
            TRANSLATIONS: staging[TRANSLATIONS],
        }
    )

    orders = draft.read(ORDERS.name)
    child_tables = {
        table: staging[table]
        .join(orders, "order_id", "left_semi")
        .select(*table.columns)
        for table in (ORDER_ITEMS, PAYMENTS, REVIEWS)
    }
    write_tables(
        {**child_tables, CUSTOMERS: matching(customers, orders, CUSTOMERS.key)}
    )

    items = draft.read(ORDER_ITEMS.name)
    write_tables(
        {
            table: matching(staging[table], items, table.key)
            for table in (PRODUCTS, SELLERS)
        }
    )
    return Staging.of_version(draft.publish())


def count_rows_per_order(staging: Staging) -> DataFrame:
    """Return the buyer id and item, payment and review counts for each order with a customer."""
    child_tables = {
        "item_rows": ORDER_ITEMS,
        "payment_rows": PAYMENTS,
        "review_rows": REVIEWS,
    }
    tagged_rows = union_all(
        staging[table].selectExpr("order_id", f"'{name}' AS kind")
        for name, table in child_tables.items()
    )
    counts = tagged_rows.groupBy("order_id").agg(
        *(expr(f"count_if(kind = '{name}') AS {name}") for name in child_tables)
    )
    customer_orders = staging[ORDERS].join(staging[CUSTOMERS], "customer_id")
    return (
        customer_orders.join(counts, "order_id", "left")
        .select("order_id", "customer_unique_id", *child_tables)
        .fillna(0, list(child_tables))
    )
