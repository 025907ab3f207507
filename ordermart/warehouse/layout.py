"""Physical layout of the warehouse, optimized for data skipping on selective queries.

The fact table has one directory per order hash bucket, and its files are sorted by status and date
so that Parquet min/max statistics prune most pages. For lookups by another id, a table can have
copies bucketed by that column, which act as secondary indexes. Copies belong to the same version
as their base table and are updated in the same step, so they are never stale.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermart.functions.orders import month_of
from ordermart.schemas import DIM_CUSTOMER, FACT, KEYED_DIMENSIONS, Table
from ordermart.session import run_concurrently
from ordermart.sources.buckets import LookupKeys, BucketLayout
from ordermart.sources.store import DraftVersion, Store, Version

# Index the fact and each dimension by that dimension's surrogate key, and customers by person id.
LOOKUP_COPIES = (
    *(
        (table, dimension.key[0])
        for dimension in KEYED_DIMENSIONS
        for table in (FACT, dimension)
    ),
    (DIM_CUSTOMER, "customer_unique_id"),
)
MONTHLY_EXTRACT = "items_by_month"


def get_lookup_copy_name(table: Table, column: str) -> str:
    return f"{table.name}_by_{column}"


def has_lookup_copies(warehouse: Version) -> bool:
    return all(
        get_lookup_copy_name(*copy_spec) in warehouse for copy_spec in LOOKUP_COPIES
    )


def write_lookup_copies(draft: DraftVersion) -> None:
    """Write the bucketed copies used for lookups by customer, person, product and seller."""

    def write_copy(copy_spec: tuple[Table, str]) -> None:
        table, column = copy_spec
        rows = draft.read(table.name)
        draft.write(
            get_lookup_copy_name(table, column),
            rows,
            BucketLayout(column),
            rows.count(),
        )

    run_concurrently(draft.store.spark, write_copy, LOOKUP_COPIES)


def find_rows(warehouse: Version, table: Table, keys: LookupKeys) -> DataFrame:
    """Return the rows matching ``keys``, using the key column's lookup copy if one exists."""
    copy_name = get_lookup_copy_name(table, keys.column)
    return warehouse.lookup(copy_name if copy_name in warehouse else table.name, keys)


def append_rows(
    draft: DraftVersion, table: Table, rows: DataFrame, n_rows: int
) -> DataFrame:
    """Append rows to a warehouse table and its lookup copies, and return the written rows."""
    written = draft.append(table.name, rows, table.layout, n_rows)
    run_concurrently(
        draft.store.spark,
        lambda column: draft.append(
            get_lookup_copy_name(table, column), written, n_rows=n_rows
        ),
        _get_lookup_copy_columns(draft, table),
    )
    return written


def merge_rows(
    draft: DraftVersion, table: Table, rows: DataFrame, old_rows: DataFrame
) -> DataFrame:
    """Replace ``old_rows`` with ``rows`` in a table and its lookup copies; return the written rows.

    Each copy's merge key includes its bucket column, so a row that moves to another bucket is
    deleted from the old one and each bucket can still be read independently.
    """
    written = draft.merge(table.name, rows, table.natural_key, clear=old_rows)

    def merge_copy(column: str) -> None:
        draft.merge(
            get_lookup_copy_name(table, column),
            written,
            [column, *table.natural_key],
            clear=old_rows,
        )

    run_concurrently(
        draft.store.spark, merge_copy, _get_lookup_copy_columns(draft, table)
    )
    return written


def _get_lookup_copy_columns(warehouse: Version, table: Table) -> list[str]:
    return [
        column
        for column in table.columns
        if get_lookup_copy_name(table, column) in warehouse
    ]


def write_monthly_extract(items: DataFrame, dest: str) -> Version:
    """Write fact rows partitioned by purchase month and sorted by status and date.

    This is a denormalized, point-in-time extract intended for date range scans.
    """
    draft = Store(items.sparkSession, dest).current().draft()
    rebalanced = items.withColumn("purchase_month", month_of()).hint(
        "rebalance", "purchase_month"
    )
    sorted_items = rebalanced.sortWithinPartitions(
        "purchase_month", *FACT.layout.sort_by
    )
    draft.write(MONTHLY_EXTRACT, sorted_items, partition_by=["purchase_month"])
    return draft.publish()


def filter_extract_by_status_and_date(
    extract: Version, status: str, start_date: date, end_date: date
) -> DataFrame:
    """Filter the extract by order status and an inclusive purchase date range."""
    return (
        extract.read(MONTHLY_EXTRACT)
        .where(col("purchase_month").between(start_date.replace(day=1), end_date))
        .where(
            (col("order_status") == status)
            & col("date_key").between(start_date, end_date)
        )
        .drop("purchase_month")
    )
