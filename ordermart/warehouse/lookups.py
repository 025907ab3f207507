"""Item lookups on a warehouse version by date range, order status or entity id.

Each returns full fact rows with their dimensions' natural ids. Results are correct on any
warehouse; with lookup copies (see `layout`), reads are pruned to one bucket or a subset of pages.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from ordermart.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT,
    KEYED_DIMENSIONS,
    Table,
)
from ordermart.session import run_concurrently, scratch_table, create_small_dataframe
from ordermart.sources.buckets import LookupKeys
from ordermart.sources.store import Version
from ordermart.warehouse.layout import find_rows
from ordermart.warehouse.star import StoredStar

# Maps each entity type to its dimension and natural id column.
LOOKUP_IDS = {
    "customer": (DIM_CUSTOMER, "customer_id"),
    "person": (DIM_CUSTOMER, "customer_unique_id"),
    "product": (DIM_PRODUCT, "product_id"),
    "seller": (DIM_SELLER, "seller_id"),
}
ID_COLUMNS = [column for _, column in LOOKUP_IDS.values()]


def get_items_between(
    warehouse: Version, start_date: date, end_date: date
) -> DataFrame:
    """Return the items purchased between ``start_date`` and ``end_date``, inclusive."""
    in_range = col("date_key").between(start_date, end_date)
    return _with_natural_ids(warehouse, warehouse.read(FACT.name).where(in_range))


def get_items_by_status(warehouse: Version, status: str) -> DataFrame:
    """Return the items whose order status exactly matches ``status``."""
    return _with_natural_ids(
        warehouse, warehouse.read(FACT.name).where(col("order_status") == status)
    )


def get_items_by_entity_id(
    warehouse: Version, entity_type: str, entity_id: str | None
) -> DataFrame:
    """Return all items for one customer, person, product or seller. A null id matches no rows."""
    dimension = LOOKUP_IDS[entity_type][0]
    keys = LookupKeys(
        get_dimension_rows_by_id(warehouse, entity_type, entity_id), dimension.key[0]
    )
    return _with_natural_ids(warehouse, find_rows(warehouse, FACT, keys))


def get_dimension_rows_by_id(
    warehouse: Version, entity_type: str, entity_id: str | None
) -> DataFrame:
    """The row of one customer, product or seller, or all customer rows of one person."""
    dimension, id_column = LOOKUP_IDS[entity_type]
    id_df = create_small_dataframe(
        warehouse.store.spark, [[entity_id]], f"{id_column} string"
    ).dropna()
    return find_rows(warehouse, dimension, LookupKeys(id_df, id_column))


def get_most_frequent_id(warehouse: Version, entity_type: str) -> str | None:
    """Return the id of the entity with the most items, breaking ties by the smallest id."""
    id_column = LOOKUP_IDS[entity_type][1]
    counts = StoredStar(warehouse).totals(id_column, items=lit(1)).dropna()
    top_row = counts.orderBy(desc("items"), id_column).head()
    return top_row[id_column] if top_row else None


def _with_natural_ids(warehouse: Version, fact_rows: DataFrame) -> DataFrame:
    joined = fact_rows = scratch_table(fact_rows, "lookup")

    def get_referenced_rows(dimension: Table) -> DataFrame:
        return find_rows(warehouse, dimension, LookupKeys(fact_rows, dimension.key[0]))

    dimension_dfs = run_concurrently(
        warehouse.store.spark, get_referenced_rows, KEYED_DIMENSIONS
    )
    for dimension, dimension_df in zip(KEYED_DIMENSIONS, dimension_dfs):
        joined = joined.join(dimension_df, list(dimension.key))
    return joined.select(*FACT.columns, *ID_COLUMNS)
