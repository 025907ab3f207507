"""Warehouse jobs over a directory of source tables. ``dest`` defaults to the shared directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from ordermart import schemas
from ordermart.functions.orders import DELIVERED_STATUS
from ordermart.ingest.records import get_valid_records
from ordermart.operators.joins import union_all
from ordermart.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT,
    ORDERS,
    Table,
)
from ordermart.session import (
    run_concurrently,
    new_result_path,
    scratch_table,
    create_small_dataframe,
)
from ordermart.sources.catalog import STAGING_LAYER, WAREHOUSE_LAYER, Catalog
from ordermart.sources.staging import Staging
from ordermart.sources.store import Store, Version
from ordermart.warehouse import (
    comparison,
    fact,
    geography,
    history,
    increments,
    keys,
    layout,
    lookups,
    order_changes,
    upserts,
)
from ordermart.warehouse.build import (
    BuildResult,
    WarehouseBuild,
    build_warehouse,
    ensure_warehouse,
)
from ordermart.warehouse.dimensions import DEFAULT_CALENDAR, Calendar
from ordermart.warehouse.incremental_load import load_increment
from ordermart.warehouse.snapshot import read_snapshot, refresh_snapshot
from ordermart.warehouse.star import LiveStar, StoredStar

SELLER_STATE_QUARTERS = """
    SELECT d.year, d.quarter, d.is_weekend, s.state AS seller_state,
           count(*) AS item_count,
           sum(f.price) AS price_total,
           sum(f.freight_value) AS freight_total
    FROM fact_order_items f
    JOIN dim_date d USING (date_key)
    JOIN dim_seller s USING (seller_key)
    GROUP BY ALL
"""

_NATURAL_IDS = ("customer_id", "product_id", "seller_id")
_EXTRACTED_COLUMNS = (
    *FACT.natural_key,
    "date_key",
    *_NATURAL_IDS,
    "customer_unique_id",
    "order_status",
    "price",
    "freight_value",
    "delivered_date",
    "estimated_delivery_date",
    "is_late",
)
_ORDER_DETAILS = (schemas.ORDER_ITEMS, ORDERS, schemas.PAYMENTS, schemas.REVIEWS)


def _dimension(
    spark: SparkSession, data_dir: str, dest: str | None, table: Table
) -> DataFrame:
    build = WarehouseBuild(
        Staging.open(spark, data_dir), dest or new_result_path(spark, table.name)
    )
    return build.publish_dimension(table).tables.read(table.name)


def _described_fact(warehouse: Version) -> DataFrame:
    """Denormalize the fact with natural ids, customer and seller state, and product category."""
    value_columns = FACT.columns[FACT.columns.index("order_status") :]
    dimension_attributes = ("customer_state", "category_english", "seller_state")
    return StoredStar(warehouse).items(
        "fact_key",
        *FACT.natural_key,
        "date_key",
        *_NATURAL_IDS,
        *value_columns,
        *dimension_attributes,
    )


def _merge_feed(base_build: BuildResult, staging: Staging, dest: str) -> BuildResult:
    bucketed_staging = staging.arranged_for(dest, _ORDER_DETAILS)
    return increments.merge_fact_changes(
        base_build, bucketed_staging, staging[schemas.ORDER_UPDATES]
    )


def _merge_loads(
    staging: Staging, dest: str | None, dimension: Table, **batches: DataFrame
) -> DataFrame:
    """Upsert batches into a dimension in order. Each keyword names its batch's sequence column."""
    dest = dest or new_result_path(staging.spark, dimension.name)
    merged = base_build = BuildResult(Store(staging.spark, dest).current())
    if dimension.name not in base_build.tables:
        merged = base_build = WarehouseBuild(staging, dest).publish_dimension(dimension)
    for sequence_column, batch in batches.items():
        options = {
            "staging": staging,
            "dimension": dimension,
            "load": batch,
            "sequence": sequence_column,
        }
        merged = merged.changed_by(partial(upserts.merge_load, **options))
    return upserts.with_merge_actions(dimension, base_build.tables, merged.tables)


def dim_customer(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Write the customer dimension, publishing it only if no ``customer_unique_id`` is null."""
    return _dimension(spark, data_dir, dest, DIM_CUSTOMER)


def dim_product(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Write the product dimension with a non-null English category name."""
    return _dimension(spark, data_dir, dest, DIM_PRODUCT)


def dim_seller(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Write the seller dimension."""
    return _dimension(spark, data_dir, dest, DIM_SELLER)


def dim_geography(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Write one location per zip prefix, aggregated from noisy geocoded addresses."""
    locations = geography.compute_zip_locations(
        Staging.open(spark, data_dir)[schemas.ZIP_POINTS]
    )
    return Store(spark, dest or new_result_path(spark, "geography")).put(
        "dim_geography", locations
    )


def calendar_order_counts(
    spark: SparkSession, data_dir: str, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Return the date dimension with daily order counts, to reveal gaps in the extracts."""
    orders = fact.enrich_orders(
        Staging.open(spark, data_dir), payments=False, reviews=False
    )
    daily_counts = orders.groupBy("date_key").agg(count("*").alias("order_count"))
    return (
        calendar.days(spark)
        .join(daily_counts, "date_key", "left")
        .fillna(0, "order_count")
    )


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment total per order, including orders absent from the fact table."""
    return fact.payment_totals(Staging.open(spark, data_dir)[schemas.PAYMENTS])


def latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest review for each order, breaking ties deterministically."""
    return fact.latest_reviews(Staging.open(spark, data_dir)[schemas.REVIEWS])


def late_delivery_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's actual and estimated delivery dates and its late delivery flag."""
    orders = fact.enrich_orders(
        Staging.open(spark, data_dir), payments=False, reviews=False
    )
    return orders.select(
        "order_id", "delivered_date", "estimated_delivery_date", "is_late"
    )


def fact_order_items(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Build the warehouse and return the fact table with its dimensions' natural ids.

    Dimensions published at ``dest`` before the initial fact load keep their surrogate keys.
    """
    staging = Staging.open(spark, data_dir)
    dest = dest or new_result_path(spark, "star")
    build_result = WarehouseBuild(staging, dest, adopt_dimensions=True).finish()
    return StoredStar(build_result.tables).items(*FACT.columns, *_NATURAL_IDS)


def warehouse_rebuild(
    spark: SparkSession,
    data_dir: str,
    dest: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> DataFrame:
    """Build and then rebuild the warehouse, reporting row and violation counts per table."""
    staging = Staging.open(spark, data_dir)
    dest = dest or new_result_path(spark, "star")
    build_warehouse(staging, dest, calendar)
    rebuilt = build_warehouse(staging, dest, calendar)
    return union_all(
        rebuilt.tables.read(table.name).selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"{rebuilt.broken_rows(table)}L AS violations",
            f"{rebuilt.published} AS published",
        )
        for table in schemas.WAREHOUSE_TABLES
    )


def warehouse_publish_gate(
    spark: SparkSession,
    data_dir: str,
    dest: str | None = None,
    calendar_end_dates: Sequence[date] = (
        date(2018, 12, 31),
        date(2017, 12, 31),
        date(2019, 12, 31),
    ),
) -> DataFrame:
    """Run one build per calendar, reporting violations, publish status and visible row counts."""
    staging = Staging.open(spark, data_dir)
    dest = dest or new_result_path(spark, "star")
    attempts = []
    for attempt, end_date in enumerate(calendar_end_dates, start=1):
        build_result = build_warehouse(staging, dest, Calendar(last=end_date))
        current = Store(spark, dest).current()
        row_counts = (
            current.read(t.name).count() if current.tables else None
            for t in (DIM_DATE, FACT)
        )
        null_person_count = build_result.broken_rows(
            DIM_CUSTOMER, "required(customer_unique_id)"
        )
        off_calendar_count = build_result.broken_rows(FACT, "foreign_key(date_key)")
        attempts.append(
            (
                attempt,
                null_person_count,
                off_calendar_count,
                build_result.published,
                *row_counts,
            )
        )
    return create_small_dataframe(
        spark,
        attempts,
        "attempt int, null_person_rows bigint, off_calendar_rows bigint, published boolean, "
        "visible_calendar_days bigint, visible_fact_rows bigint",
    )


def ad_hoc_query(
    spark: SparkSession,
    data_dir: str,
    dest: str | None = None,
    query: str = SELLER_STATE_QUARTERS,
) -> DataFrame:
    """Run a SQL query against the warehouse under ``dest``, building it if it does not exist."""
    root = dest or new_result_path(spark, "catalog")
    location = Catalog(spark, root).location(WAREHOUSE_LAYER)
    warehouse = ensure_warehouse(Staging.open(spark, data_dir), location).tables
    return Catalog(spark, root, warehouse=warehouse).sql(query, WAREHOUSE_LAYER)


def layout_pruned_scan(
    spark: SparkSession,
    data_dir: str,
    dest: str | None = None,
    status: str = DELIVERED_STATUS,
    start_date: date = date(2018, 1, 15),
    end_date: date = date(2018, 3, 31),
) -> DataFrame:
    """Write a partitioned, sorted fact extract, then scan it for one status and date range."""
    items = LiveStar.open(spark, data_dir).items(*_EXTRACTED_COLUMNS)
    extract = layout.write_monthly_extract(
        items, dest or new_result_path(spark, "extract")
    )
    return layout.filter_extract_by_status_and_date(
        extract, status, start_date, end_date
    ).select(*FACT.natural_key, "date_key", *_NATURAL_IDS, "price", "freight_value")


def layout_key_lookups(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Ensure lookup copies exist, then look up the top seller, product and person by item count."""
    dest = dest or new_result_path(spark, "star")
    warehouse = ensure_warehouse(
        Staging.open(spark, data_dir), dest, lookups=True
    ).tables

    def run_lookup(entity_type: str) -> DataFrame:
        return lookups.get_items_by_entity_id(
            warehouse, entity_type, lookups.get_most_frequent_id(warehouse, entity_type)
        ).selectExpr(
            f"'{entity_type}' AS lookup",
            f"{lookups.LOOKUP_IDS[entity_type][1]} AS lookup_id",
            *FACT.natural_key,
            "date_key",
            "order_status",
            "price",
        )

    return union_all(
        run_concurrently(spark, run_lookup, ["seller", "product", "person"])
    )


def warehouse_current_lookups(
    spark: SparkSession,
    data_dir: str,
    dest: str | None = None,
    status: str = "shipped",
    start_date: date = date(2018, 1, 15),
    end_date: date = date(2018, 3, 31),
) -> DataFrame:
    """Merge the change feed, then immediately query by date range, status and most frequent ids."""
    staging = Staging.open(spark, data_dir)
    dest = dest or new_result_path(spark, "star")
    base_build = ensure_warehouse(staging, dest, lookups=True)
    merged = _merge_feed(base_build, staging, dest).tables

    def run_lookup(lookup_type: str) -> DataFrame:
        if lookup_type == "date":
            items = lookups.get_items_between(merged, start_date, end_date)
        elif lookup_type == "status":
            items = lookups.get_items_by_status(merged, status)
        else:
            items = lookups.get_items_by_entity_id(
                merged,
                lookup_type,
                lookups.get_most_frequent_id(base_build.tables, lookup_type),
            )
        columns = (
            *FACT.natural_key,
            "date_key",
            "order_status",
            *lookups.ID_COLUMNS,
            "price",
        )
        return items.select(lit(lookup_type).alias("lookup"), *columns)

    return union_all(
        run_concurrently(spark, run_lookup, ["date", "status", *lookups.LOOKUP_IDS])
    )


def snapshot_create(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Write the snapshot of monthly revenue by category and read it back from storage."""
    dest = dest or new_result_path(spark, "snapshot")
    refresh_snapshot(LiveStar.open(spark, data_dir), dest)
    return read_snapshot(spark, dest)


def surrogate_keys(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Assign surrogate keys to staged and then change feed orders; replay the feed as a no-op."""
    staging = Staging.open(spark, data_dir)
    dest = dest or new_result_path(spark, "keys")
    keys.register_ids(staging[ORDERS].select("order_id"), "order_key", 1, dest)
    feed_ids = staging[schemas.ORDER_UPDATES].select("order_id")
    keys.register_ids(feed_ids, "order_key", 2, dest)
    return keys.register_ids(feed_ids, "order_key", 2, dest)


def orders_upsert(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Merge the change feed into the orders table, initializing it from staging if needed."""
    staging = Staging.open(spark, data_dir)
    dest = dest or new_result_path(spark, "orders")
    if ORDERS.name not in Store(spark, dest).current():
        order_changes.store_orders(staging[ORDERS], dest)
    return order_changes.merge_orders(staging[schemas.ORDER_UPDATES], dest).read(
        ORDERS.name
    )


def fact_incremental_merge(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Apply the change feed to the fact table, building the warehouse if it does not exist."""
    staging = Staging.open(spark, data_dir)
    dest = dest or new_result_path(spark, "star")
    base_build = ensure_warehouse(staging, dest)
    merged = _merge_feed(base_build, staging, dest)
    return increments.fact_merge_actions(base_build.tables, merged.tables).select(
        "fact_key",
        *FACT.natural_key,
        "date_key",
        "order_status",
        "price",
        "delivered_date",
        "estimated_delivery_date",
        "is_late",
        "merge_action",
    )


def dim_product_upsert(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Upsert the landed product records into the dimension, preserving surrogate keys."""
    staging = Staging.open(spark, data_dir)
    valid_records = scratch_table(
        get_valid_records(staging[schemas.EXTRACT_RECORDS], schemas.PRODUCTS)
    )
    return _merge_loads(staging, dest, DIM_PRODUCT, record_id=valid_records)


def dim_customer_upsert(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Upsert the landed customer records, then their corrections, into the dimension."""
    staging = Staging.open(spark, data_dir)
    valid_records = scratch_table(
        get_valid_records(staging[schemas.EXTRACT_RECORDS], schemas.CUSTOMERS)
    )
    corrections = staging[schemas.CUSTOMER_UPDATES]
    return _merge_loads(
        staging, dest, DIM_CUSTOMER, record_id=valid_records, update_id=corrections
    )


def fact_reprocess_unmatched(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Merge the dimension change feeds and insert the waiting items that now match."""
    staging = Staging.open(spark, data_dir)
    dest = dest or new_result_path(spark, "star")
    base_build = ensure_warehouse(staging, dest)
    feeds = {
        dimension: staging[feed] for dimension, feed in schemas.DIMENSION_FEEDS.items()
    }
    bucketed_staging = staging.arranged_for(dest, _ORDER_DETAILS[1:])
    retry_result = increments.retry_waiting_items(base_build, bucketed_staging, feeds)
    is_new = col("fact_key") >= keys.get_next_surrogate_key(
        base_build.tables, FACT.name, "fact_key"
    )
    action = when(is_new, "inserted").otherwise("kept")
    return _described_fact(retry_result.tables).withColumn("merge_action", action)


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Load landed records into staging and the warehouse under ``dest``, and return the fact table.

    Layers that do not exist yet are first initialized from the staged tables in ``data_dir``.
    """
    source = Staging.open(spark, data_dir)
    catalog = Catalog(spark, dest or new_result_path(spark, "catalog"))
    staging_store = catalog.store(STAGING_LAYER)
    if not staging_store.current().tables:
        source.copy_into(draft := staging_store.current().draft())
        draft.publish()
    staging = Staging.of_version(staging_store.current())
    base_build = ensure_warehouse(staging, catalog.location(WAREHOUSE_LAYER))
    return _described_fact(
        load_increment(
            source[schemas.EXTRACT_RECORDS], staging_store, base_build
        ).tables
    )


def warehouse_diff(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Build warehouses before and after applying all change feeds; return the items that differ."""
    dest = dest or new_result_path(spark, "diff")
    old_staging = Staging.open(spark, data_dir)
    changes = order_changes.get_latest_updates(old_staging[schemas.ORDER_UPDATES])
    new_staging = old_staging.replacing(
        ORDERS,
        order_changes.get_orders_after_changes(
            old_staging[ORDERS], changes, sieve=True
        ),
    )
    for dimension, feed in schemas.DIMENSION_FEEDS.items():
        new_staging = upserts.apply_change_feed(
            new_staging, dimension, old_staging[feed]
        )
    staging_by_path = {f"{dest}/old": old_staging, f"{dest}/new": new_staging}
    warehouses = run_concurrently(
        spark,
        lambda path: build_warehouse(staging_by_path[path], path).tables,
        staging_by_path,
    )
    return comparison.compare_warehouses(*warehouses, f"{dest}/differences")


def serving_comparison(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Benchmark the fact layout and the materialized aggregate, and check that results match."""
    catalog = Catalog(spark, dest or new_result_path(spark, "catalog"))
    build_result = ensure_warehouse(
        Staging.open(spark, data_dir), catalog.location(WAREHOUSE_LAYER)
    )
    return comparison.benchmark_serving(
        build_result.tables, catalog.location("serving")
    )


def order_status_history(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Write the status history of each order."""
    rows = history.build_status_history(
        Staging.open(spark, data_dir)[schemas.ORDER_UPDATES]
    )
    return Store(spark, dest or new_result_path(spark, "history")).put(
        "order_status_history", rows
    )


def person_address_history(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Write the shipping address history of each person."""
    rows = history.build_address_history(Staging.open(spark, data_dir))
    store = Store(spark, dest or new_result_path(spark, "history"))
    return store.put("person_address_history", rows)
