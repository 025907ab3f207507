"""Append-only streams: landed CSV records to staging, and order items to the fact table."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ordermart.ingest.records import append_records, get_valid_records
from ordermart.operators.constraints import ConstraintError, enforce_unique
from ordermart.operators.joins import join_groups
from ordermart.schemas import (
    DIMENSION_SOURCES,
    FACT,
    KEYED_DIMENSIONS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    Table,
)
from ordermart.session import run_concurrently, scratch_table, temporary_scratch
from ordermart.sources.buckets import LookupKeys
from ordermart.sources.staging import Staging
from ordermart.sources.store import DraftVersion, Store, Version
from ordermart.streaming.runner import start_store_stream
from ordermart.warehouse.build import WarehouseBuild
from ordermart.warehouse.dimensions import DEFAULT_CALENDAR, Calendar
from ordermart.warehouse.increments import (
    DUPLICATE,
    INSERTED,
    OFF_CALENDAR,
    UNMATCHED,
    insert_items,
)
from ordermart.warehouse.matching import stored_orders
from ordermart.warehouse.upserts import (
    get_latest_rows,
    merge_dimension,
    filter_valid_rows,
)

log = logging.getLogger(__name__)

REJECTED_ITEMS = "refused_items"
INSERTED_RECORDS = "inserted_item_records"
_DATE_FOREIGN_KEY_RULE = "foreign_key(date_key)"


def stream_records(
    records: DataFrame, dest: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append valid records to the eight typed tables and quarantine invalid records."""
    return start_store_stream(records, dest, append_records, trigger_interval)


def publish_dimensions(
    staging: Staging, dest: str, calendar: Calendar = DEFAULT_CALENDAR
) -> Version:
    """Publish the dimensions of a warehouse whose fact table `stream_fact` will populate.

    Only natural key uniqueness is enforced, since duplicates would fan out fact rows. A missing
    ``customer_unique_id`` does not block a streaming load.
    """
    build = WarehouseBuild(staging, dest, calendar)
    build.require_no_fact()
    build.store_dimensions()
    run_concurrently(
        staging.spark,
        lambda table: enforce_unique(
            table.name, build.draft.read(table.name), table.natural_key
        ),
        KEYED_DIMENSIONS,
    )
    return build.draft.publish()


def stream_fact(
    items: DataFrame, staging: Staging, dest: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append incoming items to the fact table at ``dest``, assigning new surrogate keys.

    Orders, payments and reviews come from ``staging``. Unmatched and duplicate items go to
    ``refused_items``. Purchases outside the calendar are inserted and reported. Running counts are
    stored in the version notes ``unmatched_items``, ``duplicate_items`` and ``off_calendar_items``.
    """
    sources = staging.arranged_for(dest, [ORDERS, PAYMENTS, REVIEWS])
    fingerprint = staging.fingerprint() or uuid.uuid4().hex

    def process_batch(draft: DraftVersion, batch: DataFrame) -> None:
        all_orders = partial(stored_orders, sources, draft, fingerprint)
        _insert_batch(
            draft, sources, batch, keep_off_calendar=True, all_orders=all_orders
        )

    return start_store_stream(items, dest, process_batch, trigger_interval)


def insert_new_parents(
    warehouse: Version, staging: Staging, landed_records: DataFrame
) -> Version:
    """Insert new orders, customers, products and sellers from landed records, then publish.

    The first valid record for each new id is inserted; existing rows are never updated. Existing
    and new orders are stored in the warehouse for `stream_checked_items`. As in
    `publish_dimensions`, pre-existing constraint violations don't block a streaming load.
    """
    draft = warehouse.draft()
    if ORDERS.name not in draft:
        staging.copy_into(draft, [ORDERS])

    def insert_new_rows(target: Table) -> None:
        source = DIMENSION_SOURCES.get(target, target)
        records = get_valid_records(landed_records, source).withColumn(
            "earliness", -col("record_id")
        )
        records = records if target is ORDERS else filter_valid_rows(records, target)
        first_records = scratch_table(
            get_latest_rows(records, source, "earliness"), source.name
        )
        existing_rows = draft.lookup(
            target.name, LookupKeys(first_records, source.key[0])
        )
        new_rows = first_records.join(
            existing_rows, list(source.key), "left_anti"
        ).select(*source.columns)
        if target is ORDERS:
            draft.append(ORDERS.name, new_rows)
            return
        merge_result = merge_dimension(
            draft, target, staging.replacing(source, new_rows)
        )
        if merge_result and merge_result.violations:
            raise ConstraintError(merge_result.violations)

    with temporary_scratch():
        run_concurrently(staging.spark, insert_new_rows, [ORDERS, *KEYED_DIMENSIONS])
    return draft.publish()


def stream_checked_items(
    records: DataFrame, staging: Staging, dest: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Insert valid item records that satisfy all constraints into the fact table at ``dest``.

    Within a batch, records take precedence in ``record_id`` order. Unmatched, off-calendar and
    duplicate records go to ``refused_items`` with their outcome and affect no other table.
    """
    warehouse_tables = (
        [ORDERS] if ORDERS.name in Store(staging.spark, dest).current() else []
    )
    sources = staging.arranged_for(
        dest, {ORDERS, PAYMENTS, REVIEWS}.difference(warehouse_tables)
    )

    def process_batch(draft: DraftVersion, batch: DataFrame) -> None:
        items = scratch_table(get_valid_records(batch, ORDER_ITEMS), "items")
        outcomes = _insert_batch(
            draft, sources.taking(warehouse_tables, Staging.of_version(draft)), items
        )
        inserted = outcomes.where(col("outcome") == INSERTED)
        draft.append(
            INSERTED_RECORDS, inserted.select("record_id", *FACT.natural_key, "outcome")
        )

    return start_store_stream(records, dest, process_batch, trigger_interval)


def get_insert_outcomes(warehouse: Version) -> DataFrame:
    """Return each `stream_checked_items` outcome with the item's fact row count and price."""
    grain = list(FACT.natural_key)
    inserted = warehouse.read(INSERTED_RECORDS)
    records = inserted.union(warehouse.read(REJECTED_ITEMS).select(*inserted.columns))
    fact_summary = (
        warehouse.lookup(FACT.name, LookupKeys(records, "order_id"))
        .groupBy(*grain)
        .agg(F.count("*").alias("stored_rows"), F.max("price").alias("stored_price"))
    )
    return join_groups(records, fact_summary, grain, "left").fillna(0, "stored_rows")


def _insert_batch(
    draft: DraftVersion,
    sources: Staging,
    items: DataFrame,
    keep_off_calendar: bool = False,
    all_orders: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Insert a batch, store rejected items, update the counts and return each item's outcome."""
    outcomes, counts, violations = insert_items(
        draft, sources, items, keep_off_calendar, all_orders
    )
    for violation in violations:
        if not keep_off_calendar or violation.constraint != _DATE_FOREIGN_KEY_RULE:
            raise ConstraintError(violations)
        counts[OFF_CALENDAR] = violation.rows
    rejected = outcomes.where(col("outcome") != INSERTED)
    draft.append(REJECTED_ITEMS, rejected.select(*items.columns, "outcome", "missing"))
    for outcome in (UNMATCHED, DUPLICATE, OFF_CALENDAR):
        metadata_key = f"{outcome}_items"
        count = counts.get(outcome, 0)
        draft.notes[metadata_key] = draft.notes.get(metadata_key, 0) + count
        if count:
            log.warning("%d items of this batch are %s", count, outcome)
    return outcomes
