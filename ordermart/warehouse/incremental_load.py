"""Incremental load of landed records into staging, the dimensions, the fact and its aggregate.

The record with the highest ``record_id`` wins for each key, and staged rows store that id, so loads
are idempotent and batches may arrive out of order. Staging is published first. The affected
warehouse rows are then recomputed from staging, so a run that fails between the two steps can be
recovered by rerunning it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from ordermart.ingest.records import (
    QUARANTINE,
    cell_sql,
    validate_records,
    get_rejected_records,
    select_typed_rows,
)
from ordermart.operators.constraints import Violation
from ordermart.operators.joins import union_all
from ordermart.schemas import (
    CUSTOMERS,
    DIM_DATE,
    DIM_PRODUCT,
    DIMENSION_SOURCES,
    FACT,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    STAGING_TABLES,
    TRANSLATIONS,
    WAITING_ITEMS,
    Table,
)
from ordermart.session import run_concurrently, scratch_table, temporary_scratch
from ordermart.sources.buckets import LookupKeys, BucketLayout
from ordermart.sources.staging import Staging
from ordermart.sources.store import DraftVersion, Store, Version
from ordermart.warehouse.build import BuildResult
from ordermart.warehouse.dimensions import Calendar
from ordermart.warehouse.increments import restate_orders, store_waiting_items
from ordermart.warehouse.layout import find_rows
from ordermart.warehouse.snapshot import sync_snapshot_with_fact
from ordermart.warehouse.star import StoredStar
from ordermart.warehouse.upserts import ChangeSet, get_latest_rows, merge_dimension

RecordsByTable = dict[Table, DataFrame]


def load_increment(
    raw_records: DataFrame, staging: Store, warehouse: BuildResult
) -> BuildResult:
    """Merge landed records into a staging layer and into the warehouse that was built from it.

    Invalid records, customers with a null ``customer_unique_id`` and orders outside the warehouse
    calendar are quarantined in staging. Reviews are appended; all other records are upserted as
    full rows. Surrogate keys are preserved. The dimensions, the fact and its monthly aggregate
    are published atomically, and only if the changed rows satisfy all constraints.
    """
    date_range = (
        warehouse.tables.read(DIM_DATE.name)
        .selectExpr("min(date_key)", "max(date_key)")
        .first()
    )
    with temporary_scratch():
        validated = flag_constraint_violations(
            validate_records(raw_records), Calendar(*date_range)
        )
        validated = scratch_table(
            validated.sortWithinPartitions("target_table"), "records"
        )
        valid_counts = dict(
            validated.where("reason IS NULL").groupBy("target_table").count().collect()
        )
        target_tables = (
            table for table in STAGING_TABLES if table.name in valid_counts
        )
        records = {
            table: select_typed_rows(validated, table, "record_id")
            for table in target_tables
        }
        staged = Staging.of_version(
            _merge_into_staging(
                staging.current(), records, get_rejected_records(validated)
            )
        )
        return warehouse.changed_by(lambda draft: _restate(draft, staged, records))


def flag_constraint_violations(validated: DataFrame, calendar: Calendar) -> DataFrame:
    """Set a rejection ``reason`` on otherwise valid records that violate a warehouse constraint."""
    person_id_column = "customer_unique_id"
    purchase_column = "order_purchase_timestamp"
    purchase_date = expr(
        f"date(try_cast({cell_sql(ORDERS, purchase_column)} AS TIMESTAMP_NTZ))"
    )
    checks = [
        (
            CUSTOMERS,
            person_id_column,
            "null_person",
            isnull(cell_sql(CUSTOMERS, person_id_column)),
        ),
        (
            ORDERS,
            purchase_column,
            "off_calendar",
            ~purchase_date.between(calendar.first, calendar.last),
        ),
    ]
    for table, column, reason, is_violation in checks:
        should_reject = (
            isnull("reason") & (col("target_table") == table.name) & is_violation
        )
        validated = validated.withColumns(
            {
                "reason": when(should_reject, reason).otherwise(col("reason")),
                "column_name": when(should_reject, column).otherwise(
                    col("column_name")
                ),
            }
        )
    return validated


def _merge_into_staging(
    current: Version, records: RecordsByTable, refused: DataFrame
) -> Version:
    draft = current.draft()

    def append_new_records(
        table_name: str, rows: DataFrame, layout: BucketLayout
    ) -> None:
        if table_name in draft:
            existing_rows = draft.lookup(table_name, LookupKeys(rows, layout.bucket_by))
            rows = scratch_table(
                rows.join(existing_rows, "record_id", "left_anti").select(*rows.columns)
            )
        if table_name not in draft or not rows.isEmpty():
            draft.append(table_name, rows, layout)

    def merge_table(table: Table) -> None:
        draft.add_column(table.name, "record_id", "bigint")
        columns = draft.read(table.name).columns
        if not table.key:
            append_new_records(
                table.name, records[table].select(*columns), table.layout
            )
            return
        staged_rows = draft.lookup(table.name, LookupKeys(records[table], table.key[0]))
        newer_rows = (
            get_latest_rows(records[table], table, "record_id")
            .join(
                staged_rows.selectExpr(*table.key, "record_id AS in_force"),
                list(table.key),
                "left",
            )
            .where("in_force IS NULL OR record_id > in_force")
        )
        newer_rows = scratch_table(newer_rows.select(*columns), table.name)
        if not newer_rows.isEmpty():
            draft.merge(table.name, newer_rows, table.key)

    run_concurrently(draft.store.spark, merge_table, records)
    append_new_records(QUARANTINE, refused, BucketLayout("record_id"))
    return current if draft.tables == current.tables else draft.publish()


def _restate(
    draft: DraftVersion, staging: Staging, records: RecordsByTable
) -> list[Violation]:
    before = draft.draft()
    store_waiting_items(draft, staging)

    def upsert_dimension(dimension: Table) -> ChangeSet | None:
        source = DIMENSION_SOURCES[dimension]
        source_dfs = []
        if source in records:
            source_dfs.append(
                staging.lookup(source, LookupKeys(records[source], source.key[0]))
            )
        if source is PRODUCTS and TRANSLATIONS in records:
            source_dfs.append(
                staging.lookup(
                    source, LookupKeys(records[TRANSLATIONS], TRANSLATIONS.key[0])
                )
            )
        if not source_dfs:
            return None
        staged_changes = staging.replacing(source, union_all(source_dfs).distinct())
        return merge_dimension(draft, dimension, staged_changes)

    changes = dict(
        zip(
            DIMENSION_SOURCES,
            run_concurrently(staging.spark, upsert_dimension, DIMENSION_SOURCES),
        )
    )
    if order_id_dfs := _find_affected_orders(draft, records):
        affected_orders = scratch_table(union_all(order_id_dfs).distinct(), "orders")
        changes[FACT] = restate_orders(
            draft, staging, LookupKeys(affected_orders, "order_id")
        )
    sync_snapshot_with_fact(draft, before, *_get_changed_sales(before, draft, changes))
    return [
        violation
        for change in changes.values()
        if change
        for violation in change.violations
    ]


def _find_affected_orders(
    warehouse: Version, records: RecordsByTable
) -> list[DataFrame]:
    """Return ids of orders with incoming records or items waiting on an incoming dimension row."""
    order_tables = records.keys() & {ORDERS, ORDER_ITEMS, PAYMENTS, REVIEWS}
    dimension_sources = records.keys() & DIMENSION_SOURCES.values()
    waiting_items = warehouse.read(WAITING_ITEMS.name)
    retry_dfs = [
        waiting_items.join(records[table], list(table.key), "left_semi")
        for table in dimension_sources
    ]
    return [
        df.select("order_id")
        for df in [*(records[t] for t in order_tables), *retry_dfs]
    ]


def _get_changed_sales(
    before: Version, after: Version, changes: dict[Table, ChangeSet | None]
) -> tuple[StoredStar, StoredStar]:
    """Return the before and after star schemas, limited to changed or recategorized fact rows."""
    old_rows = new_rows = before.read(FACT.name).limit(0)
    if fact_changes := changes.get(FACT):
        old_rows = fact_changes.old_rows
        new_rows = fact_changes.new_rows
    if product_changes := changes.get(DIM_PRODUCT):
        join_keys = ["product_key", "category_english"]
        recategorized = scratch_table(
            product_changes.old_rows.join(
                product_changes.new_rows, join_keys, "left_anti"
            )
        )
        product_keys = LookupKeys(recategorized, "product_key")
        old_rows = old_rows.unionByName(
            find_rows(before, FACT, product_keys)
        ).distinct()
        new_rows = new_rows.unionByName(find_rows(after, FACT, product_keys)).distinct()
    return StoredStar(before, old_rows), StoredStar(after, new_rows)
