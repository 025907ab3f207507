"""Ingestion jobs for a directory of source tables. ``dest`` defaults to the shared directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.ingest import deliveries, records, sampling
from ordermart.schemas import (
    EXTRACT_RECORDS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    Table,
)
from ordermart.session import new_result_path
from ordermart.sources.staging import Staging
from ordermart.sources.store import Store


def _read_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Staging.open(spark, data_dir)[EXTRACT_RECORDS]


def _ingest_table(
    spark: SparkSession, data_dir: str, dest: str | None, table: Table
) -> DataFrame:
    table_records = records.filter_by_target(
        _read_landed_records(spark, data_dir), table
    )
    version = records.ingest_records(
        table_records, dest or new_result_path(spark, "ingest"), [table]
    )
    return version.read(table.name)


def ingest_order_items(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Ingest valid landed order-item records into a typed table, matching columns by name."""
    return _ingest_table(spark, data_dir, dest, ORDER_ITEMS)


def ingest_orders(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Ingest valid landed order records, parsing their five timestamps as TIMESTAMP_NTZ."""
    return _ingest_table(spark, data_dir, dest, ORDERS)


def ingest_reviews(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Ingest valid landed review records, preserving their free-text fields."""
    return _ingest_table(spark, data_dir, dest, REVIEWS)


def ingest_missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required files missing from each delivery, without loading any data."""
    return deliveries.find_missing_files(_read_landed_records(spark, data_dir))


def ingest_quarantine(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Route all landed records to typed tables or quarantine, and return the rejected records."""
    version = records.ingest_records(
        _read_landed_records(spark, data_dir), dest or new_result_path(spark, "ingest")
    )
    return version.read(records.QUARANTINE).select(
        "record_id", "delivery_id", "target_table", "reason", "column_name"
    )


def ingest_load_report(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Load each delivered file atomically with strict validation, and return per-file outcomes."""
    return deliveries.load_deliveries(
        _read_landed_records(spark, data_dir),
        dest or new_result_path(spark, "deliveries"),
    )


def append_payments(
    spark: SparkSession, data_dir: str, dest: str | None = None
) -> DataFrame:
    """Append each delivered payments file that satisfies the table's primary key constraint."""
    staging = Staging.open(spark, data_dir)
    dest = dest or new_result_path(spark, "payments")
    if PAYMENTS.name not in Store(spark, dest).current():
        deliveries.init_append_table(staging[PAYMENTS], PAYMENTS, dest)
    return deliveries.append_files(staging[EXTRACT_RECORDS], PAYMENTS, dest).read(
        PAYMENTS.name
    )


def buyer_sample(
    spark: SparkSession, data_dir: str, dest: str | None = None, fraction: float = 0.1
) -> DataFrame:
    """Write a deterministic buyer sample as a staging layer and return its row counts per order."""
    sample = sampling.sample_buyers(
        Staging.open(spark, data_dir),
        dest or new_result_path(spark, "sample"),
        fraction,
    )
    return sampling.count_rows_per_order(sample)
