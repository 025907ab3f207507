"""Atomic per-file loading of deliveries. A file is one delivery's records for one table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    when,
)

from ordermart.ingest.records import (
    filter_by_target,
    checked_once,
    sql_array,
    select_typed_rows,
    with_record_key,
)
from ordermart.operators.constraints import enforce_keys
from ordermart.operators.joins import matching
from ordermart.schemas import BIGINT, STAGING_TABLES, Table
from ordermart.session import run_concurrently
from ordermart.sources.buckets import LookupKeys
from ordermart.sources.staging import Staging
from ordermart.sources.store import Store, Version

log = logging.getLogger(__name__)

LOAD_REPORT = "load_report"
APPEND_REPORT = "append_report"
_FILE_KEY = ["delivery_id", "target_table"]
_REQUIRED_FILES = sql_array(table.name for table in STAGING_TABLES)


def find_missing_files(records: DataFrame) -> DataFrame:
    """Return one row for each of the eight required files that is missing from a delivery."""
    known_target = when(
        array_contains(expr(_REQUIRED_FILES), col("target_table")), col("target_table")
    )
    received_files = records.groupBy("delivery_id").agg(
        collect_set(known_target).alias("files")
    )
    missing_files = array_except(expr(_REQUIRED_FILES), "files")
    return received_files.select(
        "delivery_id", explode(missing_files).alias("missing_table")
    )


def compute_file_outcomes(validated: DataFrame) -> DataFrame:
    """Determine the load outcome of each file.

    A delivery without all eight files is 'incomplete'. Otherwise its files load in order. The first
    with an invalid record or duplicate key is marked 'failed', and later files are 'skipped'.
    """
    key_counts = (
        with_record_key(validated)
        .groupBy(*_FILE_KEY, "key_id", "key_no")
        .agg(count("*").alias("records"), count("reason").alias("invalid"))
    )
    file_stats = key_counts.groupBy(*_FILE_KEY).agg(
        F.sum("records").alias("record_count"),
        F.sum("invalid").alias("invalid_records"),
        expr("sum(if(key_id IS NULL, 0, records - 1)) AS repeated_keys"),
    )
    load_order = array_position(expr(_REQUIRED_FILES), col("target_table"))
    delivery_window = Window.partitionBy("delivery_id")
    has_errors = expr("invalid_records > 0 OR repeated_keys > 0")
    outcome = (
        when(count("*").over(delivery_window) < len(STAGING_TABLES), "incomplete")
        .when(
            load_order > F.min(when(has_errors, load_order)).over(delivery_window),
            "skipped",
        )
        .when(has_errors, "failed")
        .otherwise("loaded")
    )
    return file_stats.withColumn("outcome", outcome).selectExpr(
        "*", "if(outcome = 'loaded', record_count, 0) AS rows_loaded"
    )


def load_deliveries(records: DataFrame, dest: str) -> DataFrame:
    """Write the typed rows of each accepted file and return the stored per-file load report.

    Output files are sorted by ``delivery_id`` rather than partitioned by it, which would create
    millions of small files. Use `open_delivery` to read a single delivery.
    """
    spark = records.sparkSession
    draft = Store(spark, dest).current().draft()
    with checked_once(filter_by_target(records, *STAGING_TABLES)) as validated:
        loaded_files = draft.write(LOAD_REPORT, compute_file_outcomes(validated)).where(
            "outcome = 'loaded'"
        )

        def write_table(table: Table) -> None:
            df = select_typed_rows(validated, table, "delivery_id").join(
                filter_by_target(loaded_files, table), "delivery_id", "left_semi"
            )
            draft.write(table.name, df.sortWithinPartitions("delivery_id"))

        run_concurrently(spark, write_table, STAGING_TABLES)
    return draft.publish().read(LOAD_REPORT)


def open_delivery(spark: SparkSession, dest: str, delivery_id: int) -> Staging:
    """Return the staging tables for a single delivery written by `load_deliveries`."""
    version = Store(spark, dest).current()

    def read_table(table: Table) -> DataFrame:
        df = version.read(table.name).where(col("delivery_id") == delivery_id)
        return df.select(*table.columns)

    return Staging(spark, read_table)


def init_append_table(df: DataFrame, table: Table, dest: str) -> None:
    """Initialize a keyed table for `append_files`. The initial rows have a null ``delivery_id``."""
    draft = Store(df.sparkSession, dest).current().draft()
    initial_rows = df.select(
        *table.columns, lit(None).cast(BIGINT).alias("delivery_id")
    )
    enforce_keys(table, draft.write(table.name, initial_rows, table.layout, df.count()))
    draft.publish()


def append_files(records: DataFrame, table: Table, dest: str) -> Version:
    """Append delivered files to a stored table, atomically per file.

    A key is owned by the stored table if it exists there, otherwise by the first delivery with a
    valid record for it. A file is appended if it owns as many keys as it has records, which rules
    out invalid records, duplicates within the file and key conflicts. The ``append_report`` table
    records each file's outcome: 'appended', 'refused', or 'already_appended' on a rerun.
    """
    key_columns = list(table.key)
    draft = Store(records.sparkSession, dest).current().draft()
    with checked_once(filter_by_target(records, table), [table]) as validated:
        valid_rows = select_typed_rows(validated, table, "delivery_id").select(
            *table.columns, "delivery_id"
        )
        existing_rows = matching(
            draft.lookup(table.name, LookupKeys(valid_rows, key_columns[0])),
            valid_rows,
            key_columns,
        )
        candidates = existing_rows.selectExpr(
            *key_columns, "struct(false AS is_new, delivery_id) AS claim"
        ).union(
            valid_rows.selectExpr(
                *key_columns, "struct(true AS is_new, delivery_id) AS claim"
            )
        )
        key_owners = (
            candidates.groupBy(*key_columns)
            .agg(F.min("claim").alias("owner"))
            .select("owner.*")
        )
        file_stats = (
            validated.selectExpr("boolean(NULL) AS is_new", "delivery_id")
            .union(key_owners.where("delivery_id IS NOT NULL"))
            .groupBy("delivery_id")
            .agg(
                expr("count_if(is_new IS NULL) AS record_count"),
                expr("count_if(is_new) AS new_keys"),
                expr("count_if(NOT is_new) AS stored_keys"),
            )
            .where("record_count > 0")
        )
        outcome = """CASE record_count
            WHEN new_keys THEN 'appended' WHEN stored_keys THEN 'already_appended' ELSE 'refused'
        END AS outcome"""
        report = draft.write(APPEND_REPORT, file_stats.selectExpr("*", outcome))
        accepted_files = report.where("outcome = 'appended'")
        new_rows = valid_rows.join(accepted_files, "delivery_id", "left_semi")
        draft.append(table.name, new_rows.select(*valid_rows.columns))
    draft.notes["files"] = dict(report.groupBy("outcome").count().collect())
    log.info("Files for %s by outcome: %s", table.name, draft.notes["files"])
    return draft.publish()
