"""Data quality jobs that run on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.quality import audits, checks
from ordermart.schemas import EXTRACT_RECORDS, ORDER_ITEMS, PAYMENTS
from ordermart.session import new_result_path
from ordermart.sources.staging import Staging
from ordermart.warehouse.build import build_warehouse
from ordermart.warehouse.star import LiveStar


def dq_report(spark: SparkSession, data_dir: str, dest: str | None = None) -> DataFrame:
    """Build the warehouse, run the eight checks on the stored tables and return the failures."""
    staging = Staging.open(spark, data_dir)
    build = build_warehouse(staging, dest or new_result_path(spark, "star"))
    return checks.build_quality_report(
        checks.QualityCheckInputs.stored(staging, build.tables)
    )


def dq_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's affected count and pass/fail status from staging, without a build."""
    counts_df = checks.run_checks(
        checks.QualityCheckInputs.preview(Staging.open(spark, data_dir))
    )
    return counts_df.selectExpr("*", "affected_count = 0 AS passed").orderBy(
        "check_name"
    )


def dq_bad_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact rows that fail the quality report's amount or review score checks."""
    star = LiveStar.open(spark, data_dir)
    fact_df = star.items(*ORDER_ITEMS.key, "price", "freight_value", "review_score")
    return checks.find_invalid_fact_rows(fact_df)


def dq_dropped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged items dropped from the fact table, with the reasons."""
    return audits.dropped_items(Staging.open(spark, data_dir))


def constraint_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that would be duplicated if all valid landed records were staged."""
    staging = Staging.open(spark, data_dir)
    return audits.find_duplicate_keys(staging, staging[EXTRACT_RECORDS])


def constraint_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each required column of the landed records."""
    return audits.count_missing_required_fields(
        Staging.open(spark, data_dir)[EXTRACT_RECORDS]
    )


def constraint_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id or date missing from its parent table, with its referencing row count."""
    return audits.find_foreign_key_violations(Staging.open(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose payments don't match their item prices plus freight."""
    staging = Staging.open(spark, data_dir)
    return audits.find_unreconciled_payments(staging[ORDER_ITEMS], staging[PAYMENTS])
