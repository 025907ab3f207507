"""The full nightly pipeline: CSV extracts to staging, star schema, checks, snapshot and reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermart.ingest.extracts import load_staging
from ordermart.quality.checks import QualityCheckInputs, build_quality_report
from ordermart.reports import customers, delivery, products, revenue
from ordermart.session import run_concurrently, create_small_dataframe
from ordermart.sources.catalog import (
    REPORT_LAYER,
    STAGING_LAYER,
    WAREHOUSE_LAYER,
    Catalog,
)
from ordermart.sources.staging import Staging
from ordermart.sources.store import Version
from ordermart.warehouse.build import BuildResult, build_warehouse
from ordermart.warehouse.dimensions import DEFAULT_CALENDAR, Calendar
from ordermart.warehouse.snapshot import refresh_snapshot
from ordermart.warehouse.star import Star, StoredStar

QUALITY_REPORT = "dq_report"
STANDARD_REPORTS: dict[str, Callable[[Star], DataFrame]] = {
    "monthly_revenue_trend": revenue.monthly_revenue_trend,
    "top_products_by_category": products.top_products_by_category,
    "cohort_retention": customers.cohort_retention,
    "rfm_segmentation": customers.rfm_segmentation,
    "delivered_category_revenue": revenue.delivered_category_revenue,
    "cumulative_revenue": revenue.cumulative_revenue,
    "category_revenue_share": revenue.category_revenue_share,
    "late_delivery_by_state": delivery.late_delivery_by_state,
    "monthly_category_revenue": revenue.monthly_category_revenue,
}


@dataclass(frozen=True)
class RunResult:
    """The layers published by a run and the result of its warehouse build."""

    layers: dict[str, Version]
    build: BuildResult

    def row_counts(self) -> DataFrame:
        """Return the row count of each output table, read back from storage."""
        spark = self.layers[STAGING_LAYER].store.spark
        outputs = [
            (layer, name)
            for layer, version in self.layers.items()
            for name in sorted(version.tables)
        ]

        def count_rows(output: tuple[str, str]) -> tuple[str, str, int]:
            layer, name = output
            return layer, name, self.layers[layer].read(name).count()

        rows = run_concurrently(spark, count_rows, outputs)
        return create_small_dataframe(
            spark, rows, "layer string, output_name string, row_count bigint"
        )


def publish_standard_reports(
    catalog: Catalog, staging: Staging, warehouse: Version
) -> Version:
    """Publish the quality report and the nine standard reports as a single version."""
    star = StoredStar(warehouse)
    draft = catalog.store(REPORT_LAYER).current().draft(keep=())

    def write_report(name: str) -> None:
        if name == QUALITY_REPORT:
            draft.write(
                name,
                build_quality_report(QualityCheckInputs.stored(staging, warehouse)),
            )
        else:
            draft.write(name, STANDARD_REPORTS[name](star))

    run_concurrently(catalog.spark, write_report, [QUALITY_REPORT, *STANDARD_REPORTS])
    return draft.publish()


def run_all(
    spark: SparkSession,
    csv_dir: str,
    root: str,
    calendar: Calendar = DEFAULT_CALENDAR,
    file_names: Mapping[str, str] | None = None,
) -> RunResult:
    """Rebuild every layer under ``root`` from the extracts in ``csv_dir``.

    Failed quality checks are recorded and don't stop the run. A warehouse constraint violation
    stops it after staging, leaving the previous warehouse and report versions current.
    """
    catalog = Catalog(spark, root)
    staging = load_staging(spark, csv_dir, catalog.location(STAGING_LAYER), file_names)
    layers = {STAGING_LAYER: catalog.store(STAGING_LAYER).current()}
    build = build_warehouse(staging, catalog.location(WAREHOUSE_LAYER), calendar)
    if build.published:
        refresh_snapshot(StoredStar(build.tables), catalog.location(WAREHOUSE_LAYER))
        layers[WAREHOUSE_LAYER] = catalog.store(WAREHOUSE_LAYER).current()
        layers[REPORT_LAYER] = publish_standard_reports(catalog, staging, build.tables)
    return RunResult(layers, build)
