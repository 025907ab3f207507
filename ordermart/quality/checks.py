"""The eight warehouse data quality checks. They are read-only, so they can run at any time."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ordermart.functions.orders import HIGHEST_SCORE, LOWEST_SCORE
from ordermart.operators.joins import union_all
from ordermart.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT, ORDER_ITEMS
from ordermart.sources.staging import Staging
from ordermart.sources.store import Version
from ordermart.warehouse.dimensions import customer_rows, product_rows
from ordermart.warehouse.order_changes import APPLIED_UPDATES
from ordermart.warehouse.star import LiveStar

# Source data errors that can be detected from a single fact row.
INVALID_VALUE_CONDITIONS = {
    "dq_null_amounts": "price IS NULL OR freight_value IS NULL",
    "dq_negative_amounts": "price < 0 OR freight_value < 0",
    "dq_review_score_range": f"review_score NOT BETWEEN {LOWEST_SCORE} AND {HIGHEST_SCORE}",
}
_LATE_FLAG_MISMATCH = "is_late <> (delivered_date > estimated_delivery_date)"


def _fact_row_count_sql(condition: str = "true") -> str:
    return f"coalesce(sum(if({condition}, _weight, 0)), 0)"


# For each check, the SQL for each table's contribution to the affected row count.
CHECKS = {
    "dq_row_count_parity": {
        "order_items": "count(*)",
        "fact": f"-{_fact_row_count_sql()}",
    },
    "dq_duplicate_grain": {
        "fact": f"{_fact_row_count_sql()} - count(DISTINCT struct(order_id, order_item_id))"
    },
    **{
        name: {"fact": _fact_row_count_sql(condition)}
        for name, condition in INVALID_VALUE_CONDITIONS.items()
    },
    "dq_late_flag_consistency": {"fact": _fact_row_count_sql(_LATE_FLAG_MISMATCH)},
    "dq_null_category": {"dim_product": "count_if(category_english IS NULL)"},
    "dq_duplicate_customer": {"dim_customer": "count(*) - count(DISTINCT customer_id)"},
}


class QualityCheckInputs(NamedTuple):
    """The input tables for the quality checks.

    ``fact_weight`` is the number of identical rows each fact row represents (default 1). It allows
    checking a join suspected of fanning out without producing the duplicate rows.
    """

    order_items: DataFrame
    fact: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    fact_weight: Column | int = 1

    @classmethod
    def stored(cls, staging: Staging, warehouse: Version) -> QualityCheckInputs:
        """Read the inputs from a stored warehouse, excluding staged items of deleted orders."""
        items_df = staging[ORDER_ITEMS]
        if APPLIED_UPDATES in warehouse:
            deleted_df = warehouse.read(APPLIED_UPDATES).where("is_deleted")
            items_df = items_df.join(deleted_df, "order_id", "left_anti")
        warehouse_dfs = (
            warehouse.read(table.name) for table in (FACT, DIM_PRODUCT, DIM_CUSTOMER)
        )
        return cls(items_df, *warehouse_dfs)

    @classmethod
    def preview(cls, staging: Staging) -> QualityCheckInputs:
        """Derive the inputs from staging, to validate new data without the cost of a build."""
        surrogate_keys = {"fact_key", "customer_key", "product_key", "seller_key"}
        columns = [name for name in FACT.columns if name not in surrogate_keys]
        # Seller and product attributes force both joins, so duplicate ids fan out as in a build.
        fact_df = LiveStar(staging).items(
            *columns, "seller_state", "product_category_name"
        )
        return cls(
            staging[ORDER_ITEMS], fact_df, product_rows(staging), customer_rows(staging)
        )


def run_checks(
    inputs: QualityCheckInputs, names: Sequence[str] = tuple(CHECKS)
) -> DataFrame:
    """Return each named check's ``affected_count`` (0 if it passes), scanning each table once."""
    inputs = inputs._replace(
        fact=inputs.fact.withColumn("_weight", lit(inputs.fact_weight))
    )
    partial_counts = []
    for table, df in inputs._asdict().items():
        entries = [
            f"'{name}', {CHECKS[name][table]}"
            for name in names
            if table in CHECKS[name]
        ]
        if entries:
            counts_df = df.selectExpr(f"map({', '.join(entries)}) AS counts")
            partial_counts.append(
                counts_df.selectExpr("explode(counts) AS (check_name, part)")
            )
    affected_count = F.abs(F.sum("part")).alias("affected_count")
    return union_all(partial_counts).groupBy("check_name").agg(affected_count)


def build_quality_report(
    inputs: QualityCheckInputs, names: Sequence[str] = tuple(CHECKS)
) -> DataFrame:
    """Return the failed checks, sorted by name. An empty result means that all checks passed."""
    return run_checks(inputs, names).where("affected_count > 0").orderBy("check_name")


def find_invalid_fact_rows(fact_df: DataFrame) -> DataFrame:
    """Return each fact row once for every amount or review score check that it fails."""
    checks_sql = ", ".join(
        f"if({condition}, '{name}', NULL)"
        for name, condition in INVALID_VALUE_CONDITIONS.items()
    )
    return (
        fact_df.where(" OR ".join(INVALID_VALUE_CONDITIONS.values()))
        .selectExpr(f"explode(array({checks_sql})) AS check_name", *fact_df.columns)
        .where("check_name IS NOT NULL")
    )
