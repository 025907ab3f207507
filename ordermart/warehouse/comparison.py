"""Item-level warehouse diffs and benchmarks of report serving strategies."""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct, when, xxhash64

from ordermart.functions.money import coalesce_zero
from ordermart.functions.orders import is_sale
from ordermart.operators.joins import with_bloom_flag
from ordermart.reports.revenue import (
    delivered_category_revenue,
    monthly_category_revenue,
)
from ordermart.schemas import DIM_CUSTOMER, DIM_PRODUCT, DIM_SELLER, FACT, TOTAL, Table
from ordermart.session import (
    run_concurrently,
    scratch_table,
    create_small_dataframe,
    temporary_scratch,
)
from ordermart.sources.store import Store, Version
from ordermart.warehouse.snapshot import (
    SNAPSHOT,
    refresh_snapshot,
    read_snapshot_version,
)
from ordermart.warehouse.star import StoredStar

DIFFERENCES = "warehouse_differences"
SERVING_RUNS = "serving_runs"
_EXCLUDED_COLUMNS = {
    *FACT.natural_key,
    "fact_key",
    "customer_key",
    "product_key",
    "seller_key",
}
_COMPARED_FACT_COLUMNS = [
    name for name in FACT.columns if name not in _EXCLUDED_COLUMNS
]
# For each dimension, maps the name reported in the diff to the column being compared.
_COMPARED_DIMENSION_COLUMNS = {
    DIM_CUSTOMER: {
        "customer_id": "customer_id",
        "customer_unique_id": "customer_unique_id",
        "customer_state": "state",
    },
    DIM_PRODUCT: {"product_id": "product_id", "category_english": "category_english"},
    DIM_SELLER: {"seller_id": "seller_id", "seller_state": "state"},
}
_SERVING_RUNS_SCHEMA = """comparison string, variant string, result_rows bigint, items_sold bigint,
    revenue decimal(20,2), differing_rows bigint, seconds double, plan string"""


def compare_warehouses(old: Version, new: Version, dest: str) -> DataFrame:
    """Write the items that differ between two warehouses to ``dest`` and return them.

    An item is 'added', 'removed' or 'changed'; ``changed_columns`` lists the differing item,
    customer, product and seller columns. Comparisons are null-safe and ignore surrogate keys.
    ``revenue_change`` is the item's sales revenue in ``new`` minus its revenue in ``old``.

    The fact tables are joined as stored. Dimension attributes are compared once per distinct pair
    of old and new keys, which avoids denormalizing them onto every item.
    """
    spark = old.store.spark
    keys = [dimension.key[0] for dimension in _COMPARED_DIMENSION_COLUMNS]

    def read_prefixed_fact(warehouse: Version, side: str) -> DataFrame:
        renames = {
            column: f"{side}_{column}"
            for column in ("fact_key", *keys, *_COMPARED_FACT_COLUMNS)
        }
        fact = warehouse.read(FACT.name).withColumn(f"{side}_is_sale", is_sale())
        return fact.withColumnsRenamed(renames)

    def build_struct(side: str) -> Column:
        fields = (
            col(f"{side}_{column}").alias(column) for column in _COMPARED_FACT_COLUMNS
        )
        return when(isnotnull(f"{side}_fact_key"), struct(*fields))

    def get_revenue(side: str) -> Column:
        return coalesce_zero(when(col(f"{side}_is_sale"), col(f"{side}_price")))

    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    joined = read_prefixed_fact(old, "old").join(
        read_prefixed_fact(new, "new"), list(FACT.natural_key), "full"
    )
    joined = joined.withColumns(
        {"old": build_struct("old"), "new": build_struct("new")}
    ).select(
        *FACT.natural_key,
        *(name for key in keys for name in _get_old_and_new_names(key)),
        change_type.alias("change_type"),
        _get_changed_columns(_COMPARED_FACT_COLUMNS).alias("names"),
        (get_revenue("new") - get_revenue("old")).cast(TOTAL).alias("revenue_change"),
    )
    with temporary_scratch():
        items = joined = scratch_table(joined, "pairs")
        dimension_changes = run_concurrently(
            spark,
            lambda dimension: _find_changed_dimension_keys(joined, old, new, dimension),
            _COMPARED_DIMENSION_COLUMNS,
        )
        for key, changes in zip(keys, dimension_changes):
            items = with_bloom_flag(
                items, changes, _get_old_and_new_names(key), f"near_{key}"
            )
        has_changes = "change_type <> 'changed' OR size(names) > 0"
        items = items.where(
            " OR ".join([has_changes, *(f"near_{key}" for key in keys)])
        )
        for key, changes in zip(keys, dimension_changes):
            changed_columns = expr("concat(names, coalesce(more, array()))")
            items = (
                items.join(changes, _get_old_and_new_names(key), "left")
                .withColumn("names", changed_columns)
                .drop("more")
            )
        differences = items.where(has_changes).selectExpr(
            *FACT.natural_key,
            "change_type",
            "if(change_type = 'changed', array_join(sort_array(names), ','), NULL) changed_columns",
            "revenue_change",
        )
        return Store(spark, dest).put(DIFFERENCES, differences)


def _get_old_and_new_names(key: str) -> list[str]:
    return [f"old_{key}", f"new_{key}"]


def _get_changed_columns(field_names: Iterable[str]) -> Column:
    """Return an array of the field names that differ between the ``old`` and ``new`` structs."""
    diff_exprs = (
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in field_names
    )
    return expr(f"array_compact(array({', '.join(diff_exprs)}))")


def _find_changed_dimension_keys(
    joined: DataFrame, old: Version, new: Version, dimension: Table
) -> DataFrame:
    """Return old/new key pairs whose dimension rows differ, with changed columns in ``more``."""
    key = dimension.key[0]
    column_mapping = _COMPARED_DIMENSION_COLUMNS[dimension]
    attributes = struct(
        *(col(column).alias(name) for name, column in column_mapping.items())
    )
    key_pairs = joined.select(*_get_old_and_new_names(key)).dropna().distinct()
    for side, warehouse in (("old", old), ("new", new)):
        rows = warehouse.read(dimension.name).withColumnRenamed(key, f"{side}_{key}")
        key_pairs = key_pairs.join(
            rows.select(f"{side}_{key}", attributes.alias(side)), f"{side}_{key}"
        )
    changed_pairs = key_pairs.where("old IS DISTINCT FROM new")
    return scratch_table(
        changed_pairs.select(
            *_get_old_and_new_names(key),
            _get_changed_columns(column_mapping).alias("more"),
        )
    )


class _BenchmarkRun(NamedTuple):
    rows: Counter[Row]
    seconds: float
    plan: str


def benchmark_serving(warehouse: Version, dest: str) -> DataFrame:
    """Time two reports with and without their optimizations, and count differing result rows.

    'layout' runs delivered revenue by category on a shuffled copy of the fact table ('before') and
    on its stored layout ('after'). 'snapshot' compares monthly revenue by category computed 'live'
    with the 'stored' aggregate; a stale aggregate shows up as differing rows. The warehouse is not
    modified. Runs and query plans are written to ``dest``, as is the aggregate if it is missing.
    """
    spark, star, snapshot_version = (
        warehouse.store.spark,
        StoredStar(warehouse),
        warehouse,
    )
    if SNAPSHOT not in warehouse:
        refresh_snapshot(star, dest)
        snapshot_version = Store(spark, dest).current()
    summaries = []
    with temporary_scratch():
        fact = warehouse.read(FACT.name)
        key_hash = xxhash64("fact_key")
        shuffled = scratch_table(
            fact.repartition(key_hash).sortWithinPartitions(key_hash), "fact"
        )
        comparisons = {
            "layout": {
                "before": lambda: delivered_category_revenue(
                    StoredStar(warehouse, shuffled)
                ),
                "after": lambda: delivered_category_revenue(star),
            },
            "snapshot": {
                "live": lambda: monthly_category_revenue(star, ordered=False),
                "stored": lambda: read_snapshot_version(snapshot_version),
            },
        }
        for comparison, variants in comparisons.items():
            runs = list(map(_time_report, variants.values()))
            for variant, run, other_run in zip(variants, runs, reversed(runs)):
                summaries.append((comparison, variant, *_summarize_run(run, other_run)))
    runs = create_small_dataframe(spark, summaries, _SERVING_RUNS_SCHEMA).coalesce(1)
    return Store(spark, dest).put(SERVING_RUNS, runs).drop("plan")


def _time_report(report: Callable[[], DataFrame]) -> _BenchmarkRun:
    """Time collecting a report, as a dashboard would (at most one row per month and category)."""
    start_time = time.perf_counter()
    result = report()
    rows = result.collect()
    seconds = time.perf_counter() - start_time
    return _BenchmarkRun(
        Counter(rows), seconds, result._jdf.queryExecution().executedPlan().toString()
    )


def _summarize_run(run: _BenchmarkRun, other_run: _BenchmarkRun) -> tuple:
    rows = list(run.rows.elements())
    amounts = [row.revenue for row in rows if row.revenue is not None]
    items_sold = sum(row.items_sold for row in rows)
    revenue = sum(amounts) if amounts else None
    return (
        len(rows),
        items_sold,
        revenue,
        (run.rows - other_run.rows).total(),
        run.seconds,
        run.plan,
    )
