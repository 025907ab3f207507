"""Incremental updates to the fact table.

Each step reads only the buckets for the affected orders, customers, products and sellers, and
writes only changed rows. Bucket pruning also applies to staging if it is a loaded layer or comes
from `Staging.arranged_for`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from ordermart.operators.constraints import Violation
from ordermart.operators.joins import (
    join_with_prefilter,
    join_groups,
    apply_bloom_filter,
    union_all,
    with_bloom_flag,
)
from ordermart.schemas import DIM_DATE, FACT, ORDER_ITEMS, WAITING_ITEMS, Table
from ordermart.session import run_concurrently, scratch_table
from ordermart.sources.buckets import LookupKeys
from ordermart.sources.staging import Staging
from ordermart.sources.store import DraftVersion, Version
from ordermart.warehouse.build import BuildResult
from ordermart.warehouse.keys import get_next_surrogate_key, assign_surrogate_keys
from ordermart.warehouse.layout import append_rows
from ordermart.warehouse.matching import ItemBatch
from ordermart.warehouse.order_changes import APPLIED_UPDATES, record_newer_updates
from ordermart.warehouse.upserts import ChangeSet, merge_load, upsert

INSERTED = "inserted"
UNMATCHED = "unmatched"
OFF_CALENDAR = "off_calendar"
DUPLICATE = "duplicate"
_GRAIN = list(FACT.natural_key)


class Insertion(NamedTuple):
    """Insert result: items with their ``outcome``, counts per outcome and constraint violations."""

    items: DataFrame
    counts: dict[str, int]
    violations: list[Violation]


def restate_orders(
    draft: DraftVersion, staging: Staging, order_ids: LookupKeys
) -> ChangeSet | None:
    """Recompute the given orders' fact rows to match a full rebuild; return None if unchanged."""
    batch = ItemBatch(
        staging, draft, scratch_table(staging.lookup(ORDER_ITEMS, order_ids), "items")
    )
    matched = scratch_table(batch.matched(), "matched")
    if WAITING_ITEMS.name in draft:
        _restate_waiting(draft, matched, draft.lookup(WAITING_ITEMS.name, order_ids))
    change = upsert(
        draft,
        FACT,
        matched.where("missing IS NULL"),
        draft.lookup(FACT.name, order_ids),
    )
    if change:
        change.violations.extend(batch.violations(change.new_rows))
    return change


def merge_fact_changes(
    base_build: BuildResult, staging: Staging, updates: DataFrame
) -> BuildResult:
    """Merge updated, late-arriving and deleted orders into the fact table.

    Only items of orders with a newer update are recomputed, and retained rows keep their
    ``fact_key``. The updates are stored in the warehouse so that a later rebuild also applies them.
    """

    def apply_updates(draft: DraftVersion) -> list[Violation]:
        changed_order_ids = LookupKeys(record_newer_updates(draft, updates), "order_id")
        change = (
            None
            if changed_order_ids.is_empty
            else restate_orders(draft, staging, changed_order_ids)
        )
        return change.violations if change else []

    return base_build.changed_by(apply_updates)


def fact_merge_actions(before: Version, after: Version) -> DataFrame:
    """Return the fact table of ``after`` with a ``merge_action`` column.

    New rows are 'inserted', existing rows of updated orders are 'updated', and the rest are 'kept'.
    """
    fact = after.read(FACT.name)
    if APPLIED_UPDATES not in after:
        return fact.withColumn("merge_action", lit("kept"))
    applied_updates = after.read(APPLIED_UPDATES).select("order_id", "update_id")
    if APPLIED_UPDATES in before:
        applied_updates = applied_updates.join(
            before.read(APPLIED_UPDATES), "update_id", "left_anti"
        )
    action = (
        when(
            col("fact_key") >= get_next_surrogate_key(before, FACT.name, "fact_key"),
            "inserted",
        )
        .when(isnotnull("update_id"), "updated")
        .otherwise("kept")
    )
    joined = join_with_prefilter(fact, applied_updates, ["order_id"], "left")
    return joined.select(*FACT.columns, action.alias("merge_action"))


def insert_items(
    draft: DraftVersion,
    staging: Staging,
    items: DataFrame,
    keep_off_calendar: bool = False,
    get_all_orders: Callable[[], DataFrame] | None = None,
) -> Insertion:
    """Append the items that satisfy the fact table's constraints, leaving existing rows unchanged.

    Each item gets the first applicable outcome: 'unmatched', 'off_calendar', 'duplicate' if the
    fact or an earlier inserted item has the same natural key, otherwise 'inserted'. Arrival order
    follows ``record_id`` if that column is present, and is arbitrary otherwise.
    """
    batch = ItemBatch(staging, draft, items, get_all_orders)
    calendar_dates = draft.read(DIM_DATE.name).selectExpr(
        "date_key", "true AS on_calendar"
    )
    candidates = batch.matched().join(calendar_dates, "date_key", "left")
    if WAITING_ITEMS.name not in draft:
        candidates = candidates.drop("customer_id")
    off_calendar = (
        isnotnull("date_key") & isnull("on_calendar") & lit(not keep_off_calendar)
    )
    rejection_reason = when(isnotnull("missing"), UNMATCHED).when(
        off_calendar, OFF_CALENDAR
    )
    has_record_id = "record_id" in items.columns
    arrival_order = col("record_id") if has_record_id else monotonically_increasing_id()
    candidates = scratch_table(
        candidates.withColumns({"outcome": rejection_reason, "arrival": arrival_order}),
        "items",
    )
    classified = _refuse_duplicates(
        candidates, batch.stored() if FACT.name in draft else None
    )

    counts = dict(classified.groupBy("outcome").count().collect())
    if INSERTED not in counts and FACT.name in draft:
        return Insertion(classified, counts, [])
    valid_items = classified.where(col("outcome") == INSERTED).select(*FACT.columns[1:])
    rows = assign_surrogate_keys(draft, FACT.name, "fact_key", valid_items)
    written = append_rows(draft, FACT, rows, counts.get(INSERTED, 0))
    return Insertion(classified, counts, batch.violations(written))


def _refuse_duplicates(
    candidates: DataFrame, existing_rows: DataFrame | None
) -> DataFrame:
    """Classify each item that has no outcome yet as 'duplicate' or 'inserted'.

    Natural key hashes identify potential duplicates, so only those rows need to be shuffled and
    compared.
    """
    key_hash = xxhash64(*_GRAIN).alias("grain")
    inputs = (
        {True: candidates}
        if existing_rows is None
        else {True: candidates, False: existing_rows}
    )
    hashes = union_all(
        df.select(key_hash, lit(is_new).alias("new")) for is_new, df in inputs.items()
    )
    duplicate_hashes = hashes.groupBy("grain").agg(
        expr("count(*) > 1 AND bool_or(new) AS is_shared")
    )
    duplicate_hashes = scratch_table(duplicate_hashes.where("is_shared"), "shared")
    if duplicate_hashes.isEmpty():
        return candidates.fillna(INSERTED, "outcome")

    flagged = with_bloom_flag(
        candidates.select("*", key_hash), duplicate_hashes, ["grain"], "contested"
    )
    potential_duplicates = flagged.where("contested")
    if existing_rows is not None:
        existing_keys = apply_bloom_filter(
            existing_rows.select(*_GRAIN, "fact_key", key_hash),
            duplicate_hashes,
            ["grain"],
        ).drop("grain")
        rejection_reason = coalesce("outcome", when(isnotnull("fact_key"), DUPLICATE))
        potential_duplicates = potential_duplicates.join(
            existing_keys, _GRAIN, "left"
        ).withColumn("outcome", rejection_reason)
    first_arrivals = (
        potential_duplicates.where("outcome IS NULL")
        .groupBy(*_GRAIN)
        .agg(F.min("arrival").alias("first"))
    )
    outcome_sql = f"coalesce(outcome, if(arrival = first, '{INSERTED}', '{DUPLICATE}'))"
    potential_duplicates = join_groups(
        potential_duplicates, first_arrivals, _GRAIN, "left"
    ).withColumn("outcome", expr(outcome_sql))
    unique_items = flagged.where("NOT contested").fillna(INSERTED, "outcome")
    classified = union_all(
        df.select(*candidates.columns) for df in (unique_items, potential_duplicates)
    )
    return scratch_table(classified, "outcomes")


def store_waiting_items(draft: DraftVersion, staging: Staging) -> None:
    """Create the waiting items table from staged items missing from the fact, unless it exists.

    This requires a one-time anti-join of both full tables. It is then maintained incrementally.
    """
    if WAITING_ITEMS.name not in draft:
        items = staging[ORDER_ITEMS]
        missing_keys = items.select(*_GRAIN).join(
            draft.read(FACT.name), _GRAIN, "left_anti"
        )
        missing_items = join_with_prefilter(
            items,
            scratch_table(missing_keys.distinct(), "lacking"),
            _GRAIN,
            "left_semi",
        )
        waiting_items = ItemBatch(
            staging, draft, scratch_table(missing_items, "items")
        ).matched()
        waiting_items = waiting_items.select(*WAITING_ITEMS.columns)
        draft.write(WAITING_ITEMS.name, waiting_items, WAITING_ITEMS.layout)


def retry_waiting_items(
    base_build: BuildResult,
    staging: Staging,
    dimension_feeds: Mapping[Table, DataFrame],
) -> BuildResult:
    """Merge each dimension's change feed, then insert the waiting items that now match.

    Within a feed, the highest ``update_id`` wins for each id. Existing fact rows are unchanged.
    Unmatched items remain in the waiting items table, which records their missing references.
    """

    def retry(draft: DraftVersion) -> list[Violation]:
        store_waiting_items(draft, staging)
        dimension_violations = run_concurrently(
            staging.spark,
            lambda table: merge_load(
                draft, staging, table, dimension_feeds[table], "update_id"
            ),
            dimension_feeds,
        )
        waiting_items = draft.read(WAITING_ITEMS.name)
        items = waiting_items.select(*ORDER_ITEMS.columns)
        insert_result = insert_items(draft, staging, items, keep_off_calendar=True)
        _restate_waiting(draft, insert_result.items, waiting_items)
        return [
            v
            for violations in [*dimension_violations, insert_result.violations]
            for v in violations
        ]

    return base_build.changed_by(retry)


def _restate_waiting(
    draft: DraftVersion, matched: DataFrame, previous_items: DataFrame
) -> None:
    """Replace the waiting ``previous_items`` with the ``matched`` rows that lack a reference."""
    waiting_items = matched.where("missing IS NOT NULL").select(*WAITING_ITEMS.columns)
    symmetric_diff = (
        waiting_items.union(previous_items)
        .groupBy(*WAITING_ITEMS.columns)
        .count()
        .where("count = 1")
    )
    changed_keys = scratch_table(symmetric_diff.select(*_GRAIN), "waiting")
    if not changed_keys.isEmpty():
        draft.merge(
            WAITING_ITEMS.name,
            waiting_items.join(changed_keys, _GRAIN, "left_semi"),
            _GRAIN,
            changed_keys,
        )
