"""Upsert into warehouse tables, keeping surrogate keys stable and writing only changed rows."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from ordermart.operators.constraints import Violation, find_violations
from ordermart.operators.joins import join_with_prefilter
from ordermart.schemas import DIMENSION_SOURCES, Table
from ordermart.session import scratch_table
from ordermart.sources.buckets import LookupKeys
from ordermart.sources.staging import Staging
from ordermart.sources.store import DraftVersion, Version
from ordermart.warehouse.dimensions import build_dimension_rows
from ordermart.warehouse.keys import assign_surrogate_keys
from ordermart.warehouse.layout import merge_rows

log = logging.getLogger(__name__)


class ChangeSet(NamedTuple):
    """The rows removed from and added to a table, and any resulting constraint violations."""

    old_rows: DataFrame
    new_rows: DataFrame
    violations: list[Violation]


def upsert(
    draft: DraftVersion, table: Table, source_df: DataFrame, target_df: DataFrame
) -> ChangeSet | None:
    """Replace ``target_df``, a subset of a table, with ``source_df``; return None if identical.

    Rows are matched on the natural key. Matched rows keep their surrogate key, and new rows get
    keys above all earlier ones. The caller is responsible for validating the change.
    """
    surrogate_key = table.key[0]
    natural_key = list(table.natural_key)
    values = struct(
        *(name for name in table.columns if name not in (surrogate_key, *natural_key))
    )
    joined_df = source_df.select(*natural_key, values.alias("new")).join(
        target_df.select(surrogate_key, *natural_key, values.alias("old")),
        natural_key,
        "full",
    )
    changed_df = scratch_table(joined_df.where("new IS DISTINCT FROM old"), "changes")
    n_changed, n_existing = changed_df.selectExpr("count(*)", "count(old)").first()
    if not n_changed:
        return None

    def unpack_rows(struct_name: str) -> DataFrame:
        non_null_df = changed_df.where(isnotnull(struct_name))
        return non_null_df.select(
            surrogate_key, *natural_key, f"{struct_name}.*"
        ).select(*table.columns)

    upserts_df = unpack_rows("new").where(isnotnull(surrogate_key))
    if n_existing < n_changed:
        inserts_df = unpack_rows("new").where(isnull(surrogate_key)).drop(surrogate_key)
        upserts_df = upserts_df.unionByName(
            assign_surrogate_keys(draft, table.name, surrogate_key, inserts_df)
        )
    return ChangeSet(
        unpack_rows("old"), merge_rows(draft, table, upserts_df, unpack_rows("old")), []
    )


def get_latest_rows(df: DataFrame, table: Table, sequence: str) -> DataFrame:
    """Return the row with the highest ``sequence`` per staging key, with that column last."""
    value_columns = [name for name in table.columns if name not in table.key]
    latest_df = df.groupBy(*table.key).agg(
        F.max(struct(sequence, *value_columns)).alias("last")
    )
    return latest_df.select(*table.key, "last.*").select(*table.columns, sequence)


def filter_valid_rows(df: DataFrame, dimension: Table) -> DataFrame:
    """Drop source rows with a null in the dimension's natural key or other required columns."""
    return df.dropna(subset=[*dimension.natural_key, *dimension.also_required])


def apply_change_feed(
    staging: Staging, dimension: Table, change_feed: DataFrame
) -> Staging:
    """Return the staging layer with a change feed applied to the dimension's source table."""
    source = DIMENSION_SOURCES[dimension]
    latest_df = get_latest_rows(
        filter_valid_rows(change_feed, dimension), source, "update_id"
    ).drop("update_id")
    unchanged_df = join_with_prefilter(
        staging[source], latest_df.select(*source.key), source.key, "left_anti"
    )
    return staging.replacing(source, unchanged_df.unionByName(latest_df))


def merge_dimension(
    draft: DraftVersion, dimension: Table, staging: Staging
) -> ChangeSet | None:
    """Upsert dimension rows from ``staging``, which must have one source row per natural key."""
    incoming_df = scratch_table(
        build_dimension_rows(staging, dimension), dimension.name
    )
    ids = LookupKeys(incoming_df, dimension.natural_key[0])
    change_set = upsert(
        draft, dimension, incoming_df, draft.lookup(dimension.name, ids)
    )
    if change_set:
        change_set.violations.extend(
            find_violations({dimension: draft.lookup(dimension.name, ids)})
        )
    return change_set


def merge_load(
    draft: DraftVersion,
    staging: Staging,
    dimension: Table,
    load: DataFrame,
    sequence: str,
) -> list[Violation]:
    """Merge a load of customers, products or sellers, keeping the highest ``sequence`` per key.

    Rows missing a required value are rejected and counted in the ``refused_<dimension>`` note.
    """
    source = DIMENSION_SOURCES[dimension]
    valid_df = filter_valid_rows(load, dimension)
    n_rejected = draft.notes[f"refused_{dimension.name}"] = (
        load.count() - valid_df.count()
    )
    if n_rejected:
        log.warning(
            "%d incoming rows for %s lack a required value", n_rejected, dimension.name
        )
    incoming_staging = staging.replacing(
        source, get_latest_rows(valid_df, source, sequence)
    )
    change_set = merge_dimension(draft, dimension, incoming_staging)
    return change_set.violations if change_set else []


def with_merge_actions(table: Table, before: Version, after: Version) -> DataFrame:
    """Label a table's rows in ``after`` as 'inserted', 'updated' or 'kept' since ``before``."""
    row_struct = struct(*table.columns)
    previous_df = before.read(table.name).select(
        *table.key, row_struct.alias("earlier")
    )
    action = (
        when(isnull("earlier"), "inserted")
        .when(row_struct == col("earlier"), "kept")
        .otherwise("updated")
    )
    joined_df = after.read(table.name).join(previous_df, list(table.key), "left")
    return joined_df.select(*table.columns, action.alias("merge_action"))
