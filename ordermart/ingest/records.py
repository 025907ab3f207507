"""Validate and cast landed CSV records, each of which has its own header and target table.

Parsing is a projection: it needs no shuffle or Python UDFs, and works in batch and streaming.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from ordermart.functions import csv_text
from ordermart.operators.joins import union_all
from ordermart.schemas import EXTRACT_RECORDS, STAGING_TABLES, TEXT, Table
from ordermart.session import run_concurrently
from ordermart.sources.store import DraftVersion, Store, Version

log = logging.getLogger(__name__)

QUARANTINE = "quarantine"
ACCEPTED = "accepted"
# Rejection reasons for records that cannot be split into their target table's columns.
STRUCTURAL_ERROR_REASONS = ("unknown_table", "bad_header", "malformed")
_RAW_TEXT_COLUMNS = ("header_text", "record_text")


def cell_sql(table: Table, column: str) -> str:
    """Return SQL for the string value of ``column`` in a validated record of ``table``."""
    return f"cell_{table.columns.index(column)}"


def sql_array(names: Iterable[str | None]) -> str:
    """Build a SQL array literal of table or column names."""
    return f"array({', '.join('string(NULL)' if name is None else repr(name) for name in names)})"


def case_by_table(tables: Sequence[Table], build_expr: Callable[[Table], str]) -> str:
    """Build a SQL CASE expression on ``target_table`` that yields null for unlisted tables."""
    branches = " ".join(
        f"WHEN '{table.name}' THEN {build_expr(table)}" for table in tables
    )
    return f"CASE target_table {branches} END"


def validate_records(
    records: DataFrame, tables: Sequence[Table] = STAGING_TABLES
) -> DataFrame:
    """Parse each record and validate it against its target table's schema.

    Adds ``cell_0``, ``cell_1``, ... with the string values in schema order, ``reason`` (null for
    a valid record) and the offending ``column_name``. The first applicable reason is
    reported: unknown_table, bad_header, malformed, bad_value, null_key.
    """
    names_by_position = list(zip_longest(*(table.columns for table in tables)))
    positions = range(len(names_by_position))
    parsed = _add_columns_with_barrier(
        records,
        f"int(array_position({sql_array(t.name for t in tables)}, target_table)) - 1 AS _table",
        f"{csv_text.clean_header('header_text')} AS _names",
        f"{csv_text.split_record('record_text')} AS _fields",
    )
    with_positions = _add_columns_with_barrier(
        parsed,
        "octet_length(_names) - octet_length(replace(_names, ',')) + 1 AS _width",
        *(
            f"find_in_set(get({sql_array(names)}, _table), _names) AS _place_{i}"
            for i, names in enumerate(names_by_position)
        ),
    )
    with_fields = _add_columns_with_barrier(
        with_positions,
        *(f"get(_fields, _place_{i} - 1) AS _field_{i}" for i in positions),
    )
    unquoted = _add_columns_with_barrier(
        with_fields,
        *(f"{csv_text.unquote_field(f'_field_{i}')} AS cell_{i}" for i in positions),
    )
    # A header has no unknown or duplicate names if the matched column count equals its width.
    matched_count_sql = " + ".join(f"if(_place_{i} > 0, 1, 0)" for i in positions)
    with_errors = _add_columns_with_barrier(
        unquoted,
        f"""CASE
            WHEN _table < 0 OR _table IS NULL THEN 'unknown_table'
            WHEN _width IS DISTINCT FROM {matched_count_sql} THEN 'bad_header'
            WHEN _width IS DISTINCT FROM array_size(_fields) THEN 'malformed'
        END AS _bad_shape""",
        f"{case_by_table(tables, _first_invalid_column)} AS _bad_value",
        f"{case_by_table(tables, _first_null_key)} AS _null_key",
    )
    return with_errors.selectExpr(
        *records.columns,
        """CASE
            WHEN _bad_shape IS NOT NULL THEN _bad_shape
            WHEN _bad_value IS NOT NULL THEN 'bad_value'
            WHEN _null_key IS NOT NULL THEN 'null_key'
        END AS reason""",
        "CASE WHEN _bad_shape IS NULL THEN coalesce(_bad_value, _null_key) END AS column_name",
        *(f"cell_{i}" for i in positions),
    )


def _add_columns_with_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Add columns through a single-row generator that acts as an optimization barrier.

    With a plain projection, Spark would inline the parsing into every downstream filter and compile
    all steps into one method too large for the JVM to JIT-compile.
    """
    return df.selectExpr("*", f"inline(array(struct({', '.join(columns)})))")


def _first_failing_column(conditions: dict[str, str]) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return f"CASE {branches} END" if conditions else "string(NULL)"


def _first_invalid_column(table: Table) -> str:
    def parse_failure_sql(name: str) -> str:
        raw_value = cell_sql(table, name)
        parsed_value = csv_text.parse_value(raw_value, table.schema[name].dataType)
        return f"{raw_value} IS NOT NULL AND {parsed_value} IS NULL"

    non_text_columns = [
        column.name for column in table.schema if column.dataType != TEXT
    ]
    return _first_failing_column(
        {name: parse_failure_sql(name) for name in non_text_columns}
    )


def _first_null_key(table: Table) -> str:
    return _first_failing_column(
        {name: f"{cell_sql(table, name)} IS NULL" for name in table.key}
    )


@contextmanager
def checked_once(
    records: DataFrame, tables: Sequence[Table] = STAGING_TABLES
) -> Iterator[DataFrame]:
    """Yield the result of `validate_records`, cached for reuse within the ``with`` block.

    Only rejected records keep their raw text. With multiple tables, partitions are sorted by
    reason and target table before caching, so each reader can prune irrelevant cached batches.
    """
    raw_columns = {
        name: when(isnotnull("reason"), col(name)) for name in _RAW_TEXT_COLUMNS
    }
    validated = validate_records(records, tables).withColumns(raw_columns)
    if len(tables) > 1:
        validated = validated.sortWithinPartitions("reason", "target_table")
    validated.persist()
    try:
        yield validated
    finally:
        validated.unpersist()


def filter_by_target(records: DataFrame, *tables: Table) -> DataFrame:
    """Return the records whose ``target_table`` is one of the given tables."""
    return records.where(col("target_table").isin([table.name for table in tables]))


def select_typed_rows(
    validated: DataFrame, table: Table, *extra_columns: str
) -> DataFrame:
    """Return a table's valid records cast to its schema, with ``extra_columns`` first."""
    cast_exprs = (
        f"try_cast({cell_sql(table, column.name)} AS {column.dataType.simpleString()}) AS {column.name}"
        for column in table.schema
    )
    return (
        filter_by_target(validated, table)
        .where("reason IS NULL")
        .selectExpr(*extra_columns, *cast_exprs)
    )


def get_valid_records(records: DataFrame, table: Table) -> DataFrame:
    """Return ``record_id`` and the typed columns of the valid landed records for ``table``."""
    return select_typed_rows(
        validate_records(filter_by_target(records, table), [table]), table, "record_id"
    )


def get_rejected_records(validated: DataFrame) -> DataFrame:
    """Return the invalid records in raw form, with their ``reason`` and ``column_name``."""
    rejected = validated.where("reason IS NOT NULL")
    return rejected.select(*EXTRACT_RECORDS.columns, "reason", "column_name")


def with_record_key(validated: DataFrame) -> DataFrame:
    """Add each valid record's key in a table-independent form: ``key_id``, optional ``key_no``."""

    def key_part_sql(index: int) -> str:
        keyed_tables = [table for table in STAGING_TABLES if len(table.key) > index]
        key_sql = case_by_table(
            keyed_tables, lambda table: cell_sql(table, table.key[index])
        )
        return f"CASE WHEN reason IS NULL THEN {key_sql} END"

    return validated.selectExpr(
        "*",
        f"{key_part_sql(0)} AS key_id",
        f"try_cast({key_part_sql(1)} AS INT) AS key_no",
    )


def append_records(
    draft: DraftVersion, records: DataFrame, tables: Sequence[Table] = STAGING_TABLES
) -> None:
    """Append valid records to their typed tables and invalid records to the quarantine table.

    Cumulative accepted and per-reason rejected counts are stored in ``draft.notes["records"]``.
    """
    with checked_once(records, tables) as validated:
        outcome_counts = dict(
            validated.groupBy(coalesce("reason", lit(ACCEPTED))).count().collect()
        )
        outputs = {
            table.name: select_typed_rows(validated, table, "record_id")
            for table in tables
        }
        outputs[QUARANTINE] = get_rejected_records(validated)
        run_concurrently(
            records.sparkSession,
            lambda name: draft.append(name, outputs[name]),
            outputs,
        )
    if rejected_counts := {
        reason: count for reason, count in outcome_counts.items() if reason != ACCEPTED
    }:
        log.warning(
            "%d refused records: %s", sum(rejected_counts.values()), rejected_counts
        )
    previous_counts = draft.notes.get("records", {})
    draft.notes["records"] = {
        outcome: previous_counts.get(outcome, 0) + outcome_counts.get(outcome, 0)
        for outcome in sorted({*previous_counts, *outcome_counts})
    }


def ingest_records(
    records: DataFrame, dest: str, tables: Sequence[Table] = STAGING_TABLES
) -> Version:
    """Overwrite the given tables at ``dest``, and their quarantine entries, with ``records``."""
    draft = Store(records.sparkSession, dest).current().draft()
    draft.notes.pop("records", None)
    draft.drop(*(table.name for table in tables))
    if QUARANTINE in draft:
        existing_quarantine = draft.read(QUARANTINE)
        is_other_table = ~col("target_table").isin([table.name for table in tables])
        retained_quarantine = existing_quarantine.where(is_other_table).join(
            records, "record_id", "left_anti"
        )
        draft.write(QUARANTINE, retained_quarantine)
    append_records(draft, records, tables)
    return draft.publish()


def summarize_ingest(version: Version) -> DataFrame:
    """Count stored rows, quarantined rows and null cells in stored rows per target table."""

    def get_stored_row_stats(table: Table) -> DataFrame:
        null_count_sql = " + ".join(f"int({name} IS NULL)" for name in table.columns)
        return version.read(table.name).selectExpr(
            f"'{table.name}' AS target_table",
            "true AS is_stored",
            f"{null_count_sql} AS null_cells",
        )

    rejected = version.read(QUARANTINE).selectExpr(
        "target_table", "false AS is_stored", "0 AS null_cells"
    )
    return (
        union_all(
            [
                rejected,
                *(
                    get_stored_row_stats(table)
                    for table in STAGING_TABLES
                    if table.name in version
                ),
            ]
        )
        .groupBy("target_table")
        .agg(
            expr("count_if(is_stored) AS stored_rows"),
            expr("count_if(NOT is_stored) AS quarantined_rows"),
            expr("sum(null_cells) AS null_cells"),
        )
    )
