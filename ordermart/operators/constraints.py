"""Validate unique, not-null and foreign key constraints using aggregations."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, shiftright, xxhash64

from ordermart.operators.joins import union_all
from ordermart.schemas import DATE, TEXT, Table


class Violation(NamedTuple):
    """A violated constraint and the number of rows that violate it."""

    table: str
    constraint: str
    rows: int


class ConstraintError(ValueError):
    """Raised to prevent publishing a table that violates its constraints."""

    def __init__(self, violations: Iterable[Violation]):
        self.violations = list(violations)
        super().__init__(
            "; ".join(
                f"{table}: {rows} rows break {rule}"
                for table, rule, rows in self.violations
            )
        )


def find_orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return non-null values of ``column`` missing from the parent, with their row ``count``."""
    key_counts = child.where(col(column).isNotNull()).groupBy(column).count()
    return key_counts.join(parent.select(column), column, "left_anti")


def find_violations(
    tables: Mapping[Table, DataFrame], parents: Mapping[Table, DataFrame] | None = None
) -> list[Violation]:
    """Validate all constraints on ``tables`` and return the violations.

    Foreign keys must resolve against ``tables`` or ``parents``; the latter are not validated
    themselves. Each row emits an entry for every key value it provides (``holds``) or references
    (``needs``), and a single aggregation finds duplicate keys and unresolved references. A null in
    a required column is treated as a reference that never resolves. This exact count runs only for
    rules that `_find_candidate_violations` cannot confirm as valid, so valid tables are scanned
    once and their keys are not shuffled.
    """
    rules: list[tuple[str, str]] = []
    entries_by_table: dict[str, list[tuple[int, str]]] = {}
    candidate_ids: set[int] = set()

    def add_rule(table: Table, kind: str, columns: Sequence[str]) -> int:
        rules.append((table.name, f"{kind}({', '.join(columns)})"))
        return len(rules) - 1

    def add_entry(
        name: str, rule_id: int, key_sql: str, holds="false", needs="false"
    ) -> None:
        entry_sql = (
            f"struct({rule_id} AS rule, {key_sql}, {holds} AS holds, {needs} AS needs)"
        )
        entries_by_table.setdefault(name, []).append((rule_id, entry_sql))

    for table in tables:
        for column in table.required:
            rule_id = add_rule(table, "required", [column])
            add_entry(
                table.name,
                rule_id,
                _canonical_key_sql(table, ()),
                needs=f"{column} IS NULL",
            )
        for key in table.unique_keys:
            add_entry(
                table.name,
                add_rule(table, "unique", key),
                _canonical_key_sql(table, key),
                holds="true",
            )
        for column, parent in table.parents.items():
            rule_id, key_sql = add_rule(
                table, "foreign_key", [column]
            ), _canonical_key_sql(table, [column])
            add_entry(table.name, rule_id, key_sql, needs=f"{column} IS NOT NULL")
            add_entry(parent, rule_id, key_sql, holds="true")
            if table.schema[column].dataType == TEXT:
                candidate_ids.add(rule_id)
    if not rules:
        return []

    dfs_by_table = {
        table.name: df for table, df in {**(parents or {}), **tables}.items()
    }

    def build_entries(rule_ids: set[int]) -> DataFrame:
        return union_all(
            dfs_by_table[name].selectExpr(f"inline(array({', '.join(exprs)}))")
            for name, entries in entries_by_table.items()
            if (
                exprs := [
                    entry_sql for rule_id, entry_sql in entries if rule_id in rule_ids
                ]
            )
        ).where("holds OR needs")

    if precheck_ids := set(range(len(rules))) - candidate_ids:
        candidate_ids |= _find_candidate_violations(build_entries(precheck_ids))
    if not candidate_ids:
        return []
    violation_counts = (
        build_entries(candidate_ids)
        .groupBy("rule", "text", "number")
        .agg(count_if("holds").alias("holders"), count_if("needs").alias("needers"))
        .where("holders <> 1")
        .groupBy("rule")
        .agg(
            F.expr("sum(greatest(holders - 1, 0))"),
            F.expr("sum(if(holders = 0, needers, 0))"),
        )
    )
    violations = (
        Violation(
            *rules[rule_id],
            duplicates if rules[rule_id][1].startswith("unique") else missing,
        )
        for rule_id, duplicates, missing in sorted(violation_counts.collect())
    )
    return [violation for violation in violations if violation.rows]


def _find_candidate_violations(entries: DataFrame) -> set[int]:
    """Return IDs of rules that may be violated, using string hashes and 64-bit integer bitmaps.

    Hash collisions can cause false positives for unique keys but never hide a duplicate. They can
    hide a missing parent key, so string foreign keys must not be checked here.
    """
    bit = "shiftleft(1L, int(coalesce(number, 0) & 63))"
    present, referenced = (
        f"bit_or(if({flag}, {bit}, 0L))" for flag in ("holds", "needs")
    )
    is_candidate = f"count_if(holds) > bit_count({present}) OR ({referenced} & ~{present}) <> 0 AS doubt"
    buckets = entries.groupBy("rule", xxhash64("text"), shiftright("number", 6)).agg(
        F.expr(is_candidate)
    )
    return {
        row.rule for row in buckets.where("doubt").select("rule").distinct().collect()
    }


def _canonical_key_sql(table: Table, columns: Sequence[str]) -> str:
    """Build SQL that maps a key to a common schema of at most one string and one bigint."""
    fields = {"text": "string(NULL)", "number": "bigint(NULL)"}
    for name in columns:
        dtype = table.schema[name].dataType
        field = "text" if dtype == TEXT else "number"
        if not fields[field].endswith("(NULL)"):
            raise ValueError(f"A key of {table.name} has more than one {field} column")
        fields[field] = {TEXT: name, DATE: f"bigint(unix_date({name}))"}.get(
            dtype, f"bigint({name})"
        )
    return ", ".join(f"{expr} AS {field}" for field, expr in fields.items())


def enforce_keys(table: Table, df: DataFrame) -> None:
    """Raise `ConstraintError` unless the keys of ``table`` are non-null and unique in ``df``."""
    if violations := find_violations({table: df}):
        raise ConstraintError(violations)


def enforce_unique(name: str, df: DataFrame, key: Sequence[str]) -> None:
    """Raise `ConstraintError` if ``df`` has duplicates on ``key``. Key columns may be null."""
    if (
        duplicates := df.groupBy(*key)
        .count()
        .selectExpr("sum(count - 1)")
        .collect()[0][0]
    ):
        raise ConstraintError(
            [Violation(name, f"unique({', '.join(key)})", duplicates)]
        )
