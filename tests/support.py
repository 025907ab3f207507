"""Helpers for building small tables and comparing Spark results with expected rows."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import DataType, DecimalType
from pyspark.sql.pandas.types import to_arrow_schema

from ordermart import schemas
from ordermart.schemas import Table
from ordermart.session import session_settings

SOURCE_TABLES = (
    *schemas.STAGING_TABLES,
    schemas.EXTRACT_RECORDS,
    schemas.ORDER_UPDATES,
    *schemas.DIMENSION_FEEDS.values(),
    schemas.ZIP_POINTS,
    schemas.CATEGORY_TREE,
)
# Maps DuckDB type names to Spark type names where they differ.
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def require_supplied_data_dir(scale: str) -> str:
    """The folder of the supplied tables at one scale. Without them the calling test is skipped."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the supplied tables")
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from row dicts, filling omitted columns with nulls.

    Timestamps may be given as ISO strings and decimals as plain numbers.
    """

    def convert(value, data_type: DataType):
        if value is not None and isinstance(data_type, DecimalType):
            return Decimal(str(value))
        if isinstance(value, str) and data_type == schemas.TIMESTAMP:
            return datetime.fromisoformat(value)
        return value

    records = [
        {
            name: convert(value, table.schema[name].dataType)
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(folder: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    """Write every source table as Parquet; tables missing from ``tables`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


@cache
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return duck(data_dir).cursor().execute(sql).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def in_any_order(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(
    actual: DataFrame | list, expected: Iterable[Sequence], ordered: bool = False
):
    """Assert that the rows are equal, comparing floats with a tolerance."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    normalize = list if ordered else in_any_order
    actual = normalize(actual)
    expected = normalize(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(
    df: DataFrame, data_dir: str, sql: str, ordered: bool | None = None
):
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query.

    By default, row order is checked only if the query's last line starts with ORDER BY.
    """
    cursor = duck(data_dir).cursor().execute(sql)
    sql_dtypes = [(name, str(dtype).lower()) for name, dtype, *_ in cursor.description]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype in sql_dtypes
    ], sql_dtypes
    if ordered is None:
        ordered = sql.rstrip(")\n").splitlines()[-1].startswith("ORDER BY")
    assert_rows_equal(df, cursor.fetchall(), ordered)


def column(df: DataFrame, name: str) -> list:
    return [row[0] for row in df.select(name).collect()]


def assert_consecutive_keys(df: DataFrame, key_col: str, start: int = 1):
    keys = sorted(column(df, key_col))
    assert keys == list(range(start, start + len(keys)))


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


def with_failing_column(rows: DataFrame, name: str) -> DataFrame:
    """Simulate a job failure by raising when a non-null value of the named column is evaluated."""
    error_expr = when(col(name).isNotNull(), raise_error(lit("simulated crash")))
    return rows.withColumn(name, error_expr.otherwise(col(name)))


def run_checks_concurrently(request, check: Callable[[str], None]) -> dict[str, Future]:
    """Run a check for the ``name`` of each selected test that uses the requesting fixture.

    Jobs on small tables mostly wait on Spark, so running a few concurrently is much faster.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = sorted({test.callspec.params["name"] for test in tests})
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check, name) for name in names}
