"""Load a directory of eight CSV extracts into the staging layer."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.constraints import ConstraintError, find_violations
from ordermart.operators.joins import union_all
from ordermart.schemas import STAGING_TABLES, TEXT, Table
from ordermart.session import run_concurrently
from ordermart.sources.csv_files import CsvFormatError, read_csv
from ordermart.sources.files import Folder
from ordermart.sources.staging import Staging
from ordermart.sources.store import Store, UnknownTableError

# CSV file extensions that Spark can read, plain or compressed.
CSV_EXTENSIONS = (
    ".csv",
    ".csv.gz",
    ".csv.bz2",
    ".csv.deflate",
    ".csv.lz4",
    ".csv.snappy",
    ".csv.zst",
)


class MissingFilesError(FileNotFoundError):
    """Raised before any write when extracts are missing. Lists every missing file."""

    def __init__(self, folder: str, names: Iterable[str]):
        self.names = list(names)
        super().__init__(f"Missing extracts in {folder}: {', '.join(self.names)}")


def find_extracts(
    spark: SparkSession, source: str, file_names: Mapping[str, str] | None = None
) -> dict[Table, str]:
    """Resolve each table's extract path, either a file or a directory of part files.

    The expected name is ``<table>.csv`` with an optional compression suffix, unless overridden in
    ``file_names``. Other files in the directory are never used as a fallback for a missing extract.
    """
    folder = Folder(spark, source)
    file_names = file_names or {}
    if unknown_tables := file_names.keys() - {table.name for table in STAGING_TABLES}:
        raise UnknownTableError(f"No staging table is called {min(unknown_tables)!r}")
    existing_names = folder.names()
    extract_paths = {}
    missing_names = []
    for table in STAGING_TABLES:
        default_names = [table.name + extension for extension in CSV_EXTENSIONS]
        expected_names = (
            [file_names[table.name]] if table.name in file_names else default_names
        )
        candidates = [name for name in expected_names if name in existing_names]
        if len(candidates) > 1:
            raise CsvFormatError(
                f"Several files in {source} could hold {table.name}: {candidates}"
            )
        if candidates:
            extract_paths[table] = folder.path(candidates[0])
        else:
            missing_names.append(expected_names[0])
    if missing_names:
        raise MissingFilesError(source, missing_names)
    return extract_paths


def load_staging(
    spark: SparkSession,
    source: str,
    dest: str,
    file_names: Mapping[str, str] | None = None,
) -> Staging:
    """Load all eight extracts, replacing the staging layer at ``dest``.

    A missing file, an unparseable value, or a null or duplicate key fails the load, and readers
    continue to see the previous version. Tables are bucketed by id for later merges.
    """
    extract_paths = find_extracts(spark, source, file_names)
    draft = Store(spark, dest).current().draft(keep=())

    def load_table(table: Table) -> DataFrame:
        # Estimate the row count from the line count to size buckets without an extra write.
        df = read_csv(spark, extract_paths[table], table)
        line_count = (
            table.layout and spark.read.text(extract_paths[table], lineSep="\n").count()
        )
        return draft.write(table.name, df, table.layout, line_count)

    loaded_tables = dict(
        zip(STAGING_TABLES, run_concurrently(spark, load_table, STAGING_TABLES))
    )
    if violations := find_violations(loaded_tables):
        raise ConstraintError(violations)
    return Staging.of_version(draft.publish())


def profile_staging(staging: Staging) -> DataFrame:
    """Count rows, nulls and text characters per table to reconcile a load with its source."""

    def profile_table(table: Table) -> DataFrame:
        null_count_sql = " + ".join(f"int({name} IS NULL)" for name in table.columns)
        text_columns = (
            column.name for column in table.schema if column.dataType == TEXT
        )
        char_count_sql = " + ".join(
            f"coalesce(length({name}), 0L)" for name in text_columns
        )
        return staging[table].selectExpr(
            f"'{table.name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({null_count_sql}), 0) AS null_cells",
            f"coalesce(sum({char_count_sql}), 0) AS text_chars",
        )

    return union_all(map(profile_table, STAGING_TABLES))
