"""The staging layer: typed, uncleaned copies of the source system's tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermart.schemas import STAGING_TABLES, Table
from ordermart.session import run_concurrently
from ordermart.sources.buckets import LookupKeys
from ordermart.sources.store import DraftVersion, Store, UnknownTableError, Version


@dataclass(frozen=True)
class Staging:
    """Source tables, opened lazily on access: ``staging[ORDERS]``.

    ``fingerprint`` returns a string that changes whenever the stored tables do, or None if changes
    can't be detected. Earlier results are reused only when the fingerprint matches. ``finder`` is
    an optional key lookup for sources that can avoid a full scan.
    """

    spark: SparkSession
    opener: Callable[[Table], DataFrame]
    fingerprint: Callable[[], str | None] = lambda: None
    finder: Callable[[Table, LookupKeys], DataFrame] | None = None

    def __getitem__(self, table: Table) -> DataFrame:
        return self.opener(table)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Staging:
        """Open a loaded staging layer, or a plain directory of ``<table>.parquet`` files."""
        version = Store(spark, location).current()
        if version.tables:
            return cls.of_version(version)
        folder = version.store.folder

        def read_table(table: Table) -> DataFrame:
            return spark.read.schema(table.schema).parquet(
                folder.path(f"{table.name}.parquet")
            )

        def compute_fingerprint() -> str:
            files = [f"{table.name}.parquet" for table in STAGING_TABLES]
            file_stats = [
                (folder.size(f), folder.modified(f)) for f in files if folder.exists(f)
            ]
            return f"{folder.location} {file_stats}"

        return cls(spark, read_table, compute_fingerprint)

    @classmethod
    def of_version(cls, version: Version) -> Staging:
        """Create a staging layer backed by a stored version."""
        return cls(
            version.store.spark,
            lambda table: version.read(table.name).select(*table.columns),
            lambda: f"{version.store.folder.location} {sorted(version.tables.items())}",
            lambda table, keys: version.lookup(table.name, keys).select(*table.columns),
        )

    @classmethod
    def of_frames(
        cls, spark: SparkSession, dataframes: Mapping[Table, DataFrame]
    ) -> Staging:
        """Create a staging layer backed by existing DataFrames from any source."""

        def get_dataframe(table: Table) -> DataFrame:
            if table not in dataframes:
                raise UnknownTableError(f"No DataFrame was given for {table.name!r}")
            return dataframes[table]

        return cls(spark, get_dataframe)

    def lookup(self, table: Table, keys: LookupKeys) -> DataFrame:
        """Return the rows of a table that match one of the keys."""
        return self.finder(table, keys) if self.finder else keys.pick(self[table])

    def replacing(self, table: Table, df: DataFrame) -> Staging:
        """Return a copy of this layer with ``table`` replaced by ``df``."""
        overrides = {table: df.select(*table.columns)}
        return self.taking(overrides, self.of_frames(self.spark, overrides))

    def taking(self, tables: Collection[Table], other: Staging) -> Staging:
        """Return a copy of this layer that reads ``tables`` from ``other``."""

        def get_source(table: Table) -> Staging:
            return other if table in tables else self

        def lookup_rows(table: Table, keys: LookupKeys) -> DataFrame:
            return get_source(table).lookup(table, keys)

        finder = lookup_rows if self.finder or other.finder else None
        return Staging(
            self.spark, lambda table: get_source(table)[table], finder=finder
        )

    def copy_into(
        self, draft: DraftVersion, tables: Iterable[Table] = STAGING_TABLES
    ) -> None:
        """Write tables to a draft, each with its own bucket layout."""

        def copy_table(table: Table) -> None:
            draft.write(
                table.name,
                self[table],
                table.layout,
                table.layout and self[table].count(),
            )

        run_concurrently(self.spark, copy_table, tables)

    def arranged_for(self, dest: str, tables: Collection[Table]) -> Staging:
        """Return this layer with ``tables`` bucketed for key lookups by a job writing to ``dest``.

        A loaded layer is already bucketed. Plain tables are copied once into buckets under
        ``dest``, and later runs reuse that copy as long as the fingerprint is unchanged.
        """
        if self.finder:
            return self
        cached_version = Store(self.spark, f"{dest}/_sources").current()
        fingerprint = self.fingerprint()
        is_current = (
            fingerprint and cached_version.notes.get("fingerprint") == fingerprint
        )
        draft = cached_version.draft(keep=cached_version.tables if is_current else ())
        if missing_tables := [table for table in tables if table.name not in draft]:
            self.copy_into(draft, missing_tables)
            draft.notes["fingerprint"] = fingerprint
            cached_version = draft.publish()
        return self.taking(tables, self.of_version(cached_version))
