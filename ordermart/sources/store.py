"""A versioned store of Parquet tables with atomic multi-table commits.

Overwriting Parquet in place breaks active readers and leaves partial output when a job fails.
Instead, every write goes to a new directory (a part), and a numbered JSON manifest, written last,
maps each table to its parts. Files are immutable: a DataFrame opened on one version stays valid
after the next is published, until its version is expired. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.joins import join_with_prefilter, join_groups, union_all
from ordermart.session import PARQUET_CODEC
from ordermart.sources.buckets import (
    BUCKET_COLUMN,
    LookupKeys,
    BucketLayout,
    choose_bucket_count,
    compute_bucket_id,
)
from ordermart.sources.files import Folder

# Merge flags: _replaces supersedes older rows with the same key; _deleted marks a tombstone.
_REPLACES, _DELETED = "_replaces", "_deleted"
_PART_NAME_PATTERN = re.compile(r"(\d+)-[0-9a-f]{12}")
MAX_PARTS = 16
# Parts up to this size stay unbucketed, so a small batch produces only a few files.
MAX_UNBUCKETED_BYTES = 512 * 1024
# Without a shuffle, each task writes a file to every bucket. To avoid small files, cap the bucket
# count and coalesce to about this many rows per task.
_MAX_BUCKETS_WITHOUT_SHUFFLE = 16
_ROWS_PER_WRITER = 100_000
# Target rows per task when shuffling by bucket; small enough to sort in memory.
_ROWS_PER_GATHERER = 500_000
# Parquet skips pages using min/max statistics, so sorted files use small pages.
_SORTED_WRITE_OPTIONS = {
    "compression": PARQUET_CODEC,
    "parquet.page.row.count.limit": "1024",
}


class UnknownTableError(LookupError):
    """Raised for a table that has not been published."""


class DestinationInUseError(ValueError):
    """Raised to reject a write that would invalidate other published tables."""


@dataclass(frozen=True)
class StoredTable:
    """Metadata for a table's parts: a full write, then any appends and merges, oldest first.

    All parts use the table's ``layout``. ``buckets`` maps each bucketed part to its bucket count.
    """

    ddl: str
    parts: list[str]
    partition_by: list[str] = field(default_factory=list)
    merge_key: list[str] = field(default_factory=list)
    layout: BucketLayout | None = None
    buckets: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, fields: dict) -> StoredTable:
        layout = fields.get("layout")
        return cls(
            **{**fields, "layout": layout and BucketLayout(layout[0], tuple(layout[1]))}
        )


@dataclass
class Version:
    """A consistent snapshot of tables, with writer-supplied metadata in ``notes``."""

    store: Store
    number: int
    tables: dict[str, StoredTable]
    notes: dict[str, Any]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table with all its merges applied."""
        return self._resolve(self._table(name), None)

    def lookup(self, name: str, keys: LookupKeys) -> DataFrame:
        """Return the rows of a table that match one of the keys.

        If the table is bucketed by the key column, every part is pruned to the matching buckets,
        and rows are filtered before merges are applied.
        """
        table = self._table(name)
        if table.merge_key and keys.column not in table.merge_key:
            return keys.pick(self.read(name))
        return self._resolve(table, keys)

    def draft(self, keep: Iterable[str] | None = None) -> DraftVersion:
        """Create a draft of the next version from this one, or from only the tables in ``keep``."""
        names = self.tables if keep is None else keep
        notes = dict(self.notes) if keep is None else {}
        return DraftVersion(
            self.store, self.number, {name: self.tables[name] for name in names}, notes
        )

    def _table(self, name: str) -> StoredTable:
        if name not in self.tables:
            available_tables = ", ".join(sorted(self.tables)) or "none"
            raise UnknownTableError(
                f"No table {name!r} in {self.store.folder.location} (tables there: {available_tables})"
            )
        return self.tables[name]

    def _scan(
        self,
        table: StoredTable,
        parts: list[str],
        keys: LookupKeys | None = None,
        flags: bool = False,
    ) -> DataFrame:
        ddl = (
            f"{table.ddl}, {_REPLACES} BOOLEAN, {_DELETED} BOOLEAN"
            if flags
            else table.ddl
        )
        spark = self.store.spark
        get_path = self.store.folder.path
        unbucketed_paths = [
            get_path(part) for part in parts if part not in table.buckets
        ]
        scans = (
            [spark.read.schema(ddl).parquet(*unbucketed_paths)]
            if unbucketed_paths
            else []
        )
        for part in (part for part in parts if part in table.buckets):
            df = _read_bucketed_part(spark, ddl, get_path(part))
            if keys and keys.column == table.layout.bucket_by:
                bucket_ids = ", ".join(map(str, keys.buckets(table.buckets[part])))
                df = df.where(f"{BUCKET_COLUMN} IN ({bucket_ids or 'NULL'})")
            scans.append(df.drop(BUCKET_COLUMN))
        return union_all(scans)

    def _resolve(self, table: StoredTable, keys: LookupKeys | None) -> DataFrame:
        if not table.merge_key:
            return _filter_by_keys(self._scan(table, table.parts, keys), keys)
        return _drop_tombstones(self._unvoided(table, table.parts, keys))

    def _unvoided(
        self, table: StoredTable, parts: list[str], keys: LookupKeys | None = None
    ) -> DataFrame:
        """Read two or more ``parts`` with merge flags, dropping rows superseded by a later part.

        After a large append or merge, only the rows that may have been replaced are shuffled.
        """
        part_dfs = [
            self._scan(table, [part], keys, flags=True).selectExpr(
                "*", f"{part_index} AS _part"
            )
            for part_index, part in enumerate(parts)
        ]
        updates_df = _filter_by_keys(union_all(part_dfs[1:]), keys).where(_REPLACES)
        updated_keys_df = updates_df.groupBy(*table.merge_key).agg(
            F.max("_part").alias("_replaced_in")
        )
        older_df = _filter_by_keys(union_all(part_dfs[:-1]), keys)
        if not keys and any(part in table.buckets for part in parts[1:]):
            older_df = join_with_prefilter(
                older_df,
                updated_keys_df,
                table.merge_key,
                "left",
                sieve_from=updates_df,
            )
        else:
            older_df = join_groups(older_df, updated_keys_df, table.merge_key, "left")
        current_df = older_df.where(
            "_replaced_in IS NULL OR _part >= _replaced_in"
        ).drop("_replaced_in")
        return current_df.unionByName(_filter_by_keys(part_dfs[-1], keys)).drop("_part")


class DraftVersion(Version):
    """An uncommitted version. Its tables are written to storage but not yet visible to readers.

    ``number`` is the base version's number until the draft is published.
    """

    def write(
        self,
        name: str,
        df: DataFrame,
        layout: BucketLayout | None = None,
        n_rows: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table and return it as stored.

        The ``layout`` also applies to later appends and merges. Pass ``n_rows`` with it, if known,
        to save a pass over the data. A table that uses ``partition_by`` can only be overwritten.
        """
        empty_table = StoredTable(
            _get_schema_ddl(df), [], list(partition_by), layout=layout
        )
        self.tables[name] = self._with_part(name, empty_table, df, n_rows)
        return self.read(name)

    def append(
        self,
        name: str,
        df: DataFrame,
        layout: BucketLayout | None = None,
        n_rows: int | None = None,
    ) -> DataFrame:
        """Append rows to a table, creating it if needed, and return the new rows as stored."""
        if name not in self.tables:
            return self.write(name, df, layout, n_rows)
        self._require_fit(name, df)
        return self._add_part(name, self.tables[name], df, n_rows)

    def merge(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        clear: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df``, replacing all stored rows with a matching ``key``; return the new rows.

        Stored rows for keys in ``clear`` are deleted even if ``df`` has no replacement for them.
        Only the changes are written, and they are applied at read time (merge-on-read). A new
        table is bucketed by the first key column.
        """
        if name not in self.tables:
            return self.write(name, df, BucketLayout(key[0]))
        self._require_fit(name, df)
        if self.tables[name].merge_key not in ([], list(key)):
            self.compact(name)
        changes_df = df.selectExpr("*", f"true AS {_REPLACES}", f"false AS {_DELETED}")
        if clear is not None:
            tombstones_df = clear.selectExpr(
                *key, f"true AS {_REPLACES}", f"true AS {_DELETED}"
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        return self._add_part(
            name, replace(self.tables[name], merge_key=list(key)), changes_df
        )

    def add_column(self, name: str, column: str, kind: str) -> None:
        """Append a column to the schema if missing. No files change; it is null in old rows."""
        table = self._table(name)
        if f"`{column}`" not in table.ddl:
            self.tables[name] = replace(table, ddl=f"{table.ddl}, `{column}` {kind}")

    def drop(self, *names: str) -> None:
        """Drop the given tables from this version, if they exist."""
        for name in names:
            self.tables.pop(name, None)

    def compact(self, name: str) -> None:
        """Rewrite a table as one part with the same layout, dropping rows superseded by merges."""
        table = self._table(name)
        max_rows = self._scan(table, table.parts).count() if table.layout else None
        df = self.read(name) if table.layout else self.read(name).hint("rebalance")
        empty_table = StoredTable(
            _get_schema_ddl(df), [], list(table.partition_by), layout=table.layout
        )
        self.tables[name] = self._with_part(
            name, empty_table, df, max_rows, gather=True
        )

    def publish(self) -> Version:
        """Commit this draft for new readers. Fails if another version was published meanwhile."""
        self.store.folder.create_text(
            _get_version_path(self.number + 1), self.to_json()
        )
        self.number += 1
        return Version(self.store, self.number, dict(self.tables), dict(self.notes))

    def new_part(self, name: str) -> str:
        """Reserve a directory for this draft's files and return its path relative to the store."""
        return self.store.folder.reserve(f"{name}/{self.number + 1:06d}")

    def to_json(self) -> str:
        tables = {name: asdict(table) for name, table in sorted(self.tables.items())}
        return json.dumps({"tables": tables, "notes": self.notes}, indent=1)

    def _require_fit(self, name: str, df: DataFrame) -> None:
        if self.tables[name].partition_by:
            raise ValueError(f"{name} is partitioned and can only be written whole")
        if _get_schema_ddl(df) != self.tables[name].ddl:
            raise ValueError(
                f"{name} has columns ({self.tables[name].ddl}), not ({_get_schema_ddl(df)})"
            )

    def _with_part(
        self,
        name: str,
        table: StoredTable,
        df: DataFrame,
        n_rows: int | None = None,
        gather: bool = False,
    ) -> StoredTable:
        """Write ``df`` as a new part in the table's layout and return the updated table metadata.

        With ``gather``, rows are shuffled by bucket, giving finer buckets with the fewest files.
        """
        part = self.new_part(name)
        folder = self.store.folder
        layout = table.layout
        updated_table = replace(table, parts=[*table.parts, part])
        path = folder.path(part)
        if not layout:
            df.write.partitionBy(*table.partition_by).parquet(
                path, compression=PARQUET_CODEC
            )
        elif (n_buckets := choose_bucket_count(n_rows or 0)) > 1:
            n_buckets = (
                n_buckets if gather else min(n_buckets, _MAX_BUCKETS_WITHOUT_SHUFFLE)
            )
            df = df.withColumn(
                BUCKET_COLUMN, compute_bucket_id(layout.bucket_by, n_buckets)
            )
            n_partitions = math.ceil(
                n_rows / (_ROWS_PER_GATHERER if gather else _ROWS_PER_WRITER)
            )
            # Rebalancing sends each bucket to one task, but splits buckets skewed by a hot key.
            if gather:
                df = df.hint("rebalance", min(n_partitions, n_buckets), BUCKET_COLUMN)
            else:
                df = df.coalesce(n_partitions)
            df = df.sortWithinPartitions(BUCKET_COLUMN, *layout.order)
            df.write.options(**_get_bucket_write_options(layout)).partitionBy(
                BUCKET_COLUMN
            ).parquet(path)
            updated_table = replace(
                updated_table, buckets={**table.buckets, part: n_buckets}
            )
        else:
            df.sortWithinPartitions(*layout.order).write.options(
                **_SORTED_WRITE_OPTIONS
            ).parquet(path)
            if n_rows is None and folder.size(part) > MAX_UNBUCKETED_BYTES:
                written_df = self.store.spark.read.schema(df.schema).parquet(path)
                updated_table = self._with_part(
                    name, table, written_df, written_df.count()
                )
                folder.discard(part)
        return updated_table

    def _add_part(
        self, name: str, table: StoredTable, df: DataFrame, n_rows: int | None = None
    ) -> DataFrame:
        table = self.tables[name] = self._with_part(name, table, df, n_rows)
        if len(table.parts) > MAX_PARTS:
            self._fold_newest_parts(name)
        if table.merge_key:
            return _drop_tombstones(self._scan(table, table.parts[-1:], flags=True))
        return self._scan(table, table.parts[-1:])

    def _fold_newest_parts(self, name: str) -> None:
        """Compact the most recent parts into one to limit read amplification.

        An older part is included only if it is no larger than all newer parts combined, so small
        incremental changes never trigger a rewrite of a large table.
        """
        table = self.tables[name]
        sizes = [self.store.folder.size(part) for part in table.parts]
        start = len(sizes) - 2
        start = next(
            (i for i in range(start) if sizes[i] <= sum(sizes[i + 1 :])), start
        )
        if start == 0:
            self.compact(name)
            return
        recent_parts = table.parts[start:]
        older_parts = table.parts[:start]
        df = (
            self._unvoided(table, recent_parts)
            if table.merge_key
            else self._scan(table, recent_parts)
        )
        buckets = {
            part: count for part, count in table.buckets.items() if part in older_parts
        }
        base_table = replace(table, parts=older_parts, buckets=buckets)
        self.tables[name] = self._with_part(name, base_table, df.hint("rebalance"))


class Store:
    """The published versions in one directory."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)

    def current(self) -> Version:
        """Return the latest published version, or an empty version 0 if there is none."""
        return self.version(self._newest_number())

    def version(self, number: int) -> Version:
        """Return the published version with the given number."""
        return (
            self.load(_get_version_path(number), number)
            if number
            else Version(self, 0, {}, {})
        )

    def read(self, name: str) -> DataFrame:
        """Read a table at the current version. Later versions don't affect the DataFrame."""
        return self.current().read(name)

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Write and publish one table, leaving the others unchanged, and return it as stored."""
        draft = self.current().draft()
        draft.write(name, df)
        return draft.publish().read(name)

    def unused_parts(self, keep_versions: int = 2) -> list[str]:
        """List the parts not referenced by any of the latest ``keep_versions`` versions.

        Paths are relative to the store. Parts of a draft that may still be published are excluded.
        """
        if keep_versions < 1:
            raise ValueError("The current version is always needed")
        latest_number = self._newest_number()
        referenced = set()
        for number in range(
            max(latest_number - keep_versions, 0) + 1, latest_number + 1
        ):
            version = self.version(number)
            referenced.update(
                part for table in version.tables.values() for part in table.parts
            )
            referenced.update(
                note for note in version.notes.values() if isinstance(note, str)
            )
        return [
            f"{name}/{part}"
            for name in self.folder.names()
            for part in Folder(self.spark, self.folder.path(name)).names()
            if (version_match := _PART_NAME_PATTERN.fullmatch(part))
            and int(version_match[1]) <= latest_number
            and f"{name}/{part}" not in referenced
        ]

    def expire(self, keep_versions: int = 2) -> list[str]:
        """Delete unused parts written by this run and return the paths of the other unused parts.

        Parts written by earlier runs are never deleted here; the store's operator must remove them.
        """
        unused = self.unused_parts(keep_versions)
        return [
            self.folder.path(part) for part in unused if not self.folder.discard(part)
        ]

    def load(self, manifest_path: str, number: int) -> Version:
        """Load a version from a manifest produced by `DraftVersion.to_json`."""
        manifest = json.loads(self.folder.read_text(manifest_path))
        tables = {
            name: StoredTable.from_json(table)
            for name, table in manifest["tables"].items()
        }
        return Version(self, number, tables, manifest["notes"])

    def _newest_number(self) -> int:
        # Version numbers are contiguous, so an exponential search avoids listing a long history.
        def is_missing(number: int) -> bool:
            return not self.folder.exists(_get_version_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )


@lru_cache(maxsize=64)
def _read_bucketed_part(spark: SparkSession, ddl: str, path: str) -> DataFrame:
    """Read a bucketed part. Parts are immutable, so the file listing is cached across batches."""
    return spark.read.schema(f"{ddl}, {BUCKET_COLUMN} INT").parquet(path)


def _get_bucket_write_options(layout: BucketLayout) -> dict[str, str]:
    """Return write options, with a Bloom filter on the bucket key if other columns sort first."""
    if not layout.sort_by:
        return _SORTED_WRITE_OPTIONS
    return {
        **_SORTED_WRITE_OPTIONS,
        f"parquet.bloom.filter.enabled#{layout.bucket_by}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.candidates.number#{layout.bucket_by}": "10",
    }


def _filter_by_keys(df: DataFrame, keys: LookupKeys | None) -> DataFrame:
    return keys.pick(df) if keys else df


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.where(f"{_DELETED} IS NOT TRUE").drop(_REPLACES, _DELETED)


def _get_version_path(number: int) -> str:
    return f"_versions/{number:06d}.json"


def _get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
