"""Compaction of the small files left by appends and merges, without disrupting readers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from ordermart.session import run_concurrently, session_settings, create_small_dataframe
from ordermart.sources.store import Store, Version

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 1024 * 1024
# Spark sizes tasks by shuffle bytes, which are about twice the size of the same rows in Parquet.
_SHUFFLE_TO_STORAGE_RATIO = 2
# Files never span buckets, so coalesced tasks would write the same files but have more to sort.
_NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
_REPORT_SCHEMA = """table_name string, files_before bigint, bytes_before bigint,
    files_after bigint, bytes_after bigint"""


def compact_store(
    store: Store, target_file_bytes: int = TARGET_FILE_BYTES, keep_versions: int = 2
) -> DataFrame:
    """Compact every multi-part table into a single part, then expire old versions.

    Data, keys and layouts are unchanged. Rows superseded by merges are dropped, and each bucket is
    rewritten as files of about the target size. All tables are published atomically, so an
    interrupted run changes nothing. Readers of the latest ``keep_versions`` versions are
    unaffected. Expiry deletes only what this run wrote (see `Store.expire`). Returns each table's
    file count and size in bytes before and after compaction.
    """
    if min(target_file_bytes, keep_versions) < 1:
        raise ValueError(
            "The target size and the number of versions to keep must be positive"
        )
    before = after = store.current()
    if fragmented := [
        name for name, table in before.tables.items() if len(table.parts) > 1
    ]:
        draft = before.draft()
        partition_bytes = target_file_bytes * _SHUFFLE_TO_STORAGE_RATIO
        aqe_settings = {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        }
        bucketed = [name for name in fragmented if before.tables[name].buckets]
        with session_settings(store.spark, aqe_settings):
            run_concurrently(
                store.spark, draft.compact, sorted({*fragmented} - {*bucketed})
            )
            with session_settings(store.spark, _NO_COALESCE_SETTINGS):
                run_concurrently(store.spark, draft.compact, bucketed)
        after = draft.publish()
    sizes = [
        (name, *_get_table_size(before, name), *_get_table_size(after, name))
        for name in sorted(after.tables)
    ]
    if remaining_paths := store.expire(keep_versions):
        log.warning(
            "%d unused folders of earlier runs remain; `unused` lists them",
            len(remaining_paths),
        )
    return create_small_dataframe(store.spark, sizes, _REPORT_SCHEMA)


def _get_table_size(version: Version, name: str) -> tuple[int, int]:
    """Return a table's file count and total bytes, including each part's ``_SUCCESS`` marker."""
    folder = version.store.folder
    parts = version.tables[name].parts
    return sum(map(folder.file_count, parts)), sum(map(folder.size, parts))
