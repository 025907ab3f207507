"""Surrogate keys that behave like a database sequence: gapless, stable and never reused."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ordermart.operators.numbering import number_rows
from ordermart.sources.buckets import LookupKeys, BucketLayout
from ordermart.sources.store import DraftVersion, Store, Version

KEY_MAP = "key_map"


def get_next_key_metadata_name(key_column: str) -> str:
    return f"next_{key_column}"


def get_next_surrogate_key(version: Version, table_name: str, key_column: str) -> int:
    """Return the next key above the table's high-water mark, which includes deleted rows."""
    if get_next_key_metadata_name(key_column) in version.notes:
        return version.notes[get_next_key_metadata_name(key_column)]
    if table_name not in version:
        return 1
    return (version.read(table_name).agg(F.max(key_column)).collect()[0][0] or 0) + 1


def assign_surrogate_keys(
    draft: DraftVersion, table_name: str, key_column: str, rows: DataFrame
) -> DataFrame:
    """Prepend a column of new surrogate keys to ``rows`` and advance the draft's key sequence."""
    numbered = number_rows(
        rows, key_column, start=get_next_surrogate_key(draft, table_name, key_column)
    )
    draft.notes[get_next_key_metadata_name(key_column)] = numbered.next_number
    return numbered.rows


def register_ids(ids: DataFrame, key_column: str, load_no: int, dest: str) -> DataFrame:
    """Assign surrogate keys to ids missing from the key map at ``dest``, and return the full map.

    ``ids`` must contain only the natural key columns. Rows containing nulls are ignored, and loads
    are idempotent.
    """
    current = Store(ids.sparkSession, dest).current()
    new_ids = ids.dropna().distinct()
    if KEY_MAP in current:
        existing_ids = current.lookup(KEY_MAP, LookupKeys(ids, ids.columns[0]))
        new_ids = new_ids.join(existing_ids, ids.columns, "left_anti")
    draft = current.draft()
    keyed_ids = assign_surrogate_keys(draft, KEY_MAP, key_column, new_ids)
    if draft.notes == current.notes:
        return current.read(KEY_MAP)
    new_mappings = keyed_ids.select(
        *ids.columns, lit(load_no).alias("load_no"), key_column
    )
    draft.append(KEY_MAP, new_mappings, BucketLayout(ids.columns[0]))
    return draft.publish().read(KEY_MAP)
