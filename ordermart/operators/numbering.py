"""Consecutive row numbers and ntile buckets over whole tables, with no single-partition window."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce
from itertools import accumulate
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    struct,
)

from ordermart.session import scratch_table, temporary_scratch

# monotonically_increasing_id() stores a row's offset within its partition in the low 33 bits.
_ROW_OFFSET_BITS = 33


class NumberedRows(NamedTuple):
    """The numbered rows and the next unused row number."""

    rows: DataFrame
    next_number: int


def number_rows(df: DataFrame, output_col: str, start: int = 1) -> NumberedRows:
    """Prepend a column of consecutive numbers from ``start``, in the current row order.

    The rows are not shuffled. They are persisted with their offset within the partition, so a
    retried task cannot renumber them, then shifted by the row counts of preceding partitions.
    Counting reads a single column, and only the counts are collected to the driver.
    """
    indexed_df = scratch_table(
        df.withColumn("_place", monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1))
    offsets = list(accumulate(ordered_sizes, initial=start))
    partition_offset = get(
        from_json(lit(json.dumps(offsets)), "array<bigint>"), partition_id
    )
    row_number = partition_offset + col("_place") % (1 << _ROW_OFFSET_BITS)
    return NumberedRows(
        indexed_df.select(row_number.alias(output_col), *df.columns), offsets[-1]
    )


def with_ntiles(
    df: DataFrame, sort_keys: Mapping[str, Column], num_buckets: int
) -> DataFrame:
    """Add one column per sort key, equal to ``ntile(num_buckets)`` over the whole table.

    Each key must be a struct that sorts ascending and is unique per row, and all keys must have
    the same type. A single distributed sort finds the bucket boundaries for every key. A row's
    bucket is one plus the number of boundaries at or below its key. ``df`` is read three times,
    so materialize it first.
    """
    keys_df = df.select(posexplode(array(*sort_keys.values())).alias("ranking", "key"))
    with temporary_scratch():
        ranked_df, total_keys = number_rows(
            keys_df.orderBy("ranking", "key"), "position", start=0
        )
        num_rows = total_keys // len(sort_keys)
        base_size, remainder = divmod(num_rows, num_buckets)
        starts = [
            bucket * base_size + min(bucket, remainder)
            for bucket in range(1, num_buckets)
        ]
        positions = [
            i * num_rows + pos
            for i in range(len(sort_keys))
            for pos in starts
            if pos < num_rows
        ]
        boundaries = ranked_df.where(col("position").isin(positions)).collect()
    key_type = keys_df.schema["key"].dataType.toNullable()

    def assign_bucket(key_index: int, key: Column) -> Column:
        boundary_flags = (
            (key >= struct(*map(lit, boundary.key)).cast(key_type)).cast("int")
            for boundary in boundaries
            if boundary.ranking == key_index
        )
        return reduce(add, boundary_flags, lit(1))

    return df.withColumns(
        {
            name: assign_bucket(index, key)
            for index, (name, key) in enumerate(sort_keys.items())
        }
    )
