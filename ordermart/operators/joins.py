"""Join helpers optimized for skewed keys and large stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from ordermart.session import scratch_table

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
SIEVE_WORDS = 1 << 19
_SLICES_PER_PARTITION = 8


def join_groups(
    df: DataFrame, per_group: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join one row per group onto ``df`` so that skewed groups can be split across tasks.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle
    and the next step does not rely on the join's partitioning. A regular join breaks that whenever
    it follows or precedes an aggregation on the join key. A null-safe join shares its partitioning
    with neither, and treats null keys as an ordinary group.
    """
    renamed = {key: f"_group_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in renamed.items()]
    return df.join(per_group.withColumnsRenamed(renamed), condition, how).drop(
        *renamed.values()
    )


def has_hot_key(df: DataFrame, column: str) -> bool:
    """Return whether one value of ``column`` may have more rows than an average shuffle partition.

    Rows are counted by hash bucket, so only the bucket counts are shuffled.
    """
    get_conf = df.sparkSession.conf.get
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    partitions = int(initial_partitions or get_conf("spark.sql.shuffle.partitions"))
    buckets = df.groupBy(
        pmod(xxhash64(column), lit(partitions * _SLICES_PER_PARTITION))
    )
    return bool(
        buckets.count().selectExpr(f"max(count) > sum(count) / {partitions}").first()[0]
    )


def with_bloom_flag(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, true for all rows whose key is in ``keys_df`` and a few false positives.

    The Bloom filter is a broadcast table, so ``df`` is not shuffled. The false positive rate rises
    beyond a few million keys. Keys must have the same types on both sides.
    """
    bloom_filter, might_contain = _build_bloom_filter(keys_df, keys)
    probed = df.join(bloom_filter, might_contain, "left")
    return probed.withColumn(flag_col, isnotnull("_word")).drop("_word", "_bits")


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows `with_bloom_flag` would flag. Use an exact join to drop false positives."""
    return df.join(*_build_bloom_filter(keys_df, keys), "left_semi")


def _build_bloom_filter(
    keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return a Bloom filter table and its join condition. Each key sets three bits of one word."""
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = f"pmod({key_hash}, {SIEVE_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {shift}) & 63))" for shift in (40, 46, 52)
    )
    bloom_filter = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    return broadcast(bloom_filter), expr(
        f"{word_index} = _word AND (({mask}) & ~_bits) = 0"
    )


def join_with_prefilter(
    df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    how: str,
    sieve_from: DataFrame | None = None,
) -> DataFrame:
    """Run `join_groups` with a Bloom prefilter so that most unmatched rows are not shuffled.

    Supports inner joins and all left join types. Both sides are read more than once, so they should
    be materialized. If ``small_df`` is an aggregate, pass its input as ``sieve_from`` to build the
    filter from, so that the aggregate is computed only once.
    """
    keys_df = small_df if sieve_from is None else sieve_from
    joined = join_groups(apply_bloom_filter(df, keys_df, keys), small_df, keys, how)
    if how in ("inner", "left_semi"):
        return joined
    unmatched = df.join(*_build_bloom_filter(keys_df, keys), "left_anti")
    return unmatched.unionByName(joined, allowMissingColumns=True)


def matching(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the stored rows whose key is in ``batch``, ignoring duplicates in ``batch``."""
    return join_groups(stored, batch.select(*keys).distinct(), keys, "left_semi")


def anti_join_stored(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``stored``.

    The stored side is first filtered to the batch's keys. If Spark can broadcast the batch, the
    stored table is only scanned, whereas a direct anti-join would shuffle all of it.
    """
    return batch.join(
        matching(stored.select(*keys), batch, keys), list(keys), "left_anti"
    )


def semi_join_parents(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows whose foreign keys all exist in the same column of their parent tables.

    Joining to a parent that is too large to broadcast would shuffle every row just to drop a few.
    Instead, orphan keys are computed from the distinct child keys and materialized. Spark then
    knows their size: it broadcasts them if they are few and shuffles otherwise.
    """
    valid_df = df.where(reduce(and_, map(isnotnull, parents)))
    for column, parent in parents.items():
        child_keys = df.select(column)
        parent_keys = parent.select(column)
        if _exceeds_broadcast_limit(parent_keys) and _exceeds_broadcast_limit(
            child_keys
        ):
            orphan_keys = (
                child_keys.dropna().distinct().join(parent_keys, column, "left_anti")
            )
            orphan_keys = scratch_table(orphan_keys.hint("rebalance"), "unknown-ids")
            valid_df = join_groups(valid_df, orphan_keys, [column], "left_anti")
        else:
            valid_df = join_groups(valid_df, parent_keys, [column], "left_semi")
    return valid_df


def apply_join_multiplicity(
    df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Drop or duplicate rows as inner joins to ``parents`` would, without adding any columns.

    Only distinct keys are shuffled. Keys with zero or multiple parent rows are materialized so
    that Spark knows their size, and their rows are then dropped or duplicated.
    """
    result = df.where(reduce(and_, map(isnotnull, parents)))
    for column, parent in parents.items():
        child_keys = df.select(column, lit(0).alias("_held"))
        parent_keys = parent.select(column, lit(1))
        counts = (
            child_keys.union(parent_keys)
            .groupBy(column)
            .agg(expr("int(sum(_held)) AS _parents"))
        )
        multiplicities = scratch_table(
            counts.where("_parents <> 1").hint("rebalance"), "uneven-keys"
        )
        copies = explode(expr("array_repeat(0, coalesce(_parents, 1))"))
        result = join_groups(result, multiplicities, [column], "left").withColumn(
            "_copy", copies
        )
        result = result.drop("_parents", "_copy")
    return result


def _exceeds_broadcast_limit(df: DataFrame) -> bool:
    """Return whether auto-broadcast is on and ``df`` is estimated to exceed its threshold."""
    return (
        _get_broadcast_limit(df) >= 0 and not df.isStreaming and not fits_broadcast(df)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the broadcast threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= _get_broadcast_limit(df)


def _get_broadcast_limit(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
