"""Hash bucketing, so a batch reads only the buckets of a stored table that can contain its keys."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnull, lit, pmod, xxhash64

from ordermart.operators.joins import join_with_prefilter, join_groups

BUCKET_COLUMN = "_bucket"
# Maximum batch size, in rows, whose keys are pushed down to Parquet for page skipping.
MAX_LISTED_KEYS = 256
# Maximum batch size, in rows, whose keys are broadcast (about 50 MB).
MAX_BROADCAST_KEYS = 500_000
_COUNTED_BUCKETS = 256
# Parquet checks each value of an IN list up to this size; longer lists only get a min/max check.
_VALUES_PER_FILTER = 10


class BucketLayout(NamedTuple):
    """One directory per hash bucket, with files sorted by ``sort_by`` and then ``bucket_by``."""

    bucket_by: str
    sort_by: Sequence[str] = ()

    @property
    def order(self) -> list[str]:
        return [*self.sort_by, self.bucket_by]


def choose_bucket_count(n_rows: int) -> int:
    """Return a power of two that scales with sqrt(n_rows): 16 for 100,000, 65,536 for a trillion.

    This balances the rows a lookup scans against the directories it has to list.
    """
    return 1 << max(round(math.log2(max(n_rows, 1)) / 2) - 4, 0)


def compute_bucket_id(column: str, n_buckets: int) -> Column:
    return pmod(xxhash64(column), lit(n_buckets)).cast("int")


class LookupKeys:
    """The values of one column in a batch, including null, used as keys for table lookups.

    Key statistics are computed once and reused across tables. The batch should be cheap to read.
    """

    def __init__(self, batch_df: DataFrame, column: str):
        self.column = column
        self._values = batch_df.select(column)
        self._rows_per_bucket: dict[int, dict[int, int]] = {}

    @property
    def is_empty(self) -> bool:
        return self._listed == {}

    @property
    def is_small(self) -> bool:
        """Whether there are few enough keys to filter a table without shuffling it."""
        return (
            self._listed is not None
            or sum(self._counts(1).values()) <= MAX_BROADCAST_KEYS
        )

    def buckets(self, n_buckets: int) -> list[int]:
        """Return the sorted IDs of the buckets that contain the keys."""
        hashes = (
            self._counts(n_buckets) if self._listed is None else self._listed.values()
        )
        return sorted({key_hash % n_buckets for key_hash in hashes})

    def pick(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows that match one of the keys."""
        if self._listed is None:
            keys_df = self._values.distinct()
            if not self.is_small:
                return join_with_prefilter(df, keys_df, [self.column], "left_semi")
            return join_groups(df, broadcast(keys_df), [self.column], "left_semi")
        values = [value for value in self._listed if value is not None]
        offsets = range(0, max(len(values), 1), _VALUES_PER_FILTER)
        filters = (
            col(self.column).isin(values[i : i + _VALUES_PER_FILTER]) for i in offsets
        )
        predicate = reduce(or_, filters)
        return df.where(
            predicate | isnull(self.column) if None in self._listed else predicate
        )

    @cached_property
    def _listed(self) -> dict | None:
        """A mapping of key to hash, or None if the batch is too large to collect."""
        rows = self._values.select("*", xxhash64(self.column)).take(MAX_LISTED_KEYS + 1)
        return dict(rows) if len(rows) <= MAX_LISTED_KEYS else None

    def _counts(self, n_buckets: int) -> dict[int, int]:
        # Finer buckets nest within coarser ones, so one aggregation serves many bucket counts.
        max_buckets = max(n_buckets, _COUNTED_BUCKETS, *self._rows_per_bucket)
        if max_buckets not in self._rows_per_bucket:
            counts_df = self._values.groupBy(
                compute_bucket_id(self.column, max_buckets)
            ).count()
            self._rows_per_bucket[max_buckets] = dict(counts_df.collect())
        return self._rows_per_bucket[max_buckets]
