"""Skew-tolerant window functions: running sums, group totals, lag and lead.

A Spark window processes each group in one task. When a group is too large for that, the rows are
range-partitioned by group and sort order into slices. The window then runs on each segment (the
rows of one group in one slice), and the results are corrected using the group's other segments.
Only the first and last group of a slice can span slices, so each needs at most two corrections.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    first,
    inline,
    lag,
    last,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from ordermart.operators.joins import join_groups
from ordermart.session import materialize

MAX_GROUP_ROWS_SETTING = "spark.ordermart.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
_SAMPLED_ROWS_AT_LIMIT = 200


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed from partial results for a group's segments.

    ``across`` evaluates it over a window of either rows or segment summaries. ``summarize``
    aggregates a segment, and ``combine`` merges the local and cross-segment results.
    """

    value: Column
    across: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column], Column]
    combine: Callable[[Column, Column, Column], Column]
    finish: Callable[[Column], Column] = lambda column: column


def _whole(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> WindowMeasure:
    """Sum ``value``, which must not be null, over the group's current and preceding rows."""
    return WindowMeasure(
        value,
        lambda column, window: F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
        F.sum,
        lambda local, cross_segment, summary: local
        + coalesce(cross_segment - summary, lit(0)),
    )


def group_row_number() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum(lit(1))


def group_sum(value: Column) -> WindowMeasure:
    """Sum ``value``, which must not be null, over the whole group."""
    return WindowMeasure(
        value,
        lambda column, window: F.sum(column).over(_whole(window)),
        F.sum,
        lambda local, cross_segment, summary: coalesce(cross_segment, local),
    )


def lag_value(value: Column) -> WindowMeasure:
    """Return the previous row's value, or null on the group's first row."""
    return _offset_measure(value, lag, last)


def lead_value(value: Column) -> WindowMeasure:
    """Return the next row's value, or null on the group's last row."""
    return _offset_measure(value, lead, first)


def _offset_measure(
    value: Column, offset_fn: Callable, boundary_fn: Callable
) -> WindowMeasure:
    # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
    return WindowMeasure(
        struct(value.alias("value")),
        lambda column, window: offset_fn(column).over(window),
        boundary_fn,
        lambda local, cross_segment, summary: coalesce(local, cross_segment),
        lambda column: column["value"],
    )


def has_large_group(df: DataFrame, group_by: Sequence[str]) -> bool:
    """Estimate from a sample whether any group exceeds ``spark.ordermart.maxGroupRows`` rows.

    An estimate is enough because it only selects between two plans with the same result.
    """
    limit = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    sizes_df = df.select(*group_by).sample(fraction, seed=0).groupBy(*group_by).count()
    return not sizes_df.where(col("count") > limit * fraction).isEmpty()


@dataclass(frozen=True)
class GroupWindow:
    """A window's grouping columns and sort order. The order must have no ties within a group."""

    group_by: Sequence[str]
    order_by: Sequence[Column | str]
    sliced: bool = True

    @classmethod
    def fitted_to(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> GroupWindow:
        """Create a window that uses range partitioning only if ``df`` has an oversized group."""
        return cls(group_by, order_by, sliced=has_large_group(df, group_by))

    def add(self, df: DataFrame, **measures: WindowMeasure) -> DataFrame:
        """Add one column per measure."""
        if self.sliced:
            return self._add_by_slice(df, measures)
        window = Window.partitionBy(*self.group_by).orderBy(*self.order_by)
        return df.withColumns(
            {name: m.finish(m.across(m.value, window)) for name, m in measures.items()}
        )

    def _add_by_slice(
        self, df: DataFrame, measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        segment_key = ["_slice", *self.group_by]
        segment_window = Window.partitionBy(*segment_key).orderBy(*self.order_by)
        local_values = {}
        summaries = {}
        corrections = []
        results = {}
        group_window = Window.partitionBy(*self.group_by).orderBy("_slice")
        for name, m in measures.items():
            local = f"_local_{name}"
            summary = f"_summary_{name}"
            cross_segment = f"_pieces_{name}"
            local_values[local] = m.across(m.value, segment_window)
            summaries[summary] = m.summarize(m.value).over(_whole(segment_window))
            corrections.append(
                m.across(col(summary), group_window).alias(cross_segment)
            )
            results[name] = m.finish(
                m.combine(col(local), col(cross_segment), col(summary))
            )

        # Range boundaries are resampled on each evaluation, so checkpoint to keep them stable.
        sliced_df = materialize(
            df.repartitionByRange(*self.group_by, *self.order_by)
            .withColumn("_slice", spark_partition_id())
            .withColumns({**local_values, **summaries})
        )
        segment_summary = struct(*self.group_by, *summaries)
        corrections_df = (
            sliced_df.groupBy("_slice")
            .agg(array(F.min(segment_summary), F.max(segment_summary)).alias("ends"))
            .select("_slice", inline(array_distinct("ends")))
            .select(*segment_key, *corrections)
        )
        joined_df = join_groups(
            sliced_df, broadcast(corrections_df), segment_key, "left"
        )
        base_cols = [name for name in df.columns if name not in results]
        return joined_df.select(
            *base_cols, *(value.alias(name) for name, value in results.items())
        )
