"""Exact dense ranks and order statistics per group.

Both work on a group's distinct values, so a value that millions of rows share is ranked once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_first, row_number, when

from ordermart.operators.joins import join_groups
from ordermart.operators.ordering import (
    GroupWindow,
    group_sum,
    group_row_number,
    running_sum,
)
from ordermart.session import materialize


def with_dense_rank(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    rank_col: str,
    top_n: int | None = None,
) -> DataFrame:
    """Add the dense rank of ``value_col`` within each group, descending with nulls first.

    If ``top_n`` is set, keep only rows with a rank of at most ``top_n``, including ties.
    """
    df = materialize(df)
    distinct_df = df.select(*group_by, value_col).distinct()
    sort_order = desc_nulls_first(value_col)
    if top_n is None:
        ranks_df = GroupWindow.fitted_to(df, group_by, [sort_order]).add(
            distinct_df, _rank=group_row_number()
        )
    else:
        # Spark also applies this filter before the shuffle: a task emits `top_n` values per group.
        window = Window.partitionBy(*group_by).orderBy(sort_order)
        ranks_df = distinct_df.withColumn("_rank", row_number().over(window)).where(
            col("_rank") <= top_n
        )
    ranks_df = ranks_df.select(
        *group_by, value_col, col("_rank").cast("int").alias(rank_col)
    )
    return join_groups(df, ranks_df, [*group_by, value_col])


def get_order_statistics(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    **positions: Callable[[Column], Column],
) -> DataFrame:
    """Return each group's ``size`` and its values at the given positions in ascending order.

    Null values are ignored. Each keyword argument is a function from the group size to a 1-based
    position. Fractional positions are rounded up.
    """
    counts_df = materialize(
        df.where(col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    cumulative_df = GroupWindow.fitted_to(counts_df, group_by, [value_col]).add(
        counts_df, last_place=running_sum(col("count")), size=group_sum(col("count"))
    )
    agg_exprs = [
        F.min(when(col("last_place") >= position(col("size")), col(value_col))).alias(
            name
        )
        for name, position in positions.items()
    ]
    return cumulative_df.groupBy(*group_by).agg(
        F.sum("count").alias("size"), *agg_exprs
    )
