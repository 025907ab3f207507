"""Build validity periods from timestamped events and fill gaps in daily time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    explode,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from ordermart.operators.ordering import (
    GroupWindow,
    lead_value,
    group_sum,
    group_row_number,
    lag_value,
)


def build_validity_periods(
    events_df: DataFrame, entity: str, time: str, tie_break: str, tracked: Sequence[str]
) -> DataFrame:
    """Collapse each entity's consecutive events with equal ``tracked`` values into one period.

    Returns the entity, ``version`` (1-based), the tracked columns, ``valid_from``, ``valid_to``
    (null for the current period) and ``event_count``. Comparisons are null-safe.
    """
    state = struct(*tracked)
    window = GroupWindow.fitted_to(events_df, [entity], [time, tie_break])
    changes_df = window.add(
        events_df.select(entity, time, tie_break, *tracked),
        state_before=lag_value(state),
        event_no=group_row_number(),
        all_events=group_sum(lit(1)),
    ).where(~state.eqNullSafe(col("state_before")))
    periods_df = window.add(
        changes_df.drop("state_before"),
        version=group_row_number(),
        valid_to=lead_value(col(time)),
        next_event_no=lead_value(col("event_no")),
    )
    end_event_no = coalesce("next_event_no", col("all_events") + 1)
    return periods_df.select(
        entity,
        col("version").cast("int"),
        *tracked,
        col(time).alias("valid_from"),
        "valid_to",
        (end_event_no - col("event_no")).alias("event_count"),
    )


def fill_missing_dates(
    df: DataFrame,
    group_col: str,
    date_col: str,
    start: date,
    end: date,
    output_col: str = "date_key",
) -> DataFrame:
    """Return one row per group for each date from ``start`` to ``end``, stored in ``output_col``.

    ``df`` must have at most one row per group and ``date_col``, all within the range. Gaps are
    forward-filled, and dates before a group's first row are back-filled from that row. Each row is
    exploded up to the next one, so the cost is proportional to the output and no window partition
    has more rows than the range has days.
    """
    window = Window.partitionBy(group_col).orderBy(date_col)
    span_start = when(lag(date_col).over(window).isNull(), lit(start)).otherwise(
        col(date_col)
    )
    span_end = coalesce(date_sub(lead(date_col).over(window), 1), lit(end))
    spans_df = df.withColumns({"_since": span_start, "_until": span_end})
    return spans_df.select(
        explode(sequence("_since", "_until")).alias(output_col), *df.columns
    )
