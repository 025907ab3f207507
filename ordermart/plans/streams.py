"""Registry of streaming jobs, with their input tables and initialization steps."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from ordermart.schemas import (
    EXTRACT_RECORDS,
    ORDER_ITEMS,
    ORDER_UPDATES,
    ORDERS,
    REVIEWS,
    Table,
)
from ordermart.sources.staging import Staging
from ordermart.sources.store import Store
from ordermart.streaming import latest, loads, review_matches, totals
from ordermart.streaming.runner import read_landing_stream
from ordermart.warehouse.build import build_warehouse
from ordermart.warehouse.order_changes import store_orders


class StreamPlan(NamedTuple):
    start: Callable[..., StreamingQuery]
    arriving: tuple[Table, ...]
    joins_staging: bool = False
    prepare: Callable[[Staging, str], object] | None = None


def _store_orders(staging: Staging, dest: str) -> None:
    store_orders(staging[ORDERS], dest)


def _build_warehouse(staging: Staging, dest: str) -> None:
    build_warehouse(staging, dest).or_raise()


STREAMS = {
    "records": StreamPlan(loads.stream_records, (EXTRACT_RECORDS,)),
    "fact": StreamPlan(
        loads.stream_fact,
        (ORDER_ITEMS,),
        joins_staging=True,
        prepare=loads.publish_dimensions,
    ),
    "checked_items": StreamPlan(
        loads.stream_checked_items,
        (EXTRACT_RECORDS,),
        joins_staging=True,
        prepare=_build_warehouse,
    ),
    "monthly_category_revenue": StreamPlan(
        totals.stream_monthly_category_revenue, (ORDER_ITEMS,), joins_staging=True
    ),
    "buyer_totals": StreamPlan(
        totals.stream_buyer_totals, (ORDER_ITEMS,), joins_staging=True
    ),
    "orders": StreamPlan(latest.stream_orders, (ORDER_UPDATES,), prepare=_store_orders),
    "latest_reviews": StreamPlan(latest.stream_latest_reviews, (REVIEWS,)),
    "daily_status_counts": StreamPlan(
        totals.stream_daily_status_counts, (ORDER_UPDATES,)
    ),
    "late_counts": StreamPlan(
        totals.stream_late_counts,
        (ORDER_UPDATES,),
        joins_staging=True,
        prepare=totals.publish_late_counts,
    ),
    "review_matches": StreamPlan(
        review_matches.stream_review_matches, (ORDERS, REVIEWS)
    ),
}


def start_stream(
    name: str,
    staging: Staging,
    landing_dir: str,
    dest: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream over the Parquet files that land in ``landing_dir/<table>``."""
    plan, spark = STREAMS[name], staging.spark
    if plan.prepare and not Store(spark, dest).current().tables:
        plan.prepare(staging, dest)
    streams = [
        read_landing_stream(spark, f"{landing_dir}/{table.name}", table)
        for table in plan.arriving
    ]
    static_inputs = [staging] if plan.joins_staging else []
    return plan.start(*streams, *static_inputs, dest, trigger_interval)
