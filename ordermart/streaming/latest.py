"""Streaming jobs that maintain the latest record per order.

Each order's latest record is held in Spark's state store, and only the orders in a micro-batch are
written, so the cost of a batch is independent of the stored table's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermart.schemas import ORDERS
from ordermart.sources.store import DraftVersion
from ordermart.streaming.runner import start_store_stream
from ordermart.warehouse.fact import latest_reviews
from ordermart.warehouse.order_changes import (
    APPLIED_UPDATES,
    apply_changes,
    get_latest_updates,
)

LATEST_REVIEWS = "latest_reviews"


def stream_orders(
    updates: DataFrame,
    dest: str,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Apply the change feed to the orders that `store_orders` wrote to ``dest``.

    A late-arriving older update neither overwrites a newer one nor restores a deleted order.
    """

    def upsert_batch(draft: DraftVersion, batch_df: DataFrame) -> None:
        if APPLIED_UPDATES in draft and "stream_id" not in draft.notes:
            raise RuntimeError(
                f"{dest} holds merged updates that this stream has not seen"
            )
        apply_changes(draft, draft.merge(APPLIED_UPDATES, batch_df, ORDERS.key))

    return start_store_stream(
        get_latest_updates(updates),
        dest,
        upsert_batch,
        trigger_interval,
        state_partitions,
    )


def stream_latest_reviews(
    reviews: DataFrame,
    dest: str,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert each order's most recent review into the ``latest_reviews`` table."""

    def upsert_batch(draft: DraftVersion, batch_df: DataFrame) -> None:
        draft.merge(LATEST_REVIEWS, batch_df, ["order_id"])

    return start_store_stream(
        latest_reviews(reviews), dest, upsert_batch, trigger_interval, state_partitions
    )
