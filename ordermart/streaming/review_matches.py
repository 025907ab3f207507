"""Join an order stream with a review stream, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.orders import derive_order_dates
from ordermart.schemas import ORDERS
from ordermart.session import scratch_table
from ordermart.sources.buckets import LookupKeys
from ordermart.sources.store import DraftVersion
from ordermart.streaming.runner import start_store_stream

ORDER_REVIEW_MATCHES = "order_review_matches"
_SEEN_ORDERS = "seen_orders"
PENDING_REVIEWS = "reviews_before_their_order"
_PURCHASED = "order_purchase_timestamp"
_ANSWERED = "review_answer_timestamp"
_ORDER_COLUMNS = ("order_id", _PURCHASED, "is_late")
_REVIEW_COLUMNS = ("order_id", "review_id", "review_score", _ANSWERED)
_MATCH_COLUMNS = (
    "order_id",
    "review_id",
    "review_score",
    _PURCHASED,
    _ANSWERED,
    "is_late",
)


def stream_review_matches(
    orders: DataFrame,
    reviews: DataFrame,
    dest: str,
    trigger_interval: str | None = None,
    days: int = 60,
) -> StreamingQuery:
    """Join reviews to their orders and append those answered within ``days`` of the purchase.

    Without a watermark, Spark's stream-stream join would keep every row of both sides in executor
    state indefinitely, with all reviews of an order in one task. Instead, orders and any reviews
    that arrive before their order are persisted in tables. Each batch adds two disjoint sets of
    matches: new reviews with any order, and pending reviews with new orders. Matched reviews are
    removed from the pending table. Both tables are bucketed by order id for bucket pruning.
    """
    order_events = orders.withColumns(derive_order_dates()).select(*_ORDER_COLUMNS)
    events = order_events.dropna(subset=["order_id", _PURCHASED]).unionByName(
        reviews.select(*_REVIEW_COLUMNS).dropna(subset=["order_id", _ANSWERED]),
        allowMissingColumns=True,
    )
    within_window = (
        f"{_ANSWERED} BETWEEN {_PURCHASED} AND {_PURCHASED} + INTERVAL {days} DAYS"
    )

    def process_batch(draft: DraftVersion, batch: DataFrame) -> None:
        new_orders = batch.where(isnotnull(_PURCHASED)).select(*_ORDER_COLUMNS)
        new_orders = draft.append(_SEEN_ORDERS, new_orders, ORDERS.layout)
        new_reviews = batch.where(isnotnull(_ANSWERED)).select(*_REVIEW_COLUMNS)
        reviewed_orders = draft.lookup(
            _SEEN_ORDERS, LookupKeys(new_reviews, "order_id")
        )
        joined = scratch_table(new_reviews.join(reviewed_orders, "order_id", "left"))
        unmatched_reviews = joined.where(isnull(_PURCHASED)).select(*_REVIEW_COLUMNS)
        if PENDING_REVIEWS in draft:
            pending_reviews = draft.lookup(
                PENDING_REVIEWS, LookupKeys(new_orders, "order_id")
            )
            resolved = scratch_table(pending_reviews.join(new_orders, "order_id"))
            draft.merge(
                PENDING_REVIEWS,
                unmatched_reviews.limit(0),
                ["order_id"],
                clear=resolved,
            )
            joined = joined.unionByName(resolved)
        draft.append(
            ORDER_REVIEW_MATCHES, joined.where(within_window).select(*_MATCH_COLUMNS)
        )
        draft.append(PENDING_REVIEWS, unmatched_reviews, ORDERS.layout)

    return start_store_stream(events, dest, process_batch, trigger_interval)
