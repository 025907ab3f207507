"""Build the order item fact table and the order-level values denormalized onto each item."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from ordermart.functions.money import total
from ordermart.functions.orders import derive_order_dates
from ordermart.operators.joins import (
    fits_broadcast,
    has_hot_key,
    join_groups,
    with_bloom_flag,
)
from ordermart.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    Table,
)
from ordermart.sources.staging import Staging

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
# Structs sort ascending with nulls first. Subtracting a timestamp from the epoch sorts the latest
# first, and an IS NULL flag before a column sorts its nulls last.
_LATEST_REVIEW_SORT_KEYS = f"""
    {_EPOCH} - review_creation_date AS newest,
    review_answer_timestamp IS NULL AS unanswered,
    {_EPOCH} - review_answer_timestamp AS last_answered,
    review_id IS NULL AS without_id,
    review_id,
    review_score IS NULL AS without_score,
    review_score
"""
_RANKING_COLUMNS = ("review_creation_date", "review_answer_timestamp", "review_id")


def payment_totals(payments: DataFrame) -> DataFrame:
    """Aggregate payments to one row per order to avoid fan-out when joining to items."""
    return payments.groupBy("order_id").agg(
        count("*").alias("payment_count"),
        total("payment_value").alias("order_payment_total"),
    )


def latest_reviews(reviews: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the id, score, creation date and ``extra_columns`` of each order's latest review.

    A null creation date ranks as the latest. Ties are broken by latest answer, then smallest id,
    then smallest score, with nulls last. Using an aggregate allows partial aggregation before the
    shuffle and also works on streams.
    """
    payload_columns = ["review_creation_date", *extra_columns]
    latest_review = expr(
        f"min(struct({_LATEST_REVIEW_SORT_KEYS}, {', '.join(payload_columns)})) AS review"
    )
    output_columns = (
        f"review.{name}" for name in ("review_id", "review_score", *payload_columns)
    )
    per_order = (
        reviews.where("order_id IS NOT NULL").groupBy("order_id").agg(latest_review)
    )
    return per_order.select("order_id", *output_columns)


def _nullify_single_review_sort_keys(reviews: DataFrame) -> DataFrame:
    """Null out the review id and timestamps for orders known to have only one review.

    This halves the size of those rows in the shuffle by order without changing any latest score.
    A Bloom filter on order id hashes flags orders that may have multiple reviews; a false positive
    only retains unneeded values.
    """
    order_hash = F.hash("order_id").alias("order_hash")
    duplicate_hashes = reviews.groupBy(order_hash).count().where("count > 1")
    flagged = with_bloom_flag(
        reviews.select("*", order_hash), duplicate_hashes, ["order_hash"], "contested"
    )
    sort_keys = {name: when(col("contested"), col(name)) for name in _RANKING_COLUMNS}
    return flagged.withColumns(sort_keys)


def enrich_orders(
    staging: Staging, payments: bool = True, reviews: bool = True
) -> DataFrame:
    """Return staged orders with dates, a late flag and optional payment total and review score."""
    return _with_payments_and_reviews(
        staging[ORDERS].withColumns(derive_order_dates()), staging, payments, reviews
    )


def keyed_orders(
    staging: Staging, customers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Enrich orders as in `enrich_orders`, adding ``customer_key`` from the customer dimension.

    Customers are joined first, so the shuffles by order carry the compact surrogate key instead
    of the long customer id.
    """
    orders = (
        staging[ORDERS].where("order_id IS NOT NULL").withColumns(derive_order_dates())
    )
    customer_keys = customers.select(*DIM_CUSTOMER.key, *DIM_CUSTOMER.natural_key)
    return _with_payments_and_reviews(
        orders.join(customer_keys, "customer_id", how), staging
    )


def _with_payments_and_reviews(
    orders: DataFrame, staging: Staging, payments: bool = True, reviews: bool = True
) -> DataFrame:
    if payments:
        orders = orders.join(payment_totals(staging[PAYMENTS]), "order_id", "left")
    if reviews:
        orders = orders.join(latest_reviews(staging[REVIEWS]), "order_id", "left")
    return orders


def fact_rows(staging: Staging, dimension: Callable[[Table], DataFrame]) -> DataFrame:
    """Build fact rows, without the fact's surrogate key, for items of any order status.

    Items with no matching order, customer, product or seller are dropped; the quality checks count
    them. Order-level data is joined at the order grain first, so items, the largest table, are
    joined to it only once. That join reuses the orders' partitioning. Orders are reshuffled only
    when a skewed order may need to be split across tasks.
    """

    def get_dimension_keys(table: Table) -> DataFrame:
        return dimension(table).select(*table.key, *table.natural_key)

    # For small inputs, the extra scans for multi-review orders and skew are not worth the cost.
    is_small = fits_broadcast(staging[ORDER_ITEMS])
    if not is_small:
        staging = staging.replacing(
            REVIEWS, _nullify_single_review_sort_keys(staging[REVIEWS])
        )
    orders = keyed_orders(staging, dimension(DIM_CUSTOMER))
    items = (
        staging[ORDER_ITEMS]
        .join(get_dimension_keys(DIM_SELLER), "seller_id")
        .join(get_dimension_keys(DIM_PRODUCT), "product_id")
    )
    if is_small or has_hot_key(staging[ORDER_ITEMS], "order_id"):
        return join_groups(items, orders, ["order_id"]).select(*FACT.columns[1:])
    return items.join(orders, "order_id").select(*FACT.columns[1:])
