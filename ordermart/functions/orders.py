"""Business rules shared by all jobs: definitions of sales, late deliveries and calendar months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, months_between, trunc, when

# Order statuses that generate no revenue.
NON_SALE_STATUSES = ("canceled", "unavailable")
DELIVERED_STATUS = "delivered"
DELETED_STATUS = "deleted"
LOWEST_SCORE, HIGHEST_SCORE = 1, 5


def is_sale() -> Column:
    """Check whether ``order_status`` is a sale. A null status yields null, which filters drop."""
    return ~col("order_status").isin(*NON_SALE_STATUSES)


def has_valid_score() -> Column:
    """Check whether ``review_score`` is in the valid range; null if the score is null."""
    return col("review_score").between(LOWEST_SCORE, HIGHEST_SCORE)


def cdc_order_status() -> Column:
    """Return the order status of a CDC row, mapping deletes to ``DELETED_STATUS``."""
    return when(col("is_deleted"), DELETED_STATUS).otherwise(col("order_status"))


def day_of(timestamp_col: str) -> Column:
    """Return the date of a TIMESTAMP_NTZ column, independent of the session time zone."""
    return col(timestamp_col).cast("date")


def month_of(date_col: Column | str = "date_key") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def months_apart(end_month: Column | str, start_month: Column | str) -> Column:
    """Return the number of calendar months between two month-start dates."""
    return months_between(end_month, start_month).cast("int")


def derive_order_dates() -> dict[str, Column]:
    """Derive the warehouse date columns and late flag from a staged order.

    ``is_late`` compares dates, not timestamps, so delivery at any time on the estimated date is on
    time. It is null unless both the actual and estimated delivery dates are set.
    """
    delivered_date = day_of("order_delivered_customer_date")
    estimated_date = day_of("order_estimated_delivery_date")
    return {
        "date_key": day_of("order_purchase_timestamp"),
        "delivered_date": delivered_date,
        "estimated_delivery_date": estimated_date,
        "is_late": delivered_date > estimated_date,
    }


def delay_days() -> Column:
    """Return the days between the estimated and actual delivery dates; negative when early."""
    return datediff("delivered_date", "estimated_delivery_date")
