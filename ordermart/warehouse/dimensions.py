"""The contents of the calendar, customer, product and seller dimensions."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ordermart.schemas import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    PRODUCTS,
    SELLERS,
    TRANSLATIONS,
    Table,
)
from ordermart.sources.staging import Staging

UNKNOWN_CATEGORY = "unknown"
PRODUCT_MEASURES = ("weight_g", "length_cm", "height_cm", "width_cm")


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the date dimension."""

    first: date = date(2016, 1, 1)
    last: date = date(2018, 12, 31)

    def __post_init__(self) -> None:
        if self.last < self.first:
            raise ValueError(
                f"The calendar ends on {self.last}, before it starts on {self.first}"
            )

    def contains(self, date_column: str = "date_key") -> Column:
        return col(date_column).between(self.first, self.last)

    def days(self, spark: SparkSession) -> DataFrame:
        """Return one row per day, including days without orders. Weekdays start at Monday = 1."""
        offsets = spark.range((self.last - self.first).days + 1, numPartitions=1)
        return offsets.selectExpr(
            f"date_add(DATE'{self.first}', int(id)) AS date_key"
        ).selectExpr(
            "date_key",
            "year(date_key) AS year",
            "quarter(date_key) AS quarter",
            "month(date_key) AS month",
            "date_format(date_key, 'MMMM') AS month_name",
            "day(date_key) AS day",
            "weekday(date_key) + 1 AS day_of_week",
            "date_format(date_key, 'EEEE') AS day_name",
            "weekday(date_key) >= 5 AS is_weekend",
        )


DEFAULT_CALENDAR = Calendar()


def with_category(
    products: DataFrame,
    translations: DataFrame,
    fallback: str | None = UNKNOWN_CATEGORY,
) -> DataFrame:
    """Add ``category_english`` by coalescing the translation, the source name and ``fallback``."""
    category = coalesce(
        "product_category_name_english", "product_category_name", lit(fallback)
    )
    translated = products.join(translations, "product_category_name", "left")
    return translated.select(*products.columns, category.alias("category_english"))


def customer_rows(staging: Staging) -> DataFrame:
    """One row per order-level customer id; ``customer_unique_id`` is the person behind it."""
    return staging[CUSTOMERS].selectExpr(
        "customer_id",
        "customer_unique_id",
        "customer_city AS city",
        "customer_state AS state",
    )


def product_rows(staging: Staging) -> DataFrame:
    """Return one row per product, with a non-null category."""
    measures = (f"product_{name} AS {name}" for name in PRODUCT_MEASURES)
    products = with_category(staging[PRODUCTS], staging[TRANSLATIONS])
    return products.selectExpr("product_id", "category_english", *measures)


def seller_rows(staging: Staging) -> DataFrame:
    """Return one row per seller."""
    return staging[SELLERS].selectExpr(
        "seller_id", "seller_city AS city", "seller_state AS state"
    )


_DIMENSION_BUILDERS = {
    DIM_CUSTOMER: customer_rows,
    DIM_PRODUCT: product_rows,
    DIM_SELLER: seller_rows,
}


def build_dimension_rows(staging: Staging, dimension: Table) -> DataFrame:
    """The customer, product or seller dimension, but for its surrogate key."""
    return _DIMENSION_BUILDERS[dimension](staging)
