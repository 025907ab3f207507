"""Star schema query interface for reports, which derives joins from the requested columns.

`StoredStar` reads a published warehouse. `LiveStar` derives the same rows from staging, for
queries that can't wait for a build. Every report runs on either.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordermart.functions.money import total
from ordermart.functions.orders import delay_days, is_sale, month_of
from ordermart.operators.joins import (
    join_groups,
    apply_join_multiplicity,
    semi_join_parents,
)
from ordermart.schemas import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT,
    KEYED_DIMENSIONS,
    ORDER_ITEMS,
    PRODUCTS,
    SELLERS,
    TRANSLATIONS,
    Table,
)
from ordermart.sources.staging import Staging
from ordermart.sources.store import Store, Version
from ordermart.warehouse.dimensions import PRODUCT_MEASURES, with_category
from ordermart.warehouse.fact import enrich_orders

_AMOUNT_COLUMNS = ("price", "freight_value")
_PRODUCT_COLUMNS = frozenset({*PRODUCTS.columns, *DIM_PRODUCT.columns})


@dataclass(frozen=True, eq=False)
class Star(ABC):
    """Fact rows with the attributes of their customer, product and seller.

    Columns have their warehouse names, except that city and state are prefixed with ``customer_``
    or ``seller_``. There are also the purchase ``month`` and the delivery's ``delay`` in days.
    """

    conditions: tuple[Column, ...] = field(default=(), kw_only=True)

    def where(self, condition: Column) -> Self:
        """Return a copy filtered by a condition on order status or dates."""
        return replace(self, conditions=(*self.conditions, condition))

    def sales(self) -> Self:
        """Return a copy that excludes orders that are canceled, unavailable or have no status."""
        return self.where(is_sale())

    def linked(self) -> Self:
        """Apply the cardinality of product and seller joins, regardless of the columns selected."""
        return self

    @abstractmethod
    def items(self, *columns: str) -> DataFrame:
        """Select the given columns at the grain of the fact table."""

    @abstractmethod
    def orders(
        self, *columns: str, using: Sequence[str] = (), **measures: Column
    ) -> DataFrame:
        """Aggregate fact rows by ``order_id`` and ``columns``.

        ``measures`` can reference item columns and any product or seller columns named in
        ``using``. Items are aggregated before the customer join, so a bulk order adds no more
        to the cost of that join than a single item does.
        """

    def combinations(self, *columns: str) -> DataFrame:
        """Return every combination of ``columns`` in the fact rows; duplicates may remain."""
        return self.items(*columns).distinct()

    def totals(self, *group_by: str, **amounts: Column) -> DataFrame:
        """Sum ``amounts``, which are expressions over price and freight, by ``group_by``."""
        subtotals = self._subtotals(group_by, amounts)
        is_money = {
            name: isinstance(subtotals.schema[name].dataType, DecimalType)
            for name in amounts
        }
        sums = {
            name: total(name) if is_money[name] else F.sum(name) for name in amounts
        }
        return _aggregate(subtotals, group_by, sums)

    def _subtotals(
        self, group_by: Sequence[str], amounts: dict[str, Column]
    ) -> DataFrame:
        """Return the rows to sum. Subclasses pre-aggregate before the final join where possible."""
        return self.items(*group_by, *_AMOUNT_COLUMNS).withColumns(amounts)

    def _chosen(self, df: DataFrame) -> DataFrame:
        df = df.withColumns({"month": month_of(), "delay": delay_days()})
        for condition in self.conditions:
            df = df.where(condition)
        return df


def _aggregate(
    df: DataFrame, grain: Sequence[str], measures: dict[str, Column]
) -> DataFrame:
    if not measures:
        return df.select(*grain).distinct()
    return df.groupBy(*grain).agg(
        *(expr.alias(name) for name, expr in measures.items())
    )


def _build_sum_expressions(amounts: dict[str, Column]) -> dict[str, Column]:
    return {name: F.sum(amount) for name, amount in amounts.items()}


@dataclass(frozen=True, eq=False)
class LiveStar(Star):
    """A star schema view over the staging layer.

    It has no surrogate keys, but exposes staging columns that the warehouse omits, such
    as ``order_purchase_timestamp`` and the zip prefixes.
    """

    staging: Staging

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> LiveStar:
        return cls(Staging.open(spark, location))

    def items(self, *columns: str) -> DataFrame:
        fact_df = join_groups(self._items(columns), self._orders(columns), ["order_id"])
        return fact_df.select(*columns)

    def orders(
        self, *columns: str, using: Sequence[str] = (), **measures: Column
    ) -> DataFrame:
        items = self._items([*columns, *using])
        grain = ["order_id", *(name for name in columns if name in items.columns)]
        aggregated_df = _aggregate(items, grain, measures).join(
            self._orders(columns), "order_id"
        )
        return aggregated_df.select("order_id", *columns, *measures)

    def _subtotals(
        self, group_by: Sequence[str], amounts: dict[str, Column]
    ) -> DataFrame:
        if _PRODUCT_COLUMNS.issuperset(group_by):
            items = self.staging[ORDER_ITEMS].where("product_id IS NOT NULL")
            items = semi_join_parents(items, {"seller_id": self.staging[SELLERS]})
            joined_df = items.join(self._orders(group_by), "order_id")
            per_product = _aggregate(
                joined_df, ["product_id"], _build_sum_expressions(amounts)
            )
            return per_product.join(self._products(group_by), "product_id")
        if {*_PRODUCT_COLUMNS, *SELLERS.columns, *ORDER_ITEMS.columns}.isdisjoint(
            group_by
        ):
            return self.orders(*group_by, **_build_sum_expressions(amounts))
        return super()._subtotals(group_by, amounts)

    def _items(self, columns: Sequence[str]) -> DataFrame:
        """Return items with a known seller and product, joining attributes only when requested."""
        parents = {
            "seller_id": self.staging[SELLERS],
            "product_id": self._products(columns),
        }
        join_keys = [
            key for key in parents if {*parents[key].columns} & ({*columns} - {key})
        ]
        items = self.staging[ORDER_ITEMS].where(
            "seller_id IS NOT NULL AND product_id IS NOT NULL"
        )
        if filter_only_parents := {
            key: parent for key, parent in parents.items() if key not in join_keys
        }:
            items = semi_join_parents(items, filter_only_parents)
        for key in join_keys:
            items = join_groups(items, parents[key], [key])
        return items

    def _products(self, columns: Sequence[str]) -> DataFrame:
        products = self.staging[PRODUCTS].withColumnsRenamed(
            {f"product_{name}": name for name in PRODUCT_MEASURES}
        )
        if "category_english" in columns:
            return with_category(products, self.staging[TRANSLATIONS])
        return products

    def _orders(self, columns: Sequence[str]) -> DataFrame:
        orders = enrich_orders(
            self.staging,
            payments="order_payment_total" in columns,
            reviews="review_score" in columns,
        )
        return self._chosen(orders).join(self.staging[CUSTOMERS], "customer_id")


@dataclass(frozen=True, eq=False)
class StoredStar(Star):
    """A warehouse-backed star schema that joins a dimension only if its attributes are requested.

    ``fact`` overrides the stored fact table, for example with only the changed rows.
    """

    warehouse: Version
    fact: DataFrame | None = None

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> StoredStar:
        return cls(Store(spark, location).current())

    def linked(self) -> Self:
        parents = {
            dim.key[0]: self.warehouse.read(dim.name)
            for dim in (DIM_PRODUCT, DIM_SELLER)
        }
        return replace(self, fact=apply_join_multiplicity(self._fact(), parents))

    def items(self, *columns: str) -> DataFrame:
        # Join the largest dimension first, while rows are narrow and co-located by order.
        # The smallest is the most likely to be broadcast, so its strings are then never shuffled.
        df = self._items(())
        for dimension in KEYED_DIMENSIONS:
            df = self._join(df, dimension, columns)
        return df.select(*columns)

    def orders(
        self, *columns: str, using: Sequence[str] = (), **measures: Column
    ) -> DataFrame:
        items = self._items([*columns, *using])
        grain = [
            "order_id",
            "customer_key",
            *(name for name in columns if name in items.columns),
        ]
        aggregated_df = self._join(
            _aggregate(items, grain, measures), DIM_CUSTOMER, columns
        )
        return aggregated_df.select("order_id", *columns, *measures)

    def combinations(self, *columns: str) -> DataFrame:
        # Deduplicate on the compact product and seller keys before joining their attributes.
        df = self._join(self._items(()), DIM_CUSTOMER, columns)
        required_dims = [
            dim
            for dim in (DIM_PRODUCT, DIM_SELLER)
            if _provides_any_column(dim, columns)
        ]
        available_columns = (name for name in columns if name in df.columns)
        df = df.select(
            *dict.fromkeys([*available_columns, *(dim.key[0] for dim in required_dims)])
        )
        df = df.distinct()
        for dimension in required_dims:
            df = self._join(df, dimension, columns)
        return df.select(*columns)

    def _subtotals(
        self, group_by: Sequence[str], amounts: dict[str, Column]
    ) -> DataFrame:
        if set(group_by) <= set(DIM_PRODUCT.columns):
            per_product = _aggregate(
                self._items(()), DIM_PRODUCT.key, _build_sum_expressions(amounts)
            )
            return self._join(per_product, DIM_PRODUCT, group_by)
        return super()._subtotals(group_by, amounts)

    def _fact(self) -> DataFrame:
        return self.warehouse.read(FACT.name) if self.fact is None else self.fact

    def _items(self, columns: Sequence[str]) -> DataFrame:
        fact_df = self._chosen(self._fact())
        return self._join(
            self._join(fact_df, DIM_SELLER, columns), DIM_PRODUCT, columns
        )

    def _join(
        self, df: DataFrame, dimension: Table, columns: Sequence[str]
    ) -> DataFrame:
        if not _provides_any_column(dimension, columns):
            return df
        dimension_df = self.warehouse.read(dimension.name).withColumnsRenamed(
            _get_prefixed_column_names(dimension)
        )
        return df.join(dimension_df, list(dimension.key))


def _get_prefixed_column_names(dimension: Table) -> dict[str, str]:
    prefix = dimension.name.removeprefix("dim_")
    return {"city": f"{prefix}_city", "state": f"{prefix}_state"}


def _provides_any_column(dimension: Table, columns: Sequence[str]) -> bool:
    return any(
        _get_prefixed_column_names(dimension).get(name, name) in columns
        for name in dimension.columns[1:]
    )
