"""Frequent itemset mining over the product categories in each order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list

from ordermart.operators.joins import join_groups
from ordermart.session import materialize, scratch_table, create_small_dataframe
from ordermart.warehouse.star import Star

_COLUMNS = "categories array<string>, set_size int, order_count bigint"


def frequent_category_sets(
    star: Star, min_support: float = 0.001, min_orders: int = 5
) -> DataFrame:
    """Return category itemsets of any size whose sales meet ``min_support`` and ``min_orders``.

    Infrequent categories can't be part of a frequent itemset. They are pruned before aggregating
    by order, so basket size is bounded by the number of frequent categories.
    """
    order_categories = scratch_table(star.sales().orders("category_english"), "baskets")
    order_count = order_categories.select("order_id").distinct().count()
    min_count = max(min_orders, math.ceil(Fraction(str(min_support)) * order_count), 1)
    frequent_categories = (
        order_categories.groupBy("category_english")
        .count()
        .where(col("count") >= min_count)
    )
    baskets = materialize(
        join_groups(
            order_categories, frequent_categories, ["category_english"], "left_semi"
        )
        .groupBy("order_id")
        .agg(collect_list("category_english").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    if basket_count == 0:
        return create_small_dataframe(order_categories.sparkSession, [], _COLUMNS)
    # Subtract 0.5 so floating-point error cannot shift the support count threshold.
    model = FPGrowth(minSupport=(min_count - 0.5) / basket_count).fit(baskets)
    return model.freqItemsets.selectExpr(
        "sort_array(items) AS categories",
        "size(items) AS set_size",
        "freq AS order_count",
    )
