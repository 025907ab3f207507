"""Market basket analysis jobs that run on a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.baskets import category_sets, copurchase
from ordermart.warehouse.star import LiveStar


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that share at least two orders, with their lift."""
    return copurchase.products_bought_together(LiveStar.open(spark, data_dir))


def copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the connected components of the co-purchase graph."""
    return copurchase.compute_product_components(LiveStar.open(spark, data_dir))


def copurchase_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for each product in the co-purchase graph."""
    return copurchase.compute_product_pagerank(LiveStar.open(spark, data_dir))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category itemsets with at least 0.1% support and at least five sales."""
    return category_sets.frequent_category_sets(LiveStar.open(spark, data_dir))
