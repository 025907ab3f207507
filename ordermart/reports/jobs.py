"""Report jobs that run directly on a directory of source tables, without a warehouse build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.reports import customers, delivery, orders, products, revenue
from ordermart.schemas import CATEGORY_TREE, CUSTOMERS, ORDERS, PAYMENTS, ZIP_POINTS
from ordermart.sources.staging import Staging
from ordermart.warehouse.dimensions import seller_rows
from ordermart.warehouse.geography import compute_zip_locations
from ordermart.warehouse.star import LiveStar


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue including freight, its growth and a three-month moving average."""
    return revenue.monthly_revenue_trend(LiveStar.open(spark, data_dir))


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of monthly revenue including freight, and each month's share."""
    return revenue.cumulative_revenue(LiveStar.open(spark, data_dir))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and items sold by month and category."""
    return revenue.monthly_category_revenue(LiveStar.open(spark, data_dir))


def delivered_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate items sold and revenue by category, for delivered orders only."""
    return revenue.delivered_category_revenue(LiveStar.open(spark, data_dir))


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's revenue and its share of total revenue."""
    return revenue.category_revenue_share(LiveStar.open(spark, data_dir))


def daily_revenue_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue by category, with rolling 7-day and year-to-date totals."""
    return revenue.compute_daily_revenue_calendar(LiveStar.open(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of revenue, items and distinct orders by month, state and category."""
    return revenue.compute_revenue_cube(LiveStar.open(spark, data_dir))


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in the top three revenue ranks of each category, including ties."""
    return products.top_products_by_category(LiveStar.open(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue and compute the cumulative share of the total."""
    return products.compute_product_revenue_pareto(LiveStar.open(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each seller's revenue, late rate, mean review score and rank within their state."""
    staging = Staging.open(spark, data_dir)
    return products.compute_seller_scorecard(LiveStar(staging), seller_rows(staging))


def category_tree_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue through the category hierarchy, counting each item once per ancestor."""
    staging = Staging.open(spark, data_dir)
    return products.compute_category_tree_revenue(
        LiveStar(staging), staging[CATEGORY_TREE]
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly cohort by months since first purchase."""
    return customers.cohort_retention(LiveStar.open(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per buyer by first-purchase cohort and cohort age."""
    return customers.compute_cohort_lifetime_value(LiveStar.open(spark, data_dir))


def rfm_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buyers 1 to 4 on recency, frequency and monetary value, in equal-sized quartiles."""
    return customers.rfm_segmentation(LiveStar.open(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's orders in sequence, with days between orders and cumulative spend."""
    return customers.compute_repeat_purchase_gaps(LiveStar.open(spark, data_dir))


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order item fact table to one row per order."""
    return orders.compute_order_summary(LiveStar.open(spark, data_dir))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by month and payment type, with each type's share of the monthly total."""
    staging = Staging.open(spark, data_dir)
    return orders.compute_payment_mix(staging[ORDERS], staging[PAYMENTS])


def payment_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each order's payment total across its items, exact to the cent."""
    return orders.allocate_payments(LiveStar.open(spark, data_dir))


def late_delivery_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late rate and mean delay of delivered items by customer state."""
    return delivery.late_delivery_by_state(LiveStar.open(spark, data_dir))


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean order review score by delivery delay in days (negative if early)."""
    return delivery.compute_review_score_by_delay(LiveStar.open(spark, data_dir))


def delivery_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute late item counts and mean freight by seller-customer distance band."""
    staging = Staging.open(spark, data_dir)
    return delivery.compute_delivery_by_distance(
        LiveStar(staging), compute_zip_locations(staging[ZIP_POINTS])
    )


def fulfilment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50 and p90 of approval, handling and transit time, by month."""
    return delivery.compute_fulfilment_percentiles(
        Staging.open(spark, data_dir)[ORDERS]
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open (undelivered) and overdue orders by day and customer state."""
    staging = Staging.open(spark, data_dir)
    return delivery.compute_open_order_backlog(staging[ORDERS], staging[CUSTOMERS])
