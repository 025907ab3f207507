"""Check the standard reports against hand-calculated results for the small dataset.

Each report runs both directly on staging and on the stored warehouse.
"""

from datetime import date
from decimal import Decimal

from ordermart import LiveStar
from ordermart.reports import customers, delivery, orders, products, revenue
from ordermart.schemas import ORDER_ITEMS
from tests import shops
from tests.support import make_dataframe, collect_rows

NOV = date(2017, 11, 1)
DEC = date(2017, 12, 1)
FEB = date(2018, 2, 1)
MAR = date(2018, 3, 1)


def convert_floats_to_decimals(*rows):
    return [
        tuple(Decimal(str(v)) if isinstance(v, float) else v for v in row)
        for row in rows
    ]


def test_trend_includes_freight_and_does_not_fill_empty_months(small_star):
    assert collect_rows(
        revenue.monthly_revenue_trend(small_star)
    ) == convert_floats_to_decimals(
        (NOV, 265, None, None, 265),
        (DEC, 100, 265, -62.3, 182.5),
        (FEB, 65, 100, -35, 143.33),
        (MAR, 33, 65, -49.2, 66),
    )


def test_running_total_ends_at_grand_total(small_star):
    assert collect_rows(
        revenue.cumulative_revenue(small_star)
    ) == convert_floats_to_decimals(
        (NOV, 265, 265, 57.24),
        (DEC, 100, 365, 21.6),
        (FEB, 65, 430, 14.04),
        (MAR, 33, 463, 7.13),
    )


def test_tied_products_have_same_rank(small_star):
    assert collect_rows(products.top_products_by_category(small_star)) == [
        ("jogos", "p6", 80, 1, 1),
        ("tools", "p1", 100, 1, 1),
        ("tools", "p2", 100, 1, 1),
        ("tools", "p3", 60, 1, 2),
        ("tools", "p4", 40, 2, 3),
        ("unknown", "p7", 30, 1, 1),
    ]


def test_retention_tracks_unique_customers_across_customer_ids(small_star):
    assert collect_rows(customers.cohort_retention(small_star)) == [
        (NOV, 0, 2, 2, 100),
        (NOV, 3, 1, 2, 50),
        (DEC, 0, 2, 2, 100),
        (MAR, 0, 1, 1, 100),
    ]


def test_recency_is_relative_to_latest_purchase_even_if_canceled(small_star):
    assert collect_rows(customers.rfm_segmentation(small_star)) == [
        ("u1", 50, 2, 260, 3, 4, 4, 11),
        ("u5", 29, 1, 30, 4, 3, 1, 8),
        ("u4", 98, 1, 80, 2, 2, 3, 7),
        ("u2", 122, 1, 40, 1, 1, 2, 4),
        ("u3", 121, 1, 10, 1, 1, 1, 3),
    ]


def test_delivered_revenue_excludes_shipped_orders(small_star):
    assert collect_rows(revenue.delivered_category_revenue(small_star)) == [
        ("tools", 5, 300),
        ("jogos", 1, 80),
        ("unknown", 1, 30),
    ]


def test_category_revenue_share(small_star):
    assert collect_rows(
        revenue.category_revenue_share(small_star)
    ) == convert_floats_to_decimals(
        ("tools", 310, 73.81), ("jogos", 80, 19.05), ("unknown", 30, 7.14)
    )


def test_late_delivery_counts_items_of_any_status(small_star):
    assert collect_rows(delivery.late_delivery_by_state(small_star)) == []
    assert collect_rows(
        delivery.late_delivery_by_state(small_star, min_items=1)
    ) == convert_floats_to_decimals(
        ("RJ", 1, 1, 100, 5, 5), ("SP", 5, 1, 20, -0.8, 2), ("MG", 1, 0, 0, -4, None)
    )


def test_monthly_category_revenue(small_star):
    assert collect_rows(revenue.monthly_category_revenue(small_star)) == [
        (NOV, "tools", 240, 4),
        (DEC, "jogos", 80, 1),
        (DEC, "tools", 10, 1),
        (FEB, "tools", 60, 1),
        (MAR, "unknown", 30, 1),
    ]


def test_order_summary_counts_each_payment_once(small_star):
    summary = {
        row.order_id: row for row in orders.compute_order_summary(small_star).collect()
    }
    assert sum(row.order_payment_total or 0 for row in summary.values()) == 285
    assert tuple(summary["o1"])[4:] == (2, 1, 200, 20, 220, 5, False)
    assert [summary[order_id].review_score for order_id in ("o2", "o3", "o4")] == [
        1,
        4,
        None,
    ]


def test_payment_allocation_preserves_totals_after_rounding(spark, small):
    prices_by_order = {"o1": [10, 10, 10, -5], "o2": [None, 0]}
    items = [
        shops.row(ORDER_ITEMS, order_id, item_id, "p1", "s1", None, price)
        for order_id, prices in prices_by_order.items()
        for item_id, price in enumerate(prices)
    ]
    star = LiveStar(
        small.replacing(ORDER_ITEMS, make_dataframe(spark, ORDER_ITEMS, items))
    )
    allocations = [
        str(amount)
        for _, _, amount in sorted(collect_rows(orders.allocate_payments(star)))
    ]
    assert allocations == ["73.33", "73.34", "73.33", "0.00", "32.50", "32.50"]
