"""Test market basket analyses that have no SQL equivalent against brute-force results."""

import math
from collections import defaultdict

import numpy as np
import pytest

from ordermart.baskets import jobs
from ordermart.specs import expand_query, get_spec_query
from tests.support import assert_rows_equal, fetch_sql_rows


def test_pagerank_matches_exact_solution(spark, data_dir):
    edges = fetch_sql_rows(data_dir, get_spec_query("products_bought_together"))
    products = sorted({product for edge in edges for product in edge[:2]})
    weights = np.zeros((len(products), len(products)))
    for src, dst, order_count, *_ in edges:
        weights[products.index(src), products.index(dst)] = order_count
    weights += weights.T
    teleport = np.full(len(products), 0.15 / len(products))
    expected = np.linalg.solve(
        np.eye(len(products)) - 0.85 * weights / weights.sum(0), teleport
    )

    actual = sorted(jobs.copurchase_pagerank(spark, data_dir).collect())
    assert [row[:2] for row in actual] == list(zip(products, (weights > 0).sum(0)))
    assert [row.score for row in actual] == pytest.approx(expected, rel=1e-3)


def test_frequent_category_sets_match_exhaustive_search(spark, data_dir):
    orders_by_category = defaultdict(set)
    for order_id, category in fetch_sql_rows(
        data_dir, expand_query("SELECT order_id, category_english FROM sale_rows")
    ):
        orders_by_category[category].add(order_id)
    all_orders = set().union(*orders_by_category.values())
    min_support = max(5, math.ceil(len(all_orders) / 1000))

    def extend_itemset(itemset, orders):
        for category in sorted(orders_by_category):
            matching_orders = orders & orders_by_category[category]
            if len(matching_orders) >= min_support and (
                not itemset or category > itemset[-1]
            ):
                yield [*itemset, category], len(itemset) + 1, len(matching_orders)
                yield from extend_itemset([*itemset, category], matching_orders)

    assert_rows_equal(
        jobs.frequent_category_sets(spark, data_dir), extend_itemset([], all_orders)
    )
