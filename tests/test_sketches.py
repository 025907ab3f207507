"""Compare estimates with exact results on the test datasets and on inputs that saturate sketches."""

from bisect import bisect_left, bisect_right
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame

from ordermart.sketches import best_sellers, buyers, jobs
from ordermart.specs import expand_query, get_spec_query
from ordermart.warehouse.star import Star
from tests.support import assert_rows_equal, collect_rows, fetch_sql_rows


@dataclass(frozen=True, eq=False)
class StubItemSource(Star):
    rows: DataFrame

    def items(self, *columns):
        return self.rows.select(*columns)

    def orders(self, *columns, using=(), **measures):
        raise NotImplementedError


def test_distinct_buyers_at_every_rollup_level(spark, data_dir):
    exact_sql = """SELECT grouping(month, category_english), month, category_english,
        count(*), count(DISTINCT customer_unique_id)
        FROM sale_rows WHERE customer_unique_id IS NOT NULL
        GROUP BY CUBE (month, category_english)"""
    expected = {
        row[:4]: row[4] for row in fetch_sql_rows(data_dir, expand_query(exact_sql))
    }
    actual = {
        row[:4]: row[4]
        for row in collect_rows(jobs.approx_distinct_buyers(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def test_month_overlap_lists_every_pair(spark, data_dir):
    monthly_buyers_sql = """SELECT month, list(customer_unique_id) FROM sale_rows
        WHERE month IS NOT NULL AND customer_unique_id IS NOT NULL GROUP BY month"""
    by_month = {
        month: set(buyer_ids)
        for month, buyer_ids in fetch_sql_rows(
            data_dir, expand_query(monthly_buyers_sql)
        )
    }
    expected = {
        (a, b): len(by_month[a] & by_month[b])
        for a in by_month
        for b in by_month
        if a < b
    }
    actual = {
        row[:2]: row[2]
        for row in collect_rows(jobs.approx_month_overlap(spark, data_dir))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=1)


def test_saturated_buyer_sketches_stay_within_size_and_error_bounds(spark):
    star = StubItemSource(
        spark.range(2_000_000).selectExpr(
            "string(if(id < 1000000, id, id - 50000)) AS customer_unique_id",
            "if(id < 1000000, DATE'2018-01-01', DATE'2018-03-01') AS month",
            "'all' AS category_english",
        )
    )
    hll_df = buyers.build_buyer_hll_sketches(star)
    theta_df = buyers.build_monthly_buyer_theta_sketches(star)
    assert all(
        len(row.sketch) < 2**20 for row in [*hll_df.collect(), *theta_df.collect()]
    )
    grand_total = (
        buyers.estimate_distinct_buyers(hll_df).where("rollup_level = 3").first()
    )
    assert grand_total.buyers == pytest.approx(1_950_000, rel=0.05)
    assert buyers.estimate_month_overlap(
        theta_df
    ).first().shared_buyers == pytest.approx(50_000, rel=0.1)


def test_approx_rfm_scores_match_quartiles_within_tolerance(spark, data_dir):
    scored_rows = collect_rows(jobs.approx_rfm_scores(spark, data_dir))
    exact_rows = fetch_sql_rows(data_dir, get_spec_query("rfm_segmentation"))
    assert_rows_equal([row[:4] for row in scored_rows], [row[:4] for row in exact_rows])
    for metric_index, sign in [(1, -1), (2, 1), (3, 1)]:
        sorted_values = sorted(
            sign * row[metric_index]
            for row in scored_rows
            if row[metric_index] is not None
        )
        scores = {(row[metric_index], row[metric_index + 3]) for row in scored_rows}
        assert len(scores) == len(dict(scores))
        for value, score in scores - {(None, None)}:
            percentile_rank = bisect_left(sorted_values, sign * value) / len(
                sorted_values
            )
            assert (
                1 + (percentile_rank - 0.01) // 0.25
                <= score
                <= 1 + (percentile_rank + 0.01) // 0.25
            )


def test_delay_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delays_sql = """SELECT customer_state, list(delay ORDER BY delay) FROM fact_rows
        WHERE delay IS NOT NULL GROUP BY ALL HAVING count(*) >= 30"""
    delays = dict(fetch_sql_rows(data_dir, expand_query(delays_sql)))
    actual = collect_rows(jobs.approx_delay_percentiles(spark, data_dir))
    assert_rows_equal(
        [row[:2] for row in actual],
        [(state, len(days)) for state, days in delays.items()],
    )
    for state, count, *estimates in actual:
        for quantile, days in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(delays[state], days)
            upper_rank = bisect_right(delays[state], days)
            assert lower_rank < upper_rank
            assert lower_rank - 1 <= (quantile + 0.005) * count
            assert upper_rank + 1 >= (quantile - 0.005) * count


def assert_best_sellers(estimates, exact_counts, total_units):
    estimates = {
        (entity_type, entity_id): estimate
        for entity_type, entity_id, estimate in collect_rows(estimates)
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total_units
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.001 * total_units
            and abs(estimate - exact_counts[key]) <= 0.001 * total_units
        )


def test_best_sellers(spark, data_dir):
    counts_sql = """SELECT 'product', product_id, count(*) FROM sale_rows GROUP BY ALL
        UNION ALL SELECT 'seller', seller_id, count(*) FROM sale_rows GROUP BY ALL"""
    exact_counts = {
        row[:2]: row[2] for row in fetch_sql_rows(data_dir, expand_query(counts_sql))
    }
    assert_best_sellers(
        jobs.approx_best_sellers(spark, data_dir),
        exact_counts,
        sum(exact_counts.values()) / 2,
    )


def test_best_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    product_id_expr = """CASE WHEN id % 500 = 0 THEN 'just in' WHEN id % 1250 = 1 THEN 'out'
        WHEN id % 4 = 2 THEN 'hit' ELSE string(id) END AS product_id"""
    star = StubItemSource(
        spark.range(1_000_000).selectExpr(product_id_expr, "string(id) AS seller_id")
    )
    exact_counts = {
        ("product", "just in"): 2000,
        ("product", "out"): 800,
        ("product", "hit"): 250_000,
    }
    assert_best_sellers(
        best_sellers.estimate_best_sellers(star), exact_counts, 1_000_000
    )
