"""Compare distributed operators with Spark's built-in window functions and brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    dense_rank,
    desc,
    desc_nulls_first,
    expr,
    lag,
    lead,
    lit,
    ntile,
    row_number,
    struct,
)

from ordermart.operators import graphs, ordering
from ordermart.operators.constraints import Violation, find_violations
from ordermart.operators.numbering import number_rows, with_ntiles
from ordermart.operators.ordering import GroupWindow
from ordermart.operators.pairs import find_cooccurring_pairs
from ordermart.operators.ranks import with_dense_rank
from ordermart.schemas import PAYMENTS
from ordermart.session import session_settings, create_small_dataframe
from tests.support import (
    assert_consecutive_keys,
    assert_rows_equal,
    column,
    make_dataframe,
    collect_rows,
)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that groups span partitions even on small inputs."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def make_skewed_dataframe(spark, size):
    rng = random.Random(size)
    groups = ["hot"] * 6 + [None, None, "a", "z"]
    rows = [
        (rng.choice([*groups, f"g{n}"]), n, rng.choice([None, -3, 1, 1, 1, 7]))
        for n in rng.sample(range(size), size)
    ]
    return create_small_dataframe(spark, rows, "team string, id int, value int")


def test_row_numbers_have_no_gaps_across_empty_partitions(spark):
    df, next_number = number_rows(
        spark.range(0, 60, 1, 12).where("id % 20 > 12"), "n", start=5
    )
    assert_consecutive_keys(df, "n", start=5)
    assert next_number == 5 + 21
    assert collect_rows(df) == collect_rows(df)


@pytest.mark.parametrize(
    ("size", "buckets"), [(0, 4), (1, 4), (3, 4), (6, 4), (203, 4), (57, 10)]
)
def test_ntiles_match_builtin(spark, many_partitions, size, buckets):
    df = make_skewed_dataframe(spark, size)
    sort_keys = {
        "up": struct(col("value").alias("by"), "id"),
        "down": struct((-col("value")).alias("by"), "id"),
    }
    builtin_ntiles = {
        name: ntile(buckets).over(Window.orderBy(key))
        for name, key in sort_keys.items()
    }
    assert_rows_equal(
        with_ntiles(df, sort_keys, buckets),
        collect_rows(df.withColumns(builtin_ntiles)),
    )


@pytest.mark.parametrize("size", [0, 1, 9, 400])
@pytest.mark.parametrize("group_by", [[], ["team"]])
def test_sliced_window_matches_builtin(spark, many_partitions, size, group_by):
    df = make_skewed_dataframe(spark, size)
    value = col("value")
    amount = coalesce(value, lit(0))
    sliced_df = GroupWindow(group_by, [desc("id")], sliced=True).add(
        df,
        place=ordering.group_row_number(),
        so_far=ordering.running_sum(amount),
        overall=ordering.group_sum(amount),
        before=ordering.lag_value(value),
        after=ordering.lead_value(value),
    )
    window = Window.partitionBy(*group_by).orderBy(desc("id"))
    expected_df = df.select(
        "*",
        row_number().over(window),
        F.sum(amount).over(window),
        F.sum(amount).over(Window.partitionBy(*group_by)),
        lag(value).over(window),
        lead(value).over(window),
    )
    assert_rows_equal(sliced_df, collect_rows(expected_df))


def test_window_is_sliced_only_for_large_groups(spark):
    df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS skewed", "id % 1000 AS even"
    )
    assert GroupWindow.fitted_to(df, ["skewed"], ["even"]).sliced
    assert not GroupWindow.fitted_to(df, ["even"], ["skewed"]).sliced


@pytest.mark.parametrize("top", [None, 2])
def test_dense_rank_matches_builtin(spark, top):
    df = make_skewed_dataframe(spark, 120)
    rank = dense_rank().over(
        Window.partitionBy("team").orderBy(desc_nulls_first("value"))
    )
    expected = [
        row
        for row in collect_rows(df.withColumn("rank", rank))
        if row[-1] <= (top or 99)
    ]
    assert_rows_equal(with_dense_rank(df, ["team"], "value", "rank", top), expected)


@pytest.mark.parametrize(("min_shared", "tile_side"), [(2, 64), (2, 3), (3, 1)])
def test_cooccurring_pairs_match_brute_force(spark, min_shared, tile_side):
    rng = random.Random(tile_side)
    baskets = [
        sorted(rng.sample(range(60), size)) for size in [50, 30, 30, 1] + [4] * 40
    ]
    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    pairs_df = find_cooccurring_pairs(
        create_small_dataframe(spark, basket_items, "basket int, item int"),
        min_shared,
        tile_side,
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= min_shared
    ]
    assert_rows_equal(pairs_df, expected)


def test_large_basket_does_not_cause_pair_explosion(spark):
    items_df = spark.range(200_000)
    large_basket_df = items_df.selectExpr("-1L AS basket", "id AS item")
    pairs_df = find_cooccurring_pairs(
        large_basket_df.union(items_df.selectExpr("id DIV 2", "id"))
    )
    assert collect_rows(
        pairs_df.groupBy("shared", expr("item_b - item_a")).count()
    ) == [(2, 1, 100_000)]


def test_find_ancestors_handles_cycles_diamonds_and_nulls(spark):
    edges = [
        ("a", "b"),
        ("a", "c"),
        ("b", "d"),
        ("c", "d"),
        ("x", "y"),
        ("y", "x"),
        ("r", None),
    ]
    edges += [*edges, (None, "q"), (None, None)]
    edges_df = create_small_dataframe(spark, edges, "node string, parent string")
    ancestors_by_node = defaultdict(str)
    for node, ancestor in sorted(collect_rows(graphs.find_ancestors(edges_df))):
        ancestors_by_node[node] += ancestor
    assert ancestors_by_node == dict(
        a="abcd", b="bd", c="cd", d="d", q="q", r="r", x="xy", y="xy"
    )


def test_connected_components_with_long_chain_hub_and_self_loop(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    components_df = graphs.find_connected_components(
        create_small_dataframe(spark, edges + edges[:9], "a int, b int")
    )
    expected = [(node, 0) for node in range(1, 300)]
    expected += [(node, 1000) for node in [*range(1001, 1200), 1500]]
    assert_rows_equal(components_df, expected)


def test_pagerank_is_within_tolerance_of_exact_solution(spark):
    rng = random.Random(3)
    edges = {(0, leaf): rng.choice([2, 2, 500]) for leaf in range(1, 150)}
    edges |= {(node, node + 1): rng.randint(2, 9) for node in range(149, 197)}
    edges[198, 199] = 2
    weights = np.zeros((200, 200))
    for (a, b), weight in edges.items():
        weights[a, b] = weights[b, a] = weight
    exact_scores = np.linalg.solve(
        np.eye(200) - 0.85 * weights / weights.sum(0), np.full(200, 0.15 / 200)
    )

    edges_df = create_small_dataframe(
        spark, [(*edge, w) for edge, w in edges.items()], "a int, b int, w int"
    )
    ranked_df = graphs.pagerank(edges_df).orderBy("node")
    assert column(ranked_df, "score") == pytest.approx(exact_scores, rel=1e-3)
    assert column(ranked_df, "links") == list((weights > 0).sum(0))


def test_find_violations_counts_rows_per_constraint(spark):
    keys = [("a", 1), ("a", 1), ("a", 1), ("a", 2), (None, 1), ("b", None), ("c", None)]
    payments_df = make_dataframe(
        spark, PAYMENTS, [dict(zip(PAYMENTS.key, key)) for key in keys]
    )
    assert find_violations({PAYMENTS: payments_df}) == [
        Violation(PAYMENTS.name, "required(order_id)", 1),
        Violation(PAYMENTS.name, "required(payment_sequential)", 2),
        Violation(PAYMENTS.name, "unique(order_id, payment_sequential)", 2),
    ]
