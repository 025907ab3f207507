"""Check physical plans for performance problems that small inputs would otherwise hide."""

import re

import pytest

from ordermart import LiveStar, Staging, StoredStar
from ordermart.ingest.records import validate_records
from ordermart.operators.joins import join_groups
from ordermart.operators.numbering import number_rows
from ordermart.plans.full_run import STANDARD_REPORTS
from ordermart.quality.audits import dropped_items
from ordermart.reports import customers, products, revenue
from ordermart.schemas import (
    CUSTOMERS,
    EXTRACT_RECORDS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    STAGING_TABLES,
)
from ordermart.session import scratch_table, session_settings
from ordermart.warehouse.dimensions import build_dimension_rows
from ordermart.warehouse.fact import fact_rows
from ordermart.warehouse.matching import prune_staging_to_items
from tests.support import (
    assert_rows_equal,
    get_executed_plan,
    make_dataframe,
    collect_rows,
)

ROW_COUNT = 30_000


@pytest.fixture
def nothing_is_small(spark):
    """Disable auto-broadcast and scale Spark's default skew handling down to the test tables."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "20k",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def lopsided(spark):
    """Skewed data where one order, product, seller and customer each have a third of the rows."""

    def skewed_key_expr(name):
        return f"if(pmod(hash(id, '{name}'), 3) = 0, '0', string(id)) AS {name}"

    exprs_by_table = {
        ORDER_ITEMS: [
            *map(skewed_key_expr, ["order_id", "product_id", "seller_id"]),
            "int(id) AS order_item_id",
        ],
        ORDERS: [
            "string(id) AS order_id",
            skewed_key_expr("customer_id"),
            "'delivered' AS order_status",
        ],
        **{
            table: [f"string(id) AS {table.key[0]}"]
            for table in (CUSTOMERS, PRODUCTS, SELLERS)
        },
    }
    frames = {table: make_dataframe(spark, table, []) for table in STAGING_TABLES}
    for table, exprs in exprs_by_table.items():
        df = spark.range(ROW_COUNT, numPartitions=8).selectExpr(*exprs)
        frames[table] = frames[table].unionByName(df, allowMissingColumns=True)
    return Staging.of_frames(spark, frames)


def build_keyed_dimension(staging, table):
    return number_rows(build_dimension_rows(staging, table), table.key[0]).rows


def get_skew_join_keys(df):
    return set(
        re.findall(r"Join\(skew=true\) \[(?:coalesce\()?(\w+)#", get_executed_plan(df))
    )


@pytest.mark.parametrize(
    "query",
    [
        lambda staging: LiveStar(staging).items(*ORDER_ITEMS.key),
        lambda staging: LiveStar(staging)
        .items(*ORDER_ITEMS.key)
        .groupBy("order_id")
        .max(),
        lambda staging: LiveStar(staging).orders("product_id"),
        lambda staging: fact_rows(
            staging, lambda table: build_keyed_dimension(staging, table)
        ),
        dropped_items,
    ],
    ids=["items", "items per order", "baskets", "fact", "dropped items"],
)
def test_skew_join_is_used_for_every_hot_key(lopsided, nothing_is_small, query):
    hot_keys = {"order_id", "customer_id", "product_id", "seller_id"}
    assert get_skew_join_keys(query(lopsided)) == hot_keys


def test_seller_and_product_existence_checks_do_not_shuffle_items(spark, lopsided):
    def materialize(df):
        return scratch_table(df.coalesce(1))

    staging = lopsided.replacing(ORDER_ITEMS, materialize(lopsided[ORDER_ITEMS]))
    for table, drop_condition in (
        (SELLERS, "seller_id LIKE '%777'"),
        (PRODUCTS, "product_id LIKE '%555'"),
    ):
        staging = staging.replacing(
            table, materialize(lopsided[table].where(f"NOT {drop_condition}"))
        )
    joined_df = staging[ORDER_ITEMS].join(staging[SELLERS], "seller_id")
    expected = collect_rows(
        joined_df.join(staging[PRODUCTS], "product_id").select(*ORDER_ITEMS.key)
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        items_df = LiveStar(staging).items(*ORDER_ITEMS.key)
        plan = get_executed_plan(items_df)
    shuffle_keys = re.findall(
        r"hashpartitioning\((?:coalesce\()?(?:_group_)?(\w+)#", plan
    )
    assert set(shuffle_keys) == {"order_id", "customer_id"}
    assert len(expected) < ROW_COUNT
    assert_rows_equal(items_df, expected)


def test_join_groups_uses_skew_join_for_hot_key(lopsided, nothing_is_small):
    items_df = lopsided[ORDER_ITEMS]
    joined_df = join_groups(
        items_df, items_df.groupBy("order_id").count(), ["order_id"]
    )
    assert get_skew_join_keys(joined_df) == {"order_id"}


@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_reports_avoid_python_udfs_and_cross_joins(small_star, name):
    plan = get_executed_plan(STANDARD_REPORTS[name](small_star))
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "report", [customers.rfm_segmentation, products.top_products_by_category]
)
def test_customer_and_product_rankings_avoid_single_partition(small, report):
    assert "SinglePartition" not in get_executed_plan(report(LiveStar(small)))


def test_revenue_trend_scans_only_four_fact_columns(small_warehouse):
    plan = get_executed_plan(revenue.monthly_revenue_trend(StoredStar(small_warehouse)))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", read_schema) == [
        "date_key",
        "order_status",
        "price",
        "freight_value",
    ]
    assert "PushedFilters: [Not(In(order_status" in plan


def test_small_batch_prunes_large_tables_without_shuffle(small, nothing_is_small):
    pruned_staging = prune_staging_to_items(
        small, small[ORDER_ITEMS].where("order_id = 'o3'")
    )
    for table in (CUSTOMERS, PRODUCTS, SELLERS):
        assert pruned_staging[table].count() == 1
        assert "hashpartitioning" not in get_executed_plan(pruned_staging[table])


def test_records_are_parsed_once_without_shuffle(spark, folders):
    validated_df = validate_records(
        Staging.open(spark, folders["messy"])[EXTRACT_RECORDS]
    )
    plan = get_executed_plan(validated_df.where("reason IS NULL"))
    assert plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan and "Python" not in plan
