"""Shuffle and write volume tests for the large jobs, with automatic broadcast joins disabled."""

import re
import uuid
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from ordermart import Staging, Store, StoredStar, build_warehouse, schemas
from ordermart.ingest.extracts import load_staging
from ordermart.models import recommendations
from ordermart.operators import joins
from ordermart.operators.constraints import find_violations
from ordermart.quality import audits
from ordermart.schemas import FACT, ORDER_ITEMS, ORDERS, REVIEWS, STAGING_TABLES
from ordermart.session import scratch_table, session_settings
from ordermart.sources import buckets
from ordermart.sources.compaction import compact_store
from ordermart.sources.csv_files import read_csv, write_csv
from ordermart.streaming import loads
from ordermart.streaming.runner import read_landing_stream
from ordermart.warehouse import fact, increments, layout
from ordermart.warehouse.build import WarehouseBuild, check_warehouse
from ordermart.warehouse.comparison import compare_warehouses
from ordermart.warehouse.order_changes import record_newer_updates
from tests.support import (
    assert_consecutive_keys,
    assert_rows_equal,
    make_dataframe,
    collect_rows,
)

ITEM_COUNT = 24_000


@contextmanager
def measuring(spark):
    """Yield a Counter that is populated with the block's shuffle and write metrics on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_info in map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        if stage_info and stage_info.numCompletedTasks:
            stage = status_store.lastStageAttempt(stage_info.stageId)
            metrics["shuffled_rows"] += stage.shuffleWriteRecords()
            metrics["shuffled_bytes"] += stage.shuffleWriteBytes()
            metrics["written_rows"] += stage.outputRecords()
            metrics["bytes"] += stage.shuffleWriteBytes() + stage.outputBytes()
    assert metrics


@pytest.fixture(scope="module")
def shop(spark):
    """Return staging tables with synthetic IDs and three items per order."""
    order_count = ITEM_COUNT // 3
    order_id_expr = "md5('o' || id) AS order_id"
    customer_id_expr = "md5('c' || id) AS customer_id"
    table_specs = {
        ORDER_ITEMS: (
            ITEM_COUNT,
            f"md5('o' || id % {order_count}) AS order_id",
            f"int(id DIV {order_count}) AS order_item_id",
            "md5('p' || pmod(hash(id), 3000)) AS product_id",
            "md5('s' || pmod(hash(id), 1000)) AS seller_id",
            "CAST(id % 100 AS DECIMAL(10, 2)) AS price",
        ),
        ORDERS: (
            order_count,
            order_id_expr,
            customer_id_expr,
            "'delivered' AS order_status",
        ),
        REVIEWS: (
            order_count,
            order_id_expr,
            "md5('r' || id) AS review_id",
            "5 AS review_score",
        ),
        schemas.PAYMENTS: (order_count, order_id_expr, "1 AS payment_sequential"),
        schemas.CUSTOMERS: (
            order_count,
            customer_id_expr,
            "md5('u' || id) AS customer_unique_id",
        ),
        schemas.PRODUCTS: (3000, "md5('p' || id) AS product_id"),
        schemas.SELLERS: (1000, "md5('s' || id) AS seller_id"),
    }
    dataframes = {table: make_dataframe(spark, table, []) for table in STAGING_TABLES}
    for table, (row_count, *column_exprs) in table_specs.items():
        df = spark.range(row_count, numPartitions=2).selectExpr(*column_exprs)
        dataframes[table] = scratch_table(
            dataframes[table].unionByName(df, allowMissingColumns=True)
        )
    return Staging(spark, dataframes.__getitem__, lambda: "shop")


@pytest.fixture(scope="module")
def warehouse(shop, tmp_path_factory):
    return build_warehouse(shop, str(tmp_path_factory.mktemp("star"))).or_raise()


@pytest.mark.parametrize("words", [1, 1024], ids=["clogged", "sparse"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_prefilter_does_not_change_join_results(spark, monkeypatch, words, how):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    large_df = spark.range(900).selectExpr("string(nullif(id % 600, 0)) AS key", "id")
    small_df = spark.range(0, 800, 7).selectExpr(
        "string(nullif(id % 700, 0)) AS key", "id AS other"
    )
    expected = collect_rows(joins.join_groups(large_df, small_df, ["key"], how))
    assert_rows_equal(
        joins.join_with_prefilter(large_df, small_df, ["key"], how), expected
    )


def test_large_batches_reuse_order_aggregates_until_staging_changes(
    spark, shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(buckets, "MAX_BROADCAST_KEYS", 0)
    payment_totals, calls = fact.payment_totals, []
    monkeypatch.setattr(
        fact, "payment_totals", lambda df: calls.append(1) or payment_totals(df)
    )
    landing_dir = str(tmp_path / "landing")
    dest = str(tmp_path / "star")

    def load_batch(staging, item_ids):
        items_df = shop[ORDER_ITEMS].where(f"order_item_id IN ({item_ids})")
        items_df.write.mode("append").parquet(landing_dir)
        stream_df = read_landing_stream(spark, landing_dir, ORDER_ITEMS)
        loads.stream_fact(stream_df, staging, dest).awaitTermination()

    loads.publish_dimensions(shop, dest)
    load_batch(shop, "0")
    load_batch(shop, "0, 1")
    assert len(calls) == 1
    load_batch(
        shop.replacing(REVIEWS, shop[REVIEWS].replace(5, 4, "review_score")), "2"
    )
    version = Store(spark, dest).current()
    assert version.notes["duplicate_items"] == ITEM_COUNT // 3
    scores_df = version.read(FACT.name).groupBy("order_item_id", "review_score").count()
    assert_rows_equal(
        scores_df,
        [(0, 5, ITEM_COUNT // 3), (1, 5, ITEM_COUNT // 3), (2, 4, ITEM_COUNT // 3)],
    )
    assert_consecutive_keys(version.read(FACT.name), "fact_key")


def test_write_and_merge_on_read_avoid_full_table_shuffle(
    spark, shop, dest, monkeypatch
):
    monkeypatch.setattr("ordermart.sources.store.MAX_UNBUCKETED_BYTES", 5000)
    draft = Store(spark, dest).current().draft()
    items_df = shop[ORDER_ITEMS]
    with measuring(spark) as metrics:
        shop.copy_into(draft, [ORDER_ITEMS])
        draft.merge(
            ORDER_ITEMS.name,
            items_df.limit(0),
            ORDER_ITEMS.key,
            items_df.where("price < 5"),
        )
        remaining_rows = collect_rows(draft.read(ORDER_ITEMS.name))
    assert_rows_equal(items_df.where("price >= 5"), remaining_rows)
    assert metrics["shuffled_rows"] < ITEM_COUNT / 2


def test_compare_warehouses_does_not_shuffle_attributes_per_item(
    spark, warehouse, dest
):
    modified_draft = warehouse.draft()
    sellers_df = warehouse.read(schemas.DIM_SELLER.name)
    state_expr = "if(seller_key = 1, 'XX', state) AS state"
    modified_draft.write(
        schemas.DIM_SELLER.name,
        sellers_df.selectExpr(*sellers_df.columns[:-1], state_expr),
    )
    with measuring(spark) as metrics:
        diff_df = compare_warehouses(warehouse, modified_draft, dest)
    affected_items = collect_rows(
        warehouse.read(FACT.name).where("seller_key = 1").select(*FACT.natural_key)
    )
    assert affected_items
    assert_rows_equal(
        diff_df, [(*item, "changed", "seller_state", 0) for item in affected_items]
    )
    assert metrics["bytes"] < 350 * ITEM_COUNT


def test_lookup_copies_are_written_without_a_shuffle(spark, warehouse):
    draft = warehouse.draft()
    with measuring(spark) as metrics:
        layout.write_lookup_copies(draft)
    keys = buckets.LookupKeys(
        spark.range(40, 1001, 40).toDF("seller_key"), "seller_key"
    )
    expected = collect_rows(warehouse.read(FACT.name).where("seller_key % 40 = 0"))
    assert_rows_equal(layout.find_rows(draft, FACT, keys), expected)
    assert metrics["shuffled_rows"] < ITEM_COUNT / 100


def test_constraint_checks_detect_single_violations_without_shuffling_ids(
    spark, warehouse
):
    with measuring(spark) as metrics:
        assert check_warehouse(warehouse) == []
    assert metrics["shuffled_bytes"] < 30 * ITEM_COUNT

    dimensions = {table: warehouse.read(table.name) for table in schemas.DIMENSIONS}
    dimensions[schemas.DIM_CUSTOMER] = dimensions[schemas.DIM_CUSTOMER].where(
        "customer_key <> 63"
    )
    fact_df = warehouse.read(FACT.name)
    duplicate_df = fact_df.where("customer_key = 64 AND order_item_id = 0")
    assert [
        violation[1:]
        for violation in find_violations(
            {FACT: fact_df.union(duplicate_df)}, dimensions
        )
    ] == [
        ("unique(fact_key)", 1),
        ("unique(order_id, order_item_id)", 1),
        ("foreign_key(customer_key)", 3),
    ]


def test_read_csv_shuffles_only_multiline_records(spark, dest):
    # Synthetic review comments; 1% of them span three lines.
    comment_expr = "if(id % 100 = 0, 'a\\nb\\nc', 'fine') AS review_comment_message"
    reviews_df = spark.range(ITEM_COUNT, numPartitions=2).selectExpr(
        "string(id) AS review_id", comment_expr
    )
    write_csv(reviews_df, dest)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "20k",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "101",
    }
    with session_settings(spark, small_split_conf), measuring(spark) as metrics:
        loaded_rows = collect_rows(
            read_csv(spark, dest, REVIEWS).select(*reviews_df.columns)
        )
    assert_rows_equal(reviews_df, loaded_rows)
    assert metrics["shuffled_rows"] < ITEM_COUNT / 10


def test_candidate_products_are_not_shuffled(spark, shop):
    history_exprs = (
        "order_id customer_unique_id",
        "product_id",
        "left(product_id, 1) category_english",
    )
    history_df = scratch_table(shop[ORDER_ITEMS].selectExpr(*history_exprs).distinct())
    rankings = recommendations.build_popularity_rankings(history_df)
    with measuring(spark) as metrics:
        recommendations_df = scratch_table(
            recommendations.recommend(history_df, rankings)
        )
    assert recommendations_df.count() == 10 * ITEM_COUNT // 3
    assert metrics["shuffled_rows"] < 8 * ITEM_COUNT


def test_appended_fact_rows_are_shuffled_only_by_compaction(spark, warehouse, dest):
    draft = Store(spark, dest).current().draft()
    fact_df = warehouse.read(FACT.name)
    with measuring(spark) as metrics:
        for batch_id in range(3):
            draft.append(
                FACT.name,
                fact_df.where(f"fact_key % 3 = {batch_id}"),
                FACT.layout,
                ITEM_COUNT // 3,
            )
        draft.compact(FACT.name)
    [n_buckets] = draft.tables[FACT.name].buckets.values()
    assert len(draft.read(FACT.name).inputFiles()) == n_buckets
    assert_consecutive_keys(draft.read(FACT.name), "fact_key")
    assert metrics["shuffled_rows"] < 1.1 * ITEM_COUNT


def test_load_staging_writes_each_row_once(spark, shop, tmp_path, dest):
    for table in STAGING_TABLES:
        write_csv(shop[table], f"{tmp_path}/{table.name}.csv")
    with measuring(spark) as metrics:
        load_staging(spark, str(tmp_path), dest)
    assert metrics["written_rows"] == sum(
        shop[table].count() for table in STAGING_TABLES
    )


def test_waiting_item_detection_shuffles_only_keys(spark, shop, warehouse):
    unmatched_df = make_dataframe(
        spark, ORDER_ITEMS, [{"order_id": "lost", "order_item_id": 1}, {"price": 1}]
    )
    staging = shop.replacing(ORDER_ITEMS, shop[ORDER_ITEMS].union(unmatched_df))
    draft = warehouse.draft()
    with measuring(spark) as metrics:
        increments.store_waiting_items(draft, staging)
    waiting_df = draft.read(schemas.WAITING_ITEMS.name)
    assert_rows_equal(waiting_df.select(*FACT.natural_key), [("lost", 1), (None, None)])
    assert metrics["shuffled_bytes"] < 110 * ITEM_COUNT


def test_merge_actions_shuffle_only_the_changed_orders(spark, shop, warehouse):
    changed_orders = collect_rows(shop[ORDERS].select("order_id").limit(20))
    updates = [
        {"update_id": n, "order_id": order_id}
        for n, (order_id,) in enumerate(changed_orders)
    ]
    updated_draft = warehouse.draft()
    record_newer_updates(
        updated_draft, make_dataframe(spark, schemas.ORDER_UPDATES, updates)
    )
    with measuring(spark) as metrics:
        actions_df = scratch_table(
            increments.fact_merge_actions(warehouse, updated_draft)
        )
    assert_rows_equal(
        actions_df.groupBy("merge_action").count(),
        [("kept", ITEM_COUNT - 60), ("updated", 60)],
    )
    assert metrics["shuffled_rows"] < ITEM_COUNT / 10


def test_build_stays_within_byte_budget_per_item(spark, shop, dest):
    with measuring(spark) as metrics:
        version = build_warehouse(shop, dest).or_raise()
    assert version.read(FACT.name).count() == ITEM_COUNT
    assert metrics["bytes"] < 540 * ITEM_COUNT


def test_id_lookup_joins_largest_dimension_first(spark, warehouse):
    items_df = StoredStar(warehouse).items(
        "fact_key", "customer_id", "product_id", "seller_id"
    )
    plan = items_df._jdf.queryExecution().optimizedPlan().toString()
    joins_last_to_first = [line for line in plan.splitlines() if "Join Inner" in line]
    for key, join in zip(
        ("seller_key", "product_key", "customer_key"), joins_last_to_first, strict=True
    ):
        assert key in join
    assert items_df.count() == ITEM_COUNT


def test_resumed_build_stays_within_byte_budget_per_item(spark, shop, dest):
    partial_build = WarehouseBuild(shop, dest)
    partial_build.store_dimensions()
    with measuring(spark) as metrics:
        version = build_warehouse(shop, dest).or_raise()
    assert all(
        version.tables[name] == table
        for name, table in partial_build.draft.tables.items()
    )
    assert version.read(FACT.name).count() == ITEM_COUNT
    assert metrics["bytes"] < 470 * ITEM_COUNT


def load_in_three_batches(store, fact_df):
    draft = store.current().draft()
    for batch_id in range(3):
        draft.append(
            FACT.name,
            fact_df.where(f"fact_key % 3 = {batch_id}"),
            FACT.layout,
            ITEM_COUNT // 3,
        )
    return draft


def test_merge_on_read_does_not_shuffle_appended_batches(spark, warehouse, dest):
    fact_df = warehouse.read(FACT.name)
    draft = load_in_three_batches(Store(spark, dest), fact_df)
    updates_df = fact_df.where("price = 0").replace("delivered", "canceled")
    draft.merge(
        FACT.name, updates_df, FACT.natural_key, clear=fact_df.where("price = 1")
    )
    with measuring(spark) as metrics:
        remaining_rows = collect_rows(draft.read(FACT.name))
    assert_rows_equal(fact_df.where("price > 1").union(updates_df), remaining_rows)
    assert metrics["shuffled_rows"] < ITEM_COUNT / 10


def test_compaction_limits_rows_sorted_per_task(spark, warehouse, dest, monkeypatch):
    monkeypatch.setattr(
        "ordermart.sources.store._ROWS_PER_GATHERER", ITEM_COUNT // 4, raising=False
    )
    store = Store(spark, dest)
    fact_df = warehouse.read(FACT.name)
    load_in_three_batches(store, fact_df).publish()
    compact_store(store)
    files = store.read(FACT.name).inputFiles()
    assert [len(files)] == list(store.current().tables[FACT.name].buckets.values())
    assert len({re.search(r"/part-(\d+)", file)[1] for file in files}) > 2
    assert_rows_equal(store.read(FACT.name), collect_rows(fact_df))


def test_monthly_totals_do_not_shuffle_per_order_sums(spark, warehouse):
    with measuring(spark) as metrics:
        totals = collect_rows(
            audits.compute_monthly_control_totals(warehouse.read(FACT.name))
        )
    assert totals == [
        (
            None,
            ITEM_COUNT,
            ITEM_COUNT // 3,
            ITEM_COUNT * 99 // 2,
            None,
            ITEM_COUNT * (ITEM_COUNT + 1) // 2,
        )
    ]
    assert metrics["shuffled_bytes"] < 42 * ITEM_COUNT // 3


def test_unskewed_orders_are_shuffled_once_by_order_id(spark, shop, warehouse):
    with measuring(spark) as metrics:
        fact_df = scratch_table(
            fact.fact_rows(shop, lambda table: warehouse.read(table.name))
        )
    assert fact_df.count() == ITEM_COUNT
    assert metrics["shuffled_bytes"] < 268 * ITEM_COUNT


def test_multiple_reviews_per_order_are_ranked_by_time_and_id(spark, shop, warehouse):
    order_ids = [
        order_id
        for (order_id,) in collect_rows(shop[ORDERS].select("order_id").limit(4))
    ]
    early, late = "2018-01-01", "2018-01-02"
    columns = (
        "order_id",
        "review_id",
        "review_creation_date",
        "review_answer_timestamp",
    )
    scores = {
        (order_ids[0], "a", early, early): 1,
        (order_ids[1], "b", early, late): 1,
        (order_ids[1], "c", late, early): 2,
        (order_ids[2], "d", early, early): 1,
        (order_ids[2], "e", early, late): 3,
        (order_ids[3], "f", early, early): 4,
        (order_ids[3], "g", early, early): 1,
    }
    reviews = [
        dict(zip(columns, review), review_score=score)
        for review, score in scores.items()
    ]
    staging = shop.replacing(REVIEWS, make_dataframe(spark, REVIEWS, reviews))
    with measuring(spark):
        fact_df = scratch_table(
            fact.fact_rows(staging, lambda table: warehouse.read(table.name))
        )
    scores_df = fact_df.select("order_id", "review_score").dropna().distinct()
    assert_rows_equal(scores_df, zip(order_ids, [1, 2, 3, 4]))


def test_control_totals_do_not_shuffle_product_or_seller_ids_per_item(
    spark, shop, warehouse
):
    with measuring(spark) as metrics:
        totals = collect_rows(audits.compute_control_totals(StoredStar(warehouse)))
    product_count = shop[ORDER_ITEMS].select("product_id").distinct().count()
    assert totals == [
        (
            None,
            ITEM_COUNT,
            ITEM_COUNT // 3,
            product_count,
            1000,
            ITEM_COUNT // 3,
            ITEM_COUNT * 99 // 2,
        )
    ]
    assert metrics["bytes"] < 190 * ITEM_COUNT


def test_control_totals_match_plain_joins_on_corrupt_dimensions(warehouse):
    corrupt_draft = warehouse.draft()
    for table in schemas.KEYED_DIMENSIONS:
        dim_df = warehouse.read(table.name)
        surrogate_key = table.key[0]
        natural_key = table.natural_key[0]
        dim_df = dim_df.withColumn(
            natural_key, expr(f"nullif(left({natural_key}, 2), '00')")
        )
        if table is schemas.DIM_CUSTOMER:
            dim_df = dim_df.withColumn(
                "state", expr(f"string(nullif({surrogate_key} % 40, 0))")
            )
        corrupt_df = dim_df.where(f"{surrogate_key} % 7 > 0").union(
            dim_df.where(f"{surrogate_key} % 11 = 0")
        )
        corrupt_draft.write(table.name, corrupt_df)
    id_columns = ("order_id", "product_id", "seller_id", "customer_unique_id")
    by_state = (
        StoredStar(corrupt_draft)
        .items("customer_state", "price", *id_columns)
        .groupBy("customer_state")
    )
    expected = collect_rows(
        by_state.agg(count("*"), *map(count_distinct, id_columns), F.sum("price"))
    )
    assert len(expected) == 40
    assert_rows_equal(
        audits.compute_control_totals(StoredStar(corrupt_draft)), expected
    )
