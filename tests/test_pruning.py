"""Check that small updates scan only a fraction of the stored data and clean up scratch files."""

import re
import uuid
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, count

from ordermart import LiveStar, Staging, Store, build_warehouse
from ordermart.plans.streams import STREAMS, start_stream
from ordermart.schemas import FACT, ORDER_ITEMS, ORDER_UPDATES, ORDERS, STAGING_TABLES
from ordermart.session import scratch_table, get_shared_dir
from ordermart.sources.buckets import LookupKeys
from ordermart.warehouse import lookups, snapshot
from ordermart.warehouse.increments import merge_fact_changes
from ordermart.warehouse.order_changes import store_orders
from tests.support import get_executed_plan, require_supplied_data_dir


def count_records_read(spark, job_group):
    """Return the number of input records read by a Spark job group."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    executed_stages = [
        stage
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage and stage.numCompletedTasks
    ]
    assert executed_stages
    return sum(
        status_store.lastStageAttempt(stage.stageId).inputRecords()
        for stage in executed_stages
    )


@contextmanager
def reading_at_most(spark, max_records):
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < count_records_read(spark, job_group) <= max_records


@pytest.fixture(scope="module")
def staging(spark, tmp_path_factory):
    raw_staging = Staging.open(spark, require_supplied_data_dir("sf0.1"))
    return raw_staging.arranged_for(
        str(tmp_path_factory.mktemp("sources")), STAGING_TABLES
    )


@pytest.fixture(scope="module")
def small_share(staging):
    """Maximum records a job may read across all tables: a third of the order item count."""
    return staging[ORDER_ITEMS].count() // 3


@pytest.fixture(scope="module")
def one_update(staging):
    single_item_orders_df = (
        LiveStar(staging).sales().orders(items=count("*")).where("items = 1")
    )
    updates_df = staging[ORDER_UPDATES].where(
        "order_status = 'canceled' AND NOT is_deleted"
    )
    return scratch_table(
        updates_df.join(single_item_orders_df, "order_id", "left_semi")
        .orderBy("update_id")
        .limit(1)
    )


@pytest.fixture(scope="module")
def built(staging, tmp_path_factory):
    return build_warehouse(staging, str(tmp_path_factory.mktemp("star")), lookups=True)


def test_merge_and_subsequent_lookups_stay_within_read_limit(
    spark, staging, built, one_update, small_share
):
    with reading_at_most(spark, small_share):
        merged = merge_fact_changes(built, staging, one_update).or_raise()
    assert len(merged.tables[FACT.name].parts) == 2

    changed_df = merged.lookup(FACT.name, LookupKeys(one_update, "order_id"))
    assert re.search(
        r"PartitionFilters: \[.*\(_bucket#\d+ = \d+\)", get_executed_plan(changed_df)
    )
    with reading_at_most(spark, small_share):
        customer_items = lookups.get_items_by_entity_id(
            merged, "customer", one_update.first().customer_id
        ).collect()
    assert [row.order_status for row in customer_items] == ["canceled"]
    with reading_at_most(spark, small_share):
        assert merged.read(FACT.name).where("order_status = 'shipped'").count()


def test_incremental_snapshot_refresh_stays_within_read_limit(
    spark, staging, one_update, small_share, dest
):
    store_orders(staging[ORDERS], dest)
    snapshot.refresh_snapshot(LiveStar(staging), dest)
    with reading_at_most(spark, small_share):
        snapshot.refresh_changed_months(staging, one_update, dest)


@pytest.mark.parametrize(
    "name",
    [
        "fact",
        "monthly_category_revenue",
        "buyer_totals",
        "late_counts",
        "review_matches",
    ],
)
def test_single_order_batch_stays_within_read_limit(
    spark, staging, one_update, small_share, tmp_path, dest, name
):
    def run_batch(condition):
        for table in STREAMS[name].arriving:
            staging[table].where(condition).write.mode("append").parquet(
                f"{tmp_path}/{table.name}"
            )
        query = start_stream(name, staging, str(tmp_path), dest)
        query.awaitTermination()
        return str(query.runId)

    scratch_dir = Path(urlparse(get_shared_dir(spark)).path, "scratch")
    is_target_order = col("order_id") == one_update.first().order_id
    scratch_before = {*scratch_dir.iterdir()}
    run_batch(~is_target_order)
    assert count_records_read(spark, run_batch(is_target_order)) <= small_share
    assert Store(spark, dest).current().notes["batch_id"] == 1
    assert {*scratch_dir.iterdir()} == scratch_before
