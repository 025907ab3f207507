"""Compare streaming and batch results with out-of-order input and a crash before checkpointing."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ordermart import Calendar, Staging, Store, StoredStar
from ordermart.ingest.records import QUARANTINE
from ordermart.plans.streams import STREAMS, start_stream
from ordermart.schemas import FACT, ORDER_ITEMS, ORDER_UPDATES, ORDERS, REVIEWS
from ordermart.sources import store
from ordermart.sources.store import DraftVersion
from ordermart.specs import expand_query, get_spec_query
from ordermart.streaming import latest, review_matches, totals
from ordermart.warehouse.snapshot import SNAPSHOT
from tests.support import (
    assert_consecutive_keys,
    assert_matches_sql,
    assert_rows_equal,
    fetch_sql_rows,
)

BATCH_COUNT = 3


class StreamHarness:
    """Write the messy dataset to a landing directory in random batches and run a stream on it."""

    def __init__(self, spark, data_dir, folder):
        self.data_dir = data_dir
        self.staging = Staging.open(spark, data_dir)
        self.landing = folder / "landing"
        self.store = Store(spark, str(folder / "dest"))

    def land(self, stream_name, batch_index):
        for table in STREAMS[stream_name].arriving:
            arrow_table = pq.read_table(Path(self.data_dir, f"{table.name}.parquet"))
            shuffled_indices = random.Random(table.name).sample(
                range(len(arrow_table)), len(arrow_table)
            )
            (self.landing / table.name).mkdir(parents=True, exist_ok=True)
            temp_path = self.landing / table.name / f"_{batch_index}.parquet"
            pq.write_table(
                arrow_table.take(shuffled_indices[batch_index::BATCH_COUNT]), temp_path
            )
            temp_path.rename(temp_path.with_name(f"{batch_index}.parquet"))

    def catch_up(self, stream_name):
        dest = self.store.folder.location
        start_stream(
            stream_name, self.staging, str(self.landing), dest
        ).awaitTermination()

    def replay(self, stream_name):
        """Run all batches, failing the second after it publishes but before Spark commits it."""
        original_publish = DraftVersion.publish

        def publish_and_crash(draft):
            original_publish(draft)
            raise RuntimeError("simulated crash")

        self.land(stream_name, 0)
        self.catch_up(stream_name)
        self.land(stream_name, 1)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(DraftVersion, "publish", publish_and_crash)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                self.catch_up(stream_name)
        self.land(stream_name, 2)
        self.catch_up(stream_name)
        version = self.store.current()
        assert version.notes["batch_id"] == BATCH_COUNT - 1
        return version

    def assert_equals(self, actual_df, query_name):
        assert_matches_sql(
            actual_df, self.data_dir, get_spec_query(query_name), ordered=False
        )


@pytest.fixture
def arrivals(spark, folders, tmp_path):
    return StreamHarness(spark, folders["messy"], tmp_path)


def test_records_are_parsed_or_quarantined_exactly_once(arrivals):
    version = arrivals.replay("records")
    quarantined_df = version.read(QUARANTINE).drop(
        "header_text", "record_text", "received_at"
    )
    arrivals.assert_equals(quarantined_df, "ingest_quarantine")
    arrivals.assert_equals(version.read(REVIEWS.name), "ingest_reviews")


def test_fact_stream_loads_items_exactly_once_and_counts_skipped_items(arrivals):
    version = arrivals.replay("fact")
    fact_df = StoredStar(version).items(
        *FACT.columns, "customer_id", "product_id", "seller_id"
    )
    attributes_df = fact_df.drop(
        "fact_key", "customer_key", "product_key", "seller_key"
    )
    arrivals.assert_equals(attributes_df, "fact_attributes")
    assert_consecutive_keys(fact_df, "fact_key")
    assert (
        version.notes["unmatched_items"]
        == arrivals.staging[ORDER_ITEMS].count() - fact_df.count()
    )
    assert (
        version.notes["off_calendar_items"]
        == fact_df.where(~Calendar().contains()).count()
        > 0
    )

    arrivals.land("fact", BATCH_COUNT)
    arrivals.catch_up("fact")
    latest_version = arrivals.store.current()
    assert (
        latest_version.notes["duplicate_items"] > 0
        and latest_version.read(FACT.name).count() == fact_df.count()
    )


@pytest.mark.parametrize(
    ("name", "table", "statement"),
    [
        ("monthly_category_revenue", SNAPSHOT, "monthly_category_revenue"),
        ("buyer_totals", totals.BUYER_TOTALS, "buyer_totals"),
        ("orders", ORDERS.name, "orders_upsert"),
        ("latest_reviews", latest.LATEST_REVIEWS, "latest_review"),
    ],
)
def test_stream_output_matches_batch_result(arrivals, name, table, statement):
    arrivals.assert_equals(
        arrivals.replay(name).read(table).drop("priced_items"), statement
    )


def test_each_update_is_counted_once(arrivals):
    update_counts = Counter()
    delayed_counts = Counter()
    for row in set(
        arrivals.staging[ORDER_UPDATES].dropna(subset="changed_at").collect()
    ):
        key = (row.changed_at.date(), "deleted" if row.is_deleted else row.order_status)
        update_counts[key] += 1
        delayed_counts[key] += row.received_at - row.changed_at > timedelta(hours=24)
    actual_df = arrivals.replay("daily_status_counts").read(totals.STATUS_COUNTS)
    assert_rows_equal(
        actual_df,
        [(*key, count, delayed_counts[key]) for key, count in update_counts.items()],
    )


def test_late_counts_retract_superseded_order_versions(arrivals):
    late_flags_sql = """SELECT customer_state,
        order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
        FROM orders_upsert JOIN raw_customers USING (customer_id) WHERE is_late IS NOT NULL"""
    orders = fetch_sql_rows(arrivals.data_dir, expand_query(late_flags_sql))
    delivered_counts = Counter(state for state, _ in orders)
    actual_df = arrivals.replay("late_counts").read(totals.LATE_COUNTS)
    assert_rows_equal(
        actual_df,
        [
            (state, n, orders.count((state, True)))
            for state, n in delivered_counts.items()
        ],
    )


def test_reviews_join_to_orders_regardless_of_arrival_order(arrivals):
    pairs_sql = """SELECT order_id, review_id, review_score,
        order_purchase_timestamp, review_answer_timestamp, is_late
        FROM dated_orders JOIN raw_order_reviews USING (order_id)"""
    expected = [
        pair
        for pair in fetch_sql_rows(arrivals.data_dir, expand_query(pairs_sql))
        if pair[3]
        and pair[4]
        and timedelta(0) <= pair[4] - pair[3] <= timedelta(days=60)
    ]
    version = arrivals.replay("review_matches")
    assert_rows_equal(version.read(review_matches.ORDER_REVIEW_MATCHES), expected)
    pending_sql = """SELECT order_id, review_id, review_score, review_answer_timestamp
        FROM raw_order_reviews WHERE review_answer_timestamp IS NOT NULL AND order_id NOT IN (
            SELECT order_id FROM raw_orders WHERE order_purchase_timestamp IS NOT NULL)"""
    pending_df = version.read(review_matches.PENDING_REVIEWS)
    assert_matches_sql(pending_df, arrivals.data_dir, pending_sql)


def test_running_stream_publishes_each_batch_and_compacts_parts(arrivals, monkeypatch):
    monkeypatch.setattr(store, "MAX_PARTS", 2)
    name = "latest_reviews"
    dest = arrivals.store.folder.location
    arrivals.land(name, 0)
    query = start_stream(
        name, arrivals.staging, str(arrivals.landing), dest, "100 milliseconds"
    )
    try:
        for batch_index in range(1, BATCH_COUNT):
            query.processAllAvailable()
            assert arrivals.store.current().number == batch_index
            arrivals.land(name, batch_index)
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(arrivals.store.current().tables[name].parts) <= 2
    arrivals.assert_equals(arrivals.store.read(name), "latest_review")


@pytest.mark.parametrize(
    ("notes", "message"),
    [({"stream_id": "other"}, "another stream"), ({}, "was rebuilt")],
)
def test_stream_fails_on_store_and_checkpoint_mismatch(arrivals, notes, message):
    arrivals.land("daily_status_counts", 0)
    arrivals.catch_up("daily_status_counts")
    draft = arrivals.store.current().draft(keep=())
    draft.notes.update(notes)
    draft.publish()
    arrivals.land("daily_status_counts", 1)
    with pytest.raises(StreamingQueryException, match=message):
        arrivals.catch_up("daily_status_counts")
