"""Tests for incremental loads, late-arriving dimensions and validated inserts.

Results are compared with full rebuilds and hand-computed values. All records are synthetic.
"""

from decimal import Decimal

import pytest

from ordermart import Catalog, LiveStar, Staging, Store, StoredStar, build_warehouse
from ordermart.ingest.records import QUARANTINE, get_valid_records
from ordermart.reports.revenue import monthly_category_revenue
from ordermart.schemas import (
    CUSTOMERS,
    DIMENSION_FEEDS,
    EXTRACT_RECORDS,
    FACT,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCT_UPDATES,
    PRODUCTS,
    REVIEWS,
    STAGING_TABLES,
    TRANSLATIONS,
    WAITING_ITEMS,
)
from ordermart.specs import expand_query, get_spec_query
from ordermart.streaming import loads
from ordermart.streaming.runner import read_landing_stream
from ordermart.warehouse import incremental_load, jobs
from ordermart.warehouse.build import check_warehouse
from ordermart.warehouse.comparison import compare_warehouses
from ordermart.warehouse.incremental_load import load_increment
from ordermart.warehouse.increments import retry_waiting_items
from ordermart.warehouse.snapshot import SNAPSHOT, read_snapshot_version
from tests.shops import row
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    column,
    make_dataframe,
    collect_rows,
    write_tables,
)

ITEM_HEADER = "order_id,order_item_id,product_id,seller_id,price"
ORDER_HEADER = "order_id,customer_id,order_status,order_purchase_timestamp"
CUSTOMER_HEADER = "customer_id,customer_unique_id"


def make_landed_records(spark, *records):
    rows = [
        row(EXTRACT_RECORDS, record_id, 1, table.name, header, text, "2018-06-01")
        for record_id, table, header, text in records
    ]
    return make_dataframe(spark, EXTRACT_RECORDS, rows).coalesce(1)


def get_fact_keys(warehouse):
    return {
        (r.order_id, r.order_item_id): r.fact_key
        for r in warehouse.read(FACT.name).collect()
    }


def reference_staging_table(source, table):
    """Return the expected rows of a staging table by applying its landed records in order."""
    rows = [r.asDict() for r in source[table].collect()]
    for record in sorted(get_valid_records(source[EXTRACT_RECORDS], table).collect()):
        values = dict(zip(table.columns, record[1:]))
        purchased_at = values.get("order_purchase_timestamp")
        if values.get("customer_unique_id", "") is not None:
            rows += (
                [values]
                if not purchased_at or 2016 <= purchased_at.year <= 2018
                else []
            )
    return (
        {tuple(map(r.get, table.key)): r for r in rows}.values() if table.key else rows
    )


def test_incremental_load_matches_full_rebuild(spark, data_dir, tmp_path, dest):
    source = Staging.open(spark, data_dir)
    tables = {table: reference_staging_table(source, table) for table in STAGING_TABLES}
    reference_dir = write_tables(tmp_path / "resulting", tables)
    fact_df = jobs.warehouse_incremental_load(spark, data_dir, dest).drop("fact_key")
    groups_query = (
        "SELECT order_id, order_item_id, customer_state, category_english, seller_state"
    )
    rebuild_query = f"""SELECT {', '.join(fact_df.columns)}
        FROM fact_attributes JOIN ({groups_query} FROM fact_rows) USING (order_id, order_item_id)"""
    assert_matches_sql(fact_df, reference_dir, expand_query(rebuild_query))
    if SNAPSHOT in (published := Catalog(spark, dest).version("warehouse")):
        snapshot_query = get_spec_query("monthly_category_revenue")
        assert_matches_sql(
            read_snapshot_version(published),
            reference_dir,
            snapshot_query,
            ordered=False,
        )


def test_incremental_load_handles_out_of_order_batches_replays_and_crashes(
    spark, small, tmp_path, monkeypatch
):
    staging_store = Store(spark, f"{tmp_path}/staging")
    small.copy_into(draft := staging_store.current().draft())
    initial_build = build_warehouse(
        Staging.of_version(draft.publish()), f"{tmp_path}/warehouse"
    )
    later_df = make_landed_records(
        spark,
        (11, ORDER_ITEMS, ITEM_HEADER, "o1,1,p1,s1,111"),
        (12, ORDER_ITEMS, ITEM_HEADER, "o9,1,p9,s1,9"),
        (13, ORDERS, ORDER_HEADER, "o9,c9,delivered,2018-05-01"),
        (14, ORDERS, ORDER_HEADER, "o3,c3,delivered,2031-01-01"),
        (15, REVIEWS, "order_id,review_score", "o4,2"),
    )
    earlier_df = make_landed_records(
        spark,
        (1, ORDER_ITEMS, ITEM_HEADER, "o1,1,p1,s1,1"),
        (2, ORDER_ITEMS, ITEM_HEADER, "o2,1,gone,s1,60"),
        (3, ORDER_ITEMS, ITEM_HEADER, "o6,1,p7,s1,"),
        (4, CUSTOMERS, CUSTOMER_HEADER, "c9,u9"),
        (5, CUSTOMERS, CUSTOMER_HEADER, "c1,"),
        (6, PRODUCTS, "product_id", "p9"),
        (7, TRANSLATIONS, ",".join(TRANSLATIONS.columns), "jogos,games"),
        (8, PAYMENTS, "order_id,payment_sequential,payment_value", "o3,1,45"),
    )
    first_load = load_increment(later_df, staging_store, initial_build)
    assert collect_rows(first_load.tables.read(WAITING_ITEMS.name)[["missing"]]) == [
        ("customer,product",)
    ]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(incremental_load, "_restate", lambda *args: 1 / 0)
        load_increment(earlier_df, staging_store, first_load)
    second_load = load_increment(earlier_df, staging_store, first_load)

    staging = Staging.of_version(staging_store.current())
    warehouse = second_load.or_raise()
    rebuilt = build_warehouse(staging, f"{tmp_path}/rebuilt").or_raise()
    assert (
        compare_warehouses(warehouse, rebuilt, f"{tmp_path}/differences").collect()
        == []
    )
    assert sorted(
        column(warehouse.read(FACT.name).where("order_id = 'o1'"), "price")
    ) == [100, 111]
    retained_keys = {
        item: key
        for item, key in get_fact_keys(initial_build.tables).items()
        if item != ("o2", 1)
    }
    assert get_fact_keys(warehouse) == retained_keys | {("o9", 1): 11}
    assert_rows_equal(
        read_snapshot_version(warehouse),
        collect_rows(monthly_category_revenue(LiveStar(staging))),
    )
    assert len(warehouse.tables[SNAPSHOT].parts) == 2
    quarantine_df = staging_store.read(QUARANTINE).select("record_id", "reason")
    assert_rows_equal(quarantine_df, [(5, "null_person"), (14, "off_calendar")])

    staging_version = staging_store.current().number
    assert (
        load_increment(later_df.union(earlier_df), staging_store, second_load)
        is second_load
    )
    assert staging_store.current().number == staging_version


def test_waiting_items_are_loaded_when_late_product_arrives(spark, small, dest):
    staging = small.replacing(PRODUCTS, small[PRODUCTS].where("product_id > 'p2'"))
    initial_build = build_warehouse(staging, dest)
    updates = {
        PRODUCT_UPDATES: [{"update_id": 1, "product_id": "p1"}, {"update_id": 2}]
    }
    feeds = {
        dim: make_dataframe(spark, feed, updates.get(feed, []))
        for dim, feed in DIMENSION_FEEDS.items()
    }
    retry_result = retry_waiting_items(initial_build, staging, feeds)

    keys_before = get_fact_keys(initial_build.tables)
    keys_after = get_fact_keys(retry_result.or_raise())
    assert keys_before.items() < keys_after.items() and {
        keys_after["o1", 1],
        keys_after["o7", 1],
    } == {7, 8}
    waiting_df = retry_result.tables.read(WAITING_ITEMS.name).select(
        "order_id", "product_id", "missing"
    )
    assert_rows_equal(waiting_df, [("o1", "p2", "product"), ("o8", "p2", "product")])
    assert retry_result.tables.notes["refused_dim_product"] == 1
    assert retry_waiting_items(retry_result, staging, feeds) is retry_result


def test_streamed_records_get_first_matching_outcome(spark, small, tmp_path, dest):
    parents_df = make_landed_records(
        spark,
        (1, ORDERS, ORDER_HEADER, "new,c9,created,"),
        (2, ORDERS, ORDER_HEADER, "new,nobody,created,"),
        (3, ORDERS, ORDER_HEADER, "future,c1,created,2031-01-01"),
        (4, ORDERS, ORDER_HEADER, "o1,c1,created,2031-01-01"),
        (5, CUSTOMERS, CUSTOMER_HEADER, "c9,"),
        (6, CUSTOMERS, CUSTOMER_HEADER, "c9,u9"),
    )
    batches = [
        [("new,1,ghost,s1,1", "unmatched", 2), ("new,1,p1,s1,2", "inserted", 2)],
        [("new,1,p1,s1,3", "duplicate", 2), ("o1,1,p1,s1,4", "duplicate", 100)],
        [("o1,3,p1,s1,5", "inserted", 5), ("o1,3,p2,s1,6", "duplicate", 5)],
        [
            ("future,1,p1,s1,7", "off_calendar", None),
            ("future,2,,s1,8", "unmatched", None),
        ],
    ]
    loads.insert_new_parents(build_warehouse(small, dest).or_raise(), small, parents_df)
    expected = []
    for batch in batches:
        numbered = list(enumerate(batch, 10 + len(expected)))
        records_df = make_landed_records(
            spark,
            *((n, ORDER_ITEMS, ITEM_HEADER, text) for n, (text, _, _) in numbered),
        )
        records_df.write.mode("append").parquet(f"{tmp_path}/landing")
        stream_df = read_landing_stream(spark, f"{tmp_path}/landing", EXTRACT_RECORDS)
        loads.stream_checked_items(stream_df, small, dest).awaitTermination()
        expected += [
            (n, outcome, int(bool(price)), price) for n, (_, outcome, price) in numbered
        ]

    warehouse = Store(spark, dest).current()
    assert_rows_equal(
        loads.get_insert_outcomes(warehouse).drop(*FACT.natural_key), expected
    )
    assert warehouse.read(FACT.name).count() == 12 and check_warehouse(warehouse) == []
    items_df = StoredStar(warehouse).items(
        "order_item_id", "customer_id", "order_payment_total"
    )
    assert (3, "c1", Decimal(220)) in collect_rows(items_df)
