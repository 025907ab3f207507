"""Test incremental merges into stored orders, the fact table, product dimension and aggregate."""

from datetime import date

import pytest

from ordermart import LiveStar, Store, StoredStar, build_warehouse
from ordermart.ingest.deliveries import APPEND_REPORT
from ordermart.ingest.jobs import append_payments
from ordermart.quality.checks import QualityCheckInputs, build_quality_report
from ordermart.reports.revenue import monthly_category_revenue
from ordermart.schemas import (
    CUSTOMER_UPDATES,
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT,
    ORDER_ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PRODUCTS,
)
from ordermart.session import create_small_dataframe
from ordermart.sources import buckets
from ordermart.warehouse import increments, snapshot, upserts
from ordermart.warehouse.build import check_warehouse
from ordermart.warehouse.jobs import dim_product_upsert, orders_upsert
from ordermart.warehouse.keys import register_ids
from ordermart.warehouse.order_changes import merge_orders, store_orders
from tests.shops import row
from tests.support import (
    assert_rows_equal,
    column,
    with_failing_column,
    make_dataframe,
    collect_rows,
)


def update(update_id, order_id, changed_at="2018-05-01", **overrides):
    return {
        "update_id": update_id,
        "order_id": order_id,
        "customer_id": "c1",
        "order_status": "delivered",
        "order_purchase_timestamp": "2018-02-10",
        "changed_at": changed_at,
        "received_at": "2018-06-01",
    } | overrides


def make_order_updates(spark, *updates):
    return make_dataframe(spark, ORDER_UPDATES, updates)


def test_stale_update_does_not_overwrite_or_undelete_orders(spark, small, dest):
    store_orders(small[ORDERS].where("order_id <= 'o3'"), dest)
    newer = make_order_updates(
        spark, update(5, "o1"), update(6, "o2", is_deleted=True), update(7, None)
    )
    merged = merge_orders(newer, dest)
    older = make_order_updates(spark, update(8, "o1", changed_at=None), update(4, "o2"))
    assert (
        merge_orders(older, dest).number
        == merge_orders(newer, dest).number
        == merged.number
    )
    orders = Store(spark, dest).read(ORDERS.name)
    assert_rows_equal(
        orders.select("order_id", "last_update_id"), [("o1", 5), ("o3", None)]
    )

    restored = merge_orders(make_order_updates(spark, update(9, "o2")), dest).read(
        ORDERS.name
    )
    assert sorted(column(restored, "order_id")) == ["o1", "o2", "o3"]


def test_failed_merge_commits_nothing_and_can_be_retried(spark, small, dest):
    initial = store_orders(small[ORDERS], dest)
    updates = make_order_updates(spark, update(1, "o9"))
    with pytest.raises(Exception, match="simulated crash"):
        merge_orders(with_failing_column(updates, "customer_id"), dest)
    assert Store(spark, dest).current().tables == initial.tables
    assert merge_orders(updates, dest).read(ORDERS.name).count() == 9


@pytest.mark.parametrize(
    "limits", [(256, 0), (0, 256), (0, 0)], ids=["list", "broadcast", "join"]
)
def test_fact_merge_preserves_keys_and_writes_only_changes(
    spark, small, dest, monkeypatch, limits
):
    monkeypatch.setattr(buckets, "MAX_LISTED_KEYS", limits[0])
    monkeypatch.setattr(buckets, "MAX_BROADCAST_KEYS", limits[1])
    without_o3 = small.replacing(ORDERS, small[ORDERS].where("order_id <> 'o3'"))
    initial = build_warehouse(without_o3, dest)
    updates = make_order_updates(
        spark,
        update(1, "o1", order_status="canceled", customer_id="c4"),
        update(2, "o2", is_deleted=True),
        update(3, "o3"),
        update(4, "o4", customer_id="nobody"),
    )
    merged = increments.merge_fact_changes(initial, without_o3, updates)

    def get_fact_keys(result):
        rows = result.tables.read(FACT.name).collect()
        return {(row.order_id, row.order_item_id): row.fact_key for row in rows}

    before = get_fact_keys(initial)
    after = get_fact_keys(merged)
    assert before.keys() - after.keys() == {("o2", 1), ("o4", 1)}
    assert all(after[item] == before[item] for item in before.keys() & after.keys())
    assert {after["o3", 1], after["o3", 2]} == {9, 10}
    enriched_items = StoredStar(merged.tables).items(
        "order_id", "order_status", "customer_id", "order_payment_total", "review_score"
    )
    assert ("o1", "canceled", "c4", 220, 5) in collect_rows(enriched_items)
    assert (
        merged.tables.tables[FACT.name].parts[0]
        == initial.tables.tables[FACT.name].parts[0]
    )
    assert increments.merge_fact_changes(merged, without_o3, updates) is merged

    out_of_range = make_order_updates(
        spark, update(5, "o5", order_purchase_timestamp="2031-01-01")
    )
    rejected = increments.merge_fact_changes(merged, without_o3, out_of_range)
    assert rejected.violations == [(FACT.name, "foreign_key(date_key)", 1)]
    assert Store(spark, dest).current().number == merged.tables.number


def test_rebuild_preserves_merged_changes_and_passes_quality_checks(spark, small, dest):
    updates = update(1, "o1", order_status="canceled"), update(2, "o2", is_deleted=True)
    increments.merge_fact_changes(
        build_warehouse(small, dest), small, make_order_updates(spark, *updates)
    )
    rebuilt = build_warehouse(small, dest)
    statuses = dict(
        collect_rows(
            rebuilt.or_raise().read(FACT.name).select("order_id", "order_status")
        )
    )
    assert statuses["o1"] == "canceled" and "o2" not in statuses
    assert (
        build_quality_report(QualityCheckInputs.stored(small, rebuilt.tables)).collect()
        == []
    )
    assert (
        increments.merge_fact_changes(
            rebuilt, small, make_order_updates(spark, update(0, "o2"))
        )
        is rebuilt
    )


def test_rejected_warehouse_is_published_after_fixing_null_customer_unique_id(
    spark, small, dest
):
    invalid_customers = small[CUSTOMERS].replace("u3", None, "customer_unique_id")
    rejected = build_warehouse(small.replacing(CUSTOMERS, invalid_customers), dest)

    def apply_correction(previous, *values):
        updates = make_dataframe(
            spark, CUSTOMER_UPDATES, [row(CUSTOMER_UPDATES, 1, *values)]
        )
        return previous.changed_by(
            lambda draft: upserts.merge_load(
                draft, small, DIM_CUSTOMER, updates, "update_id"
            )
        )

    still_rejected = apply_correction(rejected, "c1", "u8")
    assert not still_rejected.published and Store(spark, dest).current().tables == {}
    assert (
        apply_correction(still_rejected, "c4", "u3").or_raise().read(FACT.name).count()
        == 10
    )


def test_product_merge_preserves_keys_and_is_idempotent(spark, small, dest):
    initial = build_warehouse(small, dest)
    records = [
        ("p1", "ferramentas", 1),
        ("p2", "jogos", 2),
        ("p2", None, 3),
        ("p9", "novo", 4),
    ]
    updates = create_small_dataframe(
        spark,
        records,
        "product_id string, product_category_name string, record_id bigint",
    ).unionByName(make_dataframe(spark, PRODUCTS, []), allowMissingColumns=True)

    def merge(draft):
        return upserts.merge_load(draft, small, DIM_PRODUCT, updates, "record_id")

    result = initial.changed_by(merge)
    merged = upserts.with_merge_actions(DIM_PRODUCT, initial.tables, result.or_raise())
    changed = merged.where("merge_action <> 'kept'")
    assert_rows_equal(
        changed.select("product_id", "category_english", "merge_action"),
        [("p2", "unknown", "updated"), ("p9", "novo", "inserted")],
    )
    old_keys = collect_rows(
        initial.tables.read(DIM_PRODUCT.name).select("product_key", "product_id")
    )
    assert_rows_equal(
        merged.select("product_key", "product_id"), [*old_keys, (8, "p9")]
    )
    assert FACT.name in result.tables and check_warehouse(result.tables) == []

    assert result.changed_by(merge) is result
    assert Store(spark, dest).current().number == 2


def test_surrogate_keys_are_stable_across_loads(spark, dest):
    def load_ids(load_number, *ids):
        return collect_rows(
            register_ids(
                create_small_dataframe(spark, zip(ids), "id string"),
                "key",
                load_number,
                dest,
            )
        )

    initial_rows = load_ids(1, "a", "b", "a", None)
    assert sorted(key for _, _, key in initial_rows) == [1, 2]
    assert_rows_equal(load_ids(2, "b", "c"), [*initial_rows, ("c", 2, 3)])
    assert_rows_equal(load_ids(3, "c", "a"), [*initial_rows, ("c", 2, 3)])


def test_snapshot_is_stale_until_refreshed_and_isolates_existing_readers(
    spark, small, dest
):
    initial_star = LiveStar(
        small.replacing(ORDERS, small[ORDERS].where("order_id = 'o1'"))
    )
    reader = snapshot.refresh_snapshot(initial_star, dest)
    old_rows = [(date(2017, 11, 1), "tools", 200, 2)]
    assert column(snapshot.compare_with_live(reader, initial_star), "is_stale") == [
        False
    ]
    assert (
        column(snapshot.compare_with_live(reader, LiveStar(small)), "is_stale")
        == [True] * 5
    )

    failing_star = LiveStar(
        small.replacing(ORDER_ITEMS, with_failing_column(small[ORDER_ITEMS], "price"))
    )
    with pytest.raises(Exception, match="simulated crash"):
        snapshot.refresh_snapshot(failing_star, dest)
    assert_rows_equal(snapshot.read_snapshot(spark, dest), old_rows)

    snapshot.refresh_snapshot(LiveStar(small), dest)
    assert_rows_equal(reader, old_rows)
    live_revenue = monthly_category_revenue(LiveStar(small))
    assert_rows_equal(snapshot.read_snapshot(spark, dest), collect_rows(live_revenue))


def test_incremental_refresh_rewrites_only_affected_months(spark, small, dest):
    store_orders(small[ORDERS], dest)
    snapshot.refresh_snapshot(LiveStar(small), dest)
    updates = make_order_updates(spark, update(1, "o2", order_purchase_timestamp=None))
    refreshed = snapshot.refresh_changed_months(small, updates, dest)

    version = Store(spark, dest).current()
    live_star = LiveStar(small.replacing(ORDERS, version.read(ORDERS.name)))
    assert_rows_equal(refreshed, collect_rows(monthly_category_revenue(live_star)))
    latest_part = spark.read.parquet(
        f"{dest}/{version.tables[snapshot.SNAPSHOT].parts[-1]}"
    )
    assert set(column(latest_part, "month")) == {None, date(2018, 2, 1)}
    snapshot.refresh_changed_months(small, updates, dest)
    assert Store(spark, dest).current().number == version.number


@pytest.mark.parametrize("job", [orders_upsert, dim_product_upsert, append_payments])
def test_job_resumes_from_existing_output_and_is_idempotent(spark, folders, dest, job):
    def run_job():
        rows = collect_rows(job(spark, folders["messy"], dest).drop("merge_action"))
        tables = Store(spark, dest).current().tables
        return rows, {
            name: tables[name].parts[0] for name in tables.keys() - {APPEND_REPORT}
        }

    (rows, base_parts), (rerun_rows, rerun_base_parts) = run_job(), run_job()
    assert_rows_equal(rerun_rows, rows)
    assert rerun_base_parts == base_parts
