"""Tests for warehouse builds, publish validation, resumption, quality checks and data layout."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr

from ordermart import (
    Calendar,
    Catalog,
    LiveStar,
    Staging,
    Store,
    StoredStar,
    build_warehouse,
)
from ordermart.operators.constraints import ConstraintError
from ordermart.quality.audits import compute_control_totals
from ordermart.quality.checks import QualityCheckInputs, build_quality_report
from ordermart.schemas import (
    CUSTOMERS,
    DIMENSION_FEEDS,
    DIMENSIONS,
    FACT,
    ORDER_ITEMS,
    ORDER_UPDATES,
    SELLERS,
    WAREHOUSE_TABLES,
)
from ordermart.session import scratch_table
from ordermart.sources.store import DestinationInUseError
from ordermart.warehouse import increments, jobs, layout, lookups
from ordermart.warehouse.build import WarehouseBuild
from tests import shops
from tests.support import (
    assert_rows_equal,
    column,
    get_executed_plan,
    with_failing_column,
    collect_rows,
    write_tables,
)


def test_rejected_build_reports_all_violations_and_keeps_published_warehouse(
    spark, small, dest
):
    published = build_warehouse(small, dest).or_raise()
    null_id_customers_df = small[CUSTOMERS].replace("u3", None, "customer_unique_id")
    duplicated_sellers_df = small[SELLERS].union(small[SELLERS])
    invalid_staging = small.replacing(CUSTOMERS, null_id_customers_df).replacing(
        SELLERS, duplicated_sellers_df
    )
    rejected_build = build_warehouse(
        invalid_staging, dest, Calendar(last=date(2018, 3, 31))
    )
    assert set(rejected_build.violations) == {
        ("dim_customer", "required(customer_unique_id)", 1),
        ("dim_seller", "unique(seller_id)", 1),
        ("fact_order_items", "unique(order_id, order_item_id)", 10),
        ("fact_order_items", "foreign_key(date_key)", 2),
    }
    with pytest.raises(ConstraintError):
        rejected_build.or_raise()
    assert Store(spark, dest).current().tables == published.tables


def test_resumed_build_reuses_dimensions_written_before_crash(spark, small, dest):
    def read_with_injected_failure(table):
        return (
            with_failing_column(small[table], "price")
            if table is ORDER_ITEMS
            else small[table]
        )

    failed_build = WarehouseBuild(
        Staging(spark, read_with_injected_failure, small.fingerprint), dest
    )
    with pytest.raises(Exception, match="simulated crash"):
        failed_build.finish()
    assert Store(spark, dest).current().tables == {}

    resumed = build_warehouse(small, dest).or_raise()
    for dimension in DIMENSIONS:
        assert (
            resumed.tables[dimension.name] == failed_build.draft.tables[dimension.name]
        )
    assert_rows_equal(
        compute_control_totals(StoredStar(resumed)),
        collect_rows(compute_control_totals(LiveStar(small))),
    )


def test_each_retry_after_rejection_rebuilds_all_tables(spark, folders, dest):
    attempts_df = jobs.warehouse_publish_gate(
        spark, folders["messy"], dest, [date(2018, 12, 31)] * 3
    )
    assert column(attempts_df, "published") == [False] * 3
    assert [len([*Path(dest, table.name).iterdir()]) for table in WAREHOUSE_TABLES] == [
        3
    ] * 5


def test_fresh_build_does_not_resume_interrupted_build(small, dest):
    interrupted_build = WarehouseBuild(small, dest)
    interrupted_build.store_dimensions()
    warehouse = build_warehouse(small, dest, fresh=True).or_raise()
    assert all(
        warehouse.tables[name] != table
        for name, table in interrupted_build.draft.tables.items()
    )


def test_single_table_jobs_populate_shared_warehouse_without_unpublishing_it(
    spark, folders, dest
):
    store = Catalog(spark, dest).store("warehouse")
    for job in (
        jobs.dim_geography,
        jobs.dim_customer,
        jobs.dim_product,
        jobs.dim_seller,
    ):
        job(spark, folders["small"], store.folder.location)
    dimensions = store.current().tables
    assert (
        jobs.fact_order_items(spark, folders["small"], store.folder.location).count()
        == 10
    )
    warehouse = store.current()
    assert len(dimensions) == 4
    assert all(warehouse.tables[name] == dimensions[name] for name in dimensions)

    with pytest.raises(DestinationInUseError):
        jobs.dim_seller(spark, folders["small"], store.folder.location)
    assert jobs.ad_hoc_query(spark, folders["empty"], dest).count() > 0
    assert (
        column(jobs.serving_comparison(spark, folders["empty"], dest), "items_sold")[0]
        > 0
    )
    assert store.current().number == warehouse.number


def test_interrupted_build_is_not_resumed_when_staging_changes(spark, tmp_path, dest):
    tables = shops.build_small_shop()
    staging_dir = write_tables(tmp_path / "staging", tables)
    WarehouseBuild(Staging.open(spark, staging_dir), dest).store_dimensions()
    tables[SELLERS].append({"seller_id": "s2"})
    write_tables(tmp_path / "staging", tables)
    warehouse = build_warehouse(Staging.open(spark, staging_dir), dest).or_raise()
    assert sorted(column(warehouse.read("dim_seller"), "seller_id")) == ["s1", "s2"]


def test_calendar_days(spark):
    assert collect_rows(Calendar(date(2016, 2, 28), date(2016, 2, 29)).days(spark)) == [
        (date(2016, 2, 28), 2016, 1, 2, "February", 28, 7, "Sunday", True),
        (date(2016, 2, 29), 2016, 1, 2, "February", 29, 1, "Monday", False),
    ]


def make_row_updater(condition, **values):
    def update_rows(df):
        return df.withColumns(
            {
                name: expr(f"if({condition}, {value}, {name})")
                for name, value in values.items()
            }
        )

    return update_rows


def make_row_duplicator(condition):
    return lambda df: df.union(df.where(condition))


@pytest.mark.parametrize(
    ("table", "damage", "findings"),
    [
        ("fact", lambda df: df, {}),
        ("fact", lambda df: df.where("order_id <> 'o2'"), {"dq_row_count_parity": 1}),
        (
            "fact",
            make_row_duplicator("order_id = 'o2'"),
            {"dq_duplicate_grain": 1, "dq_row_count_parity": 1},
        ),
        (
            "fact",
            make_row_updater("price = 60", price="NULL", freight_value="NULL"),
            {"dq_null_amounts": 1},
        ),
        (
            "fact",
            make_row_updater("price = 60", freight_value=-1),
            {"dq_negative_amounts": 1},
        ),
        ("fact", make_row_updater("price = 60", freight_value=0), {}),
        (
            "fact",
            make_row_updater("order_id = 'o1'", review_score=6),
            {"dq_review_score_range": 2},
        ),
        (
            "fact",
            make_row_updater("order_id = 'o1'", is_late=True),
            {"dq_late_flag_consistency": 2},
        ),
        ("fact", make_row_updater("order_id = 'o2'", is_late="NULL"), {}),
        (
            "dim_product",
            make_row_updater("product_id = 'p7'", category_english="NULL"),
            {"dq_null_category": 1},
        ),
        (
            "dim_customer",
            make_row_duplicator("customer_id < 'c3'"),
            {"dq_duplicate_customer": 2},
        ),
    ],
)
def test_quality_checks_report_expected_violations(
    small, small_warehouse, table, damage, findings
):
    valid_inputs = QualityCheckInputs.stored(small, small_warehouse)
    modified_inputs = valid_inputs._replace(
        **{table: damage(getattr(valid_inputs, table))}
    )
    assert collect_rows(build_quality_report(modified_inputs)) == list(findings.items())


def test_weighted_rows_count_as_duplicates_only_when_fact_weight_is_set(
    small, small_warehouse
):
    valid_inputs = QualityCheckInputs.stored(small, small_warehouse)
    fact_df = make_row_updater("order_id = 'o1'", price=-1)(valid_inputs.fact)
    fact_df = fact_df.withColumn("copies", expr("if(order_id = 'o1', 3, 1)"))
    weighted_inputs = valid_inputs._replace(fact=fact_df, fact_weight=col("copies"))
    exploded_inputs = valid_inputs._replace(
        fact=fact_df.selectExpr("*", "explode(sequence(1, copies))")
    )
    expected = [
        ("dq_duplicate_grain", 4),
        ("dq_negative_amounts", 6),
        ("dq_row_count_parity", 4),
    ]
    assert (
        collect_rows(build_quality_report(weighted_inputs))
        == collect_rows(build_quality_report(exploded_inputs))
        == expected
    )
    assert collect_rows(build_quality_report(valid_inputs._replace(fact=fact_df))) == [
        ("dq_negative_amounts", 2)
    ]


@pytest.fixture(scope="module")
def arranged(spark, folders, tmp_path_factory):
    """Build the "messy" warehouse with lookup copies, then update orders and all dimensions."""
    staging = Staging.open(spark, folders["messy"])
    build_result = build_warehouse(
        staging, str(tmp_path_factory.mktemp("arranged")), lookups=True
    )
    merge_result = increments.merge_fact_changes(
        build_result, staging, staging[ORDER_UPDATES]
    )
    feeds = {dimension: staging[feed] for dimension, feed in DIMENSION_FEEDS.items()}
    return increments.retry_waiting_items(merge_result, staging, feeds).tables


@pytest.fixture(scope="module")
def described(arranged):
    return scratch_table(StoredStar(arranged).items(*FACT.columns, *lookups.ID_COLUMNS))


def test_lookup_copies_match_source_tables_after_merges_and_appends(arranged):
    for table, lookup_key in layout.LOOKUP_COPIES:
        assert len(arranged.tables[table.name].parts) > 1
        assert_rows_equal(
            arranged.read(layout.get_lookup_copy_name(table, lookup_key)),
            collect_rows(arranged.read(table.name)),
        )


@pytest.mark.parametrize(
    ("kind", "wanted"),
    [("seller", "s0"), ("product", ""), ("person", "u0"), ("customer", "c0")],
)
def test_lookup_matches_filter_on_current_fact_table(arranged, described, kind, wanted):
    expected = collect_rows(described.where(col(lookups.LOOKUP_IDS[kind][1]) == wanted))
    assert expected
    assert_rows_equal(lookups.get_items_by_entity_id(arranged, kind, wanted), expected)


def test_person_lookup_returns_matching_customers_and_no_items_for_null_id(arranged):
    expected = collect_rows(
        arranged.read("dim_customer").where("customer_unique_id = 'u0'")
    )
    assert_rows_equal(
        lookups.get_dimension_rows_by_id(arranged, "person", "u0"), expected
    )
    assert lookups.get_items_by_entity_id(arranged, "person", None).collect() == []


def test_date_range_filter_prunes_monthly_extract_partitions(described, dest):
    extract = layout.write_monthly_extract(described, dest)
    assert_rows_equal(
        extract.read(layout.MONTHLY_EXTRACT).drop("purchase_month"),
        collect_rows(described),
    )
    filtered_df = layout.filter_extract_by_status_and_date(
        extract, "delivered", date(2017, 10, 15), date(2017, 11, 1)
    )
    predicate = (
        "order_status = 'delivered' AND date_key BETWEEN '2017-10-15' AND '2017-11-01'"
    )
    partition_filters, pushed_filters = (
        get_executed_plan(filtered_df)
        .split("PartitionFilters")[1]
        .split("PushedFilters")
    )
    assert_rows_equal(filtered_df, collect_rows(described.where(predicate)))
    assert ">= 2017-10-01" in partition_filters and "<= 2017-11-01" in partition_filters
    assert "EqualTo(order_status,delivered)" in pushed_filters
