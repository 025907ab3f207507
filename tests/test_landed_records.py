"""Tests for record validation, loading and sampling. All valid and corrupt records are synthetic."""

import csv
import io
from datetime import datetime
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from ordermart import Staging
from ordermart.functions.csv_text import BYTE_ORDER_MARK
from ordermart.ingest import deliveries, records, sampling
from ordermart.schemas import (
    CUSTOMERS,
    EXTRACT_RECORDS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    SELLERS,
    STAGING_TABLES,
    TRANSLATIONS,
)
from tests.shops import row
from tests.support import (
    assert_rows_equal,
    column,
    make_dataframe,
    collect_rows,
    fetch_sql_rows,
)

PAYMENT_HEADER = "order_id,payment_sequential,payment_value"


def make_landed_records(spark, *entries):
    """Build a DataFrame from (delivery, target, header, text) tuples, with record IDs from 0."""
    rows = [
        row(EXTRACT_RECORDS, n, *entry, "2018-01-01") for n, entry in enumerate(entries)
    ]
    return make_dataframe(spark, EXTRACT_RECORDS, rows)


def test_validation_reports_first_matching_rejection_reason(spark):
    cases = [
        ("raw_order_payments ", "x", None, "unknown_table", None),
        (PAYMENTS.name, f"{PAYMENT_HEADER},note", None, "bad_header", None),
        (PAYMENTS.name, f'{PAYMENT_HEADER},"order_id"', "a,1,1,a", "bad_header", None),
        (PAYMENTS.name, f'"{PAYMENT_HEADER}', "a,1,1", "bad_header", None),
        (
            PAYMENTS.name,
            BYTE_ORDER_MARK * 2 + PAYMENT_HEADER,
            "a,1,1",
            "bad_header",
            None,
        ),
        (PAYMENTS.name, f"{PAYMENT_HEADER}\n", "a,1,1", "bad_header", None),
        (PAYMENTS.name, "", "", "bad_header", None),
        (PAYMENTS.name, PAYMENT_HEADER, None, "malformed", None),
        (PAYMENTS.name, PAYMENT_HEADER, "a,x", "malformed", None),
        (PAYMENTS.name, PAYMENT_HEADER, 'a"b,1,1', "malformed", None),
        (PAYMENTS.name, PAYMENT_HEADER, '"a" ,1,1', "malformed", None),
        (PAYMENTS.name, PAYMENT_HEADER, "a,1,1\r", "malformed", None),
        (ORDER_ITEMS.name, "freight_value,price", "x,x", "bad_value", "price"),
        (
            PAYMENTS.name,
            PAYMENT_HEADER,
            "a,2147483648,1",
            "bad_value",
            "payment_sequential",
        ),
        (PAYMENTS.name, PAYMENT_HEADER, 'a,"1\n",1', "bad_value", "payment_sequential"),
        (
            PAYMENTS.name,
            PAYMENT_HEADER,
            "a,1,99999999.995",
            "bad_value",
            "payment_value",
        ),
        (
            ORDERS.name,
            "order_approved_at",
            "0000-01-01",
            "bad_value",
            "order_approved_at",
        ),
        (
            ORDERS.name,
            "order_approved_at",
            "2018-01-01 23:59:60",
            "bad_value",
            "order_approved_at",
        ),
        (ORDERS.name, "order_id", "", "null_key", "order_id"),
        (PAYMENTS.name, PAYMENT_HEADER, '"",,1', "null_key", "order_id"),
        (PAYMENTS.name, "order_id", "a", "null_key", "payment_sequential"),
        (
            PAYMENTS.name,
            BYTE_ORDER_MARK + PAYMENT_HEADER,
            " ,-2147483648,99999999.994",
            None,
            None,
        ),
    ]
    validated_df = records.validate_records(
        make_landed_records(spark, *((1, *case[:3]) for case in cases))
    )
    reasons_df = validated_df.orderBy("record_id").select("reason", "column_name")
    assert collect_rows(reasons_df) == [case[3:] for case in cases]


def test_valid_values_are_cast_to_schema_types(spark):
    header = "price,shipping_limit_date,order_item_id,order_id"
    entry = (
        1,
        ORDER_ITEMS.name,
        header,
        f'-0.125,"2017-10-15 00:30:00",{"0" * 30}7,\\',
    )
    typed_df = records.select_typed_rows(
        records.validate_records(make_landed_records(spark, entry)), ORDER_ITEMS
    )
    assert collect_rows(typed_df) == [
        ("\\", 7, None, None, datetime(2017, 10, 15, 0, 30), Decimal("-0.13"), None)
    ]


def parse_sellers(spark, rows):
    entries = []
    for fields in rows:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(["id", *fields])
        entries.append(
            (1, SELLERS.name, ",".join(SELLERS.columns), buffer.getvalue()[:-2])
        )
    validated_df = records.validate_records(
        make_landed_records(spark, *entries), [SELLERS]
    )
    typed_df = records.select_typed_rows(validated_df, SELLERS, "record_id").orderBy(
        "record_id"
    )
    return [row[2:] for row in collect_rows(typed_df)]


_TEXT_STRATEGY = st.text(
    st.sampled_from(',"\\\r\n\t \u2028\x85\x00') | st.characters(codec="utf-8")
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(_TEXT_STRATEGY, _TEXT_STRATEGY, _TEXT_STRATEGY),
        min_size=20,
        max_size=40,
    )
)
def test_csv_parsing_round_trips_arbitrary_text(spark, rows):
    assert parse_sellers(spark, rows) == [
        tuple(text or None for text in row) for row in rows
    ]


def test_csv_parsing_round_trips_very_long_fields(spark):
    fields = ('",\n' * 300_000, "x" * 1_000_000, "😀" * 1000)
    assert parse_sellers(spark, [fields]) == [fields]


def test_every_record_is_stored_or_quarantined_once(spark, data_dir, dest):
    landed_df = Staging.open(spark, data_dir)[EXTRACT_RECORDS]
    version = records.ingest_records(landed_df, dest)
    record_ids = [
        record_id
        for name in version.tables
        for record_id in column(version.read(name), "record_id")
    ]
    assert sorted(record_ids) == sorted(column(landed_df, "record_id"))
    quarantine_df = version.read(records.QUARANTINE)
    assert quarantine_df.select(*landed_df.columns).subtract(landed_df).isEmpty()
    assert (
        version.notes["records"][records.ACCEPTED]
        == len(record_ids) - quarantine_df.count()
    )


def test_delivery_loads_only_files_before_first_failure(spark, dest):
    def make_full_delivery(delivery_id):
        return [
            (delivery_id, t.name, ",".join(t.columns[:2]), "a,1")
            for t in STAGING_TABLES
        ]

    duplicate = (2, ORDER_ITEMS.name, "order_item_id,order_id", "01,a")
    report_df = deliveries.load_deliveries(
        make_landed_records(
            spark,
            *make_full_delivery(1),
            *make_full_delivery(2),
            duplicate,
            *make_full_delivery(3)[1:],
        ),
        dest,
    )
    assert_rows_equal(
        report_df.groupBy("delivery_id", "outcome").count(),
        [
            (1, "loaded", 8),
            (2, "loaded", 2),
            (2, "failed", 1),
            (2, "skipped", 5),
            (3, "incomplete", 7),
        ],
    )
    for delivery_id, expected in [(1, [1, 1, 1]), (2, [1, 0, 0]), (3, [0, 0, 0])]:
        staging = deliveries.open_delivery(spark, dest, delivery_id)
        assert [
            staging[table].count() for table in (ORDERS, ORDER_ITEMS, SELLERS)
        ] == expected


def test_file_appends_are_atomic_and_idempotent(spark, small, dest):
    files = {
        1: ["n1,1,5", "n1,2,5"],
        2: ["n2,1,5", "n2,x,5"],
        3: ["n2,1,5"],
        4: ["n4,1,5", "n4,1,5"],
        5: ["n5,1,5", "o1,1,5"],
        6: ["o1,3,5"],
    }
    entries = [
        (n, PAYMENTS.name, PAYMENT_HEADER, line)
        for n, lines in files.items()
        for line in lines
    ]
    deliveries.init_append_table(small[PAYMENTS], PAYMENTS, dest)
    for outcome in ("appended", "already_appended"):
        version = deliveries.append_files(
            make_landed_records(spark, *entries), PAYMENTS, dest
        )
        assert version.notes["files"] == {outcome: 2, "refused": 4}
        delivery_counts_df = version.read(PAYMENTS.name).groupBy("delivery_id").count()
        assert_rows_equal(delivery_counts_df, [(None, 3), (1, 2), (6, 1)])


def test_sample_includes_full_buyer_histories_and_referenced_rows(
    spark, data_dir, dest
):
    staging = Staging.open(spark, data_dir)
    sample = sampling.sample_buyers(staging, dest, fraction=0.1)
    all_orders = fetch_sql_rows(
        data_dir,
        """SELECT order_id, customer_unique_id,
            (SELECT count(*) FROM raw_order_items WHERE order_id = o.order_id),
            (SELECT count(*) FROM raw_order_payments WHERE order_id = o.order_id),
            (SELECT count(*) FROM raw_order_reviews WHERE order_id = o.order_id)
        FROM raw_orders o JOIN raw_customers USING (customer_id)""",
    )
    sampled_buyers = set(column(sample[CUSTOMERS], "customer_unique_id"))
    buyer_count = len({order[1] for order in all_orders} - {None})
    assert (
        None not in sampled_buyers
        and abs(len(sampled_buyers) - buyer_count / 10) <= 1 + 1.5 * buyer_count**0.5
    )
    assert_rows_equal(
        sampling.count_rows_per_order(sample),
        [order for order in all_orders if order[1] in sampled_buyers],
    )
    for table in (PRODUCTS, SELLERS):
        referenced_ids, source_ids, sampled_ids = (
            set(column(df, table.key[0]))
            for df in (sample[ORDER_ITEMS], staging[table], sample[table])
        )
        assert sampled_ids == referenced_ids & source_ids
    assert sample[TRANSLATIONS].count() == staging[TRANSLATIONS].count()
    resampled = sampling.sample_buyers(sample, f"{dest}-again", fraction=0.1)
    assert set(column(resampled[CUSTOMERS], "customer_unique_id")) == sampled_buyers
