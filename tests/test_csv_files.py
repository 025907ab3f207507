"""Test reading CSV files and loading a directory of extracts. All file contents are synthetic."""

import csv
import gzip
import random
from datetime import datetime
from decimal import Decimal

import pytest

from ordermart import Staging, load_staging
from ordermart.functions.csv_text import BYTE_ORDER_MARK
from ordermart.ingest.extracts import MissingFilesError, profile_staging
from ordermart.operators.constraints import ConstraintError
from ordermart.schemas import ORDERS, PAYMENTS, REVIEWS, SELLERS, STAGING_TABLES
from ordermart.session import session_settings
from ordermart.sources import csv_files
from ordermart.sources.csv_files import CsvFormatError, read_csv, write_csv
from tests.shops import EDGE_CASE_STRINGS, row
from tests.support import assert_rows_equal, column, make_dataframe, collect_rows


def write_text_file(tmp_path, text, name="table.csv"):
    (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path / name)


@pytest.fixture
def extracts(tmp_path):
    folder = tmp_path / "extracts"
    folder.mkdir()
    for table in STAGING_TABLES:
        write_text_file(folder, ",".join(table.columns) + "\n", f"{table.name}.csv")
    write_text_file(folder, "seller_id,seller_city\ns1,é😀\n", "raw_sellers.csv")
    return folder


def test_round_trip_preserves_values_except_empty_strings(spark, data_dir, dest):
    reviews = Staging.open(spark, data_dir)[REVIEWS]
    write_csv(reviews.select(*reversed(reviews.columns)), dest)
    expected = [
        [None if value == "" else value for value in review]
        for review in collect_rows(reviews)
    ]
    assert_rows_equal(read_csv(spark, dest, REVIEWS), expected)


@pytest.mark.parametrize("breaks", ["", "\r", "\r\n"])
def test_round_trip_preserves_control_characters(spark, dest, breaks):
    rng = random.Random(4)
    alphabet = f"a ,\"'\\#\t\x00\x01\x1a\x85\u2028\uffff{BYTE_ORDER_MARK}{breaks}"
    rows = [
        ["".join(rng.choices(alphabet, k=rng.randint(1, 3))) for _ in range(4)]
        for _ in range(3000)
    ]
    write_csv(
        make_dataframe(spark, SELLERS, [row(SELLERS, *values) for values in rows]), dest
    )
    assert_rows_equal(read_csv(spark, dest, SELLERS), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("breaks", [[], ["\n", "\n\n", "\r\n", "\r"]])
def test_text_is_preserved_across_input_splits(spark, tmp_path, line_end, breaks):
    rng = random.Random(1)
    fragments = [text for text in EDGE_CASE_STRINGS if "\n" not in text] + [
        "#",
        "\t",
        *breaks,
    ]
    rows = [
        ["".join(rng.choices(fragments, k=3)) for _ in range(4)] for _ in range(300)
    ]
    path = tmp_path / "sellers.csv"
    with path.open("w", encoding="utf-8-sig", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([SELLERS.columns, *rows])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        loaded = read_csv(spark, str(path), SELLERS)
        assert_rows_equal(
            loaded, [[value or None for value in values] for values in rows]
        )


@pytest.mark.parametrize("split_bytes", ["20", "128m"])
@pytest.mark.parametrize("other", ["z,plain", 'z,"two\nlines"'])
def test_parsing_is_independent_of_splits_and_other_records(
    spark, tmp_path, split_bytes, other
):
    def read_cities(records):
        path = write_text_file(tmp_path, f"seller_id,seller_city\n{other}\n{records}")
        return column(
            read_csv(spark, path, SELLERS).where("seller_id <> 'z'"), "seller_city"
        )

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        assert read_cities("b,town\r\n") == ["town"]
        assert read_cities("seller_id,seller_city\n\n") == ["seller_city"]
        for malformed_records in ('b,the "old" town\n', 'a,5" x\nb,6" y\n'):
            with pytest.raises(Exception, match="bad record"):
                read_cities(malformed_records)


def test_only_files_with_multiline_values_are_reassembled(spark, tmp_path, monkeypatch):
    original_stitch = csv_files._stitch_records
    captured_lines = []

    def stitch_spy(lines, path):
        captured_lines.extend(column(lines, "value"))
        return original_stitch(lines, path)

    monkeypatch.setattr(csv_files, "_stitch_records", stitch_spy)
    write_text_file(tmp_path, 'seller_id\n"x\ny"\n', "1.csv")
    write_text_file(tmp_path, '"seller_id"\r\nplain\r\n', "2.csv")
    assert sorted(column(read_csv(spark, str(tmp_path), SELLERS), "seller_id")) == [
        "plain",
        "x\ny",
    ]
    assert captured_lines == ["seller_id", '"x', 'y"']


def test_columns_are_matched_by_name(spark, tmp_path):
    path = write_text_file(
        tmp_path, f'{BYTE_ORDER_MARK}"seller_zip_code_prefix",seller_id\n01001,NA'
    )
    assert collect_rows(read_csv(spark, path, SELLERS)) == [("NA", "01001", None, None)]


def test_values_are_cast_to_schema_types(spark, tmp_path):
    orders_csv = (
        "order_id,order_approved_at\na,\nb,2018-01-02\nc,2017-10-15 00:30:00.25\n"
    )
    assert column(
        read_csv(spark, write_text_file(tmp_path, orders_csv), ORDERS),
        "order_approved_at",
    ) == [
        None,
        datetime(2018, 1, 2),
        datetime(2017, 10, 15, 0, 30, 0, 250000),
    ]
    (tmp_path / "paid.csv.gz").write_bytes(
        gzip.compress(b"order_id,payment_value\na,-1.005\n")
    )
    payments = read_csv(spark, str(tmp_path / "paid.csv.gz"), PAYMENTS)
    assert column(payments, "payment_value") == [Decimal("-1.01")]


@pytest.mark.parametrize(
    "record", ["a,abc", "a,100000000.00", "a, 1", "a,1,2", "a", '"a,1\nb,2']
)
def test_malformed_record_raises(spark, tmp_path, record):
    path = write_text_file(tmp_path, f"order_id,payment_value\n{record}\n")
    with pytest.raises(Exception, match="is no decimal|bad record|not closed"):
        read_csv(spark, path, PAYMENTS).collect()


def test_unclosed_quote_in_last_column_raises_instead_of_losing_rows(spark, tmp_path):
    path = write_text_file(tmp_path, 'seller_id,seller_city\na,"open\nb,town\n')
    with pytest.raises(CsvFormatError, match="not closed"):
        read_csv(spark, path, SELLERS).collect()


def test_record_exceeding_size_limit_raises(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "MAX_RECORD_BYTES", 100)
    path = write_text_file(tmp_path, 'seller_id\n"open\n' + "line\n" * 100 + 'shut"\n')
    with pytest.raises(CsvFormatError, match="not closed"):
        read_csv(spark, path, SELLERS)
    with pytest.raises(CsvFormatError, match="too long"):
        read_csv(spark, write_text_file(tmp_path, "seller_id\n" + "x" * 101), SELLERS)


@pytest.mark.parametrize(
    "header", ["seller_id,note", "seller_id,seller_id", "Seller_id"]
)
def test_header_with_unknown_or_duplicate_columns_raises(spark, tmp_path, header):
    with pytest.raises(CsvFormatError):
        read_csv(spark, write_text_file(tmp_path, f"{header}\n"), SELLERS)


def test_part_files_must_have_matching_headers(spark, tmp_path):
    write_text_file(tmp_path, 'seller_id,seller_city\na,"x\ny"\n', "1.csv")
    write_text_file(tmp_path, "seller_city,seller_id\nx,b\n", "2.csv")
    with pytest.raises(CsvFormatError, match="header"):
        read_csv(spark, str(tmp_path), SELLERS).collect()


def test_all_missing_files_are_reported_before_writing(spark, tmp_path):
    for table in STAGING_TABLES[2:]:
        write_text_file(tmp_path, "", f"{table.name}.csv")
    with pytest.raises(MissingFilesError) as error:
        load_staging(spark, str(tmp_path), str(tmp_path / "staging"))
    assert error.value.names == ["raw_customers.csv", "raw_orders.csv"]
    assert not (tmp_path / "staging").exists()


def test_only_compressed_or_explicitly_mapped_file_substitutes_for_extract(
    spark, extracts, dest
):
    source_dir = str(extracts)
    orders_file = "raw_orders.csv"
    sellers_path = extracts / "raw_sellers.csv"
    (extracts / orders_file).rename(extracts / "cancelled_orders.csv.bak")
    write_text_file(extracts, "order_id\no1\n", "march_orders.csv")
    sellers_path.write_bytes(gzip.compress(sellers_path.read_bytes()))
    sellers_path.rename(f"{sellers_path}.gz")
    with pytest.raises(MissingFilesError) as error:
        load_staging(spark, source_dir, dest)
    assert error.value.names == [orders_file]

    staging = load_staging(spark, source_dir, dest, {ORDERS.name: "march_orders.csv"})
    assert (
        column(staging[ORDERS], "order_id") == ["o1"] and staging[SELLERS].count() == 1
    )


def test_load_overwrites_staging_unless_key_constraints_fail(spark, extracts, dest):
    profile = profile_staging(load_staging(spark, str(extracts), dest))
    assert {("raw_sellers", 1, 2, 4), ("raw_orders", 0, 0, 0)} <= set(
        collect_rows(profile)
    )

    write_text_file(extracts, "seller_id\ns2\n", "raw_sellers.csv")
    load_staging(spark, str(extracts), dest)
    write_text_file(
        extracts, "seller_id,seller_city\ns3,a\ns3,b\n,c\n", "raw_sellers.csv"
    )
    with pytest.raises(
        ConstraintError, match=r"required\(seller_id\).*unique\(seller_id\)"
    ):
        load_staging(spark, str(extracts), dest)
    assert column(Staging.open(spark, dest)[SELLERS], "seller_id") == ["s2"]
