"""Test publish, append and merge operations on the versioned store."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from ordermart import Catalog, Store
from ordermart.session import (
    IterationCheckpoint,
    run_concurrently,
    scratch_table,
    get_shared_dir,
    create_small_dataframe,
    temporary_scratch,
)
from ordermart.sources import buckets
from ordermart.sources import store as store_module
from ordermart.sources.buckets import LookupKeys, BucketLayout
from ordermart.sources.compaction import compact_store
from ordermart.sources.store import UnknownTableError
from tests.support import assert_rows_equal, with_failing_column, collect_rows

SCHEMA = "key string, value int"


def test_writes_are_invisible_until_published(spark, dest):
    store = Store(spark, dest)
    draft = store.current().draft()
    draft.write("one", spark.range(1))
    draft.write("two", spark.range(2))
    assert store.current().tables == {}
    draft.publish()
    assert [store.read(name).count() for name in ("one", "two")] == [1, 2]


def test_readers_have_snapshot_isolation(spark, dest):
    store = Store(spark, dest)
    original_df = store.put("numbers", spark.range(3))
    store.put("numbers", spark.range(5))
    assert (original_df.count(), store.read("numbers").count()) == (3, 5)


def test_failed_write_preserves_existing_table(spark, dest):
    store = Store(spark, dest)
    store.put("numbers", spark.range(3))
    with pytest.raises(Exception, match="simulated crash"):
        store.put("numbers", with_failing_column(spark.range(5), "id"))
    assert store.read("numbers").count() == 3


def test_second_concurrent_writer_fails_to_publish(spark, dest):
    first, second = (Store(spark, dest).current().draft() for _ in range(2))
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()


def test_current_returns_latest_version_for_any_history_length(spark, dest):
    store = Store(spark, dest)
    for version_number in range(20):
        assert store.current().number == version_number
        store.current().draft().publish()


def test_append_rejects_schema_mismatch(spark, dest):
    draft = Store(spark, dest).current().draft()
    draft.write("numbers", spark.range(3))
    with pytest.raises(ValueError, match="has columns"):
        draft.append("numbers", spark.range(3).selectExpr("int(id) AS id"))


@pytest.mark.parametrize("layout", [None, BucketLayout("key")])
def test_compaction_preserves_merges_appends_and_deletes(
    spark, dest, monkeypatch, layout
):
    monkeypatch.setattr(store_module, "MAX_PARTS", 4)
    rng = random.Random(5)
    keys = [None, *"abcdef"]
    expected = [(f"base{n}", n) for n in range(5000)] + [(key, 0) for key in keys]
    draft = Store(spark, dest).current().draft()
    draft.write("rows", create_small_dataframe(spark, expected, SCHEMA), layout)
    base_part = draft.tables["rows"].parts[0]

    for step in range(1, 11):
        new_rows = [(rng.choice(keys), step) for _ in range(3)]
        deleted_key = rng.choice(keys)
        batch_df = create_small_dataframe(spark, new_rows, SCHEMA).coalesce(1)
        if step % 3 == 1:
            draft.append("rows", batch_df)
        else:
            draft.merge(
                "rows",
                batch_df,
                ["key"],
                clear=create_small_dataframe(spark, [(deleted_key,)], "key string"),
            )
            expected = [
                row for row in expected if row[0] not in {deleted_key, *dict(new_rows)}
            ]
        expected += new_rows
        assert_rows_equal(draft.read("rows"), expected)
        matched_df = draft.lookup(
            "rows",
            LookupKeys(
                create_small_dataframe(spark, zip(keys[:4]), "key string"), "key"
            ),
        )
        assert_rows_equal(matched_df, [row for row in expected if row[0] in keys[:4]])

    assert len(draft.tables["rows"].parts) <= 4
    assert draft.tables["rows"].parts[0] == base_part
    draft.compact("rows")
    assert_rows_equal(draft.publish().read("rows"), expected)


def test_unused_parts_lists_only_superseded_directories(spark, dest):
    store = Store(spark, dest)
    store.put("constant", spark.range(1))
    for size in (1, 2, 3):
        store.put("changing", spark.range(size))
    store.current().draft().write("changing", spark.range(4))
    [oldest_part] = store.version(2).tables["changing"].parts
    assert store.unused_parts(keep_versions=2) == [oldest_part]


@pytest.mark.parametrize(("n_keys", "max_broadcast"), [(2, 0), (400, 1000), (400, 0)])
def test_large_incremental_writes_are_bucketed(
    spark, dest, monkeypatch, n_keys, max_broadcast
):
    monkeypatch.setattr(store_module, "MAX_UNBUCKETED_BYTES", 5000)
    monkeypatch.setattr(buckets, "MAX_BROADCAST_KEYS", max_broadcast)

    def make_df(start, stop, value):
        return spark.range(start, stop).selectExpr(
            "string(nullif(id, 0)) key", f"{value} value"
        )

    draft = Store(spark, dest).current().draft()
    draft.append("rows", make_df(0, 4000, 1), BucketLayout("key"))
    draft.merge("rows", make_df(1, 3000, 2), ["key"], clear=make_df(2000, 3500, 0))
    table = Store(spark, dest).version(draft.publish().number).tables["rows"]
    assert table == draft.tables["rows"] and list(table.buckets.values()) == [4, 4]
    matched_df = draft.lookup(
        "rows", LookupKeys(make_df(0, n_keys, 0).union(make_df(3499, 3501, 0)), "key")
    )
    assert_rows_equal(
        matched_df, [(None, 1), *((str(n), 2) for n in range(1, n_keys)), ("3500", 1)]
    )


def test_compaction_preserves_rows_layout_and_readers_and_deletes_only_own_files(
    spark, dest
):
    store = Store(spark, dest)
    numbers_df = spark.range(3000)
    store.put("other", spark.range(1))
    other_df = store.put("other", spark.range(2))
    draft = store.current().draft()
    for batch_index in range(3):
        draft.append(
            "numbers", numbers_df.where(f"id % 3 = {batch_index}"), BucketLayout("id")
        )
    draft.merge("numbers", numbers_df.limit(0), ["id"], clear=spark.range(10))
    pre_compaction_df = draft.publish().read("numbers")
    previous_run_dir = Path(dest, "other", "000001-0123456789ab")
    previous_run_dir.mkdir()

    report = {
        row.table_name: row for row in compact_store(store, keep_versions=2).collect()
    }
    assert report["numbers"].files_after < report["numbers"].files_before
    assert report["other"].bytes_after == report["other"].bytes_before
    assert list(store.current().tables["numbers"].buckets.values()) == [4]
    for df in (pre_compaction_df, store.read("numbers")):
        assert_rows_equal(df, zip(range(10, 3000)))
    assert (
        store.expire(keep_versions=1) == [str(previous_run_dir)]
        and previous_run_dir.exists()
    )
    assert len([*Path(dest, "numbers").iterdir()]) == 1 and other_df.count() == 2


def test_scratch_tables_are_deleted_on_context_exit_or_next_iteration(spark):
    with temporary_scratch():
        [scoped_df] = run_concurrently(spark, scratch_table, [spark.range(3)])
    checkpoint = IterationCheckpoint("numbers")
    first_df = checkpoint.advance(spark.range(3))
    second_df = checkpoint.advance(first_df.where("id > 0"))
    tables = (scoped_df, first_df, second_df)
    assert [Path(urlparse(df.inputFiles()[0]).path).exists() for df in tables] == [
        False,
        False,
        True,
    ]


def test_catalog_opens_tables_by_layer_and_name(spark, dest):
    catalog = Catalog(spark, dest)
    df = spark.sql("SELECT 1.50BD AS amount, TIMESTAMP_NTZ'2017-10-15 00:30:00' AS at")
    catalog.store("staging").put("things", df)
    assert catalog.table("staging", "things").dtypes == df.dtypes
    assert collect_rows(catalog.sql("SELECT * FROM things")) == collect_rows(df)
    assert not spark.catalog.tableExists("things")
    with pytest.raises(UnknownTableError, match="'thongs'"):
        catalog.table("staging", "thongs")


def make_session_stub(master, settings):
    state = {}
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: state.get("folder"),
        setCheckpointDir=lambda path: state.update(folder=path),
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    assert (
        get_shared_dir(make_session_stub(master, {"spark.checkpoint.dir": "/shared"}))
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session_stub(master, {}))
