"""Spark session setup, shared scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermart.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"
# IDs account for most of a table's size, and Spark's default codec does not shrink them.
PARQUET_CODEC = "zstd"
_scratch_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "temporary_scratch", default=None
)

# Performance tuning only; these settings do not affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("ordermart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply runtime settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if (
            not current_dir
            or urlparse(configured_dir).path.rstrip("/") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_DIR_CONFIG_KEY} to a folder shared by the cluster"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-"))
    return sc.getCheckpointDir()


def new_result_path(spark: SparkSession, label: str) -> str:
    """Return a unique output path, outside scratch space, for a job with no destination."""
    return f"{get_shared_dir(spark)}/results/{label}-{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Reserve a unique path for intermediate data."""
    folder = Folder(spark, f"{get_shared_dir(spark)}/scratch")
    name = folder.reserve(label)
    if (cleanup_stack := _scratch_cleanup_stack.get()) is not None:
        cleanup_stack.callback(folder.discard, name)
    return folder.path(name)


@contextmanager
def temporary_scratch() -> Iterator[ExitStack]:
    """Track scratch data created inside the block and delete it on exit.

    To keep the data longer, call ``pop_all()`` on the yielded stack to take ownership of cleanup.
    """
    with ExitStack() as cleanup_stack:
        token = _scratch_cleanup_stack.set(cleanup_stack)
        try:
            yield cleanup_stack
        finally:
            _scratch_cleanup_stack.reset(token)


class IterationCheckpoint:
    """Checkpoint loop state to a scratch table, deleting the previous one after each write."""

    def __init__(self, label: str):
        self._label = label
        self._previous = ExitStack()

    def advance(self, rows: DataFrame) -> DataFrame:
        with temporary_scratch() as cleanup_stack:
            state = scratch_table(rows, self._label)
            previous_cleanup = self._previous
            self._previous = cleanup_stack.pop_all()
        previous_cleanup.close()
        return state


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, label: str = "table") -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike `materialize`, this gives downstream plans column pruning and accurate size statistics.
    """
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, compression=PARQUET_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so small tables don't underutilize the cluster.

    Waits for all jobs before returning or raising. Jobs inherit the caller's job group and tags.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job's summary metrics."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
