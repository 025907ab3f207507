"""Helpers for running vectorized code on executors over size-bounded slices of text."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ordermart.llm.arrays import split_by_weight
from ordermart.session import get_shared_dir
from ordermart.sources.files import Folder

# Intermediate arrays are tens of times larger than the text. At this size they fit in the CPU cache.
SLICE_BYTES = 1 << 18

_ARCHIVE_NAME = "ordermart-workers.zip"
_shipped: WeakSet = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all current and future executors, once per application."""
    with _ship_lock:
        if spark.sparkContext in _shipped:
            return
        package = Path(__file__).parents[1]
        buffer = io.BytesIO()
        # If the package is not a directory, it runs from an archive Spark has already distributed.
        if package.is_dir():
            with zipfile.ZipFile(buffer, "w") as archive:
                for source in package.rglob("*.py"):
                    archive.writestr(
                        str(source.relative_to(package.parent)), source.read_bytes()
                    )
            folder = Folder(spark, get_shared_dir(spark))
            folder.create(_ARCHIVE_NAME, buffer.getvalue())
            spark.sparkContext.addPyFile(folder.path(_ARCHIVE_NAME))
        _shipped.add(spark.sparkContext)


def slice_by_size(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice texts or lists to at most ``limit`` in total length; longer values get their own slice."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return split_by_weight(length_fn(values).fill_null(0).to_numpy() + 1, limit)


def sliced_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array | list],
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on one slice at a time, expecting one value per row.

    Slices are sized by the first column.
    """
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in slice_by_size(columns[0], limit):
                yield pa.array(
                    func(*(column[row_slice] for column in columns)), arrow_type
                )

    # The results are deterministic; the flag only stops Spark from recomputing them for a filter.
    return arrow_udf(apply, spark_type).asNondeterministic()
