"""Document keys and helpers for joining per-document results back to the source rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    xxhash64,
)

from ordermart.session import scratch_table


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return `text_or_empty` with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Build a compact, non-null key that distinguishes texts with duplicate or missing ids."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64(text_or_empty()).alias("text_hash"))


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.drop(*fields).select("*", f"{temp_col}.*").drop(temp_col)


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` with ``results``, which must have one row per ``document`` key."""
    join_key = temp_column_name()
    results = results.withColumnRenamed("document", join_key)
    result_cols = [name for name in results.columns if name != join_key]
    return (
        docs.withColumn(join_key, document_key())
        .drop(*result_cols)
        .join(results, join_key, "left")
        .drop(join_key)
    )


def deduplicate_selected(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each of the distinct ``document`` keys in ``selected_keys``.

    Ties between rows with the same id and text are broken deterministically by the other columns.
    """
    join_key = temp_column_name()
    row_number_col = temp_column_name()
    tiebreak_cols = [
        _quoted_col(name) for name in docs.columns if name.lower() != "text"
    ]
    document_window = Window.partitionBy(join_key).orderBy(
        struct(*tiebreak_cols).cast("string")
    )
    # The join reuses the window's shuffle only if the key types match, including field nullability.
    return (
        docs.withColumn(
            join_key, document_key().cast(selected_keys.schema["document"].dataType)
        )
        .withColumn(row_number_col, row_number().over(document_window))
        .where(col(row_number_col) == 1)
        .join(selected_keys.select(col("document").alias(join_key)), join_key)
        .drop(join_key, row_number_col)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` labelled ids.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1. Invalid rows are ignored, and an id with
    both labels counts as 1. Ids are sampled by hash, so the sample is deterministic. Its size is
    bounded, so it can be broadcast to avoid shuffling the text.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .where("label IN (0, 1)")
        .dropna()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    id_hash = xxhash64("doc_id")
    # Prefilter to about twice the sample size, because the final selection runs in a single task.
    candidates = doc_labels.where(
        id_hash / 2.0**64 + 0.5 <= 2 * (max_examples + 50) / (doc_labels.count() + 1)
    )
    sampled_labels = candidates.orderBy(id_hash, "doc_id").limit(max_examples)
    texts = docs.select("doc_id", "text")
    return texts.join(broadcast(scratch_table(sampled_labels, "examples")), "doc_id")


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
