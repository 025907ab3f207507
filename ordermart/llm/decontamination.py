"""Detect benchmark contamination in documents, tolerating typos and case or punctuation changes.

The benchmark is the query set. It is indexed in blocks of bounded size, and each block's index is
broadcast and matched map-side against every document (see `qgrams`). One block needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    size,
    sort_array,
)

from ordermart.llm.documents import (
    join_document_results,
    document_key,
    valid_utf8_text,
    temp_column_name,
)
from ordermart.llm.qgrams import MatchingConfig, PassageIndex
from ordermart.llm.workers import sliced_udf
from ordermart.operators.joins import union_all
from ordermart.session import scratch_table

# An index uses at most 100 bytes per character.
BLOCK_CHARS = 1_000_000
_LEAKS_SCHEMA = """array<struct<
    item_id: long, passages_found: int, passages: int, fewest_edits: int, start: int, end: int>>"""


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = MatchingConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of matches, sorted by ``item_id``.

    Each leak reports how many of an item's passages matched, their minimum edit distance, and the
    code point range they span in the text. ``benchmark`` has ``item_id`` and ``text``. Its rows are
    deduplicated, a null id is reported as null, and a null or very short text matches nothing.
    """
    leaks_col = temp_column_name()
    docs_with_leaks = _with_leaks(docs, benchmark, config, block_chars, leaks_col).drop(
        "contaminated", "leaks"
    )
    output_cols = {"contaminated": size(leaks_col) > 0, "leaks": sort_array(leaks_col)}
    return docs_with_leaks.withColumns(output_cols).drop(leaks_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = MatchingConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return the rows with no benchmark matches, with their columns unchanged."""
    leaks_col = temp_column_name()
    docs_with_leaks = _with_leaks(docs, benchmark, config, block_chars, leaks_col)
    return docs_with_leaks.where(size(leaks_col) == 0).drop(leaks_col)


def _with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig,
    block_chars: int,
    leaks_col: str,
) -> DataFrame:
    """Add ``leaks_col``: search the last block lazily and materialize the others' few matches."""
    indexes = _build_passage_indexes(benchmark, config, block_chars)
    leaks = _search_index(docs.sparkSession, next(indexes))
    leak_tables = []
    for index in indexes:
        matches = docs.select(document_key().alias("document"), leaks.alias("leaks"))
        leak_tables.append(
            scratch_table(
                matches.selectExpr("document", "explode(leaks) AS leak"), "leaks"
            )
        )
        leaks = _search_index(docs.sparkSession, index)
    if not leak_tables:
        return docs.withColumn(leaks_col, leaks)
    previous_leaks = (
        union_all(leak_tables)
        .groupBy("document")
        .agg(collect_set("leak").alias(leaks_col))
    )
    return join_document_results(docs, previous_leaks).withColumn(
        leaks_col, concat(coalesce(leaks_col, array()), leaks)
    )


def _build_passage_indexes(
    benchmark: DataFrame, config: MatchingConfig, block_chars: int
) -> Iterator[PassageIndex]:
    """Yield one or more indexes, each of at most ``block_chars`` characters or one longer item."""
    items = benchmark.select(col("item_id").cast("long"), valid_utf8_text()).distinct()
    item_ids, texts, n_chars = [], [], 0
    for item_id, text in items.toLocalIterator():
        if texts and n_chars + len(text) >= block_chars:
            yield PassageIndex(item_ids, texts, config)
            item_ids, texts, n_chars = [], [], 0
        item_ids.append(item_id)
        texts.append(text)
        n_chars += len(text) + 1
    yield PassageIndex(item_ids, texts, config)


def _search_index(spark: SparkSession, index: PassageIndex) -> Column:
    broadcast_index = spark.sparkContext.broadcast(index)
    return sliced_udf(
        spark, lambda texts: broadcast_index.value.search(texts), _LEAKS_SCHEMA
    )(valid_utf8_text())
