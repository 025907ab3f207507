"""Exact deduplication by content-defined chunking, using built-in Spark functions.

Chunk boundaries depend on content, so a passage produces the same chunks regardless of its offset.
Each distinct chunk is shuffled once to check for hash collisions. A document is then represented by
its signature (``recipe``), the ordered list of its chunk ids, which is about 1% of its size. Equal
signatures imply equal texts, even when chunk hashes collide.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    is_valid_utf8,
    lit,
    posexplode,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ordermart.llm.documents import (
    join_document_results,
    document_key,
    deduplicate_selected,
    text_or_empty,
)
from ordermart.operators.joins import join_groups
from ordermart.session import scratch_table

# A piece extends through the next period or newline, up to a maximum of 256 characters.
_PIECE_PATTERN = r"[^.\n]{0,255}(?s:.)"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    A chunk ends after a piece whose hash is divisible by ``mean_pieces``, or after ``max_pieces``.
    ``hash_bits`` is the width of the chunk hash and does not affect deduplication results.
    """

    mean_pieces: int = 16
    max_pieces: int = 128
    hash_bits: int = 64

    def __post_init__(self):
        if min(self.mean_pieces, self.max_pieces) < 1 or not 1 <= self.hash_bits <= 64:
            raise ValueError("Chunks need at least one piece, and hashes 1 to 64 bits")


def chunk_documents(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Split each ``document`` into one row per ``chunk``, with its ``position`` and ``hash``.

    Concatenating the chunks by position reconstructs the text. An empty text has one empty chunk.
    """
    text = text_or_empty()
    is_splittable = is_valid_utf8(text) & (text != "")
    split_text = regexp_extract_all(text, lit(_PIECE_PATTERN), 0)
    pieces = when(is_splittable, split_text).otherwise(array(text))
    boundaries_expr = f"""filter(sequence(1, size(pieces)),
        n -> n = size(pieces) OR xxhash64(pieces[n - 1]) % {config.mean_pieces} = 0)"""
    extents_expr = f"""flatten(transform(ends, (stop, n) -> transform(
        sequence(coalesce(get(ends, n - 1), 0) + 1, stop, {config.max_pieces}),
        start -> struct(start, least({config.max_pieces}, stop - start + 1) AS count))))"""
    chunks_expr = (
        "transform(extents, e -> array_join(slice(pieces, e.start, e.count), ''))"
    )
    # An outer explode stops Spark from inferring a filter that would chunk each text a second time.
    return (
        docs.select(document_key().alias("document"), pieces.alias("pieces"))
        .selectExpr("*", f"{boundaries_expr} AS ends")
        .selectExpr("*", f"{extents_expr} AS extents")
        .selectExpr("document", f"posexplode_outer({chunks_expr}) AS (position, chunk)")
        .withColumn("hash", shiftright(xxhash64("chunk"), 64 - config.hash_bits))
    )


def build_chunk_signatures(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each ``document`` key with its signature (``recipe``) and row count (``rows``).

    A chunk's id is its hash plus a variant: its index among the distinct chunks with that hash.
    Variants above 0 occur only on hash collisions, so only those need to be looked up.
    """
    chunks = chunk_documents(docs, config)
    collisions = (
        chunks.groupBy("hash")
        .agg(collect_set("chunk").alias("contents"))
        .where(size("contents") > 1)
        .select("hash", posexplode(sort_array("contents")).alias("variant", "chunk"))
        .where("variant > 0")
    )
    resolved_chunks = chunks.join(
        scratch_table(collisions, "collisions"), ["hash", "chunk"], "left"
    )
    chunk_entry = struct(
        "position", "hash", coalesce("variant", lit(0)).alias("variant")
    )
    sorted_entries = sort_array(collect_set(chunk_entry))
    return resolved_chunks.groupBy("document").agg(
        transform(sorted_entries, lambda entry: entry.dropFields("position")).alias(
            "recipe"
        ),
        count_if(col("position") == 0).alias("rows"),
    )


def mark_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, keeping the largest id among identical texts.

    ``group_size`` counts all rows, including duplicates. Null text is treated as empty. A row with
    a null id is marked as kept only if every row in its group has a null id.
    """
    return join_document_results(docs, _resolve_duplicates(docs, config))


def drop_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return exactly one row per distinct text, keeping the largest id. Columns are unchanged."""
    return deduplicate_selected(docs, _resolve_duplicates(docs, config).where("kept"))


def _resolve_duplicates(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    signatures = scratch_table(build_chunk_signatures(docs, config), "recipes")
    groups = signatures.groupBy("recipe").agg(
        F.max("document.doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    return join_groups(signatures, groups, ["recipe"]).selectExpr(
        "document", "keep_id", "group_size", "document.doc_id <=> keep_id AS kept"
    )
