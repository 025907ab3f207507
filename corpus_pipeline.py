"""From raw documents to training tokens: four filters, then byte-level BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents``,
``labels`` and ``benchmark`` tables. Filters return a subset of the input rows and preserve all
columns, regardless of name. Null text is treated as empty, rows with a null id are evaluated by
their text, deduplication keeps one copy of duplicate rows, and empty input yields empty output.

    spark-submit corpus_pipeline.py DATA_DIR DESTINATION
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from ordermart.llm import bpe
from ordermart.llm.decontamination import drop_contaminated
from ordermart.llm.documents import text_bytes
from ordermart.llm.exact_copies import drop_exact_duplicates
from ordermart.llm.jobs import VOCABULARY_FILE, read_table, build_toxicity_model
from ordermart.llm.simhash import drop_near_duplicates
from ordermart.llm.toxicity import drop_toxic
from ordermart.session import build_session, new_result_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.7 or higher by a toxicity model trained on the labelled data."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash (3-word shingles, 3 bits), keeping the smallest id per cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``n_tokens``, ``token_ids`` and a round-trip decoding check for each ``doc_id``."""
    vocabulary = bpe.Vocabulary.load(spark, VOCABULARY_FILE)
    tokens = bpe.encode(
        docs.select("doc_id", "text"), vocabulary, ["token_ids", "decoded"]
    )
    return tokens.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        (col("decoded") == text_bytes()).alias("round_trip"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the tokenized output.

    Each stage writes its output as Parquet for the next stage to read. ``destination`` must not
    contain a previous run, and defaults to a new path in the cluster's shared directory.
    """
    destination = destination or new_result_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        result = stage(spark, docs, sf_dir)
        stage_path = f"{destination}/{stage_number}_{name}"
        result.write.parquet(stage_path)
        docs = spark.read.schema(result.schema).parquet(stage_path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("destination")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.destination)
