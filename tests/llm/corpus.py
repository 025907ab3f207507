"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.jobs import read_table
from ordermart.session import create_small_dataframe
from tests.support import require_supplied_data_dir

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t",
    ".",
    "a",
    "\x00",
    "é😀 ß İ",
    "A\u00a0b\u2028c",
    "x" * 3000,
]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random synthetic words."""
    syllables = "ba co di fu ge hi jo ka lu me ni po ré si tu vö".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        + rng.choice(["", "", "", "", "", "", ",", ".", ".\n"])
        for _ in range(n_words)
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    return create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )


def read_supplied_table(
    spark: SparkSession, name: str, scale: str = "sf0.001"
) -> DataFrame:
    return read_table(spark, require_supplied_data_dir(scale), name)
