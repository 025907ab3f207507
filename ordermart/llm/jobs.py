"""Jobs that run the operators with production settings on the tables in a data directory.

Each job takes ``(spark, data_dir)`` and processes its entire input table. When an operator produces
tokens or cleaned text, the job reports their size and SHA-256 digest so that results can be compared
across runs or systems.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
    when,
)

from ordermart.llm import bpe, importance, toxicity
from ordermart.llm.chat import build_prefix_examples
from ordermart.llm.decontamination import mark_contaminated
from ordermart.llm.documents import sample_labelled_docs, text_or_empty
from ordermart.llm.exact_copies import mark_exact_duplicates
from ordermart.llm.personal_data import DETECTORS, mark_pii
from ordermart.llm.repeated_passages import remove_repeated_passages
from ordermart.llm.simhash import mark_near_duplicates
from ordermart.llm.url_rules import (
    ALLOW,
    BLOCK,
    Rule,
    apply_url_rules,
    create_rule_table,
)

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
MAX_QUALITY_EXAMPLES = 200_000

# Explicit allow and block rules for the sites and paths listed in the crawl policy.
SITE_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
# Keywords that flag gambling, pharmaceutical and adult spam in URLs that match no site rule.
SPAM_WORDS = ("bets", "betting", "casino", "pills", "poker", "porn", "viagra", "xxx")
SPAM_RULES = tuple(
    Rule(BLOCK, host, path, priority=-1)
    for word in SPAM_WORDS
    for host, path in ((f"*^{word}^*", ""), ("*", f"/*^{word}^"))
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the deterministic third of documents held out for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a model on the documents and their ``toxic`` labels, excluding the held-out set."""
    return toxicity.train_toxicity(
        _read_texts(spark, data_dir), _read_labels(spark, data_dir, "toxic")
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash (3-word shingles) and component at Hamming distance <= 3."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    marked = mark_near_duplicates(_read_texts(spark, data_dir))
    return marked.select("doc_id", fingerprint, "component_id", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that match a 64-character benchmark passage within 6 edits, with offsets."""
    benchmark = read_table(spark, data_dir, "benchmark")
    marked = mark_contaminated(_read_texts(spark, data_dir), benchmark)
    return marked.select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        _listed(col("leaks"), "item_id").alias("leaks"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic sentence spans."""
    scored = toxicity.score_toxicity(
        _read_texts(spark, data_dir), build_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        _listed(col("offending")).alias("offending_sentences"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by site ``rule``, then by ``spam_pattern``, defaulting to allow."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_site_rule = col("priority") == 0
    return apply_url_rules(
        pages, create_rule_table(spark, SITE_RULES + SPAM_RULES)
    ).select(
        "page_id",
        "host",
        "path",
        when(is_site_rule, col("rule")).alias("rule"),
        "verdict",
        when(~is_site_rule, col("rule")).alias("spam_pattern"),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the member to keep (the last one)."""
    docs = _read_texts(spark, data_dir).withColumn(
        "text_sha256", sha2(text_or_empty(), 256)
    )
    return mark_exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def repeated_passage_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing 50-byte windows found in an earlier document."""
    return remove_repeated_passages(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select documents similar to those labelled high quality, using importance resampling.

    The sampling fraction is the positive label rate. The target model is fitted on at most
    `MAX_QUALITY_EXAMPLES` positive examples and the raw model on all documents. If there are no
    labels, every document is selected.
    """
    docs = _read_texts(spark, data_dir)
    labels = _read_labels(spark, data_dir, "quality")
    target_docs = sample_labelled_docs(
        docs, labels.where("label = 1"), MAX_QUALITY_EXAMPLES
    )
    fraction = (
        labels.where("label IN (0, 1)").selectExpr("coalesce(avg(label), 1)").first()[0]
    )
    resampled = importance.resample(
        docs, importance.compute_log_ratios(target_docs, docs), fraction
    )
    return resampled.select(
        "doc_id", col("selected").alias("kept"), "log_weight", "draw"
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant turn in the conversations."""
    return build_prefix_examples(read_table(spark, data_dir, "conversations"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(spark, VOCABULARY_FILE)
    tokens = bpe.encode(
        _read_texts(spark, data_dir), vocabulary, ["packed_ids", "decoded"]
    )
    return tokens.select(
        "doc_id",
        expr("octet_length(packed_ids) div 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unobfuscated PII by kind and list all spans, obfuscated or not."""
    pii_spans = col("identifiers")
    unobfuscated_spans = F.filter(pii_spans, lambda span: ~span["disguised"])

    def count_spans(kind: str) -> Column:
        return size(
            F.filter(unobfuscated_spans, lambda span: span["kind"] == kind)
        ).cast("long")

    return mark_pii(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in DETECTORS),
        sha2(_listed(unobfuscated_spans, "kind"), 256).alias("base_sha256"),
        _listed(pii_spans, "kind").alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def _listed(spans: Column, *tag_fields: str) -> Column:
    """Format spans as comma-separated ``tag:start:end`` entries."""
    fields = (*tag_fields, "start", "end")
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")
