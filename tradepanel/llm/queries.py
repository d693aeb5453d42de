"""Queries that run the corpus operators on a data directory's full tables with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.llm import (
    jaccard,
    main_text,
    mixing,
    pieces,
    substrings,
    top_k,
    toxicity,
    url_filter,
)
from tradepanel.llm.frames import checkpoint_and_clean_shuffle
from tradepanel.llm.url_filter import Rule
from tradepanel.llm.words import word_count
from tradepanel.sources.tables import read_table, read_tables

MIX_SETTINGS = mixing.MixSettings(
    mixing.cycle_weights(5, 2, 1), scale=1.5, max_epochs=2
)
MERGE_DROPOUT = 0.1
SITE_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def get_piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the path of the 32,000-piece model in `tokenizer_dir` (default: $TOKENIZER_DIR)."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )


def fit_severity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Fit a severity model on the labels in `data_dir`, splitting the toxic flag into three levels."""
    docs, labels = read_tables(spark, data_dir, "documents", "labels")
    return toxicity.fit(docs, labels, grade="toxic", levels=3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the production mix samples from each document, including repeats."""
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        F.xxhash64("doc_id", "text").alias("key"),
    )
    allocations = mixing.allocate_source_budgets(
        checkpoint_and_clean_shuffle(sizes), MIX_SETTINGS, F.col("size"), ["key"]
    )
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document with BPE dropout and flag whether its ids decode to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.encode(docs, get_piece_model_path(tokenizer_dir), MERGE_DROPOUT).drop(
        "text"
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity (0 to 3) and whether it is classified as toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return fit_severity_model(spark, data_dir).score(docs).drop("text")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th vector, return the top 10 other vectors by quantized inner product."""
    vectors = top_k.quantize(
        read_table(spark, data_dir, "embeddings"), 1024, "vec_id", "embedding"
    )
    return top_k.search(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL filter verdict for each page.

    `rule` is the matching site rule. If there is none, a `glob` rule may still block the page.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = url_filter.apply_url_rules(
        pages, SITE_RULES + url_filter.LOW_VALUE_RULES
    )
    is_site_rule = F.col("rule").isin([rule.name for rule in SITE_RULES])
    return verdicts.select(
        "page_id",
        "host",
        "path",
        F.when(is_site_rule, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_site_rule, F.col("rule")).alias("glob"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose 4-word shingles have Jaccard similarity >= 0.85."""
    return jaccard.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), n=4, threshold=0.85
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages and return word counts and a hash of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return substrings.remove_repeats(docs, window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and count the words that came from its host's template."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("long").alias("n_chars")
    return main_text.extract_main_text(pages).select(
        "page_id", "url", "text", n_chars, "n_template_words"
    )
