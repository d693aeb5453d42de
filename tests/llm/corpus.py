"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Names that collide with the operators' intermediate and output columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "key",
    "owner",
    "size",
    "Size2",
    "digest",
    "node",
    "range",
    "count",
    "epoch",
    "host",
    "secrets",
    "taken",
    "severity",
    "n_words",
    "rule",
    "fingerprint",
    "token_ids",
    "a.b",
    "a `b",
    "c0",
)


def generate_words(seed: int, n_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(words: list[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"x{rng.randrange(50)}"] * rng.randrange(
            2
        )
    return words


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0 and at most three partitions."""
    return create_df(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    ).coalesce(3)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    """Assert that column names are unique and only the listed conflicting columns were overwritten."""
    assert len(set(result_df.columns)) == len(result_df.columns)
    row = result_df.first().asDict()
    assert [name for name in CONFLICTING_COLUMN_NAMES if row[name] != "mine"] == list(
        overwritten_columns
    )
