"""Test shared posting detection against an in-memory count, across chunks and bucket counts."""

import random
from collections import Counter

import pytest

from tests.support import create_df, collect_sorted_rows
from tradepanel.llm import postings

POSTINGS_SCHEMA = "key long, owner long, slot int"


def collect_shared_postings(df, n_buckets):
    def to_postings(*columns):
        return tuple(column.to_numpy() for column in columns)

    return set(
        collect_sorted_rows(
            postings.find_shared_postings(
                df, to_postings, n_buckets * postings.BUCKET_POSTINGS
            )
        )
    )


@pytest.mark.parametrize("n_buckets", [1, 10**7])
def test_finds_keys_with_multiple_distinct_postings(
    spark, configure, monkeypatch, n_buckets
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 40})
    monkeypatch.setattr(postings, "CHUNK_POSTINGS", 100)
    rng = random.Random(0)
    rows = [(rng.randrange(-300, 300), i // 10, i % 10) for i in range(600)]
    rows += [(2**63 - 1, i, 0) for i in range(300)] + [(-(2**63), 1, 1)] * 50
    rng.shuffle(rows)
    posting_counts = Counter(key for key, _, _ in set(rows))
    expected = {row for row in rows if posting_counts[row[0]] > 1}
    assert (
        collect_shared_postings(
            create_df(spark, rows, POSTINGS_SCHEMA).coalesce(3), n_buckets
        )
        == expected
    )


@pytest.mark.parametrize("rows", [[], [(1, 1, 1), (2, 1, 1)]])
def test_returns_no_rows_without_shared_keys(spark, rows):
    assert collect_shared_postings(create_df(spark, rows, POSTINGS_SCHEMA), 1) == set()
