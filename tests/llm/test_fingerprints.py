"""Tests for similarity fingerprints: rolling entropy, row independence and similarity scores."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_words,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tradepanel.llm import fingerprints


def generate_text(seed, n_words):
    return " ".join(generate_words(seed, n_words, vocabulary=10**6))


def test_rolling_entropy_matches_per_window_entropy():
    data = (
        "a" * 40 + generate_text(0, 50) + "".join(map(chr, range(40, 400)))
    ).encode()
    window_probs = [
        [n / 32 for n in Counter(data[start : start + 32]).values()]
        for start in range(len(data) - 31)
    ]
    expected = [-200 * sum(p * math.log2(p) for p in probs) for probs in window_probs]
    levels = fingerprints.compute_entropy_levels(np.frombuffer(data, np.uint8), 32)
    np.testing.assert_allclose(levels, expected, atol=1.001)


def test_fingerprint_depends_only_on_text(spark):
    texts = [
        generate_text(0, 60_000),
        generate_text(1, 5),
        generate_text(2, 300),
        "x",
        "=" * 500,
        "é" * 16,
        "",
    ]
    rotated_texts = [
        text for shift in range(7) for text in texts[shift:] + texts[:shift]
    ]
    fingerprints_df = fingerprints.add_fingerprints(
        create_documents_df(spark, [*rotated_texts, None])
    ).fillna("", "text")
    pairs = set(collect_sorted_rows(fingerprints_df, "text", "fingerprint"))
    assert len(pairs) == len({fingerprint for _, fingerprint in pairs}) == len(texts)


@pytest.mark.parametrize("n_words", [300, 20_000])
def test_similarity_approximates_overlap_fraction(spark, n_words):
    text = generate_text(0, n_words)
    other_text = generate_text(1, n_words)
    rows = [
        (
            quarters / 4,
            text,
            other_text[: len(text) * (4 - quarters) // 4]
            + text[: len(text) * quarters // 4],
        )
        for quarters in range(5)
    ]
    pairs_df = create_df(
        spark,
        [*rows, (1.0, text, other_text + text + other_text)],
        "shared double, text string, new string",
    )
    fingerprints_df = fingerprints.add_fingerprints(
        pairs_df, versions={"new": F.col("new")}
    )
    comparisons = fingerprints.compare_fingerprints(
        fingerprints_df, "new_fingerprint", "fingerprint"
    ).collect()
    assert len(comparisons) == 6
    for row in comparisons:
        assert row.likeness == row.near_new == pytest.approx(row.shared, abs=0.15)


def test_handles_edge_case_inputs(spark):
    rows = [
        (None, ""),
        ("short", "short"),
        ("short", "other"),
        (generate_text(0, 99), None),
    ]
    pairs_df = add_conflicting_columns(
        create_df(spark, rows, "text string, new string")
    )
    fingerprints_df = fingerprints.add_fingerprints(
        pairs_df, versions={"new": F.col("new")}
    )
    assert [row.near_new for row in fingerprints_df.collect()] == [1, 1, 0, 0]
    assert_conflicting_columns_preserved(fingerprints_df, "fingerprint")
    null_fingerprint_df = create_df(spark, [(None, "AAAA")], "a string, b string")
    assert (
        fingerprints.compare_fingerprints(null_fingerprint_df, "a", "b")
        .first()
        .likeness
        is None
    )
    assert fingerprints.add_fingerprints(create_documents_df(spark, [])).count() == 0
