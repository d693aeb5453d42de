"""Test substring deduplication against a brute-force n-gram count."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_words,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tradepanel.llm import postings, queries, substrings
from tradepanel.sources.tables import read_table


def compute_expected_removals(texts, window):
    word_lists = [tuple(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for text in texts]
    ngram_counts = Counter(
        ws[i : i + window] for ws in word_lists for i in range(len(ws) - window + 1)
    )
    for words in word_lists:
        starts = [
            i for i in range(len(words)) if ngram_counts[words[i : i + window]] > 1
        ]
        removed_indices = {i + offset for i in starts for offset in range(window)}
        yield len(words), len(removed_indices), " ".join(
            w for i, w in enumerate(words) if i not in removed_indices
        )


@pytest.mark.parametrize("period", [1, 2, 7, 13, 20, 21])
def test_difference_cover_spans_every_offset(period):
    cover = substrings.find_difference_cover(period)
    assert all(
        any((a + offset) % period in cover for a in cover) for offset in range(period)
    )
    assert len(cover) <= 1.5 * period**0.5


@pytest.mark.parametrize("window, period", [(35, 21), (7, 7)])
def test_removes_duplicates_at_any_offset_unless_shorter_than_window(
    spark, window, period
):
    unique_words = (f"u{number}" for number in range(10**6))
    word_lists = [
        [next(unique_words) for _ in range(prefix_length)]
        + generate_words(1000 * length + 30 * a + b, length)
        + [next(unique_words)] * (a % 2)
        for length in (window - 1, window)
        for a in range(period)
        for b in range(period)
        for prefix_length in (a, b)
    ]
    word_lists += [
        generate_words(1, 40) * 2,
        ["la"] * (window + 1),
        ["lo"] * window,
        generate_words(2, 50_000),
        generate_words(2, 90),
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [
        None,
        "",
        " \n",
        "short  copy",
        "short  copy",
        "\t".join(generate_words(2, 60)),
        "é x\x0by",
    ]
    deduped_df = substrings.remove_repeats(
        create_documents_df(spark, texts), window, period
    ).orderBy("doc_id")
    assert [row[-3:] for row in deduped_df.collect()] == list(
        compute_expected_removals(texts, window)
    )


def test_duplicates_are_detected_by_text_not_doc_id(spark):
    text_a, text_b, text_c = (" ".join(generate_words(seed, 40)) for seed in range(3))
    docs_df = create_df(
        spark,
        [(1, text_a), (1, text_a), (None, text_b), (None, text_c)],
        DOCUMENTS_SCHEMA,
    )
    deduped_df = substrings.remove_repeats(add_conflicting_columns(docs_df))
    assert collect_sorted_rows(deduped_df, "doc_id", "n_removed") == [
        (1, 40),
        (1, 40),
        (None, 0),
        (None, 0),
    ]
    assert_conflicting_columns_preserved(deduped_df, "n_words")


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_repeats(create_documents_df(spark, [])).count() == 0


def test_repeated_passages_query_matches_brute_force(spark, medium_dir):
    ids, texts = zip(
        *read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    expected = {
        (doc_id, n_words, n_removed, hashlib.sha256(deduped_text.encode()).hexdigest())
        for doc_id, (n_words, n_removed, deduped_text) in zip(
            ids, compute_expected_removals(texts, 35)
        )
    }
    assert (
        set(collect_sorted_rows(queries.repeated_passages(spark, medium_dir)))
        == expected
    )


def test_finds_shared_keys_within_and_across_partitions(spark):
    rows = [(0, owner, 0) for owner in range(9000)] + [(1, 1, 1)] * 500
    rows += [(key, key, 0) for key in range(2, 3000)] + [
        (2, 2, 1),
        (-3, 1, 0),
        (-3, 2, 0),
    ]
    postings_df = create_df(spark, rows, "key long, owner long, slot int").repartition(
        5
    )
    shared_df = postings.find_shared_postings(
        postings_df, lambda *columns: tuple(map(np.asarray, columns)), 0
    )
    assert set(collect_sorted_rows(shared_df)) == {
        row for row in rows if row[0] in (0, 2, -3)
    }
