"""Test source mixing against a sequential reference that processes rows in hash order."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_words,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tradepanel.llm import mixing, queries


def test_redistributes_excess_budget_until_no_source_exceeds_cap():
    # Of the 1,500 budget, source a is capped at 20. Redistributing its excess pushes the null
    # source over its cap of 780, so b and c split the remainder.
    source_sizes = {"b": 300, None: 390, "c": 300, "a": 10}
    expected = {"a": 20, None: 780, "b": 1400 / 3, "c": 700 / 3}
    assert queries.MIX_SETTINGS.targets(source_sizes) == pytest.approx(expected)
    settings_without_b = mixing.MixSettings({"a": 1, "x": 1}, max_epochs=3)
    assert settings_without_b.targets({"a": 10, "b": 90}) == {"a": 30, "b": 0}
    with pytest.raises(ValueError, match="negative"):
        mixing.MixSettings({"a": -1}).targets({"a": 1})


def test_allocation_matches_sequential_reference(spark, configure):
    rows = [(i, i % 17, ["hot", "hot", "é", "Z", None][i % 5]) for i in range(3000)]
    rows += [(None, 9, "Z")] * 40 + [(7, None, "Z"), (8, 0, "empty")]
    df = create_df(spark, rows, "doc_id long, length long, source string")
    settings = mixing.MixSettings(
        mixing.cycle_weights(1, 2), scale=1.1, max_epochs=1.75, seed=3
    )
    sorted_rows = (
        df.fillna(0, "length").orderBy(F.xxhash64(F.lit(3), "doc_id")).collect()
    )
    source_sizes = Counter()
    for row in sorted_rows:
        source_sizes[row.source] += row.length
    remaining = {
        source: math.floor(target)
        for source, target in settings.targets(source_sizes).items()
    }
    allocations = [0] * len(sorted_rows)
    for i, row in 2 * list(enumerate(sorted_rows)):
        amount = min(row.length, remaining[row.source])
        allocations[i], remaining[row.source] = (
            allocations[i] + amount,
            remaining[row.source] - amount,
        )
    expected = Counter(
        (row.doc_id, row.source, n) for row, n in zip(sorted_rows, allocations)
    )
    for n_partitions in (1, 13):
        configure({"spark.sql.shuffle.partitions": n_partitions})
        allocated_df = mixing.allocate_source_budgets(
            add_conflicting_columns(df), settings, F.col("length"), ["doc_id"]
        )
        assert (
            Counter(collect_sorted_rows(allocated_df, "doc_id", "source", "taken"))
            == expected
        )
    assert_conflicting_columns_preserved(allocated_df, "size", "taken")


@pytest.mark.parametrize("scale", [0, 0.25, 0.5, 1, 1.75])
def test_handles_budget_ending_on_row_or_epoch_boundary(spark, scale):
    df = spark.range(8).selectExpr("id", "'web' AS source", "5 * (id % 2) AS length")
    allocated_df = mixing.allocate_source_budgets(
        df, mixing.MixSettings({"web": 1}, scale), F.col("length"), ["id"]
    )
    allocations = sorted(row.taken for row in allocated_df.collect())
    epochs, extra_rows = divmod(int(4 * scale), 4)
    assert (
        allocations
        == [0] * 4 + [5 * epochs] * (4 - extra_rows) + [5 * epochs + 5] * extra_rows
    )


def test_shuffles_only_rows_near_budget_cutoff(spark):
    df = spark.range(0, 20_000, numPartitions=4).withColumn("source", F.lit("hot"))
    allocated_df = mixing.allocate_source_budgets(
        df, mixing.MixSettings({"hot": 1}, scale=1.5), F.lit(3), ["id"]
    )
    partitions = allocated_df.rdd.glom().collect()
    n_shuffled = sum(
        row.id // 5000 != i
        for i, partition in enumerate(partitions)
        for row in partition
    )
    assert sum(row.taken for partition in partitions for row in partition) == 90_000
    assert 0 < n_shuffled < 500


def test_mix_repeats_full_epochs_and_truncates_at_word_boundary(spark):
    long_text = " ".join(generate_words(0, 100_000))
    rows = [
        (1, " one\ttwo\nthree four ", "a"),
        (2, None, "a"),
        (3, "", "a"),
        (4, long_text, "b"),
    ]
    settings = mixing.MixSettings({"a": 4, "b": 100_000}, scale=1.5)
    mixed_df = mixing.mix_corpus(
        add_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)), settings
    )
    assert sorted(collect_sorted_rows(mixed_df, "doc_id", "epoch", "text")) == [
        (1, 0, rows[0][1]),
        (1, 1, " one\ttwo"),
        (4, 0, long_text),
        (4, 1, " ".join(generate_words(0, 50_000))),
    ]
    assert_conflicting_columns_preserved(mixed_df, "epoch")
    assert (
        mixing.mix_corpus(create_documents_df(spark, []), queries.MIX_SETTINGS).count()
        == 0
    )


def test_source_mix_query_meets_all_targets(spark, medium_dir):
    allocated_df = queries.source_mix(spark, medium_dir)
    source_totals = (
        allocated_df.groupBy("source", "source_size", "target")
        .sum("size", "taken")
        .collect()
    )
    assert all(
        size == source_size and allocated == int(target)
        for _, source_size, target, size, allocated in source_totals
    )
    corpus_size = sum(row.source_size for row in source_totals)
    assert sum(row.target for row in source_totals) == pytest.approx(1.5 * corpus_size)
    assert (
        source_totals
        and allocated_df.filter("taken NOT BETWEEN 0 AND 2 * size").isEmpty()
    )
