"""Test top-k search against brute-force pairwise scoring."""

import math
import random

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import add_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tradepanel.llm import top_k

SPARSE_VECTOR_SCHEMA = "vec_id long, terms array<int>, weights array<long>"


def create_quantized_df(spark, rows, scale=4):
    vectors_df = add_conflicting_columns(
        create_df(spark, rows, "id long, vector array<double>")
    )
    return top_k.quantize(vectors_df, scale, "id", "vector")


@pytest.mark.parametrize("block_postings", [60, 10**6])
def test_search_matches_brute_force_and_breaks_ties_by_lowest_id(spark, block_postings):
    rng = random.Random(0)
    rows = [
        (i, rng.choices([0, 0, 0.1, -0.1, 0.6, -2.0], k=rng.randrange(9)))
        for i in range(-50, 250)
    ]
    rows += rows[:12]
    invalid_rows = [
        (300, None),
        (310, [None]),
        (320, [math.nan]),
        (330, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = add_conflicting_columns(
        create_quantized_df(spark, rows + invalid_rows)
    )
    result_df = top_k.search(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 7, block_postings
    )

    expected = set()
    for query_id, query in (row for row in rows if row[0] % 10 == 0):
        candidates = [
            (
                -sum(
                    math.floor(4 * x) * math.floor(4 * y) for x, y in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_ranked = enumerate(sorted(candidates)[:7], 1)
        expected |= {
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in top_ranked
        }
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_handles_few_candidates_large_term_ids_and_scores_beyond_double_precision(
    spark,
):
    large_weight = 2**30 + 1
    vectors = [
        (1, [10**9, 5, 5], [large_weight, 1, 1]),
        (2, [5, 10**9], [3, large_weight]),
        (3, [], []),
    ]
    vectors_df = create_df(spark, vectors, SPARSE_VECTOR_SCHEMA)
    result_df = top_k.search(vectors_df.filter("vec_id = 1"), vectors_df)
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, large_weight**2 + 6),
        (1, 2, 3, 0),
    ]
    assert top_k.search(vectors_df, vectors_df.limit(0)).count() == 0
    assert top_k.search(vectors_df.limit(0), vectors_df).count() == 0


def test_raises_on_potential_score_overflow(spark):
    vectors_df = create_quantized_df(spark, [(1, [1e30]), (2, [1e30])])
    with pytest.raises(PySparkException, match="might not fit 64 bits"):
        top_k.search(vectors_df, vectors_df).collect()
