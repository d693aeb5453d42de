"""Test ordinal toxicity grading. The toxic words are synthetic test data."""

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
from tradepanel.llm import ordinal, queries, toxicity
from tradepanel.sources.tables import read_table, read_tables

LABELS_SCHEMA = "doc_id long, grade int"
TOXIC_WORDS = ["", "meh", "grr", "blörg"]


def graded_text(seed):
    return " ".join([*generate_words(seed, 30, vocabulary=200), TOXIC_WORDS[seed % 4]])


def to_sparse_rows(dense):
    return ordinal.SparseRows(*np.nonzero(dense), dense[dense != 0], dense.shape)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(doc_id, doc_id % 4) for doc_id in range(400)]
    labels += [(3, 0), (None, 3), (4, None), (400, 2), (999, 1)]
    docs_df = add_conflicting_columns(
        create_documents_df(spark, [*map(graded_text, range(400)), None])
    )
    return toxicity.fit(
        docs_df, add_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = to_sparse_rows(rng.normal(size=(50, 3)))
    grades = np.arange(50) % 4
    params = rng.normal(size=6)
    loss, gradient = ordinal.objective(params, features, grades, 0.5)
    perturbed_losses = [
        ordinal.objective(params + step, features, grades, 0.5)[0]
        for step in 1e-7 * np.eye(6)
    ]
    np.testing.assert_allclose(
        (np.array(perturbed_losses) - loss) / 1e-7, gradient, rtol=1e-4
    )


def test_fit_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    weights = [1.5, -1.0, 0.0]
    thresholds = [-1.0, 0.5, 3.0]
    dense = rng.normal(size=(20_000, 3))
    grades = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    fitted_params = np.concatenate(
        ordinal.fit(to_sparse_rows(dense), grades, ridge=0.0)
    )
    np.testing.assert_allclose(fitted_params, weights + thresholds, atol=0.07)


def test_predicts_grades_for_unseen_texts(spark, model):
    rows = model.score(
        create_documents_df(spark, map(graded_text, range(1000, 1100)))
    ).collect()
    assert len(rows) == 100
    assert all(row.grade == round(row.severity) == row.doc_id % 4 for row in rows)


def test_flags_unseen_variant_of_toxic_word(spark, model):
    clean = graded_text(1000)
    scored_df = model.score(
        create_documents_df(spark, [f"{clean} blörgish", f"{clean} blösome"])
    )
    assert collect_sorted_rows(scored_df, "doc_id", "is_toxic") == [
        (0, True),
        (1, False),
    ]


def test_scores_edge_case_texts(spark, model):
    clean = graded_text(0)
    texts = [
        None,
        "",
        "?!",
        clean * 9000,
        f"{clean} “BLÖRG”!",
        f"{clean} blörg",
        f"{clean} blörg",
    ]
    scored_df = model.score(
        add_conflicting_columns(create_documents_df(spark, texts))
    ).orderBy("doc_id")
    rows = scored_df.collect()
    assert [row.is_toxic for row in rows] == [False] * 4 + [True] * 3
    assert [row.severity for row in rows[:3]] == [0, 0, 0]
    assert len({row.severity for row in rows[4:]}) == 1
    assert_conflicting_columns_preserved(scored_df, "severity")
    assert model.score(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1)]])
def test_severity_is_zero_with_empty_or_single_class_labels(spark, labels):
    docs_df = create_documents_df(spark, ["grr"])
    fitted_model = toxicity.fit(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    assert collect_sorted_rows(fitted_model.score(docs_df), "severity") == [(0,)]


def test_held_out_accuracy_on_generated_documents(spark, large_dir):
    docs_df, labels_df = read_tables(spark, large_dir, "documents", "labels")
    is_held_out = F.xxhash64("text") % 4 == 0
    fitted_model = toxicity.fit(
        docs_df.filter(~is_held_out), labels_df, grade="toxic", levels=3
    )
    scored_df = fitted_model.score(docs_df.filter(is_held_out)).join(
        labels_df, "doc_id"
    )
    positive_rates = dict(
        scored_df.groupBy("toxic").agg(F.avg(F.col("is_toxic").cast("int"))).collect()
    )
    assert (
        len(fitted_model.thresholds) == 3
        and positive_rates[1] > 0.85
        and positive_rates[0] < 0.01
    )


def test_toxicity_severity_query_scores_every_document(spark, medium_dir):
    scored_df = queries.toxicity_severity(spark, medium_dir)
    scores = [score for (score,) in collect_sorted_rows(scored_df, "severity")]
    assert len(scores) == read_table(spark, medium_dir, "documents").count()
    assert 0 <= scores[0] < 0.1 and 2.5 < scores[-1] <= 3
