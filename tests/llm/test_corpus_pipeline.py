"""End-to-end pipeline tests on a small corpus. The toxic term and the password are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    generate_words,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tradepanel.llm import pieces, queries
from tradepanel.sources.tables import read_table

TOXIC_DOC_IDS = set(range(0, 60, 4))


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: " ".join(
            generate_words(doc_id, 80) + ["grr"] * 2 * (doc_id in TOXIC_DOC_IDS)
        )
        for doc_id in range(60)
    }
    texts |= {60: texts[1], 61: f"{texts[2]} more", 62: "login password=made-up now"}
    texts |= {
        63: None,
        64: "",
        65: " ".join(generate_words(65, 40_000, vocabulary=9)),
        None: "no id",
    }
    rows = [
        (doc_id, text, "long" if doc_id == 65 else [None, "a"][(doc_id or 0) % 2])
        for doc_id, text in texts.items()
    ]
    docs_df = create_df(spark, [*rows, rows[3]], DOCUMENTS_SCHEMA)
    with_char_count_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    add_conflicting_columns(with_char_count_df).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(40)],
        "doc_id long, toxic int",
    )
    labels_df.write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    encoded_df = corpus_pipeline.run(spark, corpus_dir)
    work_dir = encoded_df.inputFiles()[0].rsplit("/", 2)[0]
    stage_dfs = [
        spark.read.parquet(f"{work_dir}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    for df in stage_dfs:
        assert df.schema == read_table(spark, corpus_dir, "documents").schema
        assert_conflicting_columns_preserved(df)
        assert df.filter("n_chars != length(text)").isEmpty()
    non_toxic, deduplicated, redacted, mixed = (
        Counter(collect_sorted_rows(df, "doc_id", "text")) for df in stage_dfs
    )

    assert {doc_id for doc_id, _ in non_toxic} == {*range(66), None} - TOXIC_DOC_IDS
    assert sorted(doc_id for doc_id, _ in (non_toxic - deduplicated).elements()) == [
        3,
        60,
        61,
    ]
    assert redacted - deduplicated == Counter([(62, "login password=[REDACTED] now")])
    assert redacted.total() == deduplicated.total()
    n_words_before, n_words_after = (
        sum(len((text or "").split()) for _, text in rows.elements())
        for rows in (redacted, mixed)
    )
    assert n_words_after == pytest.approx(1.5 * n_words_before, abs=3)
    decoded_df = pieces.decode(encoded_df, queries.get_piece_model_path())
    assert Counter(collect_sorted_rows(decoded_df, "doc_id", "text")) == mixed
    assert encoded_df.filter("doc_id = 1").select("token_ids").distinct().count() == 2


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, corpus_dir, name, stage):
    empty_df = read_table(spark, corpus_dir, "documents").limit(0)
    assert stage(spark, empty_df, corpus_dir).count() == 0
