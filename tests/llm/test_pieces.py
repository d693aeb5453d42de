"""Test subword encoding against SentencePiece and a reference BPE-dropout implementation."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    create_documents_df,
    add_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from tradepanel.llm import pieces, queries
from tradepanel.llm.hashing import GOLDEN_GAMMA, mix64
from tradepanel.sources.tables import read_table

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces ",
    "a\0b\r\n\t",
    "梦𝒳😀 e\u0301",
    "<s><0x41>",
    "the" * 50,
    " " * 99,
]


@pytest.fixture(scope="module")
def path():
    return queries.get_piece_model_path()


@pytest.fixture(scope="module")
def model(path):
    return SentencePieceProcessor(model_file=path)


def reference_bpe_dropout(model, text, key, rate):
    symbols = list(enumerate(f" {text}".replace(" ", "▁"), 1))
    skipped = set()
    while True:
        candidates = [
            (-model.get_score(piece_id), i, position, piece_id)
            for i, ((position, left), (_, right)) in enumerate(
                zip(symbols, symbols[1:])
            )
            if (piece_id := model.piece_to_id(left + right))
            and (position, piece_id) not in skipped
        ]
        if not candidates:
            return [model.piece_to_id(symbol) for _, symbol in symbols], len(skipped)
        _, i, position, piece_id = min(candidates)
        hash_input = np.array(
            [(key + position) * int(GOLDEN_GAMMA) + piece_id & 2**64 - 1], np.uint64
        )
        if int(mix64(hash_input)[0]) / 2**64 < rate:
            skipped.add((position, piece_id))
        else:
            symbols[i : i + 2] = [(position, model.id_to_piece(piece_id))]


def test_token_ids_match_sentencepiece_without_dropout(spark, small_dir, path, model):
    texts = [row.text for row in read_table(spark, small_dir, "documents").collect()]
    texts += [*EDGE_CASE_TEXTS, " ".join(texts * 3), "a" * 100_000 + "=" * 50_000]
    encoded_df = pieces.encode(
        create_documents_df(spark, texts), path, dropout=0
    ).orderBy("doc_id")
    assert encoded_df.toArrow()["token_ids"].to_pylist() == model.encode(texts)


@pytest.mark.parametrize("rate", [0.1, 0.5, 1.0])
def test_bpe_dropout_matches_reference(spark, path, model, rate):
    texts = ["The international   committee reconsidered their übernahme."] * 20
    texts += ["information" * length for length in range(1, 12)] + [
        "a" * 150,
        " " * 150,
    ]
    encoded_df = pieces.encode(create_documents_df(spark, texts), path, rate, seed=5)
    for row in encoded_df.withColumn("key", F.xxhash64(F.lit(5), "doc_id")).collect():
        assert (row.token_ids, row.n_skipped) == reference_bpe_dropout(
            model, row.text, row.key, rate
        )


def test_segmentations_vary_by_key_and_seed_but_not_by_partitioning(spark, path):
    text = "Segmentations differ between otherwise identical documents. " * 9
    docs_df = create_documents_df(spark, [text] * 9)
    baseline, repartitioned, reseeded = (
        dict(pieces.encode(df, path, seed=seed).select("doc_id", "token_ids").collect())
        for df, seed in [(docs_df, 0), (docs_df.repartition(5), 0), (docs_df, 1)]
    )
    assert baseline == repartitioned
    assert len({tuple(ids) for ids in [*baseline.values(), *reseeded.values()]}) == 18


def test_edge_case_rows_round_trip_losslessly(spark, path):
    rows = [
        (None, text, text or "") for text in [None, "a ▁mark▁", *EDGE_CASE_TEXTS] * 2
    ]
    encoded_df = pieces.encode(
        add_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA)),
        path,
        dropout=0.3,
    )
    decoded_df = pieces.decode(encoded_df, path)
    assert decoded_df.filter("lossless AND text = source").count() == len(rows)
    assert_conflicting_columns_preserved(decoded_df, "token_ids")
    assert pieces.encode(create_documents_df(spark, []), path).count() == 0


def test_decode_handles_invalid_and_special_token_ids(spark, path, model):
    invalid_byte_id = model.piece_to_id("<0xFF>")
    token_id_lists = [
        None,
        [],
        [None],
        [-1],
        [32000],
        [1, *model.encode("hi"), 2],
        [invalid_byte_id],
    ]
    decoded_df = pieces.decode(
        create_df(spark, enumerate(token_id_lists), "no int, token_ids array<int>"),
        path,
    )
    assert [row.text for row in decoded_df.orderBy("no").collect()] == [
        None,
        "",
        None,
        None,
        None,
        "hi",
        "�",
    ]


def test_piece_encoding_query_encodes_every_document(spark, small_dir):
    rows = collect_sorted_rows(
        queries.piece_encoding(spark, small_dir), "lossless", "n_skipped"
    )
    assert len(rows) == read_table(spark, small_dir, "documents").count()
    assert all(lossless for lossless, _ in rows) and any(
        n_skipped for _, n_skipped in rows
    )
