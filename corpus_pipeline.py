"""From raw documents to training tokens: filter, deduplicate, redact, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve their input columns, so extra columns pass through. Empty input produces
empty output, and long texts are processed without truncation.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradepanel.llm import jaccard, mixing, pieces, secret_scan
from tradepanel.llm.frames import pack_columns, unpack_columns
from tradepanel.llm.queries import (
    MERGE_DROPOUT,
    MIX_SETTINGS,
    get_piece_model_path,
    fit_severity_model,
)
from tradepanel.session import build_session
from tradepanel.sources.tables import read_table
from tradepanel.workspace import new_work_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on the labels in `sf_dir`. Keep null and empty texts."""
    scored_df = fit_severity_model(spark, sf_dir).score(
        pack_columns(docs), text="row.text"
    )
    return unpack_columns(scored_df.filter(~F.col("is_toxic")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Keep all texts with no words."""
    return jaccard.deduplicate(docs, n=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets, except example values shared by many sources. No rows are dropped."""
    scanned_df = secret_scan.scan(
        pack_columns(docs), "row.doc_id", "row.source", "row.text"
    )
    redacted_row = F.col("row").withField("text", F.col("redacted_text"))
    return _add_char_count(
        unpack_columns(
            secret_scan.redact(scanned_df, "row.text").withColumn("row", redacted_row)
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its budget. Drop documents with no words."""
    return _add_char_count(mixing.mix_corpus(docs, MIX_SETTINGS, numbered=False))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with SentencePiece token IDs. Null and empty texts yield no tokens.

    Repeats of a document are numbered by `epoch` and tokenized differently. Documents with a null
    ID are identified by a hash of their text.
    """
    doc_window = Window.partitionBy(
        "doc_id", F.when(F.isnull("doc_id"), F.xxhash64("text"))
    )
    numbered_df = docs.withColumn(
        "epoch", F.row_number().over(doc_window.orderBy(F.desc("text"))) - 1
    )
    encoded_df = pieces.encode(
        numbered_df, get_piece_model_path(), MERGE_DROPOUT, key=["doc_id", "epoch"]
    )
    return encoded_df.drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each output to the shared work directory."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def _add_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded corpus")
    paths = parser.parse_args()
    run(build_session("corpus-pipeline"), paths.data).write.parquet(paths.output)
