"""Exact top-k search by inner product over sparse integer vectors.

Queries and candidates are partitioned into blocks of bounded size, and each pair of a query block
and a candidate block forms a tile. Each tile builds an inverted index of its candidates,
accumulates scores term at a time in a dense array, and keeps the top k per query. Spark then merges
the per-tile results.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.llm.frames import ddl_to_arrow_schema, checkpoint_and_clean_shuffle
from tradepanel.llm.hashing import find_run_starts

_HITS_SCHEMA = "query_id long, vec_id long, score long"
_SCORES_PER_BATCH = 2**17


def quantize(
    vectors: DataFrame, scale: float, id_col: str, vector_col: str
) -> DataFrame:
    """Quantize dense vectors to sparse rows of `vec_id`, `terms` and their nonzero `weights`.

    A component x becomes floor(scale * x). Rows with a null id or vector, or with a null, NaN or
    infinite component, are dropped.
    """
    is_finite = F.forall(
        vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))
    )
    weights = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    dense = vectors.filter(F.col(id_col).isNotNull() & is_finite).select(
        F.col(id_col).cast("long").alias("vec_id"), weights.alias("weights")
    )
    terms = F.array_compact(
        F.transform("weights", lambda weight, i: F.when(weight != 0, i))
    )
    return dense.withColumns({"terms": terms, "weights": F.array_remove("weights", 0)})


def search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_postings: int = 500_000,
) -> DataFrame:
    """Return up to `k` top candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and equal-length integer arrays `terms` and `weights`. Other columns
    are ignored, and rows with a null in those three are dropped. Every candidate is scored except
    those with the query's own id; candidates with no shared term score 0. Ties are broken by
    ascending `vec_id`. Duplicate candidates are ranked separately, queries are deduplicated, and
    distinct queries with the same id share one ranking. If either input is empty, so is the result.
    Raises an error if the weights are large enough that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df, n_query_blocks = _assign_blocks(
        _filter_valid_vectors(queries).distinct(), block_postings, "query_block"
    )
    candidate_df, n_candidate_blocks = _assign_blocks(
        _filter_valid_vectors(candidates), block_postings, "block"
    )
    schema = ddl_to_arrow_schema(_HITS_SCHEMA)

    def search_tile(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        hits = [
            np.empty((3, 0), np.int64),
            *_find_top_k_in_tile(query_rows, candidate_rows, k),
        ]
        return pa.table(list(np.hstack(hits)), schema=schema)

    tile_keys = ["query_block", "block"]
    hits = (
        query_df.withColumn("block", _explode_block_ids(n_candidate_blocks))
        .groupBy(*tile_keys)
        .cogroup(
            candidate_df.withColumn(
                "query_block", _explode_block_ids(n_query_blocks)
            ).groupBy(*tile_keys)
        )
        .applyInArrow(search_tile, _HITS_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    has_no_nulls = F.forall(
        F.concat("terms", "weights"), lambda value: value.isNotNull()
    )
    return df.select("vec_id", "terms", "weights").filter(
        F.col("vec_id").isNotNull() & has_no_nulls
    )


def _assign_blocks(
    df: DataFrame, block_postings: int, block_col: str
) -> tuple[DataFrame, int]:
    """Assign blocks by hashing a checkpointed row id, so that duplicate rows do not cause skew."""
    df = checkpoint_and_clean_shuffle(
        df.withColumn("row_no", F.monotonically_increasing_id())
    )
    n_postings = df.agg(F.sum(F.size("terms") + 1)).first()[0] or 0
    n_blocks = n_postings // block_postings + 1
    block_id = F.pmod(F.xxhash64("row_no"), F.lit(n_blocks)).cast("int")
    return df.withColumn(block_col, block_id).drop("row_no"), n_blocks


def _explode_block_ids(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _build_posting_lists(vectors: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its row indices and weights, summing duplicate terms within a row."""
    row = np.repeat(
        np.arange(len(vectors)), pc.list_value_length(vectors["terms"]).to_numpy()
    )
    term, weight = (
        pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "weights")
    )
    order = np.argsort(term, kind="stable")
    entry_starts = find_run_starts(term[order], row[order])
    weight = np.add.reduceat(weight[order].astype(np.int64), entry_starts)
    term = term[order[entry_starts]]
    row = row[order[entry_starts]]
    # An inner product is bounded by the larger of the two squared norms.
    if np.bincount(row, weight.astype(float) ** 2).max(initial=0) >= 2.0**63:
        raise OverflowError(
            "Scores might not fit 64 bits; quantize with a smaller scale"
        )
    term_starts = find_run_starts(term)
    posting_lists = zip(
        np.split(row, term_starts[1:]), np.split(weight, term_starts[1:])
    )
    return dict(zip(term[term_starts].tolist(), posting_lists))


def _find_top_k_in_tile(
    queries: pa.Table, candidates: pa.Table, k: int
) -> Iterator[np.ndarray]:
    postings = _build_posting_lists(candidates)
    ids = candidates["vec_id"].to_numpy()
    batch_size = max(16, _SCORES_PER_BATCH // max(len(ids), 1))
    for start in range(0, len(queries), batch_size):
        batch = queries.slice(start, batch_size)
        scores = np.zeros((len(ids), len(batch)), np.int64)
        for term, (query_idx, query_weights) in _build_posting_lists(batch).items():
            if term in postings:
                candidate_idx, weights = postings[term]
                dense_query_weights = np.zeros(len(batch), np.int64)
                dense_query_weights[query_idx] = query_weights
                scores[candidate_idx] += np.outer(weights, dense_query_weights)
        for query_id, query_scores in zip(batch["vec_id"].to_numpy(), scores.T):
            not_self = ids != query_id
            yield _select_top_k(query_id, ids[not_self], query_scores[not_self], k)


def _select_top_k(
    query_id: int, ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the top `k` hits, sorting only the scores at or above the k-th highest."""
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    top_idx = np.lexsort((ids, -scores))[:k]
    return np.stack([np.full(len(top_idx), query_id), ids[top_idx], scores[top_idx]])
