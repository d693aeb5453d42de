"""Exact Jaccard self-join of word shingle sets, by partitioning the universe of shingles.

Based on Deng et al., "An Efficient Partition Based Method for Exact Set Similarity Joins" (2015).
Two matching sets differ in at most H shingles. A mismatched segment implies at least one
difference, or two if no single deletion on either side makes it match. Each set therefore has a
probe budget of H + 1 units: an exact-match probe of a segment costs one, and including one-deletion
neighbours costs two. Any full allocation is guaranteed to find every match, so the budget goes to
the segments with the shortest inverted lists.

1. Collapse identical texts into one node.
2. Prune sets whose entire budget fits in unshared segments, since they cannot have a match.
3. Index the remaining sets with their deletion neighbourhoods and allocate probes by cost.
4. Filter candidate pairs with cheap bounds, then verify them against their words.

Steps 3 and 4 are implemented in `segment_index`.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradepanel.llm.frames import (
    map_slices,
    pack_columns,
    checkpoint_and_clean_shuffle,
    unpack_columns,
)
from tradepanel.llm.postings import find_shared_postings, build_slot_masks
from tradepanel.llm.segment_index import SegmentIndex, with_component
from tradepanel.llm.shingles import GUEST_SLOTS, SizeBands, Shingler


def cluster_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `component_size` for every input row.

    Two documents match if the Jaccard similarity of their `n`-word shingle sets is at least
    `threshold`. `component_id` is the smallest id in the connected component. Null texts and texts
    without words never match. A text with fewer than `n` words is a single shingle, and long texts
    are not truncated. Duplicate rows count as copies and each get an output row. Rows with a null
    id match normally but never supply the component id. Empty input returns an empty result. Other
    columns are ignored.
    """
    corpus = _CorpusProfile(docs, n, threshold, doc_id, text)
    nodes = corpus.components()
    component_stats = nodes.groupBy("component").agg(
        F.min("first_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    labelled_nodes = nodes.join(
        checkpoint_and_clean_shuffle(component_stats).hint("merge"), "component"
    )
    return corpus.rows.join(labelled_nodes.hint("merge"), "digest", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )


def links(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `left_id`, `right_id` and `jaccard` for every matching pair of distinct texts.

    Each text is identified by its smallest id. The output is quadratic in the size of a
    near-duplicate cluster; `cluster_near_duplicates` finds the clusters without that cost. Edge
    cases are handled as in that function.
    """
    corpus = _CorpusProfile(docs, n, threshold, doc_id, text)
    pairs = corpus.index().links()
    ids = corpus.nodes.select("node", "first_id").hint("merge")
    pairs_with_ids = pairs.join(ids.toDF("a", "a_id"), "a").join(
        ids.toDF("b", "b_id"), "b"
    )
    id_cols = F.least("a_id", "b_id").alias("left_id"), F.greatest(
        "a_id", "b_id"
    ).alias("right_id")
    return pairs_with_ids.select(*id_cols, "jaccard")


def deduplicate(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate cluster.

    Clusters are those of `cluster_near_duplicates`, and all columns are preserved. Rows without
    words are always kept; other duplicate rows are reduced to one.
    """
    nodes = _CorpusProfile(docs, n, threshold, doc_id, text).components()
    key = F.struct(F.col("first_id").alias("id"), "digest").alias("key")
    min_key = F.min(F.struct(F.col("first_id").isNull(), key))["key"].alias("key")
    canonical_keys = checkpoint_and_clean_shuffle(
        nodes.groupBy("component").agg(min_key).select("key")
    )
    row_key = F.struct(
        F.col(doc_id).cast("long").alias("id"), _hash_text(text).alias("digest")
    )
    rows = pack_columns(
        docs, key=row_key, has_words=F.coalesce(F.col(text).rlike(r"\S"), F.lit(False))
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = (
        rows.filter("has_words")
        .withColumn("turn", row_number)
        .filter(F.col("turn") == 1)
        .join(canonical_keys.hint("merge"), "key", "left_semi")
    )
    return unpack_columns(
        deduplicated.select("row").union(rows.filter("NOT has_words").select("row"))
    )


class _CorpusProfile:
    """Shingle statistics per document (`rows`, without text) and per distinct text (`nodes`)."""

    def __init__(
        self, docs: DataFrame, n: int, threshold: float, doc_id: str, text: str
    ):
        if n < 1 or not 0 < threshold <= 1:
            raise ValueError("Need n >= 1 and 0 < threshold <= 1")
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.shingler = Shingler(n, SizeBands(self.threshold))
        hashed_docs = docs.select(F.col(doc_id).cast("long"), _hash_text(text), text)
        self.texts = hashed_docs.toDF("doc_id", "digest", "text")
        schema = "doc_id long, digest binary, size long, at_home long, as_guest long"
        self.rows = checkpoint_and_clean_shuffle(
            map_slices(self.texts, self.shingler.profile, schema)
        )
        # Checkpoint the generated node ids so they stay stable if an executor is lost.
        self.nodes = checkpoint_and_clean_shuffle(
            self.rows.filter(F.col("size") > 0)
            .groupBy("digest", "size", "at_home", "as_guest")
            .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )

    def components(self) -> DataFrame:
        """Return the nodes with `component`, the smallest node id in their connected component."""
        nodes = self.nodes.select("node", "digest", "first_id", "copies")
        return checkpoint_and_clean_shuffle(with_component(nodes, self.index().roots()))

    def index(self) -> SegmentIndex:
        """Index the candidate nodes. The join key includes the id to avoid skew from duplicates."""
        candidates = checkpoint_and_clean_shuffle(self._contested())
        candidate_keys = candidates.withColumnRenamed("digest", "wanted").hint("merge")
        texts = self.texts.join(
            candidate_keys, F.expr("digest = wanted AND doc_id <=> first_id")
        )
        n_shingles = candidates.agg(F.sum("size")).first()[0] or 0
        distinct_texts = texts.select("node", "oddity", "text").distinct()
        return SegmentIndex(distinct_texts, n_shingles, self.shingler)

    def _contested(self) -> DataFrame:
        """Return the nodes that share enough segments with others to be match candidates.

        `oddity` is lowest for the most representative texts of a near-duplicate cluster.
        """
        n_shingles = self.nodes.agg(F.sum("size")).first()[0] or 0
        n_segments = 2 * n_shingles * (1 / self.threshold - 1)
        keyed_texts = self.texts.select(F.xxhash64("digest"), "text")
        is_guest = F.col("block") >= GUEST_SLOTS // 64
        n_shared = F.bit_count("mask")
        shared_counts = (
            build_slot_masks(
                find_shared_postings(keyed_texts, self.shingler.subsets, n_segments)
            )
            .groupBy("owner")
            .agg(
                F.sum(F.when(~is_guest, n_shared).otherwise(0)).alias("home_shared"),
                F.sum(F.when(is_guest, n_shared).otherwise(0)).alias("guest_shared"),
            )
        )
        return (
            self.nodes.join(
                shared_counts.hint("merge"), F.xxhash64("digest") == F.col("owner")
            )
            .filter("home_shared >= at_home OR guest_shared >= as_guest")
            .select(
                "node",
                "digest",
                "first_id",
                "size",
                (-F.col("home_shared")).alias("oddity"),
            )
        )


def _hash_text(text: str) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)
