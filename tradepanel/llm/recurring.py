"""Detect boilerplate passages that recur around several articles on the same host.

Detection does not depend on the fraction of the host's pages that contain a passage. A passage is
a whole block or a long token window. The number of passages grows with the host, so they are
counted as rows and returned per page, never collected per host.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.frames import checkpoint_and_clean_shuffle
from tradepanel.llm.hashing import (
    build_coverage_mask,
    mix64,
    counts_to_offsets,
    expand_group_indices,
    hash_windows,
)
from tradepanel.operators.joins import with_join_hint


class Passages(NamedTuple):
    """Hashes and token ranges of one page's passages, with whole blocks listed first."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    n_tokens: int

    @classmethod
    def of(
        cls, tokens: np.ndarray, block_sizes: np.ndarray, window_size: int
    ) -> "Passages":
        """Build a passage for every block and every sliding window of `window_size` tokens."""
        offsets, (_, positions) = counts_to_offsets(block_sizes), expand_group_indices(
            block_sizes
        )
        block_hashes = np.add.reduceat(
            mix64(tokens + positions.astype(np.uint64)), offsets[:-1]
        )
        window_hashes = hash_windows(tokens, window_size)
        window_starts = np.arange(len(window_hashes))
        starts = np.append(offsets[:-1], window_starts)
        ends = np.append(offsets[1:], window_starts + window_size)
        return cls(
            np.append(block_hashes, window_hashes).view(np.int64),
            starts,
            ends,
            len(tokens),
        )

    def touching(self, token_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the passages that contain at least one flagged token."""
        prefix_sums = counts_to_offsets(token_mask)
        return prefix_sums[self.ends] > prefix_sums[self.starts]

    def coverage(self, selected: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens covered by at least one selected passage."""
        return build_coverage_mask(
            self.starts[selected], self.ends[selected], self.n_tokens
        )


def find_passages_around_articles(
    pages: DataFrame,
    locate_articles: Callable[[DataFrame], DataFrame],
    min_articles: int,
) -> DataFrame:
    """Return, per `host` and `page`, the `passages` around at least `min_articles` host articles.

    `pages` holds each page's candidate `passages` and the hashes of its visible `stream` and its
    `article`. A null article has not been located yet: `locate_articles` receives those pages with
    their repeated `passages` and per-passage `n_pages`, and returns the article and the passages
    surrounding it.
    """
    passages = _explode_passages(checkpoint_and_clean_shuffle(pages.distinct()))
    frequent = _find_frequent_passages(passages, "stream", min_articles)
    occurrences = checkpoint_and_clean_shuffle(
        passages.join(frequent, ["host", "passage"])
    )
    unresolved_pages = (
        occurrences.filter("article IS NULL")
        .groupBy("host", "page")
        .agg(F.sort_array(F.collect_list(F.struct("passage", "count"))).alias("found"))
        .selectExpr(
            "host", "page", "found.passage AS passages", "found.count AS n_pages"
        )
    )
    located = _explode_passages(
        locate_articles(with_join_hint(checkpoint_and_clean_shuffle(unresolved_pages)))
    )
    surrounding = (
        occurrences.filter("article IS NOT NULL")
        .select(*located.columns)
        .union(located)
    )
    recurring = occurrences.join(
        _find_frequent_passages(surrounding, "article", min_articles),
        ["host", "passage"],
    )
    return checkpoint_and_clean_shuffle(
        recurring.groupBy("host", "page").agg(
            F.collect_set("passage").alias("passages")
        )
    )


def _explode_passages(pages: DataFrame) -> DataFrame:
    return pages.withColumn("passage", F.explode("passages")).drop("passages")


def _find_frequent_passages(
    passages: DataFrame, distinct_col: str, min_count: int
) -> DataFrame:
    """Count distinct `distinct_col` values per host and passage, keeping `count` >= `min_count`."""
    counts = passages.groupBy("host", "passage").agg(
        F.count_distinct(distinct_col).alias("count")
    )
    return with_join_hint(
        checkpoint_and_clean_shuffle(counts.filter(F.col("count") >= min_count))
    )
