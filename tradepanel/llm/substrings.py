"""Remove long duplicate substrings from a corpus.

A difference cover is a set of residues whose pairwise differences include every residue modulo a
period. For any two positions, some shift smaller than the period moves both onto the cover
(Burkhardt and Karkkainen, 2003). With a period of 21, two identical 35-word windows therefore
contain identical 15-word anchors, and only 5 of every 21 positions need to be hashed and shuffled.

Duplicate anchors are then extended. Comparing their occurrences pairwise would be quadratic for a
frequent substring, so the full windows around each occurrence are hashed and matched instead.
"""

from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.frames import (
    add_columns,
    pack_columns,
    checkpoint_and_clean_shuffle,
    unpack_columns,
)
from tradepanel.llm.hashing import build_coverage_mask, counts_to_offsets, hash_windows
from tradepanel.llm.postings import (
    Postings,
    find_shared_postings,
    build_slot_sets,
    unpack_slots,
)
from tradepanel.llm.words import Words

MAX_PERIOD = 31
_BYTES_PER_WORD = 5


def find_difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover all residues modulo `period`."""
    for n_nonzero in count():
        for residues in combinations(range(1, period), n_nonzero):
            cover = (0, *residues)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return cover


def remove_repeats(
    docs: DataFrame, window: int = 35, period: int = 21, text_col: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_removed` and `kept_text`, the remaining words joined by spaces.

    A word is removed if it belongs to a sequence of `window` words that also occurs elsewhere in
    the input, including in the same text. All occurrences are removed, so no tie-breaking is
    needed, and duplicate rows count as separate occurrences. `period` affects only performance.
    Null or empty texts have no words, long texts are not truncated, and empty input returns an
    empty result. Other columns are preserved. Texts and windows are compared by 64-bit hashes.
    """
    if not 1 <= period <= min(window, MAX_PERIOD):
        raise ValueError(
            f"The period must be from 1 to the window's length, and to {MAX_PERIOD}"
        )
    scheme = _DifferenceCoverScheme(window, period, find_difference_cover(period))
    packed = pack_columns(docs, owner=F.xxhash64(text_col))
    texts = packed.select("owner", F.col("row")[text_col].alias("text"))
    # Identical texts share an `owner` hash, so they are counted here rather than matched by anchor.
    text_counts = checkpoint_and_clean_shuffle(
        texts.groupBy("owner", F.octet_length("text").alias("bytes")).count()
    )
    estimated_words = (
        text_counts.agg(F.sum("bytes")).first()[0] or 0
    ) / _BYTES_PER_WORD

    anchors = checkpoint_and_clean_shuffle(
        build_slot_sets(
            find_shared_postings(
                texts, scheme.anchors, estimated_words * scheme.density
            )
        )
    )
    n_anchors = (
        anchors.select(F.inline("slots")).agg(F.sum(F.bit_count("mask"))).first()[0]
        or 0
    )
    texts_with_anchors = texts.join(anchors.hint("merge"), "owner")
    duplicate_windows = build_slot_sets(
        find_shared_postings(
            texts_with_anchors, scheme.extensions, n_anchors / scheme.density
        )
    )

    duplicate_texts = text_counts.filter(F.col("count") > 1).select(
        "owner", F.lit(True).alias("copied")
    )
    duplicates = checkpoint_and_clean_shuffle(
        duplicate_windows.join(duplicate_texts.hint("merge"), "owner", "full")
    )
    deduplicated = add_columns(
        packed.join(duplicates.hint("merge"), "owner", "left"),
        [F.col("row")[text_col], F.col("slots"), F.col("copied").isNotNull()],
        scheme.remove,
        "n_words long, n_removed long, kept_text string",
    )
    return unpack_columns(deduplicated, "n_words", "n_removed", "kept_text")


@dataclass(frozen=True)
class _DifferenceCoverScheme:
    window: int
    period: int
    cover: tuple[int, ...]

    @property
    def density(self) -> float:
        return len(self.cover) / self.period

    def anchors(self, owners: pa.Array, texts: pa.Array) -> Postings:
        """Return postings for the anchors: short windows that start on the difference cover."""
        words = Words.of(texts)
        width = self.window - self.period + 1
        text_idx, positions = words.windows(width)
        on_cover = np.isin(np.arange(self.period), self.cover)[positions % self.period]
        return _build_postings(
            words, width, owners, text_idx[on_cover], positions[on_cover]
        )

    def extensions(
        self, owners: pa.Array, texts: pa.Array, anchors: pa.Array
    ) -> Postings:
        """Return postings for the full windows that contain a duplicate anchor."""
        words = Words.of(texts)
        text_idx, positions = unpack_slots(anchors)
        word_idx = words.first[text_idx] + positions
        near_anchor = build_coverage_mask(
            word_idx - np.minimum(positions, self.period - 1),
            word_idx + 1,
            len(words.starts),
        )
        text_idx, positions = words.windows(self.window)
        has_anchor = near_anchor[words.first[text_idx] + positions]
        return _build_postings(
            words, self.window, owners, text_idx[has_anchor], positions[has_anchor]
        )

    def remove(
        self, texts: pa.Array, duplicate_slots: pa.Array, is_duplicate: pa.Array
    ) -> list:
        words = Words.of(texts)
        counts = words.counts()
        text_idx, positions = unpack_slots(duplicate_slots)
        word_idx = words.first[text_idx] + positions
        removed = build_coverage_mask(
            word_idx, word_idx + self.window, len(words.starts)
        )
        removed |= np.repeat(np.asarray(is_duplicate) & (counts >= self.window), counts)
        return [
            counts,
            np.diff(counts_to_offsets(removed)[words.first]),
            words.joined(~removed),
        ]


def _build_postings(
    words: Words,
    width: int,
    owners: pa.Array,
    text_idx: np.ndarray,
    positions: np.ndarray,
) -> Postings:
    keys = hash_windows(words.hashes(), width)[words.first[text_idx] + positions]
    return keys, owners.to_numpy()[text_idx], positions
