"""Tokenize text into words delimited by ASCII whitespace."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tradepanel.llm.hashing import counts_to_offsets, hash_spans, expand_group_indices

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_visible(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Text i spans the word indices `first[i]:first[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, is_word_byte: Callable = is_visible) -> "Words":
        """Split texts on the bytes where `is_word_byte` is false. It must be false for a space."""
        data, offsets = to_utf8_buffer(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
        )
        boundaries = np.flatnonzero(np.diff(is_word_byte(data), prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, starts, ends, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word offset within that text of each `width`-word window."""
        return expand_group_indices(np.maximum(self.counts() - width + 1, 0))

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Join the words selected by `mask` with single spaces, returning one string per text."""
        # Words and separators are alternating elements of a single array backed by `data`.
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        buffers = [
            None,
            pa.py_buffer(boundaries.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        segments = pa.Array.from_buffers(pa.string(), len(boundaries) - 1, buffers)
        offsets = counts_to_offsets(mask)[self.first].astype(np.int32)
        word_lists = pa.ListArray.from_arrays(
            offsets, segments.take(2 * np.flatnonzero(mask))
        )
        return pc.binary_join(word_lists, " ")
