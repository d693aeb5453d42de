"""Build word shingle sets and partition them into segments for the Jaccard join."""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradepanel.llm.hashing import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    find_run_starts,
    expand_group_indices,
    hash_windows,
)
from tradepanel.llm.postings import Postings
from tradepanel.llm.words import Words

PARITY_WORDS = 8
# Slot offset for a set's segments in its guest (next lower) size band.
GUEST_SLOTS = 2**30
_BAND_GROWTH = Fraction(8, 5)
_MAX_SET_SIZE = 2**31


def build_shingle_set(text: bytes, n: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ASCII-lowercased word n-grams. Fewer than `n` words form one shingle."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(n, len(words))))))


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts, stored as flat `hashes` with the `text` index of each."""

    text: np.ndarray
    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n: int) -> "ShingleSets":
        words = Words.of(pc.ascii_lower(texts))
        counts = words.counts()
        # Zero-pad non-empty texts that have fewer than n words.
        lengths = np.where(counts > 0, np.maximum(counts, n), 0)
        tokens = np.insert(
            words.hashes(), np.repeat(words.first[1:], lengths - counts), 0
        )
        text_idx, positions = expand_group_indices(np.maximum(lengths - n + 1, 0))
        hashes = hash_windows(tokens, n)[
            counts_to_offsets(lengths)[text_idx] + positions
        ]
        order = np.argsort(hashes + text_idx.astype(np.uint64) * GOLDEN_GAMMA)
        distinct_mask = np.zeros(len(order), bool)
        distinct_mask[order[find_run_starts(hashes[order], text_idx[order])]] = True
        text_idx = text_idx[distinct_mask]
        return cls(
            text_idx, hashes[distinct_mask], np.bincount(text_idx, minlength=len(texts))
        )

    def parities(self) -> np.ndarray:
        """Return a 512-bit sketch per set, marking the hash buckets with an odd shingle count.

        The Hamming distance between two sketches is a lower bound on the number of shingles in
        which their sets differ.
        """
        n_bits = 64 * PARITY_WORDS
        bit_indices = self.text * n_bits + (self.hashes % n_bits).astype(np.int64)
        is_odd = np.bincount(bit_indices, minlength=len(self.sizes) * n_bits) % 2 == 1
        return np.packbits(is_odd).view(np.int64).reshape(-1, PARITY_WORDS)


@dataclass(frozen=True)
class Segments:
    """Sets partitioned in one band each, with a `text`, `place` and `signature` per segment.

    A signature is a sum over the segment's shingle hashes, so subtracting one of `hashes` from the
    signature of its `segment` gives the signature of that segment without the shingle.
    """

    text: np.ndarray
    place: np.ndarray
    signature: np.ndarray
    segment: np.ndarray
    hashes: np.ndarray


class SizeBands:
    """Ranges of set sizes, each with its own hash partitioning of shingles into segments.

    Two sets are compared in the band of the smaller one. Each set is therefore assigned to its own
    (primary) band, and also to the next lower (guest) band if a match could be that small. A band
    has more segments than two matching sets can have differing shingles, so at least one segment
    is identical.
    """

    def __init__(self, threshold: Fraction):
        self.over = threshold.numerator
        self.under = threshold.denominator
        lower_bounds = [1]
        while lower_bounds[-1] < _MAX_SET_SIZE:
            lower_bounds.append(
                int(lower_bounds[-1] * max(_BAND_GROWTH, 1 / threshold)) + 1
            )
        self.lowest = np.array(lower_bounds[:-1])
        self.highest = np.array(lower_bounds[1:]) - 1
        # Extra segments allow a set to skip its empty and high-frequency ones.
        self.n_segments = self._differences(self.highest) * 9 // 8 + 3

    def band(self, sizes: np.ndarray, is_guest: bool) -> np.ndarray:
        """Return each set's primary or guest band, or -1 if it has none."""
        primary = np.searchsorted(self.lowest, sizes, "right") - 1
        if not is_guest:
            return primary
        min_match_size = -(-sizes * self.over // self.under)
        return np.where(
            (primary > 0) & (min_match_size < self.lowest[primary]), primary - 1, -1
        )

    def agreements(self, sizes: np.ndarray, is_guest: bool) -> np.ndarray:
        """Return the minimum number of segments each set shares with any match in that band."""
        band = self.band(sizes, is_guest)
        return self.n_segments[band] - self._differences(
            np.minimum(sizes, self.highest[band])
        )

    def divide(self, sets: ShingleSets, is_guest: bool) -> Segments:
        band = self.band(sets.sizes, is_guest)
        counts = np.where(band >= 0, self.n_segments[band], 0)
        text_idx, positions = expand_group_indices(counts)
        signature = mix64(band[text_idx] << 40 | positions)
        has_band = band[sets.text] >= 0
        set_idx = sets.text[has_band]
        hashes = sets.hashes[has_band]
        segment_idx = (
            counts_to_offsets(counts)[set_idx]
            + (hashes >> 16).astype(np.int64) % counts[set_idx]
        )
        np.add.at(signature, segment_idx, hashes)
        return Segments(text_idx, positions, signature, segment_idx, hashes)

    def _differences(self, smaller_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of two matching sets, given the smaller size."""
        return smaller_sizes * (self.under - self.over) // self.over


@dataclass(frozen=True)
class Shingler:
    """Executor-side functions that the Jaccard join applies to batches of texts."""

    n: int
    bands: SizeBands

    def profile(self, ids: pa.Array, digests: pa.Array, texts: pa.Array) -> list:
        """Return each set's size and minimum shared segment counts in its primary and guest bands."""
        sizes = ShingleSets.of(texts, self.n).sizes
        return [
            ids,
            digests,
            sizes,
            *(self.bands.agreements(sizes, is_guest) for is_guest in (False, True)),
        ]

    def subsets(self, owners: pa.Array, texts: pa.Array) -> Postings:
        """Return one posting per segment, keyed by its signature."""
        band_postings = [
            (
                segments.signature,
                owners.to_numpy()[segments.text],
                segments.place + is_guest * GUEST_SLOTS,
            )
            for is_guest, segments in self._divided(ShingleSets.of(texts, self.n))
        ]
        return tuple(map(np.concatenate, zip(*band_postings)))

    def deletions(self, texts: pa.Array) -> Postings:
        """Return postings for each segment's signature and its one-deletion variants.

        The owner is the original signature, so identical segments count as a single owner.
        """
        keys, owners = [], []
        for _, segments in self._divided(ShingleSets.of(texts, self.n)):
            full_signatures = segments.signature[segments.segment]
            keys += [segments.signature, full_signatures - segments.hashes]
            owners += [segments.signature, full_signatures]
        keys = np.concatenate(keys)
        return keys, np.concatenate(owners), np.zeros(len(keys), np.int32)

    def segments(
        self, nodes: pa.Array, oddity_scores: pa.Array, texts: pa.Array
    ) -> list:
        """Return one row per segment, with the number of probe units its set can skip.

        A set has two probe units per segment. It must use one more unit than the maximum number of
        shingles in which it can differ from a match.
        """
        sets = ShingleSets.of(texts, self.n)
        band_columns = []
        for is_guest, segments in self._divided(sets):
            n_segments = np.bincount(segments.text, minlength=len(texts))
            spare_units = n_segments + self.bands.agreements(sets.sizes, is_guest) - 1
            set_columns = (
                nodes.to_numpy(),
                oddity_scores.to_numpy(),
                np.full(len(texts), is_guest),
                spare_units,
            )
            band_columns.append(
                [
                    *(values[segments.text] for values in set_columns),
                    segments.signature.view(np.int64),
                ]
            )
        return list(map(np.concatenate, zip(*band_columns)))

    def shingles(self, nodes: pa.Array, texts: pa.Array) -> Postings:
        """Return one posting per shingle in each set."""
        sets = ShingleSets.of(texts, self.n)
        return (
            sets.hashes,
            nodes.to_numpy()[sets.text],
            expand_group_indices(sets.sizes)[1],
        )

    def sketches(self, nodes: pa.Array, texts: pa.Array) -> list:
        """Return each set's size and parity sketch."""
        sets = ShingleSets.of(texts, self.n)
        return [nodes, sets.sizes, list(sets.parities())]

    def verify(
        self, a: pa.Array, b: pa.Array, a_texts: pa.Array, b_texts: pa.Array
    ) -> list:
        """Return the pairs that meet the Jaccard threshold, comparing words rather than hashes."""
        intersection_sizes, union_sizes = np.zeros((2, len(a)), np.int64)
        for row, texts in enumerate(zip(a_texts.to_pylist(), b_texts.to_pylist())):
            a_shingles, b_shingles = (build_shingle_set(text, self.n) for text in texts)
            intersection_sizes[row] = len(a_shingles & b_shingles)
            union_sizes[row] = (
                len(a_shingles) + len(b_shingles) - intersection_sizes[row]
            )
        is_match = (
            intersection_sizes * self.bands.under >= union_sizes * self.bands.over
        )
        return [
            a.filter(is_match),
            b.filter(is_match),
            intersection_sizes[is_match] / union_sizes[is_match],
        ]

    def _divided(self, sets: ShingleSets) -> list[tuple[bool, Segments]]:
        return [
            (is_guest, self.bands.divide(sets, is_guest)) for is_guest in (False, True)
        ]
