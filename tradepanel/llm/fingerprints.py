"""Similarity digests built from a text's statistically improbable byte windows.

Based on Roussev, "Data Fingerprinting with Similarity Digests" (2010). Each byte window is ranked
by the rarity of its entropy. A window that is the rarest in enough overlapping neighborhoods is
selected as a feature. Selection depends only on nearby bytes, so it is robust to edits elsewhere.
Features are inserted into a sequence of small Bloom filters, and digests are compared by bit
overlap.
"""

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradepanel.llm.frames import add_columns
from tradepanel.llm.hashing import (
    mix64,
    counts_to_offsets,
    find_run_starts,
    hash_spans,
    expand_group_indices,
)
from tradepanel.llm.words import to_utf8_buffer

_ADDRESS_BITS = 11
_FILTER_BITS = 2**_ADDRESS_BITS
_FILTER_BYTES = _FILTER_BITS // 8
_BITS_PER_FEATURE = 5
_FEATURES_PER_FILTER = 160

# Entropy is normalized to 0-1000, where 1000 is the maximum possible for a window.
_MAX_ENTROPY_LEVEL = 1000
_FRACTION_BITS = 16
_UNUSABLE_RANK = _MAX_ENTROPY_LEVEL + 1
# Bit overlap up to this many standard deviations above the chance level is treated as noise.
_NOISE_STD_DEVS = 3
_BLOCK_BYTES = 2**17


@dataclass(frozen=True)
class DigestSettings:
    """Feature selection settings. Digests are comparable only if built with the same settings.

    A feature is a `window`-byte span that is the rarest in at least `min_popularity` of the
    `window` neighborhoods containing it. Prose entropy has a bell-shaped distribution centered on
    `usual_entropy`, so rarity increases with distance from that value. Windows below `min_entropy`,
    such as separator lines and padding, are uninformative and never selected.
    """

    window: int = 32
    min_popularity: int = 8
    usual_entropy: int = 720
    min_entropy: int = 100

    def __post_init__(self):
        if not (2 <= self.window <= 255 and 1 <= self.min_popularity <= self.window):
            raise ValueError(
                "Need 2 <= window <= 255 and 1 <= min_popularity <= window"
            )


def add_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    versions: Mapping[str, Column] | None = None,
    settings: DigestSettings = DigestSettings(),
) -> DataFrame:
    """Add a `fingerprint` column with the Base64-encoded digest of each row's full text.

    `versions` maps names to alternative texts for the same row. Each NAME adds `NAME_fingerprint`
    and `near_NAME`, its similarity to the main text. Null is treated as an empty string. A text
    too short or too uniform to have features is hashed as a single feature, so it matches only
    exact duplicates. Ties between windows go to the leftmost, so fingerprints are deterministic.
    Empty input produces an empty result, and other columns are passed through.
    """
    versions = versions or {}

    def compute_batch(*texts: pa.Array) -> list[list]:
        dict_array = pa.concat_arrays(texts).fill_null("").dictionary_encode()
        digests = _compute_digests(dict_array.dictionary, settings)
        encoded = [base64.b64encode(digest).decode() for digest in digests]
        text_indices, *version_indices = (
            dict_array.indices.to_numpy().reshape(len(texts), -1).tolist()
        )
        results = [[encoded[i] for i in text_indices]]
        for indices in version_indices:
            results.append([encoded[i] for i in indices])
            results.append(
                [
                    _compute_similarity(digests[i], digests[j])
                    for i, j in zip(text_indices, indices)
                ]
            )
        return results

    version_ddl = "".join(
        f", {name}_fingerprint string, near_{name} double" for name in versions
    )
    inputs = [F.col(text_col), *versions.values()]
    return add_columns(docs, inputs, compute_batch, f"fingerprint string{version_ddl}")


def compare_fingerprints(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Add `likeness`, the similarity of two fingerprint columns, or null if either is null.

    The score ranges from 0 to 1 and estimates the containment of the shorter text in the longer.
    """

    def compute_batch(*columns: pa.Array) -> list[list]:
        rows = zip(*(column.to_pylist() for column in columns))
        return [
            [
                (
                    None
                    if None in row
                    else _compute_similarity(*map(base64.b64decode, row))
                )
                for row in rows
            ]
        ]

    return add_columns(
        pairs, [F.col(left_col), F.col(right_col)], compute_batch, "likeness double"
    )


def compute_entropy_levels(data: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the entropy of each sliding window over `data`, scaled to 0-1000.

    Sliding by one byte changes only two terms in the sum of count * log(count). The terms are
    fixed-point integers, so the running sum is exact and independent of the window's position.
    """
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, window_size):
        matches = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += matches
        matches_after[:-distance] += matches
    counts = np.arange(window_size + 1)
    terms = counts * np.log(np.maximum(counts, 1))
    increments = np.diff(
        np.rint(terms / terms[-1] * (_MAX_ENTROPY_LEVEL << _FRACTION_BITS))
    ).astype(np.int32)
    deltas = increments.take(matches_before)
    deltas[window_size:] -= increments.take(matches_after[:-window_size])
    return _MAX_ENTROPY_LEVEL - (
        np.cumsum(deltas, dtype=np.int32)[window_size - 1 :] >> _FRACTION_BITS
    )


def _find_feature_starts(
    data: np.ndarray, offsets: np.ndarray, settings: DigestSettings
) -> np.ndarray:
    """Return feature start offsets. Blocks overlap so their boundaries do not affect selection."""
    window_size = settings.window
    overlap = settings.window - 1
    levels = np.arange(_MAX_ENTROPY_LEVEL + 1, dtype=np.int32)
    rank_by_level = _MAX_ENTROPY_LEVEL - np.abs(levels - settings.usual_entropy)
    rank_by_level[levels < settings.min_entropy] = _UNUSABLE_RANK
    position_bits = (_BLOCK_BYTES + 2 * overlap).bit_length()
    padded = np.pad(data, (overlap, 2 * overlap))
    out_of_bounds = np.zeros(len(padded), bool)
    out_of_bounds[offsets[:, None] + np.arange(overlap)] = True
    out_of_bounds[overlap + len(data) :] = True
    feature_starts = [np.empty(0, np.int64)]
    for start in range(0, len(data), _BLOCK_BYTES):
        block = padded[start : start + _BLOCK_BYTES + 3 * overlap]
        ranks = rank_by_level.take(compute_entropy_levels(block, window_size))
        ranks[out_of_bounds[start : start + len(ranks)]] = _UNUSABLE_RANK
        rolling_min = ranks << position_bits | np.arange(len(ranks), dtype=np.int32)
        span = 1
        while span < window_size:
            step = min(span, window_size - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step
        run_starts = find_run_starts(rolling_min)
        selected = rolling_min[
            run_starts[
                np.diff(run_starts, append=len(rolling_min)) >= settings.min_popularity
            ]
        ]
        positions = (
            selected[selected >> position_bits != _UNUSABLE_RANK] % 2**position_bits
            - overlap
        )
        feature_starts.append(
            positions[(positions >= 0) & (positions < _BLOCK_BYTES)].astype(np.int64)
            + start
        )
    return np.concatenate(feature_starts)


def _compute_digests(texts: pa.Array, settings: DigestSettings) -> list[bytes]:
    data, offsets = to_utf8_buffer(texts)
    starts = _find_feature_starts(data, offsets, settings)
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    featureless_ids = np.flatnonzero(np.bincount(text_ids, minlength=len(texts)) == 0)
    ends = np.concatenate([starts + settings.window, offsets[featureless_ids + 1]])
    features = hash_spans(
        data, np.concatenate([starts, offsets[featureless_ids]]), ends
    )
    text_ids = np.concatenate([text_ids, featureless_ids])
    unique_indices = np.unique(features ^ mix64(text_ids), return_index=True)[1]
    unique_indices = unique_indices[
        np.lexsort((unique_indices, text_ids[unique_indices]))
    ]
    counts = np.bincount(text_ids[unique_indices])
    # Distribute each text's features evenly so that its last filter is never nearly empty.
    n_filters = -(-counts // _FEATURES_PER_FILTER)
    filter_offsets = counts_to_offsets(n_filters)
    text_ids, positions = expand_group_indices(counts)
    filter_ids = (
        filter_offsets[text_ids] + positions * n_filters[text_ids] // counts[text_ids]
    )
    bits = np.zeros((filter_offsets[-1], _FILTER_BITS), bool)
    for i in range(_BITS_PER_FEATURE):
        bits[
            filter_ids, (features[unique_indices] >> i * _ADDRESS_BITS) % _FILTER_BITS
        ] = True
    packed = np.packbits(bits, axis=1)
    return [packed[start:end].tobytes() for start, end in pairwise(filter_offsets)]


def _compute_similarity(left: bytes, right: bytes) -> float:
    """Score each filter of the digest with fewer set bits against its best match in the other.

    Edits shift filter boundaries, so candidates include single filters and unions of adjacent pairs.
    """
    if left == right:
        return 1.0
    smaller, larger = sorted(
        map(_split_bloom_filters, (left, right)),
        key=lambda filters: (_count_set_bits(filters), filters),
    )
    candidates = larger + [first | second for first, second in pairwise(larger)]
    overlap = sum(
        max(_compute_adjusted_overlap(query, candidate) for candidate in candidates)
        for query in smaller
    )
    return overlap / max(_count_set_bits(smaller), 1)


def _split_bloom_filters(digest: bytes) -> list[int]:
    starts = range(0, len(digest), _FILTER_BYTES)
    return [int.from_bytes(digest[start : start + _FILTER_BYTES]) for start in starts]


def _count_set_bits(filters: list[int]) -> int:
    return sum(map(int.bit_count, filters))


def _compute_adjusted_overlap(query: int, candidate: int) -> float:
    """Count the bits set in both Bloom filters, rescaled so that chance overlap scores 0."""
    n_bits = query.bit_count()
    fill_ratio = candidate.bit_count() / _FILTER_BITS
    noise_floor = (
        n_bits * fill_ratio
        + _NOISE_STD_DEVS * (n_bits * fill_ratio * (1 - fill_ratio)) ** 0.5
    )
    excess = (query & candidate).bit_count() - noise_floor
    return n_bits * (excess / (n_bits - noise_floor)) if excess > 0 else 0.0
