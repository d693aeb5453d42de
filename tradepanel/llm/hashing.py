"""Vectorized 64-bit hashing of byte spans and token windows over a batch of texts."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB
GOLDEN_GAMMA = np.uint64(_INCREMENT)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_UINT64_MASK = 2**64 - 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def mix64_scalar(value: int) -> int:
    """Compute `mix64` for a single integer."""
    value = (value + _INCREMENT) & _UINT64_MASK
    value = (value ^ value >> 30) * _MULTIPLIERS[0] & _UINT64_MASK
    value = (value ^ value >> 27) * _MULTIPLIERS[1] & _UINT64_MASK
    return value ^ value >> 31


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_group_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]` span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    heads = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.astype(np.uint64) * GOLDEN_GAMMA)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids, chunk_ids = expand_group_indices(tail_counts)
    offsets = starts[long_spans][span_ids] + 8 * (chunk_ids + 1)
    tails = (
        uint64_view[offsets]
        & _LOW_BYTE_MASKS[np.minimum(ends[long_spans][span_ids] - offsets, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tails ^ mix64(chunk_ids)), counts_to_offsets(tail_counts)[:-1]
    )
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each sliding window of `window_size` token hashes by repeatedly doubling the span."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        span += step
    return hashes


def build_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of size `length` marking the positions covered by any [start, end) range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0
