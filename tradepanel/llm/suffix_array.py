"""Find token sequences repeated across one host's pages using a suffix array."""

import numpy as np

from tradepanel.llm.hashing import find_run_starts, expand_group_indices


def sort_suffixes(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and, per entry, the first index with the same `depth`-token prefix.

    Uses prefix doubling: once suffixes are ranked by h tokens, their rank and the rank h tokens
    ahead order them by 2h. Only suffixes that are still tied are sorted again.
    """
    suffixes = np.argsort(tokens)
    rank = np.zeros(len(tokens) + depth, np.int64)
    active_idx = np.arange(len(tokens))
    keys = tokens[suffixes]
    prefix_len = 1
    while True:
        starts = find_run_starts(keys)
        sizes = np.diff(starts, append=len(keys))
        # Ranks start at 1, so that the end of the stream sorts before every token.
        rank[suffixes[active_idx]] = np.repeat(active_idx[starts] + 1, sizes)
        active_idx = active_idx[np.repeat(sizes > 1, sizes)]
        if prefix_len == depth or len(active_idx) == 0:
            return suffixes, rank[suffixes] - 1
        step = min(prefix_len, depth - prefix_len)
        tied = suffixes[active_idx]
        keys = rank[tied] * len(rank) + rank[tied + step]
        order = np.argsort(keys)
        suffixes[active_idx], keys, prefix_len = (
            tied[order],
            keys[order],
            prefix_len + step,
        )


def find_cross_page_repeats(
    tokens: np.ndarray, page_lengths: np.ndarray, ngram_size: int, min_pages: float
) -> np.ndarray:
    """Return one start position for each n-gram that occurs in at least `min_pages` pages.

    A repeat longer than `ngram_size` tokens is reported as its overlapping n-grams.
    """
    suffixes, interval = sort_suffixes(tokens, ngram_size)
    page_idx, positions = expand_group_indices(page_lengths)
    within_page = (positions + ngram_size <= page_lengths[page_idx])[suffixes]
    is_frequent = np.bincount(interval)[interval] >= min_pages
    suffixes = suffixes[within_page & is_frequent]
    interval = interval[within_page & is_frequent]
    page_intervals = np.unique(
        interval * len(page_lengths) + page_idx[suffixes]
    ) // len(page_lengths)
    n_pages = np.diff(find_run_starts(page_intervals), append=len(page_intervals))
    return suffixes[find_run_starts(interval)[n_pages >= min_pages]]
