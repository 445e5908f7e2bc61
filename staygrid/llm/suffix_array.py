"""Suffix array over word ids, with vectorized multi-pattern search.

Id 0 is a sentinel that never matches. Every sequence must end with one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from staygrid.llm.arrays import concat_ranges, slice_by_size, is_run_start

_OCCURRENCES_PER_BATCH = 1 << 20


def build_suffix_array(words: np.ndarray) -> np.ndarray:
    """Return all word positions, sorted by their suffix up to the next sentinel.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied.
    """
    num_words = len(words)
    suffixes = np.flatnonzero(words)
    # Sentinels keep these initial ranks, which are unique and lower than any word's rank.
    ranks = np.arange(num_words)
    tied = np.arange(len(suffixes))
    keys = words[suffixes].astype(np.int64)
    depth = 1
    while len(tied):
        key_order = np.argsort(keys)
        positions = suffixes[tied] = suffixes[tied[key_order]]
        is_first = is_run_start(keys[key_order])
        ranks[positions] = num_words + np.maximum.accumulate(
            np.where(is_first, tied, 0)
        )
        still_tied = ~(is_first & np.roll(is_first, -1))
        tied = tied[still_tied]
        positions = positions[still_tied]
        keys = ranks[positions] * (2 * num_words) + ranks[positions + depth]
        depth *= 2
    return suffixes


def _bisect(
    words: np.ndarray,
    suffixes: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    keys: np.ndarray,
) -> np.ndarray:
    """Return the first index in each suffix array range whose word is at least the search key (the lower bound)."""
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_below = words[suffixes[middle]] < keys[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
    return low


def _find_suffix_ranges(
    words: np.ndarray,
    suffixes: np.ndarray,
    queries: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range of suffixes that start with each pattern ``queries[start : start + length]``."""
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffixes))
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero((low < high) & (lengths > depth))
        keys = queries[starts[active] + depth]
        low[active] = _bisect(words[depth:], suffixes, low[active], high[active], keys)
        high[active] = _bisect(
            words[depth:], suffixes, low[active], high[active], keys + 1
        )
    return low, high


def find_maximal_matches(
    words: np.ndarray, queries: np.ndarray, starts: np.ndarray, min_lengths: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Find all query suffix matches that reach ``min_lengths`` and cannot be extended in either direction.

    ``starts`` holds the offsets of the query suffixes to search for. Yields batches of
    (position in ``words``, position in ``queries``, length).
    """
    suffixes = build_suffix_array(words)
    low, high = _find_suffix_ranges(words, suffixes, queries, starts, min_lengths)
    for batch in slice_by_size(high - low, _OCCURRENCES_PER_BATCH):
        counts = high[batch] - low[batch]
        word_pos = suffixes[concat_ranges(low[batch], counts)]
        query_pos = np.repeat(starts[batch], counts)
        is_start = (queries[query_pos - 1] == 0) | (
            queries[query_pos - 1] != words[word_pos - 1]
        )
        word_pos = word_pos[is_start]
        query_pos = query_pos[is_start]
        lengths = np.repeat(min_lengths[batch], counts)[is_start]

        active = np.arange(len(word_pos))
        while len(active):
            next_words = queries[query_pos[active] + lengths[active]]
            active = active[
                (next_words != 0)
                & (next_words == words[word_pos[active] + lengths[active]])
            ]
            lengths[active] += 1
        yield word_pos, query_pos, lengths
