"""Find periodic runs in a sequence via adjacent or overlapping maximal pairs (Abouelhoda et al. 2004; Brodal et al. 1999).

Two occurrences of a substring form a maximal pair if both their preceding and their following symbols differ. If the
distance between their starts is at most the substring length, they span an entire run with that period, so no further
extension is needed.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np

from arealis.llm.kernels.arrays import run_bounds

# Sorted start positions of the suffixes in an LCP interval, grouped by preceding symbol (their class).
PositionsByClass = dict[int, list[int]]


def find_periodic_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return sorted (start, smallest period, length) rows for runs spanning at least two periods and ``min_length``."""
    prev_symbols = np.append(-1, symbols[:-1])
    suffixes, lcp = _find_deep_subtrees(symbols, prev_symbols, (min_length + 1) // 2)
    periods: dict[tuple[int, int], int] = {}
    for start, distance, depth in _iter_touching_pairs(
        suffixes.tolist(), lcp.tolist(), prev_symbols.tolist()
    ):
        # Multiples of the smallest period report the same run, so keep the minimum.
        if (length := distance + depth) >= min_length:
            periods[start, length] = min(
                distance, periods.get((start, length), distance)
            )
    runs = sorted(
        (start, period, length) for (start, length), period in periods.items()
    )
    return np.array(runs, np.int64).reshape(-1, 3)


def _find_deep_subtrees(
    symbols: np.ndarray, prev_symbols: np.ndarray, min_depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Filter the suffix array to intervals that can contain a maximal pair of length at least ``min_depth``.

    Returns the remaining suffixes and each one's LCP with the next, which is 0 at the end of an interval. Intervals
    whose suffixes all share the same preceding symbol contain no maximal pair and are dropped.
    """
    ranks = _compute_prefix_ranks(symbols)
    suffixes = np.empty(len(symbols), np.int64)
    suffixes[ranks[-1][:-1] - 1] = np.arange(len(symbols))
    group_sizes = np.diff(
        run_bounds(ranks[min(min_depth.bit_length(), len(ranks)) - 1][suffixes])
    )
    suffixes = suffixes[np.repeat(group_sizes > 1, group_sizes)]

    lcp = np.zeros(len(suffixes), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp[:-1] += (
            rank[suffixes[:-1] + lcp[:-1]] == rank[suffixes[1:] + lcp[:-1]]
        ) << level
    lcp[lcp < min_depth] = 0

    interval_ids = np.cumsum(lcp == 0) - (lcp == 0)
    is_left_diverse = np.isin(
        interval_ids,
        interval_ids[:-1][
            (lcp[:-1] > 0) & (prev_symbols[suffixes[:-1]] != prev_symbols[suffixes[1:]])
        ],
    )
    return suffixes[is_left_diverse], lcp[is_left_diverse]


def _compute_prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank suffixes by prefix doubling, re-sorting only the ties in each round.

    Array ``k`` of the result holds the 1-based rank of each suffix by its first ``2 ** k`` symbols.
    """
    ranks = []
    rank = np.zeros(len(symbols) + 1, np.int32)
    tied = np.arange(len(symbols))
    rank_slots = np.arange(1, len(symbols) + 1)
    keys = symbols
    while len(tied) or not ranks:
        order = np.argsort(keys)
        tied = tied[order]
        bounds = run_bounds(keys[order])
        rank = rank.copy()
        group_sizes = np.diff(bounds)
        rank[tied] = np.repeat(rank_slots[bounds[:-1]], group_sizes)
        still_tied = np.flatnonzero(np.repeat(group_sizes > 1, group_sizes))
        tied = tied[still_tied]
        rank_slots = rank_slots[still_tied]
        keys = rank[tied].astype(np.int64) << 32 | rank[tied + (1 << len(ranks))]
        ranks.append(rank)
    return ranks


def _iter_touching_pairs(
    suffixes: list[int], lcp: list[int], prev_symbols: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, distance, match length) for each adjacent or overlapping maximal pair.

    Traverses the LCP intervals bottom-up. Each child is paired with its earlier siblings and then combined with them
    by small-to-large merging.
    """
    open_intervals: list[tuple[int, int, PositionsByClass]] = []
    for suffix, next_depth in zip(suffixes, lcp):
        size = 1
        classes = {prev_symbols[suffix]: [suffix]}
        while open_intervals and open_intervals[-1][0] >= next_depth:
            depth, sibling_size, sibling_classes = open_intervals.pop()
            smaller, classes = (
                (sibling_classes, classes)
                if sibling_size < size
                else (classes, sibling_classes)
            )
            yield from _iter_cross_class_pairs(smaller, classes, depth, prev_symbols)
            for symbol, positions in smaller.items():
                for position in positions:
                    insort(classes.setdefault(symbol, []), position)
            size += sibling_size
        if next_depth:
            open_intervals.append((next_depth, size, classes))


def _iter_cross_class_pairs(
    smaller: PositionsByClass,
    larger: PositionsByClass,
    depth: int,
    prev_symbols: list[int],
) -> Iterator[tuple[int, int, int]]:
    for symbol, positions in smaller.items():
        for position in positions:
            low = max(position - depth, 0)
            high = position + depth
            # When there are many classes, check only those that occur within the search window.
            for other_symbol in (
                larger
                if len(larger) <= depth
                else larger.keys() & prev_symbols[low : high + 1]
            ):
                if other_symbol != symbol:
                    candidates = larger[other_symbol]
                    for other_position in candidates[
                        bisect_left(candidates, low) : bisect_right(candidates, high)
                    ]:
                        yield min(position, other_position), abs(
                            position - other_position
                        ), depth
