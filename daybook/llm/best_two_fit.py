"""Best-two-fit bin packing on a histogram of lengths.

See Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm" (1991). Items of equal length are
interchangeable, so each bin pattern is computed once and reused for as long as the algorithm would select it again.
Time and memory therefore depend on the bin capacity, not on the number of items.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np


def generate_packing_patterns(histogram: np.ndarray) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (item counts by length) with the number of bins that use it.

    ``histogram[n]`` counts the items of length ``n``, from 0 to the bin capacity. ``histogram[0]`` must be 0.
    """
    unpacked = histogram.astype(np.int64)
    while lengths := np.flatnonzero(unpacked).tolist():
        greedy_pattern, free_space = _fill_greedily(unpacked, lengths)
        pattern = _swap_smallest(greedy_pattern, free_space, unpacked)
        required = greedy_pattern | pattern
        n_bins = 1 + min(
            (int(unpacked[length]) - required[length]) // count
            for length, count in pattern.items()
        )
        for length, count in pattern.items():
            unpacked[length] -= count * n_bins
        yield pattern, n_bins


def _fill_greedily(unpacked: np.ndarray, lengths: list[int]) -> tuple[Counter, int]:
    """Fill a bin by repeatedly adding the longest item that fits. Return its pattern and free space."""
    pattern = Counter()
    free_space = len(unpacked) - 1
    index = len(lengths)
    while (index := bisect_right(lengths, free_space, hi=index) - 1) >= 0:
        length = lengths[index]
        pattern[length] = min(int(unpacked[length]), free_space // length)
        free_space -= pattern[length] * length
    return pattern, free_space


def _swap_smallest(pattern: Counter, free_space: int, unpacked: np.ndarray) -> Counter:
    """Replace the smallest item with the best-fitting pair of unpacked items, if that leaves less free space.

    Ties go to the most balanced pair, which saves very short items for later bins. Single-item bins are unchanged.
    """
    if free_space == 0 or pattern.total() == 1:
        return pattern
    smallest = min(pattern)
    remaining = unpacked.copy()
    remaining[list(pattern)] -= list(pattern.values())
    shorter = np.flatnonzero(remaining)
    longer_idx = (
        np.searchsorted(shorter, free_space + smallest - shorter, side="right") - 1
    )
    longer = shorter[longer_idx]
    is_valid_pair = (longer_idx >= 0) & (
        (longer > shorter) | ((longer == shorter) & (remaining[shorter] > 1))
    )
    totals = np.where(is_valid_pair, shorter + longer, 0)
    if totals.max(initial=0) <= smallest:
        return pattern
    best_idx = np.flatnonzero(totals == totals.max())[-1]
    return (
        pattern
        - Counter([smallest])
        + Counter([int(shorter[best_idx]), int(longer[best_idx])])
    )
