"""Bin packing over a histogram of lengths. Memory and runtime depend on the bin capacity, not the number of items."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A group of identical bins: `bins` is their count and `content` holds (length, copies per bin) pairs."""

    bins: int
    content: tuple[tuple[int, int], ...]

    @property
    def filled(self) -> int:
        return sum(length * copies for length, copies in self.content)


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack a length-to-count `histogram` by fixing dominating bins first, then applying best-fit decreasing."""
    fixed, remainder = fix_dominating_bins(histogram, capacity)
    return fixed + best_fit_decreasing(remainder, capacity)


def fix_dominating_bins(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Apply the Martello-Toth (1990) reduction, returning bins that belong to an optimal packing and the remaining items.

    A set of up to three items is fixed if it dominates every other feasible set containing a given one of its items.
    Removing items only eliminates alternatives, so the set is fixed as many times as the item counts allow.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    fixed: list[BinPattern] = []
    changed = True
    while changed:
        changed = False
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (partner_lengths := _find_dominating_set(counts, length, capacity))
                is not None
            ):
                content = Counter([length, *partner_lengths])
                num_bins = min(
                    int(counts[item_length]) // copies
                    for item_length, copies in content.items()
                )
                counts[list(content)] -= [
                    num_bins * copies for copies in content.values()
                ]
                fixed.append(BinPattern(num_bins, tuple(content.items())))
                changed = True
    return fixed, {
        length: int(counts[length]) for length in np.flatnonzero(counts).tolist()
    }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Pack items in decreasing length order, placing each in the fullest bin that can hold it.

    A bin that just received an item is also the best fit for the next of that length, so identical bins are filled in bulk.
    """

    def remaining_capacity(pattern: BinPattern) -> int:
        return capacity - pattern.filled

    patterns: list[BinPattern] = []
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            best_index = bisect_left(patterns, length, key=remaining_capacity)
            best_fit = (
                patterns.pop(best_index)
                if best_index < len(patterns)
                else BinPattern(count, ())
            )
            copies = min(count, remaining_capacity(best_fit) // length)
            num_bins = min(best_fit.bins, count // copies)
            count -= num_bins * copies
            insort(
                patterns,
                BinPattern(num_bins, (*best_fit.content, (length, copies))),
                key=remaining_capacity,
            )
            if best_fit.content and num_bins < best_fit.bins:
                insort(
                    patterns,
                    BinPattern(best_fit.bins - num_bins, best_fit.content),
                    key=remaining_capacity,
                )
    return patterns


def _find_dominating_set(
    counts: np.ndarray, length: int, capacity: int
) -> list[int] | None:
    """Return up to two lengths that are provably optimal to pack with an item of `length`, or None if there is no such set."""
    remaining_capacity = capacity - length
    available_counts = counts[: remaining_capacity + 1] - (
        np.arange(remaining_capacity + 1) == length
    )
    # The checks below need at most three items of each length.
    candidates = np.repeat(
        np.arange(remaining_capacity + 1), np.minimum(available_counts, 3)
    )
    max_items = np.searchsorted(
        np.cumsum(candidates[:3]), remaining_capacity, side="right"
    )
    if max_items == 0:
        return []
    longest = int(candidates[-1])
    if max_items == 1 or longest == remaining_capacity:
        return [longest]
    if max_items == 3:
        return None
    partner_indices = (
        np.searchsorted(candidates, remaining_capacity - candidates, side="right") - 1
    )
    has_partner = partner_indices > np.arange(len(candidates))
    shorter = candidates[has_partner]
    longer = candidates[partner_indices[has_partner]]
    if longest >= (shorter + longer).max():
        return [longest]
    # This pair dominates every other pair element-wise.
    return (
        [longest, int(shorter[-1])]
        if longest + shorter[-1] <= remaining_capacity
        else None
    )
