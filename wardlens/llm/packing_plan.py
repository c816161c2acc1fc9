"""Bin packing on a histogram of lengths: dominance reduction, then best-fit decreasing.

Items of the same length are interchangeable, so each step places them in bulk. Running time and
plan size depend only on the capacity, not on the number of items.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin
packing problem" (1990). A feasible set A dominates a set B if B can be partitioned into groups
that each fit within a distinct item of A. If a set dominates all other feasible sets containing
its longest item, some optimal packing has it as a bin.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class Run(NamedTuple):
    """An assignment of same-length items with consecutive ranks to consecutive sequences.

    Covers ``items`` items from ``first_rank``. Starting at ``first_sequence``, each sequence takes
    ``per_sequence`` of them, placed contiguously from ``offset``.
    """

    length: int
    first_rank: int
    items: int
    first_sequence: int
    per_sequence: int
    offset: int
    by_dominance: bool


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Run]:
    """Build a packing plan from the item count for each length from 1 to ``capacity``."""
    builder = _PlanBuilder(histogram, capacity)
    builder.fix_dominant_sets()
    builder.best_fit_the_rest()
    return builder.runs


class _UnplacedItems:
    """A multiset of the lengths of items not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = dict(histogram)
        self.lengths = sorted(length for length, count in histogram.items() if count)

    def change(self, length: int, delta: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += delta
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]

    def shortest(self, count: int, above: int = 0) -> list[int]:
        """Return up to ``count`` of the shortest item lengths greater than ``above``."""
        indices = range(bisect_right(self.lengths, above), len(self.lengths))
        return list(islice(self._items(indices, count), count))

    def longest(self, count: int, max_length: int) -> list[int]:
        """Return up to ``count`` of the longest item lengths not exceeding ``max_length``."""
        indices = reversed(range(bisect_right(self.lengths, max_length)))
        return list(islice(self._items(indices, count), count))

    def partner(self, length: int, free_space: int) -> int:
        """Return the longest other item that fits in ``free_space`` alongside ``length``, or 0."""
        candidates = self.longest(2, free_space - length)
        if length in candidates:
            candidates.remove(length)
        return candidates[0] if candidates else 0

    def _items(self, indices: Iterator[int], max_per_length: int) -> Iterator[int]:
        for i in indices:
            length = self.lengths[i]
            yield from repeat(length, min(self.counts[length], max_per_length))


def _find_dominant_fill(unplaced: _UnplacedItems, free_space: int) -> list[int] | None:
    """Return up to two items that dominate all other fills of ``free_space``; None if unproven."""
    best_single = unplaced.longest(1, free_space)
    if not best_single or best_single[0] == free_space:
        return best_single
    shortest = unplaced.shortest(3)
    if len(shortest) < 2 or sum(shortest[:2]) > free_space:
        return best_single
    if len(shortest) == 3 and sum(shortest) <= free_space:
        return None

    # No three items fit, so the longest item only needs to be compared with pairs.
    longest = best_single[0]
    if second := unplaced.partner(longest, free_space):
        competing_pair = unplaced.shortest(2, above=second)
        return (
            [longest, second]
            if len(competing_pair) < 2 or sum(competing_pair) > free_space
            else None
        )
    for shorter in unplaced.lengths[: bisect_right(unplaced.lengths, free_space // 2)]:
        if shorter + unplaced.partner(shorter, free_space) > longest:
            return None
    return best_single


class _PlanBuilder:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.histogram = histogram
        self.capacity = capacity
        self.stock = _UnplacedItems(histogram)
        self.runs: list[Run] = []
        self.sequences = 0

    def fix_dominant_sets(self) -> None:
        """Close a bin for each dominant set, repeating since removing items may reveal more."""
        prev_sequences = None
        while prev_sequences != self.sequences:
            prev_sequences = self.sequences
            for length in self.stock.lengths[::-1]:
                while self.stock.counts[length] and self._fix_around(length):
                    pass

    def best_fit_the_rest(self) -> None:
        """Place each remaining item, longest first, in the fullest sequence that can hold it."""
        # Sequences with an identical layout share one entry: (free space, first sequence, count).
        open_bins: list[tuple[int, int, int]] = []
        while self.stock.lengths:
            length = self.stock.lengths[-1]
            remaining = self.stock.counts[length]
            best_fit_idx = bisect_left(open_bins, (length,))
            if best_fit_idx < len(open_bins):
                free_space, first_sequence, count = open_bins.pop(best_fit_idx)
            else:
                free_space = self.capacity
                first_sequence = self.sequences
                count = max(remaining // (free_space // length), 1)
                self.sequences += count
            per_sequence = min(free_space // length, remaining)
            num_used = min(count, remaining // per_sequence)
            self._place(
                length,
                first_sequence,
                num_used,
                per_sequence,
                self.capacity - free_space,
                by_dominance=False,
            )
            insort(
                open_bins,
                (free_space - per_sequence * length, first_sequence, num_used),
            )
            if num_used < count:
                insort(
                    open_bins, (free_space, first_sequence + num_used, count - num_used)
                )

    def _fix_around(self, length: int) -> bool:
        self.stock.change(length, -1)
        dominant_fill = _find_dominant_fill(self.stock, self.capacity - length)
        self.stock.change(length, 1)
        if dominant_fill is None:
            return False
        # Removing items only eliminates alternatives, so the set stays dominant until it runs out.
        members = [length, *dominant_fill]
        num_sequences = min(
            self.stock.counts[member] // members.count(member) for member in members
        )
        for i, member in enumerate(members):
            self._place(
                member,
                self.sequences,
                num_sequences,
                1,
                sum(members[:i]),
                by_dominance=True,
            )
        self.sequences += num_sequences
        return True

    def _place(
        self,
        length: int,
        first_sequence: int,
        num_sequences: int,
        per_sequence: int,
        offset: int,
        by_dominance: bool,
    ) -> None:
        first_rank = self.histogram[length] - self.stock.counts[length]
        self.runs.append(
            Run(
                length,
                first_rank,
                num_sequences * per_sequence,
                first_sequence,
                per_sequence,
                offset,
                by_dominance,
            )
        )
        self.stock.change(length, -num_sequences * per_sequence)
