"""Bin packing of sequences into context windows using Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from typing import NamedTuple

# Number of pairwise rebalancing attempts for an overfull window before more windows are added.
REBALANCE_PARTNERS = 12


class Span(NamedTuple):
    """A contiguous slice of one item, where ``item`` is its index in the list of lengths."""

    item: int
    start: int
    length: int


def partition_items(lengths: Sequence[int], n_subsets: int) -> list[list[int]]:
    """Split the items into at most ``n_subsets`` subsets of near-equal total length.

    Each item starts as a partial partition with one non-empty subset. The two most imbalanced
    partitions are merged, pairing the heaviest subsets of one with the lightest of the other, until
    one is left. Partitions are heaps of non-empty subsets, so a merge scales with the smaller one.
    """
    queue = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, partition_id, max_load, subsets = heapq.heappop(queue)
        _, _, other_max_load, other_subsets = heapq.heappop(queue)
        if len(other_subsets) > len(subsets):
            max_load, subsets, other_subsets = other_max_load, other_subsets, subsets
        n_empty = min(len(other_subsets), n_subsets - len(subsets))
        lightest = [(0, [])] * n_empty + [
            heapq.heappop(subsets) for _ in other_subsets[n_empty:]
        ]
        for (load, items), (other_load, other_items) in zip(
            sorted(other_subsets, reverse=True), lightest
        ):
            heapq.heappush(subsets, (load + other_load, items + other_items))
            max_load = max(max_load, load + other_load)
        imbalance = max_load - (subsets[0][0] if len(subsets) == n_subsets else 0)
        heapq.heappush(queue, (-imbalance, partition_id, max_load, subsets))
    return sorted(sorted(items) for *_, subsets in queue for _, items in subsets)


def rebalance_overfull(
    subsets: list[list[int]], lengths: Sequence[int], capacity: int
) -> list[list[int]]:
    """Repartition pairs of overfull and underfull subsets wherever that reduces their imbalance.

    One pass of ``partition_items`` leaves loads that differ by about one short item, which would
    become padding. Two subsets with opposite imbalances can usually be split far more evenly.
    """

    def with_load(items: list[int]) -> tuple[int, list[int]]:
        return sum(lengths[item] for item in items), items

    bins = sorted(map(with_load, subsets))
    for attempt in range(REBALANCE_PARTNERS):
        n_underfull = sum(load < capacity for load, _ in bins)
        n_overfull = sum(load > capacity for load, _ in bins)
        for rank in range(min(n_underfull, n_overfull)):
            overfull_idx = -1 - (rank + attempt) % n_overfull
            underfull_idx = rank
            combined = bins[overfull_idx][1] + bins[underfull_idx][1]
            halves = partition_items([lengths[item] for item in combined], 2)
            lighter, heavier = sorted(
                with_load([combined[i] for i in half]) for half in halves
            )
            if heavier[0] < bins[overfull_idx][0]:
                bins[underfull_idx], bins[overfull_idx] = lighter, heavier
        bins.sort()
    return sorted(sorted(items) for _, items in bins if items)


def pack_windows(
    lengths: Sequence[int], capacity: int, max_padding: float
) -> list[list[Span]]:
    """Pack items of length 1 to ``capacity`` into a small number of windows of that capacity.

    The window count starts at the lower bound and grows whenever a balanced window exceeds the
    capacity; the new windows are then rebalanced with the overfull ones. Some inputs can't be
    packed tightly, such as many items just over half a window. Once more windows would push the
    padding ratio above ``max_padding``, the overflow is split off into the free space instead.
    """
    total = sum(lengths)
    n_windows = math.ceil(total / capacity)
    max_windows = math.floor(total / (capacity * (1 - max_padding)))
    subsets = partition_items(lengths, n_windows)
    while True:
        subsets = rebalance_overfull(
            subsets + [[]] * (n_windows - len(subsets)), lengths, capacity
        )
        windows = [
            [Span(item, 0, lengths[item]) for item in items] for items in subsets
        ]
        overflow = sum(max(0, _total_length(window) - capacity) for window in windows)
        if not overflow:
            return windows
        if n_windows >= max_windows:
            return _redistribute_overflow(windows, capacity)
        n_windows = min(max_windows, n_windows + math.ceil(overflow / capacity))


def _total_length(window: list[Span]) -> int:
    return sum(span.length for span in window)


def _redistribute_overflow(
    windows: list[list[Span]], capacity: int
) -> list[list[Span]]:
    """Trim overfull windows and move the overflow to the windows with the most free space."""
    overflow: list[Span] = []
    for window in windows:
        _move_spans(window, overflow, _total_length(window) - capacity)
    for window in sorted(windows, key=_total_length):
        _move_spans(overflow, window, capacity - _total_length(window))
    return windows


def _move_spans(source: list[Span], target: list[Span], amount: int) -> None:
    """Move up to ``amount`` units from the end of ``source`` to ``target``."""
    while amount > 0 and source:
        item, start, length = source.pop()
        moved = min(length, amount)
        if moved < length:
            source.append(Span(item, start, length - moved))
        target.append(Span(item, start + length - moved, moved))
        amount -= moved
