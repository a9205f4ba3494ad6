"""Open bins ordered by what still fits into them."""

from __future__ import annotations

from bisect import bisect_left, insort

#: Entries at which a leaf is split in two.
LEAF = 512


class CapacityTree:
    """A two-level B-tree of (remaining capacity, bin) that finds the tightest bin for an item."""

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = []
        self.tops: list[tuple[int, int]] = []

    def add(self, remaining: int, number: int) -> None:
        entry = (remaining, number)
        if not self.leaves:
            self.leaves, self.tops = [[entry]], [entry]
            return
        k = min(bisect_left(self.tops, entry), len(self.leaves) - 1)
        leaf = self.leaves[k]
        insort(leaf, entry)
        self.tops[k] = leaf[-1]
        if len(leaf) > LEAF:
            self.leaves[k:k + 1] = leaf[:LEAF // 2], leaf[LEAF // 2:]
            self.tops[k:k + 1] = leaf[LEAF // 2 - 1], leaf[-1]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the bin with the least remaining capacity that holds ``size``."""
        k = bisect_left(self.tops, (size, -1))
        if k == len(self.leaves):
            return None
        leaf = self.leaves[k]
        found = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.tops[k] = leaf[-1]
        else:
            del self.leaves[k], self.tops[k]
        return found


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """Bin of every item and the number of bins; an item above ``capacity`` gets a bin of its own."""
    tree, bins, used = CapacityTree(), [0] * len(sizes), 0
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[item]
        found = tree.take_tightest(size)
        if found is None:
            found, used = (max(capacity, size), used), used + 1
        bins[item] = found[1]
        tree.add(found[0] - size, found[1])
    return bins, used
