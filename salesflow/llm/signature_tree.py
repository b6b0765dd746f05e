"""Signature trees: finding similar sets without comparing all pairs.

A leaf is a set of hashes with its size and a bitmap of its hashes. An inner node has
the union of its children's bitmaps and their range of sizes. Two trees are walked
together, from the roots down: what two nodes can share at most follows from the bits
that both have, and where that is too little for any pair below, the pair of nodes is
dropped. Pairs that are left at the leaves are compared exactly.
"""

from __future__ import annotations

import numpy as np

FAN_OUT = 8


class SignatureTree:
    """Levels of a tree over ``sets`` (sorted arrays of distinct 64-bit hashes), leaves first."""

    def __init__(self, sets: list[np.ndarray], words: int):
        # Sets with the same smallest hash are likely to be similar: neighbours.
        self.order = np.array(sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i]))), dtype=np.int64)
        bits = np.zeros((len(sets), words), np.uint64)
        for row, i in enumerate(self.order):
            at = sets[i] % np.uint64(words * 64)
            np.bitwise_or.at(bits[row], (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
        size = np.array([len(sets[i]) for i in self.order])
        # Hashes beyond the number of set bits, which a shared bit may stand for as well.
        self.levels = [(bits, size, size, size - np.bitwise_count(bits).sum(1, dtype=np.int64))]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, extra = self.levels[-1]
            cuts = np.arange(0, len(low), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(bits, cuts), np.minimum.reduceat(low, cuts),
                                np.maximum.reduceat(high, cuts), np.maximum.reduceat(extra, cuts)))

    def joined(self, labels: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The smallest and largest label below each node, by level."""
        found = [(labels[self.order],) * 2]
        for _ in self.levels[1:]:
            low, high = found[-1]
            cuts = np.arange(0, len(low), FAN_OUT)
            found.append((np.minimum.reduceat(low, cuts), np.maximum.reduceat(high, cuts)))
        return found


def _children(nodes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The children of ``nodes`` on the level below, of ``n`` nodes, and whose they are."""
    first = nodes * FAN_OUT
    count = np.minimum(first + FAN_OUT, n) - first
    owner = np.repeat(np.arange(len(nodes)), count)
    return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + first[owner], owner


def candidates(a: SignatureTree, b: SignatureTree, percent: int, labels_a: np.ndarray, labels_b: np.ndarray):
    """Yields arrays of pairs of sets that may be similar and have different labels.

    The walk is depth first over bounded batches of node pairs, so memory does not grow
    with the number of pairs. For a tree with itself each pair comes once.
    """
    own, names_a, names_b = a is b, a.joined(labels_a), b.joined(labels_b)
    todo = [(len(a.levels) - 1, len(b.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while todo:
        i, j, x, y = todo.pop()
        if len(x) > 50_000:
            half = len(x) // 2
            todo += [(i, j, x[:half], y[:half]), (i, j, x[half:], y[half:])]
            continue
        (bits_a, low_a, high_a, extra_a), (bits_b, low_b, high_b, extra_b) = a.levels[i], b.levels[j]
        shared = np.bitwise_count(bits_a[x] & bits_b[y]).sum(1, dtype=np.int64) + np.minimum(extra_a[x], extra_b[y])
        shared = np.minimum(shared, np.minimum(high_a[x], high_b[y]))
        # |A and B| >= t |A or B| is |A and B| (1 + t) >= t (|A| + |B|), least for the smallest
        # sets below; and it needs sizes within a factor of t.
        keep = shared * (100 + percent) >= percent * (low_a[x] + low_b[y])
        keep &= (100 * high_a[x] >= percent * low_b[y]) & (100 * high_b[y] >= percent * low_a[x])
        (least_a, most_a), (least_b, most_b) = names_a[i], names_b[j]
        keep &= ~((least_a[x] == most_b[y]) & (most_a[x] == least_b[y]) & (least_a[x] == most_a[x]))
        if own:
            keep &= (x < y) if i == 0 and j == 0 else (x <= y)
        x, y = x[keep], y[keep]
        if i == 0 and j == 0:
            if len(x):
                yield a.order[x], b.order[y]
            continue
        if i:
            x, owner = _children(x, len(a.levels[i - 1][0]))
            y = y[owner]
        if j:
            y, owner = _children(y, len(b.levels[j - 1][0]))
            x = x[owner]
        todo.append((max(i - 1, 0), max(j - 1, 0), x, y))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets is at least ``percent`` hundredths."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def link_sets(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None, hub: int = 0) -> np.ndarray:
    """The group of each set: its smallest member by place in ``sets``.

    Sets are linked if similar. With ``side``, only sets of side 0 are compared with
    those of side 1 and with each other. ``hub`` is compared with all others first:
    where most are its near copies, whole branches are one group and are skipped.
    """
    group = np.arange(len(sets))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    def compare(i: int, j: int) -> None:
        top_i, top_j = find(i), find(j)
        if top_i != top_j and similar(sets[i], sets[j], percent):
            group[max(top_i, top_j)] = min(top_i, top_j)

    for i in range(len(sets)):
        compare(i, hub)
    labels = np.array([find(i) for i in range(len(sets))])
    words = 1 << max(2, (max(map(len, sets)) // 16).bit_length())
    parts = [np.arange(len(sets))] if side is None else [np.flatnonzero(side == s) for s in (0, 1)]
    trees = [SignatureTree([sets[i] for i in part], words) if len(part) else None for part in parts]
    for k in range(len(parts)):
        if trees[0] is None or trees[k] is None:
            continue
        for x, y in candidates(trees[0], trees[k], percent, labels[parts[0]], labels[parts[k]]):
            for i, j in zip(parts[0][x].tolist(), parts[k][y].tolist()):
                compare(i, j)
    return np.array([find(i) for i in range(len(sets))])
