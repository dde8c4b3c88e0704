"""Overlap join of sets in a prefix tree.

Sets are sequences in one order, commonest members first, so that similar sets share a path from the root. Walking the
tree for one set adds up its overlap with each path once for all sets below, and leaves a subtree as soon as the members
that remain can't make up for those already missed.
"""

from __future__ import annotations

import numpy as np


def least_overlap(a: int, b: int, percent: int) -> int:
    """Members that sets of these sizes must share for 100 * intersection >= percent * union."""
    return -(-percent * (a + b) // (100 + percent))


class PrefixTree:
    """Edges in preorder; each has its members, its depth, and the range of sets below it."""

    def __init__(self, sets: list[np.ndarray]):
        members = np.concatenate(sets)
        values, ranks, counts = np.unique(members, return_inverse=True, return_counts=True)
        place = np.empty(len(values), np.int64)
        place[np.lexsort((values, -counts))] = np.arange(len(values))
        cuts = np.cumsum([len(x) for x in sets])[:-1]
        self.sets = [np.sort(x) for x in np.split(place[ranks], cuts)]
        self.n_values = len(values)
        self.order = sorted(range(len(sets)), key=lambda k: self.sets[k].tolist())
        lengths = np.array([len(self.sets[k]) for k in self.order])
        edges, path = [], []
        todo = [(0, len(sets), 0, -1)]
        while todo:
            low, high, depth, parent = todo.pop()
            first, last = self.sets[self.order[low]], self.sets[self.order[high - 1]]
            n = min(len(first), len(last))
            differ = np.flatnonzero(first[depth:n] != last[depth:n])
            end = depth + int(differ[0]) if len(differ) else n
            edge = len(edges)
            path.append(first[depth:end])
            ends_here = low if len(first) == end else -1
            edges.append((low, high, end, parent, int(lengths[low:high].min()), int(lengths[low:high].max()), ends_here))
            groups, start = [], low + (ends_here >= 0)
            for k in range(start, high):
                if k + 1 == high or self.sets[self.order[k]][end] != self.sets[self.order[k + 1]][end]:
                    groups.append((start, k + 1, end, edge))
                    start = k + 1
            todo += reversed(groups)
        self.edges = edges
        self.members = np.concatenate(path)
        self.bounds = np.cumsum([0] + [len(x) for x in path])
        lows = np.array([edge[0] for edge in edges])
        # The next edge that is not below this one.
        self.after = [max(k + 1, int(np.searchsorted(lows, edge[1], "left"))) for k, edge in enumerate(edges)]

    def partners(self, own: int, percent: int):
        """Other sets that are similar enough to set ``own``."""
        asked = self.sets[own]
        held = np.zeros(self.n_values, bool)
        held[asked] = True
        total = np.concatenate([[0], np.cumsum(held[self.members])])[self.bounds]
        shared = np.diff(total).tolist()
        overlap, edge, size = [0] * (len(self.edges) + 1), 0, len(asked)
        while edge < len(self.edges):
            _, _, depth, parent, shortest, longest, ends_here = self.edges[edge]
            now = overlap[edge] = overlap[parent] + shared[edge]
            # Missed members count most against the longest set below, members still to come most for it.
            if depth - now > longest - least_overlap(size, longest, percent) or now + min(longest - depth, size - now) < least_overlap(size, shortest, percent):
                edge = self.after[edge]
                continue
            if ends_here >= 0 and self.order[ends_here] != own and now >= least_overlap(size, depth, percent):
                yield self.order[ends_here]
            edge += 1


def linked_roots(sets: list[np.ndarray], asking: list[bool], percent: int) -> list[int]:
    """For each set the first set of its component, by the links of the sets that ask."""
    tree, root = PrefixTree(sets), list(range(len(sets)))

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = root[root[k]]
            k = root[k]
        return k

    left = len(sets)
    for own in range(len(sets)):
        if asking[own] and left > 1:
            for other in tree.partners(own, percent):
                a, b = sorted((top(own), top(other)))
                left -= a != b
                root[b] = a
                if left == 1:
                    break
    return [top(k) for k in range(len(sets))]
