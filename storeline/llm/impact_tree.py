"""A K2-treap over a grid of terms and documents, searched from the best document ranges down.

The grid is cut into four quarters again and again, down to single cells.  A quarter without
entries has no node; every other node keeps the highest impact within it.  Each node has four
bits that tell which of its quarters exist, and the number of bits before one leads to the child.
"""

from __future__ import annotations

import numpy as np

#: Document ranges that a search opens at a time, the best first.
RANGES_AT_ONCE = 64
#: Documents in each of those ranges, as a power of two.
RANGE_BITS = 6


def _interleave(rows: np.ndarray, columns: np.ndarray, bits: int) -> np.ndarray:
    """Cell numbers in which every two bits tell the quarter, from the largest to the smallest."""
    out = np.zeros(len(rows), "i8")
    for k in range(bits):
        out |= ((rows >> k & 1) << (2 * k + 1)) | ((columns >> k & 1) << (2 * k))
    return out


class ImpactTree:
    """The tree of the cells ``(term, document)`` with their ``impact`` above 0, each cell given once."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, impacts: np.ndarray, n_terms: int, n_documents: int):
        self.bits = max(n_terms - 1, n_documents - 1, 1).bit_length()
        cells = _interleave(terms.astype("i8"), documents.astype("i8"), self.bits)
        order = np.argsort(cells)
        cells, best = cells[order], impacts[order].astype("i8")
        # Node 0 of every level stands for an empty quarter, whose children are empty too.
        self.best, self.child = [np.r_[0, best]], []
        for _ in range(self.bits):
            first = np.flatnonzero(np.diff(cells >> 2, prepend=-1))
            exists = np.zeros(4 * (len(first) + 1), bool)
            exists[4 * np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(cells)])) + 4 + (cells & 3)] = True
            self.child.append((np.cumsum(exists) * exists).astype("i4"))
            best = np.maximum.reduceat(best, first) if len(first) else best
            cells = cells[first] >> 2
            self.best.append(np.r_[0, best])
        self.best.reverse()
        self.child.reverse()

    def _open(self, level: int, nodes: np.ndarray, starts: np.ndarray, terms: np.ndarray,
              weights: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Halve document ranges; drop the halves whose highest possible score is 0 or below ``floor``."""
        quarter = 4 * nodes + 2 * (terms >> (self.bits - 1 - level) & 1)
        nodes = self.child[level][np.concatenate([quarter, quarter + 1])]
        starts = np.r_[2 * starts, 2 * starts + 1]
        bounds = self.best[level + 1][nodes] @ weights
        good = bounds >= max(floor, 1)
        return nodes[good], starts[good], bounds[good]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores, best first, among which are the ``k`` with the highest scores.

        A score sums weight times impact over the ``terms``; only scores of at least
        ``floor`` count.  Documents with the score of the last one are all returned.
        """
        nodes = np.full((1, len(terms)), min(1, len(self.best[0]) - 1), "i4")
        starts, bounds, level = np.zeros(1, "i8"), np.zeros(1, "i8"), 0
        while level < self.bits - RANGE_BITS:
            nodes, starts, bounds = self._open(level, nodes, starts, terms, weights, floor)
            level += 1
        order = np.argsort(-bounds, kind="stable")
        found, scores = np.zeros(0, "i8"), np.zeros(0, "i8")
        for at in range(0, len(order), RANGES_AT_ONCE):
            chosen = order[at:at + RANGES_AT_ONCE]
            if level and bounds[chosen[0]] < floor:
                break
            inner, first, reached = nodes[chosen], starts[chosen], bounds[chosen]
            for below in range(level, self.bits):
                inner, first, reached = self._open(below, inner, first, terms, weights, floor)
            found, scores = np.r_[found, first], np.r_[scores, reached]
            if len(scores) >= k:
                floor = max(floor, int(np.partition(scores, -k)[-k]))
                found, scores = found[scores >= floor], scores[scores >= floor]
        order = np.lexsort((found, -scores))
        return found[order], scores[order]
