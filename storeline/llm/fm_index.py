"""A compressed full-text index over sequences of words.

The Burrows-Wheeler transform of all sequences is kept in a wavelet tree, whose levels
are bit vectors with a count for every 64 bits.  Backward search narrows, word by word
from a pattern's end, the range of positions at which it occurs; here it runs for many
patterns at once.
"""

from __future__ import annotations

import numpy as np


class FMIndex:
    """Index of word sequences given as one array of numbers from 1, each sequence ended by 0."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        # Every end gets a number of its own below all words, so no two suffixes are equal.
        ends = words == 0
        rank = np.where(ends, np.cumsum(ends) - 1, words + ends.sum())
        step = 1
        while True:
            following = np.zeros_like(rank)
            following[:-step] = rank[step:] + 1
            pair = rank * (rank.max() + np.int64(2)) + following
            order = np.argsort(pair, kind="stable")
            rank = np.empty_like(order)
            rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[:1]]) != 0)
            if step >= len(words) or rank[order[-1]] == len(words) - 1:
                break
            step *= 2
        before = words[order - 1]
        self.first = np.r_[0, np.cumsum(np.bincount(words))]
        self.levels = []
        for shift in range(int(words.max()).bit_length() - 1, -1, -1):
            bit = (before >> shift & 1).astype(bool)
            packed = np.packbits(np.r_[bit, np.zeros(64 - len(bit) % 64, bool)], bitorder="little").view("<u8")
            counts = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype="i8")]
            self.levels.append((shift, packed, counts, len(bit) - int(bit.sum())))
            before = np.r_[before[~bit], before[bit]]
        self.base = self._descend(np.arange(len(self.first)), np.zeros(len(self.first), "i8"))

    def _descend(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, packed, counts, zeros in self.levels:
            block = at >> 6
            ones = counts[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (at & 63).astype("u8")) - np.uint64(1)))
            at = np.where(word >> shift & 1, zeros + ones, at - ones)
        return at

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the patterns with one more word in front."""
        both = self._descend(np.r_[word, word], np.r_[low, high]) - np.r_[self.base[word], self.base[word]]
        return self.first[word] + both[:len(word)], self.first[word] + both[len(word):]


def repeated_windows(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, window: int) -> np.ndarray:
    """For sequences in ``words``, mark each position covered by a window that occurs twice or more.

    ``starts`` and ``lengths`` give the sequences to judge, all of which are in the index.
    A sequence is first matched as a whole from its end.  If that fails, its windows are
    matched one by one from the left; where a window's match breaks off, all windows up to
    the break are unique and are passed over.
    """
    index, covered = FMIndex(words), np.zeros(len(words) + 1, "i8")
    at, stop = starts.astype("i8"), (starts + lengths).astype("i8")
    end = stop.copy()
    here, low, high = end.copy(), np.zeros(len(at), "i8"), np.full(len(at), index.size, "i8")
    while len(at):
        low, high = index.extend(words[here - 1], low, high)
        here = here - 1
        broken = high - low < 2
        matched = ~broken & (here == at)
        np.add.at(covered, at[matched], 1)
        np.add.at(covered, end[matched], -1)
        again = broken | matched
        # After a failed match of the whole, start with the first window; else move on.
        whole = end - at > window
        at = np.where(matched, at + 1, np.where(broken & ~whole, here + 1, at))
        done = (matched & (end == stop)) | (again & (at + window > stop))
        end = np.where(again, at + window, end)
        here = np.where(again, end, here)
        low, high = np.where(again, 0, low), np.where(again, index.size, high)
        at, stop, end, here, low, high = (x[~done] for x in (at, stop, end, here, low, high))
    return np.cumsum(covered[:-1]) > 0
