"""Byte-level language model by context-tree weighting.

The tree's nodes are contexts: the last zero to ``DEPTH`` bytes.  A byte is predicted as
eight binary choices, each with its own counts in every context.  Krichevsky-Trofimov
estimates of all depths are mixed with the weights that context-tree weighting derives
from how well each depth has coded the corpus.  Every context that occurs ``LEAST``
times has a node of its own, so the tree grows with the corpus; rarer contexts are
counted in their parents.

No process needs the whole tree.  Contexts of more than ``TOP`` bytes are mixed in
groups that share their last ``TOP + 1`` bytes; what a group passes up are a few sums
for each choice, from which the top of the tree is mixed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

DEPTH = 5
LEAST = 2
TOP = 1
#: The byte that ends a text and fills contexts before its start; UTF-8 never has it.
EDGE = 255
#: Positions handled in one piece.
PIECE = 1 << 22


def _windows(raw: np.ndarray) -> np.ndarray:
    """For each byte from ``DEPTH`` on, the bytes before it and itself as one number, itself lowest."""
    codes = np.zeros(len(raw) - DEPTH, "i8")
    for k in range(DEPTH + 1):
        codes |= raw[DEPTH - k:len(raw) - k].astype("i8") << (8 * k)
    return codes


def count_windows(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct windows and their counts, in pieces; a text's end is counted as a byte of its own."""
    edge = bytes([EDGE])

    def counted(part: bytes) -> tuple[np.ndarray, np.ndarray]:
        codes = _windows(np.frombuffer(part, "u1"))
        # Among the fillers between texts only the first stands for an end.
        return np.unique(codes[codes & 0xFFFF != 0xFFFF], return_counts=True)

    waiting, size = [edge * DEPTH], DEPTH
    for text in texts:
        if not text:
            # An empty text is an end right after the start.
            yield np.array([(1 << 8 * (DEPTH + 1)) - 1]), np.array([1])
            continue
        for at in range(0, len(text), PIECE):
            part = text[at:at + PIECE]
            if at:
                waiting, size = [text[at - DEPTH:at]], DEPTH
            waiting.append(part)
            size += len(part)
            if at + PIECE >= len(text):
                waiting.append(edge * DEPTH)
                size += DEPTH
            if size >= PIECE:
                yield counted(b"".join(waiting))
                waiting, size = [edge * DEPTH], DEPTH
    if size > DEPTH:
        yield counted(b"".join(waiting))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for positive numbers, to eight digits."""
    y = x + 7.0
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * (y * y * y))
    shift = x.copy()
    for k in range(1, 7):
        shift *= x + k
    return series - np.log(shift)


class Sums(NamedTuple):
    """What the nodes below some choices pass up: each choice's number, counts of 0 and 1, and log probability.

    A choice's number is its context followed by one byte, its place in the binary tree of a byte.
    """

    choices: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    below: np.ndarray


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Krichevsky-Trofimov estimates: log probability of what was counted, and the chance of a 1 next."""
    total = zeros + ones
    code = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(total + 1)
    return code, (ones + 0.5) / (total + 1)


def _levels(codes: np.ndarray, n: np.ndarray, depths: range) -> list[tuple[np.ndarray, ...]]:
    """For each depth the distinct windows whose context has a node, their counts and parents, and each code's window or -1."""
    levels, inside = [], np.arange(len(codes))
    for depth in depths:
        keys, first, place = np.unique(codes[inside] & ((1 << 8 * (depth + 1)) - 1), return_index=True, return_inverse=True)
        counts = np.bincount(place, n[inside], len(keys))
        context = np.cumsum(np.diff(keys >> 8, prepend=-1) != 0) - 1
        frequent = (np.bincount(context, counts)[context] >= LEAST) | (depth == 0)
        kept, at = frequent[place], np.full(len(codes), -1)
        at[inside[kept]] = (np.cumsum(frequent) - 1)[place[kept]]
        parents = levels[-1][3][inside[first[frequent]]] if levels else None
        levels.append((keys[frequent], counts[frequent], parents, at))
        inside = inside[kept]
    return levels


def mix(codes: np.ndarray, n: np.ndarray, depths: range, under: Sums | None = None) -> tuple[np.ndarray, Sums]:
    """Mix the estimates of some depths for distinct windows ``codes`` that were counted ``n`` times.

    All windows with the same context of the first depth must be there; a window that is
    only to be scored counts 0 times.  ``under`` has the sums of the nodes below the last depth.

    The first result has for each window and each of its eight choices three numbers: what
    these depths add to the chance of a 1, the weight left for deeper nodes, and the chance
    where there is none.  They are NaN if the window's context has no node at the first
    depth.  The second result is what the first depth passes up.
    """
    levels = _levels(codes, n, depths)
    out, passed = np.full((len(codes), 8, 3), np.nan), []
    for k in range(8):
        # One node for each context and the first k bits of the next byte.
        nodes = []
        for keys, counts, parents, _ in levels:
            new = np.diff(keys >> (8 - k), prepend=-1) != 0
            node, bit = np.cumsum(new) - 1, keys >> (7 - k) & 1
            zeros, ones = (np.bincount(node, counts * (bit == b), new.sum()) for b in (0, 1))
            nodes.append((keys[new] >> (8 - k), node, zeros, ones, nodes[-1][1][parents[new]] if nodes else None))
        prefix, _, zeros, _, _ = nodes[-1]
        lower = np.zeros((3, len(zeros)))
        if under is not None:
            mine = (under.choices & 255) >> k == 1
            at = np.searchsorted(prefix, (under.choices[mine] >> 8 << k) | (under.choices[mine] & ((1 << k) - 1)))
            lower[:, at] = under.zeros[mine], under.ones[mine], under.below[mine]
        # From the deepest contexts up: how well each context codes alone, and mixed with what is below.
        shares = []
        for d in range(len(nodes) - 1, -1, -1):
            prefix, _, zeros, ones, up = nodes[d]
            alone, chance = _estimate(zeros, ones)
            split, rest = _estimate(np.maximum(zeros - lower[0], 0), np.maximum(ones - lower[1], 0))
            both = np.logaddexp(alone, split + lower[2])
            shares.append((np.exp(alone - both), chance, rest))
            sums = zeros, ones, both - np.log(2)
            if d:
                lower = np.stack([np.bincount(up, x, len(nodes[d - 1][2])) for x in sums])
        if depths[0]:
            parent = (prefix >> k & ((1 << 8 * (depths[0] - 1)) - 1)) << 8 | 1 << k | prefix & ((1 << k) - 1)
            choices, at = np.unique(parent, return_inverse=True)
            passed.append((choices, *(np.bincount(at, x, len(choices)) for x in sums)))
        # From the first depth down: mix the estimates along the way to each context.
        mixed, weight = np.zeros(1), np.ones(1)
        for d, (share, chance, rest) in enumerate(reversed(shares)):
            if d:
                mixed, weight = mixed[nodes[d][4]], weight[nodes[d][4]]
            mixed = mixed + weight * share * chance
            weight = weight * (1 - share)
            at = levels[d][3]
            here = nodes[d][1][at[at >= 0]]
            out[at >= 0, k] = np.stack([mixed[here], weight[here], rest[here]], axis=1)
    return out, Sums(*map(np.concatenate, zip(*passed))) if passed else Sums(*[np.zeros(0)] * 4)


def of_own_bits(codes: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """From the chances of a 1 those of the bits that each window's last byte has, or back.

    They stay exact in single precision where a 1 is almost certain.
    """
    return np.where(codes[:, None] >> np.arange(7, -1, -1) & 1 == 1, ones, 1 - ones)


def log_chances(codes: np.ndarray, top: np.ndarray, deep: np.ndarray) -> np.ndarray:
    """Log10 probability of each window's last byte, from the top's three numbers for it and the chances deeper down."""
    ones = top[:, :, 0] + top[:, :, 1] * np.where(np.isnan(deep), top[:, :, 2], deep)
    bits = codes[:, None] >> np.arange(7, -1, -1) & 1
    return np.log10(np.where(bits == 1, ones, 1 - ones)).sum(axis=1)


def text_windows(text: bytes) -> Iterator[np.ndarray]:
    """The windows of a text and its end, in pieces."""
    edge = bytes([EDGE])
    whole = edge * DEPTH + text + edge
    for at in range(0, len(text) + 1, PIECE):
        yield _windows(np.frombuffer(whole[at:at + PIECE + DEPTH], "u1"))
