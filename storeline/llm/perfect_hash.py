"""Minimal perfect hashing of digests: n different digests take the slots 0 to n-1.

Digests are uniform, so their own bytes serve as hash values.  Each level offers two places
per digest left.  A digest alone at its place stays there, the others go on to the next
level.  The slot of a digest is the number of taken places before its own.
"""

from __future__ import annotations

import numpy as np


def _places(digests: np.ndarray, level: int) -> np.ndarray:
    """Place of each digest at a level with two places per digest of ``level``'s size."""
    mixed = digests[:, 0] + np.uint64(level) * (digests[:, 1] | np.uint64(1))
    return mixed ^ (mixed >> np.uint64(32))


def as_words(digests: list[bytes]) -> np.ndarray:
    """Digests of 32 bytes as rows of four numbers."""
    return np.frombuffer(b"".join(digests), "<u8").reshape(-1, 4)


def build(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The taken places of all levels, and the slot of each of the different ``digests``."""
    slots, levels = np.zeros(len(digests), "i8"), []
    left, before = np.arange(len(digests)), 0
    while len(left):
        size = 2 * len(left)
        at = (_places(digests[left], len(levels)) % np.uint64(size)).astype("i8")
        taken = np.bincount(at, minlength=size) == 1
        alone = taken[at]
        slots[left[alone]] = before + np.cumsum(taken)[at[alone]] - 1
        before += int(taken.sum())
        levels.append(taken)
        left = left[~alone]
    return np.concatenate(levels) if levels else np.zeros(0, bool), slots


def find(taken: np.ndarray, n: int, digests: np.ndarray) -> np.ndarray:
    """The only slot that each digest can have among ``n`` hashed ones, or -1.

    A digest that was never hashed may still get a slot; compare it with the one held there.
    """
    slots = np.full(len(digests), -1, "i8")
    asked, start, level, before = np.arange(len(digests)), 0, 0, 0
    ranks = np.cumsum(taken)
    while n and len(asked):
        at = start + (_places(digests[asked], level) % np.uint64(2 * n)).astype("i8")
        hit = taken[at]
        slots[asked[hit]] = ranks[at[hit]] - 1
        asked, start, level = asked[~hit], start + 2 * n, level + 1
        n, before = n - int(ranks[start - 1] - before), int(ranks[start - 1])
    return slots
