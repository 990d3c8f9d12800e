"""Documents as sets of word shingles, and how much of them similar sets share."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tripmill.llm.words import mix, sequence_hashes, split_words

_U = np.uint64


@dataclass
class ShingleSets:
    """Sets of hashed shingles: set ``k`` is ``items[first[k]:first[k + 1]]``, in rising order."""

    first: np.ndarray
    items: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.sizes())

    def keys(self) -> np.ndarray:
        """A 63-bit hash of each set; equal sets have equal keys. 0 for the empty set."""
        sums = np.concatenate((np.zeros(1, _U), np.cumsum(mix(self.items), dtype=_U)))
        total = sums[self.first[1:]] - sums[self.first[:-1]]
        return np.where(self.sizes() > 0, mix(total + self.sizes().astype(_U)) >> _U(1) | _U(1), _U(0)).astype(np.int64)

    def take(self, rows: np.ndarray) -> ShingleSets:
        """The sets of the given rows, in that order."""
        sizes = self.sizes()[rows]
        first = np.concatenate(([0], np.cumsum(sizes)))
        at = np.repeat(self.first[:-1][rows] - first[:-1], sizes) + np.arange(first[-1])
        return ShingleSets(first, self.items[at])


def shingle_sets(texts: pa.Array, length: int) -> ShingleSets:
    """Distinct shingles of ``length`` words of each text, with A to Z in lower case.

    A text of fewer words is one shingle; one without words has an empty set.
    """
    words = split_words(texts, fold=True)
    counts = words.counts()
    shingles, owner = sequence_hashes(words.hashes, length), words.owner()
    whole = owner[:len(shingles)] == owner[length - 1:]
    short = np.flatnonzero((counts > 0) & (counts < length))
    ends = [sequence_hashes(words.hashes[words.first[k]:words.first[k + 1]], int(counts[k])) for k in short]
    items = np.concatenate([shingles[whole], *ends])
    owner = np.concatenate([owner[:len(shingles)][whole], short])
    order = np.argsort(items)
    order = order[np.argsort(owner[order], kind="stable")]
    items, owner = items[order], owner[order]
    new = np.ones(len(items), bool)
    new[1:] = (items[1:] != items[:-1]) | (owner[1:] != owner[:-1])
    return ShingleSets(np.searchsorted(owner[new], np.arange(len(counts) + 1)), items[new])


class SimilarityBound:
    """What sets must share when 100 * overlap >= ``percent`` * union."""

    def __init__(self, percent: int) -> None:
        self.percent = percent

    def linked(self, overlap: np.ndarray, union: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self.percent * union

    def deciding(self, sizes: np.ndarray) -> np.ndarray:
        """How many items of a set must be looked at to meet every similar set.

        A similar set lacks fewer of its items than this. So if all sets sort
        their items in one common order, similar ones share an item among these
        first items of each.
        """
        return sizes + 1 + -self.percent * sizes // 100


def overlaps(left: ShingleSets, right: ShingleSets, width: int = 2048) -> np.ndarray:
    """Items that each left set shares with each right one.

    This is the product of the two incidence matrices, added up over blocks of
    ``width`` items. Items that no two sets share are left out beforehand, so the
    overlap of a set with itself is not told when both sides are the same.
    """
    if left is right:
        items, counts = np.unique(left.items, return_counts=True)
        shared = items[counts > 1]
    else:
        shared = np.intersect1d(left.items, right.items)
    total = np.zeros((len(left.first) - 1, len(right.first) - 1), np.float32)
    rows = []
    for sets in (left, right):
        at = np.minimum(np.searchsorted(shared, sets.items), max(len(shared) - 1, 0))
        there = shared[at] == sets.items if len(shared) else np.zeros(len(at), bool)
        at, owner = at[there], sets.owner()[there]
        order = np.argsort(at, kind="stable")
        rows.append((at[order], owner[order], len(sets.first) - 1))
    for since in range(0, len(shared), width):
        factors = []
        for at, owner, count in rows:
            a, b = np.searchsorted(at, (since, since + width))
            dense = np.zeros((count, min(width, len(shared) - since)), np.float32)
            dense[owner[a:b], at[a:b] - since] = 1
            factors.append(dense)
        total += factors[0] @ factors[1].T
    return total
