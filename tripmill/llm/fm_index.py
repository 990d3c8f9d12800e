"""A compressed full-text index over sequences of words."""

from __future__ import annotations

import numpy as np

_U = np.uint64


class WaveletTree:
    """Symbols with fast counting: one level of packed bits for each bit of a symbol.

    Each level sorts the symbols by the bit above it, zeros first, so all nodes
    of a level lie side by side in one bit vector.
    """

    def __init__(self, symbols: np.ndarray, bits: int) -> None:
        self._levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit) & 1 == 1
            packed = np.zeros((len(ones) // 64 + 1) * 8, np.uint8)
            packed[:(len(ones) + 7) // 8] = np.packbits(ones, bitorder="little")
            words = packed.view(_U)
            before = np.concatenate(([0], np.cumsum(np.bitwise_count(words), dtype=np.int64)[:-1])).astype(np.int32)
            self._levels.append((bit, words, before, int(len(ones) - ones.sum())))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))
        every = np.arange(1 << bits)
        self._origins = self._descend(every, np.zeros_like(every))

    def count(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol stands before each end."""
        return self._descend(symbols, ends) - self._origins[symbols]

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the position is led to by the bits of each symbol."""
        for bit, words, before, zeros in self._levels:
            word = at >> 6
            rank = before[word] + np.bitwise_count(words[word] & ((_U(1) << (at & 63).astype(_U)) - _U(1)))
            at = np.where((symbols >> bit) & 1 == 1, zeros + rank, at - rank)
        return at


class FMIndex:
    """Counts the occurrences of word sequences of up to ``longest`` words.

    Suffixes are sorted by that many words, which is all that a search looks at.
    """

    def __init__(self, words: np.ndarray, longest: int) -> None:
        self._words, symbols = np.unique(words, return_inverse=True)
        size, order, rank, sorted_by = len(words), np.argsort(symbols, kind="stable"), symbols.astype(np.int64), 1
        while sorted_by < longest:
            follows = np.zeros(size, np.int64)
            follows[:max(size - sorted_by, 0)] = rank[sorted_by:] + 1
            keys = rank * (size + 1) + follows
            order = np.argsort(keys)
            ranked = keys[order]
            new = np.concatenate(([0], np.cumsum(ranked[1:] != ranked[:-1])))[:size]
            rank = np.empty(size, np.int64)
            rank[order] = new
            sorted_by *= 2
            if size and new[-1] == size - 1:
                break
        self._first = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=len(self._words)))))
        self._tree = WaveletTree(symbols[order - 1], max(len(self._words) - 1, 1).bit_length())
        # The text is a circle here: its last word stands before its first.

    def symbols(self, words: np.ndarray) -> np.ndarray:
        """Symbols of words that are in the index."""
        return np.searchsorted(self._words, words)

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put a symbol in front of each sequence that the suffixes from low to high begin with."""
        counts = self._tree.count(np.concatenate((symbols, symbols)), np.concatenate((low, high)))
        base = self._first[symbols]
        return base + counts[:len(low)], base + counts[len(low):]

    def reach(self, text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How far back from each end, down to its start, the text still occurs twice.

        ``text`` holds symbols; the result is the first position of the longest
        sequence before each end that the index holds more than once.
        """
        reached, lane, at = ends.copy(), np.arange(len(ends)), ends.copy()
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self._first[-1])
        while len(lane):
            low, high = self.extend(text[at - 1], low, high)
            twice = high - low > 1
            lane, at, low, high = lane[twice], at[twice] - 1, low[twice], high[twice]
            reached[lane] = at
            more = at > starts[lane]
            lane, at, low, high = lane[more], at[more], low[more], high[more]
        return reached


def repeated_windows(index: FMIndex, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Positions where a window begins that the index holds more than once.

    Searched are the windows that lie wholly in one of the ranges of ``text``.
    """
    found = np.zeros(len(text) + 1, np.int64)
    back = index.reach(text, starts, ends)
    whole = ends - back >= window
    np.add.at(found, back[whole], 1)
    np.add.at(found, ends[whole] - window + 1, -1)
    # Windows further left: one that fails rules out all that hold its unique end.
    last = np.minimum(back - 1, ends - window)
    at, last = starts[last >= starts], last[last >= starts]
    while len(at):
        back = index.reach(text, at, at + window)
        whole = back == at
        np.add.at(found, at[whole], 1)
        np.add.at(found, at[whole] + 1, -1)
        at = np.where(whole, at + 1, back)
        at, last = at[at <= last], last[at <= last]
    return np.flatnonzero(np.cumsum(found[:-1]) > 0)
