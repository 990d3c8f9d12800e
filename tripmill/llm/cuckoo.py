"""A cuckoo-filter index of digests that can be inserted, found and deleted."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

SLOTS = 4
MAX_MOVES = 200


class CuckooIndex:
    """Live digests with a value each.

    A small table of 32-bit fingerprints, two possible buckets for each digest,
    answers most searches for absent digests. A fingerprint hit is checked
    against the full digests stored under the digest's first bucket, so a
    search never gives a wrong value. When an insertion finds no free slot, the
    table doubles and is filled again from the stored digests.
    """

    def __init__(self, buckets: int = 256) -> None:
        self._resize(buckets, ())

    def __len__(self) -> int:
        return self._size

    def __iter__(self) -> Iterator[tuple[bytes, object]]:
        for bucket in self._stored.values():
            yield from bucket.items()

    def _resize(self, buckets: int, items) -> None:
        while True:
            self._mask = buckets - 1
            self._table = array("L", bytes(array("L").itemsize * buckets * SLOTS))
            self._stored: dict[int, dict[bytes, object]] = {}
            self._size = 0
            if all(self._place(key, value) for key, value in items):
                return
            buckets *= 2

    def _spots(self, key: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(key[:4], "little") or 1
        first = int.from_bytes(key[4:12], "little") & self._mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self._mask

    def _place(self, key: bytes, value: object) -> bool:
        """Store the digest; False when its fingerprint found no slot."""
        mark, first, second = self._spots(key)
        self._stored.setdefault(first, {})[key] = value
        self._size += 1
        table = self._table
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not table[slot]:
                    table[slot] = mark
                    return True
        bucket = second
        for move in range(MAX_MOVES):
            slot = bucket * SLOTS + move % SLOTS
            mark, table[slot] = table[slot], mark
            bucket = self._other(bucket, mark)
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if not table[slot]:
                    table[slot] = mark
                    return True
        return False

    def insert(self, key: bytes, value: object) -> None:
        """Add a digest that is not in the index."""
        if not self._place(key, value):
            self._resize(2 * (self._mask + 1), list(self))

    def find(self, key: bytes) -> object | None:
        """The value of a live digest, or None."""
        mark, first, second = self._spots(key)
        table = self._table
        if mark not in table[first * SLOTS:first * SLOTS + SLOTS] and mark not in table[second * SLOTS:second * SLOTS + SLOTS]:
            return None
        return self._stored.get(first, {}).get(key)

    def delete(self, key: bytes) -> None:
        """Remove a live digest and one copy of its fingerprint."""
        mark, first, second = self._spots(key)
        del self._stored[first][key]
        self._size -= 1
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self._table[slot] == mark:
                    self._table[slot] = 0
                    return
