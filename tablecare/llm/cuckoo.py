"""A cuckoo filter for one shard of line keys: approximate membership with deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_MOVES = 200
FILL = 0.8
MARK_BYTES = 2


class CuckooFilter:
    """Sixteen-bit marks of 16-byte random keys, four to a bucket, each in one of two buckets.

    ``has`` never misses a key that was added and answers yes for about one
    other key in 8,000.  A mark that finds no slot goes to ``spare``, so
    nothing is lost when a shard outgrows its table.
    """

    def __init__(self, table: np.ndarray, spare: list[int]):
        self.table, self.spare = table, spare

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        buckets = 1 << max(0, int(keys / (FILL * SLOTS))).bit_length()
        return cls(np.zeros((buckets, SLOTS), np.uint16), [])

    @classmethod
    def from_bytes(cls, table: bytes, spare: list[int]) -> CuckooFilter:
        return cls(np.frombuffer(table, np.uint16).reshape(-1, SLOTS).copy(), [int(x) for x in spare])

    def _places(self, keys: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each key's mark (never zero, which means free) and its two buckets."""
        halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        marks = (halves[:, 0] % 65535 + 1).astype(np.int64)
        first = (halves[:, 1] % len(self.table)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, mark):
        return bucket ^ (mark * 0x5BD1E995 & (len(self.table) - 1))

    def add(self, keys: list[bytes]) -> None:
        for mark, first, second in zip(*(x.tolist() for x in self._places(keys))):
            bucket = first if (self.table[first] == 0).any() else second
            for move in range(MAX_MOVES):
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
                slot = move % SLOTS
                mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
                bucket = self._other(bucket, mark)
            else:
                self.spare.append(bucket << 16 | mark)

    def remove(self, keys: list[bytes]) -> None:
        """Take out keys that were added before."""
        for mark, *buckets in zip(*(x.tolist() for x in self._places(keys))):
            for bucket in buckets:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break
                if bucket << 16 | mark in self.spare:
                    self.spare.remove(bucket << 16 | mark)
                    break

    def has(self, keys: list[bytes]) -> np.ndarray:
        marks, first, second = self._places(keys)
        found = ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)
        if self.spare:
            found |= np.isin(first << 16 | marks, self.spare) | np.isin(second << 16 | marks, self.spare)
        return found
