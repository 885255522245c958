"""Cuckoo filters over 128-bit keys, one per shard, worked on whole arrays at a time.

A key is stored as a 32-bit fingerprint in one of two buckets of four places.
Either bucket and the fingerprint give the other bucket, so a fingerprint can
make room by moving, and can be deleted again without knowing the other keys.
Fingerprints that find no place are kept in a short list beside the buckets.
"""

from __future__ import annotations

import numpy as np

PLACES = 4
FULLEST = 0.8
MOST_ROUNDS = 2000


def halves(digests: bytes) -> np.ndarray:
    """16-byte digests as rows of two longs."""
    return np.frombuffer(digests, np.int64).reshape(-1, 2)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """A number from 1 to 2**32 - 1 for each key; 0 marks a free place."""
    return np.maximum(keys[:, 1].astype(np.uint64) & np.uint64(0xFFFFFFFF), np.uint64(1)).astype(np.uint32)


def spread(prints: np.ndarray) -> np.ndarray:
    """How far the two buckets of a fingerprint lie apart, before it is cut to the number of buckets."""
    return (prints.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)).astype(np.int64) & 0x7FFFFFFF | 1


class CuckooFilter:
    """Fingerprints in ``2**k`` buckets, and ``spare`` ones without a place as (bucket, fingerprint) rows."""

    def __init__(self, table: np.ndarray, spare: np.ndarray):
        self.table, self.spare = table, spare

    @classmethod
    def for_keys(cls, count: int) -> CuckooFilter:
        """An empty filter with room for twice as many keys as ``count``."""
        buckets = 1 << max(1, int(2 * count / (PLACES * FULLEST))).bit_length()
        return cls(np.zeros((buckets, PLACES), np.uint32), np.zeros((0, 2), np.int64))

    @classmethod
    def from_bytes(cls, table: bytes, spare: bytes) -> CuckooFilter:
        return cls(np.frombuffer(table, np.uint32).reshape(-1, PLACES).copy(), np.frombuffer(spare, np.int64).reshape(-1, 2).copy())

    def buckets(self, keys: np.ndarray) -> np.ndarray:
        return keys[:, 0] & (len(self.table) - 1)

    def other(self, buckets: np.ndarray, prints: np.ndarray) -> np.ndarray:
        return buckets ^ (spread(prints) & (len(self.table) - 1))

    def insert(self, keys: np.ndarray) -> None:
        """Store each key once more. Every round serves one fingerprint per bucket."""
        rng = np.random.default_rng(len(keys))
        at, prints = self.buckets(keys), fingerprints(keys)
        for _ in range(MOST_ROUNDS):
            if not len(at):
                return
            _, first = np.unique(at, return_index=True)
            bucket, new = at[first], prints[first]
            free = self.table[bucket] == 0
            place = np.where(free.any(1), free.argmax(1), rng.integers(0, PLACES, len(first)))
            old = self.table[bucket, place]
            self.table[bucket, place] = new
            moved = old > 0
            wait = np.ones(len(at), bool)
            wait[first] = False
            at = np.concatenate([at[wait], self.other(bucket[moved], old[moved])])
            prints = np.concatenate([prints[wait], old[moved]])
        self.spare = np.concatenate([self.spare, np.stack([at, prints.astype(np.int64)], 1)])

    def delete(self, keys: np.ndarray) -> None:
        """Forget each key once. Only keys that were inserted may be deleted."""
        at, prints = self.buckets(keys), fingerprints(keys)
        while len(at):
            # Equal fingerprints of the same two buckets take turns.
            two = np.stack([at, self.other(at, prints)], 1)
            _, first = np.unique(two.min(1), return_index=True)
            same = (self.table[two[first]] == prints[first, None, None]).reshape(len(first), 2 * PLACES)
            stored, place = same.any(1), same.argmax(1)
            row = two[first, place // PLACES]
            self.table[row[stored], place[stored] % PLACES] = 0
            for k in first[~stored]:
                held = np.isin(self.spare[:, 0], two[k]) & (self.spare[:, 1] == prints[k])
                self.spare = np.delete(self.spare, np.flatnonzero(held)[:1], axis=0)
            at, prints = np.delete(at, first), np.delete(prints, first)


class ShardedFilter:
    """The filters of all shards as one table, to ask about keys of any shard at once."""

    def __init__(self, filters: dict[int, CuckooFilter], shards: int):
        self.shards = shards
        self.sizes = np.array([len(filters[s].table) if s in filters else 0 for s in range(shards)])
        self.starts = np.cumsum(self.sizes) - self.sizes
        held = [filters[s] for s in range(shards) if s in filters]
        self.table = np.concatenate([f.table for f in held] or [np.zeros((0, PLACES), np.uint32)])
        self.spare = np.array([self.starts[s] + b << 32 | p for s, f in filters.items() for b, p in f.spare.tolist()], np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may have been inserted; never wrong for those that were."""
        shard = shard_of(keys, self.shards)
        found = np.zeros(len(keys), bool)
        some = np.flatnonzero(self.sizes[shard] > 0)
        keys, shard = keys[some], shard[some]
        prints, last = fingerprints(keys), self.sizes[shard] - 1
        one = keys[:, 0] & last
        two = one ^ (spread(prints) & last)
        start = self.starts[shard]
        found[some] = ((self.table[start + one] == prints[:, None]) | (self.table[start + two] == prints[:, None])).any(1)
        if len(self.spare):
            found[some] |= np.isin(np.stack([start + one, start + two]) << 32 | prints.astype(np.int64), self.spare).any(0)
        return found


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key, from bits that choose neither bucket nor fingerprint."""
    return (keys[:, 1] >> 32) & (shards - 1)
