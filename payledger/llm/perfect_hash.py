"""A minimal perfect hash over 64-bit keys: n keys take the slots 0 to n-1, at a few bits a key."""

from __future__ import annotations

import numpy as np

from payledger.llm.words import mix

PER_BUCKET = 4
_STEP = np.uint64(0x9E3779B97F4A7C15)
_TRIES = np.arange(256, dtype=np.uint64)


def _slots(key: np.ndarray, seed: np.ndarray, n: int) -> np.ndarray:
    return (mix(key ^ (seed + np.uint64(1)) * _STEP) >> np.uint64(11)) % np.uint64(n)


def _bucket(key: np.ndarray, buckets: int) -> np.ndarray:
    return ((mix(key) >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)


def build(key: np.ndarray) -> np.ndarray:
    """One seed per bucket for distinct ``key``; buckets are placed from large to small."""
    n, buckets = len(key), -(-len(key) // PER_BUCKET)
    seeds = np.zeros(buckets, np.uint32)
    if not n:
        return seeds
    bucket = _bucket(key, buckets)
    order = np.argsort(bucket, kind="stable")
    first = np.searchsorted(bucket[order], np.arange(buckets + 1))
    taken = np.zeros(n, bool)
    for b in np.argsort(-np.diff(first), kind="stable"):
        own = key[order[first[b] : first[b + 1]]]
        if not len(own):
            break
        base = np.uint64(0)
        while True:
            slots = _slots(own[None, :], (base + _TRIES)[:, None], n).astype(np.int64)
            ordered = np.sort(slots, 1)
            free = ~taken[slots].any(1) & (ordered[:, 1:] != ordered[:, :-1]).all(1)
            if free.any():
                hit = int(free.argmax())
                seeds[b] = base + np.uint64(hit)
                taken[slots[hit]] = True
                break
            base += np.uint64(len(_TRIES))
    return seeds


def lookup(key: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key; a key that was not in the set gets any slot."""
    if not n:
        return np.zeros(len(key), np.int64)
    return _slots(key, seeds[_bucket(key, len(seeds))].astype(np.uint64), n).astype(np.int64)
