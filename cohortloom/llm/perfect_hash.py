"""Minimal perfect hashing using hash-and-displace, mapping n keys to slots 0 through n - 1.

Keys are hashed into buckets with an average size of two. Each bucket stores a pilot: either a seed
that hashes its keys to free slots or, for a single-key bucket, the bitwise complement of the slot.
Keys must be distinct, well-mixed unsigned 64-bit integers.
"""

from itertools import count

import numpy as np

from cohortloom.llm.documents import GOLDEN_GAMMA, mix64

PILOT_TYPE = np.dtype("<i4")


def n_buckets(n_keys: int) -> int:
    return n_keys // 2 + 1


def assign_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(n_buckets(n_keys))).astype(np.int64)


def assign_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. Unknown keys map to an arbitrary slot."""
    hashed = mix64(keys + GOLDEN_GAMMA * (pilots.astype(np.uint64) + 1)) % np.uint64(
        n_keys
    )
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find a collision-free pilot for each bucket, processing the largest buckets first.

    Each seed is tried on all pending buckets of the same size in one vectorized step.
    """
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("a perfect hash function needs distinct keys")
    buckets = assign_buckets(keys, n_keys)
    order = np.argsort(buckets, kind="stable")
    bucket_sizes = np.bincount(buckets)[buckets[order]]
    pilots = np.zeros(n_buckets(n_keys), PILOT_TYPE)
    occupied = np.zeros(n_keys, bool)
    for size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = order[bucket_sizes == size].reshape(-1, size)
        for seed in count():
            if not len(pending):
                break
            slots = assign_slots(keys[pending], np.array([seed]), n_keys)
            placed = ~occupied[slots].any(axis=1)
            _, inverse, counts = np.unique(
                slots[placed], return_inverse=True, return_counts=True
            )
            placed[placed] = (counts[inverse] == 1).all(axis=1)
            occupied[slots[placed]] = True
            pilots[buckets[pending[placed, 0]]] = seed
            pending = pending[~placed]
    pilots[buckets[order[bucket_sizes == 1]]] = ~np.flatnonzero(~occupied)
    return pilots
