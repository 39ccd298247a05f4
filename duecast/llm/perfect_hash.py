"""Minimal perfect hashing of 64-bit keys using the hash-and-displace algorithm.

Keys are hashed into buckets averaging two keys. Each bucket stores a *pilot*: a salt that hashes its
keys to free slots, or the slot itself for a singleton bucket. A lookup reads one pilot regardless of the
number of keys. See Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress" (ESA 2009).
"""

from itertools import count

import numpy as np

from duecast.llm.arrays import find_runs, mix64

PILOT = np.dtype("<i4")


def pilot_count(size: int) -> int:
    """Return the number of pilots needed for ``size`` keys."""
    return size // 2 + 1


def bucket_indices(keys: np.ndarray, size: int) -> np.ndarray:
    """Return each key's bucket, which is its index into the pilot array."""
    return (mix64(keys, 1) % np.uint64(pilot_count(size))).view(np.int64)


def slot_indices(keys: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    """Return each key's slot, given its pilot. Keys outside the build set map to an arbitrary slot."""
    hashed = mix64(mix64(keys, 2) + pilots.astype(np.uint64)) % np.uint64(size)
    return np.where(pilots < 0, ~pilots, hashed.view(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct keys one-to-one onto slots 0 to ``len(keys) - 1``.

    Larger buckets are placed first, while most slots are free. Each candidate pilot is tested against
    all pending buckets of the same size at once.
    """
    size = len(keys)
    if len(find_runs(np.sort(keys))[0]) < size:
        raise ValueError("keys must be distinct")
    buckets = bucket_indices(keys, size)
    order = np.argsort(buckets)
    keys, buckets = keys[order], buckets[order]
    bucket_starts, bucket_sizes = find_runs(buckets)
    pilots = np.zeros(pilot_count(size), PILOT)
    occupied = np.zeros(size, bool)
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = bucket_starts[bucket_sizes == bucket_size]
        attempts = count()
        while len(pending):
            pilot = np.array([next(attempts)], PILOT)
            candidate_slots = slot_indices(
                keys[pending[:, None] + np.arange(bucket_size)], pilot, size
            )
            eligible = np.flatnonzero(~occupied[candidate_slots].any(axis=1))
            collision_free = eligible[
                _first_occurrence_mask(candidate_slots[eligible]).all(axis=1)
            ]
            occupied[candidate_slots[collision_free]] = True
            pilots[buckets[pending[collision_free]]] = pilot
            pending = np.delete(pending, collision_free)
    pilots[buckets[bucket_starts[bucket_sizes == 1]]] = ~np.flatnonzero(~occupied)
    return pilots


def _first_occurrence_mask(slots: np.ndarray) -> np.ndarray:
    mask = np.zeros(slots.shape, bool)
    mask.flat[np.unique(slots, return_index=True)[1]] = True
    return mask
