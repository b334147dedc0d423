"""A scalable cuckoo filter (Fan et al., 2014) with batched insert, lookup and delete."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

_FINGERPRINT_DTYPE = np.dtype("<u2")
_SLOTS_PER_BUCKET = 4
_INITIAL_LOAD_FACTOR = 0.85
_MAX_KICKS = 500


class CuckooFilter:
    """An approximate set of 16-byte digests that uses 2 to 5 bytes per key and has no false negatives.

    Each table has a false positive rate of about 1 in 10,000. When a table is full, a larger one is appended.
    Only absent keys may be inserted and only present keys deleted, so the filter must be backed by an exact table.
    """

    def __init__(self, tables: Iterable[bytes] = ()):
        self._tables = [
            np.frombuffer(table, _FINGERPRINT_DTYPE)
            .reshape(-1, _SLOTS_PER_BUCKET)
            .copy()
            for table in tables
        ]

    def to_bytes(self) -> list[bytes]:
        return [table.tobytes() for table in self._tables]

    def contains(self, keys: Iterable[bytes]) -> np.ndarray:
        bucket_hashes, fingerprints = _split_digests(keys)
        found = np.zeros(len(bucket_hashes), bool)
        for table in self._tables:
            for buckets in _get_candidate_buckets(table, bucket_hashes, fingerprints):
                found |= (table[buckets] == fingerprints[:, None]).any(axis=1)
        return found

    def insert(self, keys: Iterable[bytes]) -> None:
        bucket_hashes, fingerprints = _split_digests(keys)
        if (
            self._tables
            and (
                updated_table := _try_insert_keys(
                    self._tables[-1], bucket_hashes, fingerprints
                )
            )
            is not None
        ):
            self._tables[-1] = updated_table
            return
        min_buckets = int(
            len(bucket_hashes) / (_SLOTS_PER_BUCKET * _INITIAL_LOAD_FACTOR)
        )
        n_buckets = 2 ** max([min_buckets, *map(len, self._tables)]).bit_length()
        while (
            updated_table := _try_insert_keys(
                np.zeros((n_buckets, _SLOTS_PER_BUCKET), _FINGERPRINT_DTYPE),
                bucket_hashes,
                fingerprints,
            )
        ) is None:
            n_buckets *= 2
        self._tables.append(updated_table)

    def delete(self, keys: Iterable[bytes]) -> None:
        """Delete keys, searching the largest table first.

        Keys that collide in a larger table also collide in the smaller ones, so the remaining entry matches either key.
        """
        bucket_hashes, fingerprints = _split_digests(keys)
        pending = np.ones(len(bucket_hashes), bool)
        for table in reversed(self._tables):
            for buckets in _get_candidate_buckets(table, bucket_hashes, fingerprints):
                for slot in range(_SLOTS_PER_BUCKET):
                    match_indices = np.flatnonzero(
                        pending & (table[buckets, slot] == fingerprints)
                    )
                    matched_buckets, first_indices = np.unique(
                        buckets[match_indices], return_index=True
                    )
                    table[matched_buckets, slot] = 0
                    pending[match_indices[first_indices]] = False


def _split_digests(keys: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split each digest into a bucket hash and a fingerprint. Fingerprints are nonzero because 0 marks an empty slot."""
    halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
    return halves[:, 0], (halves[:, 1] % np.iinfo(_FINGERPRINT_DTYPE).max + 1).astype(
        _FINGERPRINT_DTYPE
    )


def _get_candidate_buckets(
    table: np.ndarray, buckets: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return buckets % len(table), (
        buckets ^ (fingerprints.astype(np.int64) * 0x5BD1E995)
    ) % len(table)


def _try_insert_keys(
    table: np.ndarray, bucket_hashes: np.ndarray, fingerprints: np.ndarray
) -> np.ndarray | None:
    """Return a copy of the table with the keys inserted, or None if they do not fit. Each pass inserts one key per bucket."""
    table, pending, buckets = (
        table.copy(),
        fingerprints.copy(),
        bucket_hashes % len(table),
    )
    if len(pending) > np.count_nonzero(table == 0):
        return None
    rng = np.random.default_rng(0)
    for _ in range(_MAX_KICKS):
        if not len(pending):
            return table
        target_buckets, first_indices = np.unique(buckets, return_index=True)
        is_free = table[target_buckets] == 0
        slots = np.where(
            is_free.any(axis=1),
            is_free.argmax(axis=1),
            rng.integers(_SLOTS_PER_BUCKET, size=len(target_buckets)),
        )
        pending[first_indices], table[target_buckets, slots] = (
            table[target_buckets, slots],
            pending[first_indices],
        )
        buckets = _get_candidate_buckets(table, buckets, pending)[1][pending > 0]
        pending = pending[pending > 0]
    return None
