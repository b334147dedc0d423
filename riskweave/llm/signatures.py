"""Bit-sliced Bloom signatures (Goodwin et al., 2017) that give upper bounds on a document's term counts.

A document's signature is a Bloom filter with one key per term and each of the ``TERM_COUNT_THRESHOLDS`` that the
term's count reaches. The signatures of a *shard* of documents are stored transposed: a *slice* holds one bit of every
signature, so ANDing a few slices gives a bitmap of all documents that may contain a key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from riskweave.llm.batches import WordCounts, enumerate_runs

TERM_COUNT_THRESHOLDS = np.array([1, 2, 3, 5, 9, 17, 33])
DOCS_PER_SHARD = 1024

_N_PROBES = 4
_THRESHOLD_SALT = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def hash_terms(terms: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
    )


def sign(
    term_counts: WordCounts, bits_per_key: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Build signatures for documents with at least one term, yielding each shard's document indices and bit slices.

    Each slice is a row of packed bytes. Documents of similar size share a shard, so that their Bloom filters are
    neither saturated nor oversized.
    """
    entry_indices, threshold_indices = enumerate_runs(
        np.searchsorted(TERM_COUNT_THRESHOLDS, term_counts.counts, side="right")
    )
    hashes = hash_terms(term_counts.vocabulary)[term_counts.codes[entry_indices]]
    n_keys = np.bincount(term_counts.texts[entry_indices])
    key_starts = np.cumsum(n_keys) - n_keys
    nonempty_docs = np.flatnonzero(n_keys)
    signature_sizes = 2 ** np.ceil(
        np.log2(np.maximum(n_keys[nonempty_docs] * bits_per_key, 8))
    ).astype(int)
    for n_bits in np.unique(signature_sizes).tolist():
        same_size_docs = nonempty_docs[signature_sizes == n_bits]
        for doc_indices in np.split(
            same_size_docs, range(DOCS_PER_SHARD, len(same_size_docs), DOCS_PER_SHARD)
        ):
            doc_positions, key_offsets = enumerate_runs(n_keys[doc_indices])
            key_indices = key_starts[doc_indices][doc_positions] + key_offsets
            bits = np.zeros((len(doc_indices), n_bits), bool)
            bits[
                doc_positions,
                _probe_positions(
                    hashes[key_indices], threshold_indices[key_indices], n_bits
                ),
            ] = True
            yield doc_indices, np.packbits(bits, axis=0).T


def find_candidate_docs(
    slices: np.ndarray, n_docs: int, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each count threshold, yield the indices of terms that may reach it and a 0/1 document mask per term."""
    term_indices = np.arange(len(hashes))
    bitmaps = np.uint8(255)
    for threshold_index in range(len(TERM_COUNT_THRESHOLDS)):
        bitmaps = bitmaps & np.bitwise_and.reduce(
            slices[
                _probe_positions(
                    hashes[term_indices], np.array([threshold_index]), len(slices)
                )
            ]
        )
        has_candidates = bitmaps.any(axis=1)
        term_indices = term_indices[has_candidates]
        bitmaps = bitmaps[has_candidates]
        yield term_indices, np.unpackbits(bitmaps, axis=1, count=n_docs)


def _probe_positions(
    hashes: np.ndarray, threshold_indices: np.ndarray, n_bits: int
) -> np.ndarray:
    """Return the Bloom filter bit positions (slice indices) of each key, one row per probe."""
    keys = hashes ^ threshold_indices.astype(np.uint64) * _THRESHOLD_SALT
    keys = (keys ^ keys >> 32) * _HASH_MULTIPLIER
    keys = (keys ^ keys >> 29).view(np.int64)
    return (keys + np.arange(_N_PROBES)[:, None] * (keys >> 32 | 1)) & (n_bits - 1)
