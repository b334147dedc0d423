"""MinHash signatures of word shingles and Bayesian pruning of candidate pairs (Satuluri and Parthasarathy, 2012)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.llm.batches import TokenizedBatch, enumerate_runs

_SIGNATURE_DTYPE = np.dtype("<u2")
_VALUES_PER_PRUNING_STEP = 32
_MAX_DENSE_CELLS = 2**22


@dataclass(frozen=True)
class MinHashSimilarity:
    """Match texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    A pair becomes a candidate if it collides in any of ``n_bands`` LSH bands of ``band_size`` MinHash values, and is
    pruned as soon as its probability of reaching the threshold falls below ``tolerance``. With the defaults, these
    two steps have a false negative rate of about 3 per million at the threshold, and far lower above it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_size: int = 5
    tolerance: float = 1e-8
    seed: int = 0

    @property
    def n_values(self) -> int:
        return self.n_bands * self.band_size

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and hash of every shingle, including duplicates.

        A text with fewer than ``shingle_words`` words is treated as a single shingle.
        """
        words = TokenizedBatch(texts)
        text_ids, offsets = enumerate_runs(
            np.maximum(words.counts - self.shingle_words + 1, 1)
        )
        return text_ids, words.hashes(
            words.starts[text_ids] + offsets,
            np.minimum(words.counts, self.shingle_words)[text_ids],
        )

    def sign(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's MinHash signature (16 bits per value) and shingle count."""
        text_ids, hashes = self.shingles(texts)
        starts = np.searchsorted(text_ids, np.arange(len(texts)))
        odd_hashes = (hashes >> 32).astype(np.uint32) | 1
        multipliers = (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.n_values, dtype=np.uint32
            )
            | 1
        )
        minima = np.stack(
            [
                np.minimum.reduceat(odd_hashes * multiplier, starts)
                for multiplier in multipliers
            ],
            axis=1,
        )
        return pa.array(
            [row.tobytes() for row in (minima >> 1).astype(_SIGNATURE_DTYPE)],
            pa.binary(),
        ), np.bincount(text_ids)

    def buckets(self, signature_col: str) -> Column:
        """Return an array column with one LSH bucket key per band."""
        width = self.band_size * _SIGNATURE_DTYPE.itemsize
        bands = range(self.n_bands)
        return F.array(
            *(
                F.xxhash64(
                    F.lit(band), F.substring(signature_col, band * width + 1, width)
                )
                for band in bands
            )
        )

    def values(self, signatures: pa.Array) -> np.ndarray:
        """Decode binary signatures into a matrix with one row per signature."""
        return np.frombuffer(
            b"".join(signatures.to_numpy(False)), _SIGNATURE_DTYPE
        ).reshape(-1, self.n_values)

    def band_hashes(self, minhashes: np.ndarray) -> np.ndarray:
        """Return a hash matrix with one row per band; texts that match in a band have the same hash in that row."""
        weights = np.cumprod(np.full(self.band_size, 0x9E3779B97F4A7C15, np.uint64))
        return np.ascontiguousarray(
            (minhashes.reshape(-1, self.n_bands, self.band_size) @ weights).T
        )

    def posteriors(self, n_compared: int) -> list[float]:
        """Return P(Jaccard similarity >= threshold) for 0 to ``n_compared`` matching values, under a uniform prior.

        This upper tail of the beta posterior equals a binomial CDF with one extra trial.
        """
        n, p = n_compared + 1, self.threshold
        return list(
            accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        )

    @cached_property
    def _least_agreements(self) -> dict[int, int]:
        prefix_lengths = [
            *range(_VALUES_PER_PRUNING_STEP, self.n_values, _VALUES_PER_PRUNING_STEP),
            self.n_values,
        ]
        return {
            n: min(
                n, sum(posterior < self.tolerance for posterior in self.posteriors(n))
            )
            for n in prefix_lengths
        }

    def prune(
        self, minhashes: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare MinHash values incrementally and return the candidate pairs that may still reach the threshold."""
        n_matches, start = np.zeros(len(left), int), 0
        for n_compared, min_matches in self._least_agreements.items():
            n_matches += (
                minhashes[left, start:n_compared] == minhashes[right, start:n_compared]
            ).sum(axis=1)
            is_candidate = n_matches >= min_matches
            start = n_compared
            left = left[is_candidate]
            right = right[is_candidate]
            n_matches = n_matches[is_candidate]
        return left, right

    def in_core(self, texts: pa.Array, sample: pa.Array) -> np.ndarray:
        """Return a mask of texts close enough to the centroid of ``sample`` that any two are guaranteed to match.

        The centroid is the set of shingles found in most of ``sample``. The intersection of two texts is at least the
        centroid minus their missing shingles, and their union is at most the centroid plus their extra shingles.
        """
        shingles, doc_freqs = np.unique(
            self._distinct_shingles(sample)[1], return_counts=True
        )
        centroid = shingles[2 * doc_freqs > len(sample)]
        text_ids, hashes = self._distinct_shingles(texts)
        n_in_centroid = np.bincount(text_ids, np.isin(hashes, centroid))
        n_missing = len(centroid) - n_in_centroid
        n_extra = np.bincount(text_ids) - n_in_centroid
        return (len(centroid) - 2 * n_missing) / (
            len(centroid) + 2 * n_extra
        ) >= self.threshold

    def _distinct_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        table = pa.table(list(self.shingles(texts)), ["owner", "hash"])
        distinct = table.group_by(table.column_names, use_threads=False).aggregate([])
        return distinct["owner"].to_numpy(), distinct["hash"].to_numpy()

    def verify(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs whose Jaccard similarity over the full shingle sets reaches the threshold."""
        text_ids, hashes = self.shingles(texts)
        packed_keys = np.sort(
            np.unique(hashes, return_inverse=True)[1] * len(texts) + text_ids
        )
        shingle_ids, text_ids = np.divmod(
            packed_keys[np.diff(packed_keys, prepend=-1) > 0], len(texts)
        )
        sizes = np.bincount(text_ids)
        is_shared = np.bincount(shingle_ids) > 1

        # Only shingles in multiple texts can be in an intersection; a matrix product counts them for all pairs at once.
        columns = (np.cumsum(is_shared) - 1)[shingle_ids][is_shared[shingle_ids]]
        text_ids = text_ids[is_shared[shingle_ids]]
        intersection_sizes = np.zeros(len(left), int)
        n_shared = int(is_shared.sum())
        block_width = max(1, min(n_shared, _MAX_DENSE_CELLS // len(texts)))
        for block_start in range(0, n_shared, block_width):
            block = slice(
                *np.searchsorted(columns, [block_start, block_start + block_width])
            )
            incidence = np.zeros((len(texts), block_width), np.float32)
            incidence[text_ids[block], columns[block] - block_start] = 1
            intersection_sizes += (incidence @ incidence.T)[left, right].astype(int)
        is_match = (
            intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
            >= self.threshold
        )
        return left[is_match], right[is_match]
