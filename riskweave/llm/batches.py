"""Arrow and NumPy helpers for processing record batches on executors."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_CHUNK_BYTES = 2**20
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the total row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and offset within that run, given the lengths of consecutive runs."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - (np.cumsum(lengths) - lengths)[run_indices],
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``chunk_bytes`` of ``text`` to bound the size of derived arrays."""
    for batch in batches:
        chunk_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // chunk_bytes
        yield from (
            batch[start:end] for start, end in pairwise(find_run_boundaries(chunk_ids))
        )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by the numeric ``keys``."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = find_run_boundaries(
            *(batch[key].to_numpy() for key in keys)
        )[-2]
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending


class WordCounts:
    """Sparse word counts for a batch: word ``vocabulary[codes[i]]`` occurs ``counts[i]`` times in text ``texts[i]``.

    Entries are sorted by text index, then by code.
    """

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        packed_keys = (
            pc.list_parent_indices(tokens).filter(is_word).to_numpy() << 32
            | encoded.indices.to_numpy()
        )
        packed_keys, self.counts = np.unique(packed_keys, return_counts=True)
        self.vocabulary = encoded.dictionary.cast(pa.string())
        self.texts = packed_keys >> 32
        self.codes = packed_keys & 2**32 - 1


class TokenizedBatch:
    """The flattened words of a batch of texts. Text ``i`` has ``counts[i]`` words starting at offset ``starts[i]``."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
        self.words = tokens.flatten().filter(is_word)
        self.counts = np.bincount(
            pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
            minlength=len(texts),
        )
        self.starts = np.cumsum(self.counts) - self.counts

        encoded = self.words.cast(pa.large_binary()).dictionary_encode()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )
        weighted_hashes = word_hashes[encoded.indices.to_numpy()] * _powers(
            _HASH_BASE, len(encoded)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(weighted_hashes)]
        )
        self._inverse_powers = _powers(pow(_HASH_BASE, -1, 2**64), len(encoded) + 1)

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit rolling hash of each span, which depends only on its words and their order."""
        polynomial = (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]
        return ((polynomial ^ (polynomial >> 32)) * _HASH_MULTIPLIER).view(np.int64)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of every sliding window of ``width`` words within a single text."""
        text_indices, positions = enumerate_runs(np.maximum(self.counts - width + 1, 0))
        return text_indices, self.starts[text_indices] + positions

    def joined(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return each span of words as a space-separated string."""
        span_indices, positions = enumerate_runs(lengths)
        offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        words = self.words.take(starts[span_indices] + positions).cast(pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
