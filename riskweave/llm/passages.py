"""Find candidate duplicate passages in a corpus and the earlier passages they may have been copied from.

A *window* is a fixed number of consecutive words. Its *anchor* is its minimizer: the smallest hash of the shorter
n-grams inside it (winnowing; Schleimer et al., 2003). Identical windows have the same anchor, and a *run* of about
sixteen adjacent windows shares one. One row per run is therefore enough to rule out windows that cannot occur in two
documents, with no false negatives. An anchor is *varied* if its runs differ in content; only then does each of its
windows need its own fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.batches import (
    TokenizedBatch,
    enumerate_runs,
    find_run_boundaries,
    split_batches_by_size,
)
from riskweave.llm.columns import ROW_KEY
from riskweave.llm.shuffles import Store, join_salted, scratch_storage

_WINDOWS_PER_PASSAGE = 512


class _MinimizerRuns(NamedTuple):
    owners: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray


def find_candidate_passages(
    texts: DataFrame, window_size: int, store: Store
) -> DataFrame:
    """Return passages that cover every window occurring in more than one document.

    The columns are ``(doc, text_hash, start, n_words, text, traces, passage)``. ``start`` is a word offset, ``traces``
    are fingerprints covering all of the passage's windows, and ``passage`` is a unique ID. Long spans are split into
    overlapping passages.
    """

    def build_run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            words = TokenizedBatch(batch["text"])
            runs = _find_minimizer_runs(words, window_size)
            rows = (
                batch.select(ROW_KEY)
                .take(runs.owners)
                .append_column("anchor", runs.anchors)
            )
            yield rows.append_column(
                "content", words.hashes(runs.starts, runs.n_windows + window_size - 1)
            )

    def build_passage_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _extract_anchored_passages(batch, window_size)
            for batch in split_batches_by_size(batches)
        )

    with scratch_storage(texts.sparkSession) as temp_store:
        runs = temp_store(
            texts.mapInArrow(
                build_run_rows,
                "doc bigint, text_hash bigint, anchor bigint, content bigint",
            )
        )
        shared_anchors = temp_store(
            _aggregate_shared_keys(
                runs, "anchor", is_varied="min(content) < max(content)"
            )
        )
        runs_by_doc = join_salted(
            runs.drop("content"), shared_anchors, "anchor", "n_rows"
        ).groupBy(ROW_KEY)
        varied_anchors = F.expr("collect_set(IF(is_varied, anchor, NULL)) AS varied")
        doc_anchors = store(
            runs_by_doc.agg(F.collect_set("anchor").alias("shared"), varied_anchors)
        )

    schema = "doc bigint, text_hash bigint, start bigint, n_words bigint, text string, traces array<bigint>"
    passages = texts.join(doc_anchors, ROW_KEY).mapInArrow(build_passage_rows, schema)
    return store(passages.withColumn("passage", F.monotonically_increasing_id()))


def find_candidate_sources(passages: DataFrame, store: Store) -> DataFrame:
    """Return ``(passage, source)`` pairs, where ``source`` has the first occurrence of one of the passage's fingerprints."""
    fingerprints = passages.select("doc", "passage", F.explode("traces").alias("trace"))
    first_occurrences = store(
        _aggregate_shared_keys(
            fingerprints, "trace", first_doc="min(doc)", source="min_by(passage, doc)"
        )
    )
    duplicates = join_salted(fingerprints, first_occurrences, "trace", "n_rows").filter(
        "doc > first_doc"
    )
    return store(duplicates.select("passage", "source").distinct())


def _aggregate_shared_keys(df: DataFrame, key: str, **aggregates: str) -> DataFrame:
    aggregates |= {"n_rows": "count(*)", "is_shared": "min(doc) < max(doc)"}
    grouped = df.groupBy(key).agg(
        *(F.expr(sql).alias(name) for name, sql in aggregates.items())
    )
    return grouped.filter("is_shared").drop("is_shared")


def _find_minimizer_runs(words: TokenizedBatch, window_size: int) -> _MinimizerRuns:
    """Group consecutive windows that share a minimizer into runs.

    The sliding minimum is computed by range doubling. Repetitive text produces long runs, which are split.
    """
    ngram_size = max(1, 3 * window_size // 8)
    minima = words.hashes(np.arange(len(words.words) - ngram_size + 1), ngram_size)
    range_size = 1
    while step := min(range_size, window_size - ngram_size + 1 - range_size):
        minima = np.minimum(minima[:-step], minima[step:])
        range_size = range_size + step
    text_ids, starts = words.windows(window_size)
    anchors = minima[starts]
    bounds = find_run_boundaries(text_ids, anchors)
    run_ids, chunk_ids = enumerate_runs(-(-np.diff(bounds) // _WINDOWS_PER_PASSAGE))
    run_starts = bounds[run_ids] + chunk_ids * _WINDOWS_PER_PASSAGE
    return _MinimizerRuns(
        text_ids[run_starts],
        starts[run_starts],
        np.diff(run_starts, append=len(starts)),
        anchors[run_starts],
    )


def _extract_anchored_passages(
    batch: pa.RecordBatch, window_size: int
) -> pa.RecordBatch:
    def has_anchor_in(runs: _MinimizerRuns, column: str) -> np.ndarray:
        return pc.is_in(runs.anchors, batch[column].flatten()).to_numpy(False)

    words = TokenizedBatch(batch["text"])
    runs = _find_minimizer_runs(words, window_size)
    runs = _MinimizerRuns(*np.array(runs)[:, has_anchor_in(runs, "shared")])
    is_varied = has_anchor_in(runs, "varied")
    run_ids, offsets = enumerate_runs(np.where(is_varied, runs.n_windows, 1))
    fingerprints = words.hashes(
        runs.starts[run_ids] + offsets,
        np.where(is_varied, 1, runs.n_windows)[run_ids] + window_size - 1,
    )

    windows_before = np.cumsum(runs.n_windows) - runs.n_windows
    span_bounds = find_run_boundaries(runs.owners, runs.starts - windows_before)
    offsets_in_span = runs.starts - np.repeat(
        runs.starts[span_bounds[:-1]], np.diff(span_bounds)
    )
    bounds = np.union1d(
        span_bounds, find_run_boundaries(offsets_in_span // _WINDOWS_PER_PASSAGE)
    )
    text_ids = runs.owners[bounds[:-1]]
    starts = runs.starts[bounds[:-1]]
    n_words = (runs.starts + runs.n_windows)[bounds[1:] - 1] - starts + window_size - 1
    return pa.record_batch(
        {
            **{name: batch[name].take(text_ids) for name in ROW_KEY},
            "start": starts - words.starts[text_ids],
            "n_words": n_words,
            "text": words.joined(starts, n_words),
            "traces": pa.ListArray.from_arrays(
                np.searchsorted(run_ids, bounds).astype(np.int32), fingerprints
            ),
        }
    )
