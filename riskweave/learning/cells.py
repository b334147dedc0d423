"""Approximate nearest-neighbour search with an inverted file (IVF) index over k-means cells (Jegou et al., 2011).

Each point is *indexed* in the cell of its nearest centroid, and *probes* the next nearest cells within its search radius.
Neighbouring cells share a *batch* of bounded size, and a query is shuffled once per batch, so at most once per probe.
An oversized cell is split into *shards* of bounded size, and a query searches only one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.distances import (
    MAX_PRODUCTS_PER_CHUNK,
    find_pairs_within_radius,
    build_radius_filter_factors,
)
from riskweave.functions.matrices import (
    pack_rows,
    to_list_array,
    to_matrix,
    unpack_rows,
)
from riskweave.functions.scalars import seeded_uniform
from riskweave.learning.refinement import NEIGHBOUR_LIST_SCHEMA, build_neighbour_lists

MAX_POINTS_PER_SHARD = 8192

_TARGET_POINTS_PER_CELL = 512
_MAX_CELLS = 2**14
_MAX_SAMPLE_VALUES = 2**23
_SAMPLES_PER_CELL = 64
_KMEANS_ITERATIONS = 6
_VALUES_PER_BATCH = 2**22
_MAX_VALUES_PER_CHUNK = 2**21
_VALUES_PER_PROBE = 8
_ASSIGNMENT_SCHEMA = (
    "node bigint, point binary, reach double, batch int, pieces array<bigint>"
)


@dataclass(frozen=True)
class IvfIndex:
    """An IVF index: the centroids (``centres``), ordered for spatial locality, and the ``sizes`` of their cells."""

    centres: np.ndarray
    sizes: np.ndarray
    piece_points: int
    batch_points: int

    @classmethod
    def fit(
        cls,
        nodes: DataFrame,
        n_points: int,
        n_dims: int,
        seed: int,
        piece_points: int = MAX_POINTS_PER_SHARD,
    ) -> IvfIndex:
        """Fit centroids on a seeded sample (64 points per cell, at most 64 MB), then count all points per cell."""
        max_samples = math.ceil(_MAX_SAMPLE_VALUES / n_dims)
        n_cells = min(
            max(math.isqrt(n_points), n_points // _TARGET_POINTS_PER_CELL),
            math.ceil(max_samples / 8),
            _MAX_CELLS,
        )
        n_samples = min(_SAMPLES_PER_CELL * n_cells, max_samples)
        randomised = nodes.selectExpr(
            "point", f"{seeded_uniform(seed, 'cells', 'node')} AS draw"
        )
        sample = (
            randomised.filter(F.col("draw") < 2 * n_samples / n_points)
            .orderBy("draw")
            .limit(n_samples)
        )

        def fit_centroids(table: pa.Table) -> pa.Table:
            means = _fit_kmeans(to_matrix(table.sort_by("draw")["point"]), n_cells)
            return pa.table({"centre": to_list_array(means)})

        centroids = (
            sample.groupBy()
            .applyInArrow(fit_centroids, "centre array<double>")
            .toArrow()
        )
        centroids = _sort_by_kd_tree(to_matrix(centroids["centre"]))

        def assign_points(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record_batch in filter(len, batches):
                yield pa.record_batch(
                    {"cell": _assign_cells(centroids, to_matrix(record_batch["point"]))}
                )

        cell_counts = (
            nodes.select("point")
            .mapInArrow(assign_points, "cell bigint")
            .groupBy("cell")
            .count()
        )
        non_empty_cells, sizes = np.array(sorted(cell_counts.collect())).T
        points_per_core = math.ceil(
            n_points / nodes.sparkSession.sparkContext.defaultParallelism
        )
        return cls(
            centroids[non_empty_cells],
            sizes,
            piece_points,
            min(math.ceil(_VALUES_PER_BATCH / n_dims), points_per_core),
        )

    def visits(self, queries: DataFrame, start_rank: int, end_rank: int) -> DataFrame:
        """Assign each ``node`` and ``point`` to its nearest cells ranked in ``[start_rank, end_rank)``; 0 is its own cell.

        Cells that cannot contain a point closer than the search radius (``reach``) are pruned. Each output row lists
        the shards (``pieces``) to probe in one ``batch``.
        """
        return queries.select("node", "point", "reach").mapInArrow(
            partial(self._seats, start_rank, end_rank), _ASSIGNMENT_SCHEMA
        )

    def search(self, indexed: DataFrame, probes: DataFrame, k: int) -> DataFrame:
        """List the ``k`` nearest other indexed points within the radius, per query and batch. Queries are streamed."""
        assignments = indexed.withColumn(
            "reach", F.lit(None).cast("double")
        ).unionByName(probes)
        partitioned = assignments.repartitionById(
            math.ceil(self.sizes.sum() / self.batch_points), "batch"
        )
        return partitioned.sortWithinPartitions(F.isnotnull("reach")).mapInArrow(
            partial(_search_batch, k), NEIGHBOUR_LIST_SCHEMA
        )

    def _seats(
        self, start_rank: int, end_rank: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        n_shards = -(-self.sizes // self.piece_points)
        cell_offsets = self.sizes.cumsum() - self.sizes
        for chunk in _slice_batches(
            batches, self.centres.shape[1] + end_rank * _VALUES_PER_PROBE
        ):
            points = to_matrix(chunk["point"])
            cells, distances = _find_nearest_centroids(self.centres, points, end_rank)
            # The triangle inequality gives a lower bound on the distance to any point in a cell.
            lower_bounds = (distances[:, start_rank:] - distances[:, :1]) / 2
            row_idx, probe_idx = np.nonzero(
                lower_bounds < chunk["reach"].to_numpy()[:, None]
            )
            cells = cells[row_idx, start_rank + probe_idx]
            hashes = (
                _fibonacci_hash(chunk["node"].to_numpy())[row_idx]
                + start_rank
                + probe_idx
            )
            # A shard's id is its offset: the number of points that precede it.
            shards = (
                cell_offsets[cells]
                + hashes % n_shards[cells] * self.sizes[cells] // n_shards[cells]
            )
            shards = shards[np.lexsort((shards, row_idx))]
            batch_ids = (shards // self.batch_points).astype(np.int32)
            starts = np.flatnonzero(
                np.diff(row_idx, prepend=-1) | np.diff(batch_ids, prepend=-1)
            )
            shard_lists = pa.ListArray.from_arrays(
                pa.array(np.r_[starts, len(row_idx)], pa.int32()), shards
            )
            packed = chunk.set_column(
                chunk.schema.get_field_index("point"), "point", pack_rows(points)
            )
            assignments = pa.record_batch(
                {
                    "row": row_idx[starts],
                    "batch": batch_ids[starts],
                    "pieces": shard_lists,
                }
            )
            for assignment_chunk in _slice_batches([assignments], points.shape[1]):
                assigned = packed.take(assignment_chunk["row"]).append_column(
                    "batch", assignment_chunk["batch"]
                )
                yield assigned.append_column("pieces", assignment_chunk["pieces"])


def _fit_kmeans(sample: np.ndarray, n_cells: int) -> np.ndarray:
    """Run a few Lloyd iterations, initialised from the first points, deduplicated. Empty clusters are dropped."""
    centroids = np.unique(sample[:n_cells], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        _, labels, sizes = np.unique(
            _assign_cells(centroids, sample), return_inverse=True, return_counts=True
        )
        centroids = (
            np.add.reduceat(
                sample[labels.argsort(kind="stable")], sizes.cumsum() - sizes
            )
            / sizes[:, None]
        )
    return centroids


def _assign_cells(centroids: np.ndarray, points: np.ndarray) -> np.ndarray:
    return _find_nearest_centroids(centroids, points, 1)[0].ravel()


def _sort_by_kd_tree(centroids: np.ndarray) -> np.ndarray:
    """Sort the centroids in k-d tree leaf order."""
    if len(centroids) < 3:
        return centroids
    order = centroids[:, centroids.var(axis=0).argmax()].argsort(kind="stable")
    return np.concatenate(
        [_sort_by_kd_tree(half) for half in np.array_split(centroids[order], 2)]
    )


def _fibonacci_hash(node_ids: np.ndarray) -> np.ndarray:
    """Apply Fibonacci hashing, so that even regularly spaced node ids are distributed uniformly across shards."""
    return (
        node_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
    ).astype(np.int64)


def _slice_batches(
    batches: Iterable[pa.RecordBatch], values_per_row: int
) -> Iterator[pa.RecordBatch]:
    chunk_size = math.ceil(_MAX_VALUES_PER_CHUNK / values_per_row)
    return (
        record_batch.slice(start, chunk_size)
        for record_batch in batches
        for start in range(0, len(record_batch), chunk_size)
    )


def _find_nearest_centroids(
    centroids: np.ndarray, points: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of up to ``n`` nearest centroids per point, nearest first."""
    points, centroids = points - centroids[0], centroids - centroids[0]
    left = np.c_[points, np.ones(len(points))]
    right = np.c_[-2 * centroids, np.einsum("ij,ij->i", centroids, centroids)].T
    n = min(n, len(centroids))
    chunk_size = math.ceil(MAX_PRODUCTS_PER_CHUNK / len(centroids))
    nearest = np.empty((len(points), n), int)
    partial_sq_dists = np.empty((len(points), n))
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(points), chunk_size)
    ):
        chunk_sq_dists = left[chunk] @ right
        nearest[chunk] = (
            chunk_sq_dists.argmin(axis=1)[:, None]
            if n == 1
            else chunk_sq_dists.argpartition(n - 1)[:, :n]
        )
        partial_sq_dists[chunk] = np.take_along_axis(chunk_sq_dists, nearest[chunk], 1)
    distances = np.sqrt(
        (
            np.sort(partial_sq_dists) + np.einsum("ij,ij->i", points, points)[:, None]
        ).clip(min=0)
    )
    return np.take_along_axis(nearest, partial_sq_dists.argsort(), 1), distances


def _search_batch(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Buffer the indexed points (sorted first, with null ``reach``), then search one Arrow batch of queries at a time."""
    buffered = []
    for record_batch in batches:
        buffered.append(record_batch.slice(0, record_batch["reach"].null_count))
        if len(first_queries := record_batch.slice(record_batch["reach"].null_count)):
            break
    else:
        return
    indexed = pa.Table.from_batches(buffered)
    indexed_shards = pc.list_flatten(indexed["pieces"]).to_numpy()
    indexed_ids = indexed["node"].to_numpy()
    order = np.lexsort((indexed_ids, indexed_shards))
    indexed_shards = indexed_shards[order]
    indexed_ids = indexed_ids[order]
    indexed_points = unpack_rows(indexed["point"])[order]
    for queries in chain([first_queries], batches):
        yield from _search_queries(
            queries, indexed_shards, indexed_ids, indexed_points, k
        ).to_batches()


def _search_queries(
    queries: pa.RecordBatch,
    indexed_shards: np.ndarray,
    indexed_ids: np.ndarray,
    indexed_points: np.ndarray,
    k: int,
) -> pa.Table:
    query_ids = queries["node"].to_numpy()
    radii = queries["reach"].to_numpy()
    query_points = unpack_rows(queries["point"])
    shards = pc.list_flatten(queries["pieces"]).to_numpy()
    order = shards.argsort(kind="stable")
    query_idx = np.arange(len(queries)).repeat(
        pc.list_value_length(queries["pieces"]).to_numpy()
    )[order]
    shards, starts = np.unique(shards[order], return_index=True)

    left, right = build_radius_filter_factors(query_points, radii, indexed_points)
    edges = [(query_ids[:0], indexed_ids[:0], radii[:0])]
    for shard, shard_queries in zip(
        shards, np.split(query_idx, starts[1:]), strict=True
    ):
        start, end = np.searchsorted(indexed_shards, [shard, shard + 1])
        if start < end:
            is_candidate = left[shard_queries] @ right[start:end].T >= 0
            # Use k + 1 because a point may match itself. Only queries with more candidates need a top-k selection.
            needs_top_k = np.count_nonzero(is_candidate, axis=1) > k + 1
            src, dst = np.divmod(
                np.flatnonzero(is_candidate[~needs_top_k]), end - start
            )
            src = shard_queries[~needs_top_k][src]
            if len(top_k_queries := shard_queries[needs_top_k]):
                top_k_src, top_k_dst = find_pairs_within_radius(
                    query_points[top_k_queries],
                    radii[top_k_queries],
                    indexed_points[start:end],
                    k + 1,
                )
                src = np.r_[src, top_k_queries[top_k_src]]
                dst = np.r_[dst, top_k_dst]
            distances = np.linalg.norm(
                query_points[src] - indexed_points[start + dst], axis=1
            )
            in_radius = distances <= radii[src]
            edges.append(
                (
                    query_ids[src[in_radius]],
                    indexed_ids[start + dst[in_radius]],
                    distances[in_radius],
                )
            )
    src, dst, distances = map(np.concatenate, zip(*edges, strict=True))
    valid_idx = np.flatnonzero(src != dst)
    valid_idx = valid_idx[dst[valid_idx].argsort(kind="stable")]
    return build_neighbour_lists(
        src[valid_idx],
        dst[valid_idx],
        distances[valid_idx],
        np.ones(len(valid_idx), bool),
        k,
    )
