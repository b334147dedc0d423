"""k-nearest-neighbour search that tries increasingly expensive methods until the sampled recall meets its target.

The first stage uses an inverted file (IVF) index: each query point probes a bounded number of its nearest k-means
cells.

If recall is too low, a forest of random-projection trees (Bawa et al., 2005) adds candidates. A point's path in a tree
records which side of each random hyperplane it falls on. Sorting by path makes subtrees contiguous, and splitting the
sorted points into equal ranges bounds the leaf size regardless of skew: a large group of duplicates simply spans
several leaves. Each leaf is searched exactly. All candidates are then refined with NN-descent (neighbours of
neighbours), at linear cost per iteration.

The exact fallback uses the distance to a point's k-th candidate as its search radius (``reach``), an upper bound on
the distance to any true neighbour. Points are hash-partitioned into blocks of bounded size, and each pair of blocks
(a *tile*) is searched for points within that radius. This shuffles each point once per block, and on high-dimensional
data the computation approaches that of an all-pairs comparison.

Tables with one row per point use shuffle joins, because a broadcast join would collect them on the driver.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from riskweave.functions.distances import (
    MAX_PRODUCTS_PER_CHUNK,
    find_pairs_within_radius,
)
from riskweave.functions.matrices import to_matrix
from riskweave.functions.scalars import seeded_hash
from riskweave.learning.cells import IvfIndex
from riskweave.learning.refinement import (
    NEIGHBOUR_LIST_SCHEMA,
    build_neighbour_lists,
    merge_neighbour_lists,
    refine_neighbour_lists,
)
from riskweave.operators.ranks import with_rank
from riskweave.runtime import materialize

log = logging.getLogger(__name__)

MAX_CELL_PROBES = 256
MAX_LEAF_POINTS = 2048
N_TREES = 8
TARGET_RECALL = 0.95

_RECALL_SAMPLE_SIZE = 1024
_INITIAL_CELL_PROBES = 64
_EXTRA_NEIGHBOURS = 11
_LONGEST_LIST = 256
_PATH_BITS = 62
_N_PIVOTS = 256
_VALUES_PER_BLOCK = 2**22
_MAX_POINTS_PER_BOX = 512


def find_nearest_neighbours(
    points: DataFrame,
    id_cols: Sequence[str],
    k: int,
    *,
    carry: Sequence[str] = (),
    where: str = "true",
    recall: float = TARGET_RECALL,
    cell_visits: int = MAX_CELL_PROBES,
    n_trees: int = N_TREES,
    leaf_points: int = MAX_LEAF_POINTS,
    seed: int = 0,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours for each query point, that is, each point that satisfies ``where``.

    ``points`` must be materialized, uniquely keyed by ``id_cols``, and have an array column ``point``. The result
    contains the query's ``id_cols`` and ``carry`` columns, the neighbour's as ``neighbour_<column>``, the exact
    Euclidean ``distance``, and the 1-based rank ``neighbour_no``, with ties broken by the lower ID. A point is never
    its own neighbour. If there are fewer than ``k`` other points, all of them are returned.

    ``recall`` is the minimum fraction of returned neighbours that are among the true ``k`` nearest, measured by brute
    force on a seeded sample of 1,024 query points. With ``recall=1``, or if the approximate methods cannot meet the
    target, the search is exact for all queries, at quadratic cost. ``cell_visits``, ``n_trees`` and ``leaf_points``
    bound the per-point work of the approximate methods; they never lower the recall target.
    """
    if not 0 < 2 * k < leaf_points:
        raise ValueError(
            f"k must lie between 1 and half the {leaf_points} points of a leaf"
        )
    columns = [*id_cols, *carry]
    flagged_points = points.selectExpr(
        *dict.fromkeys([*columns, "point"]), f"({where}) IS TRUE AS _asks"
    )
    n_points, n_dims = points.selectExpr("count(*)", "max(size(point))").first()
    config = _SearchConfig(k, n_points, n_dims, n_trees, leaf_points, seed)
    if recall < 1 and n_points > leaf_points:
        nodes = materialize(with_rank(flagged_points, [], id_cols, "node"))
        ground_truth = _sample_true_kth_distances(nodes, k, seed)
        neighbour_lists, measured_recall = _search_ivf_index(
            nodes, ground_truth, config, recall, cell_visits
        )
        if measured_recall < recall:
            neighbour_lists = _refine_to_target_recall(
                nodes, ground_truth, neighbour_lists, config, recall
            )
        if neighbour_lists is not None:
            return _resolve_neighbour_ids(neighbour_lists, nodes, columns, k)
    return _find_exact_neighbours(flagged_points, id_cols, columns, config)


class _SearchConfig(NamedTuple):
    k: int
    n_points: int
    width: int
    n_trees: int
    leaf_points: int
    seed: int


def _search_ivf_index(
    nodes: DataFrame,
    ground_truth: DataFrame,
    config: _SearchConfig,
    recall: float,
    max_probes: int,
) -> tuple[DataFrame, float]:
    """Search the nearest IVF cells and return the neighbour lists with their measured recall.

    Each query's own cell provides its initial search radius. The number of probes then doubles until the recall
    target or ``max_probes`` is reached. Recall is reported as 0 if any query has fewer than ``k`` neighbours.
    """
    k = config.k
    index = IvfIndex.fit(nodes, config.n_points, config.width, config.seed)
    unbounded_nodes = nodes.withColumn("reach", F.lit(math.inf))
    cell_assignments = materialize(index.visits(unbounded_nodes, 0, 1))
    neighbour_lists = materialize(
        index.search(
            cell_assignments, index.visits(unbounded_nodes.where("_asks"), 0, 1), k
        )
    )
    n_probes = 1
    measured_recall = 0.0
    max_probes = min(max_probes, len(index.centres))
    while measured_recall < recall and n_probes < max_probes:
        previous_n_probes = n_probes
        n_probes = min(max(2 * n_probes, _INITIAL_CELL_PROBES), max_probes)
        probes = index.visits(
            _with_search_radius(nodes, neighbour_lists, k), previous_n_probes, n_probes
        )
        neighbour_lists = materialize(
            merge_neighbour_lists(
                neighbour_lists.union(index.search(cell_assignments, probes, k)), k
            )
        )
        measured_recall = _measure_recall(neighbour_lists, ground_truth, k)
    return neighbour_lists, (
        measured_recall
        if _with_search_radius(nodes, neighbour_lists, k)
        .where(F.col("reach") == math.inf)
        .isEmpty()
        else 0.0
    )


def _with_search_radius(
    nodes: DataFrame, neighbour_lists: DataFrame, k: int
) -> DataFrame:
    """Return the query nodes with ``reach`` set to the distance to their current ``k``-th neighbour, or infinity."""
    radii = neighbour_lists.selectExpr("node", f"get(distances, {k - 1}) AS reach")
    return (
        nodes.where("_asks")
        .join(radii.hint("shuffle_hash"), "node", "left")
        .fillna(math.inf, ["reach"])
    )


def _refine_to_target_recall(
    nodes: DataFrame,
    ground_truth: DataFrame,
    neighbour_lists: DataFrame,
    config: _SearchConfig,
    recall: float,
) -> DataFrame | None:
    """Add random-projection forest candidates, then run NN-descent until the recall target is met.

    The list length grows by 50% whenever an iteration improves recall by less than the remaining gap. Returns
    ``None`` if the length limit is exceeded first.
    """
    list_length = config.k + _EXTRA_NEIGHBOURS

    def search_leaf(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("node")
        query_idx, neighbour_idx, distances = _find_local_neighbours(
            to_matrix(leaf["point"]), np.arange(len(leaf)), config.k + _EXTRA_NEIGHBOURS
        )
        node_ids = leaf["node"].to_numpy()
        return build_neighbour_lists(
            node_ids[query_idx],
            node_ids[neighbour_idx],
            distances,
            np.ones(len(query_idx), bool),
            len(leaf),
        )

    leaves = assign_forest_leaves(
        nodes, ["node"], config.n_trees, config.leaf_points, config.seed
    )
    leaf_groups = leaves.join(
        nodes.select("node", "point").hint("merge"), "node"
    ).groupBy("tree", "leaf")
    neighbour_lists = materialize(
        merge_neighbour_lists(
            neighbour_lists.union(
                leaf_groups.applyInArrow(search_leaf, NEIGHBOUR_LIST_SCHEMA)
            ),
            list_length,
        )
    )
    measured_recall = _measure_recall(neighbour_lists, ground_truth, config.k)
    while measured_recall < recall:
        if list_length > config.k + _LONGEST_LIST:
            return None
        neighbour_lists = materialize(
            refine_neighbour_lists(
                nodes, neighbour_lists, config.n_points, config.width, list_length
            )
        )
        previous_recall = measured_recall
        measured_recall = _measure_recall(neighbour_lists, ground_truth, config.k)
        if measured_recall - previous_recall < recall - measured_recall:
            list_length += list_length // 2
    return neighbour_lists


def _sample_true_kth_distances(nodes: DataFrame, k: int, seed: int) -> DataFrame:
    """Sample query points and compute each one's exact ``k``-th nearest neighbour distance in a single scan."""
    sample = (
        nodes.where("_asks")
        .orderBy(F.expr(seeded_hash(seed, "'probe'", "node")))
        .limit(_RECALL_SAMPLE_SIZE)
    )
    sample = sample.select("node", "point").toArrow()

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Keep k + 1 distances because each sampled point also matches itself.
        best_distances = np.full((len(sample), k + 1), np.inf)
        for batch in filter(len, batches if len(sample) else ()):
            query_idx, _, distances = _find_neighbours_within_radius(
                to_matrix(sample["point"]),
                best_distances[:, k],
                to_matrix(batch["point"]),
                k + 1,
            )
            batch_distances = np.full_like(best_distances, np.inf)
            batch_distances[
                query_idx,
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx),
            ] = distances
            best_distances = np.sort(np.c_[best_distances, batch_distances])[:, : k + 1]
        yield pa.record_batch(
            {
                "node": sample["node"].to_numpy().repeat(k + 1),
                "reach": best_distances.ravel(),
            }
        )

    partition_distances = nodes.select("point").mapInArrow(
        scan_partition, "node bigint, reach double"
    )
    rank = F.row_number().over(Window.partitionBy("node").orderBy("reach"))
    return materialize(
        partition_distances.withColumn("place", rank).where(F.col("place") == k + 1)
    )


def _measure_recall(
    neighbour_lists: DataFrame, ground_truth: DataFrame, k: int
) -> float:
    n_correct_sql = f"size(filter(slice(distances, 1, {k}), distance -> distance <= reach * (1 + 1e-9)))"
    sampled_lists = neighbour_lists.join(F.broadcast(ground_truth), "node")
    recall, list_length = sampled_lists.selectExpr(
        f"avg({n_correct_sql}) / {k}", "max(size(others))"
    ).first()
    log.info("lists of %s neighbours have a recall of %s", list_length, recall)
    return 1.0 if recall is None else recall


def _resolve_neighbour_ids(
    neighbour_lists: DataFrame, nodes: DataFrame, columns: Sequence[str], k: int
) -> DataFrame:
    explode_sql = (
        f"posexplode(slice(arrays_zip(others, distances), 1, {k})) AS (_place, _entry)"
    )
    edges = (
        nodes.where("_asks")
        .join(neighbour_lists.hint("merge"), "node")
        .selectExpr(*columns, explode_sql)
    )
    neighbour_lookup = nodes.selectExpr(
        "node", *(f"{name} AS neighbour_{name}" for name in columns)
    )
    return edges.join(
        neighbour_lookup.hint("merge"), F.col("_entry.others") == F.col("node")
    ).selectExpr(
        *columns,
        *neighbour_lookup.columns[1:],
        "_entry.distances AS distance",
        "_place + 1 AS neighbour_no",
    )


def _find_exact_neighbours(
    points: DataFrame,
    id_cols: Sequence[str],
    columns: Sequence[str],
    config: _SearchConfig,
) -> DataFrame:
    k, n_points, n_dims, n_trees, leaf_points, seed = config
    schema = points.selectExpr(
        *columns, *(f"{c} AS neighbour_{c}" for c in columns), "0D AS distance"
    ).schema

    def search_leaf(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by([(name, "ascending") for name in id_cols])
        query_idx, neighbour_idx, distances = _find_local_neighbours(
            to_matrix(leaf["point"]), np.flatnonzero(leaf["_asks"]), k
        )
        attributes = leaf.select(columns)
        return pa.table(
            [*attributes.take(query_idx), *attributes.take(neighbour_idx), distances],
            names=schema.names,
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([(name, "ascending") for name in id_cols])
        queries = tile.filter(tile["_reach"].is_valid())
        references = tile.filter(tile["_reach"].is_null())
        if not len(queries) or not len(references):
            return to_arrow_schema(schema).empty_table()
        # Request k + 1 neighbours because a point may match itself.
        query_idx, neighbour_idx, distances = _find_neighbours_within_radius(
            to_matrix(queries["point"]),
            queries["_reach"].to_numpy(),
            to_matrix(references["point"]),
            k + 1,
        )
        pair_columns = [
            *queries.select(columns).take(query_idx),
            *references.select(columns).take(neighbour_idx),
        ]
        return pa.table([*pair_columns, distances], names=schema.names)

    assigned_points = assign_forest_leaves(
        points, id_cols, n_trees, leaf_points, seed
    ).join(points.hint("merge"), list(id_cols))
    leaf_neighbours = _best(
        assigned_points.groupBy("tree", "leaf").applyInArrow(search_leaf, schema),
        id_cols,
        k,
    )
    if n_points <= leaf_points:
        return leaf_neighbours

    leaf_neighbours = materialize(leaf_neighbours)
    # Skip queries that already have k duplicates, since a distance of zero cannot be improved.
    radii = leaf_neighbours.where(f"neighbour_no = {k} AND distance > 0").selectExpr(
        *id_cols, "distance AS _reach"
    )
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max(
            n_points * n_dims / _VALUES_PER_BLOCK,
            min(math.sqrt(2 * parallelism), n_points / leaf_points),
        )
    )
    tiles = _tiles(points.drop("_asks"), radii, id_cols, n_blocks)
    is_not_self = " OR ".join(f"NOT {name} <=> neighbour_{name}" for name in id_cols)
    tile_neighbours = (
        tiles.groupBy("_tile").applyInArrow(search_tile, schema).where(is_not_self)
    )
    return _best(
        leaf_neighbours.drop("neighbour_no").unionByName(tile_neighbours), id_cols, k
    )


def assign_forest_leaves(
    points: DataFrame, id_cols: Sequence[str], n_trees: int, leaf_points: int, seed: int
) -> DataFrame:
    """Assign each point to a ``leaf`` in each random-projection ``tree``.

    If all points fit in one leaf, the trees would be identical, so only one is returned.
    """
    n_leaves = math.ceil(points.count() / leaf_points)
    if n_leaves <= 1:
        return points.selectExpr(*id_cols, "0 AS tree", "0L AS leaf")
    pivots = (
        points.orderBy(F.expr(seeded_hash(seed, *id_cols)))
        .limit(_N_PIVOTS)
        .select("point")
        .toArrow()
    )
    paths = _compute_tree_paths(to_matrix(pivots["point"]), n_trees, seed)
    paths_df = points.select(
        *id_cols, F.posexplode(paths).alias("tree", "place")
    ).select(*id_cols, "tree", "place.*")
    ranked_df = with_rank(paths_df, ["tree"], ["path", "rest", *id_cols], "place")
    return ranked_df.selectExpr(
        *id_cols, "tree", f"place * {n_leaves}BD DIV place_total AS leaf"
    )


def _best(candidates: DataFrame, id_cols: Sequence[str], k: int) -> DataFrame:
    """Deduplicate the candidates and keep the ``k`` nearest for each point, ranked by ``neighbour_no``."""
    neighbour_id_cols = [f"neighbour_{name}" for name in id_cols]
    rank = F.row_number().over(
        Window.partitionBy(*id_cols).orderBy("distance", *neighbour_id_cols)
    )
    deduplicated_df = candidates.repartition(*id_cols).dropDuplicates(
        [*id_cols, *neighbour_id_cols]
    )
    return deduplicated_df.withColumn("neighbour_no", rank).where(
        F.col("neighbour_no") <= k
    )


def _tiles(
    points: DataFrame, radii: DataFrame, id_cols: Sequence[str], n_blocks: int
) -> DataFrame:
    """Replicate the points into one ``_tile`` partition per pair of blocks.

    Each tile holds one block's query points (with ``_reach`` set) and one block's reference points (with null
    ``_reach``).
    """
    block_id = F.pmod(F.xxhash64(*id_cols), F.lit(n_blocks)).cast("int")
    row_tiles = F.sequence(block_id * n_blocks, (block_id + 1) * n_blocks - 1)
    column_tiles = F.sequence(block_id, F.lit(n_blocks**2 - 1), F.lit(n_blocks))
    queries = points.join(radii.hint("shuffle_hash"), list(id_cols)).withColumn(
        "_tile", F.explode(row_tiles)
    )
    references = points.withColumn("_tile", F.explode(column_tiles))
    return queries.unionByName(references, allowMissingColumns=True).repartitionById(
        n_blocks**2, "_tile"
    )


def _compute_tree_paths(pivots: np.ndarray, n_trees: int, seed: int) -> Column:
    """Compute a point's ``path`` in each tree, plus an extra projection, ``rest``, to break ties between equal paths.

    Hyperplanes are derived from the sampled ``pivots`` so that they follow the data's location and spread. The first
    ones split near the median; deeper ones get increasing jitter so that they also split low-dimensional data.
    """
    rng = np.random.default_rng(abs(seed))
    n_planes = n_trees * (_PATH_BITS + 1)
    normals = (pivots - pivots.mean(axis=0)).T @ rng.normal(
        size=(len(pivots), n_planes)
    )
    quantile_jitter = np.tile(np.linspace(0, 1, _PATH_BITS + 1), n_trees) * rng.uniform(
        -0.5, 0.5, n_planes
    )
    offsets = np.sort(pivots @ normals, axis=0)[
        ((0.5 + quantile_jitter) * len(pivots)).astype(int), np.arange(n_planes)
    ]
    bit_values = 2 ** np.arange(_PATH_BITS)[::-1]

    def compute_paths(batch: pa.Array) -> pa.Array:
        projections = (to_matrix(batch) @ normals - offsets).reshape(-1, _PATH_BITS + 1)
        path_structs = pa.StructArray.from_arrays(
            [(projections[:, :-1] > 0) @ bit_values, projections[:, -1]],
            ["path", "rest"],
        )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * n_trees, path_structs
        )

    return F.arrow_udf(compute_paths, "array<struct<path: bigint, rest: double>>")(
        "point"
    )


def _find_local_neighbours(
    points: np.ndarray, query_idx: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find up to ``k`` nearest neighbours of the rows at ``query_idx`` by brute force, excluding self-matches.

    Returns parallel arrays of query indices, neighbour indices and distances.
    """
    neighbour_idx = np.empty((len(query_idx), min(k, len(points) - 1)), dtype=int)
    half_sq_norms = np.einsum("ij,ij->i", points, points) / 2
    chunk_size = math.ceil(MAX_PRODUCTS_PER_CHUNK / len(points))
    for start in range(0, len(query_idx), chunk_size):
        selected_idx = query_idx[start : start + chunk_size]
        similarity = points[selected_idx] @ points.T - half_sq_norms
        for rank in range(neighbour_idx.shape[1]):
            similarity[np.arange(len(selected_idx)), selected_idx] = -np.inf
            selected_idx = neighbour_idx[start : start + chunk_size, rank] = (
                similarity.argmax(axis=1)
            )
    distances = np.linalg.norm(points[query_idx, None] - points[neighbour_idx], axis=2)
    return (
        query_idx.repeat(neighbour_idx.shape[1]),
        neighbour_idx.ravel(),
        distances.ravel(),
    )


def _find_neighbours_within_radius(
    queries: np.ndarray, reach: np.ndarray, held: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query, find up to ``k`` nearest reference points in ``held`` that are closer than its radius ``reach``.

    Returns parallel arrays of query indices, reference indices and distances.
    """
    neighbour_idx = np.full((len(queries), k), -1)
    distances = reach[:, None].repeat(k, axis=1)
    # Use a view so that the search radius shrinks as closer points are found.
    reach = distances[:, -1]
    for active_idx, box_idx in _iter_bounding_boxes(queries, reach, held):
        query_idx, reference_idx = find_pairs_within_radius(
            queries[active_idx], reach[active_idx], held[box_idx], k
        )
        query_idx = active_idx[query_idx]
        reference_idx = box_idx[reference_idx]
        updated_idx = np.unique(query_idx)
        sources = np.r_[updated_idx.repeat(k), query_idx]
        targets = np.r_[neighbour_idx[updated_idx].ravel(), reference_idx]
        pair_distances = np.r_[
            distances[updated_idx].ravel(),
            np.linalg.norm(queries[query_idx] - held[reference_idx], axis=1),
        ]
        order = np.lexsort((targets, pair_distances, sources))
        top_k = order[
            np.searchsorted(sources[order], updated_idx)[:, None] + np.arange(k)
        ]
        neighbour_idx[updated_idx], distances[updated_idx] = (
            targets[top_k],
            pair_distances[top_k],
        )
    query_idx, rank = np.nonzero(neighbour_idx >= 0)
    return query_idx, neighbour_idx[query_idx, rank], distances[query_idx, rank]


def _iter_bounding_boxes(
    queries: np.ndarray, reach: np.ndarray, held: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split the reference points ``held`` as in a k-d tree and yield ``(query indices, reference indices)`` per leaf.

    Queries whose search radius ``reach`` does not intersect a bounding box are pruned from that subtree.
    """
    stack = [(np.arange(len(queries)), np.arange(len(held)))]
    while stack:
        active_idx, box_idx = stack.pop()
        box_points = held[box_idx]
        deltas = queries[active_idx]
        deltas -= np.minimum(
            np.maximum(deltas, box_points.min(axis=0)), box_points.max(axis=0)
        )
        active_idx = active_idx[
            np.einsum("ij,ij->i", deltas, deltas) < reach[active_idx] ** 2
        ]
        if not len(active_idx):
            continue
        if len(box_idx) <= _MAX_POINTS_PER_BOX:
            yield active_idx, box_idx
        else:
            order = box_points[:, box_points.var(axis=0).argmax()].argsort(
                kind="stable"
            )
            stack += [(active_idx, half) for half in np.array_split(box_idx[order], 2)]
