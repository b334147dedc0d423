"""Refine approximate neighbour lists with NN-descent (Dong et al., 2011), which checks neighbours of neighbours.

A *neighbour list* is a row with a ``node``, its nearest known neighbours (``others``), their ascending ``distances``,
and ``fresh`` flags that mark entries added since the last iteration. A node's neighbourhood (``circle``) consists of
the node, its neighbours and its reverse neighbours (the nodes that list it). Each iteration runs a local join that
compares all pairs within each neighbourhood. To limit skew, a hub node with many reverse neighbours is salted into
several neighbourhoods of bounded size. An iteration therefore shuffles each point at most about twice per list entry,
regardless of the number of points.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.matrices import to_matrix
from riskweave.operators.joins import join_lookup

NEIGHBOUR_LIST_SCHEMA = (
    "node bigint, others array<bigint>, distances array<double>, fresh array<boolean>"
)

_REVERSE_NEIGHBOURS_PER_ENTRY = 4
_VALUES_PER_BATCH = 2**22
_MAX_VALUES_PER_CHUNK = 2**18
_MERGE_GROUP_BITS = 11


def build_neighbour_lists(
    nodes: np.ndarray,
    neighbours: np.ndarray,
    distances: np.ndarray,
    is_new: np.ndarray,
    length: int,
) -> pa.Table:
    """Group distinct edges into lists of each node's ``length`` nearest neighbours, breaking ties by input order."""
    order = np.lexsort((distances, nodes))
    unique_nodes, starts, counts = np.unique(
        nodes[order], return_index=True, return_counts=True
    )
    nearest_idx = order[np.arange(len(order)) - starts.repeat(counts) < length]
    offsets = pa.array(np.r_[0, counts.clip(max=length).cumsum()], pa.int32())
    columns = (
        pa.ListArray.from_arrays(offsets, values[nearest_idx])
        for values in (neighbours, distances, is_new)
    )
    return pa.table([unique_nodes, *columns], ["node", "others", "distances", "fresh"])


def merge_neighbour_lists(lists: DataFrame, length: int) -> DataFrame:
    """Merge each node's neighbour lists into one deduplicated list of its ``length`` nearest neighbours."""

    def merge_bucket(bucket: pa.Table) -> pa.Table:
        nodes = bucket["node"].to_numpy()[
            pc.list_parent_indices(bucket["others"]).to_numpy()
        ]
        neighbours, distances, is_new = (
            pc.list_flatten(bucket[name]).to_numpy()
            for name in ("others", "distances", "fresh")
        )
        order = np.lexsort((is_new, neighbours, nodes))
        order = order[
            np.r_[
                True, (np.diff(nodes[order]) != 0) | (np.diff(neighbours[order]) != 0)
            ]
        ]
        return build_neighbour_lists(
            nodes[order], neighbours[order], distances[order], is_new[order], length
        )

    bucketed_lists = lists.withColumn("range", F.shiftright("node", _MERGE_GROUP_BITS))
    return bucketed_lists.groupBy("range").applyInArrow(
        merge_bucket, NEIGHBOUR_LIST_SCHEMA
    )


def refine_neighbour_lists(
    points: DataFrame, lists: DataFrame, n_points: int, width: int, length: int
) -> DataFrame:
    """Run one NN-descent iteration, keeping up to ``length`` neighbours per node.

    Both ``lists`` and ``points`` (with columns ``node`` and ``point``) must be materialized.
    """
    n_values = n_points * 2 * length * (width + length)
    n_batches = max(
        math.ceil(n_values / _VALUES_PER_BATCH),
        points.sparkSession.sparkContext.defaultParallelism,
    )
    batches = (
        circle_members(points, lists, length, n_batches)
        .repartitionById(n_batches, "batch")
        .groupBy("batch")
    )
    candidates = batches.applyInArrow(
        lambda batch: _run_local_join(batch, length), NEIGHBOUR_LIST_SCHEMA
    )
    return merge_neighbour_lists(
        lists.withColumn("fresh", F.array_repeat(F.lit(False), F.size("others"))).union(
            candidates
        ),
        length,
    )


def circle_members(
    points: DataFrame, lists: DataFrame, length: int, n_batches: int
) -> DataFrame:
    """Return one row per point and ``batch``, with the IDs of the point's neighbourhoods in that batch as ``circles``.

    Neighbourhoods with no new entries are skipped.
    """
    # A node whose neighbours are all duplicates of it cannot improve on zero distance, so it emits no reverse edges.
    reverse_edges = lists.filter("element_at(distances, -1) > 0").selectExpr(
        "node AS visitor", "inline(arrays_zip(others, fresh)) AS (node, fresh)"
    )
    n_salts = F.ceil(F.count("*") / (_REVERSE_NEIGHBOURS_PER_ENTRY * length)).alias(
        "n_lanes"
    )
    hub_nodes = reverse_edges.groupBy("node").agg(n_salts).filter("n_lanes > 1")
    salt = F.expr("coalesce(pmod(xxhash64(visitor), n_lanes), 0) AS lane")
    salted_groups = join_lookup(reverse_edges, hub_nodes, ["node"], "left").groupBy(
        "node", salt
    )
    reverse_lists = salted_groups.agg(
        F.collect_list("visitor").alias("visitors"),
        F.bool_or("fresh").alias("has_news"),
    )
    joined_lists = lists.join(reverse_lists.hint("merge"), "node", "left")
    neighbourhoods = joined_lists.filter(
        "has_news OR array_contains(fresh, true)"
    ).selectExpr(
        "xxhash64(node, lane) AS circle",
        "array_distinct(concat(array(node), others, nvl(visitors, array()))) AS members",
    )
    memberships = neighbourhoods.selectExpr(
        "explode(members) AS node", "circle", f"int(pmod(circle, {n_batches})) AS batch"
    )
    batch_memberships = memberships.groupBy("node", "batch").agg(
        F.collect_list("circle").alias("circles")
    )
    radius_sql = f"coalesce(get(distances, {length - 1}), double('inf')) AS reach"
    node_attributes = points.select("node", "point").join(
        lists.selectExpr("node", "others", radius_sql).hint("merge"), "node"
    )
    return batch_memberships.join(node_attributes.hint("merge"), "node")


def _run_local_join(batch: pa.Table, length: int) -> pa.Table:
    """List each node's new candidates: nodes that share a neighbourhood, lie within its radius and are not yet listed."""
    batch = batch.sort_by("node")
    nodes = batch["node"].to_numpy()
    radii = batch["reach"].to_numpy()
    points = to_matrix(batch["point"])
    neighbourhood_ids = pc.list_flatten(batch["circles"]).to_numpy()
    order = np.argsort(neighbourhood_ids, kind="stable")
    member_idx = pc.list_parent_indices(batch["circles"]).to_numpy()[order]
    _, starts, sizes = np.unique(
        neighbourhood_ids[order], return_index=True, return_counts=True
    )

    pairs = []
    for size in np.unique(sizes):
        neighbourhoods = member_idx[starts[sizes == size, None] + np.arange(size)]
        n_chunks = math.ceil(
            neighbourhoods.size * (size + points.shape[1]) / _MAX_VALUES_PER_CHUNK
        )
        pairs += map(
            partial(_find_candidate_pairs, points, radii),
            np.array_split(neighbourhoods, n_chunks),
        )
    pairs = np.sort(np.concatenate(pairs))

    known_neighbours = pc.list_flatten(batch["others"]).to_numpy()
    known_idx = np.searchsorted(nodes, known_neighbours).clip(max=len(nodes) - 1)
    known_pairs = (
        pc.list_parent_indices(batch["others"]).to_numpy() * len(nodes) + known_idx
    )[nodes[known_idx] == known_neighbours]
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    query_idx, neighbour_idx = np.divmod(
        pairs[~np.isin(pairs, known_pairs, assume_unique=True)], len(nodes)
    )
    chunks = np.array_split(
        np.arange(len(query_idx)),
        1 + len(query_idx) * points.shape[1] // _MAX_VALUES_PER_CHUNK,
    )
    distances = np.concatenate(
        [
            np.linalg.norm(
                points[query_idx[chunk]] - points[neighbour_idx[chunk]], axis=1
            )
            for chunk in chunks
        ]
    )
    return build_neighbour_lists(
        nodes[query_idx],
        nodes[neighbour_idx],
        distances,
        np.ones(len(query_idx), bool),
        length,
    )


def _find_candidate_pairs(
    points: np.ndarray, reach: np.ndarray, circles: np.ndarray
) -> np.ndarray:
    """Find pairs of rows in the same neighbourhood where the second lies within the first's search radius ``reach``.

    ``circles`` holds the row indices of equally sized neighbourhoods. Each pair is encoded as
    ``query_row * len(points) + neighbour_row``.
    """
    relative_points = points[circles] - points[circles[:, :1]]
    sq_norms = np.einsum("cij,cij->ci", relative_points, relative_points)
    similarity = (
        relative_points @ relative_points.transpose(0, 2, 1) - sq_norms[:, None, :] / 2
    )
    group_idx, query_idx, neighbour_idx = np.nonzero(
        similarity > (sq_norms - reach[circles] ** 2)[:, :, None] / 2
    )
    return (
        circles[group_idx, query_idx] * len(points) + circles[group_idx, neighbour_idx]
    )[query_idx != neighbour_idx]
