from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from riskweave.learning.cells import IvfIndex
from riskweave.learning.neighbours import find_nearest_neighbours
from riskweave.learning.refinement import merge_neighbour_lists
from tests.test_resampling import pairwise_distances, make_point_df


def make_node_df(spark, points: np.ndarray, reach: float = math.inf):
    return make_point_df(spark, points).select(
        F.col("row_id").alias("node"), "point", F.lit(reach).alias("reach")
    )


def test_pruning_cells_outside_search_radius_preserves_neighbours(spark):
    points = np.random.default_rng(0).uniform(size=(2_500, 2)) + 1e6
    nodes = make_node_df(spark, points, reach=0.02)
    index = IvfIndex.fit(nodes, len(points), 2, seed=0)
    probes = index.visits(nodes, 0, len(index.centres))
    actual = merge_neighbour_lists(
        index.search(index.visits(nodes, 0, 1), probes, 3), 3
    )
    distances = pairwise_distances(points)
    nearest = distances.argsort()[:, :3]
    expected = {
        node: list(neighbours[distances[node, neighbours] <= 0.02])
        for node, neighbours in enumerate(nearest)
    }
    assert dict(actual.select("node", "others").collect()) == {
        node: neighbours for node, neighbours in expected.items() if neighbours
    }
    assert probes.selectExpr("sum(size(pieces))").first()[0] < 3 * len(points)


def test_duplicate_points_are_split_into_bounded_shards_and_batches(spark):
    points = np.random.default_rng(0).normal(size=(6_000, 5))
    points[::3] = 0.0
    nodes = make_node_df(spark, points)
    index = IvfIndex.fit(nodes, len(points), 5, seed=0, piece_points=170)
    assignments = (
        index.visits(nodes, 0, 1)
        .selectExpr("node", "batch", "explode(pieces) AS piece")
        .toPandas()
    )
    assert sorted(assignments.node) == list(range(len(points)))
    assert assignments.piece.value_counts().max() < 1.4 * index.piece_points
    assert assignments.batch.value_counts().max() < 1.4 * index.batch_points
    assert index.visits(nodes.withColumn("reach", F.lit(0.0)), 1, 64).isEmpty()


def test_identical_points_each_get_k_neighbours(spark):
    actual = find_nearest_neighbours(
        make_point_df(spark, np.ones((300, 3))), ["row_id"], 3, leaf_points=50
    ).toPandas()
    assert (
        set(actual.groupby("row_id").neighbour_row_id.nunique()) == {3}
        and len(actual) == 900
    )
    assert (actual.distance == 0).all() and (
        actual.row_id != actual.neighbour_row_id
    ).all()


def test_search_without_query_points_returns_no_rows(spark):
    df = make_point_df(spark, np.random.default_rng(0).normal(size=(300, 3)))
    assert (
        find_nearest_neighbours(
            df, ["row_id"], 3, where="false", leaf_points=50
        ).collect()
        == []
    )
