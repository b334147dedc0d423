from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskweave.functions.matrices import to_list_array
from riskweave.learning import neighbours, refinement
from riskweave.learning.resample import mark_enn_removals, mark_tomek_links, oversample
from riskweave.plans import resampling
from riskweave.plans.common_sql import APPLICATION_DOUBLES
from riskweave.runtime import materialize
from riskweave.sources.outputs import OutputStore
from tests.support import make_df, get_executed_plan, read_table, standardize_rows

POINT_SCHEMA = "row_id bigint, label bigint, point array<double>"


def pairwise_distances(points: np.ndarray) -> np.ndarray:
    distances = np.array([np.linalg.norm(points - point, axis=1) for point in points])
    np.fill_diagonal(distances, np.inf)
    return distances


@pytest.fixture(scope="module")
def applications(awkward_dir) -> tuple[pd.DataFrame, pd.Series]:
    pdf = (
        read_table(awkward_dir, "application_train")
        .dropna(subset="target")
        .set_index("sk_id_curr")
        .sort_index()
    )
    return (
        pd.DataFrame(
            standardize_rows(pdf[APPLICATION_DOUBLES], pdf[APPLICATION_DOUBLES]),
            pdf.index,
        ),
        pdf.target,
    )


def interpolate_points(samples: pd.DataFrame, points: pd.DataFrame) -> np.ndarray:
    start, end = (
        points.loc[samples[id_col].fillna(samples.point_id)].to_numpy()
        for id_col in ("base_id", "neighbour_id")
    )
    return start + samples.gap.fillna(0).to_numpy()[:, None] * (end - start)


def make_point_df(spark, points: np.ndarray, labels=0):
    ids = np.arange(len(points))
    columns = {
        "row_id": ids,
        "label": np.broadcast_to(labels, len(ids)).copy(),
        "point": to_list_array(points),
    }
    return materialize(spark.createDataFrame(pa.table(columns)))


def distances_from(points: np.ndarray, query_indices: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=1)
    distances = np.sqrt(
        np.maximum(
            squared_norms[query_indices, None]
            + squared_norms
            - 2 * points[query_indices] @ points.T,
            0,
        )
    )
    distances[np.arange(len(query_indices)), query_indices] = np.inf
    return distances


def brute_force_knn(
    points: np.ndarray, query_indices: np.ndarray, k: int, batch_size: int = 20
) -> np.ndarray:
    """Return each query's exact ``k`` nearest neighbour indices, excluding itself. Batches reuse one buffer."""
    references = np.c_[points, -(points**2).sum(axis=1) / 2].T
    neighbour_indices = np.empty((len(query_indices), k), int)
    buffer = np.empty((batch_size, len(points)))
    for start in range(0, len(query_indices), batch_size):
        indices = query_indices[start : start + batch_size]
        similarity = np.matmul(
            np.c_[points[indices], np.ones(len(indices))],
            references,
            out=buffer[: len(indices)],
        )
        for rank in range(k):
            similarity[np.arange(len(indices)), indices] = -np.inf
            indices = neighbour_indices[start : start + batch_size, rank] = (
                similarity.argmax(axis=1)
            )
    return neighbour_indices


def test_knn_reaches_target_recall_with_duplicate_points(spark):
    points = np.random.default_rng(0).normal(size=(2_400, 4))
    points[::3], points[1] = 0.0, 80.0
    knn_df = neighbours.find_nearest_neighbours(
        make_point_df(spark, points), ["row_id"], 3, recall=0.995, leaf_points=150
    )
    actual = knn_df.toPandas().pivot(index="row_id", columns="neighbour_no")
    np.testing.assert_allclose(
        actual.distance,
        np.linalg.norm(points[:, None] - points[actual.neighbour_row_id], axis=2),
    )
    assert (
        np.isclose(actual.distance, np.sort(pairwise_distances(points))[:, :3]).mean()
        > 0.995
    )
    assert "NestedLoop" not in get_executed_plan(
        knn_df
    ) and "Cartesian" not in get_executed_plan(knn_df)


def test_leaf_size_is_bounded_with_duplicate_points(spark):
    points = np.random.default_rng(0).normal(size=(12_000, 20))
    points[::3] = 0.0
    leaves_df = neighbours.assign_forest_leaves(
        make_point_df(spark, points), ["row_id"], 5, leaf_points=200, seed=0
    )
    sizes = leaves_df.groupBy("tree", "leaf").count().toPandas()["count"]
    assert sizes.sum() == 5 * len(points) and set(sizes) == {200}


@pytest.mark.parametrize("n_points", [3_000, 12_000])
def test_refinement_reaches_target_recall_with_bounded_work_per_point(
    spark, monkeypatch, n_points
):
    original_circle_members = refinement.circle_members
    iteration_stats = []

    def spy_circle_members(points_df, neighbour_lists_df, list_size, n_batches):
        members_df = materialize(
            original_circle_members(points_df, neighbour_lists_df, list_size, n_batches)
        )
        sizes_df = (
            members_df.selectExpr("explode(circles) AS circle")
            .groupBy("circle")
            .count()
        )
        iteration_stats.append(
            np.array(
                sizes_df.selectExpr(f"sum(count) / {n_points}", "max(count)").first()
            )
            / list_size
        )
        return members_df

    monkeypatch.setattr(refinement, "circle_members", spy_circle_members)
    monkeypatch.delattr(neighbours, "_tiles")
    points = np.random.default_rng(0).normal(size=(n_points, 16))
    # A point at the origin is a hub: it is a near neighbour of a large fraction of the points.
    points[0] = 0.0
    df = make_point_df(spark, points)
    knn_df = neighbours.find_nearest_neighbours(
        df, ["row_id"], 3, cell_visits=2, n_trees=3, leaf_points=100
    )
    actual = knn_df.toPandas().pivot(index="row_id", columns="neighbour_no")
    np.testing.assert_allclose(
        actual.distance,
        np.linalg.norm(points[:, None] - points[actual.neighbour_row_id], axis=2),
    )
    kth_distances = np.sort(distances_from(points, np.arange(3_000)))[:, 2:3]
    assert (actual.distance[:3_000].to_numpy() <= kth_distances + 1e-9).mean() > 0.93
    assert iteration_stats and (np.max(iteration_stats, axis=0) < [2.2, 8]).all()


def test_knn_falls_back_to_exact_search_when_recall_is_unreachable(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_LONGEST_LIST", 0)
    points = np.random.default_rng(0).normal(size=(600, 20))
    df = make_point_df(spark, points)
    knn_df = neighbours.find_nearest_neighbours(
        df, ["row_id"], 1, cell_visits=1, n_trees=1, leaf_points=30
    )
    actual = [row.neighbour_row_id for row in knn_df.orderBy("row_id").collect()]
    assert actual == list(pairwise_distances(points).argmin(axis=1))


def test_resampling_is_accurate_on_over_100k_points(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(60_000) < 0.085).astype(int)
    original_points = rng.normal(size=(len(labels), 20)) + 0.3 * labels[:, None]
    balanced_df = oversample(
        make_point_df(spark, original_points, labels), seed=1
    ).points
    balanced_pdf = balanced_df.orderBy("synthetic", "row_id").toArrow().to_pandas()
    points = np.stack(balanced_pdf.point)
    sample_indices = rng.choice(len(balanced_pdf), 800, replace=False)
    assert len(points) > 100_000

    synthetic_pdf = balanced_pdf[balanced_pdf.synthetic].iloc[:500]
    minority_ids = np.flatnonzero(labels)
    base_ids = synthetic_pdf.base_id.astype(int)
    neighbour_ids = synthetic_pdf.neighbour_id.astype(int)
    kth_distances = np.sort(
        distances_from(
            original_points[minority_ids], np.searchsorted(minority_ids, base_ids)
        )
    )[:, 4]
    assert (
        np.linalg.norm(
            original_points[base_ids] - original_points[neighbour_ids], axis=1
        )
        <= 1.1 * kth_distances
    ).mean() > 0.98

    knn_df = neighbours.find_nearest_neighbours(
        balanced_df, ["synthetic", "row_id"], 3, carry=["label"]
    )
    actual = (
        knn_df.toArrow()
        .to_pandas()
        .pivot(index=["synthetic", "row_id"], columns="neighbour_no")
        .iloc[sample_indices]
    )
    distances = distances_from(points, sample_indices)
    nearest = distances.argpartition(3)[:, :3]
    assert (
        actual.distance.to_numpy()
        <= 1.1 * np.sort(np.take_along_axis(distances, nearest, 1))
    ).mean() > 0.98
    is_majority = balanced_pdf.label.to_numpy()[sample_indices] == 0
    expected_removed = is_majority & balanced_pdf.label.to_numpy()[nearest].any(axis=1)
    assert (
        expected_removed != (is_majority & actual.neighbour_label.any(axis=1))
    ).sum() <= 0.1 * expected_removed.sum()


@pytest.mark.parametrize(("width", "k"), [(20, 5), (2, 1)])
def test_exact_knn_finds_neighbours_across_leaves(spark, width, k):
    points = np.random.default_rng(0).normal(size=(3_000, width))
    points[:300], points[300:600] = 0.0, points[300:600].round()
    df = make_point_df(spark, points)
    knn_df = neighbours.find_nearest_neighbours(
        df, ["row_id"], k, recall=1, n_trees=2, leaf_points=40
    )
    actual = knn_df.toPandas().pivot(index="row_id", columns="neighbour_no")
    np.testing.assert_allclose(
        actual.distance, np.sort(pairwise_distances(points))[:, :k]
    )
    np.testing.assert_allclose(
        actual.distance,
        np.linalg.norm(points[:, None] - points[actual.neighbour_row_id], axis=2),
    )


def test_single_query_searches_all_points(spark):
    points = np.random.default_rng(0).normal(size=(500, 20))
    df = make_point_df(spark, points)
    knn_df = neighbours.find_nearest_neighbours(
        df, ["row_id"], 3, where="row_id = 7", recall=1, n_trees=1, leaf_points=7
    )
    actual = [row.neighbour_row_id for row in knn_df.orderBy("neighbour_no").collect()]
    assert actual == list(pairwise_distances(points)[7].argsort()[:3])


def test_enn_is_accurate_on_300k_rows_without_all_pairs_search(spark, monkeypatch):
    monkeypatch.delattr(neighbours, "_tiles")
    rng = np.random.default_rng(0)
    labels = (rng.random(300_000) < 0.085).astype(int)
    original_points = rng.normal(size=(len(labels), 20)) + 0.3 * labels[:, None]
    marked_df = mark_enn_removals(
        oversample(make_point_df(spark, original_points, labels), seed=1), seed=1
    )
    marked_pdf = marked_df.toArrow().to_pandas().sort_values(["synthetic", "row_id"])
    points = np.stack(marked_pdf.point)
    resampled_labels = marked_pdf.label.to_numpy()
    sample_indices = rng.choice(
        np.flatnonzero(resampled_labels == 0), 3_000, replace=False
    )
    expected_removed = resampled_labels[brute_force_knn(points, sample_indices, 3)].any(
        axis=1
    )
    n_mismatches = (
        marked_pdf.removed.to_numpy()[sample_indices] != expected_removed
    ).sum()
    assert (
        n_mismatches < 0.07 * expected_removed.sum()
    ), f"{n_mismatches} wrong flags for {expected_removed.sum()} exact removals"


def test_minority_neighbours_match_brute_force(spark, awkward_dir, applications):
    points, target = applications
    minority_points = points[target == 1]
    distances = pairwise_distances(minority_points.to_numpy())
    actual = (
        resampling.minority_neighbours(spark, awkward_dir)
        .toPandas()
        .pivot(index="sk_id_curr", columns="neighbour_no")
    )
    np.testing.assert_array_equal(
        actual.neighbour_id,
        minority_points.index.to_numpy()[distances.argsort()[:, :5]],
    )
    np.testing.assert_allclose(actual.distance, np.sort(distances)[:, :5])


def test_smote_interpolates_between_minority_neighbours(
    spark, awkward_dir, applications, tmp_path
):
    points, target = applications
    actual = resampling.smote_oversample(spark, awkward_dir, str(tmp_path)).toPandas()
    assert sorted(actual.synthetic_no) == list(
        range(1, 1 + (target == 0).sum() - (target == 1).sum())
    )
    np.testing.assert_allclose(
        actual[APPLICATION_DOUBLES],
        interpolate_points(actual.assign(point_id=0), points),
        atol=1e-9,
    )

    minority_points = points[target == 1]
    neighbour_ranks = pairwise_distances(minority_points.to_numpy()).argsort().argsort()
    assert set(
        neighbour_ranks[
            tuple(
                minority_points.index.get_indexer(actual[id_col])
                for id_col in ("base_id", "neighbour_id")
            )
        ]
    ) == set(range(5))
    assert np.abs(np.sort(actual.gap) - np.linspace(0, 1, len(actual))).max() < 0.07
    published_df = (
        OutputStore(spark, str(tmp_path)).latest("smote_oversample").read_table("rows")
    )
    assert published_df.selectExpr("avg(target)").first()[0] == 0.5


def test_tomek_removes_majority_row_of_each_link(spark, awkward_dir, applications):
    actual = resampling.smote_tomek(spark, awkward_dir).toPandas()
    nearest = pairwise_distances(interpolate_points(actual, applications[0])).argmin(
        axis=1
    )
    target = actual.target.to_numpy()
    np.testing.assert_array_equal(
        actual[["nearest_synthetic", "nearest_id"]],
        actual[["synthetic", "point_id"]].iloc[nearest],
    )
    np.testing.assert_array_equal(
        actual.removed,
        (target == 0) & (target[nearest] == 1) & (nearest[nearest] == actual.index),
    )


def test_enn_removes_majority_rows_with_minority_neighbour(
    spark, awkward_dir, applications
):
    actual = resampling.smote_enn(spark, awkward_dir).toPandas()
    nearest = pairwise_distances(interpolate_points(actual, applications[0])).argsort()[
        :, :3
    ]
    target = actual.target.to_numpy()
    np.testing.assert_array_equal(
        actual.removed, (target == 0) & target[nearest].any(axis=1)
    )
    assert actual.removed.any()


@pytest.mark.parametrize(
    ("labels", "added"),
    [([0, 0, 1, 1, 1], [0]), ([0, 0, 0, 1], []), ([0, 1, 0, 1], []), ([], [])],
)
def test_oversamples_minority_class_with_at_least_two_rows(spark, labels, added):
    df = make_df(
        spark, POINT_SCHEMA, ((n, label, [float(n)]) for n, label in enumerate(labels))
    )
    assert [
        row.label for row in oversample(df, seed=1).points.where("synthetic").collect()
    ] == added


def test_cleaning_can_remove_rows_from_both_classes(spark):
    samples = [
        (0, 0.0),
        (0, 1.0),
        (0, 2.1),
        (0, 9.0),
        (1, 9.5),
        (1, 20.0),
        (1, 21.0),
        (1, 22.1),
    ]
    balanced = oversample(
        make_df(
            spark,
            POINT_SCHEMA,
            ((n, label, [x]) for n, (label, x) in enumerate(samples)),
        ),
        seed=1,
    )
    for marked_df in (
        mark_tomek_links(balanced, 1, both_classes=True),
        mark_enn_removals(balanced, 1, both_classes=True),
    ):
        assert {row.row_id for row in marked_df.where("removed").collect()} == {3, 4}
