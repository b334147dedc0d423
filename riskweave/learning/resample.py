"""Class balancing: SMOTE oversampling followed by Tomek link or edited nearest neighbours (ENN) cleaning.

The methods follow Chawla et al. (2002), Tomek (1976) and Wilson (1972). Points are DataFrames with
``row_id``, ``label`` and a ``point`` array with no missing values.

Every join has a shuffle hint. Spark would otherwise broadcast a neighbour table that compresses well, even though
its hash table needs many times that memory on the driver, and cross-validation would build one for every fold.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.scalars import seeded_hash, seeded_uniform
from riskweave.learning.matrix import get_nominal_level_counts
from riskweave.learning.neighbours import TARGET_RECALL, find_nearest_neighbours
from riskweave.operators.columns import union_by_name
from riskweave.operators.ranks import with_random_rank
from riskweave.runtime import materialize

SMOTE_NEIGHBOURS = 5
ENN_NEIGHBOURS = 3

_ID_COLUMNS = ["synthetic", "row_id"]


@dataclass(frozen=True)
class OversampledPoints:
    """Materialized original and ``synthetic`` points. Synthetic points are numbered from 1 and interpolated
    at fraction ``gap`` between the points ``base_id`` and ``neighbour_id``.

    ``recall`` is the target recall of the neighbour search for both oversampling and cleaning; 1 means exact search.
    """

    points: DataFrame
    majority: int
    recall: float

    def neighbours(self, k: int, seed: int, where: str = "true") -> DataFrame:
        """Return each point's ``k`` nearest neighbours in the balanced dataset, with their labels."""
        search_options = {
            "carry": ["label"],
            "where": where,
            "recall": self.recall,
            "seed": seed,
        }
        return find_nearest_neighbours(self.points, _ID_COLUMNS, k, **search_options)

    def is_cleaned(self, label: str, both_classes: bool) -> str:
        """Return a SQL predicate for whether points with this label are eligible for removal."""
        return "true" if both_classes else f"{label} = {self.majority}"


def oversample(
    points: DataFrame,
    seed: int,
    k: int = SMOTE_NEIGHBOURS,
    recall: float = TARGET_RECALL,
) -> OversampledPoints:
    """Balance the classes with SMOTE. No points are added if the minority class has fewer than two."""
    points = points.select("row_id", "label", "point")
    class_counts = {0: 0, 1: 0} | dict(points.groupBy("label").count().collect())
    majority = int(class_counts[1] > class_counts[0])
    n_minority = class_counts[1 - majority]

    minority = materialize(
        with_random_rank(
            points.filter(F.col("label") != majority), [], "row_id", seed, "place"
        )
    )
    neighbour_points = minority.selectExpr(
        "row_id AS neighbour_row_id", "point AS neighbour_point"
    )
    neighbours = find_nearest_neighbours(
        minority, ["row_id"], k, recall=recall, seed=seed
    )
    # Spark cannot estimate the array sizes, so without the hints it may broadcast the entire minority class.
    edges = neighbours.join(minority.hint("merge"), "row_id").join(
        neighbour_points.hint("merge"), "neighbour_row_id"
    )
    synthetic_ids = points.sparkSession.range(
        1, 1 + (class_counts[majority] - n_minority if n_minority > 1 else 0)
    )
    samples = synthetic_ids.selectExpr(
        "id",
        f"floor({seeded_uniform(seed, 'base', 'id')} * {n_minority}) AS place",
        f"int({seeded_uniform(seed, 'neighbour', 'id')} * {min(k, n_minority - 1)}) + 1 AS neighbour_no",
        f"{seeded_uniform(seed, 'gap', 'id')} AS gap",
    )
    synthetic = samples.join(edges.hint("merge"), ["place", "neighbour_no"]).selectExpr(
        "true AS synthetic",
        "row_id AS base_id",
        "id AS row_id",
        "label",
        "neighbour_row_id AS neighbour_id",
        "gap",
        "zip_with(point, neighbour_point, (base, other) -> base + gap * (other - base)) AS point",
    )
    balanced = union_by_name([points.selectExpr("false AS synthetic", "*"), synthetic])
    return OversampledPoints(materialize(balanced), majority, recall)


def mark_tomek_links(
    balanced: OversampledPoints, seed: int, both_classes: bool = False
) -> DataFrame:
    """Add each point's nearest neighbour and a ``removed`` flag for majority-class points in Tomek links.

    A Tomek link is a pair of mutual nearest neighbours from different classes. With ``both_classes``,
    the minority-class point is flagged too.
    """
    neighbours = materialize(balanced.neighbours(1, seed))
    forward_edges = neighbours.selectExpr(
        *_ID_COLUMNS,
        "neighbour_synthetic AS nearest_synthetic",
        "neighbour_row_id AS nearest_id",
    )
    reverse_edges = (
        neighbours.filter(
            f"label != neighbour_label AND {balanced.is_cleaned('neighbour_label', both_classes)}"
        )
        .selectExpr("neighbour_synthetic", "neighbour_row_id", *_ID_COLUMNS, "true")
        .toDF(*forward_edges.columns, "removed")
    )
    links = forward_edges.join(
        reverse_edges.hint("merge"), forward_edges.columns, "left"
    )
    return balanced.points.join(links.hint("shuffle_hash"), _ID_COLUMNS, "left").fillna(
        False, ["removed"]
    )


def mark_enn_removals(
    balanced: OversampledPoints,
    seed: int,
    both_classes: bool = False,
    k: int = ENN_NEIGHBOURS,
) -> DataFrame:
    """Add a ``removed`` flag for majority-class points with the other class among their ``k`` nearest neighbours.

    With ``both_classes``, the same rule applies to minority-class points.
    """
    neighbours = balanced.neighbours(
        k, seed, where=balanced.is_cleaned("label", both_classes)
    )
    removal_flags = neighbours.groupBy(_ID_COLUMNS).agg(
        F.expr("bool_or(neighbour_label != label) AS removed")
    )
    return balanced.points.join(
        removal_flags.hint("shuffle_hash"), _ID_COLUMNS, "left"
    ).fillna(False, ["removed"])


# Cleaning methods applied after oversampling, keyed by the names used in stored trials.
NO_SAMPLING = "None"
CLEANING_METHODS = {"ST": mark_tomek_links, "SE": mark_enn_removals}


def resample(matrix: DataFrame, sampling: str, seed: int) -> DataFrame:
    """Balance a model matrix for training. Missing values are imputed with 0 because distances need complete rows."""
    if sampling == NO_SAMPLING:
        return matrix
    if sampling not in CLEANING_METHODS:
        raise ValueError(
            f"unknown sampling {sampling!r}; choose from {NO_SAMPLING}, {', '.join(CLEANING_METHODS)}"
        )
    if max(get_nominal_level_counts(matrix).values(), default=0) > 2:
        raise ValueError(
            "no point lies between unordered levels; give them one-hot columns before resampling"
        )
    imputed = F.transform(
        vector_to_array("features"), lambda value: F.nanvl(value, F.lit(0.0))
    )
    marked = CLEANING_METHODS[sampling](
        oversample(matrix.withColumn("point", imputed), seed), seed
    )
    row_id = F.expr(f"IF(synthetic, {seeded_hash(seed, 'row_id')}, row_id) AS row_id")
    return materialize(
        marked.filter("NOT removed").select(
            row_id, "label", array_to_vector("point").alias("features")
        )
    )
