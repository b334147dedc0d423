"""Feature binning for the tree learners, based on mergeable quantile sketches of all training values."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.matrices import to_list_array, to_matrix
from riskweave.learning.matrix import build_nominal_metadata, get_nominal_level_counts
from riskweave.learning.trees import Node, Tree

MAX_BINS = 32

_SKETCH_SIZE = 256
_SUMMARIES_AT_ONCE = 512
_SKETCH_SCHEMA = "slot bigint, value double, weight double"


@dataclass(frozen=True)
class FeatureBins:
    """Cut points per feature, with the lowest bin reserved for missing values, which MLlib's trees reject.

    Bin indices are shifted so that each feature's most frequent bin is 0, because MLlib's split search skips zeros.
    A feature with nonzero ``n_levels`` is categorical: bin 0 holds unknown values, followed by one bin per level.
    """

    cuts: list[list[float]]
    commonest: list[int]
    n_levels: list[int]

    @classmethod
    def fit(cls, matrix: DataFrame, n_tasks: int) -> FeatureBins:
        """Fit bins by sketching each of the ``n_tasks`` partitions and merging the sketches a few hundred at a time."""
        points = matrix.select(vector_to_array("features").alias("point"))
        summaries = points.mapInArrow(_sketch_partition, _SKETCH_SCHEMA).withColumn(
            "task", F.spark_partition_id()
        )
        while n_tasks > _SUMMARIES_AT_ONCE:
            grouped = summaries.withColumn(
                "task", F.expr(f"int(task DIV {_SUMMARIES_AT_ONCE})")
            )
            summaries = grouped.groupBy("slot", "task").applyInArrow(
                _compress_sketches, f"{_SKETCH_SCHEMA}, task int"
            )
            n_tasks = math.ceil(n_tasks / _SUMMARIES_AT_ONCE)
        merged = summaries.groupBy("slot").applyInArrow(
            _merge_sketches_to_bins, "slot bigint, cuts array<double>, commonest bigint"
        )
        slots, cuts, most_frequent_bins = zip(*sorted(merged.collect()), strict=True)
        level_counts = get_nominal_level_counts(matrix)
        return cls(
            list(cuts),
            list(most_frequent_bins),
            [level_counts.get(slot, 0) for slot in slots],
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of bins per feature."""
        return np.array(
            [
                n + 1 if n else len(cuts) + 2
                for cuts, n in zip(self.cuts, self.n_levels, strict=True)
            ]
        )

    def numbers(self, points: np.ndarray) -> np.ndarray:
        """Return the unshifted bin index of every matrix element (0 for missing), in the smallest dtype that fits."""
        bin_indices = np.empty(points.shape[::-1], np.min_scalar_type(self.sizes.max()))
        for column_bins, column, cuts, n_levels in zip(
            bin_indices, points.T, self.cuts, self.n_levels, strict=True
        ):
            column = np.ascontiguousarray(column)
            if n_levels:
                column_bins[:] = np.where(
                    (column >= 0) & (column < n_levels), np.floor(column) + 1, 0
                )
            else:
                column_bins[:] = np.where(
                    np.isnan(column), 0, np.searchsorted(cuts, column) + 1
                )
        return np.ascontiguousarray(bin_indices.T)

    def apply(self, features: Column | str) -> Column:
        offsets = np.where(self.n_levels, 0.0, self.commonest)

        def assign_bins(points: pa.Array) -> pa.Array:
            return to_list_array(self.numbers(to_matrix(points)) - offsets)

        return array_to_vector(
            F.arrow_udf(assign_bins, "array<double>")(vector_to_array(features))
        )

    def tags(self) -> dict:
        """Return the column metadata for binned feature vectors."""
        return build_nominal_metadata(
            len(self.cuts), {slot: 1 + n for slot, n in enumerate(self.n_levels) if n}
        )

    def restated(self, tree: Tree) -> Tree:
        """Convert a tree that splits on bin indices to the equivalent tree on raw feature values."""
        return [node if node.feature is None else self._restated(node) for node in tree]

    def _restated(self, split: Node) -> Node:
        if n_levels := self.n_levels[split.feature]:
            sides = split.left_levels, split.right_levels
            left, right = (
                tuple(bin_idx - 1 for bin_idx in side if 0 < bin_idx <= n_levels)
                for side in sides
            )
            return split._replace(
                missing_left=0 in split.left_levels,
                left_levels=left,
                right_levels=right,
            )
        bin_idx = math.floor(split.threshold) + self.commonest[split.feature]
        return split._replace(
            threshold=(
                self.cuts[split.feature][bin_idx - 1]
                if bin_idx
                else float(np.finfo(float).min)
            )
        )


def build_quantile_sketch(
    values: np.ndarray, weights: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the upper bounds and weights of up to ``max_buckets`` equi-depth buckets, followed by NaN and its weight.

    A heavy hitter that would span several buckets gets its own, and the other values share the remaining buckets.
    """
    is_missing = np.isnan(values)
    values, inverse = np.unique(values[~is_missing], return_inverse=True)
    weights, missing_weight = (
        np.bincount(inverse, weights[~is_missing]),
        weights[is_missing].sum(),
    )
    if len(values) > max_buckets:
        is_heavy = np.zeros(len(values), bool)
        while True:
            # A heavy hitter uses two buckets: its own and the one that it truncates.
            n_light_buckets = max_buckets - 2 * is_heavy.sum()
            light_cumsum = np.cumsum(np.where(is_heavy, 0, weights))
            next_is_heavy = is_heavy | (
                weights * n_light_buckets > 2 * light_cumsum[-1]
            )
            if (next_is_heavy == is_heavy).all():
                break
            is_heavy = next_is_heavy
        bucket_ids = (
            np.ceil(light_cumsum / light_cumsum[-1] * n_light_buckets)
            + 2 * np.cumsum(is_heavy)
            - is_heavy
        )
        starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
        values = np.maximum.reduceat(values, starts)
        weights = np.add.reduceat(weights, starts)
    return np.append(values, np.nan), np.append(weights, missing_weight)


def _sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    summaries: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in filter(len, batches):
        for slot, column in enumerate(to_matrix(batch["point"]).T):
            values, weights = summaries.get(slot, ([], []))
            weights = np.append(weights, np.ones(len(column)))
            summaries[slot] = build_quantile_sketch(
                np.append(values, column), weights, _SKETCH_SIZE
            )
    if summaries:
        values, weights = zip(*summaries.values(), strict=True)
        slots = np.repeat(list(summaries), list(map(len, values)))
        yield pa.record_batch(
            {
                "slot": slots,
                "value": np.concatenate(values),
                "weight": np.concatenate(weights),
            }
        )


def _compress_sketches(key: tuple[pa.Scalar, ...], summaries: pa.Table) -> pa.Table:
    values, weights = build_quantile_sketch(
        summaries["value"].to_numpy(), summaries["weight"].to_numpy(), _SKETCH_SIZE
    )
    slot, task = (pa.repeat(part, len(values)) for part in key)
    return pa.table({"slot": slot, "value": values, "weight": weights, "task": task})


def _merge_sketches_to_bins(summaries: pa.Table) -> pa.Table:
    values, weights = build_quantile_sketch(
        summaries["value"].to_numpy(), summaries["weight"].to_numpy(), MAX_BINS - 2
    )
    cuts = pa.array([values[:-1]], pa.list_(pa.float64()))
    return pa.table(
        {
            "slot": summaries["slot"][:1],
            "cuts": cuts,
            "commonest": [int(np.roll(weights, 1).argmax())],
        }
    )
