"""Loading, saving and scoring of tree ensembles.

A model is stored as one row per tree, ``(tree_id, model_name, fold, nodes)``. Trees trained here
are saved in the same format, so they can be served and explained like any production model.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.matrices import to_list_array, to_matrix
from riskweave.functions.scalars import predicted_class
from riskweave.learning.matrix import build_feature_array
from riskweave.operators.encode import OrdinalEncoding
from riskweave.runtime import create_local_df

# A model is sent to every executor, so its size is checked before it is loaded.
MAX_NODES = 4_000_000

_MODEL_SCHEMA = """tree_id bigint, model_name string, fold int, in_log_odds boolean,
    nodes array<struct<feature: string, threshold: double, missing_left: boolean, left_child: int, right_child: int,
                       leaf_value: double, cover: {}, left_levels: array<string>, right_levels: array<string>>>"""
_LEVEL_FIELDS = ("left_levels", "right_levels")


class Node(NamedTuple):
    """A leaf, or a split on the feature at index ``feature``. ``cover`` is the training weight that reached the node.

    Numeric values go left if they are at most ``threshold``. Categories go to the side that lists their code.
    Missing values and unlisted categories go left if ``missing_left`` is set, and right otherwise.
    """

    feature: int | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    left_child: int | None = None
    right_child: int | None = None
    leaf_value: float | None = None
    cover: float | None = None
    left_levels: Sequence[int] | None = None
    right_levels: Sequence[int] | None = None


type Tree = Sequence[Node]


def to_feature_major(points: pa.Array) -> np.ndarray:
    """Convert a batch to one contiguous row per feature, matching the access pattern of tree traversal."""
    return np.ascontiguousarray(to_matrix(points).T)


def goes_left(
    node: Node, values: np.ndarray, rows: np.ndarray | slice = slice(None)
) -> np.ndarray:
    column = values[node.feature][rows]
    if node.left_levels is not None:
        return (
            ~np.isin(column, node.right_levels)
            if node.missing_left
            else np.isin(column, node.left_levels)
        )
    return ~(column > node.threshold) if node.missing_left else column <= node.threshold


def route_rows(
    tree: Tree, values: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each visited node's index and the ``rows`` that reach it. A row is evaluated only on its decision path."""
    stack = [(0, rows)]
    while stack:
        node_idx, rows = stack.pop()
        if len(rows):
            yield node_idx, rows
            if (node := tree[node_idx]).feature is not None:
                left_mask = goes_left(node, values, rows)
                stack += (node.left_child, rows.compress(left_mask)), (
                    node.right_child,
                    rows.compress(~left_mask),
                )


def predict_leaf_values(tree: Tree, values: np.ndarray) -> np.ndarray:
    predictions = np.empty(values.shape[1])
    for node_idx, rows in route_rows(tree, values, np.arange(len(predictions))):
        if tree[node_idx].feature is None:
            predictions[rows] = tree[node_idx].leaf_value
    return predictions


def map_leaf_values(tree: Tree, func: Callable[[float], float]) -> Tree:
    """Return a copy of the tree with ``func`` applied to every leaf value."""
    return [
        (
            node._replace(leaf_value=func(node.leaf_value))
            if node.feature is None
            else node
        )
        for node in tree
    ]


@dataclass(frozen=True)
class Ensemble:
    """A model's trees grouped by fold, with its feature names and the ``levels`` of its categorical features.

    A fold's leaf values sum to the log-odds of class 1 if ``in_log_odds`` (boosting), else its probability (forests).
    """

    features: list[str]
    folds: dict[int, list[Tree]]
    levels: dict[str, list[str]] = field(default_factory=dict)
    in_log_odds: bool = True

    @property
    def trees(self) -> list[Tree]:
        return [tree for trees in self.folds.values() for tree in trees]

    @classmethod
    def load(cls, model_trees: DataFrame, model_name: str) -> Ensemble:
        model_df = model_trees.filter(F.col("model_name") == model_name)
        n_nodes = model_df.selectExpr("coalesce(sum(size(nodes)), 0)").first()[0]
        if not 0 < n_nodes <= MAX_NODES:
            raise ValueError(
                f"model {model_name!r} has {n_nodes} nodes; it must have 1 to {MAX_NODES}"
            )
        rows = sorted(model_df.collect(), key=lambda row: (row.fold, row.tree_id))
        features = sorted(
            {
                node.feature
                for row in rows
                for node in row.nodes
                if node.feature is not None
            }
        )
        feature_indices = {
            name: feature_idx for feature_idx, name in enumerate(features)
        }
        codes_by_feature = {}
        folds = {}

        def deserialize_node(node: Row) -> Node:
            fields = node.asDict() | {"feature": feature_indices.get(node.feature)}
            if fields.get("left_levels") is not None:
                codes = codes_by_feature.setdefault(node.feature, {})
                fields |= {
                    side: [codes.setdefault(level, len(codes)) for level in node[side]]
                    for side in _LEVEL_FIELDS
                }
            return Node(**fields)

        for row in rows:
            folds.setdefault(row.fold, []).append(
                list(map(deserialize_node, row.nodes))
            )
        levels = {name: list(codes) for name, codes in codes_by_feature.items()}
        return cls(features, folds, levels, rows[0].asDict().get("in_log_odds", True))

    def inputs(self, df: DataFrame) -> Column:
        """Build the model's feature array from the columns of ``df``, with NaN for missing and infinite values."""
        return build_feature_array(df, self.features, OrdinalEncoding(self.levels))

    def fold_probabilities(self, inputs: Column) -> Column:
        """Return an array of per-fold probabilities. Tree traversal is vectorized over each batch of rows."""
        folds = list(self.folds.values())
        in_log_odds = self.in_log_odds

        def probabilities(points: pa.Array) -> pa.Array:
            values = to_feature_major(points)
            fold_sums = [
                sum(
                    (predict_leaf_values(tree, values) for tree in trees),
                    np.zeros(len(points)),
                )
                for trees in folds
            ]
            margins = np.stack(fold_sums, axis=1)
            return to_list_array(
                1 / (1 + np.exp(-margins.clip(-700)))
                if in_log_odds
                else margins.clip(0, 1)
            )

        return F.arrow_udf(probabilities, "array<double>")(inputs)

    def probability(self, inputs: Column) -> Column:
        """Return the mean probability across folds."""
        return array_mean(self.fold_probabilities(inputs), len(self.folds))

    def score(self, df: DataFrame, threshold: float) -> DataFrame:
        """Add ``target_prob`` and ``predicted`` to a batch or streaming DataFrame, without a shuffle."""
        scored = df.withColumn("target_prob", self.probability(self.inputs(df)))
        return scored.withColumn(
            "predicted", F.expr(predicted_class("target_prob", threshold))
        )

    def opposite(self) -> Ensemble:
        """Return the equivalent model that predicts the probability of class 0."""

        def invert_trees(trees: list[Tree]) -> list[Tree]:
            offset = 0 if self.in_log_odds else 1 / len(trees)
            return [
                map_leaf_values(tree, lambda value: offset - value) for tree in trees
            ]

        return replace(
            self,
            folds={fold: invert_trees(trees) for fold, trees in self.folds.items()},
        )

    def split_counts(self) -> list[dict]:
        """Return each feature's ``importance`` per ``fold``, measured as the number of splits on it."""
        counts_by_fold = {
            fold: Counter(node.feature for tree in trees for node in tree)
            for fold, trees in self.folds.items()
        }
        return [
            {"feature": name, "fold": fold, "importance": counts[feature_idx]}
            for fold, counts in counts_by_fold.items()
            for feature_idx, name in enumerate(self.features)
        ]

    def traffic(self, rows: DataFrame, inputs: Column, value: Column) -> DataFrame:
        """Return ``n_rows`` and the ``mean`` of ``value`` per visited node, by 0-based ``tree_no`` and ``node_no``."""
        trees = self.trees

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = [np.zeros((2, len(tree))) for tree in trees]
            for batch in filter(len, batches):
                values = to_feature_major(batch["inputs"])
                summands = batch["value"].to_numpy(zero_copy_only=False)
                for tree, tree_sums in zip(trees, sums, strict=True):
                    for node_idx, node_rows in route_rows(
                        tree, values, np.arange(len(batch))
                    ):
                        tree_sums[:, node_idx] += (
                            len(node_rows),
                            summands[node_rows].sum(),
                        )
            node_keys = np.array(
                [
                    (tree_no, node_idx)
                    for tree_no, tree in enumerate(trees)
                    for node_idx in range(len(tree))
                ],
                "i4",
            )
            yield pa.record_batch(
                [*node_keys.T, *np.hstack(sums)], ["tree_no", "node_no", "n", "total"]
            )

        input_df = rows.select(
            inputs.alias("inputs"), value.cast("double").alias("value")
        )
        partial_sums = input_df.mapInArrow(
            aggregate_partition, "tree_no int, node_no int, n double, total double"
        ).filter("n > 0")
        aggregates = F.expr("bigint(sum(n)) AS n_rows"), F.expr(
            "sum(total) / sum(n) AS mean"
        )
        return partial_sums.groupBy("tree_no", "node_no").agg(*aggregates)

    def to_table(self, model_name: str, training_matrix: DataFrame) -> DataFrame:
        """Serialize the model to its storage format, recomputing covers as row counts of ``training_matrix``."""
        node_stats = self.traffic(
            training_matrix, vector_to_array("features"), F.lit(0)
        )
        row_counts = {row[:2]: row.n_rows for row in node_stats.collect()}
        tree_counter = count()

        def recompute_covers(tree: Tree) -> Tree:
            tree_no = next(tree_counter)
            covers = [
                row_counts.get((tree_no, node_idx), 1) for node_idx in range(len(tree))
            ]
            _accumulate_covers(tree, covers)
            return [
                node._replace(cover=cover)
                for node, cover in zip(tree, covers, strict=True)
            ]

        updated_model = replace(
            self,
            folds={
                fold: list(map(recompute_covers, trees))
                for fold, trees in self.folds.items()
            },
        )
        return updated_model.as_stored(
            training_matrix.sparkSession, model_name, cover_type="bigint"
        )

    def as_stored(
        self, spark: SparkSession, model_name: str, cover_type: str = "double"
    ) -> DataFrame:
        """Serialize the model to its storage format with its existing covers, storing features and levels by name."""

        def serialize_node(node: Node) -> dict:
            name = None if node.feature is None else self.features[node.feature]
            fields = node._asdict() | {"feature": name}
            if node.left_levels is not None:
                fields |= {
                    side: [self.levels[name][code] for code in fields[side]]
                    for side in _LEVEL_FIELDS
                }
            return fields

        model_fields = {"model_name": model_name, "in_log_odds": self.in_log_odds}
        folds = self.folds.items()
        records = [
            model_fields
            | {
                "tree_id": tree_id,
                "fold": fold,
                "nodes": list(map(serialize_node, tree)),
            }
            for tree_id, (fold, tree) in enumerate(
                ((fold, tree) for fold, trees in folds for tree in trees), start=1
            )
        ]
        return create_local_df(spark, records, _MODEL_SCHEMA.format(cover_type))


def array_mean(array_col: Column, length: int) -> Column:
    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x) / length


def _accumulate_covers(tree: Tree, covers: list[int], at: int = 0) -> int:
    node = tree[at]
    if node.feature is not None:
        covers[at] = _accumulate_covers(
            tree, covers, node.left_child
        ) + _accumulate_covers(tree, covers, node.right_child)
    return covers[at]
