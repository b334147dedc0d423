"""Extract the trees of a fitted MLlib ensemble as lists of nodes."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.util import MLWritable
from pyspark.sql import Row, SparkSession

from riskweave.learning.trees import Node, Tree
from riskweave.runtime import new_shared_path

_SAVED_NODE_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurityStats: array<double>,
    leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def read_trees(spark: SparkSession, ensemble: MLWritable) -> list[Tree]:
    """Save a random forest or gradient-boosted model and read its trees back from Parquet, with nodes in preorder.

    Leaf values are unweighted tree predictions; for a random forest classifier, this is the fraction of class 1.
    A node's cover is the total training weight that reached it. Missing numeric values, which MLlib never sees in
    training, are routed to the left child.
    """
    path = new_shared_path(spark)
    ensemble.save(path)
    node_rows = spark.read.schema(_SAVED_NODE_SCHEMA).parquet(f"{path}/data").collect()
    trees: dict[int, list[Node]] = {}
    for tree_id, node_data in sorted(
        node_rows, key=lambda row: (row.treeID, row.nodeData.id)
    ):
        trees.setdefault(tree_id, []).append(
            _convert_saved_node(
                node_data, isinstance(ensemble, RandomForestClassificationModel)
            )
        )
    return list(trees.values())


def _convert_saved_node(node_data: Row, has_class_counts: bool) -> Node:
    cover = (
        sum(node_data.impurityStats) if has_class_counts else node_data.impurityStats[0]
    )
    if node_data.leftChild < 0:
        return Node(
            leaf_value=(
                node_data.impurityStats[1] / cover
                if has_class_counts
                else node_data.prediction
            ),
            cover=cover,
        )
    feature_index, split_values, n_categories = node_data.split
    node = Node(
        feature_index,
        left_child=node_data.leftChild,
        right_child=node_data.rightChild,
        cover=cover,
    )
    if n_categories < 0:
        return node._replace(threshold=split_values[0], missing_left=True)
    left_levels = tuple(sorted(map(int, split_values)))
    right_levels = tuple(sorted(set(range(n_categories)) - set(left_levels)))
    return node._replace(
        missing_left=False, left_levels=left_levels, right_levels=right_levels
    )
