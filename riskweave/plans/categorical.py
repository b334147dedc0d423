"""Train a tree model with native categorical splits instead of one-hot encoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.learning.boosting import BoostedTrees
from riskweave.learning.matrix import assemble_model_matrix
from riskweave.learning.metrics import DEFAULT_THRESHOLD
from riskweave.learning.splits import DEFAULT_SEED
from riskweave.learning.trees import Ensemble
from riskweave.operators.encode import OrdinalEncoding
from riskweave.plans import discovery, serving
from riskweave.runtime import create_local_df, materialize
from riskweave.sources.outputs import OutputStore
from riskweave.sources.tables import APPLICANT_ID, TARGET, InputTables


def categorical_tree_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    learning_rate: float = 0.1,
    max_trees: int = 200,
    max_depth: int = 4,
    patience: int = 15,
    top: int = 10,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train boosted trees with native categorical splits, then score and explain new applications.

    Categorical columns are read from the ``column_roles`` job's output. Scores and attributions use only the saved
    model. Returns one row per tree node: ``cover`` counts the labelled applications that reach it, ``n_scored`` counts
    the new ones, and ``mean_prob`` is their mean score. The result is empty if the labels contain only one class.
    """
    tables = InputTables(spark, input_dir)
    outputs = OutputStore(spark, output_dir)
    discovery.column_roles(spark, input_dir, outputs.root)
    labelled_df = tables.labelled()
    columns = [
        name for name in labelled_df.columns if name not in (APPLICANT_ID, TARGET)
    ]
    encoding = OrdinalEncoding.fit(
        labelled_df,
        outputs.latest("column_roles").read_json("categorical"),
        order=[APPLICANT_ID],
    )
    matrix = materialize(
        assemble_model_matrix(
            labelled_df, APPLICANT_ID, TARGET, columns, codes=encoding
        )
    )
    hyperparams = {"max_trees": max_trees, "max_depth": max_depth, "patience": patience}
    model = BoostedTrees(
        learning_rate=learning_rate, max_leaves=None, seed=seed, **hyperparams
    ).fit(matrix)

    ensemble = Ensemble(columns, {1: model.trees}, encoding.levels)
    with outputs.publish("categorical_model") as model_version:
        trees_df = model_version.write_table(
            "model_trees", ensemble.to_table("categorical", matrix)
        )
        model_version.write_json(
            "preprocessing", {"form_columns": columns, "codes": encoding}
        )
        model_version.write_json("threshold", {"threshold": DEFAULT_THRESHOLD})
        model_version.write_csv(
            "importances",
            create_local_df(
                spark, ensemble.split_counts(), "feature string, importance bigint"
            ),
        )
        model_version.report(**model.report())
    with outputs.publish(serving.SERVED_OUTPUT) as serving_version:
        serving.serve(
            model_version, tables, tables["application_test"], serving_version, top
        )

    node_stats_df = serving.load_model(model_version).traffic(
        serving_version.read_table("explained"), F.col("inputs"), F.col("target_prob")
    )
    nodes_df = trees_df.filter(F.lit(model.n_grown > 0)).selectExpr(
        "int(tree_id - 1) AS tree_no", "posexplode(nodes) AS (node_no, node)"
    )
    return nodes_df.join(node_stats_df, ["tree_no", "node_no"], "left").selectExpr(
        *(
            "tree_no",
            "node_no",
            "node.feature",
            "node.threshold",
            "node.left_levels",
            "node.missing_left",
        ),
        *("node.left_child", "node.right_child", "node.leaf_value", "node.cover"),
        *("zeroifnull(n_rows) AS n_scored", "mean AS mean_prob"),
    )
