"""Batch scoring, backtesting and explainability jobs for the deployed tree models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.scalars import predicted_class
from riskweave.learning import explain, metrics
from riskweave.learning.trees import Ensemble, array_mean
from riskweave.operators.columns import join_pair_names, split_labelled
from riskweave.plans.blocks import join_history
from riskweave.runtime import collect_bounded, run_in_parallel, materialize, spread
from riskweave.sources.outputs import OutputVersion, OutputStore
from riskweave.sources.tables import APPLICANT_ID, TARGET, InputTables

# The intake model uses only application features; the full model also uses credit history features.
INTAKE_MODEL = "intake"
FULL_MODEL = "full"

MAX_BACKTESTED_MODELS = 100


def write_predictions(predictions: DataFrame, version: OutputVersion) -> float | None:
    """Write materialized predictions to CSV and return the percentage predicted to default."""
    version.write_csv(
        "predictions", predictions.select(APPLICANT_ID, "target_prob", "predicted")
    )
    return predictions.selectExpr("100 * avg(predicted)").first()[0]


def score_batch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = FULL_MODEL,
    threshold: float = metrics.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score all unlabelled applicants with a stored model, using only their history and the model's features."""
    tables = InputTables(spark, input_dir)
    _, unlabelled_df = split_labelled(tables.applications(), TARGET)
    model, features = run_in_parallel(
        spark,
        [
            lambda: Ensemble.load(tables["model_trees"], model_name),
            lambda: join_history(unlabelled_df, tables.narrowed_to(unlabelled_df)),
        ],
    )
    predictions = materialize(
        model.score(features, threshold).select(
            APPLICANT_ID, "target_prob", "predicted"
        )
    )
    with OutputStore(spark, output_dir).publish("predictions") as version:
        version.report(
            model=model_name,
            threshold=threshold,
            positive_percent=write_predictions(predictions, version),
        )
    return predictions


def model_backtest(
    spark: SparkSession, input_dir: str, *, threshold: float = metrics.DEFAULT_THRESHOLD
) -> DataFrame:
    """Evaluate every stored model on the labelled applicants, per fold and for the mean prediction across folds."""
    tables = InputTables(spark, input_dir)
    model_trees = tables["model_trees"]
    features = join_history(tables.labelled(), tables)
    scorers = []
    probabilities = [F.array().cast("array<double>")]
    for (name,) in sorted(
        collect_bounded(
            model_trees.select("model_name").distinct(), MAX_BACKTESTED_MODELS, "models"
        )
    ):
        model, column = Ensemble.load(model_trees, name), f"_folds_{len(probabilities)}"
        features = features.withColumn(
            column, model.fold_probabilities(model.inputs(features))
        )
        probabilities.append(
            F.array_append(column, array_mean(F.col(column), len(model.folds)))
        )
        scorers += [(name, str(scorer)) for scorer in (*model.folds, "mean")]

    scored_df = features.select(
        F.col(TARGET).alias("label"),
        F.posexplode_outer(F.concat(*probabilities)).alias("slot", "p"),
    )
    # Round scores so that the same leaf values summed in a different order still tie despite floating-point error.
    thresholds = metrics.build_threshold_table(
        scored_df.withColumn("score", F.expr("rint(p * 1e9) / 1e9")), ["slot"]
    )
    positive_percent_expr = f"100 * sum((positives + negatives) * {predicted_class('threshold', threshold)}) / max(tp + fp)"
    metric_specs = (
        metrics.ROC_AUC,
        metrics.AVERAGE_PRECISION,
        metrics.Metric("positive_percent", positive_percent_expr),
    )
    metrics_df = join_pair_names(
        metrics.evaluate_metrics(thresholds, ["slot"], *metric_specs),
        scorers,
        "model_name",
        "scorer",
    )
    return metrics_df.fillna(0, ["n_positive", "n_negative"]).selectExpr(
        *("model_name", "scorer", "n_positive + n_negative AS n", "n_positive"),
        *("roc_auc AS auc", "average_precision", "positive_percent"),
    )


def top_importances(spark: SparkSession, input_dir: str, *, top: int = 10) -> DataFrame:
    """Return each stored model's top features by mean split count across folds, with their per-fold counts."""
    return explain.top_importances(
        explain.split_counts(InputTables(spark, input_dir)["model_trees"]), top
    )


def tree_attributions(
    spark: SparkSession, input_dir: str, *, model_name: str = INTAKE_MODEL
) -> DataFrame:
    """Compute a stored model's exact Shapley values, in log-odds, for every new application."""
    tables = InputTables(spark, input_dir)
    model = Ensemble.load(tables["model_trees"], model_name)
    return explain.tree_attributions(
        spread(tables["application_test"], APPLICANT_ID), APPLICANT_ID, model
    )


def attribution_impact(
    spark: SparkSession,
    input_dir: str,
    *,
    model_name: str = INTAKE_MODEL,
    top: int = 10,
) -> DataFrame:
    """Return a stored model's top features by mean Shapley impact, with the direction of their effect."""
    return explain.attribution_impact(
        tree_attributions(spark, input_dir, model_name=model_name), top
    )
