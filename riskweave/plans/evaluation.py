"""Jobs that evaluate how well the external risk scores predict default."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.scalars import predicted_class, quote_identifier
from riskweave.learning import metrics
from riskweave.operators.columns import (
    unpivot_columns,
    join_column_names,
    slot_lookup_sql,
)
from riskweave.operators.encode import fill_missing_level_sql
from riskweave.runtime import create_local_df
from riskweave.sources.tables import TARGET, InputTables

RISK_SCORES = ("ext_risk_1", "ext_risk_2", "ext_risk_3")


def _load_scores(
    spark: SparkSession, input_dir: str, scores: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    unpivoted_df = unpivot_columns(
        InputTables(spark, input_dir).labelled(), scores, [f"{TARGET} AS label", *keep]
    )
    return unpivoted_df.withColumnRenamed("value", "score")


def _score_name_sql(scores: Sequence[str]) -> str:
    return f"{slot_lookup_sql(scores, 'STRING')} AS score_name"


def positive_rate(
    spark: SparkSession, input_dir: str, *, threshold: float = metrics.DEFAULT_THRESHOLD
) -> DataFrame:
    """Measure class imbalance as the percentage of positives in the labels and in each thresholded risk score."""
    source_columns = (TARGET, *RISK_SCORES)
    counts_df = (
        unpivot_columns(InputTables(spark, input_dir).applications(), source_columns)
        .groupBy("slot")
        .agg(
            F.expr("count(value) AS n"),
            F.expr(f"sum({predicted_class('value', threshold)}) AS n_positive"),
        )
    )
    source_counts_df = join_column_names(counts_df, source_columns, "source").fillna(
        0, ["n", "n_positive"]
    )
    return source_counts_df.selectExpr(
        "source",
        "n",
        "n_positive",
        "try_divide(100 * n_positive, n) AS positive_percent",
    )


def roc_curve(
    spark: SparkSession, input_dir: str, *, scores: Sequence[str] = RISK_SCORES
) -> DataFrame:
    """Compute the ROC curve of each risk score, dropping redundant points."""
    points_df = metrics.compute_roc_points(
        metrics.build_threshold_table(_load_scores(spark, input_dir, scores), ["slot"]),
        ["slot"],
    )
    return points_df.selectExpr(
        _score_name_sql(scores), "threshold", "tp", "fp", "tpr", "fpr"
    )


def roc_auc(
    spark: SparkSession,
    input_dir: str,
    *,
    scores: Sequence[str] = RISK_SCORES,
    segment: str = "name_contract_type",
) -> DataFrame:
    """Compute the exact ROC AUC of each risk score, pooled and per segment."""
    segments_expr = "inline(array(struct(true AS pooled, 'all' AS segment), struct(false AS pooled, level AS segment)))"
    scores_df = _load_scores(
        spark,
        input_dir,
        scores,
        [f"{fill_missing_level_sql(quote_identifier(segment))} AS level"],
    )
    group_keys = ["slot", "pooled", "segment"]
    auc_df = metrics.evaluate_metrics(
        metrics.build_threshold_table(
            scores_df.selectExpr("*", segments_expr), group_keys
        ),
        group_keys,
        metrics.ROC_AUC,
    )
    pooled_rows = (
        {"slot": slot, "pooled": True, "segment": "all"} for slot in range(len(scores))
    )
    return (
        auc_df.join(
            create_local_df(
                spark, pooled_rows, "slot int, pooled boolean, segment string"
            ),
            group_keys,
            "full",
        )
        .fillna(0, ["n_positive", "n_negative"])
        .selectExpr(
            _score_name_sql(scores),
            "pooled",
            "segment",
            "n_positive",
            "n_negative",
            "roc_auc AS auc",
        )
    )


def roc_threshold(
    spark: SparkSession,
    input_dir: str,
    *,
    scores: Sequence[str] = RISK_SCORES,
    alphas: Sequence[float] = (0.5, 1, 2),
) -> DataFrame:
    """For each risk score, find the threshold at which recall crosses alpha times specificity."""
    thresholds_df = metrics.build_threshold_table(
        _load_scores(spark, input_dir, scores), ["slot"]
    )
    points_df = metrics.compute_balance_points(thresholds_df, ["slot"], alphas)
    return points_df.selectExpr(
        _score_name_sql(scores), "alpha", "threshold", "recall", "specificity"
    )


def average_precision(
    spark: SparkSession, input_dir: str, *, scores: Sequence[str] = RISK_SCORES
) -> DataFrame:
    """Compute the average precision of each risk score as a step-wise sum, without interpolation."""
    thresholds_df = metrics.build_threshold_table(
        _load_scores(spark, input_dir, scores), ["slot"]
    )
    metrics_df = join_column_names(
        metrics.evaluate_metrics(thresholds_df, ["slot"], metrics.AVERAGE_PRECISION),
        scores,
        "score_name",
    )
    return metrics_df.fillna(0, ["n_positive", "n_negative"]).selectExpr(
        "score_name", "n_positive + n_negative AS n", "n_positive", "average_precision"
    )


def fbeta(
    spark: SparkSession,
    input_dir: str,
    *,
    scores: Sequence[str] = RISK_SCORES,
    betas: Sequence[float] = (0.5, 1, 2),
    threshold: float = metrics.DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the confusion counts and F-beta business metric of each risk score at the given threshold."""
    confusion_df = metrics.compute_confusion_counts(
        _load_scores(spark, input_dir, scores), ["slot"], threshold
    )
    metrics_df = metrics.compute_fbeta_scores(
        join_column_names(confusion_df, scores, "score_name").fillna(0), betas
    )
    return metrics_df.select("score_name", "beta", "tp", "fp", "fn", "tn", "fbeta")
