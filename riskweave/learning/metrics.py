"""Exact ranking metrics and decision thresholds for DataFrames with ``label`` and ``score`` columns.

Rows are first counted per distinct score; cumulative sums then give the confusion counts at every
threshold. A *metric* is an SQL aggregate over that threshold table, where higher is better.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.scalars import (
    array_literal,
    non_finite_to_null,
    sql_literal,
    predicted_class,
    quote_identifier,
)
from riskweave.operators.ranks import with_prefix_aggregates
from riskweave.operators.tallies import (
    ValueCounts,
    map_value_counts,
    compute_value_counts,
)

DEFAULT_THRESHOLD = 0.5


class Metric(NamedTuple):
    """A named SQL aggregate over the output of :func:`build_threshold_table`."""

    name: str
    sql: str


def fbeta_sql(tp: str, fp: str, fn: str, beta: str) -> str:
    """Return SQL that computes the F-beta score from confusion counts, or 0 where it is undefined."""
    weighted_tp = f"(1 + {beta} * {beta}) * {tp}"
    return f"coalesce(try_divide({weighted_tp}, {weighted_tp} + {beta} * {beta} * {fn} + {fp}), 0D)"


def fbeta_metric(beta: float, threshold: float = DEFAULT_THRESHOLD) -> Metric:
    """Build an F-beta metric that treats scores at or above ``threshold`` as positive predictions.

    Recall is weighted ``beta`` times as much as precision.
    """
    prediction = predicted_class("threshold", threshold)
    count_exprs = (
        f"sum(positives * {prediction})",
        f"sum(negatives * {prediction})",
        f"sum(positives * (1 - {prediction}))",
    )
    return Metric(f"f{beta:g}", fbeta_sql(*count_exprs, sql_literal(float(beta))))


ROC_AUC = Metric(
    "roc_auc",
    "try_divide(sum(negatives * (tp - positives / 2)), double(max(tp)) * max(fp))",
)
AVERAGE_PRECISION = Metric(
    "average_precision", "try_divide(sum(positives * (tp / (tp + fp))), max(tp))"
)
NEGATIVE_LOG_LOSS = Metric(
    "neg_log_loss",
    "sum(positives * ln(greatest(threshold, 1e-15)) + negatives * ln(greatest(1 - threshold, 1e-15))) / max(tp + fp)",
)
METRICS = {
    m.name: m
    for m in (
        ROC_AUC,
        AVERAGE_PRECISION,
        NEGATIVE_LOG_LOSS,
        fbeta_metric(1),
        fbeta_metric(2),
    )
}


def resolve_metric(metric: str | Metric) -> Metric:
    """Look up a metric by name, or return a :class:`Metric` instance unchanged."""
    if isinstance(metric, Metric):
        return metric
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose from {', '.join(METRICS)}")
    return METRICS[metric]


def _count_labels_by_score(
    scored_df: DataFrame, keys: Sequence[str], score_sql: str
) -> DataFrame:
    return (
        scored_df.selectExpr(*keys, "label", f"{score_sql} AS threshold")
        .filter("label IS NOT NULL AND threshold IS NOT NULL")
        .groupBy(*keys, "threshold")
        .agg(
            F.expr("count_if(label = 1) AS positives"),
            F.expr("count_if(label = 0) AS negatives"),
        )
    )


def build_threshold_table(scored_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate labelled rows into one row per group and distinct finite score.

    ``positives`` and ``negatives`` count the rows at ``threshold``, ``tp`` and ``fp`` count those at or
    above it, and ``n_positive`` and ``n_negative`` are the group totals. ``next_lower`` is a struct of
    ``threshold``, ``positives`` and ``negatives`` for the next lower score.
    """
    cumulative_df = with_prefix_aggregates(
        _count_labels_by_score(scored_df, keys, non_finite_to_null("score")),
        keys,
        ["threshold"],
        sums={"positives": "positives", "negatives": "negatives"},
        maxima={"step": "struct(threshold, positives, negatives)"},
    )
    return cumulative_df.selectExpr(
        *keys,
        "threshold",
        "positives",
        "negatives",
        "positives_total - positives_before AS tp",
        "negatives_total - negatives_before AS fp",
        "positives_total AS n_positive",
        "negatives_total AS n_negative",
        "step_before AS next_lower",
    )


def build_threshold_tables(
    scored_df: DataFrame, scores_col: str, n_rows: int
) -> DataFrame:
    """Build a threshold table for each ``slot`` of the array column ``scores_col``.

    The columns match those of :func:`build_threshold_table`, except that ``next_lower`` is omitted.
    """

    def compute_threshold_columns(value_counts: ValueCounts) -> dict:
        (row_counts, positives), (n_present, n_positive) = (
            value_counts.counts.T,
            value_counts.present,
        )
        predicted_positives, tp = (
            value_counts.present
            - value_counts.below
            - value_counts.counts.cumsum(axis=0)
            + value_counts.counts
        ).T
        return {
            "threshold": value_counts.values,
            "positives": positives,
            "negatives": row_counts - positives,
            "tp": tp,
            "fp": predicted_positives - tp,
            "n_positive": np.full(len(row_counts), n_positive),
            "n_negative": np.full(len(row_counts), n_present - n_positive),
        }

    counts_schema = ", ".join(
        f"{name} bigint"
        for name in ("positives", "negatives", "tp", "fp", "n_positive", "n_negative")
    )
    score_counts = compute_value_counts(
        scored_df.filter("label IN (0, 1)"),
        F.col(scores_col),
        n_rows,
        positive="label = 1",
    )
    return map_value_counts(
        score_counts, compute_threshold_columns, f"threshold double, {counts_schema}"
    )


def evaluate_metrics(
    thresholds: DataFrame, keys: Sequence[str], *metrics: Metric
) -> DataFrame:
    """Aggregate a threshold table by group into ``n_positive``, ``n_negative`` and one column per metric."""
    return thresholds.groupBy(*keys).agg(
        F.expr("max(tp) AS n_positive"),
        F.expr("max(fp) AS n_negative"),
        *(
            F.expr(f"{metric.sql} AS {quote_identifier(metric.name)}")
            for metric in metrics
        ),
    )


def compute_roc_points(thresholds: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each group's ROC curve, dropping intermediate points between identical steps.

    Each curve starts at the origin, which is given a threshold above the highest score.
    """
    is_first = "tp = positives AND fp = negatives"
    is_repeated_step = (
        "positives <=> next_lower.positives AND negatives <=> next_lower.negatives"
    )
    point = "struct(threshold, tp, fp)"
    origin = "struct(threshold + 1 AS threshold, 0L AS tp, 0L AS fp)"
    points_sql = f"inline(IF({is_first}, array({origin}, {point}), array({point})))"
    return (
        thresholds.filter(
            f"n_positive > 0 AND n_negative > 0 AND ({is_first} OR NOT ({is_repeated_step}))"
        )
        .selectExpr(*keys, "n_positive", "n_negative", points_sql)
        .selectExpr(
            "*",
            "try_divide(tp, n_positive) AS tpr",
            "try_divide(fp, n_negative) AS fpr",
        )
    )


def compute_balance_points(
    thresholds: DataFrame, keys: Sequence[str], alphas: Sequence[float]
) -> DataFrame:
    """For each group and ``alpha``, return the lowest-threshold ROC point where ``recall < alpha * specificity``."""
    if min(alphas) <= 0:
        raise ValueError("alpha must be positive")
    alpha_structs = ", ".join(
        f"struct({sql_literal(float(alpha))} AS alpha, {fraction.numerator}BD AS above, {fraction.denominator}BD AS below)"
        for alpha in alphas
        for fraction in [Fraction(alpha).limit_denominator(10**6)]
    )
    # Cross-multiply as decimals to compare the two rates without floating-point error.
    return (
        compute_roc_points(thresholds, keys)
        .selectExpr("*", f"inline(array({alpha_structs}))")
        .filter("below * tp * n_negative < above * (n_negative - fp) * n_positive")
        .groupBy(*keys, "alpha")
        .agg(
            F.expr("min(threshold) AS threshold"),
            F.expr("max(tpr) AS recall"),
            F.expr("1 - max(fpr) AS specificity"),
        )
    )


def choose_threshold(
    thresholds: DataFrame, alpha: float = 1.0
) -> dict[str, float | None]:
    """Return the :func:`compute_balance_points` result for an ungrouped threshold table.

    Falls back to ``DEFAULT_THRESHOLD`` if either class is absent.
    """
    point = compute_balance_points(thresholds, [], [alpha]).drop("alpha").first()
    return (
        point.asDict()
        if point
        else {"threshold": DEFAULT_THRESHOLD, "recall": None, "specificity": None}
    )


def compute_fbeta_scores(confusion_df: DataFrame, betas: Sequence[float]) -> DataFrame:
    """Expand each row of :func:`compute_confusion_counts` into one row per ``beta`` and add its ``fbeta`` score."""
    exploded_df = confusion_df.withColumn(
        "beta", F.expr(f"explode({array_literal(map(float, betas), 'DOUBLE')})")
    )
    return exploded_df.withColumn("fbeta", F.expr(fbeta_sql("tp", "fp", "fn", "beta")))


def compute_confusion_counts(
    scored_df: DataFrame, keys: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group at a single threshold, without ranking the scores."""
    prediction = predicted_class(non_finite_to_null("score"), threshold)
    outcomes = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    return scored_df.groupBy(*keys).agg(
        *(
            F.expr(
                f"count_if({prediction} = {predicted} AND label = {actual}) AS {name}"
            )
            for name, (predicted, actual) in outcomes.items()
        )
    )
