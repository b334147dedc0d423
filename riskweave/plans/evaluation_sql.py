"""DuckDB SQL implementations of the evaluation jobs."""

from __future__ import annotations

from riskweave.plans.common_sql import APPLICATIONS, LABELLED, unpivot_sql

_RISK_SCORES = ["ext_risk_1", "ext_risk_2", "ext_risk_3"]
_LABELLED_SCORES = f"(SELECT * RENAME (feature AS score_name) FROM {unpivot_sql(LABELLED, _RISK_SCORES, 'target, name_contract_type')})"


def cumulative_counts_sql(source: str, group_keys: str) -> str:
    """Build SQL for class counts per group and distinct ``value``, with cumulative TP and FP in descending order."""
    return f"""(
    SELECT *, (sum(hits) OVER falling)::BIGINT AS tp, (sum(misses) OVER falling)::BIGINT AS fp,
           (sum(hits) OVER whole)::BIGINT AS p, (sum(misses) OVER whole)::BIGINT AS n
    FROM (SELECT {group_keys}, value AS threshold,
                 count(*) FILTER (target = 1) AS hits, count(*) FILTER (target = 0) AS misses
          FROM {source} WHERE value IS NOT NULL GROUP BY ALL)
    WINDOW whole AS (PARTITION BY {group_keys}), falling AS (PARTITION BY {group_keys} ORDER BY threshold DESC))"""


AUC_EXPR = "sum(hits * (n - fp + misses / 2)) / nullif(max(p) * max(n), 0)"
AVERAGE_PRECISION_EXPR = "sum(hits / nullif(p, 0) * tp / (tp + fp))"

POSITIVE_RATE = f"""
SELECT feature AS source, count(value) AS n, count(*) FILTER (value >= 0.5) AS n_positive,
       100 * n_positive / nullif(n, 0) AS positive_percent
FROM {unpivot_sql(APPLICATIONS, ["target", *_RISK_SCORES])} GROUP BY 1"""

ROC_CURVE = f"""
WITH points AS (FROM {cumulative_counts_sql(_LABELLED_SCORES, "score_name")} WHERE p > 0 AND n > 0)
SELECT score_name, threshold, tp, fp, tp / p AS tpr, fp / n AS fpr FROM points
WINDOW falling AS (PARTITION BY score_name ORDER BY threshold DESC)
QUALIFY row_number() OVER falling = 1 OR lead([hits, misses]) OVER falling IS DISTINCT FROM [hits, misses]
UNION ALL SELECT score_name, max(threshold) + 1, 0, 0, 0, 0 FROM points GROUP BY 1"""

_SEGMENTED_SCORES = f"""(
    SELECT *, unnest([true, false]) AS pooled, unnest(['all', coalesce(name_contract_type, 'nan')]) AS segment
    FROM {_LABELLED_SCORES})"""

ROC_AUC = f"""
SELECT score_name, pooled, segment, coalesce(max(p), 0) AS n_positive, coalesce(max(n), 0) AS n_negative, {AUC_EXPR} AS auc
FROM {cumulative_counts_sql(_SEGMENTED_SCORES, "score_name, pooled, segment")}
FULL JOIN (SELECT unnest({_RISK_SCORES}) AS score_name, true AS pooled, 'all' AS segment)
USING (score_name, pooled, segment) GROUP BY 1, 2, 3"""

ROC_THRESHOLD = f"""
WITH points AS (
    SELECT *, max(tp) OVER (PARTITION BY score_name) AS p, max(fp) OVER (PARTITION BY score_name) AS n
    FROM ({ROC_CURVE}))
SELECT score_name, halves / 2 AS alpha, threshold, tpr AS recall, 1 - fpr AS specificity
FROM (SELECT *, unnest([1, 2, 4]) AS halves FROM points) WHERE 2 * tp * n < halves * (n - fp) * p
QUALIFY row_number() OVER (PARTITION BY score_name, halves ORDER BY threshold) = 1"""

AVERAGE_PRECISION = f"""
SELECT score_name, coalesce(max(p + n), 0) AS n, coalesce(max(p), 0) AS n_positive,
       {AVERAGE_PRECISION_EXPR} AS average_precision
FROM (SELECT unnest({_RISK_SCORES}) AS score_name) LEFT JOIN {cumulative_counts_sql(_LABELLED_SCORES, "score_name")} USING (score_name) GROUP BY 1"""

FBETA = f"""
SELECT score_name, beta,
       count(*) FILTER (value >= 0.5 AND target = 1) AS tp, count(*) FILTER (value >= 0.5 AND target = 0) AS fp,
       count(*) FILTER (value < 0.5 AND target = 1) AS fn, count(*) FILTER (value < 0.5 AND target = 0) AS tn,
       coalesce((1 + beta * beta) * tp / nullif((1 + beta * beta) * tp + beta * beta * fn + fp, 0), 0) AS fbeta
FROM (SELECT *, unnest([0.5, 1, 2]::DOUBLE[]) AS beta FROM {_LABELLED_SCORES}) GROUP BY 1, 2"""
