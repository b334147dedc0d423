"""DuckDB SQL equivalents of the scoring jobs, using recursive traversal of the stored trees."""

from __future__ import annotations

from collections.abc import Sequence

from riskweave.plans import evaluation_sql, features_sql
from riskweave.plans.common_sql import TREE_NODES, unpivot_sql


def fold_probabilities(
    applicants_sql: str,
    model_filter: str,
    columns: Sequence[str] = features_sql.FEATURE_DOUBLES,
) -> str:
    """Build a subquery of per-fold probabilities for each applicant and each model matching ``model_filter``."""
    return f"""(
    WITH RECURSIVE applicants AS MATERIALIZED ({applicants_sql}),
    nodes AS MATERIALIZED (FROM {TREE_NODES} WHERE {model_filter}),
    found AS MATERIALIZED (
        FROM {unpivot_sql("applicants", columns, "sk_id_curr")} SEMI JOIN nodes USING (feature)),
    walk AS (
        SELECT sk_id_curr, target, tree_id, place FROM applicants, nodes WHERE place = 0
        UNION ALL
        SELECT sk_id_curr, target, tree_id, if(coalesce(value <= threshold, missing_left), left_child, right_child)
        FROM walk JOIN nodes USING (tree_id, place) JOIN found USING (sk_id_curr, feature))
    SELECT sk_id_curr, target, model_name, fold, 1 / (1 + exp(-sum(leaf_value))) AS probability
    FROM walk JOIN nodes USING (tree_id, place) GROUP BY 1, 2, 3, 4)"""


SCORE_BATCH = f"""
SELECT sk_id_curr, avg(probability) AS target_prob, (target_prob >= 0.5)::INT AS predicted
FROM {fold_probabilities(f"FROM ({features_sql.JOINED_FEATURES}) WHERE target IS NULL", "model_name = 'full'")}
GROUP BY 1"""

_BACKTEST_SCORES = f"""(
    SELECT model_name, coalesce(fold::VARCHAR, 'mean') AS scorer, target, round(avg(probability), 9) AS value
    FROM {fold_probabilities(f"FROM ({features_sql.JOINED_FEATURES}) WHERE target IS NOT NULL", "true")}
    GROUP BY sk_id_curr, target, model_name, ROLLUP (fold))"""

MODEL_BACKTEST = f"""
SELECT model_name, scorer, max(p + n) AS n, max(p) AS n_positive, {evaluation_sql.AUC_EXPR} AS auc,
       {evaluation_sql.AVERAGE_PRECISION_EXPR} AS average_precision,
       100 * coalesce(max(tp + fp) FILTER (threshold >= 0.5), 0) / max(p + n) AS positive_percent
FROM {evaluation_sql.cumulative_counts_sql(_BACKTEST_SCORES, "model_name, scorer")} GROUP BY 1, 2"""

TOP_IMPORTANCES = f"""
WITH splits AS (
    SELECT model_name, fold, feature, count(*) AS n FROM {TREE_NODES} WHERE feature IS NOT NULL GROUP BY ALL),
completed AS (
    SELECT model_name, feature, fold, coalesce(n, 0) AS importance,
           avg(coalesce(n, 0)) OVER (PARTITION BY model_name, feature) AS mean_importance
    FROM (SELECT DISTINCT model_name, feature FROM splits)
    JOIN (SELECT DISTINCT model_name, fold FROM model_trees) USING (model_name)
    LEFT JOIN splits USING (model_name, feature, fold))
SELECT *, (dense_rank() OVER (PARTITION BY model_name ORDER BY mean_importance DESC, feature))::INT AS importance_rank
FROM completed QUALIFY importance_rank <= 10"""
