"""DuckDB SQL implementations of the profiling and scaling jobs that have exact, deterministic results."""

from __future__ import annotations

from riskweave.plans.common_sql import (
    APPLICATION_DOUBLES,
    APPLICATION_STRINGS,
    APPLICATIONS,
    LABELLED,
    outlier_bounds_sql,
    unpivot_sql,
    render_for_each,
    summary,
)

_UNPIVOTED_VALUES = unpivot_sql(LABELLED, APPLICATION_DOUBLES)

DISTRIBUTION_PROFILE = f"""
WITH best AS (FROM {outlier_bounds_sql(LABELLED, APPLICATION_DOUBLES)} WHERE method = 'best'),
outside AS (
    SELECT feature, count(*) FILTER (value NOT BETWEEN lower_bound AND upper_bound) AS n_outside
    FROM {_UNPIVOTED_VALUES} JOIN best USING (feature) GROUP BY 1)
SELECT feature, min_value, max_value, max_value - min_value AS amplitude, nunique,
       (exp(-k2 / 2) > 0.05) IS TRUE AS gauss, if(gauss, 'standard', 'robust') AS scaler,
       round_even(sample_deviation / nullif(mean, 0), 2) AS variation_coef,
       round_even(g1 * sqrt(n * (n - 1)) / nullif(n - 2, 0), 2) AS skewness,
       round_even(((n + 1) * (b2 - 3) + 6) * (n - 1) / nullif((n - 2) * (n - 3), 0), 2) AS kurtosis,
       round_even(100 * n_outside / n_rows, 2) AS outliers_rate,
       (abs(skewness) > 1 AND kurtosis > 3) IS TRUE AS skew_treatment,
       (NOT skew_treatment AND kurtosis > 3 AND outliers_rate > least(0.01, 100 / n_rows)) IS TRUE AS outliers_treatment
FROM best JOIN outside USING (feature)"""

AMPLITUDE_RESCALE = f"""
WITH ranges AS (SELECT feature, max(value) - min(value) AS amplitude FROM {_UNPIVOTED_VALUES} WHERE value IS NOT NULL GROUP BY 1),
judged AS (
    SELECT feature, amplitude, round_even(100 * amplitude / nullif(q[2], 0), 0) AS relative_amplitude,
           q[1] - 1.5 * (q[3] - q[1]) AS lower_fence, q[3] + 1.5 * (q[3] - q[1]) AS upper_fence,
           CASE WHEN amplitude < lower_fence THEN 'low' WHEN amplitude > upper_fence THEN 'high'
                ELSE 'ok' END AS verdict,
           if(verdict = 'ok' OR amplitude = 0, 1,
              if(verdict = 'low', lower_fence, upper_fence) / amplitude) AS ampl_coef
    FROM (SELECT *, quantile_cont(amplitude, [0.25, 0.5, 0.75]) OVER () AS q FROM ranges))
SELECT *, bool_or(verdict != 'ok') OVER () AS scaling_required FROM judged"""


def _scaling_sql(formula: str) -> str:
    return f"""
    SELECT sk_id_curr, target, {render_for_each(f"max({formula}) FILTER (feature = '{{0}}') AS {{0}}", APPLICATION_DOUBLES)}
    FROM {unpivot_sql(APPLICATIONS, APPLICATION_DOUBLES, "sk_id_curr, target")}
    LEFT JOIN {summary(_UNPIVOTED_VALUES, "feature")} USING (feature) GROUP BY 1, 2"""


STANDARD_SCALE = _scaling_sql(
    "(value - mean) / if(min_value < max_value, deviation, 1)"
)

ROBUST_SCALE = _scaling_sql("(value - median) / if(q1 < q3, q3 - q1, 1)")

WEIGHT_INDICATORS = f"""
WITH levels AS (
    SELECT feature AS column_name, value AS level, count(*) AS n_rows,
           count(*) / (SELECT count(*) FROM {LABELLED}) AS share
    FROM {unpivot_sql(LABELLED, APPLICATION_STRINGS, read=str)} WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT *, (1 - share) / sqrt(share) AS value_if_set, -sqrt(share) AS value_if_unset FROM levels"""
