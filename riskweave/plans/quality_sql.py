"""DuckDB SQL equivalents of the data quality jobs."""

from __future__ import annotations

from riskweave.plans.common_sql import (
    APPLICATION_DOUBLES,
    APPLICATION_INTEGERS,
    APPLICATION_STRINGS,
    APPLICATIONS,
    BUREAU_DOUBLES,
    PAYMENT_DOUBLES,
    PREVIOUS_DOUBLES,
    TREE_NODES,
    outlier_bounds_sql,
    unpivot_sql,
    render_for_each,
    nan_to_null_sql,
)
from riskweave.plans.features_sql import FEATURE_DOUBLES, JOINED_FEATURES

_QUANTITY_NAME_PATTERN = (
    "_age|amt_|_avg|cnt_|days_|_max|_mean|_medi|_min|_mode|num_|_sum|_var"
)

_NUMERIC_COLUMNS = APPLICATION_INTEGERS + APPLICATION_DOUBLES

_UNPIVOTED_VALUES = f"""(
    SELECT *, list_position([{render_for_each("'{0}'", APPLICATION_STRINGS + _NUMERIC_COLUMNS)}], feature) AS place FROM (
        SELECT *, true AS is_number FROM {unpivot_sql(APPLICATIONS, _NUMERIC_COLUMNS, "sk_id_curr, target")}
        UNION ALL BY NAME
        SELECT * RENAME (value AS text), false AS is_number
        FROM {unpivot_sql(APPLICATIONS, APPLICATION_STRINGS, "sk_id_curr, target", str)}))"""

INF_AUDIT = f"""
SELECT feature, count(*) FILTER (value = 'inf') AS n_plus_inf, count(*) FILTER (value = '-inf') AS n_minus_inf,
       (n_plus_inf + n_minus_inf) / count(*) AS inf_rate, (sum(n_plus_inf + n_minus_inf) OVER ())::BIGINT AS total_inf
FROM {unpivot_sql(f"({JOINED_FEATURES})", FEATURE_DOUBLES, read=nan_to_null_sql)} GROUP BY 1"""

MISSING_PROFILE = f"""
WITH fenced AS (
    SELECT *, quantile_cont(value, 0.25) OVER same AS q1, quantile_cont(value, 0.75) OVER same AS q3,
           value IS NULL AND text IS NULL AS missing
    FROM {_UNPIVOTED_VALUES} WINDOW same AS (PARTITION BY feature)),
counted AS (
    SELECT feature, is_number, count(*) AS n, least(count(*) / 100, 100) AS cap, count(*) FILTER (missing) AS nan_nb,
           count(*) FILTER (missing AND target = 1) AS n_defaulted,
           count(DISTINCT value) + count(DISTINCT text) AS nunique,
           count(*) FILTER (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS n_outside
    FROM fenced GROUP BY 1, 2)
SELECT feature, nan_nb, 100 * nan_nb / n AS nan_rate, 100 * n_defaulted / nan_nb AS nan_minclass_rate, nunique,
       if(is_number AND (nunique >= cap OR regexp_matches(feature, '{_QUANTITY_NAME_PATTERN}')),
          'num', 'cat' || if(nunique = 2, '_bin', '_mul') || if(is_number, '_num', '_str')) AS kind,
       CASE WHEN kind != 'num' THEN 'NaN as a category' WHEN nunique <= cap THEN 'most_frequent'
            WHEN n_outside < n / 100 THEN 'mean' ELSE 'median' END AS recommended_strategy
FROM counted WHERE nan_nb > 0"""

IMPUTATION_POLICY = f"""
SELECT feature, recommended_strategy, rule_no IS NOT NULL AS decision, rule_no,
       coalesce(treatment, recommended_strategy) AS nan_treatment
FROM ({MISSING_PROFILE})
LEFT JOIN nan_decisions ON rule_key = feature OR rule_key[1] = '#' AND contains(feature, rule_key[2:])
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY rule_key != feature, rule_no) = 1"""

POLICY_COVERAGE = f"""
WITH splits AS (SELECT model_name, feature, count(*) AS importance FROM {TREE_NODES} GROUP BY ALL)
SELECT model_name, count(feature) AS n_features, count(*) FILTER (decision) AS n_decided,
       count(*) FILTER (nan_treatment NOT IN (
           'drop', 'min', 'max', 'mean', 'median', 'most_frequent', '0', '1', 'NaN as a category')) AS n_uncovered,
       coalesce(sum(importance) FILTER (decision), 0) / sum(importance) AS decision_rate
FROM (SELECT DISTINCT model_name FROM model_trees) LEFT JOIN ({IMPUTATION_POLICY}) ON true
LEFT JOIN splits USING (model_name, feature) GROUP BY 1"""


def _imputation_sql(treatments_sql: str) -> str:
    return f"""
    WITH treated AS (
        SELECT *, min(place) FILTER (treatment = 'drop' AND value IS NULL AND text IS NULL)
                      OVER (PARTITION BY sk_id_curr) AS dropped_at
        FROM {_UNPIVOTED_VALUES} LEFT JOIN ({treatments_sql}) USING (feature)),
    remaining AS (
        SELECT *, count(coalesce(text, value::VARCHAR)) OVER (PARTITION BY feature, value, text) AS copies
        FROM treated WHERE (dropped_at < place) IS NOT TRUE),
    fills AS (
        SELECT feature,
               CASE treatment WHEN 'min' THEN min(value) WHEN 'max' THEN max(value) WHEN 'mean' THEN avg(value)
                    WHEN 'median' THEN median(value) WHEN 'most_frequent' THEN first(value ORDER BY copies DESC, value)
                    WHEN '0' THEN 0 WHEN '1' THEN 1 WHEN 'NaN as a category' THEN -1 END AS number_fill,
               CASE treatment WHEN 'min' THEN min(text) WHEN 'max' THEN max(text)
                    WHEN 'most_frequent' THEN first(text ORDER BY copies DESC, text)
                    WHEN '0' THEN '0' WHEN '1' THEN '1' WHEN 'NaN as a category' THEN 'nan' END AS text_fill
        FROM remaining GROUP BY feature, treatment)
    SELECT sk_id_curr, target,
           {render_for_each("max(coalesce(text, text_fill)) FILTER (feature = '{0}') AS {0}", APPLICATION_STRINGS)},
           {render_for_each("max(coalesce(value, number_fill)) FILTER (feature = '{0}') AS {0}", _NUMERIC_COLUMNS)}
    FROM treated JOIN fills USING (feature) WHERE dropped_at IS NULL GROUP BY 1, 2"""


IMPUTE_AUTO = _imputation_sql(
    f"SELECT feature, recommended_strategy AS treatment FROM ({MISSING_PROFILE})"
)

IMPUTE_FORCED = _imputation_sql(
    f"SELECT feature, nan_treatment AS treatment FROM ({IMPUTATION_POLICY})"
)

OUTLIER_BOUNDS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, feature, method, method_used, lower_bound, upper_bound,
               count(*) FILTER (value < lower_bound) AS n_low, count(*) FILTER (value > upper_bound) AS n_high,
               (n_low + n_high) / count(*) AS outlier_rate
        FROM {unpivot_sql(table, columns)} JOIN {outlier_bounds_sql(table, columns)} USING (feature) GROUP BY 2, 3, 4, 5, 6"""
    for table, columns in (
        ("application_train", APPLICATION_DOUBLES),
        ("installments_payments", PAYMENT_DOUBLES),
    )
)

OUTLIER_ROWS = f"""
SELECT sk_id_bureau, feature, value, if(value < lower_bound, 'low', 'high') AS side,
       if(value < lower_bound, lower_bound, upper_bound) AS bound
FROM {unpivot_sql("bureau", BUREAU_DOUBLES, "sk_id_bureau")} JOIN {outlier_bounds_sql("bureau", BUREAU_DOUBLES)} USING (feature)
WHERE method = 'best' AND value NOT BETWEEN lower_bound AND upper_bound"""

_AMOUNT_COLUMNS = [name for name in PREVIOUS_DOUBLES if name.startswith("amt_")]

OUTLIER_REPLACE = f"""
SELECT sk_id_prev, feature, (value NOT BETWEEN lower_bound AND upper_bound) IS TRUE AS is_outlier,
       if(is_outlier, least(greatest(value, lower_bound), upper_bound), value) AS by_bound,
       if(is_outlier, mean, value) AS by_mean, if(is_outlier, median, value) AS by_median,
       if(is_outlier, 0, value) AS by_value, if(is_outlier, NULL, value) AS by_null
FROM {unpivot_sql("previous_application", _AMOUNT_COLUMNS, "sk_id_prev")}
JOIN {outlier_bounds_sql("previous_application", _AMOUNT_COLUMNS)} USING (feature) WHERE method = 'best'"""
