"""DuckDB reference queries for the analysis jobs, except those that need p-values SQL cannot compute."""

from riskweave.plans import features_sql
from riskweave.plans.common_sql import (
    APPLICATION_DOUBLES,
    CARD_NUMERIC_COLUMNS,
    PAYMENT_DOUBLES,
    unpivot_sql,
    finite_or_null_sql,
    summary,
)

_SUBSET_VALUES = f"""(
    SELECT feature, subset, if(class IS NULL OR target = class, value, NULL) AS value
    FROM {unpivot_sql("application_train", APPLICATION_DOUBLES, "target")},
         (VALUES ('all', NULL), ('repaid', 0), ('defaulted', 1)) AS subsets(subset, class))"""

NORMALITY_TEST = f"""
SELECT feature, subset, n, k2, if(exp(-k2 / 2) < 1e-12, 0, exp(-k2 / 2)) AS p_value, p_value > 0.05 AS normal
FROM {summary(_SUBSET_VALUES, "feature, subset")}"""

TOP_CATEGORIES = """
SELECT name_goods_category AS category,
       (row_number() OVER (ORDER BY avg(amt_credit) DESC, category) - 1)::INT AS mean_rank,
       count(*) AS n, avg(amt_credit) AS mean
FROM previous_application WHERE category IS NOT NULL AND isfinite(amt_credit)
GROUP BY 1 HAVING n >= 3 QUALIFY mean_rank < 5"""

MEAN_TREND = f"""
WITH found AS (FROM {unpivot_sql("application_train", APPLICATION_DOUBLES, "occupation_type")}),
ranked AS (
    SELECT feature, if(min(value) < max(value), avg(value), min(value)) AS mean,
           row_number() OVER (PARTITION BY feature ORDER BY mean DESC, occupation_type) - 1 AS place
    FROM found WHERE occupation_type IS NOT NULL GROUP BY feature, occupation_type HAVING count(value) >= 3),
fitted AS (
    SELECT feature, count(*) AS k, if(min(mean) < max(mean), regr_slope(place, mean), NULL) AS b1,
           regr_intercept(place, mean) AS b0, if(min(mean) < max(mean), pow(corr(place, mean), 2), NULL) AS r2
    FROM ranked GROUP BY 1)
SELECT feature, coalesce(k, 0)::INT AS k, -1 / b1 AS step, -b0 / b1 + (k - 1) / b1 AS base, r2
FROM (SELECT DISTINCT feature FROM found) LEFT JOIN fitted USING (feature)"""

BOX_SUMMARY = f"""
WITH paid AS (
    SELECT num_instalment_version, amt_payment AS value FROM installments_payments
    WHERE {finite_or_null_sql("num_instalment_version")} IS NOT NULL AND {finite_or_null_sql("amt_payment")} IS NOT NULL)
SELECT num_instalment_version, n, mean, q1, median, q3,
       least(min(value) FILTER (value >= lower_fence), q1) AS whisker_low,
       greatest(max(value) FILTER (value <= upper_fence), q3) AS whisker_high,
       count(*) FILTER (value NOT BETWEEN lower_fence AND upper_fence) AS n_outside
FROM paid JOIN {summary("paid", "num_instalment_version")} USING (num_instalment_version) GROUP BY 1, 2, 3, 4, 5, 6"""

PEARSON_FIT = f"""
WITH found AS MATERIALIZED (
    FROM {unpivot_sql("(SELECT *, row_number() OVER () AS line FROM credit_card_balance)", CARD_NUMERIC_COLUMNS, "line")}),
paired AS (
    SELECT a.feature AS feature_x, b.feature AS feature_y,
           if(b.value IS NULL, NULL, a.value) AS x, if(a.value IS NULL, NULL, b.value) AS y
    FROM found a JOIN found b ON a.line = b.line AND a.feature < b.feature)
SELECT feature_x, feature_y, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r,
       r * r AS r2, if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM paired GROUP BY 1, 2"""

HISTOGRAM = f"""
WITH found AS (FROM {unpivot_sql("installments_payments", PAYMENT_DOUBLES)} WHERE value IS NOT NULL),
ranges AS (
    SELECT feature, if(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS lo, max(value) + pad AS hi
    FROM found GROUP BY 1),
counted AS (
    SELECT feature, least(floor((value - lo) * 100 / (hi - lo)), 99) AS bin, count(*) AS n
    FROM found JOIN ranges USING (feature) GROUP BY 1, 2)
SELECT feature, bin::INT AS bin, lo + bin * (hi - lo) / 100 AS bin_low, lo + (bin + 1) * (hi - lo) / 100 AS bin_high,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(100)) AS bin FROM ranges) LEFT JOIN counted USING (feature, bin)"""

FEATURE_SCREENING = f"""
SELECT feature, count(value) AS n_present, count(*) - count(value) AS n_missing,
       avg(target) FILTER (value IS NULL) AS missing_default_rate,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       avg(value) FILTER (target = 1) AS mean_1, avg(value) FILTER (target = 0) AS mean_0,
       if(min(value) < max(value) AND mean_1 + mean_0 IS NOT NULL, corr(value, target), NULL) AS r
FROM {unpivot_sql(f"({features_sql.JOINED_FEATURES})", features_sql.FEATURE_DOUBLES, "target")}
WHERE target IS NOT NULL GROUP BY 1"""
