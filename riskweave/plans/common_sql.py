"""Shared DuckDB SQL for the ``*_sql`` modules, which import nothing from the Spark code they validate."""

from __future__ import annotations

from collections.abc import Callable, Iterable

APPLICATION_ORDINAL_ENCODED = ["code_gender", "flag_own_car", "flag_own_realty"]
APPLICATION_STRINGS = (
    """name_contract_type code_gender flag_own_car flag_own_realty name_income_type
    name_education_type name_family_status name_housing_type occupation_type organization_type
    flood_zone_mode""".split()
)
APPLICATION_ONE_HOT = [
    name for name in APPLICATION_STRINGS if name not in APPLICATION_ORDINAL_ENCODED
]
APPLICATION_INTEGERS = "flag_mobile flag_work_phone flag_email flag_payslip region_rating cnt_children".split()
APPLICATION_DOUBLES = """days_birth days_employed days_registration amt_income_total amt_credit amt_annuity
    amt_goods_price cnt_fam_members own_car_age income_change ext_risk_1 ext_risk_2 ext_risk_3 region_price_index
    region_job_index living_area_avg living_area_medi building_state_avg contacts_in_default
    cnt_enquiries_year""".split()
BUREAU_STRINGS = ["credit_active", "credit_currency", "credit_type"]
BUREAU_DOUBLES = """days_credit days_credit_enddate days_credit_update credit_day_overdue amt_credit_max_overdue
    amt_credit_sum amt_credit_sum_debt amt_credit_sum_overdue amt_credit_sum_limit amt_annuity
    cnt_credit_prolong""".split()
PREVIOUS_STRINGS = """name_contract_type name_contract_status code_reject_reason name_goods_category channel_type
    name_price_band""".split()
PREVIOUS_DOUBLES = (
    """amt_annuity amt_application amt_credit amt_down_payment amt_goods_price
    hour_appr_process_start rate_down_payment days_decision cnt_payment days_first_drawing days_first_due
    days_last_due_1st_version days_last_due days_termination""".split()
)
PAYMENT_DOUBLES = "num_instalment_version days_instalment days_entry_payment amt_instalment amt_payment".split()
CARD_NUMERIC_COLUMNS = """months_balance amt_balance amt_credit_limit amt_drawings amt_drawings_cash amt_minimum_due
    amt_repaid cnt_drawings sk_dpd sk_dpd_def""".split()

APPLICATIONS = "(FROM application_train UNION ALL BY NAME FROM application_test)"
LABELLED = "(FROM application_train WHERE target IS NOT NULL)"
TREE_NODES = """(SELECT model_name, fold, tree_id, place, unnest(node) FROM (
    SELECT *, unnest(nodes) AS node, unnest(range(len(nodes))) AS place FROM model_trees))"""


def finite_or_null_sql(x: str) -> str:
    return f"CASE WHEN isfinite(({x})::DOUBLE) THEN ({x})::DOUBLE END"


def nan_to_null_sql(x: str) -> str:
    # Avoid a direct NaN predicate: DuckDB evaluates it against Parquet statistics, which do not record NaN.
    return f"CASE WHEN isfinite(({x})::DOUBLE) OR isinf(({x})::DOUBLE) THEN ({x})::DOUBLE END"


def render_for_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template with each name as ``{0}`` and join the results with ``separator``."""
    return separator.join(template.format(name) for name in names)


def unpivot_sql(
    source: str,
    columns: Iterable[str],
    keep: str = "",
    read: Callable[[str], str] = finite_or_null_sql,
) -> str:
    """Build SQL that unpivots the columns into (``feature``, ``value``) rows."""
    names = render_for_each("'{0}'", columns)
    values = ", ".join(map(read, columns))
    return f"(SELECT unnest([{names}]) AS feature, unnest([{values}]) AS value, {keep} FROM {source})"


def summary(source: str, group_keys: str) -> str:
    """Build SQL for per-group counts, moments, quartiles, IQR fences and D'Agostino-Pearson statistic of ``value``."""
    return f"""(
    WITH centred AS (SELECT *, value - avg(value) OVER (PARTITION BY {group_keys}) AS d FROM {source}),
    moments AS (
        SELECT {group_keys}, count(*) AS n_rows, count(value) AS n, count(DISTINCT value) AS nunique,
               min(value) AS min_value, max(value) AS max_value,
               if(min(value) < max(value), avg(value), min(value)) AS mean,
               stddev_pop(value) AS deviation, stddev_samp(value) AS sample_deviation,
               quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
               CASE WHEN min(value) < max(value) THEN avg(d * d * d) / pow(avg(d * d), 1.5) END AS g1,
               CASE WHEN min(value) < max(value) THEN avg(d * d * d * d) / pow(avg(d * d), 2) END AS b2,
               CASE WHEN count(value) >= 8 THEN count(value)::DOUBLE END AS m
        FROM centred GROUP BY {group_keys}),
    shape AS (
        SELECT *, g1 * sqrt((m + 1) * (m + 3) / (6 * (m - 2))) AS y,
               sqrt(6 * (m * m + 27 * m - 70) * (m + 1) * (m + 3)
                    / ((m - 2) * (m + 5) * (m + 7) * (m + 9)) - 2) - 1 AS w,
               (b2 - 3 * (m - 1) / (m + 1))
                   / sqrt(24 * m * (m - 2) * (m - 3) / ((m + 1) * (m + 1) * (m + 3) * (m + 5))) AS x,
               6 * (m * m - 5 * m + 2) / ((m + 7) * (m + 9))
                   * sqrt(6 * (m + 3) * (m + 5) / (m * (m - 2) * (m - 3))) AS s,
               6 + 8 / s * (2 / s + sqrt(1 + 4 / (s * s))) AS a
        FROM moments)
    SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
           pow(asinh(y * sqrt((w - 1) / 2)), 2) / (ln(w) / 2)
               + pow(1 - 2 / (9 * a) - cbrt((1 - 2 / a) / (1 + x * sqrt(2 / (a - 4)))), 2) / (2 / (9 * a)) AS k2
    FROM shape)"""


def outlier_bounds_sql(source: str, columns: Iterable[str]) -> str:
    """Build SQL for the :func:`summary` statistics and outlier bounds, with one row per column and ``method``."""
    return f"""(
    SELECT *, CASE WHEN method = 'std' OR method = 'best' AND n = n_rows AND exp(-k2 / 2) > 0.05
                   THEN 'std' ELSE 'iq' END AS method_used,
           if(method_used = 'std', mean - 3 * deviation, lower_fence) AS lower_bound,
           if(method_used = 'std', mean + 3 * deviation, upper_fence) AS upper_bound
    FROM (SELECT *, unnest(['std', 'iq', 'best']) AS method FROM {summary(unpivot_sql(source, columns), "feature")}))"""
