"""DuckDB SQL implementations of the feature blocks and the feature table."""

from __future__ import annotations

from riskweave.plans.common_sql import (
    APPLICATION_ORDINAL_ENCODED,
    APPLICATION_DOUBLES,
    APPLICATION_INTEGERS,
    APPLICATION_ONE_HOT,
    BUREAU_DOUBLES,
    BUREAU_STRINGS,
    CARD_NUMERIC_COLUMNS,
    PREVIOUS_STRINGS,
    unpivot_sql,
    render_for_each,
    finite_or_null_sql,
    nan_to_null_sql,
)

APPLICATION_RATIOS = {
    "days_employed_perc": "days_employed / days_birth",
    "income_credit_perc": "amt_income_total / amt_credit",
    "income_per_person": "amt_income_total / cnt_fam_members",
    "annuity_income_perc": "amt_annuity / amt_income_total",
    "payment_rate": "amt_annuity / amt_credit",
}

# History features are listed explicitly so that one missing from the Spark code shows up as a mismatch.
_BUREAU_FEATURE_NAMES = """days_credit_min days_credit_max days_credit_mean days_credit_var days_credit_enddate_min
    days_credit_enddate_max days_credit_enddate_mean days_credit_update_mean credit_day_overdue_max
    credit_day_overdue_mean amt_credit_max_overdue_mean amt_credit_sum_max amt_credit_sum_mean amt_credit_sum_sum
    amt_credit_sum_debt_max amt_credit_sum_debt_mean amt_credit_sum_debt_sum amt_credit_sum_overdue_mean
    amt_credit_sum_limit_mean amt_credit_sum_limit_sum amt_annuity_max amt_annuity_mean cnt_credit_prolong_sum
    months_balance_min_min months_balance_max_max months_balance_size_mean months_balance_size_sum"""
_PREVIOUS_FEATURE_NAMES = """amt_annuity_min amt_annuity_max amt_annuity_mean amt_application_min amt_application_max
    amt_application_mean amt_credit_min amt_credit_max amt_credit_mean app_credit_perc_min app_credit_perc_max
    app_credit_perc_mean app_credit_perc_var amt_down_payment_min amt_down_payment_max amt_down_payment_mean
    amt_goods_price_min amt_goods_price_max amt_goods_price_mean hour_appr_process_start_min
    hour_appr_process_start_max hour_appr_process_start_mean rate_down_payment_min rate_down_payment_max
    rate_down_payment_mean days_decision_min days_decision_max days_decision_mean cnt_payment_mean cnt_payment_sum"""
_FEATURES_BY_PREFIX = {
    **dict.fromkeys(("buro", "active", "closed"), _BUREAU_FEATURE_NAMES),
    **dict.fromkeys(("prev", "approved", "refused"), _PREVIOUS_FEATURE_NAMES),
    "pos": """months_balance_max months_balance_mean months_balance_size sk_dpd_max sk_dpd_mean sk_dpd_def_max
        sk_dpd_def_mean""",
    "instal": """num_instalment_version_nunique dpd_max dpd_mean dpd_sum dbd_max dbd_mean dbd_sum payment_perc_max
        payment_perc_mean payment_perc_sum payment_perc_var payment_diff_max payment_diff_mean payment_diff_sum
        payment_diff_var amt_instalment_max amt_instalment_mean amt_instalment_sum amt_payment_min amt_payment_max
        amt_payment_mean amt_payment_sum days_entry_payment_max days_entry_payment_mean days_entry_payment_sum""",
    "cc": render_for_each(
        "{0}_min {0}_max {0}_mean {0}_sum {0}_var", CARD_NUMERIC_COLUMNS, " "
    ),
}
_AGGREGATES = {
    "min": "min({0})",
    "max": "max({0})",
    "mean": nan_to_null_sql("sum({0}) / count({0})"),
    "sum": nan_to_null_sql("coalesce(sum({0}), 0)"),
    "var": f"CASE WHEN NOT bool_or(isinf({{0}})) THEN var_samp({finite_or_null_sql('{0}')}) END",
    "size": "count(*)",
    "nunique": "count(DISTINCT {0})",
}


def _feature_specs(prefix: str) -> list[tuple[str, str, str]]:
    return [
        (f"{prefix}_{feature}", *feature.rsplit("_", 1))
        for feature in _FEATURES_BY_PREFIX[prefix].split()
    ]


def _aggregate_sql(
    prefix: str, source: str, where: str = "true", count: bool = False
) -> str:
    agg_exprs = [
        f"{_AGGREGATES[statistic].format(nan_to_null_sql(column))} AS {name}"
        for name, column, statistic in _feature_specs(prefix)
    ]
    agg_exprs += [f"count(*) AS {prefix}_count"] * count
    return f"""(SELECT sk_id_curr, {", ".join(agg_exprs)} FROM {source}
                WHERE sk_id_curr IS NOT NULL AND {where} GROUP BY 1)"""


def _join_on_applicant(*blocks: str) -> str:
    return f"SELECT * FROM ({blocks[0]}) " + render_for_each(
        "LEFT JOIN ({0}) USING (sk_id_curr)", blocks[1:], " "
    )


def _ratio(numerator: str, denominator: str) -> str:
    return nan_to_null_sql(
        f"CASE WHEN {denominator} = 0 THEN {numerator} * 'inf'::DOUBLE ELSE {numerator} / {denominator} END"
    )


def _category_or_nan(column: str) -> str:
    return f"coalesce({column}, 'nan')"


APPLICATION_FEATURES = f"""
WITH kept AS (
    SELECT * REPLACE ({", ".join(f"{nan_to_null_sql(name)} AS {name}" for name in APPLICATION_DOUBLES)}),
           row_number() OVER (ORDER BY part, sk_id_curr) AS place
    FROM (SELECT *, 0 AS part FROM application_train UNION ALL BY NAME SELECT *, 1 AS part FROM application_test)
    WHERE code_gender IS DISTINCT FROM 'XNA'),
firsts AS (
    SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed),
           {render_for_each("min(place) FILTER ({0} IS NOT NULL) OVER (PARTITION BY {0}) AS first_{0}", APPLICATION_ORDINAL_ENCODED)}
    FROM kept)
SELECT sk_id_curr, target,
       {render_for_each("if({0} IS NULL, -1, dense_rank() OVER (ORDER BY first_{0}) - 1)::INT AS {0}", APPLICATION_ORDINAL_ENCODED)},
       {render_for_each("{0}", APPLICATION_INTEGERS + APPLICATION_DOUBLES)},
       {", ".join(f"{_ratio(*sql.split(' / '))} AS {name}" for name, sql in APPLICATION_RATIOS.items())},
       concat_ws('|', {render_for_each("'{0}_' || {0}", APPLICATION_ONE_HOT)}) AS indicators
FROM firsts"""

_BUREAU_WITH_BALANCE = """(FROM bureau LEFT JOIN (
    SELECT sk_id_bureau, min(months_balance) AS months_balance_min, max(months_balance) AS months_balance_max,
           count(*) AS months_balance_size
    FROM bureau_balance GROUP BY 1) USING (sk_id_bureau))"""

BUREAU_CREDIT_REPORTS = f"""
SELECT * REPLACE ({render_for_each(nan_to_null_sql("{0}") + " AS {0}", [*BUREAU_DOUBLES, "months_balance_min", "months_balance_max"])})
FROM {_BUREAU_WITH_BALANCE}"""

BUREAU_FEATURES = _join_on_applicant(
    _aggregate_sql("buro", _BUREAU_WITH_BALANCE),
    _aggregate_sql("active", _BUREAU_WITH_BALANCE, "credit_active = 'Active'"),
    _aggregate_sql("closed", _BUREAU_WITH_BALANCE, "credit_active = 'Closed'"),
)

_PREVIOUS_WITH_RATIO = f"(SELECT *, {_ratio('amt_application', 'amt_credit')} AS app_credit_perc FROM previous_application)"

PREVIOUS_FEATURES = _join_on_applicant(
    _aggregate_sql("prev", _PREVIOUS_WITH_RATIO),
    _aggregate_sql(
        "approved", _PREVIOUS_WITH_RATIO, "name_contract_status = 'Approved'"
    ),
    _aggregate_sql("refused", _PREVIOUS_WITH_RATIO, "name_contract_status = 'Refused'"),
)

POS_FEATURES = _join_on_applicant(_aggregate_sql("pos", "pos_cash_balance", count=True))

_PAYMENT_GAP_COLUMNS = f"""{_ratio("amt_payment", "amt_instalment")} AS payment_perc,
    {nan_to_null_sql("amt_instalment - amt_payment")} AS payment_diff,
    greatest({nan_to_null_sql("days_entry_payment - days_instalment")}, 0) AS dpd,
    greatest({nan_to_null_sql("days_instalment - days_entry_payment")}, 0) AS dbd"""

PAYMENT_GAPS = f"SELECT sk_id_prev, sk_id_curr, num_instalment_number, {_PAYMENT_GAP_COLUMNS} FROM installments_payments"

INSTALLMENT_FEATURES = _join_on_applicant(
    _aggregate_sql(
        "instal",
        f"(SELECT *, {_PAYMENT_GAP_COLUMNS} FROM installments_payments)",
        count=True,
    )
)

CARD_FEATURES = _join_on_applicant(
    _aggregate_sql("cc", "credit_card_balance", count=True)
)

FEATURE_DOUBLES = [
    *APPLICATION_DOUBLES,
    *APPLICATION_RATIOS,
    *(
        name
        for prefix in _FEATURES_BY_PREFIX
        for name, _, statistic in _feature_specs(prefix)
        if statistic not in ("size", "nunique")
    ),
]

JOINED_FEATURES = _join_on_applicant(
    APPLICATION_FEATURES,
    BUREAU_FEATURES,
    PREVIOUS_FEATURES,
    POS_FEATURES,
    INSTALLMENT_FEATURES,
    CARD_FEATURES,
)

FEATURE_TABLE = f"""
SELECT * EXCLUDE (indicators) REPLACE ({", ".join(f"{finite_or_null_sql(name)} AS {name}" for name in FEATURE_DOUBLES)})
FROM ({JOINED_FEATURES})"""

HISTORY_CATEGORY_SHARES = " UNION ALL ".join(
    f"""SELECT sk_id_curr, '{block}' AS block, feature AS column_name, value AS level,
               count(*) / sum(count(*)) OVER (PARTITION BY sk_id_curr, feature) AS share
        FROM {unpivot_sql(table, columns, "sk_id_curr", _category_or_nan)} WHERE sk_id_curr IS NOT NULL
        GROUP BY sk_id_curr, feature, value"""
    for block, table, columns in (
        ("buro", "bureau", BUREAU_STRINGS),
        ("prev", "previous_application", PREVIOUS_STRINGS),
        ("pos", "pos_cash_balance", ["name_contract_status"]),
    )
)

BUREAU_STATUS_SHARES = """
WITH months AS (
    SELECT sk_id_curr, coalesce(status, 'nan') AS level, 1 / count(*) OVER (PARTITION BY sk_id_bureau) AS weight,
           count(DISTINCT sk_id_bureau) OVER (PARTITION BY sk_id_curr) AS n_credits
    FROM bureau_balance JOIN bureau USING (sk_id_bureau) WHERE sk_id_curr IS NOT NULL)
SELECT sk_id_curr, level, n_credits, sum(weight / n_credits) AS share FROM months GROUP BY ALL"""

CARD_STATUS_STATISTICS = """
WITH levels AS (SELECT coalesce(name_contract_status, 'nan') AS level FROM credit_card_balance UNION SELECT 'nan'),
marked AS (
    SELECT sk_id_curr, level, (coalesce(name_contract_status, 'nan') = level)::INT AS x
    FROM credit_card_balance, levels WHERE sk_id_curr IS NOT NULL)
SELECT sk_id_curr, level, min(x) AS ind_min, max(x) AS ind_max, avg(x) AS ind_mean, sum(x)::BIGINT AS ind_sum,
       var_samp(x) AS ind_var
FROM marked GROUP BY ALL"""
