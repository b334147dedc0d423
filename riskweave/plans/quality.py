"""Data quality jobs that audit and handle missing values, infinite values and outliers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.learning.explain import split_counts
from riskweave.operators import impute, outliers
from riskweave.operators.columns import (
    double_columns,
    unpivot_columns,
    join_column_names,
    numeric_columns,
    union_by_name,
)
from riskweave.operators.impute import Imputation, PolicyEntry
from riskweave.operators.missing import (
    MissingColumnProfile,
    audit_infinities,
    count_missing_and_infinite,
    profile_missing,
)
from riskweave.operators.quantiles import (
    LOWER_FENCE,
    UPPER_FENCE,
    approximate_quantiles,
)
from riskweave.plans.blocks import assemble_double_features
from riskweave.runtime import run_in_parallel, create_local_df
from riskweave.sources.outputs import OutputVersion, OutputStore
from riskweave.sources.tables import (
    APPLICANT_ID,
    NON_FEATURE_COLUMNS,
    TARGET,
    InputTables,
    require_columns,
)

MODES = ("auto", "forced")

PROFILE_SCHEMA = """feature string, nan_nb bigint, nan_rate double, nan_minclass_rate double, nunique bigint,
    kind string, recommended_strategy string"""
POLICY_SCHEMA = "feature string, recommended_strategy string, decision boolean, rule_no bigint, nan_treatment string"


def load_imputation_rules(tables: InputTables, mode: str) -> DataFrame | None:
    """Return the user-defined rules in ``forced`` mode, or None in ``auto`` mode, which uses only recommendations."""
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}; choose from {', '.join(MODES)}")
    if mode == "auto":
        return None
    require_columns(
        tables["nan_decisions"], "nan_decisions", ["rule_no"], ["rule_key", "treatment"]
    )
    return tables["nan_decisions"]


def _profile_missing_values(
    applicants: DataFrame, **patterns: Sequence[str]
) -> tuple[list[MissingColumnProfile], DataFrame]:
    columns = [
        name for name in applicants.columns if name not in (APPLICANT_ID, TARGET)
    ]
    return profile_missing(applicants, columns, TARGET, **patterns)


def _resolve_application_policy(tables: InputTables) -> list[PolicyEntry]:
    return impute.settle_policy(
        _profile_missing_values(tables.applications())[0],
        load_imputation_rules(tables, "forced"),
    )


def fit_and_save_imputation(
    applicants: DataFrame,
    rules: DataFrame | None,
    edition: OutputVersion,
    **patterns: Sequence[str],
) -> Imputation:
    """Compute and save the missing-value profile, policy and fill values; report dropped rows and unknown treatments."""
    profile, _ = _profile_missing_values(applicants, **patterns)
    policy = impute.settle_policy(profile, rules)
    imputation = Imputation.fit(
        applicants, {entry.feature: entry.nan_treatment for entry in policy}
    )
    edition.write_json("missing_profile", profile)
    edition.write_json(
        "policy",
        [
            vars(entry) | {"fill_value": imputation.fills.get(entry.feature)}
            for entry in policy
        ],
    )
    edition.write_json("imputation", imputation)
    edition.report(
        rows_dropped=imputation.dropped_rows(applicants),
        unknown_treatments=imputation.unknown_treatments,
    )
    return imputation


def missing_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, **patterns
) -> DataFrame:
    """Profile application columns with missing values, recommend imputation strategies, and list category values.

    ``quantity_patterns`` and ``category_patterns`` are name substrings that mark a column as numeric or categorical.
    """
    profile, category_values = _profile_missing_values(
        InputTables(spark, input_dir).applications(), **patterns
    )
    with OutputStore(spark, output_dir).publish("missing_profile") as version:
        version.write_json("missing_profile", profile)
        version.write_table("category_values", category_values)
    return create_local_df(spark, map(vars, profile), PROFILE_SCHEMA)


def imputation_policy(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve each feature's imputation strategy from exact and pattern rules, defaulting to the recommendation."""
    policy = create_local_df(
        spark,
        map(vars, _resolve_application_policy(InputTables(spark, input_dir))),
        POLICY_SCHEMA,
    )
    with OutputStore(spark, output_dir).publish("imputation_policy") as version:
        version.write_csv("policy", policy)
    return policy


def policy_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the share of each stored model's feature importance covered by explicit imputation rules."""
    tables = InputTables(spark, input_dir)
    return impute.policy_coverage(
        _resolve_application_policy(tables),
        split_counts(tables["model_trees"]),
        "model_name",
    )


def _impute_applications(
    spark: SparkSession, input_dir: str, output_dir: str | None, mode: str
) -> DataFrame:
    tables = InputTables(spark, input_dir)
    applications = tables.applications()
    with OutputStore(spark, output_dir).publish(f"applications_{mode}") as version:
        imputation = fit_and_save_imputation(
            applications, load_imputation_rules(tables, mode), version
        )
        imputed_df = imputation.transform(applications, untouched=NON_FEATURE_COLUMNS)
        version.write_csv("rows", imputed_df)
    return imputed_df


def impute_auto(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing values in each application column using its recommended strategy."""
    return _impute_applications(spark, input_dir, output_dir, "auto")


def impute_forced(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing application values using user-defined rules, falling back to the recommended strategies."""
    return _impute_applications(spark, input_dir, output_dir, "forced")


def inf_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the infinite values caused by division by zero in the assembled features."""
    tables = InputTables(spark, input_dir)
    features, columns = assemble_double_features(tables.applications(), tables)
    return audit_infinities(
        count_missing_and_infinite(features, columns, array="values")
    )


def outlier_bounds(
    spark: SparkSession,
    input_dir: str,
    *,
    table_names: Sequence[str] = ("application_train", "installments_payments"),
) -> DataFrame:
    """Compute outlier bounds, counts and rates per double column for the standard deviation, IQR and auto methods."""
    tables = InputTables(spark, input_dir)

    def summarize_outliers(table_name: str) -> DataFrame:
        counts = outliers.count_outliers(
            tables[table_name],
            outliers.fit_outlier_bounds(
                tables[table_name], double_columns(tables[table_name])
            ),
        )
        return counts.select(F.lit(table_name).alias("table_name"), "*")

    return union_by_name(
        run_in_parallel(
            spark, [partial(summarize_outliers, name) for name in table_names]
        )
    )


def approx_outlier_bounds(
    spark: SparkSession,
    input_dir: str,
    *,
    table_names: Sequence[str] = (
        "installments_payments",
        "pos_cash_balance",
        "credit_card_balance",
    ),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the quartiles and IQR outlier bounds of the large history tables in a single scan."""
    tables = InputTables(spark, input_dir)

    def estimate_quartiles(table_name: str) -> DataFrame:
        columns = numeric_columns(tables[table_name], without=NON_FEATURE_COLUMNS)
        quartiles = approximate_quantiles(
            unpivot_columns(tables[table_name], columns), ["slot"], rank_error
        )
        return join_column_names(quartiles, columns).withColumn(
            "table_name", F.lit(table_name)
        )

    return union_by_name(map(estimate_quartiles, table_names)).selectExpr(
        *("table_name", "feature", "coalesce(n, 0) AS n", "q1", "median", "q3"),
        f"{LOWER_FENCE} AS lower_bound",
        f"{UPPER_FENCE} AS upper_bound",
    )


def outlier_rows(
    spark: SparkSession, input_dir: str, *, method: str = "best"
) -> DataFrame:
    """List every outlier in the credit bureau table, with its row ID and side (low or high)."""
    bureau_df = InputTables(spark, input_dir)["bureau"]
    bounds = outliers.fit_outlier_bounds(bureau_df, double_columns(bureau_df))[method]
    return outliers.find_outliers(bureau_df, "sk_id_bureau", bounds)


def outlier_replace(
    spark: SparkSession, input_dir: str, *, method: str = "best", constant: float = 0.0
) -> DataFrame:
    """Compare outlier replacements for previous application amounts: bound, mean, median, constant and null."""
    previous_df = InputTables(spark, input_dir)["previous_application"]
    amount_columns = [
        name for name in numeric_columns(previous_df) if name.startswith("amt_")
    ]
    bounds = outliers.fit_outlier_bounds(previous_df, amount_columns)[method]
    return outliers.compare_replacements(previous_df, "sk_id_prev", bounds, constant)
