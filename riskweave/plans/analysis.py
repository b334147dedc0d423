"""Univariate and bivariate analysis jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators import anova, contingency, correlation, welch
from riskweave.operators.columns import (
    double_columns,
    unpivot_columns,
    numeric_columns,
    string_columns,
)
from riskweave.operators.moments import (
    SIGNIFICANCE_LEVEL,
    describe,
    with_normality_test,
)
from riskweave.operators.pairwise import pairwise_associations
from riskweave.operators.roles import FeatureRoles
from riskweave.plans.blocks import PAYMENT_PLAN_COLUMN, assemble_double_features
from riskweave.plans.features import write_feature_table
from riskweave.runtime import create_local_df, materialize
from riskweave.sources.outputs import OutputVersion, OutputStore
from riskweave.sources.tables import NON_FEATURE_COLUMNS, TARGET, InputTables

_PAIR_BINS = 20


def normality_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test every double column of the applications for normality, overall and within each class."""
    applications = InputTables(spark, input_dir)["application_train"]
    columns = double_columns(applications)
    subset_expr = f"explode(array('all', CASE {TARGET} WHEN 0 THEN 'repaid' WHEN 1 THEN 'defaulted' END)) AS subset"
    long_df = unpivot_columns(
        applications.selectExpr("*", subset_expr), columns, ["subset"]
    )
    output_keys = (
        {"slot": slot, "feature": name, "subset": subset}
        for slot, name in enumerate(columns)
        for subset in ("all", "repaid", "defaulted")
    )
    return (
        create_local_df(spark, output_keys, "slot int, feature string, subset string")
        .join(
            with_normality_test(describe(long_df, ["slot", "subset"])),
            ["slot", "subset"],
            "left",
        )
        .selectExpr(
            "feature", "subset", "coalesce(n, 0) AS n", "k2", "p_value", "normal"
        )
    )


def contingency_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "previous_application",
    columns: Sequence[str] = ("name_goods_category", "channel_type"),
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Build a two-way contingency table with margins and per-cell contributions, and report the independence test."""
    crosstab, test_result = contingency.contingency_table(
        InputTables(spark, input_dir)[table], columns, alpha
    )
    with OutputStore(spark, output_dir).publish("contingency_report") as version:
        version.report(alpha=alpha, **test_result.asDict())
    return crosstab


def chi_square_tests(
    spark: SparkSession, input_dir: str, *, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test every pair of categorical application columns, including the label, for independence."""
    applications = InputTables(spark, input_dir)["application_train"]
    return contingency.chi_square_tests(
        applications, [*string_columns(applications), TARGET], alpha
    )


def anova_all_pairs(
    spark: SparkSession,
    input_dir: str,
    *,
    table: str = "previous_application",
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Compute the correlation ratio and one-way ANOVA for every string column against every double column."""
    df = InputTables(spark, input_dir)[table]
    return anova.one_way_anova_tests(df, string_columns(df), double_columns(df), alpha)


def top_categories(
    spark: SparkSession,
    input_dir: str,
    *,
    table: str = "previous_application",
    category: str = "name_goods_category",
    number: str = "amt_credit",
    n_categories: int = 5,
) -> DataFrame:
    """Return the top ``n_categories`` categories by mean, among those with at least three rows."""
    values = anova.select_category_values(
        InputTables(spark, input_dir)[table], category, number
    )
    return anova.rank_categories(values, limit=n_categories).select(
        "category", "mean_rank", "n", "mean"
    )


def anova_report(
    spark: SparkSession,
    input_dir: str,
    *,
    table: str = "previous_application",
    category: str = "name_goods_category",
    number: str = "amt_credit",
    n_categories: int = 5,
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Analyse a numeric column by top category: box plot statistics, normality, variances, groups, F test and trend."""
    values = anova.select_category_values(
        InputTables(spark, input_dir)[table], category, number
    )
    return anova.anova_report(values, n_categories, alpha)


def welch_test(
    spark: SparkSession, input_dir: str, *, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test every double column for equal means between defaulted and repaid applications."""
    applications = InputTables(spark, input_dir)["application_train"]
    return welch.welch_tests(applications, double_columns(applications), TARGET, alpha)


def welch_groups(
    spark: SparkSession,
    input_dir: str,
    *,
    table: str = "previous_application",
    category: str = "name_goods_category",
    number: str = "amt_credit",
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Group categories whose means are not significantly different (default: goods categories by credit amount)."""
    values = anova.select_category_values(
        InputTables(spark, input_dir)[table], category, number
    )
    groups = welch.welch_groups(materialize(anova.rank_categories(values)), alpha)
    return groups.select("category", "n", "mean", "mean_rank", "n_alike", "welch_group")


def mean_trend(
    spark: SparkSession, input_dir: str, *, category: str = "occupation_type"
) -> DataFrame:
    """Fit a linear trend to the ranked category means of every double column of the applications."""
    applications = InputTables(spark, input_dir)["application_train"]
    return anova.fit_mean_trends(applications, category, double_columns(applications))


def _load_payments_by_plan(spark: SparkSession, input_dir: str) -> DataFrame:
    return anova.select_category_values(
        InputTables(spark, input_dir)["installments_payments"],
        PAYMENT_PLAN_COLUMN,
        "amt_payment",
    )


def box_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute box plot statistics of payment amounts for each payment plan version."""
    return anova.box_plot_statistics(
        _load_payments_by_plan(spark, input_dir)
    ).withColumnRenamed("category", PAYMENT_PLAN_COLUMN)


def fligner_test(
    spark: SparkSession, input_dir: str, *, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test whether payment amounts have equal variance across payment plan versions."""
    payments = _load_payments_by_plan(spark, input_dir)
    std_by_plan = describe(payments, ["category"]).selectExpr(
        f"category AS {PAYMENT_PLAN_COLUMN}", "n", "sqrt(variance) AS std"
    )
    return anova.with_fligner_test(std_by_plan, anova.fligner_test(payments, alpha))


def pearson_fit(
    spark: SparkSession, input_dir: str, *, table: str = "credit_card_balance"
) -> DataFrame:
    """Compute the correlation and least-squares fit for every pair of numeric columns (default: card balances)."""
    df = InputTables(spark, input_dir)[table]
    return correlation.pearson_fits(
        df, numeric_columns(df, without=NON_FEATURE_COLUMNS)
    )


def histogram(
    spark: SparkSession,
    input_dir: str,
    *,
    table: str = "installments_payments",
    bins: int = 100,
) -> DataFrame:
    """Compute an equal-width histogram for every double column (default: installment payments)."""
    df = InputTables(spark, input_dir)[table]
    return correlation.histograms(df, double_columns(df), bins)


def feature_screening(spark: SparkSession, input_dir: str) -> DataFrame:
    """Screen every assembled numeric feature for completeness, spread and association with default."""
    tables = InputTables(spark, input_dir)
    features, columns = assemble_double_features(tables.labelled(), tables)
    return correlation.screen_features(
        materialize(features), columns, TARGET, array="values"
    )


def feature_pair_analysis(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pair: Sequence[str] | None = None,
) -> DataFrame:
    """Analyse every pair of assembled features by type: chi-square, one-way ANOVA, or correlation and linear fit.

    By default this covers the label, the application indicators and all vocabulary-independent features. If ``pair``
    names any two columns of the stored feature table, only that pair is analysed and its full report is written.
    """
    outputs = OutputStore(spark, output_dir)
    feature_version = write_feature_table(InputTables(spark, input_dir), outputs)
    applicants = feature_version.read_table("rows")
    roles = FeatureRoles(**feature_version.read_json("roles"))
    selected = (
        {*feature_version.read_json("fixed_columns"), *roles.indicators}
        if pair is None
        else set(pair)
    )
    categorical = [name for name in (TARGET, *roles.categorical) if name in selected]
    numeric = [name for name in roles.numeric if name in selected]
    if pair is None:
        return pairwise_associations(applicants, categorical, numeric, roles.indicators)
    if not len(pair) == len(categorical + numeric) == 2:
        raise ValueError(
            f"a pair is exactly two different features of the feature table, unlike {pair!r}"
        )
    with outputs.publish("feature_pair") as version:
        _write_pair_report(applicants, categorical, numeric, version)
        return version.write_table(
            "summary",
            pairwise_associations(applicants, categorical, numeric, roles.indicators),
        )


def _write_pair_report(
    applicants: DataFrame,
    categorical: list[str],
    numeric: list[str],
    version: OutputVersion,
) -> None:
    if not numeric:
        crosstab, test_result = contingency.contingency_table(applicants, categorical)
        version.write_table("contingency", crosstab)
        version.report(**test_result.asDict())
    elif categorical:
        version.write_table(
            "anova",
            anova.anova_report(
                anova.select_category_values(applicants, *categorical, *numeric)
            ),
        )
    else:
        version.write_table(
            "histograms", correlation.histograms(applicants, numeric, _PAIR_BINS)
        )
