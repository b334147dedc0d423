"""Categorical vs. numeric analysis: box plot statistics, ANOVA, variance homogeneity and trends.

Most functions take ``values_df``, a DataFrame with ``category`` and ``value`` columns as returned by
:func:`select_category_values`. None of them moves all rows of a category into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.distributions import (
    chi_square_p_value,
    f_test_p_value,
    normal_quantile,
    p_value,
)
from riskweave.functions.scalars import (
    non_finite_to_null,
    sql_literal,
    quote_identifier,
)
from riskweave.operators.columns import (
    double_columns,
    unpivot_columns,
    join_pair_names,
    join_column_names,
)
from riskweave.operators.encode import category_level_sql
from riskweave.operators.joins import join_lookup
from riskweave.operators.moments import (
    SIGNIFICANCE_LEVEL,
    describe,
    with_normality_test,
)
from riskweave.operators.quantiles import LOWER_FENCE, UPPER_FENCE, exact_quantiles
from riskweave.operators.ranks import with_prefix_aggregates, with_rank
from riskweave.operators.welch import welch_groups
from riskweave.runtime import run_in_parallel, materialize

# Minimum row count for a category to be ranked.
MIN_CATEGORY_ROWS = 3


def select_category_values(
    df: DataFrame, category_column: str, value_column: str
) -> DataFrame:
    """Select two columns as ``category`` and ``value``, dropping rows where either is null or non-finite."""
    category_sql = (
        non_finite_to_null(quote_identifier(category_column))
        if category_column in double_columns(df)
        else quote_identifier(category_column)
    )
    values_df = df.selectExpr(
        f"{category_sql} AS category",
        f"{non_finite_to_null(quote_identifier(value_column))} AS value",
    )
    return values_df.filter("category IS NOT NULL AND value IS NOT NULL")


def _category_moments(
    values_df: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    return describe(values_df, [*group_columns, "category"]).select(
        *group_columns, "category", "n", "mean", "variance"
    )


def rank_categories(
    values_df: DataFrame, group_columns: Sequence[str] = (), limit: int | None = None
) -> DataFrame:
    """Return the moments of each category with enough rows and its zero-based ``mean_rank`` by descending mean."""
    eligible_df = _category_moments(values_df, group_columns).filter(
        f"n >= {MIN_CATEGORY_ROWS}"
    )
    ranked_df = with_rank(
        eligible_df, group_columns, [F.desc("mean"), F.asc("category")], "mean_rank"
    )
    top_categories_df = (
        ranked_df if limit is None else ranked_df.filter(F.col("mean_rank") < limit)
    )
    return top_categories_df.withColumn("mean_rank", F.expr("int(mean_rank)")).drop(
        "mean_rank_total"
    )


def box_plot_statistics(values_df: DataFrame) -> DataFrame:
    """Compute the count, mean, exact quartiles, whiskers and outlier count for each category."""
    with_quartiles_df = join_lookup(
        values_df, exact_quantiles(values_df, ["category"]), ["category"]
    )
    within_fences_sql = f"value BETWEEN {LOWER_FENCE} AND {UPPER_FENCE}"
    return with_quartiles_df.groupBy("category").agg(
        F.expr("count(*) AS n"),
        F.expr("avg(value) AS mean"),
        *(F.max(name).alias(name) for name in ("q1", "median", "q3")),
        F.expr(
            f"least(min(IF({within_fences_sql}, value, NULL)), max(q1)) AS whisker_low"
        ),
        F.expr(
            f"greatest(max(IF({within_fences_sql}, value, NULL)), max(q3)) AS whisker_high"
        ),
        F.expr(f"count_if(NOT {within_fences_sql}) AS n_outside"),
    )


def _sums_of_squares(moments_df: DataFrame) -> DataFrame:
    """Compute ``n``, ``k`` and the between- and within-group sums of squares per ``slot``.

    Expects materialized category moments.
    """
    grand_mean = F.expr(
        "IF(min(mean) < max(mean), sum(n * mean) / sum(n), min(mean)) AS grand_mean"
    )
    # One row per slot, so the broadcast size is bounded by the schema.
    return (
        moments_df.join(F.broadcast(moments_df.groupBy("slot").agg(grand_mean)), "slot")
        .groupBy("slot")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("count(*) AS k"),
            F.expr("sum(n * pow(mean - grand_mean, 2)) AS between_groups"),
            F.expr("sum(n * variance) AS within_groups"),
        )
    )


def _f_tests(moments_df: DataFrame, alpha: float) -> DataFrame:
    return (
        _sums_of_squares(moments_df)
        .selectExpr(
            "slot",
            "n",
            "k",
            "try_divide(between_groups, between_groups + within_groups) AS eta_squared",
            "try_divide(between_groups * (n - k), within_groups * (k - 1)) AS f_statistic",
        )
        .withColumn(
            "p_value",
            p_value(f_test_p_value, "f_statistic", F.expr("k - 1"), F.expr("n - k")),
        )
        .withColumn("significant", F.col("p_value") < alpha)
    )


def one_way_anova_tests(
    df: DataFrame,
    category_columns: Sequence[str],
    value_columns: Sequence[str],
    alpha: float = SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Compute eta squared and the F-test for every categorical/numeric column pair in a single scan."""
    levels_sql = f"CAST(array({', '.join(category_level_sql(quote_identifier(name)) for name in category_columns)}) AS ARRAY<STRING>)"
    exploded_df = df.selectExpr(
        *map(quote_identifier, value_columns),
        f"posexplode({levels_sql}) AS (_place, _level)",
    )
    values_df = (
        unpivot_columns(
            exploded_df.filter("_level IS NOT NULL"),
            value_columns,
            ["_place", "_level"],
        )
        .filter("value IS NOT NULL")
        .selectExpr(
            f"_place * {len(value_columns)} + slot AS slot",
            "_level AS category",
            "value",
        )
    )
    tests_df = _f_tests(materialize(_category_moments(values_df, ["slot"])), alpha)
    named_tests_df = join_pair_names(
        tests_df,
        list(product(category_columns, value_columns)),
        "category_column",
        "value_column",
    )
    return named_tests_df.drop("slot").fillna(0, ["n", "k"])


def fligner_test(
    values_df: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> tuple[float | None, bool | None]:
    """Run the Fligner-Killeen test across categories and return ``(statistic, equal_variances)``.

    Absolute deviations from each category's median are aggregated into counts before global
    ranking, so tied values are ranked only once. Returns ``(None, None)`` if the test is undefined.
    """
    medians_df = exact_quantiles(values_df, ["category"], {"median": 0.5})
    deviation = F.expr("abs(value - median) AS deviation")
    counts_df = materialize(
        join_lookup(values_df, medians_df, ["category"])
        .groupBy("category", deviation)
        .count()
    )
    ties_df = counts_df.groupBy("deviation").agg(F.sum("count").alias("ties"))
    scores_df = (
        with_prefix_aggregates(ties_df, [], ["deviation"], sums={"rows": "ties"})
        .selectExpr(
            "deviation",
            "0.5D + (rows_before + (ties + 1) / 2) / (2 * (rows_total + 1)) AS level",
        )
        .selectExpr("deviation", f"{normal_quantile('level')} AS score")
    )
    # Scores are of order 1, so uncentered sums of squares lose negligible precision.
    category_stats_df = (
        counts_df.join(scores_df, "deviation")
        .groupBy("category")
        .agg(
            F.expr("sum(count) AS n"),
            F.expr("sum(count * score) AS total"),
            F.expr("sum(count * score * score) AS squares"),
            F.expr("min(score) AS lowest"),
            F.expr("max(score) AS highest"),
        )
    )
    correction_sql = "pow(sum(total), 2) / sum(n)"
    statistic_sql = f"try_divide((sum(total * total / n) - {correction_sql}) * (sum(n) - 1), sum(squares) - {correction_sql})"
    n_categories, statistic = category_stats_df.selectExpr(
        "count(*)",
        f"IF(count(*) > 1 AND min(lowest) < max(highest), greatest({statistic_sql}, 0D), NULL)",
    ).first()
    return (
        (None, None)
        if statistic is None
        else (statistic, bool(chi_square_p_value(statistic, n_categories - 1) > alpha))
    )


def with_fligner_test(
    df: DataFrame, test_result: tuple[float | None, bool | None]
) -> DataFrame:
    """Add the results of :func:`fligner_test` as literal columns."""
    statistic_sql, equal_variances_sql = map(sql_literal, test_result)
    return df.selectExpr(
        "*",
        f"double({statistic_sql}) AS fligner_statistic",
        f"boolean({equal_variances_sql}) AS equal_variances",
    )


def _fit_trends(ranked_df: DataFrame) -> DataFrame:
    step_sql = (
        "IF(min(mean) < max(mean), -try_divide(1, regr_slope(mean_rank, mean)), NULL)"
    )
    return ranked_df.groupBy("slot").agg(
        F.expr("int(count(*)) AS k"),
        F.expr(f"{step_sql} AS step"),
        # The fitted line passes through the average of the category means at the middle rank.
        F.expr(f"avg(mean) - {step_sql} * (count(*) - 1) / 2 AS base"),
        F.expr("IF(min(mean) < max(mean), regr_r2(mean_rank, mean), NULL) AS r2"),
    )


def fit_mean_trends(
    df: DataFrame, category_column: str, value_columns: Sequence[str]
) -> DataFrame:
    """Fit a linear trend to the ranked category means of each ``feature``, returning ``step``, ``base`` and ``r2``."""
    values_df = unpivot_columns(
        df, value_columns, [f"{quote_identifier(category_column)} AS category"]
    ).filter("category IS NOT NULL")
    return (
        join_column_names(
            _fit_trends(rank_categories(values_df, ["slot"])), value_columns
        )
        .drop("slot")
        .fillna(0, ["k"])
    )


def anova_report(
    values_df: DataFrame, n_categories: int = 5, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Build the full ANOVA report using only rows from the top ``n_categories`` categories by mean."""
    top_categories_df = materialize(
        rank_categories(values_df, limit=n_categories).withColumn("slot", F.lit(0))
    )
    filtered_df = materialize(
        join_lookup(
            values_df, top_categories_df.select("category"), ["category"], "left_semi"
        )
    )
    fligner_result, box_stats_df, welch_groups_df = run_in_parallel(
        values_df.sparkSession,
        [
            lambda: fligner_test(filtered_df, alpha),
            lambda: box_plot_statistics(filtered_df),
            lambda: welch_groups(top_categories_df, alpha),
        ],
    )
    report_df = (
        welch_groups_df.join(box_stats_df.drop("n", "mean"), "category")
        .join(
            with_normality_test(describe(filtered_df, ["category"]), alpha).select(
                "category", "normal"
            ),
            "category",
        )
        .join(_f_tests(top_categories_df, alpha).drop("n", "k"), "slot")
        .join(_fit_trends(top_categories_df), "slot")
    )
    return with_fligner_test(report_df, fligner_result).select(
        *(
            "category",
            "mean_rank",
            "n",
            "mean",
            "q1",
            "median",
            "q3",
            "whisker_low",
            "whisker_high",
        ),
        *("normal", "welch_group", "eta_squared", "f_statistic", "significant"),
        *("fligner_statistic", "equal_variances", "step", "base", "r2"),
    )
