"""Contingency tables and chi-square tests of independence for pairs of categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskweave.functions.distributions import chi_square_p_value, p_value
from riskweave.functions.scalars import sql_literal
from riskweave.operators.columns import (
    unpivot_column_pairs,
    join_pair_names,
    union_by_name,
)
from riskweave.operators.encode import category_level_sql
from riskweave.operators.moments import SIGNIFICANCE_LEVEL
from riskweave.operators.ranks import with_rank
from riskweave.runtime import materialize


def _count_cells(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    return materialize(
        unpivot_column_pairs(df, pairs, category_level_sql)
        .groupBy("slot", "x", "y")
        .agg(F.expr("count(*) AS n"))
    )


def _marginal_counts(cell_counts_df: DataFrame, axis: str) -> DataFrame:
    return cell_counts_df.groupBy("slot", axis).agg(F.sum("n").alias(f"n_{axis}"))


def _chi_square_from_cells(
    cell_counts_df: DataFrame, pairs: Sequence[tuple[str, str]], alpha: float
) -> DataFrame:
    """Compute chi-square tests from sparse cell counts.

    Only observed cells are processed. Empty cells contribute their expected counts, summed per level.
    """
    totals_df = (
        _marginal_counts(cell_counts_df, "y")
        .groupBy("slot")
        .agg(F.expr("sum(n_y) AS total"), F.expr("count(*) AS levels_y"))
    )
    expected_sql = "(double(n_x) * n_y / total)"
    level_chi2_df = (
        cell_counts_df.join(_marginal_counts(cell_counts_df, "x"), ["slot", "x"])
        .join(_marginal_counts(cell_counts_df, "y"), ["slot", "y"])
        .join(F.broadcast(totals_df), "slot")
        .groupBy("slot", "x", "n_x", "total", "levels_y")
        .agg(
            F.expr(
                f"sum(pow(n - {expected_sql}, 2) / {expected_sql}) + double(n_x) * (total - sum(n_y)) / total AS chi2"
            )
        )
    )
    tests_df = level_chi2_df.groupBy("slot", "total", "levels_y").agg(
        F.expr("sum(chi2) AS chi2"), F.expr("(count(*) - 1) * (levels_y - 1) AS dof")
    )
    return (
        join_pair_names(tests_df, pairs, "feature_a", "feature_b")
        .selectExpr(
            "feature_a",
            "feature_b",
            "coalesce(total, 0) AS n",
            "IF(dof > 0, chi2, 0D) AS chi2",
            "coalesce(dof, 0) AS dof",
        )
        .withColumn("p_value", p_value(chi_square_p_value, "chi2", "dof"))
        .withColumn("independent", F.col("p_value") >= alpha)
    )


def chi_square_tests(
    df: DataFrame, columns: Sequence[str], alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Test every pair of columns for independence in a single scan, using rows where both are non-null."""
    pairs = list(combinations(sorted(columns), 2))
    return _chi_square_from_cells(_count_cells(df, pairs), pairs, alpha)


def contingency_table(
    df: DataFrame, columns: Sequence[str], alpha: float = SIGNIFICANCE_LEVEL
) -> tuple[DataFrame, Row]:
    """Cross-tabulate two columns, including empty cells, each cell's share of chi-square and marginal totals.

    Also returns the :func:`chi_square_tests` result row for the pair.
    """
    if isinstance(columns, str) or len(columns) != 2 or columns[0] == columns[1]:
        raise ValueError(
            f"a contingency table needs exactly two different columns, not {columns!r}"
        )
    pairs = [(columns[0], columns[1])]
    cell_counts_df = _count_cells(df, pairs)
    test_result = _chi_square_from_cells(cell_counts_df, pairs, alpha).first()

    marginals_df = union_by_name(
        _marginal_counts(cell_counts_df, axis).selectExpr(
            f"'{axis}' AS side", f"{axis} AS level", f"n_{axis} AS n"
        )
        for axis in "xy"
    )
    levels_df = materialize(with_rank(marginals_df, ["side"], ["level"], "place"))
    n_levels = dict(levels_df.select("side", "place_total").distinct().collect())

    def get_indexed_levels(axis: str) -> DataFrame:
        return levels_df.filter(f"side = '{axis}'").selectExpr(
            f"place AS at_{axis}", f"level AS {axis}", f"n AS n_{axis}"
        )

    # The table needs every level combination, so generate cells from a range to spread them evenly across tasks.
    n_y_levels = n_levels.get("y", 1)
    grid_df = df.sparkSession.range(n_levels.get("x", 0) * n_y_levels)
    all_cells_df = (
        grid_df.selectExpr(
            f"id DIV {n_y_levels} AS at_x", f"pmod(id, {n_y_levels}) AS at_y"
        )
        .join(get_indexed_levels("x"), "at_x")
        .join(get_indexed_levels("y"), "at_y")
        .join(cell_counts_df, ["x", "y"], "left")
        .selectExpr(
            "'cell' AS kind",
            "x AS level_a",
            "y AS level_b",
            "coalesce(n, 0) AS n",
            f"double(n_x) * n_y / {sql_literal(test_result.n)} AS expected",
            f"try_divide(pow(coalesce(n, 0) - expected, 2) / expected, {sql_literal(test_result.chi2)}) AS chi2_share",
        )
    )
    marginal_totals_df = levels_df.selectExpr(
        "IF(side = 'x', 'a_total', 'b_total') AS kind",
        "IF(side = 'x', level, 'total') AS level_a",
        "IF(side = 'y', level, 'total') AS level_b",
        "n",
    )
    grand_total_df = cell_counts_df.selectExpr(
        "'total' AS kind",
        "'total' AS level_a",
        "'total' AS level_b",
        "coalesce(sum(n), 0) AS n",
    )
    return (
        union_by_name([all_cells_df, marginal_totals_df, grand_total_df]).withColumn(
            "chi2", F.lit(test_result.chi2)
        ),
        test_result,
    )
