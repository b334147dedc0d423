"""Pairwise association tests for the columns of a wide table, selected by feature type.

Hundreds of columns produce too many pairs to unpivot. Each test needs only counts and sums over the rows where
both columns are non-missing, so these are computed as matrix products per partition and then summed.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.distributions import (
    chi_square_p_value,
    f_test_p_value,
    p_value,
)
from riskweave.functions.matrices import to_list_array, to_matrix
from riskweave.operators.anova import MIN_CATEGORY_ROWS
from riskweave.operators.columns import double_array_sql, unpivot_columns
from riskweave.runtime import collect_bounded, create_local_df

# The sums are collected to the driver and grow quadratically with the number of numeric columns plus levels.
MAX_COLUMNS_AND_LEVELS = 2_000

# A sum of squared deviations below this fraction of the sum of squares is treated as rounding error.
_RELATIVE_TOLERANCE = 1e-12
_ASSOCIATION_SCHEMA = """feature_a string, feature_b string, kind string, n bigint, statistic double, explained double,
    slope double, intercept double, dof bigint, dof_within bigint"""


def pairwise_associations(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    display_names: Mapping[str, str],
    max_levels: int = 5,
) -> DataFrame:
    """Test each pair of columns for association, using the ``n`` rows where both are finite.

    All columns, including the categorical ones, must have a numeric type. Depending on ``kind``, ``statistic`` is
    chi-square (``cat_cat``), the ANOVA F-statistic over the ``max_levels`` levels with the highest means (``cat_num``),
    or Pearson's r (``num_num``). Numeric pairs also get the linear regression of ``feature_b`` on ``feature_a``.
    ``explained`` is the fraction of variance explained. ``display_names`` renames categorical columns in the output.
    """
    levels_df = (
        unpivot_columns(df, categorical_cols).filter("value IS NOT NULL").distinct()
    )
    levels = sorted(
        collect_bounded(
            levels_df,
            max(MAX_COLUMNS_AND_LEVELS - len(numeric_cols), -1),
            "levels to compare",
        )
    )
    # Center on the median so sums of squares stay small enough to subtract accurately, even with outliers.
    medians = dict(
        unpivot_columns(df, numeric_cols)
        .groupBy("slot")
        .agg(F.percentile_approx("value", 0.5, 100))
        .collect()
    )
    centers = np.array([medians.get(slot) or 0.0 for slot in range(len(numeric_cols))])
    counts, sums, sums_sq, cross_products = _compute_sufficient_statistics(
        df, numeric_cols, centers, categorical_cols, levels
    )

    level_offsets = len(numeric_cols) + np.searchsorted(
        [level.slot for level in levels], range(len(categorical_cols) + 1)
    )
    level_slices = {
        name: slice(*bounds)
        for name, bounds in zip(categorical_cols, pairwise(level_offsets), strict=True)
    }
    numeric_indices = {name: i for i, name in enumerate(numeric_cols)}
    results = {
        (a, b): _chi_square(counts[level_slices[a], level_slices[b]])
        for a, b in combinations(categorical_cols, 2)
    }
    for categorical_col, numeric_col in product(categorical_cols, numeric_cols):
        index = level_slices[categorical_col], numeric_indices[numeric_col]
        results[categorical_col, numeric_col] = _one_way_anova(
            counts[index], sums[index], sums_sq[index], max_levels
        )
    for (a, x), (b, y) in combinations(sorted(numeric_indices.items()), 2):
        column_stats = (centers[x], sums[y, x], sums_sq[y, x]), (
            centers[y],
            sums[x, y],
            sums_sq[x, y],
        )
        results[a, b] = _fit_linear_regression(
            int(counts[x, y]), *column_stats, cross_products[x, y]
        )

    name_pairs = (
        sorted(display_names.get(name, name) for name in pair) for pair in results
    )
    records = (
        {"feature_a": a, "feature_b": b} | result
        for (a, b), result in zip(name_pairs, results.values())
    )
    chi_square = F.when(F.col("kind") == "cat_cat", F.col("statistic"))
    p_value_expr = F.coalesce(
        p_value(chi_square_p_value, chi_square, "dof"),
        p_value(f_test_p_value, "statistic", "dof", "dof_within"),
    )
    return create_local_df(df.sparkSession, records, _ASSOCIATION_SCHEMA).select(
        "feature_a",
        "feature_b",
        "kind",
        "n",
        "statistic",
        p_value_expr.alias("p_value"),
        "explained",
        "slope",
        "intercept",
    )


def _compute_sufficient_statistics(
    df: DataFrame,
    numeric_cols: Sequence[str],
    centers: np.ndarray,
    categorical_cols: Sequence[str],
    levels: Sequence[tuple],
) -> list[np.ndarray]:
    """Return matrices of co-occurrence counts, sums, sums of squares and cross products.

    Each has one row per *condition*: a numeric column is finite, or a categorical column equals a given level.
    Over the input rows that satisfy the condition, they hold the count that also satisfy each second condition, and
    each centered numeric column's sum, sum of squares, and cross product with the condition's numeric column.
    """
    level_slots = np.array([slot for slot, _ in levels], int)
    level_values = np.array([value for _, value in levels])
    n_numeric = len(numeric_cols)
    n_conditions = len(numeric_cols) + len(levels)
    shape = n_conditions, n_conditions + 3 * n_numeric

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in filter(len, batches):
            x = to_matrix(batch["numbers"]) - centers
            indicators = np.hstack(
                [
                    np.isfinite(x),
                    to_matrix(batch["categories"])[:, level_slots] == level_values,
                ]
            ).astype(float)
            x = np.where(np.isfinite(x), x, 0)
            totals[:, : shape[1] - n_numeric] += indicators.T @ np.hstack(
                [indicators, x, x * x]
            )
            totals[:n_numeric, shape[1] - n_numeric :] += x.T @ x
        yield pa.record_batch(
            {"condition": np.arange(n_conditions), "sums": to_list_array(totals)}
        )

    arrays_df = df.selectExpr(
        f"{double_array_sql(numeric_cols)} AS numbers",
        f"{double_array_sql(categorical_cols)} AS categories",
    )
    partial_sums_df = arrays_df.mapInArrow(
        aggregate_partition, "condition bigint, sums array<double>"
    )
    totals = np.zeros(shape)
    for condition, total in (
        partial_sums_df.groupBy("condition")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    ):
        totals[condition] = total.toArray()
    counts, *sums = np.hsplit(totals, n_conditions + n_numeric * np.arange(3))
    return [np.rint(counts), *sums]


def _sum_squared_deviations(n: float, total: float, sum_sq: float) -> float:
    squared_deviations = sum_sq - total * total / n if n else 0.0
    return (
        squared_deviations if squared_deviations > _RELATIVE_TOLERANCE * sum_sq else 0.0
    )


def _chi_square(observed: np.ndarray) -> dict:
    observed = observed[np.ix_(observed.any(axis=1), observed.any(axis=0))]
    n = int(observed.sum())
    dof = (observed.shape[0] - 1) * (observed.shape[1] - 1) if n else 0
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(n, 1)
    statistic = ((observed - expected) ** 2 / expected).sum() if dof else 0.0
    return {"kind": "cat_cat", "n": n, "statistic": statistic, "dof": dof}


def _one_way_anova(
    counts: np.ndarray, sums: np.ndarray, sums_sq: np.ndarray, max_levels: int
) -> dict:
    groups = [
        g
        for g in zip(counts.tolist(), sums.tolist(), sums_sq.tolist())
        if g[0] >= MIN_CATEGORY_ROWS
    ]
    groups = sorted(groups, key=lambda group: -group[1] / group[0])[:max_levels]
    n, total, total_sum_sq = (sum(group[i] for group in groups) for i in range(3))
    result = {"kind": "cat_num", "n": int(n)}
    if _sum_squared_deviations(n, total, total_sum_sq):
        ss_between = sum(
            size * (group_sum / size - total / n) ** 2 for size, group_sum, _ in groups
        )
        ss_within = sum(_sum_squared_deviations(*group) for group in groups)
        k = len(groups)
        result["explained"] = ss_between / (ss_between + ss_within)
        if ss_within and k > 1:
            result |= {
                "statistic": ss_between * (n - k) / (ss_within * (k - 1)),
                "dof": k - 1,
                "dof_within": int(n) - k,
            }
    return result


def _fit_linear_regression(
    n: int, x: tuple[float, float, float], y: tuple[float, float, float], sum_xy: float
) -> dict:
    """Fit a least-squares line. ``x`` and ``y`` are each ``(center, centered sum, centered sum of squares)``."""
    result = {"kind": "num_num", "n": n}
    ss_x = _sum_squared_deviations(n, *x[1:])
    ss_y = _sum_squared_deviations(n, *y[1:])
    if ss_x:
        slope = (sum_xy - x[1] * y[1] / n) / ss_x if ss_y else 0.0
        result |= {
            "slope": slope,
            "intercept": y[0] + y[1] / n - slope * (x[0] + x[1] / n),
        }
        if ss_y:
            r = min(max(slope * (ss_x / ss_y) ** 0.5, -1.0), 1.0)
            result |= {"statistic": r, "explained": r * r}
    return result
