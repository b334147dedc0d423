"""Per-group statistical moments and a moment-based normality test."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.distributions import MIN_P_VALUE
from riskweave.functions.scalars import sql_literal

SIGNIFICANCE_LEVEL = 0.05


def describe(df: DataFrame, keys: Sequence[str], *extra_aggregates: str) -> DataFrame:
    """Compute ``n_rows`` and the count, min, max, mean and population moments of ``value`` per group.

    Constant groups are detected by comparing min and max, because merging partial moments can
    introduce rounding error. They get their exact value as the mean, zero variance, and null skewness
    and kurtosis. Catalyst prunes unused aggregates; pass additional ones as SQL in ``extra_aggregates``.
    """
    has_variance = "min(value) < max(value)"
    aggregates = (
        "count(*) AS n_rows",
        "count(value) AS n",
        "min(value) AS min_value",
        "max(value) AS max_value",
        f"IF({has_variance}, avg(value), min(value)) AS mean",
        f"IF({has_variance}, var_pop(value), min(value) - min(value)) AS variance",
        f"IF({has_variance}, skewness(value), NULL) AS skew",
        f"IF({has_variance}, kurtosis(value), NULL) AS excess",
    )
    return df.groupBy(*keys).agg(*map(F.expr, (*aggregates, *extra_aggregates)))


def with_normality_test(
    moments_df: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Add D'Agostino-Pearson test results (``k2``, ``p_value``, ``normal``) to the output of :func:`describe`.

    Follows D'Agostino, Belanger and D'Agostino (1990). All three results are null for constant
    groups and groups with fewer than 8 values.
    """
    intermediate_exprs = {
        "_n": "IF(n >= 8, double(n), NULL)",
        "_y": "skew * sqrt((_n + 1) * (_n + 3) / (6 * (_n - 2)))",
        # Excess kurtosis of the sample skewness, rearranged to avoid catastrophic cancellation for large n.
        "_b": "36 * (_n - 7) * (_n * _n + 2 * _n - 5) / ((_n - 2) * (_n + 5) * (_n + 7) * (_n + 9))",
        "_w": "2 * _b / (sqrt(4 + 2 * _b) + 2)",
        "_z_skew": "asinh(abs(_y) * sqrt(_w / 2)) / sqrt(log1p(_w) / 2)",
        "_x": "(excess + 6 / (_n + 1)) * (_n + 1) * sqrt((_n + 3) * (_n + 5) / (24 * _n * (_n - 2) * (_n - 3)))",
        "_s": "6 * (_n * _n - 5 * _n + 2) / ((_n + 7) * (_n + 9))"
        " * sqrt(6 * (_n + 3) * (_n + 5) / (_n * (_n - 2) * (_n - 3)))",
        "_a": "6 + 8 / _s * (2 / _s + sqrt(1 + 4 / (_s * _s)))",
        "_z_tails": "(1 - 2 / (9 * _a) - cbrt(try_divide(1 - 2 / _a, 1 + _x * sqrt(2 / (_a - 4)))))"
        " / sqrt(2 / (9 * _a))",
    }
    return moments_df.selectExpr(
        "*",
        *(f"{sql} AS {name}" for name, sql in intermediate_exprs.items()),
        "_z_skew * _z_skew + _z_tails * _z_tails AS k2",
        f"IF(exp(-k2 / 2) < {sql_literal(MIN_P_VALUE)}, 0D, exp(-k2 / 2)) AS p_value",
        f"p_value > {sql_literal(alpha)} AS normal",
    ).drop(*intermediate_exprs)
