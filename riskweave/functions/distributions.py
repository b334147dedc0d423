"""Tail probabilities and the normal quantile function, which Spark SQL does not provide.

Spark computes every test statistic; tail probabilities are evaluated on the aggregated rows only.
The normal quantile is needed for every rank, so it is implemented as an SQL expression.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pandas as pd
from numpy.typing import ArrayLike
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskweave.functions.scalars import sql_literal

# P-values below this threshold are reported as 0.
MIN_P_VALUE = 1e-12

_CONVERGENCE_TOLERANCE = 1e-14
_TINY = 1e-300

# Numerator and denominator coefficients, lowest power first, of the rational approximations
# to the normal quantile in Wichura (1988), algorithm AS 241.
_CENTRAL_COEFFICIENTS = (
    (
        3.387132872796366608,
        133.14166789178437745,
        1971.5909503065514427,
        13731.693765509461125,
        45921.953931549871457,
        67265.770927008700853,
        33430.575583588128105,
        2509.0809287301226727,
    ),
    (
        1.0,
        42.313330701600911252,
        687.1870074920579083,
        5394.1960214247511077,
        21213.794301586595867,
        39307.89580009271061,
        28729.085735721942674,
        5226.495278852854561,
    ),
)
_TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734,
        4.6303378461565452959,
        5.7694972214606914055,
        3.64784832476320460504,
        1.27045825245236838258,
        0.24178072517745061177,
        0.0227238449892691845833,
        7.7454501427834140764e-4,
    ),
    (
        1.0,
        2.05319162663775882187,
        1.6763848301838038494,
        0.68976733498510000455,
        0.14810397642748007459,
        0.0151986665636164571966,
        5.475938084995344946e-4,
        1.05075007164441684324e-9,
    ),
)
_FAR_TAIL_COEFFICIENTS = (
    (
        6.6579046435011037772,
        5.4637849111641143699,
        1.7848265399172913358,
        0.29656057182850489123,
        0.026532189526576123093,
        0.0012426609473880784386,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        0.59983220655588793769,
        0.13692988092273580531,
        0.0148753612908506148525,
        7.868691311456132591e-4,
        1.8463183175100546818e-5,
        1.4215117583164458887e-7,
        2.04426310338993978564e-15,
    ),
)


def normal_quantile(p: str) -> str:
    """Return SQL for the standard normal quantile of ``p``, which must be strictly between 0 and 1."""
    offset = f"({p} - 0.5D)"
    tail_arg = f"sqrt(-ln(least({p}, 1D - {p})))"
    return f"""CASE
        WHEN abs({offset}) <= 0.425D THEN {offset} * {_rational_function_sql(_CENTRAL_COEFFICIENTS, f"0.180625D - {offset} * {offset}")}
        WHEN {tail_arg} <= 5D THEN signum({offset}) * {_rational_function_sql(_TAIL_COEFFICIENTS, f"{tail_arg} - 1.6D")}
        ELSE signum({offset}) * {_rational_function_sql(_FAR_TAIL_COEFFICIENTS, f"{tail_arg} - 5D")} END"""


def _rational_function_sql(
    coefficients: tuple[Sequence[float], Sequence[float]], x: str
) -> str:
    def horner(terms: Sequence[float]) -> str:
        return (
            sql_literal(terms[0])
            if len(terms) == 1
            else f"({sql_literal(terms[0])} + ({x}) * {horner(terms[1:])})"
        )

    return f"{horner(coefficients[0])} / {horner(coefficients[1])}"


def f_test_p_value(
    statistic: ArrayLike, dof_between: ArrayLike, dof_within: ArrayLike
) -> np.ndarray:
    """Return the upper tail probability of the F distribution, using the incomplete beta function (DLMF 8.17.22)."""
    statistic, a, b = np.broadcast_arrays(
        statistic, np.divide(dof_within, 2), np.divide(dof_between, 2)
    )
    odds = np.clip(statistic * b / a, _TINY, 1 / _TINY)
    log_beta = np.vectorize(_log_beta, otypes=[float])(a, b)
    prefactor = np.exp(-a * np.log1p(odds) - b * np.log1p(1 / odds) - log_beta)
    # The continued fraction converges quickly on only one side of the mode, so use the complement on the other.
    use_complement = odds < (b + 1) / (a + 1)
    a, b, x = (
        np.where(use_complement, b, a),
        np.where(use_complement, a, b),
        np.where(use_complement, odds, 1) / (1 + odds),
    )

    def compute_term(step: int) -> tuple[np.ndarray, float]:
        m = step // 2
        numerator = -(a + m) * (a + b + m) if step % 2 else m * (b - m)
        return numerator * x / ((a + step - 1) * (a + step)), 1.0

    incomplete_beta = prefactor / (
        a * _evaluate_continued_fraction(np.ones_like(x), compute_term)
    )
    return np.where(use_complement, 1 - incomplete_beta, incomplete_beta)


def t_test_p_value(statistic: ArrayLike, dof: ArrayLike) -> np.ndarray:
    """Return the two-sided tail probability of Student's t distribution."""
    return f_test_p_value(np.square(statistic), 1.0, dof)


def chi_square_p_value(statistic: ArrayLike, dof: ArrayLike) -> np.ndarray:
    """Return the upper tail probability of the chi-square distribution, or 1 for zero degrees of freedom."""
    return np.vectorize(_upper_gamma, otypes=[float])(
        np.divide(dof, 2), np.divide(statistic, 2)
    )


def p_value(p_value_fn: Callable[..., np.ndarray], *arguments: Column | str) -> Column:
    """Apply one of the p-value functions above as a pandas UDF. The result is null if any argument is null."""

    def evaluate(*columns: pd.Series) -> pd.Series:
        values = np.array(
            [column.to_numpy(dtype=float, na_value=np.nan) for column in columns]
        )
        is_valid = ~np.isnan(values).any(axis=0)
        result = np.full(len(is_valid), np.nan)
        result[is_valid] = p_value_fn(*values[:, is_valid])
        return pd.Series(np.where(result < MIN_P_VALUE, 0.0, result))

    return F.pandas_udf(evaluate, "double")(*arguments)


def _log_beta(a: float, b: float) -> float:
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    # Use Stirling's series to avoid catastrophic cancellation when subtracting two large log-gamma values.
    lgamma_diff = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(a + b) - 1
    )
    return math.lgamma(small) - lgamma_diff + small / (12 * large * (a + b))


def _upper_gamma(a: float, x: float) -> float:
    """Evaluate the regularised upper incomplete gamma function (DLMF 8.7.1 and 8.9.2)."""
    if a <= 0 or x <= 0:
        return 1.0
    if a > 1e7:
        # In this range the Wilson-Hilferty approximation is more accurate than the series in double precision.
        return math.erfc((math.cbrt(x / a) - 1 + 1 / (9 * a)) * math.sqrt(4.5 * a)) / 2
    prefactor = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x >= a + 1:
        return prefactor / _evaluate_continued_fraction(
            x + 1 - a, lambda k: (k * (a - k), x + 2 * k + 1 - a)
        )
    steps = np.arange(1, 60 + 12 * math.sqrt(a))
    return 1 - prefactor / a * (1 + np.cumprod(x / (a + steps)).sum())


def _evaluate_continued_fraction(
    b0: ArrayLike, term_fn: Callable[[int], tuple[ArrayLike, ArrayLike]]
) -> np.ndarray:
    """Evaluate ``b0 + a1 / (b1 + a2 / (b2 + ...))`` by Lentz's method; ``term_fn(k)`` returns ``(ak, bk)``."""
    value, c, d, converged_steps = b0, b0, 0.0, 0
    for step in count(1):
        numerator, denominator = term_fn(step)
        c = denominator + numerator / c + _TINY
        d = 1 / (denominator + numerator * d + _TINY)
        factor = np.where(converged_steps < 2, c * d, 1.0)
        value = value * factor
        converged_steps = np.where(
            np.abs(factor - 1) > _CONVERGENCE_TOLERANCE, 0, converged_steps + 1
        )
        if np.all(converged_steps >= 2):
            return value
