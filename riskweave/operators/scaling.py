"""Linear feature scaling.

Fitting is a distributed aggregation that produces a few statistics per column. Any number of
fitted transforms can then be applied in a single projection, with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame

from riskweave.functions.scalars import (
    non_finite_to_null,
    sql_literal,
    quote_identifier,
)
from riskweave.operators.columns import unpivot_columns, with_expressions
from riskweave.operators.moments import describe
from riskweave.operators.quantiles import exact_quantiles


class ColumnTransform(Protocol):
    """A fitted transform for one column."""

    feature: str

    def apply(self, value_sql: str) -> str:
        """Return a SQL expression that applies the transform to ``value_sql``."""


def transform_columns(
    df: DataFrame, transforms: Iterable[ColumnTransform]
) -> DataFrame:
    """Apply fitted transforms, replacing the original columns. Null, NaN and infinite values map to null."""
    return with_expressions(
        df,
        {
            transform.feature: transform.apply(
                non_finite_to_null(quote_identifier(transform.feature))
            )
            for transform in transforms
        },
    )


def center_and_scale_sql(value_sql: str, center: float | None, spread: float) -> str:
    return f"(({value_sql} - {sql_literal(center)}) / {sql_literal(spread)})"


@dataclass(frozen=True)
class StandardScaler:
    """Center on the mean and divide by the population standard deviation, or by 1 for a constant column."""

    feature: str
    center: float | None = None
    spread: float = 1.0
    varies: bool = False

    def apply(self, value_sql: str) -> str:
        return center_and_scale_sql(value_sql, self.center, self.spread)


@dataclass(frozen=True)
class RobustScaler:
    """Center on the median and divide by the interquartile range (IQR), or by 1 if the IQR is 0."""

    feature: str
    q1: float | None = None
    median: float | None = None
    q3: float | None = None

    @property
    def center(self) -> float | None:
        return self.median

    @property
    def spread(self) -> float:
        return 1.0 if self.q3 == self.q1 else self.q3 - self.q1

    def apply(self, value_sql: str) -> str:
        return center_and_scale_sql(value_sql, self.center, self.spread)


def fit_standard_scalers_long(
    long_df: DataFrame, columns: Sequence[str]
) -> list[StandardScaler]:
    """Fit standard scalers on long-format data. The scaler for a column with no values always returns null."""
    moments_df = (
        describe(long_df, ["slot"]).filter("n > 0").select("slot", "mean", "variance")
    )
    params_by_slot = {
        slot: (mean, math.sqrt(variance) or 1.0, variance > 0)
        for slot, mean, variance in moments_df.collect()
    }
    return [
        StandardScaler(name, *params_by_slot.get(slot, ()))
        for slot, name in enumerate(columns)
    ]


def fit_robust_scalers_long(
    long_df: DataFrame, columns: Sequence[str], n_rows: int
) -> list[RobustScaler]:
    """Fit robust scalers on long-format data, using exact quartiles.

    ``n_rows`` is the row count before unpivoting. The scaler for a column with no values always returns null.
    """
    params_by_slot = {
        slot: quartiles
        for slot, *quartiles in exact_quantiles(
            long_df, ["slot"], largest_group=n_rows
        ).collect()
    }
    return [
        RobustScaler(name, *params_by_slot.get(slot, ()))
        for slot, name in enumerate(columns)
    ]


def fit_standard_scalers(df: DataFrame, columns: Sequence[str]) -> list[StandardScaler]:
    return fit_standard_scalers_long(unpivot_columns(df, columns), columns)


def fit_robust_scalers(df: DataFrame, columns: Sequence[str]) -> list[RobustScaler]:
    return fit_robust_scalers_long(unpivot_columns(df, columns), columns, df.count())


def fit_indicator_scalers(
    df: DataFrame, columns: Sequence[str]
) -> list[StandardScaler]:
    """Fit scalers for the 0/1 columns only: center on the proportion of ones and divide by its square root.

    Factor analysis of mixed data (FAMD) uses this scaling to weight categories like standardized numeric features.
    """
    moments_df = describe(
        unpivot_columns(df, columns),
        ["slot"],
        "bool_and(value IN (0, 1)) AS is_indicator",
    )
    proportions = sorted(
        moments_df.filter("is_indicator").select("slot", "mean").collect()
    )
    return [
        StandardScaler(columns[slot], p, math.sqrt(p) or 1.0, 0 < p < 1)
        for slot, p in proportions
    ]


@dataclass(frozen=True)
class RangeScaler:
    """Rescale a column by ``ampl_coef`` so that its range is comparable to those of the other columns."""

    feature: str
    amplitude: float
    relative_amplitude: float | None
    lower_fence: float
    upper_fence: float
    verdict: str
    ampl_coef: float

    def apply(self, value_sql: str) -> str:
        return f"({sql_literal(self.ampl_coef)} * {value_sql})"


def build_range_scalers(ranges: Mapping[str, float]) -> list[RangeScaler]:
    """Compute Tukey's fences over all column ranges and build scalers that map outlying ranges to the nearest fence."""
    if not ranges:
        return []
    q1, median, q3 = np.quantile(list(ranges.values()), [0.25, 0.5, 0.75]).tolist()
    lower = q1 - 1.5 * (q3 - q1)
    upper = q3 + 1.5 * (q3 - q1)
    return [
        RangeScaler(
            feature=name,
            amplitude=value_range,
            relative_amplitude=(
                float(np.rint(100 * value_range / median)) if median else None
            ),
            lower_fence=lower,
            upper_fence=upper,
            verdict=(
                "low"
                if value_range < lower
                else "high" if value_range > upper else "ok"
            ),
            ampl_coef=(
                min(max(value_range, lower), upper) / value_range
                if value_range
                else 1.0
            ),
        )
        for name, value_range in ranges.items()
    ]


def fit_range_scalers(df: DataFrame, columns: Sequence[str]) -> list[RangeScaler]:
    """Fit scalers with :func:`build_range_scalers` for the columns that have at least one finite value."""
    ranges_df = (
        describe(unpivot_columns(df, columns), ["slot"])
        .filter("n > 0")
        .selectExpr("slot", "max_value - min_value")
    )
    return build_range_scalers(
        {
            columns[slot]: value_range
            for slot, value_range in sorted(ranges_df.collect())
        }
    )
