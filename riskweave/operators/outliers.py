"""Detect, count and replace outliers."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.scalars import (
    non_finite_to_null,
    sql_literal,
    quote_identifier,
)
from riskweave.operators.columns import (
    unpivot_columns,
    join_column_names,
    slot_lookup_sql,
    with_expressions,
)
from riskweave.operators.moments import describe, with_normality_test
from riskweave.operators.quantiles import LOWER_FENCE, UPPER_FENCE, exact_quantiles

# SQL template for the replacement value under each strategy.
REPLACEMENT_STRATEGIES = {
    "bound": "IF({value} < {lower}, {lower}, {upper})",
    "mean": "{mean}",
    "median": "{median}",
    "value": "{constant}",
    "null": "NULL",
}


@dataclass(frozen=True)
class OutlierBounds:
    """Fitted bounds for one column. Values strictly below ``lower`` or above ``upper`` are outliers."""

    feature: str
    method: str
    lower: float | None
    upper: float | None
    mean: float | None
    median: float | None


def fit_outlier_bounds(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[OutlierBounds]]:
    """Compute outlier bounds for each column, keyed by method.

    ``std`` uses the mean plus or minus three standard deviations, and ``iq`` uses Tukey's fences. ``best``
    selects ``std`` if the column has no missing values and passes the normality test, otherwise ``iq``.
    """
    long_df = unpivot_columns(df, columns)
    quartiles_df = exact_quantiles(long_df, ["slot"], largest_group=df.count())
    fences_df = quartiles_df.selectExpr(
        "slot", "median", f"{LOWER_FENCE} AS lower", f"{UPPER_FENCE} AS upper"
    )
    moments_df = with_normality_test(describe(long_df, ["slot"])).selectExpr(
        "slot", "mean", "variance", "normal AND n = n_rows AS bell_shaped"
    )
    bounds_by_method = {"std": [], "iq": [], "best": []}
    for row in sorted(
        join_column_names(moments_df.join(fences_df, "slot"), columns).collect(),
        key=lambda row: row.slot,
    ):
        std_bounds = [
            None if row.mean is None else row.mean + z_score * math.sqrt(row.variance)
            for z_score in (-3, 3)
        ]
        bounds_by_method["std"].append(
            OutlierBounds(row.feature, "std", *std_bounds, row.mean, row.median)
        )
        bounds_by_method["iq"].append(
            OutlierBounds(row.feature, "iq", row.lower, row.upper, row.mean, row.median)
        )
        bounds_by_method["best"].append(
            bounds_by_method["std" if row.bell_shaped else "iq"][-1]
        )
    return bounds_by_method


def _bounds_lookup_exprs(bounds: Sequence[OutlierBounds]) -> dict[str, str]:
    return {
        name: slot_lookup_sql(getattr(b, name) for b in bounds)
        for name in ("lower", "upper", "mean", "median")
    }


def count_outliers(
    df: DataFrame, bounds_by_method: Mapping[str, Sequence[OutlierBounds]]
) -> DataFrame:
    """Report bounds, outlier counts and outlier rate per ``feature`` and ``method`` in a single scan.

    The rate is relative to all rows, including those with missing values.
    """
    columns = [b.feature for b in next(iter(bounds_by_method.values()))]
    count_exprs = [F.expr("count(*) AS n_rows")]
    report_structs = []
    for i, (method, bounds) in enumerate(bounds_by_method.items()):
        bound_exprs = _bounds_lookup_exprs(bounds)
        count_exprs.append(
            F.expr(f"count_if(value < {bound_exprs['lower']}) AS low_{i}")
        )
        count_exprs.append(
            F.expr(f"count_if(value > {bound_exprs['upper']}) AS high_{i}")
        )
        report_structs.append(
            f"""struct({sql_literal(method)} AS method, {slot_lookup_sql((b.method for b in bounds), "STRING")} AS method_used,
                       {bound_exprs["lower"]} AS lower_bound, {bound_exprs["upper"]} AS upper_bound,
                       coalesce(low_{i}, 0) AS n_low, coalesce(high_{i}, 0) AS n_high,
                       try_divide(low_{i} + high_{i}, n_rows) AS outlier_rate)"""
        )
    counts_df = join_column_names(
        unpivot_columns(df, columns).groupBy("slot").agg(*count_exprs), columns
    )
    return counts_df.selectExpr(
        "feature", f"inline(array({', '.join(report_structs)}))"
    )


def find_outliers(
    df: DataFrame, key: str, bounds: Sequence[OutlierBounds]
) -> DataFrame:
    """Return one row per outlier with its row key, ``feature``, ``value``, ``side`` and the violated ``bound``."""
    columns = [b.feature for b in bounds]
    bound_exprs = _bounds_lookup_exprs(bounds)
    is_low = f"value < {bound_exprs['lower']}"
    return (
        unpivot_columns(df, columns, [quote_identifier(key)])
        .filter(f"{is_low} OR value > {bound_exprs['upper']}")
        .selectExpr(
            quote_identifier(key),
            f"{slot_lookup_sql(columns, 'STRING')} AS feature",
            "value",
            f"IF({is_low}, 'low', 'high') AS side",
            f"IF({is_low}, {bound_exprs['lower']}, {bound_exprs['upper']}) AS bound",
        )
    )


def _replacement_sql(strategy: str, constant: float, **sql_exprs: str) -> str:
    if strategy not in REPLACEMENT_STRATEGIES:
        raise ValueError(
            f"unknown strategy {strategy!r}; choose from {', '.join(REPLACEMENT_STRATEGIES)}"
        )
    template = f"IF({{value}} < {{lower}} OR {{value}} > {{upper}}, {REPLACEMENT_STRATEGIES[strategy]}, {{value}})"
    return template.format(constant=sql_literal(float(constant)), **sql_exprs)


def replace_outliers(
    df: DataFrame, bounds: Sequence[OutlierBounds], strategy: str, constant: float = 0.0
) -> DataFrame:
    """Replace outliers using one of ``REPLACEMENT_STRATEGIES``. Columns are cast to double; nulls are preserved."""

    def build_column_sql(b: OutlierBounds) -> str:
        bound_literals = {
            name: sql_literal(getattr(b, name))
            for name in ("lower", "upper", "mean", "median")
        }
        return _replacement_sql(
            strategy,
            constant,
            value=non_finite_to_null(quote_identifier(b.feature)),
            **bound_literals,
        )

    return with_expressions(df, {b.feature: build_column_sql(b) for b in bounds})


def compare_replacements(
    df: DataFrame, key: str, bounds: Sequence[OutlierBounds], constant: float = 0.0
) -> DataFrame:
    """Return one row per input row and feature, with ``is_outlier`` and a ``by_<strategy>`` value per strategy."""
    columns = [b.feature for b in bounds]
    bound_exprs = _bounds_lookup_exprs(bounds)
    return unpivot_columns(df, columns, [quote_identifier(key)]).selectExpr(
        quote_identifier(key),
        f"{slot_lookup_sql(columns, 'STRING')} AS feature",
        f"(value < {bound_exprs['lower']} OR value > {bound_exprs['upper']}) IS TRUE AS is_outlier",
        *(
            f"{_replacement_sql(strategy, constant, value='value', **bound_exprs)} AS by_{strategy}"
            for strategy in REPLACEMENT_STRATEGIES
        ),
    )
