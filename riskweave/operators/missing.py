"""Audit missing and infinite values and recommend imputation strategies."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskweave.functions.scalars import (
    INFINITY,
    non_finite_to_null,
    nan_to_null,
    quote_identifier,
)
from riskweave.operators.columns import (
    double_array_sql,
    unpivot_array,
    unpivot_columns,
    join_column_names,
    numeric_columns,
    slot_lookup_sql,
    union_by_name,
)
from riskweave.operators.encode import category_level_sql
from riskweave.operators.quantiles import QUARTILES
from riskweave.operators.tallies import (
    ValueCounts,
    map_value_counts,
    quantiles_from_counts,
    compute_value_counts,
)
from riskweave.runtime import materialize

# Name substrings that mark a column as quantitative, regardless of its cardinality.
QUANTITATIVE_NAME_PATTERNS = (
    "_age",
    "amt_",
    "_avg",
    "cnt_",
    "days_",
    "_max",
    "_mean",
    "_medi",
    "_min",
    "_mode",
    "num_",
    "_sum",
    "_var",
)

MISSING_AS_CATEGORY = "NaN as a category"


def count_missing_and_infinite(
    df: DataFrame, columns: Sequence[str], array: str | None = None
) -> DataFrame:
    """Return ``n_rows``, ``n_missing`` (null or NaN), ``n_plus_inf`` and ``n_minus_inf`` per numeric ``feature``.

    If the features are already packed into an array column, pass its name as ``array``.
    """
    conditions = {
        "n_rows": "true",
        "n_missing": "value IS NULL",
        "n_plus_inf": f"value = {INFINITY}",
        "n_minus_inf": f"value = -{INFINITY}",
    }
    long_df = unpivot_array(df, array or double_array_sql(columns), read=nan_to_null)
    counts_df = long_df.groupBy("slot").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )
    return join_column_names(counts_df, columns).selectExpr(
        "feature", *(f"coalesce({name}, 0) AS {name}" for name in conditions)
    )


def find_incomplete_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the columns containing a null, NaN or infinite value. Each task shuffles at most one row per column."""
    numeric_names = set(numeric_columns(df))
    null_checks = (
        f"{non_finite_to_null(quote_identifier(name)) if name in numeric_names else quote_identifier(name)} IS NULL"
        for name in columns
    )
    missing_df = unpivot_array(
        df, f"array({', '.join(null_checks) or 'false'})", read=str
    ).filter("value")
    return [
        columns[slot]
        for (slot,) in sorted(missing_df.select("slot").distinct().collect())
    ]


def audit_infinities(counts_df: DataFrame) -> DataFrame:
    """Report per-feature infinity counts and rates, plus the grand total, from :func:`count_missing_and_infinite`."""
    return counts_df.selectExpr(
        "feature",
        "n_plus_inf",
        "n_minus_inf",
        "try_divide(n_plus_inf + n_minus_inf, n_rows) AS inf_rate",
        "sum(n_plus_inf + n_minus_inf) OVER (PARTITION BY n_rows) AS total_inf",
    )


@dataclass(frozen=True)
class MissingColumnProfile:
    """Missing-value statistics for one column.

    ``nan_rate`` is the percentage of rows with a missing value, and ``nan_minclass_rate`` is the
    percentage of those rows with a positive label.
    """

    feature: str
    nan_nb: int
    nan_rate: float
    nan_minclass_rate: float
    nunique: int
    kind: str
    recommended_strategy: str


def profile_missing(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    quantity_patterns: Sequence[str] = QUANTITATIVE_NAME_PATTERNS,
    category_patterns: Sequence[str] = (),
) -> tuple[list[MissingColumnProfile], DataFrame]:
    """Profile the columns containing a null, NaN or infinite value, in the order given.

    For categorical columns, the recommendation is to treat missing values as a separate level.
    Quantitative columns get the mode if they have low cardinality; otherwise the mean, or the
    median if at least 1% of the rows are outliers.

    Also returns value counts for the profiled categorical columns, as ``(feature, value, n_rows)``.
    The values of complete columns are never shuffled.
    """
    numeric_names, columns = set(numeric_columns(df)), find_incomplete_columns(
        df, columns
    )
    numeric_cols = [c for c in columns if c in numeric_names]
    string_cols = [c for c in columns if c not in numeric_names]
    names_by_slot = numeric_cols + string_cols
    value_counts_df = materialize(
        compute_value_counts(
            df,
            F.expr(double_array_sql(numeric_cols)),
            df.count(),
            f"{quote_identifier(label)} = 1",
        )
    )
    level_counts_df = _count_levels(df, string_cols, len(numeric_cols), label)
    summary_df = _summarize_numeric_columns(value_counts_df).unionByName(
        _summarize_string_columns(level_counts_df)
    )
    column_stats = (
        summary_df.withColumn("few", F.expr("least(n_rows / 100, 100)"))
        .filter("n_missing > 0")
        .collect()
    )

    def infer_kind(row: Row) -> str:
        name = names_by_slot[row.slot]
        is_continuous = row.nunique >= row.few and not any(
            pattern in name for pattern in category_patterns
        )
        if name in numeric_names and (
            is_continuous or any(pattern in name for pattern in quantity_patterns)
        ):
            return "num"
        return f"cat_{'bin' if row.nunique == 2 else 'mul'}_{'num' if name in numeric_names else 'str'}"

    outlier_counts = _count_iqr_outliers(
        value_counts_df,
        [r for r in column_stats if infer_kind(r) == "num" and r.nunique > r.few],
    )

    def recommend_strategy(row: Row) -> str:
        if row.slot in outlier_counts:
            return "mean" if 100 * outlier_counts[row.slot] < row.n_rows else "median"
        return "most_frequent" if infer_kind(row) == "num" else MISSING_AS_CATEGORY

    stats_by_name = {names_by_slot[row.slot]: row for row in column_stats}
    profiles = [
        MissingColumnProfile(
            feature=name,
            nan_nb=row.n_missing,
            nan_rate=100 * row.n_missing / row.n_rows,
            nan_minclass_rate=100 * row.n_positive / row.n_missing,
            nunique=row.nunique,
            kind=infer_kind(row),
            recommended_strategy=recommend_strategy(row),
        )
        for name in columns
        if (row := stats_by_name.get(name))
    ]
    categorical_slots = {row.slot for row in column_stats if infer_kind(row) != "num"}

    def extract_category_counts(value_counts: ValueCounts) -> dict:
        selection = slice(None if value_counts.slot in categorical_slots else 0)
        return {
            "value": value_counts.values[selection],
            "n": value_counts.counts[selection, 0],
        }

    code_counts_df = map_value_counts(
        value_counts_df, extract_category_counts, "value double, n bigint"
    ).withColumn("value", F.expr("string(value)"))
    category_counts_df = union_by_name(
        [code_counts_df, level_counts_df.filter("value IS NOT NULL")]
    )
    return profiles, category_counts_df.selectExpr(
        f"{slot_lookup_sql(names_by_slot, 'STRING')} AS feature", "value", "n AS n_rows"
    )


def _count_levels(
    df: DataFrame, string_cols: Sequence[str], slot_offset: int, label: str
) -> DataFrame:
    long_df = unpivot_columns(
        df,
        string_cols,
        [f"{quote_identifier(label)} = 1 AS positive"],
        category_level_sql,
    )
    counts_df = long_df.groupBy(F.expr(f"slot + {slot_offset} AS slot"), "value").agg(
        F.expr("count(*) AS n"), F.expr("count_if(positive) AS n_positive")
    )
    return materialize(counts_df) if string_cols else counts_df


def _summarize_string_columns(levels: DataFrame) -> DataFrame:
    return levels.groupBy("slot").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(IF(value IS NULL, n, 0)) AS n_missing"),
        F.expr("sum(IF(value IS NULL, n_positive, 0)) AS n_positive"),
        F.expr("count(value) AS nunique"),
    )


def _summarize_numeric_columns(value_counts_df: DataFrame) -> DataFrame:
    def summarize_slice(value_counts: ValueCounts) -> dict:
        missing_counts = {
            "n_missing": [value_counts.missing[0]],
            "n_positive": [value_counts.missing[1]],
        }
        return {
            "n_rows": [value_counts.present[0] + value_counts.missing[0]],
            **missing_counts,
            "nunique": [len(value_counts.values)],
        }

    slice_stats_df = map_value_counts(
        value_counts_df,
        summarize_slice,
        "n_rows bigint, n_missing bigint, n_positive bigint, nunique bigint",
    )
    return slice_stats_df.groupBy("slot", "n_rows", "n_missing", "n_positive").agg(
        F.expr("sum(nunique) AS nunique")
    )


def _count_iqr_outliers(
    value_counts_df: DataFrame, columns: Sequence[Row]
) -> dict[int, int]:
    if not columns:
        return {}
    value_counts_df = value_counts_df.filter(
        F.col("slot").isin([row.slot for row in columns])
    )
    quartiles = quantiles_from_counts(
        value_counts_df, [QUARTILES["q1"], QUARTILES["q3"]]
    )

    def count_slice_outliers(value_counts: ValueCounts) -> dict:
        q1, q3 = quartiles[value_counts.slot]
        is_outlier = (value_counts.values < q1 - 1.5 * (q3 - q1)) | (
            value_counts.values > q3 + 1.5 * (q3 - q1)
        )
        return {"n": [value_counts.counts[is_outlier, 0].sum()]}

    return dict(
        map_value_counts(value_counts_df, count_slice_outliers, "n bigint")
        .groupBy("slot")
        .sum("n")
        .collect()
    )
