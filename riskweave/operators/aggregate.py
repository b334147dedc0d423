"""Aggregate child rows into one row of features per key.

Every statistic is partially aggregated before the shuffle, so even a skewed key with a third of the
table's rows sends only one small aggregation buffer per task, like any other key.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.scalars import nan_to_null, quote_identifier
from riskweave.operators.columns import (
    double_columns,
    unpivot_columns,
    numeric_columns,
    slot_lookup_sql,
)
from riskweave.operators.encode import MISSING_LEVEL, fill_missing_level_sql
from riskweave.operators.joins import join_lookup
from riskweave.operators.ranks import with_rank
from riskweave.runtime import create_local_df, materialize

# Statistics ignore nulls. An empty sum is 0; any other undefined result is null, never NaN.
STATISTICS = {
    "min": "min({value})",
    "max": "max({value})",
    "mean": nan_to_null("avg({value})"),
    "sum": nan_to_null("coalesce(sum({value}), 0D)"),
    # Merging partial moments introduces rounding error, so force the variance of constant values to 0.
    "var": nan_to_null("var_samp({value}) * int(min({value}) < max({value}))"),
    "size": "count({row})",
    "count": "count({value})",
    "nunique": "count(DISTINCT {value})",
}

# For a non-null 0/1 column, the same statistics can be derived from a single sum and the row count.
_ONES, _ROWS = "sum({value})", "count({row})"
INDICATOR_STATISTICS = STATISTICS | {
    "min": f"double({_ONES} = {_ROWS})",
    "max": f"double({_ONES} > 0)",
    "mean": f"try_divide({_ONES}, {_ROWS})",
    "sum": _ONES,
    "var": f"try_divide({_ONES} * ({_ROWS} - {_ONES}), {_ROWS} * ({_ROWS} - 1D))",
}

type Statistic = str | Callable[[Column], Column]


@dataclass(frozen=True)
class Rollup:
    """The statistics to compute per column, with outputs named ``<prefix><column>_<statistic>``.

    A statistic is a key of ``STATISTICS`` or a named function that maps a column to an aggregate.
    ``where`` is a SQL predicate that filters each key's rows; a key with no matching rows gets
    null for every statistic. ``count`` adds the row count as ``<prefix>count``.
    ``indicators`` declares that the columns contain only 0 and 1, which makes them much cheaper to aggregate.
    """

    prefix: str
    statistics: Mapping[str, Statistic | Sequence[Statistic]]
    where: str | None = None
    count: bool = False
    indicators: bool = False

    @property
    def terms(self) -> list[tuple[str, str, Statistic]]:
        """The ``(output name, input column, statistic)`` of each requested aggregate."""
        return [
            (
                f"{self.prefix}{column}_{getattr(statistic, '__name__', statistic)}",
                column,
                statistic,
            )
            for column, requested in self.statistics.items()
            for statistic in (
                [requested]
                if isinstance(requested, str) or callable(requested)
                else requested
            )
        ]

    def aggregates(self, value_exprs: Mapping[str, str]) -> Iterator[Column]:
        """Yield the aliased aggregate expressions. ``value_exprs`` maps each numeric column to the SQL that reads it."""

        def apply_filter(sql: str) -> str:
            return f"IF({self.where}, {sql}, NULL)" if self.where else sql

        row_sql = apply_filter("1")
        templates = INDICATOR_STATISTICS if self.indicators else STATISTICS

        def build_aggregate(sql: str, name: str) -> Column:
            guarded_sql = (
                f"IF(count({row_sql}) > 0, {sql}, NULL)" if self.where else sql
            )
            return F.expr(f"{guarded_sql} AS {quote_identifier(name)}")

        for name, column, statistic in self.terms:
            value_sql = apply_filter(value_exprs.get(column, quote_identifier(column)))
            if callable(statistic):
                yield F.when(
                    F.expr(f"count({row_sql}) > 0"), statistic(F.expr(value_sql))
                ).alias(name)
            elif statistic in templates:
                yield build_aggregate(
                    templates[statistic].format(value=value_sql, row=row_sql), name
                )
            else:
                raise ValueError(
                    f"unknown statistic {statistic!r}; choose from {', '.join(STATISTICS)}"
                )
        if self.count:
            yield build_aggregate(f"count({row_sql})", f"{self.prefix}count")


def roll_up(df: DataFrame, key: str, *rollups: Rollup) -> DataFrame:
    """Aggregate to one row per non-null key. All rollups, including filtered ones, share one scan and one shuffle."""
    value_exprs = {
        name: f"double({quote_identifier(name)})" for name in numeric_columns(df)
    }
    value_exprs |= {
        name: nan_to_null(quote_identifier(name)) for name in double_columns(df)
    }
    aggregates = [
        aggregate for rollup in rollups for aggregate in rollup.aggregates(value_exprs)
    ]
    return (
        df.filter(f"{quote_identifier(key)} IS NOT NULL").groupBy(key).agg(*aggregates)
    )


def statistics_for_numeric_columns(
    df: DataFrame, statistics: Sequence[Statistic], without: Collection[str]
) -> dict:
    """Map each numeric column of ``df`` not in ``without`` to ``statistics``, for use as ``Rollup.statistics``."""
    return dict.fromkeys(numeric_columns(df, without), statistics)


def aggregate_join(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    *rollups: Rollup,
    drop_key: bool = True,
) -> DataFrame:
    """Aggregate ``child`` by ``key`` and left join the result to ``parent``; parents with no child rows get nulls."""
    joined = parent.join(roll_up(child, key, *rollups), key, "left")
    return joined.drop(key) if drop_key else joined


def category_shares(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the ``share`` of each key's rows per ``column_name`` and ``level``, for observed levels only."""
    unpivoted = unpivot_columns(
        df.filter(f"{quote_identifier(key)} IS NOT NULL"),
        columns,
        [quote_identifier(key)],
        fill_missing_level_sql,
    )
    counts = unpivoted.groupBy(key, "slot", "value").count()
    return counts.selectExpr(
        quote_identifier(key),
        f"{slot_lookup_sql(columns, 'STRING')} AS column_name",
        "value AS level",
        f"count / sum(count) OVER (PARTITION BY {quote_identifier(key)}, slot) AS share",
    )


def indicator_statistics(df: DataFrame, key: str, column: str) -> DataFrame:
    """Return the min, max, mean, sum and variance of each ``level``'s 0/1 indicator per key.

    Includes the missing-value level and levels that do not occur for the key. All statistics are derived from the
    level's count and the key's total, so the query plan is the same for any number of levels.
    """
    counts = materialize(
        df.groupBy(
            key, F.expr(f"{fill_missing_level_sql(quote_identifier(column))} AS level")
        ).count()
    )
    levels = counts.select("level").union(
        create_local_df(df.sparkSession, [{"level": MISSING_LEVEL}], "level string")
    )
    indexed_levels = materialize(
        with_rank(levels.distinct(), [], ["level"], "level_no").select(
            "level_no", "level"
        )
    )
    totals = (
        counts.filter(f"{quote_identifier(key)} IS NOT NULL")
        .groupBy(key)
        .agg(F.sum("count").alias("n_rows"))
    )
    key_level_pairs = totals.withColumn(
        "level_no", F.expr(f"explode(sequence(0L, {indexed_levels.count() - 1}L))")
    )
    return (
        join_lookup(key_level_pairs, indexed_levels, ["level_no"])
        .join(counts, [key, "level"], "left")
        .withColumn("ones", F.zeroifnull("count"))
        .selectExpr(
            quote_identifier(key),
            "level",
            "int(ones = n_rows) AS ind_min",
            "int(ones > 0) AS ind_max",
            "ones / n_rows AS ind_mean",
            "ones AS ind_sum",
            "try_divide(double(ones) * (n_rows - ones), n_rows * (n_rows - 1D)) AS ind_var",
        )
    )


def nested_category_shares(
    children: DataFrame,
    grandchildren: DataFrame,
    root_key: str,
    child_key: str,
    column: str,
) -> DataFrame:
    """Return the mean child share per root key and ``level``, over the ``n_children`` children that have rows.

    Each child has equal weight, regardless of its row count.
    """
    counts = grandchildren.groupBy(
        child_key,
        F.expr(f"{fill_missing_level_sql(quote_identifier(column))} AS level"),
    ).count()
    child_window = Window.partitionBy(child_key)
    shares = counts.select(
        child_key,
        "level",
        (F.col("count") / F.sum("count").over(child_window)).alias("share"),
        (F.col("level") == F.min("level").over(child_window)).alias("counts_child"),
    )
    child_to_root = children.select(child_key, root_key).filter(
        F.col(root_key).isNotNull()
    )
    share_sums = (
        shares.join(child_to_root, child_key)
        .groupBy(root_key, "level")
        .agg(
            F.sum("share").alias("share"),
            F.count_if("counts_child").alias("n_children"),
        )
        .withColumn(
            "n_children", F.sum("n_children").over(Window.partitionBy(root_key))
        )
    )
    return share_sums.selectExpr(
        quote_identifier(root_key), "level", "n_children", "share / n_children AS share"
    )
