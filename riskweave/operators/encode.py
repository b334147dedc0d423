"""One-hot encoding, ordinal encoding and numeric label coercion for categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.names import UNSAFE_CHARACTERS, make_unique_names
from riskweave.functions.scalars import (
    array_literal,
    sql_literal,
    nan_to_null,
    quote_identifier,
)
from riskweave.operators.columns import (
    unpivot_array,
    unpivot_columns,
    join_column_names,
    slot_lookup_sql,
    string_columns,
    union_by_name,
    with_expressions,
)
from riskweave.operators.joins import join_lookup
from riskweave.operators.ranks import with_rank
from riskweave.runtime import collect_bounded, create_local_df, materialize

# Placeholder level for null values.
MISSING_LEVEL = "nan"

# Every level becomes a column. For higher cardinalities, use the long-format output of
# `level_counts` and `category_shares`, which have no limit.
MAX_LEVELS = 10_000


def fill_missing_level_sql(text: str) -> str:
    """Return SQL that casts a category to string and replaces null with ``MISSING_LEVEL``."""
    return f"coalesce(string({text}), {sql_literal(MISSING_LEVEL)})"


def category_level_sql(value: str) -> str:
    """Return SQL that casts a category of any type to string, preserving nulls."""
    return f"string({value})"


def unpivot_categories(
    df: DataFrame,
    columns: Sequence[str],
    missing_level: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot categorical columns of any type to long format with string values.

    Nulls become ``MISSING_LEVEL`` if ``missing_level`` is set and are dropped otherwise.
    """
    to_level_sql = fill_missing_level_sql if missing_level else category_level_sql
    levels_sql = f"array({', '.join(to_level_sql(quote_identifier(name)) for name in columns) or 'NULL'})"
    return unpivot_array(df, levels_sql, keep, category_level_sql).filter(
        "value IS NOT NULL"
    )


def level_counts(
    df: DataFrame, columns: Sequence[str], missing_level: bool = False
) -> DataFrame:
    """Return the row count (``n_rows``) per ``column_name`` and ``level``.

    Nulls are counted as ``MISSING_LEVEL`` if ``missing_level`` is set and are ignored otherwise.
    """
    counts_df = (
        unpivot_categories(df, columns, missing_level).groupBy("slot", "value").count()
    )
    return counts_df.selectExpr(
        f"{slot_lookup_sql(columns, 'STRING')} AS column_name",
        "value AS level",
        "count AS n_rows",
    )


class Indicator(NamedTuple):
    """A one-hot indicator column. ``name`` is ``<column>_<level>``, with a suffix added on collision."""

    name: str
    column: str
    level: str


@dataclass(frozen=True)
class Vocabulary:
    """Levels of categorical columns, fitted once so that new data gets the same one-hot columns."""

    levels: dict[str, list[str]]
    missing_level: bool = False
    other_columns: list[str] = field(default_factory=list)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str] | None = None,
        missing_level: bool = False,
    ) -> Vocabulary:
        """Collect each column's distinct levels, sorted by code point.

        If ``missing_level`` is set, ``MISSING_LEVEL`` is always included and sorted last.
        """
        columns = string_columns(df) if columns is None else columns
        levels_by_column = {
            column: {MISSING_LEVEL} if missing_level else set() for column in columns
        }
        if columns:
            counts_df = level_counts(df, columns, missing_level)
            for column, level, _ in collect_bounded(
                counts_df, MAX_LEVELS, f"levels in {', '.join(columns)}"
            ):
                levels_by_column[column].add(level)
        sorted_levels = {
            column: sorted(
                column_levels,
                key=lambda level: (missing_level and level == MISSING_LEVEL, level),
            )
            for column, column_levels in levels_by_column.items()
        }
        return cls(
            sorted_levels,
            missing_level,
            [name for name in df.columns if name not in levels_by_column],
        )

    @classmethod
    def from_table(cls, vocabulary_df: DataFrame, table_name: str) -> Vocabulary:
        """Load the vocabulary for ``table_name`` from a saved :func:`vocabulary_table`."""
        table_levels_df = vocabulary_df.filter(
            F.col("table_name") == table_name
        ).select("column_name", "level_no", "level")
        levels = {}
        for column, _, level in sorted(
            collect_bounded(table_levels_df, MAX_LEVELS, f"levels in {table_name}")
        ):
            levels.setdefault(column, []).append(level)
        return cls(levels, missing_level=True)

    @cached_property
    def indicators(self) -> list[Indicator]:
        pairs = [
            (column, level)
            for column, levels in self.levels.items()
            for level in levels
        ]
        names = make_unique_names(
            (f"{column}_{level}" for column, level in pairs), self.other_columns
        )
        return [Indicator(name, *pair) for name, pair in zip(names, pairs, strict=True)]

    @property
    def names(self) -> list[str]:
        return [indicator.name for indicator in self.indicators]

    def encode(self, df: DataFrame, keep: bool = False) -> DataFrame:
        """Append one-hot columns and drop the source columns unless ``keep`` is set.

        Unseen levels are encoded as all zeros.
        """
        if not self.levels:
            return df
        to_level_sql = (
            fill_missing_level_sql if self.missing_level else category_level_sql
        )
        return df.selectExpr(
            *(
                quote_identifier(name)
                for name in df.columns
                if keep or name not in self.levels
            ),
            *(
                f"int({to_level_sql(quote_identifier(column))} <=> {sql_literal(level)}) AS {quote_identifier(name)}"
                for name, column, level in self.indicators
            ),
        )


@dataclass(frozen=True)
class OrdinalEncoding:
    """Zero-based integer codes for each column's levels, assigned in order of first occurrence."""

    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], order: Sequence[str]
    ) -> OrdinalEncoding:
        """Collect each column's levels in order of first occurrence.

        Spark rows have no inherent ordering, so ``order`` specifies the columns to sort by.
        """
        long_df = unpivot_categories(
            df,
            columns,
            keep=[f"struct({', '.join(map(quote_identifier, order))}) AS place"],
        )
        first_occurrences_df = long_df.groupBy("slot", "value").agg(
            F.min("place").alias("place")
        )
        rows = collect_bounded(
            first_occurrences_df, MAX_LEVELS, f"levels in {', '.join(columns)}"
        )
        levels = {column: [] for column in columns}
        for row in sorted(rows, key=lambda row: (row.place, row.value)):
            levels[columns[row.slot]].append(row.value)
        return cls(levels)

    def then(self, other: OrdinalEncoding) -> OrdinalEncoding:
        """Return a merged encoding that keeps existing codes and appends new levels from ``other``."""
        return OrdinalEncoding(
            {
                name: list(dict.fromkeys(levels + other.levels[name]))
                for name, levels in self.levels.items()
            }
        )

    def code(self, column: str) -> str:
        """Return SQL for a column's ordinal code. Nulls and unseen values map to -1."""
        position_sql = f"array_position({array_literal(self.levels[column], 'STRING')}, {category_level_sql(quote_identifier(column))})"
        return f"int(coalesce({position_sql}, 0)) - 1"

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their ordinal codes."""
        return with_expressions(df, {name: self.code(name) for name in self.levels})


def vocabulary_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """List every level of every string column with its index, sanitized indicator name and name collision flag."""
    spark = next(iter(tables.values())).sparkSession
    missing_level_rows = [
        {"table_name": name, "column_name": column, "level": MISSING_LEVEL, "n_rows": 0}
        for name, df in tables.items()
        for column in string_columns(df)
    ]
    level_count_dfs = [
        level_counts(df, string_columns(df), missing_level=True).withColumn(
            "table_name", F.lit(name)
        )
        for name, df in tables.items()
    ]
    missing_levels_df = create_local_df(
        spark,
        missing_level_rows,
        "table_name string, column_name string, level string, n_rows bigint",
    )
    keys = ["table_name", "column_name"]
    levels_df = materialize(
        union_by_name([missing_levels_df, *level_count_dfs])
        .groupBy(*keys, "level")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn(
            "feature",
            F.regexp_replace(
                F.concat_ws("_", "column_name", "level"), UNSAFE_CHARACTERS, ""
            ),
        )
        .withColumn("folded", F.lower("feature"))
    )
    collisions_df = (
        levels_df.groupBy("table_name", "folded")
        .agg(F.expr("count(*) > 1 AS collides"))
        .filter("collides")
    )
    flagged_df = join_lookup(levels_df, collisions_df, ["table_name", "folded"], "left")
    return with_rank(
        flagged_df, keys, [F.col("level") == MISSING_LEVEL, "level"], "level_no"
    ).selectExpr(
        *keys,
        "level",
        "int(level_no) AS level_no",
        "n_rows",
        "feature",
        "collides IS NOT NULL AS collides",
    )


def coerce_labels(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Cast each column to double, or to bigint if all its values are integers. Unparseable strings become null.

    Returns the converted DataFrame and a report with one row per column.
    """
    numeric_df = with_expressions(
        df,
        {
            name: nan_to_null(f"try_cast({quote_identifier(name)} AS DOUBLE)")
            for name in columns
        },
    )
    # Above 2^53, a double cannot represent every integer exactly.
    is_integer_sql = f"abs(value) <= {sql_literal(2.0**53)} AND value = rint(value)"
    stats_df = (
        unpivot_columns(numeric_df, columns, read=nan_to_null)
        .groupBy("slot")
        .agg(
            F.expr("count(value) AS n"),
            F.expr(f"count_if(NOT ({is_integer_sql})) AS n_odd"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
        )
    )
    report_df = materialize(
        join_column_names(stats_df, columns, "column_name").selectExpr(
            "column_name",
            "coalesce(n, 0) AS n_values",
            "coalesce(n_odd, 0) AS n_not_whole",
            "IF(n_odd > 0, 'double', 'bigint') AS label_type",
            "bigint(IF(n_odd = 0, low, NULL)) AS min_label",
            "bigint(IF(n_odd = 0, high, NULL)) AS max_label",
        )
    )
    label_types = report_df.select("column_name", "label_type").collect()
    return (
        with_expressions(
            numeric_df,
            {
                name: f"{label_type}({quote_identifier(name)})"
                for name, label_type in label_types
            },
        ),
        report_df,
    )
