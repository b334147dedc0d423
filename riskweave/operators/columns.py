"""Helpers for selecting, replacing and unpivoting columns of wide DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
)

from riskweave.functions.scalars import (
    array_literal,
    non_finite_to_null,
    sql_literal,
    nan_to_null,
    quote_identifier,
)
from riskweave.runtime import create_local_df


def _columns_of_type(
    df: DataFrame, types: type | tuple[type, ...], without: Collection[str]
) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, types) and f.name not in without
    ]


def double_columns(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    return _columns_of_type(df, (DoubleType, FloatType), without)


def integer_columns(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    return _columns_of_type(df, IntegralType, without)


def numeric_columns(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    return _columns_of_type(df, NumericType, without)


def string_columns(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    return _columns_of_type(df, StringType, without)


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection, given a mapping of column names to SQL expressions."""
    select_exprs = {name: quote_identifier(name) for name in df.columns}
    select_exprs.update(
        {
            name: f"{sql} AS {quote_identifier(name)}"
            for name, sql in expressions.items()
        }
    )
    return df.selectExpr(*select_exprs.values())


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return with_expressions(
        df, {name: nan_to_null(quote_identifier(name)) for name in double_columns(df)}
    )


def replace_non_finite_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    return with_expressions(
        df,
        {
            name: non_finite_to_null(quote_identifier(name))
            for name in double_columns(df)
        },
    )


def exclude_value(df: DataFrame, column: str, value: str | float) -> DataFrame:
    """Drop rows where ``column`` equals ``value``, keeping rows where it is null."""
    return df.filter(f"NOT ({quote_identifier(column)} <=> {sql_literal(value)})")


def split_labelled(df: DataFrame, label_column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into labelled rows for training and unlabelled rows for scoring."""
    return df.filter(f"{quote_identifier(label_column)} IS NOT NULL"), df.filter(
        f"{quote_identifier(label_column)} IS NULL"
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def double_array_sql(columns: Iterable[str]) -> str:
    """Return SQL that combines numeric columns into an array of doubles."""
    return f"CAST(array({', '.join(map(quote_identifier, columns))}) AS ARRAY<DOUBLE>)"


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    read: Callable[[str], str] = non_finite_to_null,
) -> DataFrame:
    """Unpivot to long format with the ``keep`` expressions, ``slot`` (index in ``columns``) and ``value``.

    Grouping the result by ``slot`` profiles any number of columns with one small aggregate that is
    partially computed before the shuffle. ``read`` is applied after unpivoting, so the query plan
    stays small regardless of table width. The columns must be all numeric or all strings.
    """
    long_df = unpivot_array(
        df, f"array({', '.join(map(quote_identifier, columns)) or 'NULL'})", keep, read
    )
    return long_df if columns else long_df.filter("false")


def unpivot_array(
    df: DataFrame,
    array_sql: str,
    keep: Sequence[str] = (),
    read: Callable[[str], str] = non_finite_to_null,
) -> DataFrame:
    """Explode a non-empty SQL array expression into the same long format as :func:`unpivot_columns`."""
    array_df = df.selectExpr(*keep, f"{array_sql} AS _cells")
    id_columns = [quote_identifier(name) for name in array_df.columns[:-1]]
    # posexplode_outer is used only to stop Catalyst from building the array twice for a non-empty check.
    exploded_df = array_df.selectExpr(
        *id_columns, "posexplode_outer(_cells) AS (slot, value)"
    )
    return exploded_df.selectExpr(*id_columns, "slot", f"{read('value')} AS value")


def slot_lookup_sql(
    values: Iterable[str | float | bool | None], element_type: str = "DOUBLE"
) -> str:
    """Return SQL that looks up a per-column constant by ``slot`` in long-format data, avoiding a join."""
    return f"{array_literal(values, element_type)}[slot]"


def join_column_names(
    aggregated_df: DataFrame, columns: Sequence[str], output_column: str = "feature"
) -> DataFrame:
    """Join column names to a per-slot aggregate, adding a null-filled row for each missing column.

    The aggregate has one row per column, so it is bounded by the schema and safe to broadcast.
    """
    name_rows = [
        {"slot": slot, output_column: column} for slot, column in enumerate(columns)
    ]
    return create_local_df(
        aggregated_df.sparkSession, name_rows, f"slot int, {output_column} string"
    ).join(F.broadcast(aggregated_df), "slot", "left")


def unpivot_column_pairs(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    read: Callable[[str], str] = non_finite_to_null,
) -> DataFrame:
    """Unpivot column pairs to ``slot`` (index in ``pairs``), ``x`` and ``y`` for bivariate statistics.

    Rows where either value is null are dropped.
    """
    columns = sorted({name for pair in pairs for name in pair})
    values_df = df.selectExpr(
        *(
            f"{read(quote_identifier(name))} AS {quote_identifier(name)}"
            for name in columns
        )
    )
    pair_structs = [
        f"struct({slot} AS slot, {quote_identifier(x)} AS x, {quote_identifier(y)} AS y)"
        for slot, (x, y) in enumerate(pairs)
    ]
    placeholder_struct = f"struct(0 AS slot, {read('NULL')} AS x, {read('NULL')} AS y)"
    return values_df.selectExpr(
        f"inline(array({', '.join(pair_structs) or placeholder_struct}))"
    ).filter("x IS NOT NULL AND y IS NOT NULL")


def join_pair_names(
    aggregated_df: DataFrame,
    pairs: Sequence[tuple[str, str]],
    x_name_column: str,
    y_name_column: str,
) -> DataFrame:
    """Join column names to an aggregate of :func:`unpivot_column_pairs`, as in :func:`join_column_names`."""
    name_rows = [
        {"slot": slot, x_name_column: x, y_name_column: y}
        for slot, (x, y) in enumerate(pairs)
    ]
    schema = f"slot int, {x_name_column} string, {y_name_column} string"
    return create_local_df(aggregated_df.sparkSession, name_rows, schema).join(
        F.broadcast(aggregated_df), "slot", "left"
    )
