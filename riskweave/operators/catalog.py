"""Profile a set of tables and infer their keys and relationships."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.scalars import sql_literal, nan_to_null, quote_identifier
from riskweave.operators.columns import double_columns, union_by_name
from riskweave.runtime import create_local_df, materialize

# An HLL sketch with 2^15 registers estimates distinct counts with a standard error under 0.6%.
_SKETCH_BITS = 15


def _normalized_value_exprs(df: DataFrame) -> dict[str, str]:
    """Return a SQL expression per column that normalizes NaN to null and -0.0 to 0.0."""
    double_names = set(double_columns(df))
    return {
        name: (
            f"({nan_to_null(quote_identifier(name))} + 0D)"
            if name in double_names
            else quote_identifier(name)
        )
        for name in df.columns
    }


def null_rates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row and column counts, plus the count and rate of null or NaN values."""

    def count_missing(table_name: str, df: DataFrame) -> DataFrame:
        non_null_counts_sql = ", ".join(
            f"count({value_sql})" for value_sql in _normalized_value_exprs(df).values()
        )
        return df.selectExpr(
            "count(*) AS n_rows", f"array({non_null_counts_sql}) AS present"
        ).selectExpr(
            f"{sql_literal(table_name)} AS table_name",
            "n_rows",
            "size(present) AS n_columns",
            "aggregate(present, 0L, (total, n) -> total + n_rows - n) AS n_missing",
        )

    counts_df = union_by_name(
        count_missing(table_name, df) for table_name, df in tables.items()
    )
    return counts_df.withColumn(
        "missing_rate", F.expr("try_divide(n_missing, n_rows * n_columns)")
    )


def approximate_distinct_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact row and missing counts, an approximate distinct count and a ``maybe_key`` flag per column.

    Scans each table once and shuffles only fixed-size HLL sketches.
    """

    def profile_columns(table_name: str, df: DataFrame) -> DataFrame:
        hashed_df = df.selectExpr(
            *(
                f"IF({sql} IS NULL, NULL, xxhash64({sql})) AS {quote_identifier(column)}"
                for column, sql in _normalized_value_exprs(df).items()
            )
        )
        column_stats_sql = ", ".join(
            f"""struct({sql_literal(column)} AS column_name, count(*) AS n_rows,
                       count(*) - count({quote_identifier(column)}) AS n_missing,
                       hll_sketch_estimate(hll_sketch_agg({quote_identifier(column)}, {_SKETCH_BITS})) AS approx_distinct)"""
            for column in df.columns
        )
        stats_df = hashed_df.selectExpr(f"array({column_stats_sql}) AS columns")
        return stats_df.selectExpr(
            f"{sql_literal(table_name)} AS table_name", "inline(columns)"
        )

    estimates_df = union_by_name(
        profile_columns(table_name, df) for table_name, df in tables.items()
    )
    maybe_key = F.expr(
        "n_missing <= 1 AND approx_distinct >= 0.95D * (n_rows - n_missing) - 2"
    )
    return estimates_df.withColumn("maybe_key", maybe_key)


def build_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column with its position, table dimensions, ``is_key`` and the tables containing it.

    A column is a key if it has no duplicates, treating null and NaN as the same value. HLL sketches
    rule out most columns, so only the remaining candidates are shuffled for the exact uniqueness check.
    """
    spark = next(iter(tables.values())).sparkSession
    estimates = approximate_distinct_counts(tables).collect()

    def find_duplicates(table_name: str, column: str) -> DataFrame:
        counts_df = (
            tables[table_name]
            .groupBy(
                F.expr(
                    f"{_normalized_value_exprs(tables[table_name])[column]} AS value"
                )
            )
            .count()
        )
        return counts_df.filter("count > 1").selectExpr(
            sql_literal(table_name), sql_literal(column), "true"
        )

    def get_column_metadata(table_name: str, column: str) -> dict:
        column_names = tables[table_name].columns
        tables_with_column = sorted(
            name for name, df in tables.items() if column in df.columns
        )
        return {
            "position": column_names.index(column),
            "n_columns": len(column_names),
            "owners": tables_with_column,
        }

    key_schema = "table_name string, column_name string"
    duplicates_df = reduce(
        DataFrame.union,
        (
            find_duplicates(row.table_name, row.column_name)
            for row in estimates
            if row.maybe_key
        ),
        create_local_df(spark, [], f"{key_schema}, repeats boolean"),
    )
    metadata_df = create_local_df(
        spark,
        (
            row.asDict() | get_column_metadata(row.table_name, row.column_name)
            for row in estimates
        ),
        f"{key_schema}, position int, n_rows bigint, n_columns int, maybe_key boolean, owners array<string>",
    )
    return metadata_df.join(
        duplicates_df.distinct(), ["table_name", "column_name"], "left"
    ).selectExpr(
        "table_name",
        "column_name",
        "position",
        "n_rows",
        "n_columns",
        "maybe_key AND repeats IS NULL AS is_key",
        "size(owners) AS n_tables",
        "array_join(owners, ',') AS in_tables",
    )


def shared_columns(catalog_df: DataFrame) -> DataFrame:
    """Return column names found in multiple tables, along with the tables in which they are keys.

    Takes the output of :func:`build_catalog`. Results are sorted by descending table count.
    """
    key_in = F.expr(
        "array_join(sort_array(collect_list(IF(is_key, table_name, NULL))), ',') AS key_in"
    )
    shared_df = (
        catalog_df.filter("n_tables > 1")
        .groupBy("column_name", "n_tables", "in_tables")
        .agg(key_in)
    )
    return shared_df.orderBy(F.desc("n_tables"), "column_name")


def infer_relations(catalog_df: DataFrame) -> DataFrame:
    """Return the shared columns, and the keys among them, for each ordered pair of tables.

    Takes the output of :func:`build_catalog`.
    """
    tables_df = materialize(
        catalog_df.groupBy("table_name").agg(
            F.expr(
                "struct(max(n_rows) AS n_rows, collect_list(column_name) AS names, "
                "collect_list(IF(is_key, column_name, NULL)) AS keys) AS content"
            )
        )
    )
    table_names = [row.table_name for row in tables_df.select("table_name").collect()]
    table_pairs = [
        {"table_a": a, "table_b": b} for a, b in product(table_names, repeat=2)
    ]
    return (
        create_local_df(
            catalog_df.sparkSession, table_pairs, "table_a string, table_b string"
        )
        .join(tables_df.toDF("table_a", "a"), "table_a")
        .join(tables_df.toDF("table_b", "b"), "table_b")
        .withColumn("shared", F.expr("sort_array(array_intersect(a.names, b.names))"))
        .withColumn(
            "keys",
            F.expr("sort_array(array_intersect(shared, concat(a.keys, b.keys)))"),
        )
        .selectExpr(
            "table_a",
            "table_b",
            "a.n_rows AS rows_a",
            "size(shared) AS n_shared",
            "array_join(shared, ',') AS shared_columns",
            "size(keys) AS n_keys",
            "array_join(keys, ',') AS shared_keys",
            """CASE WHEN table_a = table_b THEN 'self' WHEN size(keys) > 0 THEN 'key'
                    WHEN size(shared) > 0 THEN 'plain' ELSE 'none' END AS edge""",
        )
    )


def relation_edges(relations_df: DataFrame, max_labels: int = 1) -> DataFrame:
    """Return one edge per pair of related tables, weighted by shared column count and labelled with keys.

    Takes the output of :func:`infer_relations`.
    """
    return relations_df.filter("table_a < table_b AND n_shared > 0").selectExpr(
        "table_a",
        "table_b",
        "n_shared AS weight",
        "edge",
        f"array_join(slice(split(shared_keys, ','), 1, {max_labels}), ',') AS label",
    )
