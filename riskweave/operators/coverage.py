"""Join coverage and referential integrity metrics for parent and child tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compute_join_coverage(
    parent_df: DataFrame, child_df: DataFrame, join_key: str
) -> DataFrame:
    """Return a single-row coverage summary for a parent-child join on an integer key.

    Reports matched, orphaned and null-key children, parents without children, and the key with the
    most matched children. Both sides are counted per key in one shuffle, so key skew adds no cost.
    """
    keys_df = (
        parent_df.select(join_key, F.lit(True))
        .union(child_df.select(join_key, F.lit(False)))
        .toDF("key", "is_parent")
    )
    key_counts_df = keys_df.groupBy("key").agg(
        F.expr("count_if(is_parent) AS parents"),
        F.expr("count_if(NOT is_parent) AS children"),
    )
    match_counts_df = key_counts_df.selectExpr(
        "*",
        "IF(key IS NOT NULL AND parents > 0, children, 0) AS matched",
        "IF(key IS NOT NULL AND parents = 0, children, 0) AS orphans",
    )
    metric_exprs = {
        "n_parents": "sum(parents)",
        "n_children": "sum(children)",
        "n_null_key": "sum(children - matched - orphans)",
        "n_matched": "sum(matched)",
        "n_orphans": "sum(orphans)",
        "n_orphan_keys": "count_if(orphans > 0)",
        "n_childless": "sum(IF(matched = 0, parents, 0))",
        "max_children": "max(matched)",
    }
    return match_counts_df.selectExpr(
        *(f"zeroifnull({sql}) AS {name}" for name, sql in metric_exprs.items()),
        "min_by(key, IF(matched > 0, struct(-matched, key), NULL)) AS busiest_key",
    )
