"""Welch's t-test for equal means, between two classes and among ranked categories."""

from __future__ import annotations

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.distributions import p_value, t_test_p_value
from riskweave.functions.scalars import sql_literal, quote_identifier
from riskweave.operators.columns import unpivot_columns, join_column_names
from riskweave.operators.moments import SIGNIFICANCE_LEVEL, describe
from riskweave.runtime import materialize

CATEGORIES_PER_BLOCK = 1024


def welch_tests(
    df: DataFrame, columns: Sequence[str], label: str, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run a two-sided Welch's t-test for each ``feature``, comparing the means of rows with label 1 and label 0."""
    long_df = unpivot_columns(
        df, columns, [f"{quote_identifier(label)} AS label"]
    ).where("label IS NOT NULL")
    stat_exprs = {"n": "n", "mean": "mean", "error": "try_divide(variance, n - 1)"}
    class_stats = (
        describe(long_df, ["slot", "label"])
        .groupBy("slot")
        .agg(
            *(
                F.expr(f"max(IF(label = {c}, {sql}, NULL)) AS {name}_{c}")
                for name, sql in stat_exprs.items()
                for c in (1, 0)
            )
        )
    )
    return (
        join_column_names(class_stats, columns)
        .selectExpr(
            "feature",
            "coalesce(n_1, 0) AS n_1",
            "coalesce(n_0, 0) AS n_0",
            "mean_1",
            "mean_0",
            "try_divide(mean_1 - mean_0, sqrt(error_1 + error_0)) AS t_statistic",
            """try_divide(pow(error_1 + error_0, 2),
                          try_divide(error_1 * error_1, n_1 - 1) + try_divide(error_0 * error_0, n_0 - 1)) AS dof""",
        )
        .withColumn("p_value", p_value(t_test_p_value, "t_statistic", "dof"))
        .withColumn("equal_means", F.col("p_value") > alpha)
    )


def welch_groups(ranked_df: DataFrame, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Group categories whose means are not significantly different.

    ``ranked_df`` is a materialized table of ``mean_rank`` (consecutive from 0), ``n`` (at least 3), ``mean`` and
    population ``variance``. The result adds ``n_alike``, the number of higher-ranked categories that do not differ
    significantly from the row's, and ``welch_group``, the group of the closest of these by rank, or the row's own
    rank if there are none.

    Categories are partitioned into blocks of consecutive ranks. Each task compares the moments of two blocks
    and returns one row per category. Block pairs whose means are too far apart to match are pruned.
    """
    moments = ranked_df.selectExpr(
        "bigint(mean_rank) AS mean_rank", "n", "mean", "variance / (n - 1) AS error"
    ).withColumn("block", F.expr(f"mean_rank DIV {CATEGORIES_PER_BLOCK}"))
    n_blocks = math.ceil(ranked_df.count() / CATEGORIES_PER_BLOCK)
    block_pairs = _candidate_block_pairs(moments, alpha) if n_blocks > 1 else None

    def group_by_block_pair(key: str, other_key: str):
        keyed_df = moments.withColumnRenamed("block", key)
        keyed_df = (
            keyed_df.withColumn(other_key, F.col(key))
            if block_pairs is None
            else keyed_df.join(block_pairs, key)
        )
        # Assign new expression IDs: Spark confuses the two sides of a cogroup when they share them.
        return keyed_df.toDF(*keyed_df.columns).groupBy("later", "earlier")

    def compare(later: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        return _compare_blocks(later.sort_values("mean_rank"), earlier, alpha)

    links = (
        group_by_block_pair("later", "earlier")
        .cogroup(group_by_block_pair("earlier", "later"))
        .applyInPandas(
            compare, "mean_rank bigint, n_alike bigint, closest bigint, link bigint"
        )
        .groupBy("mean_rank")
        .agg(F.expr("sum(n_alike) AS n_alike"), F.expr("max_by(link, closest) AS link"))
    )
    # Pointer jumping: a path has at most one link within each block and one out of it; each join halves its length.
    for _ in range((2 * n_blocks - 2).bit_length() if n_blocks else 0):
        links = materialize(links)
        next_links = links.selectExpr("mean_rank AS link", "link AS onward")
        links = links.join(next_links, "link").selectExpr(
            "mean_rank", "n_alike", "onward AS link"
        )
    groups = links.selectExpr(
        "mean_rank", "int(n_alike) AS n_alike", "int(link) AS welch_group"
    )
    return ranked_df.join(groups, "mean_rank")


def _max_critical_t(alpha: float) -> float:
    """Return the two-sided critical t at two degrees of freedom, the minimum for groups of at least three rows."""
    return (1 - alpha) * math.sqrt(2 / (alpha * (2 - alpha)))


def _candidate_block_pairs(moments: DataFrame, alpha: float) -> DataFrame:
    """Return the ``(later, earlier)`` block pairs that may contain two means that are not significantly different.

    Such means differ by less than the critical t times the sum of their standard errors, so their
    difference is bounded by twice the critical t times the larger standard error.
    """
    margin_expr = f"2 * {sql_literal(_max_critical_t(alpha))} * sqrt(error)"
    bounds_df = moments.groupBy("block").agg(
        F.expr("max(mean) AS top"),
        F.expr("min(mean) AS bottom"),
        F.expr(f"max(mean + {margin_expr}) AS highest"),
        F.expr(f"min(mean - {margin_expr}) AS lowest"),
    )
    # Safe to collect to the driver: ranks are 32-bit, which bounds the number of blocks.
    bounds = bounds_df.orderBy("block").toPandas()
    bounds["first"] = np.searchsorted(
        -bounds["bottom"], -bounds["highest"], side="left"
    )
    bounds["last"] = (
        np.searchsorted(-bounds["top"], -bounds["lowest"], side="right") - 1
    )
    ranges_df = moments.sparkSession.createDataFrame(bounds[["block", "first", "last"]])
    pairs_df = ranges_df.selectExpr("block", "explode(sequence(first, last)) AS other")
    return pairs_df.selectExpr(
        "greatest(block, other) AS later", "least(block, other) AS earlier"
    ).distinct()


def _compare_blocks(
    later: pd.DataFrame, earlier: pd.DataFrame, alpha: float
) -> pd.DataFrame:
    rank, n, mean, se_sq = (
        later[name].to_numpy()[:, None] for name in ("mean_rank", "n", "mean", "error")
    )
    other_rank, other_n, other_mean, other_se_sq = (
        earlier[name].to_numpy() for name in ("mean_rank", "n", "mean", "error")
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        t = np.abs(mean - other_mean) / np.sqrt(se_sq + other_se_sq)
        dof = (se_sq + other_se_sq) ** 2 / (
            se_sq**2 / (n - 1) + other_se_sq**2 / (other_n - 1)
        )
    is_testable = (other_rank < rank) & np.isfinite(t) & np.isfinite(dof)
    # An exact p-value is only needed when t lies between the smallest and the largest critical value.
    is_similar = is_testable & (t < NormalDist().inv_cdf(1 - alpha / 2))
    is_borderline = is_testable & ~is_similar & (t <= _max_critical_t(alpha))
    is_similar[is_borderline] = (
        t_test_p_value(t[is_borderline], dof[is_borderline]) > alpha
    )

    ranks = rank.ravel()
    closest = np.where(is_similar, other_rank, -1).max(axis=1, initial=-1)
    links = {}
    for node, parent in zip(ranks, closest, strict=True):
        links[node] = node if parent < 0 else links.get(parent, parent)
    return pd.DataFrame(
        {
            "mean_rank": ranks,
            "n_alike": is_similar.sum(axis=1),
            "closest": closest,
            "link": links.values(),
        }
    )
