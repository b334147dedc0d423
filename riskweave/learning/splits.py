"""Exact-size random splits determined by the seed and keys, independent of partitioning and row order."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.scalars import quote_identifier
from riskweave.operators.ranks import with_random_rank, with_rank

DEFAULT_SEED = 1001


def with_folds(
    df: DataFrame,
    key: str,
    n_folds: int,
    seed: int,
    group_cols: Sequence[str] = (),
    output_col: str = "fold",
) -> DataFrame:
    """Assign rows to folds numbered from 1. Fold sizes differ by at most 1 within each ``group_cols`` group.

    To stratify, include the label column, which must not be null. Each group is randomized independently.
    """
    if n_folds < 2:
        raise ValueError("there must be at least two folds")
    ranked = with_random_rank(df, group_cols, key, seed, "_rank")
    return ranked.withColumn(
        output_col, F.expr(f"int(pmod(_rank, {n_folds})) + 1")
    ).drop("_rank", "_rank_total")


def with_repeats(df: DataFrame, n_repeats: int) -> DataFrame:
    """Replicate each row ``n_repeats`` times, adding a 1-based ``repeat_no``."""
    if n_repeats < 1:
        raise ValueError("there must be at least one repeat")
    return df.withColumn("repeat_no", F.expr(f"explode(sequence(1, {n_repeats}))"))


def _rank_within_fraction_sql(fraction: float) -> str:
    """Return a SQL predicate for the first ``floor(fraction * _rank_total)`` ranks, using exact arithmetic."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a fraction lies between 0 and 1, unlike {fraction}")
    numerator, denominator = Fraction(str(fraction)).as_integer_ratio()
    return f"(_rank + 1) * {denominator}BD <= _rank_total * {numerator}BD"


def with_subsets(
    df: DataFrame, key: str, label: str, holdout_fraction: float, seed: int
) -> DataFrame:
    """Add ``subset``: ``score`` if unlabelled, ``holdout`` for the given fraction of each class, else ``train``."""
    with_class = df.withColumn(
        "_class", F.expr(f"coalesce({quote_identifier(label)}, -1)")
    )
    subset = F.expr(
        f"CASE WHEN _class = -1 THEN 'score' WHEN {_rank_within_fraction_sql(holdout_fraction)} THEN 'holdout' ELSE 'train' END"
    )
    ranked = with_random_rank(with_class, ["_class"], key, seed, "_rank")
    return ranked.withColumn("subset", subset).drop("_class", "_rank", "_rank_total")


def sample_exact(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample exactly ``floor(fraction * rows)`` rows without replacement, with a 1-based ``sample_no`` in key order."""
    sampled = with_random_rank(df, [], key, seed, "_rank").filter(
        _rank_within_fraction_sql(fraction)
    )
    ranked = with_rank(sampled, [], [key], "_place")
    return ranked.selectExpr(
        "_place + 1 AS sample_no", *map(quote_identifier, df.columns)
    )
