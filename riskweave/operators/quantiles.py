"""Exact, linearly interpolated quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.scalars import array_literal, sql_literal
from riskweave.operators.joins import join_lookup
from riskweave.operators.ranks import with_prefix_aggregates

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's fences, as SQL over the columns named in QUARTILES.
LOWER_FENCE = "q1 - 1.5D * (q3 - q1)"
UPPER_FENCE = "q3 + 1.5D * (q3 - q1)"

# Spark's built-in percentile buffers a group's values in one task, so it is only used for groups up to this size.
MAX_VALUES_PER_TASK = 500_000

_SKETCH_ACCURACY = 2_000


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
    *,
    weight: str | None = None,
    largest_group: int | None = None,
) -> DataFrame:
    """Return the keys and one quantile column per named probability for each group with a non-null ``value``.

    ``weight`` names the frequency column if the input is pre-aggregated. ``largest_group`` is an
    upper bound on the rows per group; if omitted, it is computed from the data.
    """
    values = values.filter("value IS NOT NULL")
    if largest_group is None:
        largest_group = (
            values.groupBy(*keys)
            .count()
            .selectExpr("coalesce(max(count), 0)")
            .first()[0]
        )
    if largest_group <= MAX_VALUES_PER_TASK:
        percentile_expr = F.expr(
            f"percentile(value, {array_literal(probabilities.values(), 'DOUBLE')}, {weight or 1}) AS found"
        )
        quantile_exprs = (
            f"found[{i}] AS {name}" for i, name in enumerate(probabilities)
        )
        return (
            values.groupBy(*keys)
            .agg(percentile_expr)
            .selectExpr(*keys, *quantile_exprs)
        )
    if weight is None:
        values = _count_near_quantiles(values, keys, list(probabilities.values()))
        weight = "count"
    return _select_by_rank(
        values.select(*keys, "value", weight), keys, probabilities, weight
    )


def approximate_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    rank_error: float,
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute the count ``n`` and quantiles within ``rank_error`` in a single pass, using mergeable sketches."""
    sketch_sql = f"percentile_approx(value, {array_literal(probabilities.values(), 'DOUBLE')}, {round(2 / rank_error)})"
    quantiles_df = values.groupBy(*keys).agg(
        F.expr("count(value) AS n"), F.expr(f"{sketch_sql} AS found")
    )
    return quantiles_df.selectExpr(
        *keys, "n", *(f"found[{i}] AS {name}" for i, name in enumerate(probabilities))
    )


def _count_near_quantiles(
    values: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute value counts, merging values too far from every requested quantile to affect the result.

    A sketch with a guaranteed rank error brackets each quantile. Values outside all brackets are
    clamped to an adjacent bracket's edge. This preserves the ordering, and therefore the order statistics
    inside the brackets, while about 99% of the values are combined before the shuffle.
    """
    margin = 3 / _SKETCH_ACCURACY
    edge_probs = [
        min(max(p + offset, 0.0), 1.0)
        for p in sorted(probabilities)
        for offset in (-margin, margin)
    ]
    sketch_expr = F.expr(
        f"percentile_approx(value, {array_literal(edge_probs, 'DOUBLE')}, {_SKETCH_ACCURACY}) AS edges"
    )
    # Skip small groups, where the margin spans too few rows to include both values used for interpolation.
    brackets_df = (
        values.groupBy(*keys)
        .agg(sketch_expr, F.expr("count(*) AS _size"))
        .filter(f"_size > {2 * _SKETCH_ACCURACY}")
    )
    when_clauses = " ".join(
        f"WHEN value <= edges[{i + 1}] THEN greatest(value, edges[{i}])"
        for i in range(0, len(edge_probs), 2)
    )
    clamped_value = F.expr(
        f"CASE WHEN edges IS NULL THEN value {when_clauses} ELSE edges[{len(edge_probs) - 1}] END AS value"
    )
    return (
        join_lookup(values, brackets_df.drop("_size"), keys, "left")
        .groupBy(*keys, clamped_value)
        .count()
    )


def _select_by_rank(
    counts: DataFrame,
    keys: Sequence[str],
    probabilities: Mapping[str, float],
    weight: str,
) -> DataFrame:
    ranked_df = with_prefix_aggregates(counts, keys, ["value"], sums={"rows": weight})
    quantile_exprs = []
    for name, probability in probabilities.items():
        position = f"({sql_literal(probability)} * (rows_total - 1))"
        low, high = (
            f"max(IF(rows_before <= {round_func}({position}), value, NULL))"
            for round_func in ("floor", "ceil")
        )
        fraction = f"max({position} - floor({position}))"
        quantile_exprs.append(
            F.expr(
                f"IF({low} = {high}, {low}, (1 - {fraction}) * {low} + {fraction} * {high}) AS {name}"
            )
        )
    return ranked_df.groupBy(*keys).agg(*quantile_exprs)
