"""Ranks and running aggregates over groups of any size.

Spark sorts each window partition in a single task. To avoid that bottleneck, each group is split
into ordered slices that are windowed separately. A small table of per-slice aggregates then
supplies the offset from the preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.scalars import quote_identifier, seeded_hash
from riskweave.runtime import materialize

_PREFIX_COMBINERS = {
    "sum": lambda offset, local_prefix: F.zeroifnull(offset)
    + F.zeroifnull(local_prefix),
    "bit_xor": lambda offset, local_prefix: F.zeroifnull(offset).bitwiseXOR(
        F.zeroifnull(local_prefix)
    ),
    "max": F.greatest,
}


def with_prefix_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
    xors: Mapping[str, str] | None = None,
    slice_by: str | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    ``sums``, ``maxima`` and ``xors`` map names to SQL expressions. Each entry adds ``<name>_before`` (0 for
    the first row, or null for a maximum) and ``<name>_total`` over the whole group. ``keys`` must not be
    null, and only identical rows may tie on ``order_by``.

    By default, slices are range partitions. Their boundaries are sampled, so they are checkpointed to
    keep them consistent across consumers and task retries. To skip the repartition and checkpoint, pass
    a ``slice_by`` expression that is non-decreasing along ``order_by`` and produces small slices.
    """
    if slice_by is None:
        partitioned_df = df.repartitionByRange(*keys, *order_by)
        sliced_df = materialize(
            partitioned_df.withColumn("_slice", F.spark_partition_id())
        )
    else:
        sliced_df = df.withColumn("_slice", F.expr(slice_by))

    aggregates = {name: ("sum", sql) for name, sql in (sums or {}).items()}
    aggregates |= {name: ("max", sql) for name, sql in (maxima or {}).items()}
    aggregates |= {name: ("bit_xor", sql) for name, sql in (xors or {}).items()}
    # This window processes one row per slice; without keys, all slices form one group.
    group_window = Window.partitionBy(*keys or [F.expr("pmod(_slice, 1)")])
    preceding_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    slice_exprs = []
    offset_exprs = []
    prefix_exprs = {}
    for name, (agg_func, sql) in aggregates.items():
        local_agg = F.expr(f"{agg_func}({sql})")
        merged_agg = F.expr(f"{agg_func}(_{name})")
        slice_exprs.append(local_agg.alias(f"_{name}"))
        offset_exprs += [
            merged_agg.over(preceding_slices).alias(f"{name}_before"),
            merged_agg.over(group_window).alias(f"{name}_total"),
        ]
        prefix_exprs[f"{name}_before"] = _PREFIX_COMBINERS[agg_func](
            F.col(f"{name}_before"), local_agg.over(preceding_rows)
        )

    offsets_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*slice_exprs)
        .select(*keys, "_slice", *offset_exprs)
    )
    # Force a sort-merge join: Spark estimates the input to be smaller than its aggregates and may broadcast it.
    return (
        sliced_df.join(offsets_df.hint("merge"), [*keys, "_slice"])
        .withColumns(prefix_exprs)
        .drop("_slice")
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
    slice_by: str | None = None,
) -> DataFrame:
    """Add a zero-based row number within each group as ``rank_col``, and the group size as ``<rank_col>_total``."""
    ranked_df = with_prefix_aggregates(
        df, keys, order_by, sums={rank_col: "1"}, slice_by=slice_by
    )
    return ranked_df.withColumnRenamed(f"{rank_col}_before", rank_col)


def with_random_rank(
    df: DataFrame, keys: Sequence[str], id_col: str, seed: int, rank_col: str
) -> DataFrame:
    """Apply :func:`with_rank` in a pseudorandom order determined only by ``seed``, ``keys`` and ``id_col``.

    Rows are ordered by a hash. Hashes are uniformly distributed, so their leading bits give balanced slices.
    """
    slice_bits = (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")).bit_length() + 2
    )
    hashed_df = df.withColumn(
        "_draw", F.expr(seeded_hash(seed, *map(quote_identifier, [*keys, id_col])))
    )
    ranked_df = with_rank(
        hashed_df,
        keys,
        ["_draw", id_col],
        rank_col,
        slice_by=f"shiftright(_draw, {64 - slice_bits})",
    )
    return ranked_df.drop("_draw")
