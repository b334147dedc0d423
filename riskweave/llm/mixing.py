"""Resample data sources to target mixture weights using capped water-filling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.columns import stash_input_columns, restore_input_columns
from riskweave.llm.shuffles import get_shuffle_partitions
from riskweave.operators.joins import join_lookup
from riskweave.operators.ranks import with_rank
from riskweave.runtime import materialize

_DRAW_BITS = 62


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigning ``weights`` round-robin to sources in code point order, nulls last."""
    ranked = with_rank(
        docs.select("source").distinct(), [], [F.asc_nulls_last("source")], "rank"
    )
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        (F.col("rank") % len(weights)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    *,
    budget_share: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Compute how often each row is sampled. Adds ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.

    The budget, ``budget_share`` times the total corpus size, is allocated in proportion to ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_epochs`` times the source's size; the excess is redistributed to the
    other sources by weight, and is left unused once all are capped. Every row is included once per full epoch of its
    source. The fractional epoch is sampled in a seeded order, so a source misses its target by at most half a document.

    A null size counts as 0, a null source is a regular source, and a source without a positive weight is not sampled.
    Duplicate rows all count and are sampled together. Text is not shuffled as long as the per-source table can be
    broadcast.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("the budget and the most epochs cannot be negative")
    rows = stash_input_columns(
        docs,
        F.col("doc_id"),
        _null_safe_source_key(),
        F.zeroifnull(size).cast("long").alias("size"),
    )
    rows = rows.withColumn(
        "draw",
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), "doc_id", "size"), 64 - _DRAW_BITS
        ),
    )
    slice_id = F.shiftright(
        "draw", _DRAW_BITS - get_shuffle_partitions(docs).bit_length() - 2
    ).alias("slice")
    draws = materialize(rows.select("key", "size", "draw", slice_id))
    slice_sizes = materialize(
        draws.groupBy("key", "slice").agg(F.sum("size").alias("size"))
    )

    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").alias("weight")
    )
    sources = (
        slice_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
    )
    sources = materialize(
        sources.withColumn("weight", F.expr("greatest(nanvl(double(weight), 0D), 0D)"))
    )
    targets = _allocate_targets(sources, budget_share, max_epochs).selectExpr(
        "key",
        "source_size",
        "target",
        "zeroifnull(floor(try_divide(target, source_size))) AS epochs",
    )

    joined = join_lookup(
        rows,
        targets.join(
            _compute_sampling_cutoffs(draws, slice_sizes, targets), "key", "left"
        ),
        ["key"],
    )
    copies = F.expr("epochs + IF(draw < cut, 1, 0)")
    size_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    return restore_input_columns(
        joined, docs, **size_columns, copies=copies, taken=copies * F.col("size")
    )


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies from 1 in an ``epoch`` column."""
    return mixed_df.filter("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in an array to get a null-safe join key: unlike nulls, arrays containing null compare equal."""
    return F.array(F.col("source").cast("string")).alias("key")


def _allocate_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit of weight until no further source exceeds its cap."""
    cap = F.col("source_size") * float(max_epochs)
    size_per_weight = 0.0
    prev_n_capped = None
    while True:
        is_capped = F.col("weight") * size_per_weight > cap
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * size_per_weight, cap)
            )
        size_per_weight = max(
            size_per_weight, (budget_share * total_size - capped_size) / uncapped_weight
        )
        prev_n_capped = n_capped


def _compute_sampling_cutoffs(
    draws: DataFrame, slice_sizes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return each source's ``draw`` cutoff, below which rows are sampled for the fractional epoch.

    Only the rows in the slice containing the cutoff are sorted.
    """
    remainders = targets.selectExpr(
        "key", "target - epochs * source_size AS rest"
    ).filter("rest > 0")
    boundary_slices = _find_budget_boundary(
        slice_sizes.join(remainders, "key"), "slice"
    ).drop("size")
    candidates = draws.join(boundary_slices, ["key", "slice"]).groupBy(
        "key", "draw", "rest"
    )
    boundary_draws = _find_budget_boundary(
        candidates.agg(F.sum("size").alias("size")), "draw"
    )
    return boundary_draws.selectExpr("key", "draw + IF(2 * rest >= size, 1, 0) AS cut")


def _find_budget_boundary(df: DataFrame, order_col: str) -> DataFrame:
    preceding_size = F.sum("size").over(
        Window.partitionBy("key").orderBy(order_col)
    ) - F.col("size")
    return df.withColumn("rest", F.col("rest") - preceding_size).filter(
        "rest >= 0 AND rest < size"
    )
