"""Join helpers that handle skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.runtime import materialize

BROADCAST_BYTES = 32 * 2**20

_BYTES_PER_KEY = 16


def join_blocks(
    base_df: DataFrame, block_dfs: Iterable[DataFrame], key: str
) -> DataFrame:
    """Left-join DataFrames with one row per key onto ``base_df``.

    DataFrames that were just aggregated by ``key`` are already partitioned by it, so they are not shuffled again.
    """
    return reduce(
        lambda joined_df, block_df: joined_df.join(block_df, key, "left"),
        block_dfs,
        base_df,
    )


def filter_by_keys(
    tables: Iterable[DataFrame], filter_df: DataFrame, key: str
) -> list[DataFrame]:
    """Filter each table to rows whose integer ``key`` appears in ``filter_df``.

    If the key set is small enough to broadcast, the tables are filtered during the scan.
    """
    keys = materialize(filter_df.select(key).distinct())
    keys = F.broadcast(keys) if can_broadcast_keys(keys) else keys
    return [df.join(keys, key, "left_semi") for df in tables]


def can_broadcast_keys(keys: DataFrame) -> bool:
    """Return whether a materialized DataFrame of integer keys is small enough to broadcast."""
    return keys.count() * _BYTES_PER_KEY <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, avoiding skewed partitions.

    A lookup with an estimated size of at most ``BROADCAST_BYTES`` is broadcast in full. Otherwise,
    only the entries for hot keys are broadcast, and the less frequent keys use a shuffle join.
    """
    keys = list(keys)
    lookup_df = materialize(lookup_df)
    row_sizes_df = lookup_df.selectExpr("octet_length(to_json(struct(*))) AS bytes")
    total_bytes, max_row_bytes = row_sizes_df.selectExpr(
        "coalesce(sum(bytes), 0)", "max(bytes)"
    ).first()
    if total_bytes <= BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), keys, how)

    key_counts_df = (
        rows.groupBy(keys)
        .count()
        .join(lookup_df, keys, "left_semi")
        .orderBy(F.desc("count"))
    )
    hot_keys_df = F.broadcast(
        materialize(key_counts_df.limit(BROADCAST_BYTES // max_row_bytes).select(keys))
    )
    hot_lookup_df = F.broadcast(lookup_df.join(hot_keys_df, keys, "left_semi"))
    hot_joined_df = rows.join(hot_keys_df, keys, "left_semi").join(
        hot_lookup_df, keys, how
    )
    return hot_joined_df.unionByName(
        rows.join(hot_keys_df, keys, "left_anti").join(lookup_df, keys, how)
    )
