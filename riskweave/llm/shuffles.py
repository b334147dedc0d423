"""Helpers for persisting intermediate tables and joining on skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.runtime import new_shared_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SALT_BUCKETS_PER_PARTITION = 16
_MIN_ROWS_PER_SALT_BUCKET = 32

type Store = Callable[[DataFrame], DataFrame]


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, since a table's shuffle files are never read again once it is written."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def persist_to_storage(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so the result survives executor loss."""
    return _write_and_reload(df, new_shared_path(df.sparkSession))


@contextmanager
def scratch_storage(spark: SparkSession) -> Iterator[Store]:
    """Yield a variant of :func:`persist_to_storage` that writes to a new temporary directory, deleted on exit."""
    scratch_dir = new_shared_path(spark)
    table_ids = count()
    try:
        yield lambda df: _write_and_reload(df, f"{scratch_dir}/{next(table_ids)}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_salted(
    df: DataFrame, lookup: DataFrame, key: str, count_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a persisted ``lookup`` with one row per key, salting hot keys to avoid skew.

    ``count_col`` is the ``lookup`` column holding each key's row count in ``df``. A key with more than 1/16 of an
    average partition's rows is split into salt buckets of that size. Only these hot keys are broadcast, and there
    are at most 16 of them per shuffle partition.
    """
    total_rows = lookup.agg(F.sum(count_col)).first()[0] or 0
    rows_per_bucket = max(
        _MIN_ROWS_PER_SALT_BUCKET,
        total_rows // (_SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(df)) + 1,
    )
    n_buckets = F.greatest(F.ceil(F.col(count_col) / rows_per_bucket), F.lit(1))
    hot_keys = F.broadcast(
        lookup.filter(F.col(count_col) > rows_per_bucket).select(
            key, n_buckets.alias("_lanes")
        )
    )
    salt = F.coalesce(F.pmod(F.xxhash64(*df.columns), F.col("_lanes")), F.lit(0))
    salted_df = df.join(hot_keys, key, "left").withColumn("_lane", salt)
    replicated_lookup = lookup.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return salted_df.join(replicated_lookup, [key, "_lane"], how).drop(
        "_lanes", "_lane"
    )
