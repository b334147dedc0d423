"""Incrementally update each applicant's payment features from a stream of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.scalars import nan_to_null
from riskweave.operators.aggregate import Rollup, roll_up
from riskweave.operators.columns import union_by_name
from riskweave.plans.blocks import (
    PAYMENT_PLAN_COLUMN,
    PAYMENT_STATISTICS,
    with_payment_metrics,
)
from riskweave.sources.incremental import KeyedTable
from riskweave.sources.outputs import OutputStore
from riskweave.sources.tables import APPLICANT_ID, InputTables
from riskweave.streaming.arrivals import PAYMENT_SCHEMA, read_parquet_stream, run_stream


def aggregate_installment_stream(payments: DataFrame) -> DataFrame:
    """Compute installment features as a streaming aggregation with fixed-size aggregate state per applicant.

    Streaming does not support distinct counts, so plan versions are deduplicated per applicant and
    then counted. There is no watermark, so late payments are always included.
    """
    versions = payments.selectExpr(
        APPLICANT_ID, f"{nan_to_null(PAYMENT_PLAN_COLUMN)} + 0D AS new_version"
    ).dropna()
    payment_metrics = with_payment_metrics(payments).withColumn(
        "is_payment", F.lit(True)
    )
    payment_stats = {
        column: stats
        for column, stats in PAYMENT_STATISTICS.items()
        if column != PAYMENT_PLAN_COLUMN
    }
    features = roll_up(
        union_by_name([payment_metrics, versions.dropDuplicates()]),
        APPLICANT_ID,
        Rollup("", {"new_version": "count"}),
        Rollup("instal_", payment_stats, where="is_payment", count=True),
    )
    return features.withColumnRenamed(
        "new_version_count", f"instal_{PAYMENT_PLAN_COLUMN}_nunique"
    )


def upsert_installment_features(
    payments: DataFrame,
    outputs: OutputStore,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert the applicant features updated by each micro-batch and return the stored feature table.

    Every micro-batch commits every state partition, so the default is one partition per core.
    """
    feature_table = KeyedTable(outputs, "installment_feature_state", APPLICANT_ID)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if feature_table.has_applied(f"batch {batch_id}"):
            # A replayed batch must still be fully consumed, or Spark cannot commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            feature_table.upsert(batch_df, f"batch {batch_id}")

    features = aggregate_installment_stream(payments)
    writer = features.writeStream.outputMode("update").foreachBatch(upsert_batch)
    run_stream(
        writer,
        outputs,
        feature_table.name,
        every,
        state_partitions or outputs.spark.sparkContext.defaultParallelism,
    )
    return (
        outputs.spark.createDataFrame([], features.schema)
        if feature_table.is_empty()
        else feature_table.read()
    )


def follow_payments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    every: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Update the stored payment features as new files arrive in the payments table."""
    path = InputTables(spark, input_dir).path_of("installments_payments")
    payments = read_parquet_stream(spark, path, PAYMENT_SCHEMA, files_per_batch)
    return upsert_installment_features(
        payments, OutputStore(spark, output_dir), every, state_partitions
    )
