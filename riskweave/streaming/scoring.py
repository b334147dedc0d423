"""Streaming application scoring with exactly-once output across restarts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.learning.metrics import DEFAULT_THRESHOLD
from riskweave.learning.trees import Ensemble
from riskweave.operators.joins import join_blocks, filter_by_keys
from riskweave.plans import blocks
from riskweave.plans.scoring import FULL_MODEL, INTAKE_MODEL
from riskweave.runtime import run_in_parallel
from riskweave.sources.incremental import AppendOnlyTable
from riskweave.sources.outputs import OutputVersion, OutputStore
from riskweave.sources.tables import APPLICANT_ID, HISTORY_TABLES, InputTables
from riskweave.streaming.arrivals import (
    APPLICATION_SCHEMA,
    read_parquet_stream,
    run_stream,
)


def stream_score_applications(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = INTAKE_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming applications with the stored intake model and return all scores written so far."""
    tables = InputTables(spark, input_dir)
    outputs = OutputStore(spark, output_dir)
    model = Ensemble.load(tables["model_trees"], model_name)
    stream_df = read_parquet_stream(
        spark, tables.path_of("application_test"), APPLICATION_SCHEMA, files_per_batch
    )
    scores = model.score(stream_df, threshold).select(
        APPLICANT_ID, "target_prob", "predicted"
    )
    path = f"{outputs.root}/intake_scores"
    run_stream(
        scores.writeStream.format("parquet").option("path", path),
        outputs,
        "intake_scores",
        every,
    )
    return spark.read.schema(scores.schema).parquet(path)


def _write_history_features(tables: InputTables, outputs: OutputStore) -> OutputVersion:
    def build(version: OutputVersion) -> None:
        def write_block(name: str) -> DataFrame:
            return version.write_table(
                name, blocks.build_history_block(tables, name).table
            )

        run_in_parallel(
            tables.spark, [partial(write_block, name) for name in blocks.HISTORY_BLOCKS]
        )

    return outputs.stage("history_blocks", tables.signature(HISTORY_TABLES), build)


def stream_score_with_history(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model_name: str = FULL_MODEL,
    threshold: float = DEFAULT_THRESHOLD,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Enrich incoming applications with their stored history features and score them with the full model.

    Feature blocks are materialized before the stream starts. Each micro-batch reads only the columns the
    model needs and filters to its own applicants, which avoids shuffling the history on every batch.
    """
    tables = InputTables(spark, input_dir)
    outputs = OutputStore(spark, output_dir)
    model = Ensemble.load(tables["model_trees"], model_name)
    history = _write_history_features(tables, outputs)
    required_columns = {APPLICANT_ID, *model.features}
    match_flags = [f"in_{name}" for name in blocks.HISTORY_BLOCKS]
    history_blocks = [
        block.select(
            *required_columns.intersection(block.columns), F.lit(1).alias(flag)
        )
        for block, flag in zip(
            map(history.read_table, blocks.HISTORY_BLOCKS), match_flags, strict=True
        )
    ]
    n_blocks = " + ".join(f"coalesce({flag}, 0)" for flag in match_flags)
    scores = AppendOnlyTable(outputs, "full_scores")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        applications = blocks.with_application_ratios(
            blocks.filter_eligible_applications(batch_df)
        )
        enriched = join_blocks(
            applications,
            filter_by_keys(history_blocks, applications, APPLICANT_ID),
            APPLICANT_ID,
        )
        scored = model.score(enriched, threshold).withColumn(
            "n_blocks", F.expr(n_blocks)
        )
        scores.append(
            scored.select(APPLICANT_ID, "n_blocks", "target_prob", "predicted"),
            f"batch {batch_id}",
        )

    stream_df = read_parquet_stream(
        spark, tables.path_of("application_test"), APPLICATION_SCHEMA, files_per_batch
    )
    run_stream(
        stream_df.writeStream.foreachBatch(score_batch), outputs, "full_scores", every
    )
    return scores.read(
        f"{APPLICANT_ID} bigint, n_blocks int, target_prob double, predicted int"
    )
