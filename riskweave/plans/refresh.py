"""Incrementally refresh the POS cash balance features without rescanning the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.scalars import sql_literal
from riskweave.operators.aggregate import Rollup, roll_up
from riskweave.operators.columns import union_by_name
from riskweave.operators.joins import join_lookup
from riskweave.plans.blocks import POS_STATISTICS, load_validated_table
from riskweave.runtime import materialize
from riskweave.sources.incremental import KeyedTable
from riskweave.sources.outputs import OutputVersion, OutputStore, compute_version_tag
from riskweave.sources.tables import APPLICANT_ID, InputTables

# Means cannot be merged across batches, so the state table stores sums and counts instead.
_STATE_ROLLUP = Rollup(
    "pos_", dict.fromkeys(POS_STATISTICS, ("max", "sum", "count", "size"))
)
_FILE_METADATA_FIELDS = ("file_path", "file_size", "file_modification_time")


def merge_batch(
    state_table: KeyedTable,
    balances: DataFrame,
    delivery_id: str,
    metadata: dict | None = None,
) -> None:
    """Add monthly balances to the stored block, rewriting only their applicants, and only once."""
    if state_table.has_applied(delivery_id):
        return
    batch_state = roll_up(balances, APPLICANT_ID, _STATE_ROLLUP)
    if state_table.is_empty():
        merged_df = batch_state.withColumn("merge_action", F.lit("inserted"))
    else:
        batch_state = materialize(batch_state)
        merged_df = (
            union_by_name([batch_state, state_table.read(keys=batch_state)])
            .groupBy(APPLICANT_ID)
            .agg(
                *(
                    (F.max if statistic == "max" else F.sum)(name).alias(name)
                    for name, _, statistic in _STATE_ROLLUP.terms
                ),
                F.expr("IF(count(*) > 1, 'updated', 'inserted') AS merge_action"),
            )
        )
    state_table.upsert(
        merged_df.withColumn("delivery_id", F.lit(delivery_id)), delivery_id, metadata
    )


def _rebuild_features(
    state_table: KeyedTable, balances: DataFrame, delivery_id: str, metadata: dict
) -> None:
    """Rebuild the state table from all ``balances``, recording which applicants' aggregates changed."""
    stats_expr = f"struct({', '.join(name for name, _, _ in _STATE_ROLLUP.terms)})"
    stored_df = state_table.read().selectExpr(APPLICANT_ID, f"{stats_expr} AS stored")
    action_expr = f"CASE WHEN stored IS NULL THEN 'inserted' WHEN stored = {stats_expr} THEN 'unchanged' ELSE 'updated' END"
    joined_df = roll_up(balances, APPLICANT_ID, _STATE_ROLLUP).join(
        stored_df, APPLICANT_ID, "left"
    )
    rebuilt_df = joined_df.withColumns(
        {"merge_action": F.expr(action_expr), "delivery_id": F.lit(delivery_id)}
    ).drop("stored")
    state_table.upsert(rebuilt_df, delivery_id, metadata, replace_all=True)


def read_stored_features(state_table: KeyedTable, delivery_id: str) -> DataFrame:
    """Return the stored features with each applicant's ``merge_action`` for the given batch."""
    feature_exprs = (
        (
            f"try_divide(pos_{column}_sum, pos_{column}_count) AS {name}"
            if statistic == "mean"
            else name
        )
        for name, column, statistic in Rollup("pos_", POS_STATISTICS).terms
    )
    action_expr = f"IF(delivery_id = {sql_literal(delivery_id)}, merge_action, 'unchanged') AS merge_action"
    return state_table.read().selectExpr(
        APPLICANT_ID,
        *feature_exprs,
        "pos_months_balance_size AS pos_count",
        action_expr,
    )


def write_file_manifest(
    df: DataFrame, outputs: OutputStore, name: str
) -> OutputVersion:
    """Write each source file's path, size and modification time to the ``files`` table, unless nothing changed."""
    files = materialize(
        df.select(
            *(F.col("_metadata")[field].alias(field) for field in _FILE_METADATA_FIELDS)
        ).distinct()
    )
    digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*_FILE_METADATA_FIELDS))
    ).first()
    return outputs.stage(
        name, list(digest), lambda version: version.write_table("files", files)
    )


def filter_by_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that come from ``files``. Files older than the oldest listed file are never opened."""
    min_mtime = files.agg(F.unix_micros(F.min("file_modification_time"))).first()[0]
    recent_df = df.filter(
        f"_metadata.file_modification_time >= timestamp_micros({sql_literal(min_mtime)})"
    )
    with_path_df = recent_df.select("*", "_metadata.file_path")
    return join_lookup(
        with_path_df, files.select("file_path"), ["file_path"], "left_semi"
    ).drop("file_path")


def pos_features_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the latest month of loan balances into the state table, updating only the affected applicants.

    The first run backfills everything before that month. A manifest tracks the processed files, and later runs
    merge every row from new files, including late-arriving and undated rows. If a processed file is modified or
    deleted, its merged rows cannot be distinguished from new ones, so the state is rebuilt from the full table.
    """
    balances = load_validated_table(InputTables(spark, input_dir), "pos_cash_balance")
    outputs = OutputStore(spark, output_dir)
    state_table = KeyedTable(outputs, "pos_feature_state", APPLICANT_ID)
    manifest = write_file_manifest(balances, outputs, "pos_files")
    manifest_path = manifest.path.removeprefix(outputs.root)
    if state_table.is_empty():
        latest_month = balances.agg(F.max("months_balance")).first()[0]
        history_df = balances.filter(
            f"(months_balance = {sql_literal(latest_month)}) IS NOT TRUE"
        )
        merge_batch(
            state_table,
            history_df,
            "history",
            {"listing": manifest_path, "awaited_month": latest_month},
        )

    (delivery_id, stored_metadata), target_metadata = state_table.last_change(), {
        "listing": manifest_path,
        "awaited_month": None,
    }
    if stored_metadata != target_metadata:
        delivery_id = compute_version_tag([delivery_id, manifest_path])
        if (
            batch_df := _find_unmerged_rows(
                stored_metadata, balances, manifest.read_table("files"), outputs
            )
        ) is not None:
            merge_batch(state_table, batch_df, delivery_id, target_metadata)
        else:
            _rebuild_features(state_table, balances, delivery_id, target_metadata)
    return read_stored_features(state_table, delivery_id)


def _find_unmerged_rows(
    metadata: dict | None, balances: DataFrame, files: DataFrame, outputs: OutputStore
) -> DataFrame | None:
    """Return the balances not yet merged according to ``metadata``, or None if they cannot be identified."""
    if not metadata or "listing" not in metadata:
        return None
    processed_files = OutputVersion(
        outputs.spark, outputs.root + metadata["listing"]
    ).read_table("files")
    if not processed_files.subtract(files).isEmpty():
        return None
    is_pending_month = f"(months_balance = {sql_literal(metadata['awaited_month'])})"
    new_rows_df = filter_by_files(balances, files.subtract(processed_files)).filter(
        f"{is_pending_month} IS NOT TRUE"
    )
    return new_rows_df.unionByName(balances.filter(is_pending_month))
