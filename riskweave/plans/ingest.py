"""Jobs that ingest, convert and export CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.runtime import run_in_parallel, materialize
from riskweave.sources import records
from riskweave.sources.delimited import read_exported_csv
from riskweave.sources.outputs import OutputStore
from riskweave.sources.tables import APPLICANT_ID, InputTables

APPLICATION_CSV_SCHEMA = {
    "sk_id_curr": "bigint",
    "target": "bigint",
    "code_gender": "string",
    "flag_own_car": "string",
    "flag_own_realty": "string",
    "name_income_type": "string",
    "organization_type": "string",
    "days_birth": "double",
    "days_employed": "double",
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "cnt_fam_members": "double",
    "agent_note": "string",
}


def application_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse application CSV files into one typed table, and quarantine invalid records with their raw text.

    Returns all records, with their validation status in ``verdict``.
    """
    lines_df = InputTables(spark, input_dir)["application_csv"]
    parsed_df = materialize(
        records.parse_records(lines_df, APPLICATION_CSV_SCHEMA, APPLICANT_ID)
    )
    valid_df = parsed_df.filter("verdict = 'ok'").drop("line_text", "verdict")
    quarantined_df = parsed_df.filter("verdict != 'ok'").drop(*APPLICATION_CSV_SCHEMA)
    with OutputStore(spark, output_dir).publish("delivered_applications") as version:
        run_in_parallel(
            spark,
            [
                partial(version.write_table, "rows", valid_df),
                partial(version.write_table, "quarantine", quarantined_df),
            ],
        )
    return parsed_df.drop("line_text")


def csv_schema_inference(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the column types of each input file from all of its records."""
    return records.infer_types(InputTables(spark, input_dir)["application_csv"])


def csv_redelimit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    old: str = ",",
    new: str = ";",
) -> DataFrame:
    """Rewrite input files with a new delimiter, preserving field values; only ``.csv`` files are accepted."""
    lines_df = InputTables(spark, input_dir)["application_csv"]
    is_csv = F.col("file_name").endswith(".csv")
    converted_df = materialize(records.redelimit(lines_df.filter(is_csv), old, new))
    with OutputStore(spark, output_dir).publish("redelimited") as version:
        records.write_files(converted_df, "new_text", version.path_of("files"))
        rejected_files_df = version.write_table(
            "refused", lines_df.filter(~is_csv).select("file_name").distinct()
        )
        version.report(n_files_refused=rejected_files_df.count())
    return converted_df


def csv_export_roundtrip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all applications as semicolon-delimited CSV and read them back into a DataFrame."""
    applications_df = InputTables(spark, input_dir).applications()
    with OutputStore(spark, output_dir).publish("application_export") as version:
        path = version.write_csv("rows", applications_df)
    return read_exported_csv(spark, path, applications_df.schema)
