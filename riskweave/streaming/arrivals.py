"""Helpers for reading file streams and running streaming queries."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskweave.sources import files
from riskweave.sources.outputs import OutputStore

APPLICATION_SCHEMA = """sk_id_curr bigint, name_contract_type string, code_gender string, flag_own_car string,
    flag_own_realty string, name_income_type string, name_education_type string, name_family_status string,
    name_housing_type string, occupation_type string, organization_type string, flood_zone_mode string,
    flag_mobile bigint, flag_work_phone bigint, flag_email bigint, flag_payslip bigint, region_rating bigint,
    cnt_children bigint, days_birth double, days_employed double, days_registration double, amt_income_total double,
    amt_credit double, amt_annuity double, amt_goods_price double, cnt_fam_members double, own_car_age double,
    income_change double, ext_risk_1 double, ext_risk_2 double, ext_risk_3 double, region_price_index double,
    region_job_index double, living_area_avg double, living_area_medi double, building_state_avg double,
    contacts_in_default double, cnt_enquiries_year double"""

PAYMENT_SCHEMA = """sk_id_prev bigint, sk_id_curr bigint, num_instalment_version double, num_instalment_number bigint,
    days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double"""


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    if not files.is_directory(spark, path):
        # The file source only accepts directories and globs, so convert the file path to a glob.
        path = re.sub(r"(.)$", r"[\1]", path)
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def run_stream(
    writer: DataStreamWriter,
    outputs: OutputStore,
    name: str,
    trigger_interval: str | None = None,
    state_partitions: int | None = None,
) -> None:
    """Process all available data and return, or keep running if ``trigger_interval`` (e.g. ``"1 minute"``) is set.

    The checkpoint is stored under the output root, so a restarted query resumes where it left off.
    ``state_partitions`` is fixed when the query first starts; the session's shuffle partition setting is restored.
    """
    trigger = (
        {"availableNow": True}
        if trigger_interval is None
        else {"processingTime": trigger_interval}
    )
    conf = outputs.spark.conf
    key = "spark.sql.shuffle.partitions"
    original_partitions = conf.get(key)
    conf.set(key, state_partitions or original_partitions)
    try:
        query = (
            writer.option("checkpointLocation", f"{outputs.root}/{name}_progress")
            .trigger(**trigger)
            .start()
        )
    finally:
        conf.set(key, original_partitions)
    query.awaitTermination()
