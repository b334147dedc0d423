"""Helpers for computing expected results without Spark and comparing them with Spark output."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskweave.runtime import create_local_df


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a multi-partition DataFrame from tuples."""
    column_names = StructType.fromDDL(schema).names
    return create_local_df(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with each Parquet table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection.sql(sql).to_arrow_table()


def read_table(data_dir: str, name: str) -> pd.DataFrame:
    """Read a Parquet table into pandas, replacing infinities with NaN."""
    pdf = pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()
    return pdf.assign(**pdf.select_dtypes(float).replace([np.inf, -np.inf], np.nan))


def write_table(
    data_dir: Path, name: str, table: pa.Table, part: str = "part-0"
) -> None:
    """Write one Parquet part file to the table's directory."""
    (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(table, data_dir / f"{name}.parquet" / f"{part}.parquet")


def standardize_rows(pdf: pd.DataFrame, train_pdf: pd.DataFrame) -> np.ndarray:
    """Compute z-scores using the statistics of ``train_pdf``, with 0 for missing values and constant columns."""
    std = train_pdf.std(ddof=0).where(train_pdf.nunique() > 1)
    return ((pdf - train_pdf.mean()) / std).fillna(0).to_numpy()


def fit_newton_logistic(
    x: np.ndarray, y: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit L2-regularized logistic regression and return the coefficients followed by the unpenalized intercept."""
    design = np.c_[x, np.ones(len(x))]
    penalty = np.diag([1.0] * x.shape[1] + [0.0])
    beta = np.zeros(design.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        hessian = (design.T * sample_weights * p * (1 - p)) @ design + penalty
        beta -= np.linalg.solve(
            hessian, design.T @ (sample_weights * (p - y)) + penalty @ beta
        )
    return beta


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as 0.5."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order and comparing floats with a tolerance."""
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert actual_table.num_rows == expected.num_rows
    float_mask = [pa.types.is_floating(field.type) for field in actual_table.schema]

    def to_sorted_rows(table: pa.Table) -> list[tuple]:
        def sort_key(row: tuple) -> list:
            fields = zip(float_mask, range(len(row)), row, strict=True)
            return sorted(
                (
                    is_float,
                    i,
                    f"{v + 0.0:.7e}" if is_float and v is not None else str(v),
                )
                for is_float, i, v in fields
            )

        return sorted(
            zip(*(column.to_pylist() for column in table.columns), strict=True),
            key=sort_key,
        )

    for actual_row, expected_row in zip(
        to_sorted_rows(actual_table), to_sorted_rows(expected), strict=True
    ):
        for name, is_float, value, expected_value in zip(
            actual_table.column_names, float_mask, actual_row, expected_row, strict=True
        ):
            is_close = (
                is_float
                and None not in (value, expected_value)
                and math.isclose(value, expected_value, rel_tol=1e-8, abs_tol=1e-8)
            )
            assert (
                is_close or value == expected_value
            ), f"{name} is {value!r} instead of {expected_value!r} in the row {actual_row[:3]}"


def count_jobs[T](spark, action: Callable[[], T]) -> tuple[T, int]:
    """Run ``action`` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
