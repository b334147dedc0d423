"""Discovery, loading and schema validation for the lender's input tables."""

from __future__ import annotations

import copy
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.scalars import nan_to_null, quote_identifier
from riskweave.operators.columns import (
    double_columns,
    numeric_columns,
    string_columns,
    union_by_name,
    with_expressions,
)
from riskweave.operators.joins import can_broadcast_keys
from riskweave.runtime import run_in_parallel, materialize
from riskweave.sources import files
from riskweave.sources.delimited import read_csv

APPLICANT_ID = "sk_id_curr"
TARGET = "target"
IS_LABELLED = f"{TARGET} IS NOT NULL"

# Identifiers and the label, which are never features.
NON_FEATURE_COLUMNS = (APPLICANT_ID, TARGET, "sk_id_bureau", "sk_id_prev", "index")

APPLICATION_TABLES = ("application_train", "application_test")
HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
CREDIT_TABLES = APPLICATION_TABLES + HISTORY_TABLES

# Session config keys for CSV tables. Both options are auto-detected from the files when unset.
CSV_SEPARATOR_KEY = "spark.riskweave.csv.separator"
CSV_MULTI_LINE_KEY = "spark.riskweave.csv.multiLine"


class SchemaError(ValueError):
    """A required input column is missing or has the wrong type."""


def require_columns(
    df: DataFrame,
    table: str,
    numeric_cols: Iterable[str] = (),
    string_cols: Iterable[str] = (),
) -> None:
    """Fail fast with a :class:`SchemaError` listing every required column that is missing or has the wrong type."""
    dtypes = dict(df.dtypes)
    errors = [
        f"{name} must be {kind} but is {dtypes.get(name, 'absent')}"
        for kind, required, actual in (
            ("numeric", numeric_cols, numeric_columns(df)),
            ("text", string_cols, string_columns(df)),
        )
        for name in required
        if name not in actual
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")


def normalize_schema(df: DataFrame) -> DataFrame:
    """Lowercase column names, and cast IDs and labels back to bigint where missing values made them doubles."""
    names = [name.lower() for name in df.columns]
    df = df if names == df.columns else df.toDF(*names)
    casts = {
        name: f"bigint({nan_to_null(name)})"
        for name in double_columns(df)
        if name in NON_FEATURE_COLUMNS
    }
    return with_expressions(df, casts) if casts else df


class InputTables:
    """An input directory with one ``<table>.parquet`` or ``<table>.csv`` file or directory per table."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.folder = str(input_dir).rstrip("/")
        self._entries = {
            entry.lower(): entry for entry in files.list_child_names(spark, self.folder)
        }
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, table: str) -> bool:
        return f"{table}.parquet" in self._entries or f"{table}.csv" in self._entries

    def path_of(self, table: str) -> str:
        entry = self._entries.get(f"{table}.parquet") or self._entries.get(
            f"{table}.csv"
        )
        if entry is None:
            raise FileNotFoundError(
                f"{self.folder} holds neither {table}.parquet nor {table}.csv"
            )
        return f"{self.folder}/{entry}"

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            path = self.path_of(table)
            df = (
                self._read_csv(path)
                if path.lower().endswith(".csv")
                else self.spark.read.parquet(path)
            )
            self._opened[table] = normalize_schema(df)
        return self._opened[table]

    def _read_csv(self, path: str) -> DataFrame:
        multi_line = {"true": True, "false": False, "": None}[
            self.spark.conf.get(CSV_MULTI_LINE_KEY, "").lower()
        ]
        return read_csv(
            self.spark,
            path,
            separator=self.spark.conf.get(CSV_SEPARATOR_KEY, None),
            multi_line=multi_line,
        )

    def narrowed_to(self, applications: DataFrame) -> InputTables:
        """Return a copy with history tables filtered, where possible, to the applicants in ``applications``.

        A broadcast semi join drops other rows during the scan. The filter is skipped if there are too many keys to
        broadcast, because aggregating a history table is cheaper than shuffling it.
        """
        filtered = copy.copy(self)
        filtered._opened = self._open(HISTORY_TABLES)

        def filter_tables(
            names: Iterable[str], parent_df: DataFrame, join_key: str
        ) -> None:
            keys = materialize(parent_df.select(join_key))
            if can_broadcast_keys(keys):
                filtered._opened |= {
                    name: self[name].join(F.broadcast(keys), join_key, "left_semi")
                    for name in names
                }

        filter_tables(
            set(HISTORY_TABLES) - {"bureau_balance"}, applications, APPLICANT_ID
        )
        filter_tables(["bureau_balance"], filtered["bureau"], "sk_id_bureau")
        return filtered

    def _open(self, names: tuple[str, ...]) -> dict[str, DataFrame]:
        dfs = run_in_parallel(
            self.spark, [partial(self.__getitem__, name) for name in names]
        )
        return dict(zip(names, dfs, strict=True))

    def credit_tables(self) -> dict[str, DataFrame]:
        """Load the application and history tables in parallel and return them keyed by name."""
        return self._open(CREDIT_TABLES)

    def applications(self) -> DataFrame:
        """Return the union of training and scoring applications. Scoring rows have a null target."""
        combined = union_by_name(self[table] for table in APPLICATION_TABLES)
        other_columns = [
            name for name in combined.columns if name not in (APPLICANT_ID, TARGET)
        ]
        return combined.selectExpr(
            APPLICANT_ID, TARGET, *map(quote_identifier, other_columns)
        )

    def labelled(self) -> DataFrame:
        """Return the training applications with a non-null target."""
        return self["application_train"].filter(IS_LABELLED)

    def signature(self, tables: Iterable[str]) -> list[str]:
        """Return a fingerprint of each table's files so that a resumed run can detect changed inputs."""
        return [files.signature(self.spark, self.path_of(table)) for table in tables]
