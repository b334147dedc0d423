"""Lossless reading and writing of CSV files with a header row and RFC 4180 quoting."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.functions.fields import (
    has_unclosed_quote,
    infer_narrowest_type,
    parse_field,
    split_fields,
    token_to_null,
)
from riskweave.functions.scalars import INFINITY, nan_to_null, quote_identifier
from riskweave.sources.quoted_lines import read_records

EXPORT_SEPARATOR = ";"

_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame,
    path: str,
    separator: str = EXPORT_SEPARATOR,
    all_finite: bool = False,
) -> None:
    """Write one UTF-8 CSV file per partition. Nulls, NaNs and empty strings are written as empty fields.

    Infinities are written as ``inf`` and ``-inf``. Set ``all_finite`` to skip the per-value check when all
    numbers are known to be finite.
    """

    def format_column(name: str, data_type: str) -> str:
        column = quote_identifier(name)
        if data_type in ("double", "float") and not all_finite:
            as_string = f"string({nan_to_null(column)})"
            return f"CASE {column} WHEN {INFINITY} THEN 'inf' WHEN -{INFINITY} THEN '-inf' ELSE {as_string} END"
        return f"IF({column} = '', NULL, {column})" if data_type == "string" else column

    formatted = df.selectExpr(
        *(
            f"{format_column(name, dtype)} AS {quote_identifier(name)}"
            for name, dtype in df.dtypes
        )
    )
    formatted.write.options(**_CSV_OPTIONS, sep=separator, lineSep="\n").csv(path)


def read_exported_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    separator: str = EXPORT_SEPARATOR,
) -> DataFrame:
    """Read files written by :func:`write_csv`, treating only empty fields as null."""
    reader = spark.read.options(
        **_CSV_OPTIONS, sep=separator, lineSep="\n", multiLine=True, mode="FAILFAST"
    )
    return reader.csv(path, schema, positiveInf="inf", negativeInf="-inf")


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    separator: str | None = None,
    encoding: str = "UTF-8",
    multi_line: bool | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Read input CSV files, inferring each column's type from all of its values.

    Files with mismatched headers raise an error instead of being read by position, as do records with the wrong
    field count. ``separator`` defaults to a comma or a semicolon, whichever is more frequent in the header.
    ``multi_line`` allows newlines in quoted fields at the cost of materializing the input; large files are still
    read in parallel. It is enabled by default if any line has an unclosed quote. ``max_rows`` limits the result
    for trial runs.
    """
    lines = spark.read.text(path)
    if separator is None:
        unquoted_header = "".join(
            re.sub('"[^"]*"', "", row.value)
            for row in lines.filter("value != ''").take(1)
        )
        separator = max((",", EXPORT_SEPARATOR), key=unquoted_header.count)
    if multi_line is None:
        multi_line = not lines.filter(has_unclosed_quote("value", separator)).isEmpty()
    if multi_line and '"\n'.encode(encoding) == b'"\n':
        raw_df = _read_multi_line(spark, path, separator, encoding)
    else:
        reader = spark.read.options(
            **_CSV_OPTIONS,
            sep=separator,
            encoding=encoding,
            multiLine=multi_line,
            mode="FAILFAST",
        )
        raw_df = reader.csv(path, enforceSchema=False)
    fields = [token_to_null(quote_identifier(name)) for name in raw_df.columns]
    cells = raw_df.selectExpr(
        f"posexplode(array({', '.join(fields)})) AS (position, field)"
    )
    inferred_types = dict(
        cells.groupBy("position").agg(F.expr(infer_narrowest_type("field"))).collect()
    )
    typed_df = raw_df.selectExpr(
        *(
            f"{parse_field(fields[position], inferred_types.get(position, 'double'))} AS {quote_identifier(name)}"
            for position, name in enumerate(raw_df.columns)
        )
    )
    return typed_df if max_rows is None else typed_df.limit(max_rows)


def _read_multi_line(
    spark: SparkSession, path: str, separator: str, encoding: str
) -> DataFrame:
    """Read multi-line CSV files with every column as a string."""
    records = read_records(spark, path, encoding).withColumn(
        "fields", F.expr(split_fields("record", separator))
    )
    headers = records.filter("is_header").select("fields").distinct().take(2)
    if len(headers) != 1:
        raise ValueError(f"the files at {path} must have one and the same header")
    names = headers[0].fields
    error_expr = f"raise_error('MALFORMED record, which should have {len(names)} fields: ' || record)"
    validated = records.filter("NOT is_header").selectExpr(
        f"IF(size(fields) = {len(names)}, fields, {error_expr}) AS fields"
    )
    return validated.selectExpr(
        *(
            f"fields[{i}] AS {quote_identifier(name or f'_c{i}')}"
            for i, name in enumerate(names)
        )
    )
