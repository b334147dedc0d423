"""Input CSV files stored as a table of raw records: ``(file_name, line_no, line_text)``.

Line 1 of each file is its header. Records are parsed in the JVM without a shuffle; only headers
move between executors, so one very large file costs no more than many small ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.fields import (
    BYTE_ORDER_MARK,
    join_fields,
    infer_narrowest_type,
    parse_field,
    split_fields,
    token_to_null,
    strip_byte_order_mark,
)
from riskweave.functions.scalars import array_literal, sql_literal, quote_identifier
from riskweave.operators.joins import join_lookup


def _parse_headers(lines: DataFrame) -> DataFrame:
    header_lines = lines.filter("line_no = 1").withColumn(
        "line_text", F.expr(strip_byte_order_mark("line_text"))
    )
    return header_lines.selectExpr("file_name", f"{split_fields('line_text')} AS names")


def _split_records(lines: DataFrame) -> DataFrame:
    return lines.filter("line_no > 1 AND line_text != ''").withColumn(
        "fields", F.expr(split_fields("line_text"))
    )


def parse_records(lines: DataFrame, schema: Mapping[str, str], key: str) -> DataFrame:
    """Parse and validate records against ``schema`` (name to type), matching headers case-insensitively.

    Returns the raw columns, a ``verdict`` and the typed columns, which are null unless the
    verdict is ``ok``. The failure values are ``field_count``, ``bad_number`` and ``no_id``.
    """
    expected_names = array_literal([name.lower() for name in schema], "STRING")
    layouts = _parse_headers(lines).selectExpr(
        "file_name",
        "size(names) AS n_fields",
        f"transform({expected_names}, name -> int(array_position(transform(names, n -> lower(n)), name)) - 1) AS places",
    )
    raw_columns = ["file_name", "line_no", "line_text"]
    aligned_df = join_lookup(_split_records(lines), layouts, ["file_name"]).selectExpr(
        *raw_columns,
        "size(fields) = n_fields AS _complete",
        f"transform(places, place -> {token_to_null('get(fields, place)')}) AS _texts",
    )
    columns = [quote_identifier(name) for name in schema]
    typed_df = aligned_df.selectExpr(
        "*",
        *(
            f"{parse_field(f'_texts[{i}]', dtype)} AS {columns[i]}"
            for i, dtype in enumerate(schema.values())
        ),
    )
    parse_failed = " OR ".join(
        f"_texts[{i}] IS NOT NULL AND {column} IS NULL"
        for i, column in enumerate(columns)
    )
    verdict = f"""CASE WHEN NOT _complete THEN 'field_count' WHEN {parse_failed} THEN 'bad_number'
                       WHEN {quote_identifier(key)} IS NULL THEN 'no_id' ELSE 'ok' END"""
    return typed_df.withColumn("verdict", F.expr(verdict)).selectExpr(
        *raw_columns,
        "verdict",
        *(f"IF(verdict = 'ok', {column}, NULL) AS {column}" for column in columns),
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all records whose field count matches the header."""
    headers = _parse_headers(lines)
    # Aggregate by field count first to avoid joining individual records to their header.
    cells = _split_records(lines).selectExpr(
        "file_name",
        "size(fields) AS n_fields",
        "posexplode(fields) AS (position, field)",
    )
    column_stats = (
        cells.withColumn("field", F.expr(token_to_null("field")))
        .groupBy("file_name", "n_fields", "position")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count_if(field IS NULL) AS n_null"),
            F.expr(f"{infer_narrowest_type('field')} AS inferred_type"),
        )
    )
    columns = headers.selectExpr(
        "file_name",
        "size(names) AS n_fields",
        "posexplode(names) AS (position, column_name)",
    )
    return columns.join(
        column_stats, ["file_name", "n_fields", "position"], "left"
    ).selectExpr(
        "file_name",
        "position",
        "column_name",
        "coalesce(n_records, 0) AS n_records",
        "coalesce(n_null, 0) AS n_null",
        "coalesce(inferred_type, 'double') AS inferred_type",
    )


def redelimit(
    lines: DataFrame, old_separator: str = ",", new_separator: str = ";"
) -> DataFrame:
    """Replace each record's separator, preserving field values, and return ``n_fields`` and ``new_text``."""
    bom = sql_literal(BYTE_ORDER_MARK)
    # A byte-order mark must not hide the opening quote of a header's first field.
    has_bom_before_quote = f"line_no = 1 AND startswith(line_text, {sql_literal(BYTE_ORDER_MARK + chr(34))})"
    fields = (
        lines.selectExpr(
            "*",
            f"{has_bom_before_quote} AS marked",
            "IF(marked, substr(line_text, 2), line_text) AS body",
        )
        .withColumn("fields", F.expr(split_fields("body", old_separator)))
        .withColumn(
            "fields",
            F.expr(
                f"IF(marked, transform(fields, (f, i) -> IF(i = 0, {bom} || f, f)), fields)"
            ),
        )
    )
    return fields.selectExpr(
        "file_name",
        "line_no",
        "size(fields) AS n_fields",
        f"{join_fields('fields', new_separator)} AS new_text",
    )


def write_files(lines: DataFrame, text_column: str, path: str) -> None:
    """Write records partitioned by ``file_name``. Reading the part files in name order preserves line order."""
    ordered = lines.repartitionByRange("file_name", "line_no").sortWithinPartitions(
        "file_name", "line_no"
    )
    ordered.select("file_name", text_column).write.partitionBy("file_name").text(path)
