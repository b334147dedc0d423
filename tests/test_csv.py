from __future__ import annotations

import csv
import math
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from riskweave.plans import features, features_sql, ingest
from riskweave.sources import records
from riskweave.sources.delimited import read_csv, read_exported_csv, write_csv
from riskweave.sources.outputs import OutputStore
from tests.support import assert_same_rows, make_df, read_table, run_sql

LINE_SCHEMA = "file_name string, line_no bigint, line_text string"


def make_edge_case_strings(count: int) -> list[str]:
    # Build synthetic strings from characters that commonly break CSV parsers.
    rng = random.Random(1)
    tokens = [
        '"',
        '""',
        ";",
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "é",
        "NA",
        "\0",
        "\N{BYTE ORDER MARK}",
    ]
    return tokens + [
        "".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(count)
    ]


def test_export_round_trips_strings_and_numbers(spark, tmp_path):
    numbers = [
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
        2e23,
        math.inf,
        -math.inf,
        None,
    ]
    rows = [
        (text, n, numbers[n % len(numbers)], text)
        for n, text in enumerate(make_edge_case_strings(600))
    ]
    df = make_df(spark, 'first string, n bigint, x double, `odd; "name"` string', rows)
    write_csv(df, str(tmp_path / "out"))
    reloaded_df = read_exported_csv(spark, str(tmp_path / "out"), df.schema)
    assert [tuple(row) for row in reloaded_df.orderBy("n").collect()] == rows


def test_export_serializes_missing_values_and_infinities(spark, tmp_path):
    df = make_df(
        spark, "n bigint, t string, x double", [(1, "", math.nan), (2, None, -math.inf)]
    )
    write_csv(df.coalesce(1), str(tmp_path / "out"))
    assert next((tmp_path / "out").glob("*.csv")).read_text() == "n;t;x\n1;;\n2;;-inf\n"


def test_read_csv_infers_schema_from_all_values(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text(
        '\N{BYTE ORDER MARK}id;gap;x;word\n1;1;inf;1\n2;NA;1e2;2\n3;3;null;"3;"\n'
    )
    df = read_csv(spark, str(path), separator=";")
    assert df.dtypes == [
        ("id", "bigint"),
        ("gap", "double"),
        ("x", "double"),
        ("word", "string"),
    ]
    assert df.collect() == [
        (1, 1.0, math.inf, "1"),
        (2, None, 100.0, "2"),
        (3, 3.0, None, "3;"),
    ]
    assert read_csv(spark, str(path), separator=";", max_rows=2).count() == 2


def test_rejects_files_with_mismatched_header_order(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path))


def test_jobs_accept_csv_input_directory(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/pos_cash_balance.parquet")
    with open(tmp_path / "POS_CASH_balance.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [
                [name.upper() for name in table.column_names],
                *(r.values() for r in table.to_pylist()),
            ]
        )
    features_df = features.pos_features(spark, str(tmp_path))
    assert dict(features_df.dtypes)["sk_id_curr"] == "bigint"
    assert_same_rows(features_df, run_sql(small_dir, features_sql.POS_FEATURES))


def test_redelimit_preserves_field_values(spark):
    texts = make_edge_case_strings(300)
    original_rows = [texts[start : start + 3] for start in range(len(texts) - 2)]
    lines = [
        (
            "a.csv",
            n + 2,
            ",".join('"' + field.replace('"', '""') + '"' for field in fields),
        )
        for n, fields in enumerate(original_rows)
    ]
    converted = (
        records.redelimit(make_df(spark, LINE_SCHEMA, lines))
        .orderBy("line_no")
        .collect()
    )
    assert [
        next(csv.reader([row.new_text], delimiter=";")) for row in converted
    ] == original_rows


def test_redelimit_parses_quoted_field_after_bom(spark):
    header = make_df(spark, LINE_SCHEMA, [("a.csv", 1, '\N{BYTE ORDER MARK}"a,b","c"')])
    assert records.redelimit(header).first()[2:] == (2, "\N{BYTE ORDER MARK}a,b;c")


def test_redelimit_preserves_line_order_and_reports_rejected_files(
    spark, small_dir, tmp_path
):
    converted = ingest.csv_redelimit(spark, small_dir, str(tmp_path)).toPandas()
    latest_version = OutputStore(spark, str(tmp_path)).latest("redelimited")
    for name, lines in converted.sort_values("line_no").groupby("file_name"):
        part_files = sorted(
            Path(latest_version.path_of(f"files/file_name={name}")).glob("part-*")
        )
        assert b"".join(part.read_bytes() for part in part_files).decode() == "".join(
            lines.new_text + "\n"
        )
    rejected_files = set(read_table(small_dir, "application_csv").file_name) - set(
        converted.file_name
    )
    assert (
        rejected_files
        and {row.file_name for row in latest_version.read_table("refused").collect()}
        == rejected_files
    )


def test_ingestion_is_idempotent(spark, small_dir, tmp_path):
    for _ in range(2):
        statuses = (
            ingest.application_csv_ingest(spark, small_dir, str(tmp_path))
            .toPandas()
            .verdict
        )
    latest_version = OutputStore(spark, str(tmp_path)).latest("delivered_applications")
    quarantine_df = latest_version.read_table("quarantine")
    assert latest_version.read_table("rows").count() == (statuses == "ok").sum()
    assert quarantine_df.count() == (statuses != "ok").sum() > 0
    assert quarantine_df.columns == ["file_name", "line_no", "line_text", "verdict"]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="pos_cash_balance"):
        features.pos_features(spark, str(tmp_path))


@pytest.mark.parametrize("separator", [",", ";"])
def test_multiline_csv_and_parquet_produce_same_features(
    spark, small_dir, tmp_path, separator
):
    pdf = read_table(small_dir, "pos_cash_balance")
    pdf.loc[::7, "name_contract_status"] = 'late,\n-3;"really",\r\n1'
    pdf.to_csv(tmp_path / "pos_cash_balance.csv", sep=separator, index=False)
    assert_same_rows(
        features.pos_features(spark, str(tmp_path)),
        run_sql(small_dir, features_sql.POS_FEATURES),
    )


@pytest.mark.parametrize("record", ["3", "3,4,5", '"3,4'])
def test_rejects_record_with_wrong_field_count(spark, tmp_path, record):
    (tmp_path / "in.csv").write_text(f"a,b\n1,2\n{record}\n6,7\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv(spark, str(tmp_path))


@pytest.fixture
def tiny_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "3000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    ("encoding", "line_end"), [("utf-8", "\r\n"), ("iso-8859-1", "\n")]
)
def test_reads_multiline_csv_across_multiple_partitions(
    spark, tmp_path, tiny_splits, encoding, line_end
):
    texts = [
        f"<{text}>"
        for text in make_edge_case_strings(2_000)
        if "\N{BYTE ORDER MARK}" not in text
    ]
    texts[700] = '9,"a field that looks like records"\n\n' * 400
    rows = [(n, text, texts[-n]) for n, text in enumerate(texts)]
    for name, file_rows in (("one.csv", rows[:1_900]), ("two.csv", rows[1_900:])):
        with open(
            tmp_path / name,
            "w",
            newline="",
            encoding=encoding.replace("utf-8", "utf-8-sig"),
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [(), ("n", "the\nnote", "last"), *file_rows, ()]
            )
    df = read_csv(spark, str(tmp_path), separator=",", encoding=encoding)
    assert df.dtypes == [("n", "bigint"), ("the\nnote", "string"), ("last", "string")]
    assert sorted(map(tuple, df.collect())) == rows
    assert df.selectExpr("spark_partition_id()").distinct().count() > 10


@pytest.mark.parametrize(
    ("other", "complaint"),
    [
        ('a,b\n1,"open\n', "never closed"),
        ("b,a\n1,2\n", "same header"),
        ("a,b\n1,2,3\n", "MALFORMED"),
    ],
)
def test_rejects_malformed_multiline_csv(spark, tmp_path, other, complaint):
    (tmp_path / "good.csv").write_text('a,b\n1,"two\nlines"\n')
    (tmp_path / "other.csv").write_text(other)
    with pytest.raises(Exception, match=complaint):
        read_csv(spark, str(tmp_path))


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path):
    (tmp_path / "in.csv").write_text('a,b\n1,5" nail\n2,x\n')
    assert read_csv(spark, str(tmp_path)).collect() == [(1, '5" nail'), (2, "x")]
