from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from riskweave.plans.refresh import write_file_manifest, filter_by_files
from riskweave.sources.outputs import OutputStore


def test_filter_by_files_selects_listed_files_and_prunes_older_ones(spark, tmp_path):
    table_dir = tmp_path / "monthly balances"
    table_dir.mkdir()
    for month, mtime in ((1, 1000), (2, 2000), (3, 2000), (4, 3000)):
        pq.write_table(pa.table({"month": [month]}), table_dir / f"{month}.parquet")
        os.utime(table_dir / f"{month}.parquet", (mtime, mtime))
    df = spark.read.parquet(str(table_dir))
    outputs = OutputStore(spark, str(tmp_path / "out"))
    manifest = write_file_manifest(df, outputs, "files")
    assert (
        write_file_manifest(df, outputs, "files") == manifest
        and manifest.read_table("files").count() == 4
    )

    # Corrupt the oldest file so that any scan that opens it fails.
    (table_dir / "1.parquet").write_bytes(b"not Parquet")
    selected_files_df = manifest.read_table("files").filter(
        "file_path RLIKE '[24].parquet$'"
    )
    assert sorted(
        row.month for row in filter_by_files(df, selected_files_df).collect()
    ) == [2, 4]
    assert filter_by_files(df, selected_files_df.limit(0)).isEmpty()
