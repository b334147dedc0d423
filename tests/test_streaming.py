from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from riskweave.streaming import scoring, scoring_sql
from tests.support import assert_same_rows, run_sql, write_table


class StreamingInput:
    """An input directory where one table arrives incrementally in three files and the others are static."""

    def __init__(self, source: str, input_dir: Path, table_name: str):
        self.folder = input_dir
        self.table = table_name
        self.rows = pq.read_table(f"{source}/{table_name}.parquet")
        input_dir.mkdir()
        for path in Path(source).iterdir():
            if path.stem != table_name:
                (input_dir / path.name).symlink_to(path)

    def land(self, *parts: int) -> str:
        for part in parts:
            write_table(self.folder, self.table, self.rows[part::3], f"part-{part}")
        return str(self.folder)


def inject_failure_after(monkeypatch, target_class: type, method_name: str) -> None:
    """Fail the stream once, after a micro-batch is written but before Spark commits it to the checkpoint."""
    original_write = getattr(target_class, method_name)

    def write_then_fail(*args):
        original_write(*args)
        monkeypatch.setattr(target_class, method_name, original_write)
        raise InterruptedError

    monkeypatch.setattr(target_class, method_name, write_then_fail)


def test_intake_scores_are_written_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path
):
    streaming_input = StreamingInput(awkward_dir, tmp_path / "in", "application_test")
    for parts in ([0], [1, 2], []):
        scores_df = scoring.stream_score_applications(
            spark,
            streaming_input.land(*parts),
            str(tmp_path / "out"),
            files_per_batch=1,
        )
    assert_same_rows(scores_df, run_sql(awkward_dir, scoring_sql.INTAKE_SCORES))


def test_single_file_can_be_streamed(spark, tiny_dir):
    assert_same_rows(
        scoring.stream_score_applications(spark, tiny_dir),
        run_sql(tiny_dir, scoring_sql.INTAKE_SCORES),
    )
