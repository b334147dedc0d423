from __future__ import annotations

from riskweave.learning.metrics import build_threshold_table


def test_threshold_table_joins_running_totals_without_broadcast(spark, capsys):
    thresholds_df = build_threshold_table(
        spark.range(100).selectExpr("id % 2 AS label", "id / 100 AS score")
    )
    thresholds_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert [
        row.tp + row.fp for row in thresholds_df.orderBy("threshold").collect()
    ] == list(range(100, 0, -1))
