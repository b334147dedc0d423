from __future__ import annotations

from riskweave.learning import resample
from riskweave.runtime import materialize


def test_oversample_avoids_broadcast_in_minority_neighbour_joins(
    spark, monkeypatch, capsys
):
    materialized_dfs = []
    monkeypatch.setattr(
        resample,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    points_df = spark.range(60).selectExpr(
        "id AS row_id", "int(id < 10) AS label", "array_repeat(id + 0D, 200) AS point"
    )
    assert resample.oversample(points_df, seed=1).points.count() == 100
    materialized_dfs[-1].explain()
    row_id_joins = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join [" in line and "row_id" in line
    ]
    assert "Broadcast" not in row_id_joins[0] + row_id_joins[1]
