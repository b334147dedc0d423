from __future__ import annotations

import pytest

from riskweave.learning import neighbours, resample
from riskweave.learning.matrix import assemble_model_matrix
from riskweave.runtime import materialize


@pytest.mark.parametrize("sampling", list(resample.CLEANING_METHODS))
def test_resampling_avoids_broadcast_joins(spark, monkeypatch, capsys, sampling):
    def materialize_and_explain(df):
        materialized_df = materialize(df)
        df.explain()
        return materialized_df

    for module in (neighbours, resample):
        monkeypatch.setattr(module, "materialize", materialize_and_explain)
    input_df = spark.range(1_300).selectExpr(
        "id", "int(id < 130) AS y", "hash(id) / 1e9 AS a", "hash(id, 1) / 1e9 AS b"
    )
    resampled_df = resample.resample(
        assemble_model_matrix(input_df, "id", "y", ["a", "b"]), sampling, seed=1
    )
    plans = capsys.readouterr().out
    assert "isFinalPlan=true" in plans and "Broadcast" not in plans
    class_counts = dict(resampled_df.groupBy("label").count().collect())
    assert 0 < class_counts[0] < class_counts[1] == 1_170
