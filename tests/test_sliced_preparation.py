from __future__ import annotations

import pytest

from riskweave.operators import missing, tallies
from riskweave.runtime import materialize


@pytest.fixture
def table(spark, monkeypatch):
    monkeypatch.setattr(tallies, "SLICE_ROWS", 300)
    return spark.range(0, 1_000, 1, 3).selectExpr(
        "id % 2 AS label",
        "IF(id % 5 = 0, NULL, exp(id / 80)) AS skewed",
        "IF(id < 100, NULL, id + 0D) AS even",
    )


def test_profile_missing_materializes_one_row_per_slice_not_per_value(
    table, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        missing,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    profile, _ = missing.profile_missing(table, ["skewed", "even"], "label")
    actual = [
        (c.nan_nb, c.nan_minclass_rate, c.nunique, c.recommended_strategy)
        for c in profile
    ]
    assert actual == [(200, 50, 800, "median"), (100, 50, 900, "mean")]
    assert sum(df.count() for df in materialized_dfs) <= 8
