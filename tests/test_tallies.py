from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from riskweave.operators import tallies


@pytest.fixture
def table(spark, monkeypatch):
    monkeypatch.setattr(tallies, "SLICE_ROWS", 150)
    elements_sql = "id / 1000, IF(id % 3 = 0, NULL, pmod(hash(id), 7) / 7), IF(id < 990, 0.5D, double('inf')), double(NULL)"
    label_sql = "int(pmod(hash(id, 1), 1000) < id)"
    return spark.range(0, 1_000, 1, 3).selectExpr(
        f"array({elements_sql}) AS probabilities", f"{label_sql} AS label"
    )


def test_quantiles_are_exact_across_slices(table):
    quantile_levels = [0, 0.25, 0.5, 0.9, 1]
    columns = np.array([row.probabilities for row in table.collect()], float).T
    actual = tallies.quantiles_from_counts(
        tallies.compute_value_counts(table, F.col("probabilities"), 1_000),
        quantile_levels,
    )
    expected = (
        np.quantile(column[np.isfinite(column)], quantile_levels)
        for column in columns[:3]
    )
    assert actual == dict(enumerate(map(pytest.approx, expected)))
