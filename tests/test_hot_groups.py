"""Tests for data skew handling that force the large-group code paths on small datasets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskweave.operators import joins, quantiles
from riskweave.operators.ranks import (
    with_prefix_aggregates,
    with_random_rank,
    with_rank,
)
from tests.support import make_df, get_executed_plan


@pytest.fixture(scope="module")
def groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(0)
    return {
        "hot": rng.lognormal(size=30_001),
        "narrow": 1e9 + rng.normal(size=4_002),
        "mostly zero": np.where(rng.random(9_000) < 0.74, 0.0, rng.normal(size=9_000)),
        "two halves": np.repeat([-1.0, 5.0], 3_000),
        "small": np.array([1.0, 2.0, 3.0, 10.0]),
        "single": np.array([7.0]),
    }


@pytest.mark.parametrize("limit", [10, 10**6])
@pytest.mark.parametrize("counted", [False, True])
def test_quantiles_are_exact_above_and_below_task_size_limit(
    spark, monkeypatch, groups, limit, counted
):
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_TASK", limit)
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    df = make_df(spark, "name string, value double", [*rows, ("empty", None)])
    probabilities = {"low": 0.0, **quantiles.QUARTILES, "high": 1.0}
    if counted:
        df = df.groupBy("name", "value").count()
    actual = quantiles.exact_quantiles(
        df, ["name"], probabilities, weight="count" if counted else None
    )
    expected = {
        name: pytest.approx(np.quantile(v, list(probabilities.values())), rel=1e-14)
        for name, v in groups.items()
    }
    assert {
        name: quantile_values for name, *quantile_values in actual.collect()
    } == expected


def test_prefix_aggregates_accumulate_across_partitions(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {"g": rng.choice(list("aaaabc"), 3_000), "at": rng.permutation(3_000)}
    )
    pdf["x"] = rng.integers(-50, 5_000, len(pdf))
    actual = with_prefix_aggregates(
        spark.createDataFrame(pdf),
        ["g"],
        [F.desc("at")],
        sums={"s": "x"},
        maxima={"m": "x"},
    )
    actual = actual.toPandas().sort_values("at", ascending=False)
    by_group = actual.groupby("g").x
    assert len(actual) == len(pdf)
    assert (actual.s_before == by_group.cumsum() - actual.x).all()
    assert (actual.s_total == by_group.transform("sum")).all()
    assert actual.m_before.equals(by_group.cummax().groupby(actual.g).shift())


def test_random_ranks_are_a_permutation_independent_of_partitioning(spark):
    def collect_ranks(df, seed):
        return dict(
            with_random_rank(df, [], "id", seed, "place")
            .select("id", "place")
            .collect()
        )

    ids_df = spark.range(500)
    baseline_ranks = collect_ranks(ids_df, 1)
    assert sorted(baseline_ranks.values()) == list(range(500))
    assert (
        collect_ranks(ids_df.repartition(5), 1)
        == baseline_ranks
        != collect_ranks(ids_df, 2)
    )


def test_global_rank_avoids_single_partition_shuffle(spark):
    ranked_df = with_rank(spark.range(80_000), [], ["id"], "place")
    rows_per_task = (
        ranked_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("n"), F.max("place"))
        .toPandas()
        .n
    )
    assert (
        "SinglePartition" not in get_executed_plan(ranked_df)
        and rows_per_task.max() < rows_per_task.sum() / 2
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_above_broadcast_threshold_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    skewed_df = spark.range(900).selectExpr(
        "id", "CASE WHEN id < 300 THEN 4 WHEN id < 890 THEN id DIV 3 END AS k"
    )
    lookup_df = spark.range(0, 400, 2).selectExpr("id AS k", "-id AS v")
    assert sorted(
        joins.join_lookup(skewed_df, lookup_df, ["k"], how).collect(),
        key=lambda row: row.id,
    ) == sorted(skewed_df.join(lookup_df, "k", how).collect(), key=lambda row: row.id)


def test_keys_are_broadcast_only_below_size_threshold(spark, monkeypatch):
    df = spark.range(10**12)
    keys_df = spark.range(10**8).where("id < 50")
    assert "BroadcastHashJoin" in get_executed_plan(
        joins.filter_by_keys([df], keys_df, "id")[0]
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 100)
    assert "BroadcastHashJoin" not in get_executed_plan(
        joins.filter_by_keys([df], keys_df, "id")[0]
    )
