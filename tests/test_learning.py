from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from riskweave.learning import bins, metrics
from riskweave.learning.bins import build_quantile_sketch
from riskweave.learning.matrix import assemble_model_matrix
from riskweave.learning.splits import sample_exact, with_subsets
from riskweave.learning.trees import predict_leaf_values
from riskweave.plans import datasets
from tests.support import make_df, read_table

COLUMNS = ["signal", "telling_gap", "noise"]


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic data where default risk depends on one feature's value and another's missingness.

    The last 50 rows are unlabelled.
    """
    rng = np.random.default_rng(0)
    pdf = (
        pd.DataFrame(rng.normal(size=(2_000, 3)), columns=COLUMNS)
        .rename_axis("id")
        .reset_index()
    )
    is_missing = rng.random(len(pdf)) < 0.2
    default_prob = 1 / (1 + np.exp(3.2 - 1.5 * pdf.signal - 2 * is_missing))
    pdf["y"] = (
        (rng.random(len(pdf)) < default_prob).astype("Int64").where(pdf.id < 1_950)
    )
    pdf.loc[is_missing, "telling_gap"] = rng.choice([np.nan, np.inf], is_missing.sum())
    return make_df(
        spark,
        f"id bigint, {' double, '.join(COLUMNS)} double, y bigint",
        pdf.astype(object).replace({pd.NA: None}).values,
    )


@pytest.fixture(scope="module")
def matrix(planted):
    return assemble_model_matrix(planted, "id", "y", COLUMNS)


@pytest.fixture(scope="module")
def complete(planted):
    return assemble_model_matrix(planted, "id", "y", ["signal", "noise"])


def test_metrics_match_hand_computed_values(spark):
    scored_df = make_df(
        spark,
        "label int, score double",
        [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8), (None, 0.9), (1, None)],
    )
    resolved_metrics = [
        metrics.resolve_metric(name) for name in ("roc_auc", "average_precision", "f2")
    ]
    thresholds_df = metrics.build_threshold_table(scored_df)
    assert metrics.evaluate_metrics(
        thresholds_df, [], *resolved_metrics
    ).first() == pytest.approx((2, 2, 0.75, 5 / 6, 5 / 9))
    assert metrics.choose_threshold(thresholds_df) == {
        "threshold": 0.8,
        "recall": 0.5,
        "specificity": 1,
    }


def test_holdouts_and_samples_have_exact_sizes(spark):
    df = spark.range(100).selectExpr(
        "id", "CASE WHEN id < 14 THEN 1 WHEN id < 94 THEN 0 END AS y"
    )
    subset_counts = (
        with_subsets(df, "id", "y", 0.2, seed=1)
        .groupBy("subset", "y")
        .count()
        .collect()
    )
    assert set(subset_counts) == {
        ("holdout", 1, 2),
        ("train", 1, 12),
        ("holdout", 0, 16),
        ("train", 0, 64),
        ("score", None, 6),
    }
    assert [
        row.sample_no
        for row in sample_exact(df, "id", 0.29, seed=1).orderBy("id").collect()
    ] == list(range(1, 30))


def test_unlabelled_sample_depends_on_seed(spark, awkward_dir):
    train_pdf, test_pdf = (
        read_table(awkward_dir, f"application_{split}") for split in ("train", "test")
    )
    unlabelled_ids = {
        *train_pdf.sk_id_curr[train_pdf.target.isna()],
        *test_pdf.sk_id_curr,
    }
    sample_a, sample_b = (
        {
            r.sk_id_curr
            for r in datasets.sample_unlabelled(spark, awkward_dir, seed=s).collect()
        }
        for s in (1, 2)
    )
    assert len(sample_a) == len(sample_b) == len(unlabelled_ids) // 4
    assert (
        sample_a | sample_b <= unlabelled_ids
        and len(sample_a & sample_b) < len(sample_a) / 2
    )


def test_quantile_sketch_isolates_heavy_hitters_and_preserves_total_weight():
    values = np.concatenate(
        [np.zeros(9_000), np.full(5_000, 2.0), np.linspace(-1, 3, 1_000), [np.nan] * 7]
    )
    upper_bounds, weights = build_quantile_sketch(values, np.ones(len(values)), 30)
    assert len(upper_bounds) <= 31 and weights.sum() == len(values) and weights[-1] == 7
    assert (
        weights[upper_bounds == 0] == 9_000
        and weights[upper_bounds == 2] == 5_000
        and np.sort(weights)[-3] < 45
    )


def test_sketches_from_many_tasks_are_merged_hierarchically(spark, monkeypatch):
    monkeypatch.setattr(bins, "_SUMMARIES_AT_ONCE", 3)
    df = spark.range(0, 30_000, 1, 12).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id / 300) AS x", "0 AS y"
    )
    feature_bins = bins.FeatureBins.fit(
        assemble_model_matrix(df, "id", "y", ["x"]), n_tasks=12
    )
    assert feature_bins.commonest == [0] and feature_bins.cuts[0] == pytest.approx(
        np.linspace(0, 100, 31)[1:], abs=0.5
    )
