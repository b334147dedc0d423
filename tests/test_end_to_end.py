"""End-to-end tests of long-running jobs. They share an output directory to reuse completed stages."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from riskweave.operators.anova import one_way_anova_tests
from riskweave.operators.contingency import chi_square_tests
from riskweave.plans import analysis, datasets
from riskweave.sources.outputs import OutputStore
from tests.support import read_table


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> OutputStore:
    return OutputStore(spark, str(tmp_path_factory.mktemp("outputs")))


@pytest.fixture(scope="module")
def large_outputs(spark, tmp_path_factory) -> OutputStore:
    return OutputStore(spark, str(tmp_path_factory.mktemp("large_outputs")))


def find_balance_threshold(predictions: pd.DataFrame) -> float:
    label_counts = pd.crosstab(predictions.target_prob, predictions.target).iloc[::-1]
    is_roc_vertex = (label_counts != label_counts.shift(-1)).any(axis=1) | (
        label_counts.index == label_counts.index[0]
    )
    roc_points = (label_counts.cumsum() / label_counts.sum())[is_roc_vertex]
    return min(
        roc_points.index[roc_points[1] < 1 - roc_points[0]],
        default=label_counts.index[0] + 1,
    )


def test_unknown_mode_fails_fast(spark, awkward_dir):
    with pytest.raises(ValueError, match="unknown mode"):
        datasets.model_ready_dataset(spark, awkward_dir, mode="guess")


def test_feature_pair_analysis_writes_report_for_selected_pair(
    spark, awkward_dir, outputs
):
    expected_reports = {
        ("target", "code_gender"): ("cat_cat", "contingency"),
        ("pos_count", "target"): ("cat_num", "anova"),
        ("payment_rate", "buro_status_nan_mean_mean"): ("num_num", "histograms"),
    }
    for pair, (pair_type, report_name) in expected_reports.items():
        (summary,) = analysis.feature_pair_analysis(
            spark, awkward_dir, outputs.root, pair=pair
        ).collect()
        assert (
            summary[:3] == (*sorted(pair), pair_type)
            and outputs.latest("feature_pair").read_table(report_name).count() >= 2
        )
    for pair in (
        ["target"],
        ["target", "target"],
        ["target", "sk_id_curr"],
        ["target", "pos_count", "cc_count"],
    ):
        with pytest.raises(ValueError, match="exactly two different features"):
            analysis.feature_pair_analysis(spark, awkward_dir, outputs.root, pair=pair)
