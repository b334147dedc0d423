from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from riskweave.learning.trees import Ensemble
from riskweave.plans import dashboard, scoring, scoring_sql
from riskweave.sources.outputs import OutputStore
from riskweave.sources.tables import InputTables
from tests.support import assert_same_rows, read_table, run_sql


def tree_value_by_subset(
    nodes, row: pd.Series, feature_masks: dict[str, np.ndarray], node_index: int = 0
):
    """Compute a tree's expected output for one row, vectorized over all subsets of known features."""
    node = nodes[int(node_index)]
    if node["feature"] is None:
        return node["leaf_value"]
    left, right = (
        tree_value_by_subset(nodes, row, feature_masks, node[side])
        for side in ("left_child", "right_child")
    )
    x = row[node["feature"]]
    left_weight = nodes[int(node["left_child"])]["cover"] / node["cover"]
    follows_left = node["missing_left"] if pd.isna(x) else x <= node["threshold"]
    return np.where(
        feature_masks[node["feature"]],
        left if follows_left else right,
        left_weight * left + (1 - left_weight) * right,
    )


@pytest.fixture(scope="module")
def attributions(spark, awkward_dir) -> pd.DataFrame:
    return scoring.tree_attributions(spark, awkward_dir).toPandas()


def test_attributions_match_brute_force_shapley_values(awkward_dir, attributions):
    trees = read_table(awkward_dir, "model_trees").query("model_name == 'intake'")
    applications = read_table(awkward_dir, "application_test").set_index("sk_id_curr")
    features = sorted(set(attributions.feature))
    subsets = np.arange(2 ** len(features))
    feature_masks = {name: subsets >> bit & 1 == 1 for bit, name in enumerate(features)}
    weights = np.array(
        [
            1 / (len(features) * math.comb(len(features) - 1, size))
            for size in range(len(features))
        ]
    )
    assert len(attributions) == len(applications) * len(features)

    for applicant_id, row in applications.head(25).iterrows():
        subset_values = (
            sum(
                tree_value_by_subset(nodes, row, feature_masks) for nodes in trees.nodes
            )
            / trees.fold.nunique()
        )
        actual = attributions[attributions.sk_id_curr == applicant_id].set_index(
            "feature"
        )
        np.testing.assert_array_equal(actual.value, row[actual.index].astype(float))
        for bit, name in enumerate(features):
            without_feature = subsets[~feature_masks[name]]
            shapley = weights[np.bitwise_count(without_feature)] @ (
                subset_values[without_feature + 2**bit] - subset_values[without_feature]
            )
            assert tuple(actual.loc[name, "attribution":]) == pytest.approx(
                (shapley, subset_values[0], subset_values[-1]), abs=1e-10
            )


def test_impact_ranks_features_by_mean_absolute_attribution(
    spark, awkward_dir, attributions
):
    impacts = (
        attributions.attribution.abs().groupby(attributions.feature).mean().nlargest(10)
    )
    actual = (
        scoring.attribution_impact(spark, awkward_dir).orderBy("impact_rank").collect()
    )
    assert [row.feature for row in actual] == list(impacts.index)
    for row in actual:
        feature_rows = attributions[attributions.feature == row.feature]
        assert row[2:] == pytest.approx(
            (
                impacts[row.feature],
                feature_rows.value.count(),
                np.sign(feature_rows.value.corr(feature_rows.attribution)),
            )
        )


def test_missing_model_or_feature_columns_raise(spark, tiny_dir):
    tables = InputTables(spark, tiny_dir)
    with pytest.raises(ValueError, match="0 nodes"):
        Ensemble.load(tables["model_trees"], "retired")
    with pytest.raises(ValueError, match="instal_dpd_mean"):
        Ensemble.load(tables["model_trees"], "full").score(
            tables["application_test"], 0.5
        )


def test_dashboard_contains_batch_scores_and_attributions(spark, awkward_dir, tmp_path):
    dashboard_df = dashboard.applicant_dashboard_extract(
        spark, awkward_dir, str(tmp_path)
    )
    unlabelled_df = dashboard_df.where("target IS NULL").select(
        "sk_id_curr", "target_prob", "predicted"
    )
    assert_same_rows(unlabelled_df, run_sql(awkward_dir, scoring_sql.SCORE_BATCH))

    latest_version = OutputStore(spark, str(tmp_path)).latest("dashboard")
    applicants = dashboard_df.toPandas().set_index("sk_id_curr").sort_index()
    shap_values = (
        latest_version.read_table("attributions")
        .toPandas()
        .pivot(index="sk_id_curr", columns="feature", values="attribution")
    )
    np.testing.assert_allclose(
        applicants.base_value + shap_values.sum(axis=1), applicants.margin
    )
    np.testing.assert_allclose(
        applicants.reason_1_attribution.abs(), shap_values.abs().max(axis=1)
    )
    assert applicants.sort_values("risk_rank").target_prob.is_monotonic_decreasing
    assert {
        row.feature
        for row in latest_version.read_table("dictionary").where("in_model").collect()
    } == set(shap_values.columns)
    for view in ("number_by_number", "category_by_number", "category_by_category"):
        assert not latest_version.read_table(view).isEmpty()
    boxplot_stats = latest_version.read_table("score_by_category").toPandas()
    assert set(boxplot_stats.groupby("column_name").n.sum()) == {len(applicants)}
