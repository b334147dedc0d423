from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from riskweave.operators.scaling import (
    fit_robust_scalers,
    fit_standard_scalers,
    build_range_scalers,
    transform_columns,
)
from riskweave.plans import features_sql, normalization, normalization_sql
from riskweave.plans.common_sql import APPLICATION_DOUBLES, APPLICATION_STRINGS
from tests.support import make_df, read_table, run_sql, standardize_rows


@pytest.fixture(scope="module")
def applications(awkward_dir) -> pd.DataFrame:
    tables = (
        read_table(awkward_dir, name)
        for name in ("application_train", "application_test")
    )
    return pd.concat(tables).set_index("sk_id_curr")


@pytest.fixture(scope="module")
def profile(awkward_dir) -> pd.DataFrame:
    return (
        run_sql(awkward_dir, normalization_sql.DISTRIBUTION_PROFILE)
        .to_pandas()
        .set_index("feature")
    )


def skewness(values: pd.Series) -> float:
    centred = values - values.mean()
    return (centred**3).mean() / (centred**2).mean() ** 1.5


def log_transform(values: pd.Series, right_skewed: bool, eps: float) -> pd.Series:
    return np.log(
        ((values - values.min() if right_skewed else values.max() - values) + eps) / eps
    )


def explained_variance_ratios(points: np.ndarray) -> np.ndarray:
    variances = np.linalg.svd(points - points.mean(axis=0), compute_uv=False) ** 2
    ratios = variances / variances.sum()
    return ratios[: np.argmax(ratios.cumsum() > 0.95) + 1]


def test_scalers_only_centre_columns_with_zero_spread(spark):
    df = make_df(
        spark,
        "rare double, same double, empty double",
        [(0.0, 0.1, None)] * 6 + [(9.0, 0.1, None)],
    )
    assert transform_columns(df, fit_robust_scalers(df, df.columns)).collect()[-1] == (
        9.0,
        0.0,
        None,
    )
    assert transform_columns(df, fit_standard_scalers(df, df.columns)).collect()[-1][
        1:
    ] == (0.0, None)


def test_outlier_ranges_are_scaled_to_iqr_bounds():
    scalers = build_range_scalers(
        dict(
            zip(
                "abcdefghi",
                [0.0, 1.0, 9.0, 10.0, 10.0, 10.0, 11.0, 12.0, 28.0],
                strict=True,
            )
        )
    )
    assert [(s.verdict, s.ampl_coef) for s in scalers if s.verdict != "ok"] == [
        ("low", 1),
        ("low", 6),
        ("high", 0.5),
    ]


def test_skew_correction_matches_grid_search(spark, awkward_dir, applications, profile):
    actual = normalization.skew_correct(spark, awkward_dir).collect()
    is_labelled = applications.target.notna()
    assert {row.feature for row in actual} == set(profile.index[profile.skew_treatment])
    assert (
        {row.converged for row in actual}
        == {row.right_skewed for row in actual}
        == {True, False}
    )
    for row in actual:
        values = applications[row.feature]
        min_abs_skew = min(
            abs(skewness(log_transform(values, row.right_skewed, eps)[is_labelled]))
            for eps in np.geomspace(1e-20, 1e8, 400)
        )
        assert (row.data_min, row.data_max) == (values.min(), values.max())
        assert row.skew_before == pytest.approx(skewness(values[is_labelled]))
        assert row.skew_after == pytest.approx(
            skewness(log_transform(values, row.right_skewed, row.eps)[is_labelled])
        )
        assert row.converged == (min_abs_skew <= 0.1)
        assert abs(row.skew_after) <= (0.1 if row.converged else min_abs_skew + 0.01)


def test_normalization_matches_pandas_reference(
    spark, awkward_dir, applications, profile
):
    actual = (
        normalization.normalize_features(spark, awkward_dir)
        .toPandas()
        .set_index("feature")
    )
    assert set(actual.index) == set(profile.index[profile["nunique"] > 1])
    is_labelled = applications.target.notna()
    scaled = {}
    for name, params in actual.iterrows():
        values = (
            log_transform(applications[name], profile.skewness[name] > 0, params.eps)
            if params.unskewed
            else applications[name]
        )
        q1, median, q3 = values[is_labelled].quantile([0.25, 0.5, 0.75])
        mean_and_std = values[is_labelled].mean(), values[is_labelled].std(ddof=0)
        assert params.scaler == profile.scaler[name]
        assert (params.center, params.spread) == pytest.approx(
            mean_and_std if profile.gauss[name] else (median, q3 - q1 or 1)
        )
        scaled[name] = (values - params.center) / params.spread
    scaled = pd.DataFrame(scaled)
    ranges = scaled[is_labelled].max() - scaled[is_labelled].min()
    q1, q3 = ranges.quantile([0.25, 0.75])
    factors = ranges.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)) / ranges
    expected = pd.concat(
        [factors, scaled.min() * factors, scaled.max() * factors], axis=1
    )
    np.testing.assert_allclose(
        actual[["ampl_coef", "out_min", "out_max"]], expected, rtol=1e-9
    )


def test_denormalize_restores_original_values(spark, awkward_dir, applications):
    restored = (
        normalization.denormalize(spark, awkward_dir)
        .toPandas()
        .pivot(index="sk_id_curr", columns="feature", values="restored")
    )
    np.testing.assert_allclose(
        restored, applications.sort_index()[restored.columns].round(8), rtol=1e-13
    )


def test_pca_scores_match_svd(spark, awkward_dir, applications):
    labelled_pdf = applications[applications.target.notna()]
    indicators = pd.get_dummies(labelled_pdf[APPLICATION_STRINGS], dtype=float)
    weighted = (indicators - indicators.mean()) / np.sqrt(indicators.mean())
    points = np.hstack(
        [
            standardize_rows(
                labelled_pdf[APPLICATION_DOUBLES], labelled_pdf[APPLICATION_DOUBLES]
            ),
            weighted,
        ]
    )
    ratios = explained_variance_ratios(points)
    expected = points @ np.linalg.svd(points, full_matrices=False).Vh[: len(ratios)].T

    actual = (
        normalization.pca_reduce(spark, awkward_dir)
        .toPandas()
        .set_index("sk_id_curr")
        .loc[labelled_pdf.index]
    )
    assert set(actual.n_components) == {len(ratios)}
    np.testing.assert_allclose(actual.explained, ratios.sum())
    np.testing.assert_allclose(
        np.abs(np.stack(actual.scores)), np.abs(expected), atol=1e-7
    )
    np.testing.assert_allclose(actual.score_norm, np.linalg.norm(expected, axis=1))


def test_feature_table_explained_variance_matches_svd(spark, awkward_dir):
    features_pdf = run_sql(awkward_dir, features_sql.FEATURE_TABLE).to_pandas()
    labelled_pdf = features_pdf[features_pdf.target.notna()][
        features_sql.FEATURE_DOUBLES
    ]
    actual = normalization.feature_table_pca_variance(spark, awkward_dir).toPandas()
    np.testing.assert_allclose(
        actual.cumulative,
        explained_variance_ratios(
            standardize_rows(labelled_pdf, labelled_pdf)
        ).cumsum(),
        rtol=1e-9,
    )
