"""Validate the hypothesis tests against textbook reference implementations run on full columns in pandas."""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from riskweave.functions.distributions import (
    chi_square_p_value,
    f_test_p_value,
    t_test_p_value,
)
from riskweave.operators import anova, contingency, welch
from riskweave.plans import analysis
from riskweave.runtime import materialize
from tests.support import make_df, read_table

GROUPED_SCHEMA = "category string, value double"


def approx_equal(expected):
    return pytest.approx(expected, rel=1e-7, abs=1e-12)


def chi_square_tables(a: pd.Series, b: pd.Series) -> tuple[pd.DataFrame, pd.DataFrame]:
    observed = pd.crosstab(a, b)
    expected = (
        np.outer(observed.sum(axis=1), observed.sum()) / observed.to_numpy().sum()
    )
    return observed, (observed - expected) ** 2 / expected


def reference_anova(categories: pd.Series, values: pd.Series) -> tuple[float, float]:
    fitted = values.groupby(categories).transform("mean")
    k = categories.nunique()
    ss_between = ((fitted - values.mean()) ** 2).sum()
    ss_within = ((values - fitted) ** 2).sum()
    return ss_between / (ss_between + ss_within), ss_between / (k - 1) / (
        ss_within / (len(values) - k)
    )


def reference_welch_test(
    a: pd.Series, b: pd.Series
) -> tuple[float, float, float] | None:
    if min(len(a), len(b)) < 2 or a.nunique() == b.nunique() == 1:
        return None
    u, v = a.var() / len(a), b.var() / len(b)
    t = (a.mean() - b.mean()) / np.sqrt(u + v)
    dof = (u + v) ** 2 / (u * u / (len(a) - 1) + v * v / (len(b) - 1))
    return t, dof, float(t_test_p_value(t, dof))


def reference_groups(categories: pd.Series, values: pd.Series) -> list[tuple]:
    eligible = [
        (name, sample)
        for name, sample in values.groupby(categories)
        if len(sample) >= 3
    ]
    ranked = sorted(eligible, key=lambda group: (-group[1].mean(), group[0]))
    groups = []
    for rank, (name, sample) in enumerate(ranked):
        similar_ranks = [
            i
            for i in range(rank)
            if (result := reference_welch_test(sample, ranked[i][1]))
            and result[2] > 0.05
        ]
        groups.append(
            (
                name,
                rank,
                len(similar_ranks),
                groups[similar_ranks[-1]][3] if similar_ranks else rank,
            )
        )
    return groups


def reference_fligner_statistic(categories: pd.Series, values: pd.Series) -> float:
    ranks = (values - values.groupby(categories).transform("median")).abs().rank()
    scores = (0.5 + ranks / (2 * (len(values) + 1))).map(NormalDist().inv_cdf)
    return (
        (scores.groupby(categories).transform("mean") - scores.mean()) ** 2
    ).sum() / scores.var()


def collect_group_rows(df) -> list:
    return (
        df.select("category", "mean_rank", "n_alike", "welch_group")
        .orderBy("mean_rank")
        .collect()
    )


@pytest.fixture(scope="module")
def previous(awkward_dir) -> pd.DataFrame:
    return read_table(awkward_dir, "previous_application")


@pytest.fixture(scope="module")
def training(awkward_dir) -> pd.DataFrame:
    return read_table(awkward_dir, "application_train")


def test_welch_and_anova_match_hand_computed_values(spark):
    df = make_df(
        spark,
        "label bigint, x double",
        [(1, 1.0), (1, 2.0), (1, 3.0), (0, 4.0), (0, 5.0), (0, 6.0)],
    )
    t_test = welch.welch_tests(df, ["x"], "label").first()
    f_test = anova.one_way_anova_tests(df, ["label"], ["x"]).first()
    assert (t_test.t_statistic, t_test.dof, t_test.p_value) == pytest.approx(
        (-3.674235, 4, 0.021312), abs=1e-6
    )
    assert (f_test.eta_squared, f_test.f_statistic, f_test.p_value) == pytest.approx(
        (0.771429, 13.5, 0.021312), abs=1e-6
    )


def test_chi_square_matches_reference_for_all_pairs(spark, awkward_dir, training):
    actual = analysis.chi_square_tests(spark, awkward_dir).collect()
    assert len(actual) == 66
    for row in actual:
        observed, terms = chi_square_tables(
            training[row.feature_a], training[row.feature_b]
        )
        chi2 = terms.to_numpy().sum()
        dof = (len(observed) - 1) * (len(observed.columns) - 1)
        assert row[2:6] == approx_equal(
            (observed.to_numpy().sum(), chi2, dof, float(chi_square_p_value(chi2, dof)))
        )


def test_contingency_report_lists_every_cell_and_margin(spark, awkward_dir, previous):
    observed, terms = chi_square_tables(
        previous.name_goods_category, previous.channel_type
    )
    rows_by_kind = dict(
        list(analysis.contingency_report(spark, awkward_dir).toPandas().groupby("kind"))
    )
    cells = rows_by_kind["cell"].pivot(index="level_a", columns="level_b")
    np.testing.assert_array_equal(cells.n, observed)
    np.testing.assert_allclose(cells.chi2_share * cells.chi2, terms)
    assert (
        rows_by_kind["a_total"].set_index("level_a").n.to_dict()
        == observed.sum(axis=1).to_dict()
    )
    assert (
        rows_by_kind["b_total"].set_index("level_b").n.to_dict()
        == observed.sum().to_dict()
    )
    assert (
        rows_by_kind["total"].n.item(),
        rows_by_kind["total"].chi2.item(),
    ) == approx_equal((observed.sum().sum(), terms.sum().sum()))


@pytest.mark.parametrize("columns", [["id"], ["id", "id"], "id", ["a", "b", "c"]])
def test_contingency_table_requires_two_distinct_columns(spark, columns):
    with pytest.raises(ValueError, match="exactly two"):
        contingency.contingency_table(spark.range(1), columns)


def test_anova_matches_reference_for_all_pairs(spark, awkward_dir, previous):
    actual = analysis.anova_all_pairs(spark, awkward_dir).collect()
    assert len(actual) == 84
    for row in actual:
        pair = previous[[row.category_column, row.value_column]].dropna()
        n, k, (eta_squared, f) = (
            len(pair),
            pair.iloc[:, 0].nunique(),
            reference_anova(pair.iloc[:, 0], pair.iloc[:, 1]),
        )
        assert row[2:7] == approx_equal(
            (n, k, eta_squared, f, float(f_test_p_value(f, k - 1, n - k)))
        )


def test_welch_matches_reference_for_all_features(spark, awkward_dir, training):
    for row in analysis.welch_test(spark, awkward_dir).collect():
        defaulted, repaid = (
            training[row.feature][training.target == label].dropna() for label in (1, 0)
        )
        assert (row.n_1, row.n_0) == (len(defaulted), len(repaid))
        expected = reference_welch_test(defaulted, repaid)
        assert (row.t_statistic, row.dof, row.p_value) == (
            approx_equal(expected) if expected else (None, None, None)
        )


def test_fligner_matches_reference_for_all_payments(spark, awkward_dir):
    payments_pdf = read_table(awkward_dir, "installments_payments").dropna(
        subset=["num_instalment_version", "amt_payment"]
    )
    actual = (
        analysis.fligner_test(spark, awkward_dir)
        .toPandas()
        .sort_values("num_instalment_version")
    )
    np.testing.assert_allclose(
        actual.fligner_statistic,
        reference_fligner_statistic(
            payments_pdf.num_instalment_version, payments_pdf.amt_payment
        ),
        rtol=1e-10,
    )
    np.testing.assert_allclose(
        actual["std"],
        payments_pdf.groupby("num_instalment_version").amt_payment.std(ddof=0),
    )


def test_welch_groups_match_reference_for_goods_categories(
    spark, awkward_dir, previous
):
    pdf = previous.dropna(subset="amt_credit")
    assert collect_group_rows(
        analysis.welch_groups(spark, awkward_dir)
    ) == reference_groups(pdf.name_goods_category, pdf.amt_credit)


def test_welch_groups_span_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(welch, "CATEGORIES_PER_BLOCK", 4)
    rng = np.random.default_rng(3)
    normal_params = [
        (c + 500 * (c // 12), rng.choice([0, 0.2, 2, 2, 2, 400])) for c in range(45)
    ]
    rows = [
        (f"c{c}", value)
        for c, params in enumerate(normal_params)
        for value in rng.normal(*params, 2 + c % 5)
    ]
    pdf = pd.DataFrame(rows, columns=["category", "value"])
    actual = welch.welch_groups(
        materialize(anova.rank_categories(make_df(spark, GROUPED_SCHEMA, rows)))
    )
    assert collect_group_rows(actual) == reference_groups(pdf.category, pdf.value)


def test_anova_report_uses_only_top_categories(spark, awkward_dir, previous):
    pdf = previous.dropna(subset="amt_credit")
    groups = reference_groups(pdf.name_goods_category, pdf.amt_credit)[:5]
    top_categories_pdf = pdf[
        pdf.name_goods_category.isin([name for name, *_ in groups])
    ]
    categories = top_categories_pdf.name_goods_category
    values = top_categories_pdf.amt_credit
    category_stats = (
        values.groupby(categories).describe().sort_values("mean", ascending=False)
    )
    slope, intercept = np.polyfit(category_stats["mean"], range(5), 1)
    overall_stats = (
        *reference_anova(categories, values),
        reference_fligner_statistic(categories, values),
        -1 / slope,
        (4 - intercept) / slope,
    )

    actual = (
        analysis.anova_report(spark, awkward_dir).toPandas().sort_values("mean_rank")
    )
    assert list(zip(actual.category, actual.welch_group, strict=True)) == [
        (group[0], group[3]) for group in groups
    ]
    np.testing.assert_allclose(
        actual[["n", "mean", "q1", "median", "q3"]],
        category_stats[["count", "mean", "25%", "50%", "75%"]],
    )
    np.testing.assert_allclose(
        actual[["eta_squared", "f_statistic", "fligner_statistic", "step", "base"]],
        [overall_stats] * 5,
    )
