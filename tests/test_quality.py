from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from riskweave.operators import outliers
from riskweave.operators.catalog import build_catalog
from riskweave.operators.missing import (
    MISSING_AS_CATEGORY,
    find_incomplete_columns,
    profile_missing,
)
from riskweave.plans import discovery, quality
from riskweave.sources.outputs import OutputStore
from riskweave.sources.tables import CREDIT_TABLES, InputTables
from tests.support import make_df, read_table


@pytest.fixture(scope="module")
def amounts(spark):
    df = make_df(spark, "x bigint", zip([1, 2, 3, 10, None]))
    return df, outliers.fit_outlier_bounds(df, ["x"])


def test_outlier_rate_denominator_includes_nulls(amounts):
    df, bounds = amounts
    assert outliers.count_outliers(df, bounds).where("method = 'best'").first() == (
        "x",
        "best",
        "iq",
        -2.75,
        9.25,
        0,
        1,
        0.2,
    )


@pytest.mark.parametrize(
    ("strategy", "value"),
    [("bound", 9.25), ("mean", 4), ("median", 2.5), ("value", -7), ("null", None)],
)
def test_outliers_are_replaced_in_place(amounts, strategy, value):
    df, bounds = amounts
    replaced_df = outliers.replace_outliers(df, bounds["iq"], strategy, constant=-7)
    assert [row.x for row in replaced_df.collect()] == [1, 2, 3, value, None]


def test_category_pattern_overrides_cardinality_and_reports_value_counts(spark):
    df = make_df(
        spark, "label bigint, branch_code bigint", [(1, None), (0, 7), (0, 7), (0, 8)]
    )
    (column_profile,), value_counts_df = profile_missing(
        df, ["branch_code"], "label", category_patterns=["_code"]
    )
    assert (
        column_profile.kind,
        column_profile.recommended_strategy,
        column_profile.nan_minclass_rate,
    ) == ("cat_bin_num", MISSING_AS_CATEGORY, 100)
    assert sorted(value_counts_df.collect()) == [
        ("branch_code", "7.0", 2),
        ("branch_code", "8.0", 1),
    ]


def test_forced_imputation_reports_dropped_rows_and_unknown_treatments(
    spark, awkward_dir, tmp_path
):
    n_remaining = quality.impute_forced(spark, awkward_dir, str(tmp_path)).count()
    report = (
        OutputStore(spark, str(tmp_path))
        .latest("applications_forced")
        .read_json("report")
    )
    assert (
        n_remaining + sum(report["rows_dropped"].values())
        == InputTables(spark, awkward_dir).applications().count()
    )
    assert report["unknown_treatments"] == {"occupation_type": "ask_branch"}


def test_keys_allow_one_missing_value_and_one_zero(spark):
    rows = [(1.0, None, 0.0, "a"), (None, math.nan, -0.0, "A"), (2.0, 2.0, 1.0, "a ")]
    tables = {
        "t": make_df(
            spark, "one_gap double, two_gaps double, zeros double, text string", rows
        )
    }
    tables["empty"] = make_df(spark, "nothing bigint", [])
    assert {
        row.column_name for row in build_catalog(tables).where("is_key").collect()
    } == {"one_gap", "text", "nothing"}


def test_approx_distinct_counts_are_within_five_percent(spark, awkward_dir):
    estimates = (
        discovery.approx_distinct_profile(spark, awkward_dir)
        .toPandas()
        .set_index(["table_name", "column_name"])
    )
    for name in CREDIT_TABLES:
        for column, values in (
            pq.read_table(f"{awkward_dir}/{name}.parquet").to_pandas().items()
        ):
            actual = estimates.loc[name, column]
            assert (actual.n_rows, actual.n_missing) == (
                len(values),
                values.isna().sum(),
            )
            assert (
                abs(actual.approx_distinct - values.nunique())
                <= 0.05 * values.nunique()
            )
            assert actual.maybe_key or values.duplicated().any()


def test_approx_quartiles_are_within_rank_error(spark, awkward_dir):
    for row in quality.approx_outlier_bounds(spark, awkward_dir).collect():
        values = read_table(awkward_dir, row.table_name)[row.feature].dropna()
        assert row.n == len(values)
        for probability, estimate in zip(
            (0.25, 0.5, 0.75), (row.q1, row.median, row.q3), strict=True
        ):
            assert (
                np.mean(values < estimate) - 0.001
                <= probability
                <= np.mean(values <= estimate) + 0.001
            )


@pytest.fixture(scope="module")
def gappy(spark):
    rows = [
        (1, None, 1.0, "a", "a"),
        (2, math.nan, -math.inf, None, "b"),
        (3, 0.5, 2.0, "c", "c"),
    ]
    return make_df(
        spark,
        "whole bigint, holed double, endless double, note string, name string",
        rows,
    )


def test_only_columns_with_missing_values_are_profiled(gappy):
    assert find_incomplete_columns(gappy, gappy.columns) == ["holed", "endless", "note"]
    assert (
        find_incomplete_columns(gappy, [])
        == find_incomplete_columns(gappy.limit(0), gappy.columns)
        == []
    )
    profile, value_counts_df = profile_missing(gappy, ["name"], "whole")
    assert profile == value_counts_df.collect() == []
