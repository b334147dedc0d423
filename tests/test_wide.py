from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from riskweave.functions.matrices import to_list_array
from riskweave.operators.columns import string_columns
from riskweave.operators.encode import Vocabulary
from riskweave.operators.sparse import SparseVocabulary
from riskweave.plans import wide, wide_sql
from riskweave.sources.outputs import OutputStore
from riskweave.sources.tables import InputTables
from tests.support import assert_same_rows, run_sql


def exact_variance_ratios(points: np.ndarray) -> np.ndarray:
    variances = np.linalg.svd(points - points.mean(axis=0), compute_uv=False) ** 2
    return variances / variances.sum()


def make_point_df(spark, points: np.ndarray):
    return spark.createDataFrame(
        pa.table({"id": np.arange(len(points)), "point": to_list_array(points)})
    )


@pytest.mark.parametrize("missing_level", [False, True])
def test_sparse_encoding_matches_dense_encoding(spark, awkward_dir, missing_level):
    applications_df = InputTables(spark, awkward_dir).applications()
    train_df = applications_df.where("sk_id_curr % 9 = 0")
    columns = string_columns(applications_df)
    vocabulary = Vocabulary.fit(train_df, columns, missing_level)
    expected = {
        row[0]: list(row[-len(vocabulary.names) :])
        for row in vocabulary.encode(applications_df).collect()
    }
    actual = (
        SparseVocabulary.fit(train_df, columns, missing_level)
        .encode(applications_df, "sk_id_curr")
        .collect()
    )
    assert {
        row.sk_id_curr: row.features.toArray().tolist() for row in actual
    } == expected


def test_sparse_one_hot_matches_reference_sql(spark, awkward_dir):
    assert_same_rows(
        wide.sparse_one_hot(spark, awkward_dir),
        run_sql(awkward_dir, wide_sql.SPARSE_ONE_HOT),
    )


def test_pca_on_sparse_encoding_returns_top_components(spark, awkward_dir, tmp_path):
    actual = wide.wide_pca_variance(spark, awkward_dir, str(tmp_path)).toPandas()
    outputs = OutputStore(spark, str(tmp_path))
    encoded, projected = (
        outputs.latest(name).read_table("rows").where("target IS NOT NULL").collect()
        for name in ("sparse_one_hot", "wide_components")
    )
    indicators = np.array([row.features.toArray() for row in encoded])
    scores = np.array([r.scores for r in projected])
    np.testing.assert_allclose(
        actual.explained, exact_variance_ratios(indicators)[:20], rtol=1e-5
    )
    total_variance = indicators.var(axis=0, ddof=1).sum()
    np.testing.assert_allclose(
        np.cov(scores.T) / total_variance, np.diag(actual.explained), atol=1e-9
    )
