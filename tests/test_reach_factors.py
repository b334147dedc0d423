from __future__ import annotations

import numpy as np
import pytest

from riskweave.functions.distances import build_radius_filter_factors
from riskweave.functions.matrices import pack_rows, unpack_rows


@pytest.mark.parametrize("width", [2, 480])
@pytest.mark.parametrize(
    ("scale", "offset"), [(1.0, 0.0), (1e-3, 1e6), (1e30, 0.0), (1e-30, 0.0)]
)
def test_float32_radius_filter_prunes_distant_pairs_without_false_negatives(
    width, scale, offset
):
    queries, references = (
        np.random.default_rng(0).normal(size=(2, 150, width)) * scale + offset
    )
    queries[0] = references[7]
    distances = np.linalg.norm(queries[:, None] - references, axis=2)
    radii = np.r_[0.0, np.inf, np.sort(distances)[2:, 3]]
    left, right = build_radius_filter_factors(queries, radii, references)
    is_candidate = left @ right.T >= 0
    within_radius = distances <= radii[:, None]
    assert (
        left.dtype == np.float32
        and is_candidate[within_radius].all()
        and is_candidate.sum() < 1.1 * within_radius.sum()
    )


def test_pack_rows_round_trip_is_lossless():
    points = np.random.default_rng(0).normal(size=(5, 3))
    np.testing.assert_array_equal(unpack_rows(pack_rows(points)[1:]), points[1:])
