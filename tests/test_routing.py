from __future__ import annotations

import numpy as np

from riskweave.learning import trees
from riskweave.learning.trees import Node, goes_left


def test_prediction_evaluates_only_splits_on_decision_path(monkeypatch):
    splits = [
        Node((i + 1).bit_length() - 1, 0.5, True, 2 * i + 1, 2 * i + 2)
        for i in range(255)
    ]
    tree = [*splits, *(Node(leaf_value=float(leaf_index)) for leaf_index in range(256))]
    features = np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0).astype(float)
    split_masks = []
    monkeypatch.setattr(
        trees,
        "goes_left",
        lambda *args: split_masks.append(goes_left(*args)) or split_masks[-1],
    )
    np.testing.assert_array_equal(
        trees.predict_leaf_values(tree, features), np.arange(256)
    )
    assert sum(map(len, split_masks)) == 256 * 8
