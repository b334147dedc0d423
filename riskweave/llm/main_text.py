"""Main text extraction from web pages: gradient-boosted trees score DOM nodes and a decoder selects a subtree."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.matrices import to_list_array
from riskweave.learning.mllib_trees import read_trees
from riskweave.learning.trees import Tree, predict_leaf_values
from riskweave.llm.batches import split_batches_by_size
from riskweave.llm.columns import null_to_empty
from riskweave.llm.dom import DomForest
from riskweave.llm.layouts import generate_labelled_page
from riskweave.runtime import create_local_df, materialize

_NODES_PER_TASK = 15_000


@dataclass(frozen=True)
class MainTextExtractor:
    """Tree ensemble whose weighted sum is the log-odds that a DOM node is, or contains, main text."""

    trees: list[Tree]
    weights: list[float]

    def extract(self, pages: Iterable[str]) -> list[str]:
        """Return the main text of each page, one text block per line."""
        forest = DomForest(pages)
        features = np.ascontiguousarray(forest.features().T)
        scores = (
            weight * predict_leaf_values(tree, features)
            for tree, weight in zip(self.trees, self.weights, strict=True)
        )
        selected = decode(forest, sum(scores, np.zeros(len(forest.tags))))
        blocks = [
            forest.texts.get(node) if is_selected else None
            for node, is_selected in enumerate(selected)
        ]
        return [
            "\n".join(filter(None, blocks[root : forest.ends[root]]))
            for root in forest.roots
        ]


def decode(forest: DomForest, log_odds: np.ndarray) -> list[bool]:
    """Return the most likely selection of nodes as a boolean mask.

    Every selected non-root node must have a selected parent, and every selected element a selected child.
    """
    parents = forest.parents.tolist()
    subtree_scores = log_odds.tolist()
    best_child = [None] * len(parents)
    for node in reversed(range(len(parents))):
        if node not in forest.texts:
            subtree_scores[node] += (
                -math.inf
                if best_child[node] is None
                else min(subtree_scores[best_child[node]], 0)
            )
        parent = parents[node]
        if parent != node:
            subtree_scores[parent] += max(subtree_scores[node], 0)
            if (
                best_child[parent] is None
                or subtree_scores[node] >= subtree_scores[best_child[parent]]
            ):
                best_child[parent] = node

    selected = []
    for node, parent in enumerate(parents):
        is_candidate = subtree_scores[node] > 0 or best_child[parent] == node
        selected.append(is_candidate and (parent == node or selected[parent]))
    return selected


def fit_extractor(
    labelled_df: DataFrame,
    *,
    max_pages: int = 2_000,
    n_trees: int = 12,
    max_depth: int = 6,
    seed: int = 0,
) -> MainTextExtractor:
    """Train an extractor on a seeded sample of up to ``max_pages`` pages with ``html`` and ground-truth ``text``.

    A text block is labelled positive if it matches a line of the ground truth. Pages whose HTML contains no text
    yield no training rows; raises ``ValueError`` if that applies to all of them.
    """

    def build_training_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for page in (page for batch in batches for page in batch.to_pylist()):
            forest, lines = DomForest([page["html"]]), set(page["text"].split("\n"))
            is_main_text = np.array(
                [forest.texts.get(node) in lines for node in range(len(forest.tags))]
            )
            columns = {
                "label": (forest.below(is_main_text) > 0).astype(float),
                "features": to_list_array(forest.features()),
            }
            yield pa.record_batch(columns).filter(forest.below(forest.n_chars) > 0)

    pages = labelled_df.select(
        null_to_empty("html").alias("html"), null_to_empty("text").alias("text")
    )
    sample = pages.orderBy(F.xxhash64(F.lit(seed), "html", "text")).limit(max_pages)
    nodes = materialize(
        sample.mapInArrow(build_training_rows, "label double, features array<float>")
    )
    if not (n_nodes := nodes.count()):
        raise ValueError("there is no labelled page with any text")
    nodes = nodes.repartition(math.ceil(n_nodes / _NODES_PER_TASK)).withColumn(
        "features", array_to_vector("features")
    )
    gbt = GBTClassifier(
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.4,
        minInstancesPerNode=20,
        seed=seed,
    )
    model = gbt.fit(nodes)
    return MainTextExtractor(
        read_trees(labelled_df.sparkSession, model),
        [2 * weight for weight in model.treeWeights],
    )


def fit_default_extractor(spark: SparkSession, n_pages: int = 800) -> MainTextExtractor:
    """Train an extractor on synthetic pages from the built-in layouts, for use on unlabelled crawls."""
    return fit_extractor(
        create_local_df(
            spark,
            map(generate_labelled_page, range(n_pages)),
            "html string, text string",
        )
    )


def with_main_text(pages: DataFrame, extractor: MainTextExtractor) -> DataFrame:
    """Add a ``text`` column with the main text extracted from each page's full ``html``, without a shuffle.

    Character references are decoded, whitespace and line breaks within a block collapse to one space, and blocks
    are joined with newlines. Malformed markup is parsed leniently. Rows are processed independently, so duplicates
    need no special handling. A page that is null, empty or has no main text yields an empty string.
    """

    def extract_batch(html: pa.Array) -> pa.Array:
        chunks = split_batches_by_size([pa.record_batch({"text": html})])
        return pa.array(
            [
                text
                for chunk in chunks
                for text in extractor.extract(chunk["text"].to_pylist())
            ],
            html.type,
        )

    return pages.withColumn(
        "text", F.arrow_udf(extract_batch, "string")(null_to_empty("html"))
    )
