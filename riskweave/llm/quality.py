"""An interpretable rule-based text quality classifier (RuleFit; Friedman and Popescu, 2008).

Candidate rules are the decision paths of a shallow random forest, and a lasso logistic regression selects among them.
The model compiles to a single Spark expression, so scoring needs neither a Python UDF nor a shuffle.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.matrices import to_list_array
from riskweave.learning.mllib_trees import read_trees
from riskweave.learning.trees import Tree, to_feature_major
from riskweave.llm.columns import bind, null_to_empty, tokenize
from riskweave.runtime import materialize

# Character classes whose fraction of a text is used as a feature.
_CHARACTER_RATIO_PATTERNS = {
    "upper_case_share": r"\p{Lu}",
    "digit_share": "[0-9]",
    "punctuation_share": "[.,;:?]",
    "symbol_share": r"[!#-&*+/<->@\[-`{-~]",
}
TEXT_STATISTIC_NAMES = (
    "n_words",
    "characters_per_word",
    "words_per_line",
    "short_word_share",
    "distinct_word_share",
    "distinct_line_share",
    *_CHARACTER_RATIO_PATTERNS,
)

_SHORT_WORD_LENGTH = 3


def text_statistics(text: Column | str) -> Column:
    """Compute the ``TEXT_STATISTIC_NAMES`` features over the full text as an array of doubles; 0/0 ratios are 0."""
    text = null_to_empty(text)

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def compute_statistics(fields: Column) -> Column:
        words = fields["words"]
        lines = fields["lines"]
        n_characters = fields["n_characters"]
        return F.array(
            F.size(words).cast("double"),
            safe_divide(n_characters, F.size(words)),
            safe_divide(F.size(words), F.size(lines)),
            safe_divide(
                F.size(
                    F.filter(words, lambda word: F.length(word) <= _SHORT_WORD_LENGTH)
                ),
                F.size(words),
            ),
            safe_divide(F.size(F.array_distinct(words)), F.size(words)),
            safe_divide(F.size(F.array_distinct(lines)), F.size(lines)),
            *(
                safe_divide(F.regexp_count(text, F.lit(pattern)), n_characters)
                for pattern in _CHARACTER_RATIO_PATTERNS.values()
            ),
        )

    fields = (
        tokenize(text).alias("words"),
        F.split(text, "\n").alias("lines"),
        F.length(text).alias("n_characters"),
    )
    return bind(F.struct(*fields), compute_statistics)


class Condition(NamedTuple):
    """A split condition: ``statistic > threshold`` if ``above``, otherwise ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds[Values: (Column, np.ndarray)](self, statistics: Values) -> Values:
        value = statistics[TEXT_STATISTIC_NAMES.index(self.statistic)]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


type Rule = tuple[Condition, ...]


def _evaluate_rule[Values: (Column, np.ndarray)](
    rule: Rule, statistics: Values
) -> Values:
    """Evaluate the rule on an array column of statistics or on a matrix with one row per statistic."""
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """Logistic model in which the log-odds of good quality are ``intercept`` plus the ``weights`` of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column | str) -> Column:
        """Return the probability of good quality, based only on the text. Null is scored as an empty string."""

        def predict_probability(statistics: Column) -> Column:
            terms = F.array(
                *(
                    weight * _evaluate_rule(rule, statistics).cast("int")
                    for rule, weight in self.weights.items()
                )
            )
            return 1 / (
                1
                + F.exp(
                    -F.aggregate(
                        terms, F.lit(self.intercept), lambda acc, term: acc + term
                    )
                )
            )

        return bind(text_statistics(text), predict_probability)

    def __str__(self) -> str:
        sorted_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rule_lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in sorted_rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *rule_lines])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    n_trees: int = 24,
    max_conditions: int = 3,
    l1_penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Train a rule ensemble on a seeded sample of up to ``max_rows`` ``labels`` (``doc_id``, ``quality`` 0 or 1).

    A higher ``l1_penalty`` selects fewer rules. Labels with a null ID, an invalid value or no matching document are
    ignored, and duplicate rows count once. Unless both classes are present, the model has no rules and scores every
    text with the smoothed positive rate, which is 0.5 if there are no labels.
    """
    sample = _sample_training_data(docs, labels, max_rows, seed)
    n_rows, n_positive = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    prior = RuleEnsemble(math.log((n_positive + 1) / (n_rows - n_positive + 1)), {})
    if not 0 < n_positive < n_rows:
        return prior

    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_conditions, maxBins=128, seed=seed
    )
    forest_model = forest.fit(
        sample.select("label", array_to_vector("statistics").alias("features"))
    )
    rules = sorted(
        {
            rule
            for tree in read_trees(docs.sparkSession, forest_model)
            for rule in extract_tree_rules(tree)
        }
    )
    if not rules:
        return prior

    def compute_rule_indicators(statistics: pa.Array) -> pa.Array:
        values = to_feature_major(statistics)
        return to_list_array(
            np.stack([_evaluate_rule(rule, values) for rule in rules], axis=1).astype(
                float
            )
        )

    features = array_to_vector(
        F.arrow_udf(compute_rule_indicators, "array<double>")("statistics")
    )
    lasso = LogisticRegression(
        elasticNetParam=1.0,
        regParam=l1_penalty,
        standardization=False,
        maxIter=60,
        tol=1e-5,
    )
    lasso_model = lasso.fit(
        materialize(sample.select("label", features.alias("features")))
    )
    weights = zip(rules, lasso_model.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        lasso_model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` labels and compute the text statistics of their documents.

    The sampled labels are broadcast, so only matching documents are featurized and no text is shuffled. The result
    is sorted to keep training reproducible, because MLlib samples rows by position.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").selectExpr(
        "doc_id", "double(quality) AS label"
    )
    hashed_labels = valid_labels.distinct().withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc_id", "label")
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(hashed_labels.orderBy("draw").limit(max_rows)), "doc_id"
    )
    training_df = sampled_docs.select(
        "draw", "label", text_statistics("text").alias("statistics")
    ).distinct()
    return materialize(training_df.orderBy(training_df.columns).limit(max_rows))


def extract_tree_rules(
    tree: Tree, node_index: int = 0, path: Rule = ()
) -> Iterator[Rule]:
    """Yield the decision path to each non-root node, keeping only the tightest bound per statistic and direction."""
    node = tree[node_index]
    if node.feature is not None:
        for child, above in ((node.left_child, False), (node.right_child, True)):
            condition = Condition(
                TEXT_STATISTIC_NAMES[node.feature], above, node.threshold
            )
            rule = tuple(
                sorted(
                    [
                        *(
                            previous
                            for previous in path
                            if previous[:2] != condition[:2]
                        ),
                        condition,
                    ]
                )
            )
            yield rule
            yield from extract_tree_rules(tree, child, rule)


def with_quality_scores(
    docs: DataFrame, model: RuleEnsemble, threshold: float
) -> DataFrame:
    """Add ``score`` and ``predicted`` columns; ``predicted`` is 1 if the score is at least ``threshold``, else 0."""
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged. Rows are scored independently, regardless of ID."""
    return docs.filter(model.score("text") >= threshold)
