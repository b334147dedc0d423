from __future__ import annotations

import math
import zlib

import pyarrow as pa
import pytest
import regex

from riskweave.learning.trees import Node
from riskweave.llm import queries
from riskweave.llm.quality import (
    TEXT_STATISTIC_NAMES,
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    filter_by_quality,
    extract_tree_rules,
    text_statistics,
    with_quality_scores,
)
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    preserves_extra_columns,
    prose,
    split_words,
)
from tests.support import make_df, read_table, write_table

LABEL_SCHEMA = "doc_id bigint, quality int"


def brute_force_score(model: RuleEnsemble, text: str) -> float:
    words, lines = split_words(text), text.split("\n")
    char_patterns = (
        r"\p{Lu}",
        "[0-9]",
        "[.,;:?]",
        f"[{regex.escape('!#$%&*+/<=>@[\\]^_`{|}~')}]",
    )
    fractions = [
        *((len(words), 1), (len(text), len(words)), (len(words), len(lines))),
        *(
            (sum(len(word) <= 3 for word in words), len(words)),
            (len(set(words)), len(words)),
        ),
        *(
            (len(set(lines)), len(lines)),
            *(
                (len(regex.findall(pattern, text)), len(text))
                for pattern in char_patterns
            ),
        ),
    ]
    stats = {
        name: num / max(denom, 1)
        for name, (num, denom) in zip(TEXT_STATISTIC_NAMES, fractions, strict=True)
    }
    matched_rules = (
        rule
        for rule in model.weights
        if all((stats[c.statistic] > c.threshold) == c.above for c in rule)
    )
    return 1 / (
        1 + math.exp(-model.intercept - sum(map(model.weights.get, matched_rules)))
    )


def test_compiled_scores_match_brute_force(spark, small_dir):
    model = queries.quality_model(spark, small_dir)
    rows = [*enumerate(read_table(small_dir, "documents").text), *make_edge_case_rows()]
    actual = with_quality_scores(make_corpus(spark, rows), model, 0.3).collect()
    assert len(model.weights) > 2
    assert [row.score for row in actual] == pytest.approx(
        [brute_force_score(model, row.text or "") for row in actual]
    )


def test_text_statistics_match_hand_computed_values(spark):
    actual = (
        make_corpus(spark, [(1, "Hé 42, go!!\nab\nab"), (2, None)])
        .select(text_statistics("text"))
        .collect()
    )
    assert actual[0][0] == pytest.approx(
        [5, 17 / 5, 5 / 3, 4 / 5, 4 / 5, 2 / 3, 1 / 17, 2 / 17, 1 / 17, 2 / 17]
    )
    assert dict(zip(TEXT_STATISTIC_NAMES, actual[1][0])) == dict.fromkeys(
        TEXT_STATISTIC_NAMES, 0
    ) | {"distinct_line_share": 1}


def test_extracts_one_rule_per_path_without_redundant_bounds():
    leaf = Node(leaf_value=0.0)
    rules = extract_tree_rules(
        [Node(0, 9.0, True, 1, 4), Node(0, 3.0, True, 2, 3), leaf, leaf, leaf]
    )
    assert [" and ".join(map(str, rule)) for rule in rules] == [
        "n_words <= 9",
        "n_words <= 3",
        "n_words <= 9 and n_words > 3",
        "n_words > 9",
    ]


def test_compiled_rule_weights_sum_to_log_odds(spark):
    is_long = Condition("n_words", True, 2)
    is_uppercase = Condition("upper_case_share", True, 0.5)
    model = RuleEnsemble(-1.0, {(is_long,): 3.0, (is_long, is_uppercase): -5.0})
    docs = make_corpus(spark, [(1, None), (2, "aa bb cc"), (3, "AA BB CC")])
    actual = with_quality_scores(docs, model, 0.3).collect()
    assert [math.log(row.score / (1 - row.score)) for row in actual] == pytest.approx(
        [-1, 2, -3]
    )
    assert [row.predicted for row in actual] == [0, 1, 0]
    assert (
        filter_by_quality(docs, model, 0.3).collect()
        == docs.where("doc_id = 2").collect()
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [
        (i, prose(i, 30) if i % 2 else "BUY!! " * 30) for i in range(60)
    ] + make_edge_case_rows()
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [
            *((i, i % 2) for i in range(60)),
            (1, 1),
            (None, 1),
            (9001, 0),
            (5, None),
            (777, 3),
        ],
    )
    model = fit_rule_ensemble(make_corpus(spark, rows), labels, max_rows=50)
    actual = with_quality_scores(make_corpus(spark, rows), model, 0.3).collect()
    assert [row.predicted for row in actual[:60]] == [0, 1] * 30
    assert all(0 <= row.score <= 1 for row in actual) and preserves_extra_columns(
        actual
    )
    assert with_quality_scores(make_corpus(spark, []), model, 0.3).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = make_corpus(spark, [(1, "a"), (2, None)])
    model = fit_rule_ensemble(docs, make_df(spark, LABEL_SCHEMA, labels))
    assert [
        row.score for row in with_quality_scores(docs, model, 0.3).collect()
    ] == pytest.approx([score, score])


def test_predicts_held_out_labels_without_leakage(spark, large_dir, tmp_path):
    labels = read_table(large_dir, "labels")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    flipped_labels = labels.assign(
        quality=labels.quality.where(~held_out, 1 - labels.quality)
    )
    write_table(tmp_path, "labels", pa.Table.from_pandas(flipped_labels))
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")

    actual = labels.merge(
        queries.quality_scores(spark, str(tmp_path)).toPandas(), on="doc_id"
    )
    assert (actual.held_out == held_out).all()
    assert (actual.predicted == actual.quality)[held_out].mean() > 0.98
    # The model could not be this confident if the flipped 20% holdout had leaked into training.
    assert actual.score[actual.quality == 1].median() > 0.9
