"""Tests for language identification. All labelled sentences are synthetic."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from statistics import fmean

import pytest
import regex
from pyspark.sql import functions as F

from riskweave.llm import queries
from riskweave.llm.languages import fit_language_model, identify_languages
from tests.llm.corpora import make_corpus, make_edge_case_rows
from tests.support import make_df, read_table

LABELLED_TEXTS = [
    (
        "en",
        "The night is young, and the thing that we thought of is nothing. The die is cast.",
    ),
    ("en", "Walking in the morning is what the neighbours like"),
    ("en", "Walking in the morning is what the neighbours like"),
    (
        "de",
        "Die Nacht ist jung, und die Rechnung für die Straße ist schon in der Zeitung.",
    ),
    ("ru", "Ночь ещё молода, и мы идём домой 𝒳𝒴"),
    ("fr", None),
    (None, "these words teach nothing"),
]
TEXTS = [
    "the night",
    "DIE NACHT!",
    "die in",
    "Wohnung",
    "thinking, thinking and unthinking",
    "домашний",
    "ßßß",
    "𝒴𝒴",
    "ωωω",
    "12 + 3 = 15 \N{COMBINING ACUTE ACCENT}",
    "ung" * 50_000,
]
ROWS = [*enumerate(TEXTS), *(row[:2] for row in make_edge_case_rows())]


def words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())


def features(word: str, ngram_size: int) -> list[str]:
    padded = f" {word} " if ngram_size > 1 else word
    return (
        [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
        if ngram_size
        else [word]
    )


def brute_force_detect_language(text: str | None) -> tuple[str, float]:
    languages, score_tables = ["en", "de", "ru"], {}
    for ngram_size in (0, 5, 4, 3, 2, 1):
        counts = [
            Counter(
                f
                for label, sample in LABELLED_TEXTS
                if label == language
                for w in words(sample)
                for f in features(w, ngram_size)
            )
            for language in languages
        ]
        unseen_prob = 0.1 / max(count.total() for count in counts)
        score_tables[ngram_size] = {
            f: [
                round(1000 * math.log(c[f] / c.total() / unseen_prob)) if f in c else 0
                for c in counts
            ]
            for f in set().union(*counts)
        }
    totals = [0] * len(languages)
    for word, n in Counter(words(text)).items():
        backoff_scores = (
            [table[f] for f in features(word, ngram_size) if f in table]
            for ngram_size, table in score_tables.items()
        )
        for lang_index, scores in enumerate(
            zip(*next(filter(None, backoff_scores), []))
        ):
            totals[lang_index] += n * round(fmean(scores))
    if not regex.search(r"\p{L}", text or ""):
        return "und", 0
    return languages[totals.index(max(totals))], 1 / sum(
        math.exp((total - max(totals)) / 1000) for total in totals
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_df(spark, "lang string, text string", LABELLED_TEXTS)
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 600, 10**6])
def test_predictions_match_brute_force_for_any_broadcast_threshold(
    spark, model, broadcast_bytes
):
    docs_df = make_corpus(spark, ROWS).withColumns(
        dict.fromkeys(["lang", "lang_pred", "score", "row", "gains"], F.lit("x"))
    )
    actual = sorted(
        map(tuple, identify_languages(docs_df, model, broadcast_bytes).collect()),
        key=repr,
    )
    expected = sorted(
        ((doc_id, *brute_force_detect_language(text)) for doc_id, text in ROWS),
        key=repr,
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx([row[2] for row in expected])
    language_by_text = {
        TEXTS[doc_id]: language
        for doc_id, language, _ in actual
        if doc_id in range(len(TEXTS))
    }
    assert [
        language_by_text[text] for text in ("Wohnung", "домашний", "ßßß", "ωωω")
    ] == ["de", "ru", "de", "en"]


def test_empty_tables(spark, model):
    assert identify_languages(make_corpus(spark, []), model).collect() == []
    untrained_model = fit_language_model(make_df(spark, "lang string, text string", []))
    assert identify_languages(
        make_corpus(spark, [(1, "word")]), untrained_model
    ).collect() == [(1, "und", 0)]


def test_identifies_language_of_held_out_documents(spark, small_dir):
    actual = (
        queries.document_languages(spark, small_dir)
        .toPandas()
        .merge(read_table(small_dir, "documents"))
    )
    assert list(actual.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in actual.doc_id
    ]
    assert list(actual.lang_pred == "und") == [not words(text) for text in actual.text]
    eval_set = actual[actual.held_out & (actual.lang_pred != "und")]
    assert (
        actual.score.between(0, 1).all()
        and (eval_set.lang_pred == eval_set.lang).mean() > 0.97
    )
