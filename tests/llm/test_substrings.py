from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskweave.llm import queries, queries_sql
from riskweave.llm.substrings import remove_repeated_spans
from riskweave.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    preserves_extra_columns,
    prose,
    rank,
    sort_rows,
    add_stale_columns,
    split_words,
)
from tests.support import assert_same_rows, run_sql

SHORT_TEXTS = st.lists(st.sampled_from("abc"), max_size=25)


def brute_force_dedup_substrings(rows, ngram_size: int) -> list[tuple]:
    docs = [(row[0], split_words(row[1])) for row in rows]
    first_seen = {}
    results = []
    for doc_id, words in sorted(docs, key=lambda doc: rank(doc[0])):
        starts = range(len(words) - ngram_size + 1)
        duplicate_starts = [
            i
            for i in starts
            if first_seen.setdefault(tuple(words[i : i + ngram_size]), rank(doc_id))
            < rank(doc_id)
        ]
        removed_indices = {i + j for i in duplicate_starts for j in range(ngram_size)}
        results.append(
            (
                doc_id,
                [word for i, word in enumerate(words) if i not in removed_indices],
                len(words),
                len(removed_indices),
            )
        )
    return sort_rows(results)


def to_result_tuples(rows) -> list[tuple]:
    return sort_rows(
        (row.doc_id, split_words(row.text), row.n_words, row.n_removed) for row in rows
    )


def test_fifty_word_span_dedup_matches_brute_force(spark):
    passage = prose(1, 60).split()
    long_text = prose(2, 3000)
    rows = [
        (
            i,
            f"{prose(100 + i, 20)} {' '.join(passage[: 45 + i % 16])}\n{prose(200 + i, 9)}",
        )
        for i in range(70)
    ]
    rows += [
        (100, long_text),
        (-5, f"{long_text[:9000]} break {long_text[9000:]}"),
        (101, "la " * 700),
        (102, "la " * 50),
    ]
    rows += make_edge_case_rows()
    actual = remove_repeated_spans(
        add_stale_columns(make_corpus(spark, rows), "n_words", "n_removed")
    ).collect()
    assert to_result_tuples(actual) == brute_force_dedup_substrings(
        rows, 50
    ) and preserves_extra_columns(actual)
    assert (
        next(row.text for row in actual if row.doc_id == 31)
        == f"{prose(131, 20)} {prose(231, 9)}"
    )


@pytest.mark.parametrize("broadcast_shards", [0, 3])
def test_broadcast_and_shuffled_shards_match_brute_force(spark, broadcast_shards):
    rows = [(i, prose(i, 80, vocabulary=3)) for i in range(60)]
    actual = remove_repeated_spans(
        make_corpus(spark, rows), 9, shard_words=300, broadcast_shards=broadcast_shards
    )
    assert to_result_tuples(actual.collect()) == brute_force_dedup_substrings(rows, 9)


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_spans(make_corpus(spark, [])).collect() == []


def test_dedup_report_matches_reference_sql(spark, small_dir):
    expected = run_sql(small_dir, queries_sql.SUBSTRING_DEDUP_REPORT)
    assert_same_rows(queries.substring_dedup_report(spark, small_dir), expected)


@given(st.lists(SHORT_TEXTS, max_size=4), SHORT_TEXTS, st.integers(1, 6))
def test_matching_statistics_match_brute_force(passages, words, max_length):
    automaton = SuffixAutomaton.from_bytes(
        SuffixAutomaton.build(enumerate(passages)).to_bytes()
    )
    texts = ["".join(passage) for passage in passages]
    for end, (match_length, first_doc) in enumerate(
        automaton.matching_statistics(words, max_length), start=1
    ):
        suffixes = (
            "".join(words[end - length : end])
            for length in range(1, min(max_length, end) + 1)
        )
        matches = [
            (len(suffix), -doc_id)
            for suffix in suffixes
            for doc_id, text in enumerate(texts)
            if suffix in text
        ]
        assert (match_length, -first_doc) == max(matches, default=(0, 0))
