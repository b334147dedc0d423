from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskweave.llm import queries, queries_sql
from riskweave.llm.batches import WordCounts
from riskweave.llm.search import SignatureIndex
from riskweave.llm.signatures import (
    TERM_COUNT_THRESHOLDS,
    find_candidate_docs,
    sign,
    hash_terms,
)
from tests.llm.corpora import make_corpus, make_edge_case_rows, prose, rank, sort_rows
from tests.support import assert_same_rows, make_df, run_sql


def make_skewed_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"T{int(3000 ** rng.random())}{rng.choice(['', ',', '_'])}"
        for _ in range(n_words)
    )


ROWS = [
    *((i, make_skewed_text(i, 5 + i % 40 * 12)) for i in range(600)),
    *((i, make_skewed_text(7, 89)) for i in range(1000, 1300)),
    (2000, "Émile émile ÉMILE 𝒳\N{NO-BREAK SPACE}y"),
    *make_edge_case_rows(),
]
QUERY_ITEMS = [
    *((i, make_skewed_text(5000 + i, 3 + i)) for i in range(12)),
    *[(20, make_skewed_text(7, 30))] * 2,
    (21, "Émile"),
    (21, "naïve"),
    (None, prose(901, 70)),
    (22, prose(904, 5_000)),
    (23, None),
    (24, "!? unheard"),
]


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(rows, query_items, k: int) -> list[tuple]:
    docs = [(row[0], Counter(terms(row[1]))) for row in rows if terms(row[1])]
    doc_freqs = Counter(term for _, counts in docs for term in counts)
    n_terms = sum(c.total() for _, c in docs)
    idf = {
        term: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * n + 1)))
        for term, n in doc_freqs.items()
    }
    hits = []
    for item_id in {item_id for item_id, _ in query_items}:
        query_tf, scores = (
            Counter(
                term
                for query_id, text in set(query_items)
                if query_id == item_id
                for term in terms(text)
            ),
            [],
        )
        for doc_id, tf in docs:
            length_norm = 75 + 25 * tf.total() * len(docs) // n_terms
            term_scores = (
                query_tf[t]
                * idf[t]
                * (10**9 * tf[t] // (1000 * tf[t] + 12 * length_norm))
                for t in tf
                if t in query_tf
            )
            scores.append((doc_id, sum(term_scores)))
        top_k = sorted(
            (hit for hit in scores if hit[1]), key=lambda hit: (-hit[1], rank(hit[0]))
        )[:k]
        hits += [
            (item_id, hit_rank, *hit) for hit_rank, hit in enumerate(top_k, start=1)
        ]
    return hits


def items(spark, rows=QUERY_ITEMS):
    return make_df(spark, "item_id bigint, text string", rows).withColumns(
        {"score": F.lit(0), "item": F.lit(0)}
    )


@pytest.mark.parametrize(
    ("bits_per_key", "block_terms"),
    [(12, 10**6), (0.5, 1500)],
    ids=["roomy", "crowded"],
)
def test_rankings_match_brute_force(spark, bits_per_key, block_terms):
    index = SignatureIndex.build(
        make_corpus(spark, ROWS).withColumn("score", F.lit("x")), bits_per_key
    )
    actual = index.search(items(spark), 5, block_terms=block_terms).collect()
    assert sort_rows(actual) == sort_rows(brute_force_search(ROWS, QUERY_ITEMS, 5))


def test_score_bounds_prune_most_documents(spark, monkeypatch):
    pair_counts = []
    original_rescore = SignatureIndex._rescore

    def rescore_spy(index, candidates, *args):
        pair_counts.append(candidates.selectExpr("sum(size(queries))").first()[0])
        return original_rescore(index, candidates, *args)

    monkeypatch.setattr(SignatureIndex, "_rescore", rescore_spy)
    SignatureIndex.build(make_corpus(spark, ROWS[:600])).search(
        items(spark, QUERY_ITEMS[:12]), 5
    )
    assert sum(pair_counts) < 0.06 * 600 * 12


@pytest.mark.parametrize("bits_per_key", [0.5, 12])
def test_signatures_never_underestimate_term_counts(bits_per_key):
    word_counts = WordCounts(
        pa.array([make_skewed_text(seed, seed % 3 * 200) for seed in range(3300)])
    )
    term_doc_matrix = np.zeros((len(word_counts.vocabulary), 3300), np.int16)
    term_doc_matrix[word_counts.codes, word_counts.texts] = word_counts.counts
    n_indexed_docs = 0
    for doc_indices, slices in sign(word_counts, bits_per_key):
        n_indexed_docs += len(doc_indices)
        candidates = find_candidate_docs(
            slices, len(doc_indices), hash_terms(word_counts.vocabulary)
        )
        for threshold, (matched_terms, candidate_mask) in zip(
            TERM_COUNT_THRESHOLDS, candidates, strict=True
        ):
            meets_threshold = term_doc_matrix[:, doc_indices] >= threshold
            assert (
                candidate_mask[meets_threshold[matched_terms]].sum()
                == meets_threshold.sum()
            )
    assert n_indexed_docs == 2200


def test_empty_inputs_return_no_rows(spark):
    assert (
        SignatureIndex.build(make_corpus(spark, [])).search(items(spark), 3).collect()
        == []
    )
    assert (
        SignatureIndex.build(make_corpus(spark, [(1, "a"), (2, None)]))
        .search(items(spark, []), 3)
        .collect()
        == []
    )


def test_benchmark_search_matches_reference_sql(spark, small_dir):
    actual = queries.benchmark_search(spark, small_dir)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_same_rows(actual, run_sql(small_dir, queries_sql.BENCHMARK_SEARCH))
