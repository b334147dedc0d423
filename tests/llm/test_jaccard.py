from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from riskweave.llm import jaccard, queries
from riskweave.llm.components import connected_components
from riskweave.llm.jaccard import drop_near_duplicates, find_near_duplicate_clusters
from riskweave.llm.minhash import MinHashSimilarity
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    preserves_extra_columns,
    prose,
    rank,
    sort_rows,
    split_words,
)
from tests.support import make_df, read_table


def brute_force_jaccard(rows) -> list[tuple]:
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for w in (split_words(row[1]) for row in rows)
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and 5 * len(a & b) >= 4 * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    cluster_ids = [rank(row[0]) for row in rows]
    for _ in rows:
        cluster_ids = [
            min(cluster_ids[j] for j in [i, *neighbors])
            for i, neighbors in enumerate(adjacency)
        ]
    return [
        (row[0], cluster_id, len(neighbors))
        for row, cluster_id, neighbors in zip(rows, cluster_ids, adjacency)
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    chain_words = prose(2, 400).split()
    threshold_words = prose(3, 104).split()
    texts = [apply_random_edits(prose(1, 150), seed, seed % 5) for seed in range(80)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:84]),
        " ".join(threshold_words[21:]),
    ]
    texts += [prose(seed, 50) for seed in range(10, 40)] + [
        "two words",
        "two  words\n",
        "words two",
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts)) + make_edge_case_rows()


@pytest.mark.parametrize("block_texts", [1024, 7])
def test_clusters_and_edge_counts_match_brute_force(spark, rows, block_texts):
    actual = find_near_duplicate_clusters(
        make_corpus(spark, rows), block_texts=block_texts
    ).collect()
    assert sort_rows(actual) == sort_rows(brute_force_jaccard(rows))


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = [
        (1, prose(1, 99)),
        (2, apply_random_edits(prose(1, 99), 0, 1)),
        *make_edge_case_rows(),
    ]
    actual = drop_near_duplicates(make_corpus(spark, rows)).collect()
    assert sorted(rank(row.doc_id) for row in actual) == [
        1,
        9001,
        9004,
        9004,
        9005,
        9006,
        rank(None),
    ]
    assert {row[:2] for row in actual} <= {
        row[:2] for row in rows
    } and preserves_extra_columns(actual)


def test_finds_isolated_pairs_in_large_buckets(spark):
    # With a band size of 1, texts sharing a passage land in the same LSH bucket; only near-duplicates meet the threshold.
    passage = prose(1, 120)
    coarse_similarity = MinHashSimilarity(n_bands=3, band_size=1)
    texts = [
        f"{passage} {prose(seed, 20)}{suffix}"
        for seed in range(10, 50)
        for suffix in ("", " ")
    ]
    texts += [f"{passage} {prose(2, 20)} end{seed}" for seed in range(20)]
    rows = list(enumerate(texts))
    actual = drop_near_duplicates(
        make_corpus(spark, rows), coarse_similarity, block_texts=7
    ).collect()
    assert sorted(row.doc_id for row in actual) == sorted(
        {cluster_id for _, cluster_id, _ in brute_force_jaccard(rows)}
    )


def test_deduplicating_large_cluster_scales_linearly(spark, monkeypatch):
    tile_row_counts = []
    prune = jaccard._prune
    page = prose(1, 100)
    monkeypatch.setattr(
        jaccard,
        "_prune",
        lambda tiles, config: tile_row_counts.append(tiles.count())
        or prune(tiles, config),
    )
    near_duplicates = [(i, f"{page} visit{i}") for i in range(600)]
    similarity = MinHashSimilarity(n_bands=8)
    assert [
        row.doc_id
        for row in drop_near_duplicates(
            make_corpus(spark, near_duplicates), similarity, 20
        ).collect()
    ] == [0]
    assert sum(tile_row_counts) <= 3 * similarity.n_bands * len(near_duplicates)


@pytest.mark.parametrize("n_texts", [600, 2400])
def test_counts_edges_in_dense_cluster_without_fetching_pair_texts(
    spark, monkeypatch, n_texts
):
    pair_counts, verify = [], jaccard._verify
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda pairs, *args: pair_counts.append(pairs.count()) or verify(pairs, *args),
    )
    near_duplicates = [
        (i, apply_random_edits(prose(1, 200), i, 2)) for i in range(n_texts)
    ]
    actual = find_near_duplicate_clusters(
        make_corpus(spark, near_duplicates), block_texts=200
    ).collect()
    assert {row[1:] for row in actual} == {(0, n_texts - 1)} and pair_counts == [0]


def test_near_duplicates_query_matches_brute_force(spark, tiny_dir):
    documents = read_table(tiny_dir, "documents")
    expected = brute_force_jaccard(list(zip(documents.doc_id.tolist(), documents.text)))
    assert sort_rows(queries.near_duplicates(spark, tiny_dir).collect()) == sort_rows(
        expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicate_clusters(make_corpus(spark, [])).collect() == []


def test_posterior_matches_beta_tail_probability():
    grid = np.linspace(0, 1, 200_001)
    for n_matches in (10, 20, 26, 32):
        density = grid**n_matches * (1 - grid) ** (32 - n_matches)
        assert MinHashSimilarity().posteriors(32)[n_matches] == pytest.approx(
            density[grid >= 0.8].sum() / density.sum(), 1e-3
        )


@pytest.mark.parametrize(("n_shared", "surviving"), [(80, 2000), (30, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    n_shared, surviving
):
    full_texts = [prose(seed, 104) for seed in range(2000)]
    prefixes = [" ".join(text.split()[: n_shared + 4]) for text in full_texts]
    similarity = MinHashSimilarity()
    left = np.arange(2000)
    values = similarity.values(similarity.sign(pa.array(full_texts + prefixes))[0])
    assert (values[:2000] == values[2000:]).mean() == pytest.approx(
        n_shared / 100, abs=0.005
    )
    bands = similarity.band_hashes(values)
    left = left[(bands[:, :2000] == bands[:, 2000:]).any(axis=0)]
    assert len(similarity.prune(values, left, left + 2000)[0]) == surviving


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 150)),
        (7, 7),
        (500, 500),
    ]
    roots = dict(
        connected_components(make_df(spark, "node int, other int", edges)).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 150), 999], 100
    )
