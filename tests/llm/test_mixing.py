from __future__ import annotations

from collections import Counter

import pytest

from riskweave.llm import queries
from riskweave.llm.columns import word_count
from riskweave.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    preserves_extra_columns,
    prose,
    sort_rows,
    split_words,
)
from tests.support import make_df, read_table


def targets_by_bisection(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    low, high = 0.0, 1e12
    for _ in range(200):
        scale = (low + high) / 2
        targets = {
            source: min(weights.get(source, 0) * scale, max_epochs * size)
            for source, size in sizes.items()
        }
        low, high = (scale, high) if sum(targets.values()) < budget else (low, scale)
    return targets


def test_sources_reach_capped_targets_regardless_of_partitioning(spark):
    doc_counts = {"B": 20, "a": 900, "b": 300, "c": 500, "d": 2000}
    rows = [
        (1000 * ord(s) + i, prose(i, 1 + i % 60), s)
        for s, n in doc_counts.items()
        for i in range(n)
    ] + make_edge_case_rows()
    docs_df = make_corpus(spark, rows)
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights_df = assign_cyclic_weights(docs_df, (3, 1, 2))
    assert dict(weights_df.collect()) == {
        "B": 3,
        "a": 1,
        "b": 2,
        "c": 3,
        "d": 1,
        "é": 2,
        None: 3,
    }

    mixed_df, repartitioned_mix_df = (
        mix_sources(df, weights_df, word_count("text"), budget_share=1.5, max_epochs=2)
        for df in (docs_df, docs_df.repartition(3))
    )
    actual = mixed_df.collect()
    assert sort_rows(actual) == sort_rows(
        repartitioned_mix_df.collect()
    ) and preserves_extra_columns(actual)
    assert sort_rows(row[:3] for row in actual) == sort_rows(rows)
    expected = targets_by_bisection(
        sizes, dict(weights_df.collect()), 1.5 * sizes.total(), 2
    )
    assert (
        0
        < sum(target == 2 * sizes[source] for source, target in expected.items())
        < len(expected)
    )
    for source, target in expected.items():
        source_rows = [row for row in actual if row.source == source]
        assert all(
            row.target == pytest.approx(target) and row.source_size == sizes[source]
            for row in source_rows
        )
        assert all(
            row.copies <= 2 and row.taken == row.copies * len(split_words(row.text))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert explode_copies(mixed_df).count() == sum(row.copies for row in actual)


def test_excess_budget_respects_epoch_caps_and_unweighted_sources_are_not_sampled(
    spark,
):
    docs_df = make_corpus(
        spark,
        [(1, "a b", "x"), (2, "a b c", "y"), (3, "a", "z"), (4, None, "wordless")],
    )
    weights_df = make_df(
        spark,
        "source string, weight double",
        [("x", 1.0), ("y", None), ("wordless", 5.0)],
    )
    mixed_df = mix_sources(
        docs_df, weights_df, word_count("text"), budget_share=9, max_epochs=3
    )
    assert sorted(mixed_df.select("doc_id", "target", "taken").collect()) == [
        (1, 6, 6),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_source_mix_query_meets_targets(spark, small_dir):
    documents = read_table(small_dir, "documents")
    actual = queries.source_mix(spark, small_dir).toPandas()
    sizes = (
        documents.text.map(lambda text: len(split_words(text)))
        .groupby(documents.source)
        .sum()
        .to_dict()
    )
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(sizes))}
    expected = targets_by_bisection(sizes, weights, 1.5 * sum(sizes.values()), 2)
    by_source = actual.groupby("source")
    assert len(actual) == len(
        documents
    ) and by_source.target.first().to_dict() == pytest.approx(expected)
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs()
        <= by_source["size"].max() / 2
    ).all()


def test_empty_input_returns_no_rows(spark):
    docs_df = make_corpus(spark, [])
    assert not mix_sources(
        docs_df,
        assign_cyclic_weights(docs_df, [1]),
        word_count("text"),
        budget_share=1,
        max_epochs=1,
    ).collect()
