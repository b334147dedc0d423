"""Corpus pipeline tests on synthetic documents, each designed to trigger a specific stage."""

from __future__ import annotations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from riskweave.llm.shuffles import persist_to_storage
from tests.llm.corpora import (
    make_corpus,
    make_edge_case_rows,
    preserves_extra_columns,
    prose,
    add_stale_columns,
)
from tests.support import write_table

FOOTER = prose(500, 8)
ITEM = "which of these rivers runs through the old town before it meets the sea in the north"
CLEAN_DOCS = [(i, f"{prose(i, 80)}\n{FOOTER}", "ab"[i % 2]) for i in range(30)]
SPAM_DOCS = [(100 + i, f"BUY{i}!! $$$ " * 30, "a") for i in range(20)]
DUPLICATE_AND_CONTAMINATED_DOCS = [
    (200, CLEAN_DOCS[3][1], "a"),
    (201, f"{prose(4, 80)} more", "a"),
    (202, f"{prose(600, 200)} {ITEM}", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    df = make_corpus(
        spark,
        CLEAN_DOCS
        + SPAM_DOCS
        + DUPLICATE_AND_CONTAMINATED_DOCS
        + make_edge_case_rows(),
    ).withColumn("n_chars", F.length("text").cast("long"))
    return df.withColumns(
        {name: F.lit(-1) for name in ("score", "size", "n_lines", "copies")}
    )


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    write_table(path, "documents", docs.toArrow())
    write_table(
        path,
        "labels",
        pa.table(
            {
                "doc_id": [row[0] for row in CLEAN_DOCS + SPAM_DOCS],
                "quality": [1] * 30 + [0] * 20,
            }
        ),
    )
    write_table(path, "benchmark", pa.table({"item_id": [1], "text": [ITEM]}))
    return str(path)


def test_each_stage_drops_expected_docs_and_preserves_columns(spark, docs, folder):
    stage_dfs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(persist_to_storage(stage(spark, stage_dfs[-1], folder)))
    assert [df.dtypes for df in stage_dfs[1:]] == [
        *[docs.dtypes] * 4,
        [*docs.dtypes, ("epoch", "bigint")],
    ]

    stage_rows = [df.collect() for df in stage_dfs]
    ids = [
        {row.doc_id for row in rows if row.doc_id is not None and row.doc_id < 9000}
        for rows in stage_rows[:5]
    ]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        {row[0] for row in SPAM_DOCS},
        {200},
        {201},
        {202},
    ]
    assert [row.doc_id for row in stage_rows[2] if FOOTER in row.text] == [0]
    assert all(
        row.n_chars == len(row.text) and row.size == row.copies == row.n_lines == -1
        for row in stage_rows[5]
    )
    assert {row.epoch for row in stage_rows[5]} == {1, 2} and preserves_extra_columns(
        stage_rows[5]
    )


def test_resampling_overwrites_existing_epoch_column(spark, docs, folder):
    resampled_df = corpus_pipeline.resample_to_source_weights(
        spark, add_stale_columns(docs, "epoch"), folder
    )
    assert resampled_df.columns == [*docs.columns, "epoch"] and {
        row.epoch for row in resampled_df.collect()
    } == {1, 2}


def test_empty_corpus_returns_no_rows(spark, docs, folder, tmp_path):
    write_table(tmp_path, "documents", docs.limit(0).toArrow())
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{folder}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
