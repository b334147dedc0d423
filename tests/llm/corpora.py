"""Small synthetic corpora for tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.columns import MAX_ID
from tests.support import make_df

SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "text_hash",
    "key",
    "node",
    "digest",
    "hash",
    "draw",
    "lost",
    "count",
    "_lane",
    "_input0",
    "a.b",
]


def prose(seed: int, n_words: int, vocabulary: int = 10**6) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty, blank and very long texts, and duplicate rows and IDs."""
    shared_text = prose(901, 70)
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\n\r ", "a"),
        (9004, shared_text, "b"),
        (9004, shared_text, "b"),
        (9004, prose(902, 60), "b"),
        (None, shared_text, "a"),
        (None, f"{prose(903, 60)}\n{shared_text}", None),
        (None, None, None),
        (9005, f"{prose(904, 30_000)}\n{shared_text}", "é"),
        (9006, " naïve 𝒳 \0 end", "a"),
    ]


def make_corpus(spark: SparkSession, rows) -> DataFrame:
    """Build a corpus from (doc_id, text) or (doc_id, text, source) rows and add ``CONFLICTING_COLUMNS``."""
    docs = make_df(spark, SCHEMA, [(*row, "a")[:3] for row in rows])
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def add_stale_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add placeholder output columns that the operator under test must overwrite."""
    return docs.withColumns(dict.fromkeys(names, F.lit("stale")))


def preserves_extra_columns(rows) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def rank(doc_id: int | None) -> int:
    return MAX_ID if doc_id is None else doc_id


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
