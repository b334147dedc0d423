"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_ID = 2**63 - 1
ROW_KEY = ["doc", "text_hash"]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def tokenize(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract all matches of ``pattern``, by default words delimited by ASCII whitespace."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def word_count(text: Column | str) -> Column:
    return F.size(tokenize(text)).cast("long")


def row_key_columns() -> list[Column]:
    """Return the non-null ``ROW_KEY`` columns, which distinguish different texts with duplicate or null ids."""
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return [doc.alias("doc"), F.xxhash64(null_to_empty("text")).alias("text_hash")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the row key and the text, replacing null text with an empty string."""
    return docs.select(*row_key_columns(), null_to_empty("text").alias("text"))


def stash_input_columns(docs: DataFrame, *working_cols: Column) -> DataFrame:
    """Add the aliased ``working_cols`` and give all input columns temporary names to avoid collisions."""
    temp_names = [f"_input{position}" for position in range(len(docs.columns))]
    return docs.select("*", *working_cols).toDF(
        *temp_names, *docs.select(*working_cols).columns
    )


def restore_input_columns(
    stashed: DataFrame, docs: DataFrame, /, **results: Column
) -> DataFrame:
    """Undo :func:`stash_input_columns` and add ``results``, replacing input columns of the same name in place."""
    columns = [
        results.get(name.lower(), F.col(f"_input{position}")).alias(name)
        for position, name in enumerate(docs.columns)
    ]
    input_names = {name.lower() for name in docs.columns}
    return stashed.select(
        *columns,
        *(
            value.alias(name)
            for name, value in results.items()
            if name not in input_names
        ),
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def count_less_than(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(
        F.sequence(F.log2(F.size(sorted_array) + 1).cast("int"), F.lit(0), F.lit(-1)),
        F.lit(0),
        search_step,
    )
