"""Build a training mix from raw documents: ``spark-submit corpus_pipeline.py INPUT_DIR OUTPUT_DIR``.

Each stage reads the full output of the previous one and is written as Parquet before the next starts. Null texts
are treated as empty, null ids sort last, other columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.columns import stash_input_columns, restore_input_columns, word_count
from riskweave.llm.decontamination import drop_contaminated
from riskweave.llm.jaccard import drop_near_duplicates
from riskweave.llm.lines import deduplicate_lines
from riskweave.llm.mixing import explode_copies
from riskweave.llm.quality import filter_by_quality
from riskweave.llm.queries import (
    QUALITY_THRESHOLD,
    build_production_mix,
    quality_model,
    read_table,
    read_text_table,
)
from riskweave.llm.shuffles import persist_to_storage
from riskweave.runtime import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model trained on the labels in ``sf_dir``. Rows are scored independently."""
    return filter_by_quality(docs, quality_model(spark, sf_dir), QUALITY_THRESHOLD)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, keeping each in the first document that has it, and recompute ``n_chars``.

    Documents that lose all their lines are dropped. Rows with the same id are not deduplicated against each other.
    """
    deduplicated = deduplicate_lines(
        stash_input_columns(docs, F.col("doc_id"), F.col("text")), drop_emptied=True
    )
    return restore_input_columns(
        deduplicated, docs, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id per near-duplicate group. Identical rows and empty texts count as duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_contamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item of the benchmark in ``sf_dir``, either verbatim or with different values.

    Matching depends only on the text, so duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def resample_to_source_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample rows so that each source matches its target weight.

    ``epoch`` numbers the copies of a row and overwrites any input column of that name. Duplicate rows count separately.
    """
    mixed = build_production_mix(
        stash_input_columns(docs, F.col("doc_id"), F.col("source"), F.col("text")),
        word_count("text"),
    )
    return restore_input_columns(explode_copies(mixed), docs, epoch=F.col("epoch"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_contamination),
    ("source_mix", resample_to_source_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_text_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = persist_to_storage(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "input_dir", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="new folder for the training mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.input_dir).write.parquet(arguments.output_dir)
