"""Corpus processing jobs that run with production settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``benchmark`` (item_id, text)
and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.columns import tokenize, word_count
from riskweave.llm.decontamination import flag_contaminated
from riskweave.llm.jaccard import find_near_duplicate_clusters
from riskweave.llm.languages import fit_language_model, identify_languages
from riskweave.llm.lines import deduplicate_lines
from riskweave.llm.main_text import fit_default_extractor, with_main_text
from riskweave.llm.mixing import assign_cyclic_weights, mix_sources
from riskweave.llm.personal_data import PII_TYPES, with_pii_spans
from riskweave.llm.quality import RuleEnsemble, fit_rule_ensemble, with_quality_scores
from riskweave.llm.search import SignatureIndex
from riskweave.llm.substrings import remove_repeated_spans
from riskweave.llm.token_counts import with_token_counts
from riskweave.runtime import materialize
from riskweave.sources import files

SOURCE_WEIGHTS = (3, 1, 2)
TOKEN_BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
QUALITY_THRESHOLD = 0.3
HITS_PER_ITEM = 20
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def read_text_table(
    spark: SparkSession, input_dir: str, name: str = "documents", key: str = "doc_id"
) -> DataFrame:
    """Read a table that needs expensive per-row processing.

    A single file may be read as one partition, so it is repartitioned by ``key`` to use all cores.
    """
    table = read_table(spark, input_dir, name)
    if files.is_directory(spark, f"{input_dir}/{name}.parquet"):
        return table
    return table.repartition(spark.sparkContext.defaultParallelism, key)


def build_production_mix(docs: DataFrame, size: Column) -> DataFrame:
    """Mix ``docs`` with the production weights, budget and epoch limit."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(
        docs, weights, size, budget_share=TOKEN_BUDGET_RATIO, max_epochs=MAX_EPOCHS
    )


def source_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix."""
    sizes = read_text_table(spark, input_dir).select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mixed = build_production_mix(materialize(sizes), F.col("size"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def personal_data_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's counts and digest of unobfuscated PII spans, plus all spans including obfuscated ones."""
    plain_spans = F.filter("spans", lambda span: ~span["disguised"])

    def count_plain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column | str) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    return with_pii_spans(read_text_table(spark, input_dir)).select(
        "doc_id",
        *map(count_plain_spans, PII_TYPES),
        F.sha2(serialize_spans(plain_spans), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        (F.size("spans") - F.size(plain_spans)).cast("long").alias("n_disguised"),
    )


def page_articles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads, comments and other boilerplate."""
    extracted = with_main_text(
        read_text_table(spark, input_dir, "pages", "page_id"),
        fit_default_extractor(spark),
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and match count (five-word shingles, Jaccard similarity >= 0.8)."""
    return find_near_duplicate_clusters(read_text_table(spark, input_dir))


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    docs = read_text_table(spark, input_dir).select("doc_id", "text")
    return flag_contaminated(docs, read_table(spark, input_dir, "benchmark")).drop(
        "text"
    )


def line_dedup_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report, per document, the number of lines duplicated from earlier documents and a digest of the remaining text."""
    deduplicated = deduplicate_lines(read_text_table(spark, input_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def substring_dedup_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report, per document, the number of words in 50-grams seen in earlier documents and a digest of the other words."""
    deduplicated = remove_repeated_spans(read_text_table(spark, input_dir))
    digest = F.sha2(F.array_join(tokenize("text"), " "), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def _is_held_out(n_parts: int = 5, part: int = 0) -> Column:
    """Return whether ``doc_id`` hashes into the deterministic evaluation split. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_parts).eqNullSafe(part)


def quality_model(spark: SparkSession, input_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the labels that are not held out."""
    labels = read_table(spark, input_dir, "labels").filter(~_is_held_out())
    return fit_rule_ensemble(read_text_table(spark, input_dir), labels)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's probability of good quality and its predicted label."""
    scored = with_quality_scores(
        read_text_table(spark, input_dir),
        quality_model(spark, input_dir),
        QUALITY_THRESHOLD,
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def token_counts(
    spark: SparkSession, input_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Count each document's unigram tokens. ``model_path`` defaults to the vocabulary file in ``$TOKENIZER_DIR``."""
    model_path = model_path or os.path.join(
        os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return with_token_counts(read_text_table(spark, input_dir), model_path).select(
        "doc_id", "n_tokens"
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language using word frequencies from a 75% training split of the corpus."""
    docs = read_text_table(spark, input_dir)
    held_out = _is_held_out(n_parts=4, part=2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_search(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top documents for each benchmark item, ranked by BM25."""
    index = SignatureIndex.build(read_text_table(spark, input_dir))
    return index.search(read_table(spark, input_dir, "benchmark"), HITS_PER_ITEM)
