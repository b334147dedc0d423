"""Word-based language identification with backoff to character n-grams (Jauhiainen et al., 2016).

A *word* is a lowercased sequence of Unicode letters and marks. The *gain* of a word or n-gram for a language is its
log frequency in that language minus the smoothed log frequency of an unseen feature, scaled by 1000. Gains are
integers, so their sums do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.matrices import to_list_array
from riskweave.functions.scalars import array_literal
from riskweave.llm.batches import WordCounts, split_batches_by_size
from riskweave.llm.columns import null_to_empty
from riskweave.llm.shuffles import join_salted, persist_to_storage
from riskweave.operators.columns import union_by_name
from riskweave.operators.joins import join_lookup
from riskweave.runtime import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_GAIN_SCALE = 1000
_SMOOTHING_COUNT = 0.1
_CHUNK_BYTES = 4 * 2**20
_MAX_BROADCAST_WORD_LENGTH = 40


@dataclass(frozen=True)
class LanguageModel:
    """Persisted tables of each ``feature``, its count ``n`` and its ``gains``, one per entry in ``languages``.

    ``grams`` holds one table per n-gram length, longest first. Languages are sorted by descending word count.
    """

    languages: list[str]
    words: DataFrame
    grams: dict[int, DataFrame]


def fit_language_model(labelled: DataFrame, max_gram: int = 5) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` by counting words and their n-grams of up to ``max_gram`` characters.

    Rows with a null language are skipped, and duplicate rows are counted each time. Word counts are pre-aggregated
    before the shuffle, and n-grams are extracted from the distinct words.
    """
    texts = labelled.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), null_to_empty("text").alias("text")
    )
    partial_counts = texts.mapInArrow(
        _count_words, "lang string, feature string, n bigint"
    )
    counts = persist_to_storage(
        partial_counts.groupBy("feature", "lang").agg(F.sum("n").alias("n"))
    )

    lengths = range(max_gram, 0, -1)
    ngram_totals = (
        F.expr(
            f"sum(n * greatest(length(feature) + {2 * len(_get_ngram_padding(n)) + 1 - n}, 0))"
        )
        for n in lengths
    )
    totals = collect_bounded(
        counts.groupBy("lang").agg(F.sum("n"), *ngram_totals),
        MAX_LANGUAGES,
        "languages",
    )
    totals.sort(key=lambda row: (-row[1], row.lang))
    languages = [row.lang for row in totals]
    word_totals, *ngram_totals = (
        [row[column] for row in totals] for column in range(1, 2 + max_gram)
    )
    ngram_tables = {
        length: _build_gain_table(
            counts.withColumn("feature", _explode_ngrams("feature", length)),
            languages,
            total,
        )
        for length, total in zip(lengths, ngram_totals, strict=True)
    }
    return LanguageModel(
        languages, _build_gain_table(counts, languages, word_totals), ngram_tables
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = 32 * 2**20
) -> DataFrame:
    """Return ``doc_id``, the language with the highest total gain (``lang_pred``) and a ``score`` for each input row.

    An in-vocabulary word contributes its own gains. Any other word contributes the mean gains of its known n-grams at
    the longest length with a match. The score is the predicted language's posterior probability under a uniform prior.
    Ties, such as for a text of unseen letters, resolve to the language with the most training words. The result is
    ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Each row is scored
    independently, using only ``text``.

    The most frequent words that fit in ``broadcast_bytes`` are broadcast and scored map-side. All others are scored
    through joins, so this setting does not affect the results. Document texts are never shuffled.
    """
    if not model.languages:
        return docs.select(
            "doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    n_languages = len(model.languages)
    rows = persist_to_storage(
        _score_common_words(docs, model, broadcast_bytes).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    occurrences = rows.select("row", F.inline("other_words"))
    distinct_words = persist_to_storage(
        occurrences.groupBy("word").agg(F.count("*").alias("n_uses"))
    )
    scored_occurrences = join_salted(
        occurrences, _lookup_word_gains(distinct_words, model), "word", "n_uses"
    )
    other_gains = scored_occurrences.groupBy("row").agg(
        _build_language_array("sum(n * gains[{}])", n_languages).alias("other_gains")
    )
    totals = (
        rows.drop("other_words")
        .join(other_gains.hint("merge"), "row", "left")
        .selectExpr(
            "doc_id",
            "has_letter",
            "coalesce(zip_with(gains, other_gains, (a, b) -> a + b), gains) AS total",
        )
    )
    prediction_sql = f"{array_literal(model.languages, 'STRING')}[int(array_position(total, best)) - 1]"
    normalizer_sql = f"aggregate(total, 0D, (odds, gain) -> odds + exp((gain - best) / {_GAIN_SCALE}))"
    return totals.withColumn("best", F.array_max("total")).selectExpr(
        "doc_id",
        f"IF(has_letter, {prediction_sql}, '{UNDETERMINED}') AS lang_pred",
        f"IF(has_letter, 1 / {normalizer_sql}, 0D) AS score",
    )


def _to_word_counts(texts: pa.Array) -> WordCounts:
    return WordCounts(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\pL\pM ]+", " "))
    )


def _get_ngram_padding(length: int) -> str:
    """Return the padding that marks word boundaries. Unigrams get none, since a space alone is uninformative."""
    return " " if length > 1 else ""


def _explode_ngrams(word_col: str, length: int) -> Column:
    """Explode the padded word into one row per character n-gram."""
    padded = F.concat(
        F.lit(_get_ngram_padding(length)), word_col, F.lit(_get_ngram_padding(length))
    )
    return F.explode(F.regexp_extract_all(padded, F.lit(f"(?=(.{{{length}}})).")))


def _build_language_array(sql_template: str, n_languages: int) -> Column:
    return F.expr(f"array({', '.join(map(sql_template.format, range(n_languages)))})")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches_by_size(batches, _CHUNK_BYTES):
        words = _to_word_counts(chunk["text"])
        languages = chunk["lang"].dictionary_encode()
        occurrences = pa.table(
            {
                "lang": languages.indices.take(words.texts),
                "code": words.codes,
                "n": words.counts,
            }
        )
        for sums in (
            occurrences.group_by(["lang", "code"], use_threads=False)
            .aggregate([("n", "sum")])
            .to_batches()
        ):
            columns = [
                languages.dictionary.take(sums["lang"]),
                words.vocabulary.take(sums["code"]),
                sums["n_sum"],
            ]
            yield pa.record_batch(columns, ["lang", "feature", "n"])


def _build_gain_table(
    counts: DataFrame, languages: Sequence[str], totals: Sequence[int]
) -> DataFrame:
    def compute_gain(language: str, total: int) -> Column:
        count = F.sum(F.when(F.col("lang") == language, F.col("n")))
        return F.zeroifnull(
            F.rint(
                _GAIN_SCALE
                * F.ln(count * (max(totals) / max(total, 1) / _SMOOTHING_COUNT))
            )
        )

    gains = F.array(*map(compute_gain, languages, totals)).cast("array<int>")
    return persist_to_storage(
        counts.groupBy("feature").agg(F.sum("n").alias("n"), gains.alias("gains"))
    )


def _score_common_words(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int
) -> DataFrame:
    """Return each row's summed ``gains`` over the broadcast vocabulary, and its ``other_words`` with their counts."""
    short_words = model.words.filter(
        F.octet_length("feature") <= _MAX_BROADCAST_WORD_LENGTH
    )
    max_words = broadcast_bytes // (
        _MAX_BROADCAST_WORD_LENGTH + 4 * (len(model.languages) + 1)
    )
    # Find the frequency cutoff from a histogram of a few hundred bins, so no task has to sort the words.
    count_bin = F.floor(8 * F.log2("n"))
    histogram = sorted(short_words.groupBy(count_bin).count().collect(), reverse=True)
    selected_bins = [
        row[0]
        for row, cumulative in zip(
            histogram, np.cumsum([row[1] for row in histogram]), strict=True
        )
        if cumulative <= max_words
    ]
    common_words = (
        short_words.filter(count_bin.isin(selected_bins))
        .select("feature", "gains")
        .toArrow()
    )
    gains = (
        common_words["gains"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(model.languages))
    )
    broadcast_lookup = docs.sparkSession.sparkContext.broadcast(
        (common_words["feature"].combine_chunks(), gains.T.copy())
    )

    texts = docs.select(
        F.col("doc_id").cast("long"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(
        lambda batches: map(
            partial(_score_chunk, *broadcast_lookup.value),
            split_batches_by_size(batches, _CHUNK_BYTES),
        ),
        "doc_id bigint, has_letter boolean, gains array<bigint>, other_words array<struct<word: string, n: bigint>>",
    )


def _score_chunk(
    common: pa.Array, gains: np.ndarray, piece: pa.RecordBatch
) -> pa.RecordBatch:
    words = _to_word_counts(piece["text"])
    word_indices = (
        pc.index_in(words.vocabulary, common).fill_null(-1).to_numpy()[words.codes]
    )
    is_other = word_indices < 0
    text_indices, word_indices, counts = (
        words.texts[~is_other],
        word_indices[~is_other],
        words.counts[~is_other],
    )
    sums = np.stack(
        [
            np.bincount(text_indices, counts * language_gains[word_indices], len(piece))
            for language_gains in gains
        ],
        axis=1,
    )
    other_words = pa.StructArray.from_arrays(
        [words.vocabulary.take(words.codes[is_other]), words.counts[is_other]],
        ["word", "n"],
    )
    offsets = np.searchsorted(words.texts[is_other], np.arange(len(piece) + 1)).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "doc_id": piece["doc_id"],
            "has_letter": pc.match_substring_regex(piece["text"], r"\pL"),
            "gains": to_list_array(sums.astype(np.int64)),
            "other_words": pa.ListArray.from_arrays(offsets, other_words),
        }
    )


def _lookup_word_gains(distinct_words: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``gains`` to distinct words. Only words that are still unmatched back off to shorter n-grams."""
    vocabulary = model.words.selectExpr("feature AS word", "gains")
    lookups = [
        persist_to_storage(
            distinct_words.join(vocabulary.hint("merge"), "word", "left")
        )
    ]
    mean_gains = _build_language_array(
        "int(rint(avg(gains[{}])))", len(model.languages)
    )
    for length, ngram_table in model.grams.items():
        unmatched = lookups[-1].filter("gains IS NULL").select("word", "n_uses")
        if unmatched.isEmpty():
            break
        ngram_gains = join_lookup(
            unmatched.withColumn("feature", _explode_ngrams("word", length)),
            ngram_table.drop("n"),
            ["feature"],
        )
        lookups.append(
            persist_to_storage(
                unmatched.join(
                    ngram_gains.groupBy("word").agg(mean_gains.alias("gains")),
                    "word",
                    "left",
                )
            )
        )
    return union_by_name(lookups).filter("gains IS NOT NULL")
