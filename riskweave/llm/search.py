"""Exact BM25 top-k search using bit-sliced Bloom signatures.

Weighted sums of bit slices give an upper bound on each document's score for each query. The documents with the
highest bounds are scored exactly, and the k-th best score becomes the query's *score threshold*. Documents whose bound
is below the threshold cannot be in the top k and are pruned; the rest are scored exactly from their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskweave.llm.batches import (
    WordCounts,
    enumerate_runs,
    find_run_boundaries,
    split_batches_by_size,
)
from riskweave.llm.columns import MAX_ID, ROW_KEY, select_keyed_texts, null_to_empty
from riskweave.llm.shuffles import join_salted, persist_to_storage
from riskweave.llm.signatures import (
    TERM_COUNT_THRESHOLDS,
    find_candidate_docs,
    sign,
    hash_terms,
)
from riskweave.operators.columns import union_by_name
from riskweave.operators.joins import join_lookup
from riskweave.operators.ranks import with_prefix_aggregates
from riskweave.runtime import create_local_df

MAX_TERMS_PER_BLOCK = 2**19

# All ASCII characters except letters, digits and space.
_SEPARATOR_PATTERN = r"[\x00-\x1F\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_CHUNK_BYTES = 4 * 2**20
_TERMS_PER_QUERY = 128
_TERM_BATCH_SIZE = 2048
_LOOKUP_BATCH_SIZE = 2**20
_SHARD_SCHEMA = """doc array<bigint>, text_hash array<bigint>, length array<bigint>, slices binary,
    terms array<struct<term: string, n_docs: bigint>>"""
_SCORE_SCHEMA = "query bigint, doc bigint, text_hash bigint, score bigint"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring for a corpus of ``n_docs`` non-empty documents with ``n_terms`` terms in total."""

    n_docs: int
    n_terms: int
    k1_tenths: int
    b_percent: int

    def weight(self, doc_freq_sql: str) -> str:
        """Return SQL for the inverse document frequency, in thousandths."""
        return f"floor(1000 * ln({2 * self.n_docs + 2}D / (2 * {doc_freq_sql} + 1)))"

    def saturation(self, term_freqs: np.ndarray, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the saturated term frequency, in millionths. It grows with the frequency and stays below a million."""
        length_norms = (
            100
            - self.b_percent
            + self.b_percent * doc_lengths * self.n_docs // self.n_terms
        )
        return (
            10**9
            * term_freqs
            // np.maximum(1000 * term_freqs + self.k1_tenths * length_norms, 1)
        )

    def step_gains(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return the increase in the saturation upper bound at each term count threshold, per document."""
        max_saturations = self.saturation(
            TERM_COUNT_THRESHOLDS[1:, None] - 1, doc_lengths
        )
        return np.diff(max_saturations, axis=0, prepend=0, append=10**6)


@dataclass(frozen=True)
class SignatureIndex:
    """A search index: the corpus ``texts``, plus persisted ``shards`` of signatures and document frequencies.

    A term is a run of ASCII letters, digits and non-ASCII characters; only A to Z are lowercased.
    """

    texts: DataFrame
    shards: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, bits_per_key: float = 12) -> SignatureIndex:
        """Index ``docs`` in one scan, without a shuffle. Fewer bits mean more rescoring but identical results.

        Each row is a document, so duplicate rows are all counted and searchable. Null and empty texts have no terms.
        """
        texts = select_keyed_texts(docs)
        return cls(
            texts,
            persist_to_storage(
                texts.mapInArrow(partial(_build_shards, bits_per_key), _SHARD_SCHEMA)
            ),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        k1_tenths: int = 12,
        b_percent: int = 25,
        block_terms: int = MAX_TERMS_PER_BLOCK,
    ) -> DataFrame:
        """Return the top ``k`` positive-scoring documents per query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

        ``queries`` has ``item_id`` and ``text``; every occurrence of a term counts. Rows are deduplicated, and texts
        with the same id (including null) form one query. Ties are broken by ``doc_id``, nulls last. A query with no
        indexed terms returns no rows, as does any search of an empty corpus.

        Queries are broadcast in blocks of about ``block_terms`` terms. Each block scans the index and the texts twice.
        """
        if k < 1:
            raise ValueError("k must be positive")
        doc_lengths = self.shards.select(F.explode("length").alias("n"))
        scorer = Bm25(
            *doc_lengths.selectExpr("count(*)", "zeroifnull(sum(n))").first(),
            k1_tenths,
            b_percent,
        )
        items, query_terms = self._weighted_terms(queries, scorer, block_terms)

        spark = queries.sparkSession
        hits = [create_local_df(spark, [], f"{_SCORE_SCHEMA}, rank int")]
        for (block_id,) in sorted(query_terms.select("block").distinct().collect()):
            block_broadcast = spark.sparkContext.broadcast(
                query_terms.filter(F.col("block") == block_id).toArrow()
            )
            hits.append(
                self._search_block(partial(_QueryBlock, block_broadcast, scorer), k)
            )
        ranked = union_by_name(hits).join(items, "query")
        return ranked.select(
            "item.item_id",
            "rank",
            F.nullif("doc", F.lit(MAX_ID)).alias("doc_id"),
            "score",
        )

    def _weighted_terms(
        self, queries: DataFrame, scorer: Bm25, block_terms: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``item`` to ``query`` id mapping, and the ``weight`` of each query term found in the corpus."""
        texts = queries.select(
            F.struct("item_id").alias("item"), null_to_empty("text").alias("text")
        ).distinct()
        tokenized = texts.mapInArrow(
            _tokenize_queries,
            texts.selectExpr("item", "text AS term", "0L AS n").schema,
        )
        query_terms = persist_to_storage(
            tokenized.groupBy("item", "term").agg(F.sum("n").alias("repeats"))
        )
        # Give each query a minimum size, so that the number of queries per block is bounded too.
        query_sizes = query_terms.groupBy("item").agg(
            F.expr(f"greatest(count(*), {_TERMS_PER_QUERY}) AS size")
        )
        offsets = with_prefix_aggregates(
            query_sizes, [], ["item"], sums={"terms": "size", "queries": "1"}
        )
        items = persist_to_storage(
            offsets.selectExpr(
                "item",
                "queries_before AS query",
                f"terms_before DIV {block_terms} AS block",
            )
        )

        query_freqs = query_terms.groupBy("term").agg(F.count("*").alias("n_askers"))
        matched_terms = join_lookup(
            self.shards.select(F.inline("terms")), query_freqs, ["term"]
        )
        idf_weights = persist_to_storage(
            matched_terms.groupBy("term", "n_askers").agg(
                F.expr(scorer.weight("sum(n_docs)")).alias("weight")
            )
        )
        weighted_terms = (
            join_salted(query_terms, idf_weights, "term", "n_askers")
            .filter("weight > 0")
            .join(items, "item")
        )
        return items, persist_to_storage(
            weighted_terms.selectExpr(
                "block", "query", "term", "repeats * weight AS weight"
            )
        )

    def _search_block(self, load_block: Callable[[], _QueryBlock], k: int) -> DataFrame:
        upper_bounds = self.shards.drop("terms").mapInArrow(
            lambda batches: load_block().likeliest(batches, 2 * k), _SCORE_SCHEMA
        )
        seed_docs = (
            _top_k_per_query(upper_bounds, 2 * k)
            .groupBy(ROW_KEY)
            .agg(F.collect_set("query").alias("queries"))
        )
        kth_scores = dict(
            self._rescore(seed_docs, load_block, k)
            .filter(f"rank = {k}")
            .select("query", "score")
            .collect()
        )
        score_thresholds = np.array(
            [kth_scores.get(query_id, 1) for query_id in load_block().queries.tolist()]
        )
        candidates = self.shards.drop("terms").mapInArrow(
            lambda batches: load_block().contenders(batches, score_thresholds),
            "doc bigint, text_hash bigint, queries array<bigint>",
        )
        return persist_to_storage(
            self._rescore(candidates.dropDuplicates(ROW_KEY), load_block, k)
        )

    def _rescore(
        self, candidates: DataFrame, load_block: Callable[[], _QueryBlock], k: int
    ) -> DataFrame:
        texts = join_lookup(self.texts, candidates, ROW_KEY)
        return _top_k_per_query(
            texts.mapInArrow(
                lambda batches: load_block().exact_scores(batches), _SCORE_SCHEMA
            ),
            k,
        )


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` rows per query. Spark also applies the limit within each task, before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), *ROW_KEY)
    )
    return scores.withColumn("rank", rank).filter(F.col("rank") <= k)


def _count_terms(texts: pa.Array) -> WordCounts:
    return WordCounts(
        pc.ascii_lower(pc.replace_substring_regex(texts, _SEPARATOR_PATTERN, " "))
    )


def _tokenize_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches_by_size(batches):
        term_counts = _count_terms(chunk["text"])
        columns = [
            chunk["item"].take(term_counts.texts),
            term_counts.vocabulary.take(term_counts.codes),
            term_counts.counts,
        ]
        yield pa.record_batch(columns, ["item", "term", "n"])


def _build_shards(
    bits_per_key: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per signature shard. The first shard of each chunk also stores the chunk's document frequencies."""
    for chunk in split_batches_by_size(batches, _CHUNK_BYTES):
        term_counts = _count_terms(chunk["text"])
        doc_lengths = pa.array(
            np.bincount(term_counts.texts, term_counts.counts).astype(np.int64)
        )
        doc_freqs = pa.StructArray.from_arrays(
            [term_counts.vocabulary, np.bincount(term_counts.codes)], ["term", "n_docs"]
        )
        for shard_index, (doc_indices, slices) in enumerate(
            sign(term_counts, bits_per_key)
        ):
            columns = [
                _to_single_list_array(column.take(doc_indices))
                for column in (*chunk.select(ROW_KEY), doc_lengths)
            ]
            columns += [
                pa.array([slices.tobytes()]),
                _to_single_list_array(doc_freqs[:0] if shard_index else doc_freqs),
            ]
            yield pa.record_batch(columns, [*ROW_KEY, "length", "slices", "terms"])


def _to_single_list_array(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


class _QueryBlock:
    """The weighted terms of a block of queries. Entries ``starts[i]`` to ``starts[i + 1]`` belong to ``queries[i]``."""

    def __init__(self, query_terms: Broadcast[pa.Table], scorer: Bm25):
        query_terms = query_terms.value.sort_by("query")
        self.scoring = scorer
        encoded = query_terms["term"].combine_chunks().dictionary_encode()
        self.terms = encoded.dictionary
        self.codes = encoded.indices.to_numpy()
        self.weights = query_terms["weight"].to_numpy()
        self.queries, self.owners = np.unique(
            query_terms["query"].to_numpy(), return_inverse=True
        )
        self.starts, self.hashes = find_run_boundaries(self.owners), hash_terms(
            self.terms
        )

    def likeliest(
        self, shards: Iterator[pa.RecordBatch], n: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``n`` documents in ``shards`` with the highest score upper bounds for each query."""
        top_docs = np.zeros((3, len(self.queries), n), np.int64)
        for row_keys, bounds in self._bounds(shards):
            top_indices = np.argpartition(-bounds, min(n, bounds.shape[1]) - 1, axis=1)[
                :, :n
            ]
            merged = np.concatenate(
                [
                    top_docs,
                    [
                        *row_keys[:, top_indices],
                        np.take_along_axis(bounds, top_indices, 1),
                    ],
                ],
                axis=2,
            )
            top_docs = np.take_along_axis(
                merged, np.argpartition(-merged[2], n - 1, axis=1)[None, :, :n], 2
            )
        columns = [self.queries.repeat(n), *top_docs.reshape(3, -1)]
        yield pa.record_batch(columns, ["query", *ROW_KEY, "score"]).filter(
            columns[-1] > 0
        )

    def contenders(
        self, shards: Iterator[pa.RecordBatch], score_thresholds: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield each document whose upper bound meets any query's score threshold, with the matching ``queries``."""
        for row_keys, bounds in self._bounds(shards):
            doc_indices, query_indices = np.nonzero(bounds.T >= score_thresholds)
            offsets = find_run_boundaries(doc_indices)
            query_ids = pa.ListArray.from_arrays(
                offsets.astype(np.int32), self.queries[query_indices]
            )
            yield pa.record_batch(
                [*row_keys[:, doc_indices[offsets[:-1]]], query_ids],
                [*ROW_KEY, "queries"],
            )

    def exact_scores(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Score each ``text`` against its ``queries`` and yield the positive scores."""
        for chunk in split_batches_by_size(batches, _CHUNK_BYTES):
            term_counts = _count_terms(chunk["text"])
            doc_lengths = np.bincount(term_counts.texts, term_counts.counts).astype(
                np.int64
            )
            doc_term_keys = np.append(
                term_counts.texts << 32 | term_counts.codes, MAX_ID
            )
            saturations = np.append(
                self.scoring.saturation(
                    term_counts.counts, doc_lengths[term_counts.texts]
                ),
                0,
            )
            chunk_codes = (
                pc.index_in(self.terms, term_counts.vocabulary)
                .fill_null(len(term_counts.vocabulary))
                .to_numpy()
            )

            doc_indices = pc.list_parent_indices(chunk["queries"]).to_numpy()
            query_ids = chunk["queries"].flatten()
            query_indices = np.searchsorted(self.queries, query_ids.to_numpy())
            query_sizes = np.diff(self.starts)[query_indices]
            for start, end in pairwise(
                find_run_boundaries(np.cumsum(query_sizes) // _LOOKUP_BATCH_SIZE)
            ):
                pair_indices, term_offsets = enumerate_runs(query_sizes[start:end])
                entry_indices = (
                    self.starts[query_indices[start + pair_indices]] + term_offsets
                )
                lookup_keys = (
                    doc_indices[start + pair_indices] << 32
                    | chunk_codes[self.codes[entry_indices]]
                )
                positions = np.searchsorted(doc_term_keys, lookup_keys)
                term_scores = (
                    self.weights[entry_indices]
                    * saturations[positions]
                    * (doc_term_keys[positions] == lookup_keys)
                )
                scores = np.add.reduceat(term_scores, np.flatnonzero(term_offsets == 0))
                columns = [
                    query_ids[start:end],
                    *chunk.select(ROW_KEY).take(doc_indices[start:end]),
                    scores,
                ]
                yield pa.record_batch(columns, ["query", *ROW_KEY, "score"]).filter(
                    scores > 0
                )

    def _bounds(
        self, shards: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each shard's row keys and its query-by-document matrix of score upper bounds."""
        for shard in (row for batch in shards for row in batch.to_struct_array()):
            *row_keys, doc_lengths = (
                shard[name].values.to_numpy() for name in (*ROW_KEY, "length")
            )
            slices = np.frombuffer(shard["slices"].as_buffer(), np.uint8).reshape(
                -1, -(-len(doc_lengths) // 8)
            )
            threshold_gains = self.scoring.step_gains(doc_lengths)
            bounds = np.zeros((len(self.queries), len(doc_lengths)), np.int64)
            for start in range(0, len(self.codes), _TERM_BATCH_SIZE):
                term_batch = slice(start, start + _TERM_BATCH_SIZE)
                query_indices, (codes, column_indices) = self.owners[
                    term_batch
                ], np.unique(self.codes[term_batch], return_inverse=True)
                weights = np.zeros(
                    (query_indices[-1] - query_indices[0] + 1, len(codes))
                )
                weights[query_indices - query_indices[0], column_indices] = (
                    self.weights[term_batch]
                )
                candidates = find_candidate_docs(
                    slices, len(doc_lengths), self.hashes[codes]
                )
                for gains, (term_indices, doc_masks) in zip(
                    threshold_gains, candidates, strict=True
                ):
                    weight_sums = weights[:, term_indices] @ doc_masks.astype(float)
                    bounds[query_indices[0] : query_indices[-1] + 1] += (
                        weight_sums.astype(np.int64) * gains
                    )
            yield np.array(row_keys), bounds
