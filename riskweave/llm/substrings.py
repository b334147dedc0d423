"""Substring deduplication: remove long word sequences that already occur in an earlier document.

Candidate source passages are grouped into *reference shards*, each indexed by a suffix automaton. Documents are
streamed through the automata to compute matching statistics, and the maximal matched spans are removed. Matching every
document against every shard would be quadratic, so a hash prefilter selects which passages probe which shards.
Only the automata decide what is removed, by comparing the actual words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.columns import (
    ROW_KEY,
    stash_input_columns,
    select_keyed_texts,
    null_to_empty,
    restore_input_columns,
    row_key_columns,
)
from riskweave.llm.passages import find_candidate_sources, find_candidate_passages
from riskweave.llm.shuffles import join_salted, scratch_storage, persist_to_storage
from riskweave.llm.suffix_automaton import SuffixAutomaton

_SPAN_ARROW_SCHEMA = pa.schema(dict.fromkeys([*ROW_KEY, "start", "end"], pa.int64()))
_SPAN_SCHEMA = ", ".join(f"{name} bigint" for name in _SPAN_ARROW_SCHEMA.names)
_PROBES_PER_SALT_BUCKET = 1024
_WORD_WITH_SPACE_PATTERN = re.compile(r"[^ \t-\r]+[ \t-\r]*")


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    *,
    shard_words: int = 16_384,
    broadcast_shards: int = 16,
) -> DataFrame:
    """Remove from each ``text`` every ``min_words``-word sequence that also occurs under a smaller ``doc_id``.

    Adds ``n_words`` (before removal) and ``n_removed``. Each word is removed with its trailing whitespace. Matching
    uses the original input, and rows with the same id or a null id are not deduplicated against each other. Null
    texts become empty, and texts shorter than ``min_words`` are unchanged.

    A shard holds about ``shard_words`` words. The automata of the ``broadcast_shards`` most probed shards are
    broadcast, provided each holds at most twice that many words. Other shards are cogrouped with their probes in
    a shuffle.
    """
    with scratch_storage(docs.sparkSession) as persist:
        candidates = find_candidate_passages(
            select_keyed_texts(docs), min_words, persist
        )
        passages = candidates.drop("traces")
        sources = find_candidate_sources(candidates, persist)
        references = persist(
            passages.join(sources.selectExpr("source AS passage").distinct(), "passage")
        )
        n_shards = (references.agg(F.sum("n_words")).first()[0] or 0) // shard_words + 1
        references = references.withColumn(
            "shard", F.expr(f"pmod(xxhash64(passage), {n_shards})")
        )
        probes = sources.selectExpr(
            "passage", f"pmod(xxhash64(source), {n_shards}) AS shard"
        ).distinct()
        spans = _find_duplicate_spans(
            passages, probes, references, min_words, broadcast_shards, 2 * shard_words
        )

    def deduplicate_texts(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = (
            _remove_spans(text.as_py(), text_spans.as_py())
            for text, text_spans in zip(texts, span_lists)
        )
        return pa.array(
            rows,
            pa.struct(
                {"text": texts.type, "n_words": pa.int64(), "n_removed": pa.int64()}
            ),
        )

    deduplicated = F.arrow_udf(
        deduplicate_texts, "text string, n_words bigint, n_removed bigint"
    )("text", "spans")
    # Spans grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    joined = stash_input_columns(
        docs, *row_key_columns(), null_to_empty("text").alias("text")
    ).join(spans.hint("shuffle_hash"), ROW_KEY, "left")
    return restore_input_columns(
        joined,
        docs,
        **{name: deduplicated[name] for name in ("text", "n_words", "n_removed")},
    )


def _find_duplicate_spans(
    passages: DataFrame,
    probes: DataFrame,
    references: DataFrame,
    min_words: int,
    max_broadcast_shards: int,
    max_broadcast_words: int,
) -> DataFrame:
    """Return the ``spans`` to remove per row key. Hot shards that are not broadcast are salted to avoid skew."""
    shard_sizes = references.groupBy("shard").agg(F.sum("n_words").alias("size"))
    shard_stats = probes.groupBy("shard").count().join(shard_sizes, "shard")
    shard_stats = persist_to_storage(
        shard_stats.withColumn(
            "n_lanes", F.ceil(F.col("count") / _PROBES_PER_SALT_BUCKET)
        )
    )
    hot_shards = (
        shard_stats.filter(F.col("size") <= max_broadcast_words)
        .orderBy(F.desc("count"), "shard")
        .limit(max_broadcast_shards)
    )
    is_broadcast = F.col("shard").isin([row.shard for row in hot_shards.collect()])
    serialized_automata = (
        references.filter(is_broadcast)
        .groupBy("shard")
        .applyInArrow(_serialize_shard_automaton, "shard bigint, automaton binary")
    )
    automata = passages.sparkSession.sparkContext.broadcast(
        dict(serialized_automata.collect())
    )

    def match_broadcast_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        load_automaton = cache(
            lambda shard: SuffixAutomaton.from_bytes(automata.value[shard])
        )
        for batch in batches:
            for shard in batch["shard"].unique():
                yield _match_passages(
                    batch.filter(pc.equal(batch["shard"], shard)),
                    load_automaton(shard.as_py()),
                    min_words,
                )

    def match_shuffled_shard(probe_passages: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.table(
            _match_passages(probe_passages, _build_automaton(shard), min_words)
        )

    probe_passages = join_salted(probes, shard_stats, "shard", "count").join(
        passages, "passage"
    )
    salted_probes = probe_passages.filter(~is_broadcast).withColumn(
        "lane", F.expr("pmod(hash(passage), n_lanes)")
    )
    replicated_references = references.filter(~is_broadcast).join(shard_stats, "shard")
    replicated_references = replicated_references.selectExpr(
        "shard", "doc", "text", "explode(sequence(0, n_lanes - 1)) AS lane"
    )
    cogrouped = salted_probes.groupBy("shard", "lane").cogroup(
        replicated_references.groupBy("shard", "lane")
    )
    spans = probe_passages.filter(is_broadcast).mapInArrow(
        match_broadcast_shards, _SPAN_SCHEMA
    )
    spans = spans.union(cogrouped.applyInArrow(match_shuffled_shard, _SPAN_SCHEMA))
    try:
        return persist_to_storage(
            spans.groupBy(ROW_KEY).agg(
                F.collect_set(F.array("start", "end")).alias("spans")
            )
        )
    finally:
        automata.destroy()


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    words = (text.split(" ") for text in shard["text"].to_pylist())
    return SuffixAutomaton.build(zip(shard["doc"].to_pylist(), words, strict=True))


def _serialize_shard_automaton(shard: pa.Table) -> pa.Table:
    return pa.table(
        {"shard": shard["shard"][:1], "automaton": [_build_automaton(shard).to_bytes()]}
    )


def _match_passages(
    probe_passages: pa.Table | pa.RecordBatch,
    automaton: SuffixAutomaton,
    min_words: int,
) -> pa.RecordBatch:
    spans = [
        passage | {"start": passage["start"] + start, "end": passage["start"] + end}
        for passage in probe_passages.select([*ROW_KEY, "start", "text"]).to_pylist()
        for start, end in automaton.earlier_spans(
            passage["doc"], passage["text"].split(" "), min_words
        )
    ]
    return pa.RecordBatch.from_pylist(spans, _SPAN_ARROW_SCHEMA)


def _remove_spans(text: str, spans: list[list[int]] | None) -> tuple[str, int, int]:
    if not spans:
        return text, len(text.encode().split()), 0
    words = _WORD_WITH_SPACE_PATTERN.findall(text)
    retained_words = []
    cursor = 0
    for start, end in sorted(spans):
        retained_words += words[cursor:start]
        cursor = max(cursor, end)
    retained_words += words[cursor:]
    return (
        text[: text.index(words[0])] + "".join(retained_words),
        len(words),
        len(words) - len(retained_words),
    )
