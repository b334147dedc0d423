"""Cross-document line deduplication, backed by an index that supports incremental inserts and deletes.

A line's *key* is the line with leading and trailing ASCII whitespace stripped and A-Z lowercased. A key is *repeated*
if it occurs in at least two documents, and is then kept only in its *owner*, the document with the smallest id.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.llm.columns import (
    ROW_KEY,
    stash_input_columns,
    select_keyed_texts,
    null_to_empty,
    restore_input_columns,
    row_key_columns,
)
from riskweave.llm.cuckoo import CuckooFilter
from riskweave.llm.shuffles import shuffle_cleanup, join_salted, persist_to_storage
from riskweave.runtime import create_local_df
from riskweave.sources.outputs import OutputStore, compute_version_tag

MIN_KEY_CHARS = 10

_INDEX_NAME = "line_index"
_SNAPSHOT = "snapshot"
_WHITESPACE = " \t\n\v\f\r"
_SHARDS_PER_PARTITION = 8

# Key and value columns of each index table. Tables are append-only, and reads take the latest version of each key.
_TABLE_SCHEMAS = {
    "references": ({"key": "binary", "doc": "bigint"}, {"held": "boolean"}),
    "counts": ({"key": "binary"}, {"n_documents": "bigint", "owner": "bigint"}),
    "filters": ({"shard": "bigint"}, {"tables": "array<binary>"}),
}


def hash_line(line: str, min_chars: int) -> bytes | None:
    """Return a 128-bit digest of the line's key, or None if the key is shorter than ``min_chars``."""
    stripped = line.strip(_WHITESPACE)
    return (
        xxhash.xxh3_128_digest(stripped.encode().lower())
        if len(stripped) >= min_chars
        else None
    )


class LineIndex:
    """Inverted index from lines to documents, with exact counts and a cuckoo filter of repeated keys per shard.

    Texts are never modified in place. :meth:`deduplicate` derives its output from the index, so deleting a document
    transfers its lines to the next owner as if it had never been inserted. Every change is atomic and idempotent,
    and writes only the affected keys and shards.

    Rows that share an id are treated as one document, as are all rows with a null id. An existing index keeps the
    ``min_chars`` and ``n_shards`` it was created with; choose ``n_shards`` so each shard has at most a few million keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        min_chars: int = MIN_KEY_CHARS,
        n_shards: int = 0,
    ):
        self._spark = spark
        self._outputs = OutputStore(spark, folder)
        self._editions = []
        for output_version in self._outputs.editions(_INDEX_NAME):
            self._editions.append(output_version)
            if output_version.tag == compute_version_tag(_SNAPSHOT):
                break
        n_shards = n_shards or _SHARDS_PER_PARTITION * int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        settings = {"min_chars": min_chars, "n_shards": n_shards}
        self._settings = (
            self._editions[0].read_json("settings") if self._editions else settings
        )

    def insert(self, docs: DataFrame) -> None:
        """Index the lines of ``docs``. To replace a document's text, delete it first."""
        self._change(
            self._occurrences(docs).selectExpr("key", "doc", "true AS held").distinct()
        )

    def delete(self, ids: DataFrame) -> None:
        """Remove the documents whose ``doc_id`` is in ``ids`` from the index. Unknown ids are ignored."""
        deleted_ids = (
            select_keyed_texts(ids.select("doc_id", F.lit("").alias("text")))
            .select("doc")
            .distinct()
        )
        live_references = self._newest(
            "references", self._versions("references").join(deleted_ids, "doc")
        ).filter("held")
        self._change(live_references.withColumn("held", F.lit(False)))

    def compact(self) -> None:
        """Compact all changes so far into a single snapshot, from which later reads start."""
        live_conditions = {
            "references": "held",
            "counts": "n_documents > 0",
            "filters": "true",
        }
        with self._outputs.publish(
            _INDEX_NAME, _SNAPSHOT
        ) as output_version, shuffle_cleanup(self._spark):
            for table, condition in live_conditions.items():
                rows = self._newest(table, self._versions(table)).filter(condition)
                output_version.write_table(table, rows.withColumn("version", F.lit(0)))
            output_version.write_json("settings", self._settings)
        self._editions = [output_version]

    def counts(self) -> DataFrame:
        """Return ``(key, n_documents, owner)`` for every key that occurs in at least one document."""
        return self._newest("counts", self._versions("counts")).filter(
            "n_documents > 0"
        )

    def deduplicate(self, docs: DataFrame, drop_emptied: bool = False) -> DataFrame:
        """Remove from each ``text`` the repeated lines owned by other documents.

        Adds ``n_lines`` (before deduplication) and ``n_dropped``. A null or empty text counts as one empty line.
        A line that repeats only within one document is kept. If all of a row's lines are removed, its text becomes
        empty, or the row is dropped when ``drop_emptied`` is set.
        """
        occurrences = persist_to_storage(self._occurrences(docs))
        candidates = self._with_filters(
            occurrences.groupBy("key").count(),
            _probe_shard_filter,
            "key binary, count bigint",
        )
        key_counts = self._newest(
            "counts", self._versions("counts").join(candidates, "key"), "count"
        )
        duplicates = join_salted(
            occurrences,
            persist_to_storage(key_counts.filter("n_documents > 1")),
            "key",
            "count",
        ).filter("doc != owner")
        duplicates_by_row = persist_to_storage(
            duplicates.groupBy(ROW_KEY).agg(F.collect_set("key").alias("lost"))
        )
        min_chars = self._settings["min_chars"]

        def remove_duplicate_lines(
            texts: pa.Array, duplicate_keys: pa.Array
        ) -> pa.Array:
            rows = (
                _remove_lines(text.as_py(), keys.as_py(), min_chars)
                for text, keys in zip(texts, duplicate_keys)
            )
            return pa.array(
                rows,
                pa.struct(
                    {"text": texts.type, "n_lines": pa.int64(), "n_dropped": pa.int64()}
                ),
            )

        deduplicated = F.arrow_udf(
            remove_duplicate_lines, "text string, n_lines bigint, n_dropped bigint"
        )("text", "lost")
        rows = stash_input_columns(
            docs, *row_key_columns(), null_to_empty("text").alias("text")
        ).join(duplicates_by_row, ROW_KEY, "left")
        # Wrap the UDF in explode so it is evaluated once; a filter on a plain projection would evaluate it again.
        rows = rows.withColumn("result", F.explode(F.array(deduplicated)))
        rows = (
            rows.filter("result.n_dropped < result.n_lines") if drop_emptied else rows
        )
        return restore_input_columns(
            rows,
            docs,
            **{
                name: F.col("result")[name] for name in ("text", "n_lines", "n_dropped")
            },
        )

    def _occurrences(self, docs: DataFrame) -> DataFrame:
        min_chars = self._settings["min_chars"]

        def extract_line_keys(texts: pa.Array) -> pa.Array:
            distinct_keys = (
                {hash_line(line, min_chars) for line in text.as_py().split("\n")}
                - {None}
                for text in texts
            )
            return pa.array(map(list, distinct_keys), pa.list_(pa.binary()))

        return select_keyed_texts(docs).select(
            *ROW_KEY,
            F.explode(F.arrow_udf(extract_line_keys, "array<binary>")("text")).alias(
                "key"
            ),
        )

    def _change(self, references: DataFrame) -> None:
        """Upsert ``references`` and recount the affected keys.

        Keys that become repeated are inserted into their shard's filter, and keys no longer repeated are deleted.
        """
        version = F.lit(len(self._editions)).alias("version")
        with self._outputs.publish(_INDEX_NAME) as output_version, shuffle_cleanup(
            self._spark
        ):
            changed_references = output_version.write_table(
                "references", references.select("*", version)
            )
            counts = output_version.write_table(
                "counts", self._recount(changed_references).select("*", version)
            )
            filter_updates = counts.filter(
                "(n_documents > 1) != was_repeated"
            ).selectExpr("key", "was_repeated AS leaves")
            filters = self._with_filters(
                filter_updates,
                _update_shard_filter,
                "shard bigint, tables array<binary>",
            )
            output_version.write_table("filters", filters.select("*", version))
            output_version.write_json("settings", self._settings)
        self._editions.insert(0, output_version)

    def _recount(self, changed_references: DataFrame) -> DataFrame:
        states = changed_references.withColumn("was_held", F.lit(False))
        if self._editions:
            references = self._versions("references")
            affected_keys = persist_to_storage(
                references.groupBy("key")
                .count()
                .join(changed_references.select("key").distinct(), "key")
            )
            previous = join_salted(references, affected_keys, "key", "count")
            previous = self._newest("references", previous).withColumnRenamed(
                "held", "was_held"
            )
            states = changed_references.join(
                previous, ["key", "doc"], "full"
            ).withColumn("held", F.coalesce("held", "was_held"))
        return states.groupBy("key").agg(
            F.count_if("held").alias("n_documents"),
            F.min(F.when(F.col("held"), F.col("doc"))).alias("owner"),
            (F.count_if("was_held") > 1).alias("was_repeated"),
        )

    def _with_filters(
        self,
        keys: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup distinct keys with their shard's filter and apply ``func``. Keys are hashes, so shards are balanced."""
        sharded = keys.withColumn(
            "shard", F.pmod(F.xxhash64("key"), F.lit(self._settings["n_shards"]))
        )
        filters = self._newest("filters", self._versions("filters"))
        return (
            sharded.groupBy("shard")
            .cogroup(filters.groupBy("shard"))
            .applyInArrow(func, schema)
        )

    def _versions(self, table: str) -> DataFrame:
        key_columns, value_columns = _TABLE_SCHEMAS[table]
        schema = ", ".join(
            f"{name} {data_type}"
            for name, data_type in {
                **key_columns,
                **value_columns,
                "version": "int",
            }.items()
        )
        paths = [
            output_version.path_of(f"{table}.parquet")
            for output_version in self._editions
        ]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_df(self._spark, [], schema)
        )

    @staticmethod
    def _newest(table: str, versions: DataFrame, *extra_columns: str) -> DataFrame:
        key_columns, value_columns = _TABLE_SCHEMAS[table]
        return versions.groupBy(*key_columns, *extra_columns).agg(
            *(F.max_by(name, "version").alias(name) for name in value_columns)
        )


def deduplicate_lines(
    docs: DataFrame, min_chars: int = MIN_KEY_CHARS, drop_emptied: bool = False
) -> DataFrame:
    """Index ``docs`` in the shared folder and deduplicate them; see :meth:`LineIndex.deduplicate`."""
    index = LineIndex(docs.sparkSession, min_chars=min_chars)
    index.insert(docs)
    return index.deduplicate(docs, drop_emptied)


def _load_shard_filter(shard: pa.Table) -> CuckooFilter:
    return CuckooFilter(pc.list_flatten(shard["tables"]).to_pylist())


def _probe_shard_filter(keys: pa.Table, shard: pa.Table) -> pa.Table:
    return keys.drop_columns("shard").filter(
        _load_shard_filter(shard).contains(keys["key"].to_numpy())
    )


def _update_shard_filter(turned: pa.Table, shard: pa.Table) -> pa.Table:
    if not len(turned):
        return shard[:0]
    cuckoo_filter = _load_shard_filter(shard)
    cuckoo_filter.delete(turned["key"].filter(turned["leaves"]).to_numpy())
    cuckoo_filter.insert(turned["key"].filter(pc.invert(turned["leaves"])).to_numpy())
    return pa.table(
        {"shard": turned["shard"][:1], "tables": [cuckoo_filter.to_bytes()]}
    )


def _remove_lines(
    text: str, duplicate_keys: list[bytes] | None, min_chars: int
) -> tuple[str, int, int]:
    lines = text.split("\n")
    keys_to_drop = set(duplicate_keys or ())
    retained_lines = (
        [line for line in lines if hash_line(line, min_chars) not in keys_to_drop]
        if keys_to_drop
        else lines
    )
    return "\n".join(retained_lines), len(lines), len(lines) - len(retained_lines)
