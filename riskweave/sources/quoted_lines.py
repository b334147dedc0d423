"""Read CSV records containing quoted newlines, with one task per input split instead of one per file.

A newline ends a record if and only if an even number of quotes precede it in the file (RFC 4180). Quotes are first
counted per split, and the running total determines whether a split starts inside a quoted field. Each task then joins
its lines into records. Only fragments of records that cross a split boundary are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.runtime import materialize

_FRAGMENT_SCHEMA = (
    "split bigint, is_first boolean, has_start boolean, has_end boolean, bytes binary"
)


def read_records(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Return each ``record`` in the files at ``path``, without its line terminator, and an ``is_header`` flag.

    Empty lines are skipped. An unclosed quote raises an error. The encoding must be ASCII-compatible.
    """
    raw_df = spark.read.text(path, lineSep="\n")
    # Materialize the scan because split boundaries change when the cluster gains or loses an executor.
    lines = materialize(
        raw_df.select(
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("start"),
            F.col("value").cast("binary").alias("bytes"),
            (F.regexp_count("value", F.lit('"')) % 2).alias("parity"),
        )
    )
    aggs = F.sum("parity").alias("quotes"), F.expr(
        "count_if(bytes NOT IN (X'', X'0D')) AS n_lines"
    )
    preceding = (
        Window.partitionBy("file")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    quotes_before, lines_before = (
        F.zeroifnull(F.sum(name).over(preceding)) for name in ("quotes", "n_lines")
    )
    splits_df = (
        lines.groupBy("file", "start")
        .agg(*aggs)
        .select("file", "start", quotes_before % 2, lines_before == 0)
    )
    # Collects only one row per split, comparable to the split list Spark already keeps for the scan.
    split_states = {
        row[:2]: (split_id, *row[2:])
        for split_id, row in enumerate(sorted(splits_df.collect()))
    }
    fragments = lines.mapInArrow(
        lambda batches: _pieces(batches, split_states), _FRAGMENT_SCHEMA
    )

    partial_records = materialize(fragments.filter("NOT (has_start AND has_end)"))
    boundaries = sorted(
        partial_records.select("split", "has_start", "has_end").collect()
    )
    if sum(b.has_start - b.has_end for b in boundaries):
        raise ValueError(f"MALFORMED record: a quote in {path} is never closed")
    record_numbers = pa.table(
        [
            [b.split for b in boundaries],
            [b.has_start for b in boundaries],
            np.cumsum([b.has_start for b in boundaries]),
        ],
        schema=pa.schema(
            {"split": pa.int64(), "has_start": pa.bool_(), "record_no": pa.int64()}
        ),
    )
    ordered_bytes = "sort_array(collect_list(struct(split, bytes))).bytes"
    merged = (
        partial_records.join(
            spark.createDataFrame(record_numbers), ["split", "has_start"]
        )
        .groupBy("record_no")
        .agg(
            F.bool_or("is_first").alias("is_first"),
            F.expr(
                f"binary(array_join(CAST({ordered_bytes} AS ARRAY<STRING>), char(10))) AS bytes"
            ),
        )
    )
    complete = (
        fragments.filter("has_start AND has_end")
        .select("is_first", "bytes")
        .union(merged.drop("record_no"))
    )
    decoded = (
        F.col("bytes").cast("string")
        if encoding.upper() == "UTF-8"
        else F.decode("bytes", encoding)
    )
    records = complete.select(
        F.col("is_first").alias("is_header"),
        F.rtrim(decoded, F.lit("\r")).alias("record"),
    )
    return records.filter("record != ''")


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
    for batch in filter(len, batches):
        file_ids = batch["file"].to_numpy()
        split_starts = batch["start"].to_numpy()
        boundaries = 1 + np.flatnonzero(
            (file_ids[1:] != file_ids[:-1]) | (split_starts[1:] != split_starts[:-1])
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield (int(file_ids[start]), int(split_starts[start])), batch[start:end]


def _pieces(
    batches: Iterator[pa.RecordBatch], split_states: dict
) -> Iterator[pa.RecordBatch]:
    """Yield each split's complete records, plus fragments of records that cross its boundaries."""
    for split_key, split_batches in groupby(
        _group_by_split(batches), lambda item: item[0]
    ):
        split_id, parity, expect_header = split_states[split_key]
        has_start = not parity
        pending = pa.array([], pa.binary())
        for _, batch in split_batches:
            parities = (parity + batch["parity"].to_numpy().cumsum()) % 2
            offsets = np.r_[0, len(pending) + 1 + np.flatnonzero(parities == 0)].astype(
                np.int32
            )
            lines = pa.concat_arrays([pending, batch["bytes"].cast(pa.binary())])
            records = _join_lines(lines, offsets)
            parity = parities[-1]
            pending = lines[offsets[-1] :]
            if len(records):
                is_nonempty = ~pc.is_in(records, pa.array([b"", b"\r"])).to_numpy(
                    zero_copy_only=False
                )
                is_first = expect_header & is_nonempty & (is_nonempty.cumsum() == 1)
                yield _build_record_batch(
                    split_id,
                    is_first,
                    has_start | (np.arange(len(records)) > 0),
                    True,
                    records,
                )
                has_start = True
                expect_header = expect_header and not is_nonempty.any()
        if len(pending):
            yield _build_record_batch(
                split_id,
                expect_header,
                has_start,
                False,
                _join_lines(pending, [0, len(pending)]),
            )


def _join_lines(lines: pa.Array, offsets: np.ndarray | list[int]) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")


def _build_record_batch(*columns: int | bool | np.ndarray | pa.Array) -> pa.RecordBatch:
    *metadata, payloads = columns
    names = [field.split()[0] for field in _FRAGMENT_SCHEMA.split(", ")]
    return pa.record_batch(
        [*(np.full(len(payloads), value) for value in metadata), payloads], names
    )
