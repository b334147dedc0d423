"""Exact counts and ranks of the values of many numeric columns at once.

A long form sorts and shuffles a row per cell. Here tasks count each column in batches, and shuffle the counts as packed
runs. A column is cut into *slices* of bounded size by value, and each slice is merged on its own into a *tally*.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from riskweave.functions.matrices import to_matrix

SLICE_ROWS = 500_000
# The places in a pair of counts.
ALL_ROWS, POSITIVE_ROWS = 0, 1

_SAMPLES_PER_SLICE = 32
_PACKED_SCHEMA = pa.schema(
    {
        "slot": pa.int32(),
        "slice": pa.int32(),
        "values": pa.binary(),
        "counts": pa.binary(),
        "totals": pa.binary(),
    }
)


class ValueCounts(NamedTuple):
    """The distinct ``values`` of one slice of a column, ascending. Each count is a pair: all rows, and positive ones.

    ``below`` counts the lower slices, ``present`` all slices, and ``missing`` the null, NaN and infinite cells.
    """

    slot: int
    values: np.ndarray
    counts: np.ndarray
    below: np.ndarray
    present: np.ndarray
    missing: np.ndarray


def _identity(slot: int, values: np.ndarray) -> np.ndarray:
    return values


def compute_value_counts(
    df: DataFrame,
    cells: Column,
    n_rows: int,
    positive: str = "false",
    prepare: Callable[[int, np.ndarray], np.ndarray] = _identity,
) -> DataFrame:
    """The packed tallies of each slot of the array ``cells``, for :func:`map_tallies`.

    ``prepare`` may change a slot's values first; missing ones are NaN. ``n_rows`` and a few sampled rows only decide
    where slices end, so they affect no result.
    """
    rows = df.select(cells.alias("cells"), F.expr(f"({positive}) IS TRUE AS positive"))

    def columns_of(batch: pa.RecordBatch | pa.Table) -> Iterator[np.ndarray]:
        for slot, values in enumerate(
            np.ascontiguousarray(to_matrix(batch["cells"]).T)
        ):
            yield prepare(slot, np.where(np.isfinite(values), values, np.nan)) + 0.0

    n_slices = max(1, math.ceil(n_rows / SLICE_ROWS))
    ends = {}
    if n_slices > 1 and len(
        sample := rows.sample(
            min(1.0, _SAMPLES_PER_SLICE * n_slices / n_rows), 0
        ).toArrow()
    ):
        for slot, values in enumerate(columns_of(sample)):
            if len(values := np.sort(values[~np.isnan(values)])):
                ends[slot] = np.unique(
                    values[np.arange(1, n_slices) * len(values) // n_slices]
                )

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in filter(len, batches):
            is_positive = batch["positive"].to_numpy(zero_copy_only=False)
            packed = []
            for slot, column in enumerate(columns_of(batch)):
                values, counts = _count(column, is_positive)
                edges = [0, *np.searchsorted(values, ends.get(slot, [])), len(values)]
                before = np.vstack([[0, 0], counts.cumsum(axis=0)])[edges]
                own = totals.setdefault(
                    slot, np.zeros((len(edges) - 1, 3, 2), np.int64)
                )
                own[:, 0] += before[:-1]
                own[:, 1:] += before[-1], (len(batch), is_positive.sum()) - before[-1]
                for number, part in enumerate(map(slice, edges, edges[1:])):
                    if part.start < part.stop:
                        packed.append(
                            (
                                slot,
                                number,
                                values[part].tobytes(),
                                counts[part].tobytes(),
                                b"",
                            )
                        )
            yield _serialize_runs(packed)
        yield _serialize_runs(
            [
                (slot, n, b"", b"", one.tobytes())
                for slot, own in totals.items()
                for n, one in enumerate(own)
            ]
        )

    schema = from_arrow_schema(_PACKED_SCHEMA)
    return (
        rows.mapInArrow(runs, schema)
        .groupBy("slot", "slice")
        .applyInArrow(_merge_runs, schema)
    )


def map_value_counts(
    tallies: DataFrame,
    measure: Callable[[ValueCounts], Mapping[str, Sequence]],
    schema: str,
) -> DataFrame:
    """The rows that ``measure`` gives for each tally, as columns by name, beside the tally's ``slot``."""
    struct = StructType.fromDDL(f"slot int, {schema}")
    arrow_schema = to_arrow_schema(struct)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                found = measure(tally := _deserialize_value_counts(batch.slice(at, 1)))
                slots = np.full(len(found[arrow_schema.names[1]]), tally.slot, np.int32)
                yield pa.RecordBatch.from_pydict({"slot": slots, **found}, arrow_schema)

    return tallies.mapInArrow(measured, struct)


def quantiles_from_counts(
    tallies: DataFrame,
    probabilities: Sequence[float],
    among: int = ALL_ROWS,
    bend: Callable[[DataFrame], DataFrame] = lambda values: values,
) -> dict[int, list[float]]:
    """Per slot with a value, the exact quantiles ``among`` its rows, by linear interpolation.

    ``bend`` may first apply a monotone change to the ``value`` of each ``slot`` in a long form.
    """
    shares = np.array(probabilities)

    def neighbours(tally: ValueCounts) -> dict:
        counts = tally.counts[:, among]
        n_below = tally.below[among]
        n = tally.present[among]
        ranks = np.unique(
            np.r_[np.floor(shares * (n - 1)), np.ceil(shares * (n - 1))]
        ).astype(np.int64)
        ranks = ranks[(n_below <= ranks) & (ranks < n_below + counts.sum())]
        places = np.searchsorted(counts.cumsum(), ranks - n_below, side="right")
        return {
            "rank": ranks,
            "value": tally.values[places],
            "n": np.full(len(ranks), n),
        }

    found = bend(
        map_value_counts(tallies, neighbours, "rank bigint, value double, n bigint")
    ).collect()
    ranked = {(row.slot, row.rank): row.value for row in found}
    sizes = {row.slot: row.n for row in found}

    def interpolated(slot: int, position: float) -> float:
        low = ranked[slot, math.floor(position)]
        high = ranked[slot, math.ceil(position)]
        return low if low == high else (1 - position % 1) * low + position % 1 * high

    return {
        slot: [interpolated(slot, share * (n - 1)) for share in probabilities]
        for slot, n in sizes.items()
    }


def moments_from_counts(
    tallies: DataFrame,
    among: int = ALL_ROWS,
    bend: Callable[[int, np.ndarray], np.ndarray] = _identity,
) -> DataFrame:
    """Per slot: ``n``, the extremes, ``mean``, ``variance``, ``skew`` and ``excess`` of the bent values ``among`` its
    rows, and ``data_min`` and ``data_max`` of all its rows."""

    def moments(tally: ValueCounts) -> dict:
        found, values, counts = (
            dict.fromkeys(names),
            bend(tally.slot, tally.values),
            tally.counts[:, among],
        )
        if len(values):
            found |= {"data_min": values.min(), "data_max": values.max()}
        if counts.any():
            values = values[counts > 0]
            counts = counts[counts > 0]
            centre = np.average(values, weights=counts).clip(values.min(), values.max())
            found |= {
                "n": float(counts.sum()),
                "low": values.min(),
                "high": values.max(),
                "centre": centre,
            }
            terms = counts
            for power in range(1, 5):
                terms = terms * (values - centre)
                found[f"m{power}"] = terms.sum()
        return {name: [value] for name, value in found.items()}

    names = "n", "low", "high", "data_min", "data_max", "centre", "m1", "m2", "m3", "m4"
    slices = map_value_counts(
        tallies, moments, ", ".join(f"{name} double" for name in names)
    )
    origins = slices.selectExpr("*", "min(centre) OVER (PARTITION BY slot) AS origin")
    shift = "sum(n * (centre - origin) + m1) OVER (PARTITION BY slot) / sum(n) OVER (PARTITION BY slot)"
    aggregates = (
        "bigint(zeroifnull(sum(n))) AS n",
        "min(low) AS min_value",
        "max(high) AS max_value",
        "min(data_min) AS data_min",
        "max(data_max) AS data_max",
        "min(origin + shift) AS mean",
        "greatest(sum(m2 + d * (2 * m1 + d * n)) / sum(n), 0) AS variance",
        "sum(m3 + d * (3 * m2 + d * (3 * m1 + d * n))) / sum(n) AS third",
        "sum(m4 + d * (4 * m3 + d * (6 * m2 + d * (4 * m1 + d * n)))) / sum(n) AS fourth",
    )
    offsets = origins.selectExpr("*", f"{shift} AS shift").selectExpr(
        "*", "centre - origin - shift AS d"
    )
    shape = (
        "try_divide(third, pow(variance, 1.5)) AS skew",
        "try_divide(fourth, variance * variance) - 3 AS excess",
    )
    return (
        offsets.groupBy("slot")
        .agg(*map(F.expr, aggregates))
        .selectExpr("*", *shape)
        .drop("third", "fourth")
    )


def _count(
    column: np.ndarray, is_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_present = ~np.isnan(column)
    values, counts = np.unique(column[is_present], return_counts=True)
    positives = np.bincount(
        np.searchsorted(values, np.sort(column[is_present & is_positive])),
        minlength=len(values),
    )
    return values, np.stack([counts, positives], axis=1).astype(np.int64)


def _serialize_runs(runs: Sequence[tuple]) -> pa.RecordBatch:
    return pa.record_batch(
        [[run[at] for run in runs] for at in range(len(_PACKED_SCHEMA))],
        schema=_PACKED_SCHEMA,
    )


def _deserialize_value_counts(runs: pa.Table | pa.RecordBatch) -> ValueCounts:
    values, counts, totals = (
        b"".join(runs[name].to_pylist()) for name in ("values", "counts", "totals")
    )
    return ValueCounts(
        runs["slot"][0].as_py(),
        np.frombuffer(values, np.float64),
        np.frombuffer(counts, np.int64).reshape(-1, 2),
        *np.frombuffer(totals, np.int64).reshape(-1, 3, 2).sum(axis=0),
    )


def _merge_runs(runs: pa.Table) -> pa.Table:
    slot, values, counts, *totals = _deserialize_value_counts(runs)
    values, places = np.unique(values, return_inverse=True)
    counts = np.stack(
        [np.bincount(places, column, len(values)) for column in counts.T], axis=1
    ).astype(np.int64)
    merged = (
        slot,
        runs["slice"][0].as_py(),
        values.tobytes(),
        counts.tobytes(),
        np.array(totals).tobytes(),
    )
    return pa.Table.from_batches([_serialize_runs([merged])])
