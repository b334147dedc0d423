"""Utilities for building model matrices.

This package operates on DataFrames with the columns ``row_id`` (unique), ``label`` (0, 1, or null for rows to be
scored) and ``features`` (a vector in which NaN means missing). Models add a ``probability`` column.

Categorical features hold zero-based ordinal codes and are marked as nominal in the vector metadata, as with
MLlib's indexers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.scalars import (
    INFINITY,
    sql_literal,
    nan_to_null,
    quote_identifier,
)
from riskweave.operators.columns import (
    double_array_sql,
    numeric_columns,
    slot_lookup_sql,
)
from riskweave.operators.encode import OrdinalEncoding
from riskweave.operators.scaling import StandardScaler, fit_standard_scalers


def _map_finite(array_sql: str, element_sql: str, missing: float) -> Column:
    return F.expr(
        f"transform({array_sql}, (value, slot) -> IF(abs(value) < {INFINITY}, {element_sql}, {sql_literal(missing)}))"
    )


def to_numeric_array(columns: Iterable[str], missing: float = math.nan) -> Column:
    """Combine numeric columns into an array, replacing null, NaN and infinite values with ``missing``."""
    return _map_finite(double_array_sql(columns), "value", missing)


def build_feature_array(
    df: DataFrame, columns: Sequence[str], codes: OrdinalEncoding = OrdinalEncoding({})
) -> Column:
    """Build an array like :func:`to_numeric_array`, requiring each column to be numeric or encoded by ``codes``."""
    valid_cols = {
        *numeric_columns(df),
        *(name for name in df.columns if name in codes.levels),
    }
    if invalid_cols := sorted(set(columns) - valid_cols):
        raise ValueError(
            f"the model needs columns that the data lacks or holds in another type: {', '.join(invalid_cols)}"
        )
    value_exprs = (
        f"double({codes.code(name) if name in codes.levels else quote_identifier(name)})"
        for name in columns
    )
    return _map_finite(
        f"CAST(array({', '.join(value_exprs)}) AS ARRAY<DOUBLE>)", "value", math.nan
    )


def build_nominal_metadata(n_features: int, level_counts: Mapping[int, int]) -> dict:
    """Build MLlib vector metadata that marks the given feature indices as nominal, with their level counts."""
    nominal_attrs = [
        {"idx": index, "num_vals": n}
        for index, n in sorted(level_counts.items())
        if n > 0
    ]
    return {
        "ml_attr": {"num_attrs": n_features}
        | ({"attrs": {"nominal": nominal_attrs}} if nominal_attrs else {})
    }


def get_nominal_level_counts(matrix: DataFrame) -> dict[int, int]:
    """Return the number of levels of each nominal feature, keyed by its index in ``features``."""
    nominal_attrs = (
        matrix.schema["features"]
        .metadata.get("ml_attr", {})
        .get("attrs", {})
        .get("nominal", [])
    )
    return {
        attr["idx"]: attr.get("num_vals", len(attr.get("vals", ())))
        for attr in nominal_attrs
    }


def build_standardized_array(
    scales: Sequence[StandardScaler], array_col: str | None = None
) -> Column:
    """Standardize columns into a single array, mapping missing values and constant columns to 0.

    If the values are already assembled into an array, pass its column name as ``array_col``.
    """
    center_sql = slot_lookup_sql(
        scaler.center if scaler.varies else 0.0 for scaler in scales
    )
    spread_sql = slot_lookup_sql(
        scaler.spread if scaler.varies else math.inf for scaler in scales
    )
    array_sql = array_col or double_array_sql(scaler.feature for scaler in scales)
    return _map_finite(
        array_sql, f"(value - {center_sql}) / {spread_sql} + 0D", missing=0.0
    )


def alias_key_and_label(df: DataFrame, key_col: str, label_col: str) -> DataFrame:
    """Rename the key and label columns to ``row_id`` and ``label``."""
    return df.withColumnsRenamed({key_col: "row_id", label_col: "label"})


def assemble_model_matrix(
    df: DataFrame,
    key_col: str,
    label_col: str,
    columns: Sequence[str],
    passthrough_cols: Sequence[str] = (),
    codes: OrdinalEncoding = OrdinalEncoding({}),
) -> DataFrame:
    """Assemble ``columns`` into a model matrix, retaining ``passthrough_cols``. Infinities are treated as missing.

    Each column encoded by ``codes``, whether string or numeric, becomes one categorical feature.
    """
    if {key_col, label_col} & set(columns):
        raise ValueError("the key and the label cannot be features")
    metadata = build_nominal_metadata(
        len(columns),
        {index: len(codes.levels.get(name, ())) for index, name in enumerate(columns)},
    )
    features = array_to_vector(build_feature_array(df, columns, codes)).alias(
        "features", metadata=metadata
    )
    return df.select(
        F.col(key_col).alias("row_id"),
        F.col(label_col).alias("label"),
        features,
        *map(quote_identifier, passthrough_cols),
    )


def explode_nonzero_entries(matrix: DataFrame) -> DataFrame:
    """Explode the matrix into ``(row_id, label, slot, value)`` rows, dropping zeros and converting NaN to null."""
    entries = matrix.select(
        "row_id",
        "label",
        F.posexplode(vector_to_array("features")).alias("slot", "value"),
    )
    return entries.filter("value != 0").withColumn(
        "value", F.expr(nan_to_null("value"))
    )


class Standardizer(Estimator):
    """Pipeline stage that builds ``features`` from the z-scores of the input columns, using training statistics."""

    def __init__(self, columns: Sequence[str]):
        super().__init__()
        self.columns = list(columns)

    def _fit(self, dataset: DataFrame) -> StandardizerModel:
        return StandardizerModel(fit_standard_scalers(dataset, self.columns))


class StandardizerModel(Model):
    """Fitted :class:`Standardizer`. Missing values, infinities and columns that were constant in training map to 0."""

    def __init__(self, scales: Sequence[StandardScaler]):
        super().__init__()
        self.scales = list(scales)

    def points(self) -> Column:
        return build_standardized_array(self.scales)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("features", array_to_vector(self.points()))
