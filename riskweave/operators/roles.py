"""Classify columns as categorical or numeric."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.operators.columns import integer_columns, unpivot_columns, string_columns
from riskweave.operators.encode import level_counts
from riskweave.runtime import create_local_df


@dataclass(frozen=True)
class FeatureRoles:
    """Feature role metadata, stored as JSON alongside a table.

    ``indicators`` maps each one-hot column to its ``column_value`` name before any suffix is added.
    """

    numeric: list[str]
    categorical: list[str] = field(default_factory=list)
    indicators: dict[str, str] = field(default_factory=dict)


def find_binary_columns(df: DataFrame, without: Collection[str] = ()) -> list[str]:
    """Return the integer columns that contain both 0 and 1, with no other values or nulls."""
    columns = integer_columns(df, without)
    is_binary = F.expr("min(value) = 0 AND max(value) = 1 AND count(value) = count(*)")
    is_binary_by_slot = dict(
        unpivot_columns(df, columns).groupBy("slot").agg(is_binary).collect()
    )
    return [name for slot, name in enumerate(columns) if is_binary_by_slot.get(slot)]


def infer_column_roles(
    df: DataFrame, key: str, label: str, coded_cols: Sequence[str]
) -> DataFrame:
    """Return each column's ``role``, whether it is ``categorical``, and the number of features it produces."""
    one_hot_cols = string_columns(df, without=[key, label, *coded_cols])
    roles = dict.fromkeys(df.columns, "numeric")
    for role, columns in (
        ("flag", find_binary_columns(df, without=[key, label])),
        ("one_hot", one_hot_cols),
        ("coded", coded_cols),
        ("label", [label]),
        ("key", [key]),
    ):
        roles.update(dict.fromkeys(columns, role))
    records = [{"column_name": name, "role": role} for name, role in roles.items()]
    cardinality_df = (
        level_counts(df, one_hot_cols)
        .groupBy("column_name")
        .agg(F.expr("count(*) AS n_levels"))
    )
    return (
        create_local_df(df.sparkSession, records, "column_name string, role string")
        .join(cardinality_df, "column_name", "left")
        .selectExpr(
            "column_name",
            "role",
            "role IN ('coded', 'one_hot', 'flag') AS categorical",
            """CASE WHEN role IN ('key', 'label') THEN 0L WHEN role = 'one_hot' THEN coalesce(n_levels, 0L)
                    ELSE 1L END AS n_features""",
        )
    )
