"""One-hot encode high-cardinality columns as sparse vectors, keeping the vocabulary in a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.functions.scalars import quote_identifier
from riskweave.operators.columns import slot_lookup_sql
from riskweave.operators.encode import MISSING_LEVEL, unpivot_categories
from riskweave.operators.joins import join_lookup
from riskweave.operators.ranks import with_rank
from riskweave.runtime import create_local_df, materialize

# MLlib vector indices are 32-bit integers.
MAX_VECTOR_SIZE = 2**31 - 1


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector in the JVM. ``indices`` must be ascending and ``values`` must be finite."""
    fields = (
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    # Spark cannot cast a struct to a vector, so round-trip through JSON instead.
    vector_json = F.to_json(F.struct(F.struct(*fields).alias("vector")))
    return F.from_json(
        vector_json, StructType().add("vector", VectorUDT()), {"mode": "FAILFAST"}
    )["vector"]


@dataclass(frozen=True)
class SparseVocabulary:
    """A vocabulary whose materialized ``levels`` table maps each level to its ``position`` in the one-hot encoding.

    The table also has ``slot`` (the index into ``columns``), ``column_name``, ``level`` and ``n_rows``. Levels are
    never collected to the driver.
    """

    columns: list[str]
    missing_level: bool
    width: int
    levels: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], missing_level: bool = False
    ) -> SparseVocabulary:
        """Index levels by column, then in code point order. If enabled, the missing level is last in each column."""
        missing_records = (
            {"slot": slot, "level": MISSING_LEVEL, "n": 0}
            for slot in range(len(columns) * missing_level)
        )
        observed_df = _unpivot_levels(df, columns, missing_level).withColumn(
            "n", F.lit(1)
        )
        long_df = observed_df.unionByName(
            create_local_df(
                df.sparkSession, missing_records, "slot int, level string, n int"
            )
        )
        counts_df = long_df.groupBy("slot", "level").agg(F.sum("n").alias("n_rows"))
        is_missing_level = (F.col("level") == MISSING_LEVEL) & F.lit(missing_level)
        indexed_df = materialize(
            with_rank(counts_df, [], ["slot", is_missing_level, "level"], "position")
        )
        if (width := indexed_df.count()) > MAX_VECTOR_SIZE:
            raise ValueError(f"{width} levels do not fit a vector")
        select_exprs = (
            "slot",
            f"{slot_lookup_sql(columns, 'STRING')} AS column_name",
            "level",
            "n_rows",
            "int(position) AS position",
        )
        return cls(
            list(columns), missing_level, width, indexed_df.selectExpr(*select_exprs)
        )

    def encode(
        self, df: DataFrame, key: str, output_col: str = "features"
    ) -> DataFrame:
        """Add a sparse one-hot vector as ``output_col``, ignoring unseen levels.

        ``key`` must be unique and non-null. The most frequent levels use a broadcast join to avoid data skew.
        """
        long_df = _unpivot_levels(
            df, self.columns, self.missing_level, [f"{quote_identifier(key)} AS _key"]
        )
        indexed_df = join_lookup(
            long_df, self.levels.select("slot", "level", "position"), ["slot", "level"]
        )
        row_indices_df = indexed_df.groupBy(F.col("_key").alias(key)).agg(
            F.sort_array(F.collect_list("position")).alias("_set")
        )
        indices = F.coalesce("_set", F.array())
        vector = sparse_vector(
            self.width, indices, F.array_repeat(F.lit(1.0), F.size(indices))
        )
        return (
            df.join(row_indices_df, key, "left")
            .withColumn(output_col, vector)
            .drop("_set")
        )


def _unpivot_levels(
    df: DataFrame,
    columns: Sequence[str],
    missing_level: bool,
    passthrough_exprs: Sequence[str] = (),
) -> DataFrame:
    return unpivot_categories(
        df, columns, missing_level, passthrough_exprs
    ).withColumnRenamed("value", "level")
