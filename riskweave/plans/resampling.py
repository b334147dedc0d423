"""Jobs that rebalance the labelled applications by class, using standardised double columns as feature vectors.

The nearest-neighbour search runs until its measured recall reaches ``recall``; ``recall=1`` runs an exact search.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskweave.functions.scalars import quote_identifier
from riskweave.learning import resample
from riskweave.learning.matrix import Standardizer, alias_key_and_label
from riskweave.learning.neighbours import TARGET_RECALL, find_nearest_neighbours
from riskweave.learning.splits import DEFAULT_SEED
from riskweave.operators.columns import double_columns
from riskweave.runtime import materialize
from riskweave.sources.outputs import OutputStore
from riskweave.sources.tables import APPLICANT_ID, TARGET, InputTables

_LINEAGE_COLUMNS = (f"label AS {TARGET}", "base_id", "neighbour_id", "gap")


def _load_points(spark: SparkSession, input_dir: str) -> tuple[DataFrame, list[str]]:
    labelled_df = InputTables(spark, input_dir).labelled()
    columns = double_columns(labelled_df)
    point_col = Standardizer(columns).fit(labelled_df).points()
    return (
        alias_key_and_label(labelled_df, APPLICANT_ID, TARGET).select(
            "row_id", "label", point_col.alias("point")
        ),
        columns,
    )


def _coordinate_exprs(columns: Sequence[str]) -> list[str]:
    return [
        f"point[{index}] AS {quote_identifier(name)}"
        for index, name in enumerate(columns)
    ]


def _write_training_set(
    points: DataFrame, columns: Sequence[str], output_dir: str | None, name: str
) -> None:
    train_df = points.selectExpr(
        "synthetic",
        "row_id AS point_id",
        f"label AS {TARGET}",
        *_coordinate_exprs(columns),
    )
    with OutputStore(points.sparkSession, output_dir).publish(name) as version:
        version.write_table("rows", train_df)


def minority_neighbours(
    spark: SparkSession,
    input_dir: str,
    *,
    k: int = resample.SMOTE_NEIGHBOURS,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Find each defaulted application's ``k`` nearest neighbours among the defaulted applications."""
    points, _ = _load_points(spark, input_dir)
    neighbours_df = find_nearest_neighbours(
        materialize(points.filter("label = 1")), ["row_id"], k, recall=recall
    )
    return neighbours_df.selectExpr(
        f"row_id AS {APPLICANT_ID}",
        "neighbour_no",
        "neighbour_row_id AS neighbour_id",
        "distance",
    )


def smote_oversample(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    recall: float = TARGET_RECALL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample the minority class with SMOTE, write the balanced dataset and return the synthetic rows."""
    points, columns = _load_points(spark, input_dir)
    balanced_df = resample.oversample(points, seed, recall=recall).points
    _write_training_set(balanced_df, columns, output_dir, "smote_oversample")
    return balanced_df.filter("synthetic").selectExpr(
        "row_id AS synthetic_no", *_LINEAGE_COLUMNS, *_coordinate_exprs(columns)
    )


def _oversample_and_clean(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    seed: int,
    recall: float,
    name: str,
    mark: Callable,
) -> DataFrame:
    points, columns = _load_points(spark, input_dir)
    flagged_df = materialize(
        mark(resample.oversample(points, seed, recall=recall), seed)
    )
    _write_training_set(flagged_df.filter("NOT removed"), columns, output_dir, name)
    neighbour_columns = (
        column for column in flagged_df.columns if column.startswith("nearest_")
    )
    return flagged_df.selectExpr(
        "synthetic",
        "row_id AS point_id",
        *_LINEAGE_COLUMNS,
        *neighbour_columns,
        "removed",
    )


def smote_tomek(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    recall: float = TARGET_RECALL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply SMOTE, remove majority-class rows that form Tomek links, and write the remaining rows."""
    return _oversample_and_clean(
        spark,
        input_dir,
        output_dir,
        seed,
        recall,
        "smote_tomek",
        resample.mark_tomek_links,
    )


def smote_enn(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    recall: float = TARGET_RECALL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Apply SMOTE, remove majority-class rows using edited nearest neighbours (ENN), and write the remaining rows."""
    return _oversample_and_clean(
        spark,
        input_dir,
        output_dir,
        seed,
        recall,
        "smote_enn",
        resample.mark_enn_removals,
    )
