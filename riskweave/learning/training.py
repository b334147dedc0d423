"""Shared training utilities: class counts, class weights and deterministic partitioning."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.scalars import sql_literal
from riskweave.learning.bins import MAX_BINS, FeatureBins
from riskweave.learning.persistence import PersistableModel
from riskweave.learning.resample import NO_SAMPLING
from riskweave.learning.splits import DEFAULT_SEED
from riskweave.sources.outputs import OutputVersion

_MAX_PARTITION_BYTES = 256 * 2**20


@dataclass(kw_only=True, eq=False)
class Learner(Estimator):
    """Base estimator for a model matrix. ``sampling`` applies only in ``fit``, so scored rows are never resampled."""

    sampling: str = NO_SAMPLING
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        super().__init__()

    def tasks_per_pass(self, stats: TrainingMatrixStats, n_cores: int) -> int | None:
        """Return the number of concurrent tasks a fit uses, or None if it follows ``stats.n_partitions``."""
        return None


class ConstantModel(PersistableModel):
    """Model that predicts a constant probability, used when the training data has only one class."""

    def __init__(self, probability: float | None):
        super().__init__()
        self.probability = probability

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "probability", F.expr(f"double({sql_literal(self.probability)})")
        )

    def save_to(self, version: OutputVersion, name: str) -> None:
        version.write_json(name, {"probability": self.probability})

    @classmethod
    def load_from(cls, version: OutputVersion, name: str) -> ConstantModel:
        return cls(**version.read_json(name))


@dataclass(frozen=True)
class TrainingMatrixStats:
    """Row, positive-label and feature counts of a training matrix."""

    n_rows: int
    n_positive: int
    width: int

    @classmethod
    def of(cls, matrix: DataFrame) -> TrainingMatrixStats:
        """Compute the statistics of ``matrix``. All feature vectors have the same length, so only one is evaluated."""
        widths = matrix.select(F.size(vector_to_array("features"))).take(1)
        return cls(
            *matrix.selectExpr("count(*)", "count_if(label = 1)").first(),
            widths[0][0] if widths else 0,
        )

    @property
    def has_both_classes(self) -> bool:
        return 0 < self.n_positive < self.n_rows

    @property
    def positive_share(self) -> float:
        return self.n_positive / self.n_rows if self.n_rows else 0.5

    def weight(self, balanced: bool) -> Column:
        """Return sample weights that sum to ``n_rows``: ``n_rows / (2 * class count)`` if ``balanced``, else 1."""
        weights = (
            (0.5 / self.positive_share, 0.5 / (1 - self.positive_share))
            if balanced
            else (1.0, 1.0)
        )
        return F.expr(
            f"IF(label = 1, {sql_literal(weights[0])}, {sql_literal(weights[1])}) AS weight"
        )

    @property
    def n_partitions(self) -> int:
        """Partition count, scaled to the data size because each task sends a model-sized summary on every pass."""
        partitions_by_size = math.ceil(
            8 * self.n_rows * self.width / _MAX_PARTITION_BYTES
        )
        return max(1, math.isqrt(self.n_rows // 2_000), partitions_by_size)

    def exhaustive_max_bins(self, bins: FeatureBins) -> int:
        """Return a ``maxBins`` that makes MLlib read every row and so find rare bins.

        MLlib samples ``maxBins`` squared rows to find split candidates.
        """
        return max(MAX_BINS, math.isqrt(self.n_rows) + 1, max(bins.n_levels) + 1)

    def lay_out(self, matrix: DataFrame) -> DataFrame:
        """Repartition and sort by ``row_id``. MLlib samples by row position, so this makes fits reproducible."""
        return matrix.repartition(self.n_partitions, "row_id").sortWithinPartitions(
            "row_id"
        )
