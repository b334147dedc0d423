"""Spark ML persistence for this package's models, so that a ``PipelineModel`` containing them can be saved and loaded."""

from __future__ import annotations

from abc import abstractmethod
from typing import Self

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)

from riskweave.sources.outputs import OutputVersion

_STATE_NAME = "state"


class PersistableModel(Model, MLWritable, MLReadable):
    """Base class that provides ``save`` and ``load`` for models that write their fitted state to a directory."""

    @abstractmethod
    def save_to(self, output_version: OutputVersion, name: str) -> None:
        """Write the fitted state to files prefixed with ``name``."""

    @classmethod
    @abstractmethod
    def load_from(cls, output_version: OutputVersion, name: str) -> Self:
        """Load a model written by :meth:`save_to`."""

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.save_to(OutputVersion(self.sparkSession, path), _STATE_NAME)


class _ModelReader(MLReader):
    def __init__(self, kind: type[PersistableModel]):
        super().__init__()
        self.kind = kind

    def load(self, path: str) -> PersistableModel:
        return self.kind.load_from(OutputVersion(self.sparkSession, path), _STATE_NAME)
