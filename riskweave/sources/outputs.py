"""Versioned job outputs, published atomically.

Each job run writes a new numbered version, ``<root>/<name>/<number>-<tag>/``, and adds a
completion marker last. Readers use the latest complete version, so a rerun supersedes the output
without deleting anything, and a failed run leaves the previous version current.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskweave.runtime import new_shared_path
from riskweave.sources import files
from riskweave.sources.delimited import write_csv

log = logging.getLogger(__name__)

COMPLETE_MARKER = "_COMPLETE"


def compute_version_tag(version_key: Any) -> str:
    """Return a short hash of a version key, such as settings, input signatures or a delivery ID."""
    return hashlib.sha256(json.dumps(version_key, sort_keys=True).encode()).hexdigest()[
        :16
    ]


@dataclasses.dataclass(frozen=True)
class OutputVersion:
    """The directory containing all artifacts written by one job run."""

    spark: SparkSession
    path: str

    @property
    def tag(self) -> str:
        return self.path.rsplit("-", 1)[1]

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and read it back, truncating its lineage."""
        df.write.parquet(self.path_of(f"{name}.parquet"))
        return self.spark.read.schema(df.schema).parquet(
            self.path_of(f"{name}.parquet")
        )

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path_of(f"{name}.parquet"))

    def write_csv(self, name: str, df: DataFrame, all_finite: bool = False) -> str:
        """Write ``df`` as semicolon-delimited CSV files with headers and return the directory path."""
        write_csv(df, self.path_of(f"{name}.csv"), all_finite=all_finite)
        return self.path_of(f"{name}.csv")

    def write_json(self, name: str, value: Any) -> None:
        """Write fitted parameters or other small state as JSON, serializing dataclasses as objects."""
        text = json.dumps(value, indent=1, default=dataclasses.asdict)
        files.write_text(self.spark, self.path_of(f"{name}.json"), text)

    def read_json(self, name: str) -> Any:
        return json.loads(files.read_text(self.spark, self.path_of(f"{name}.json")))

    def report(self, **diagnostics: Any) -> None:
        """Log the run's diagnostics and write them to ``report.json``."""
        log.info("%s: %s", self.path, diagnostics)
        self.write_json("report", diagnostics)


class OutputStore:
    """A directory of named, versioned outputs. Each output supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_shared_path(spark)

    @contextmanager
    def publish(self, name: str, version_key: Any = None) -> Iterator[OutputVersion]:
        """Yield the next version of an output and commit it if the block exits without error."""
        version_number = 1 + max(
            (int(dirname[:8]) for dirname in self._folders(name)), default=0
        )
        version = OutputVersion(
            self.spark,
            f"{self.root}/{name}/{version_number:08d}-{compute_version_tag(version_key)}",
        )
        yield version
        files.write_text(self.spark, version.path_of(COMPLETE_MARKER), "")

    def editions(self, name: str, version_key: Any = None) -> Iterator[OutputVersion]:
        """Yield the complete versions of an output, newest first, optionally filtered by ``version_key``."""
        for dirname in reversed(self._folders(name)):
            version = OutputVersion(self.spark, f"{self.root}/{name}/{dirname}")
            matches_key = version_key is None or version.tag == compute_version_tag(
                version_key
            )
            if matches_key and files.exists(
                self.spark, version.path_of(COMPLETE_MARKER)
            ):
                yield version

    def latest(self, name: str) -> OutputVersion:
        """Return the latest complete version of an output."""
        version = next(self.editions(name), None)
        if version is None:
            raise FileNotFoundError(
                f"{self.root} holds no complete output named {name}"
            )
        return version

    def stage(
        self, name: str, version_key: Any, build: Callable[[OutputVersion], object]
    ) -> OutputVersion:
        """Reuse the latest version if it matches ``version_key``; otherwise build and publish a new one."""
        latest_version = next(self.editions(name), None)
        if latest_version is not None and latest_version.tag == compute_version_tag(
            version_key
        ):
            log.info("%s is up to date", latest_version.path)
            return latest_version
        with self.publish(name, version_key) as version:
            build(version)
        return version

    def _folders(self, name: str) -> list[str]:
        return [
            child
            for child in files.list_child_names(self.spark, f"{self.root}/{name}")
            if child[:8].isdigit()
        ]
