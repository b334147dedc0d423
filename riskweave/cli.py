"""Run any job from the command line: ``python -m riskweave JOB INPUT_DIR [OUTPUT_DIR] [--set name=value ...]``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame

from riskweave.plans import (
    analysis,
    baselines,
    categorical,
    dashboard,
    datasets,
    discovery,
    evaluation,
    features,
    ingest,
    normalization,
    quality,
    refresh,
    resampling,
    scoring,
    serving,
    studies,
    training,
    validation,
    wide,
)
from riskweave.runtime import build_session
from riskweave.sources.outputs import OutputStore
from riskweave.streaming import payments
from riskweave.streaming import scoring as stream_scoring

_JOB_MODULES = (
    ingest,
    discovery,
    features,
    refresh,
    quality,
    normalization,
    wide,
    analysis,
    evaluation,
    datasets,
    resampling,
    baselines,
    categorical,
    training,
    validation,
    studies,
    scoring,
    serving,
    dashboard,
    stream_scoring,
    payments,
)

# A job is any public function in these modules whose first two parameters are (spark, input_dir).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
}


def _parse_setting(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskweave",
        description="Credit features, statistics and scoring on Spark.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        settings = [
            p.name
            for p in inspect.signature(job).parameters.values()
            if p.kind is p.KEYWORD_ONLY
        ]
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.add_argument("input_dir", help="folder of the input tables")
        subparser.add_argument(
            "output_dir",
            nargs="?",
            help="folder for the outputs; without it the result is shown",
        )
        subparser.add_argument(
            "--set",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=f"a setting of the job, as JSON or plain text ({', '.join(settings) or 'see above'})",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and publish its result as ``<job>_result``, or print it if no output directory is given."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    job = JOBS[arguments.job]
    settings = dict(arguments.set)
    signature = inspect.signature(job)
    if "output_dir" in signature.parameters:
        settings["output_dir"] = arguments.output_dir
    try:
        signature.bind(None, arguments.input_dir, **settings)
    except TypeError as error:
        parser.error(f"{arguments.job}: {error}")

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("riskweave").setLevel(logging.INFO)
    spark = build_session()
    result = job(spark, arguments.input_dir, **settings)
    if arguments.output_dir is None:
        result.show(truncate=40)
        return
    with OutputStore(spark, arguments.output_dir).publish(
        f"{arguments.job}_result"
    ) as output_version:
        output_version.write_table("rows", result)
    print(output_version.path)
