"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from chatweir.plans import (
    activity,
    audience,
    catalog,
    collection,
    dashboard,
    identity,
    ingest,
    live,
    marts,
    models,
    presets,
    quality,
    shards,
    storage,
)
from chatweir.session import build_session

JobRegistry = dict[str, Callable[..., DataFrame]]

_PIPELINE_MODULES = (collection, ingest, live, dashboard, catalog, shards, storage)
_ANALYSIS_MODULES = (identity, quality, activity, audience, marts, models, presets)
_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_jobs() -> JobRegistry:
    """Return the public functions defined in the plan modules, keyed by job name."""
    return {
        name: member
        for module in (*_PIPELINE_MODULES, *_ANALYSIS_MODULES)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(offered: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build the argument parser, deriving subcommand help and options from job docstrings and signatures."""
    parser = argparse.ArgumentParser(
        prog="chatweir", description="Live-stream chat analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (offered or discover_jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new Parquet folder instead",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    if param_type is bool:
        subparser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        subparser.add_argument(
            flag, type=_PARSERS.get(param_type, param_type), required=True
        )
    else:
        subparser.add_argument(
            flag, type=_PARSERS.get(param_type, param_type), default=parameter.default
        )


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> None:
    """Run a job from ``offered`` (the chat jobs by default) and print or save its result."""
    offered = offered or discover_jobs()
    options = vars(build_parser(offered).parse_args(argv))
    name = options.pop("job")
    num_rows = options.pop("show")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chatweir").setLevel(logging.INFO)
    spark = build_session(f"chatweir {name}")
    try:
        result = offered[name](spark, **options)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(num_rows, truncate=60)
    except (AnalysisException, ValueError) as error:
        raise SystemExit(f"chatweir {name}: {error}") from error
