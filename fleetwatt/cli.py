"""Command-line interface: ``python -m fleetwatt <job> [options]``. Options are derived from each job's signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from fleetwatt.functions.rules import Rules
from fleetwatt.jobs import JOBS
from fleetwatt.plans.energy.billing import Tariff
from fleetwatt.session import build_session
from fleetwatt.sources.database import Database
from fleetwatt.streaming.runner import Pace


def _table(path: str) -> DataFrame:
    reader = SparkSession.active().read
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, inferSchema=True, multiLine=True, escape='"'
        )
    return reader.parquet(path)


def _json(text: str):
    return json.loads(
        text if text.startswith(("{", "[")) else Path(text).read_text(encoding="utf-8")
    )


def _make_dict_parser(parse_value: Callable) -> Callable[[str], dict]:
    return lambda text: {key: parse_value(value) for key, value in _json(text).items()}


# Maps each parameter type to its (metavar, parser) pair. JSON can be passed inline or as a file
# path. Parameters of other types can only be set from Python.
_OPTION_TYPES = {
    str: ("TEXT", str),
    int: ("N", int),
    bool: ("true|false", json.loads),
    date: ("YYYY-MM-DD", date.fromisoformat),
    str
    | Path: (
        "SQL|FILE.sql",
        lambda text: Path(text) if text.endswith(".sql") else text,
    ),
    DataFrame: ("PARQUET|CSV", _table),
    Collection[str]: ("A,B", lambda text: text.split(",")),
    Collection[date]: (
        "DATE,DATE",
        lambda text: list(map(date.fromisoformat, text.split(","))),
    ),
    Mapping[str, str]: ("JSON", _json),
    Mapping[str, date]: ("JSON", _make_dict_parser(date.fromisoformat)),
    Mapping[str, DataFrame]: ("JSON", _make_dict_parser(_table)),
    Rules: ("JSON", _json),
    Tariff: ("JSON", lambda text: Tariff(**_json(text))),
    Database: ("JSON", lambda text: Database(**_json(text))),
    Pace: ("JSON", lambda text: Pace(**_json(text))),
}


def _get_option_type(parameter: inspect.Parameter) -> tuple[str, Callable] | None:
    type_args = get_args(parameter.annotation)
    return _OPTION_TYPES.get(
        type_args[0] if type(None) in type_args else parameter.annotation
    )


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="fleetwatt", description="Run one warehouse job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (job for domain_jobs in JOBS.values() for job in domain_jobs):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.partition("\n")[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--show",
            type=int,
            default=10,
            metavar="N",
            help="result rows to print (default: 10)",
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if option_type := _get_option_type(parameter):
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    metavar=option_type[0],
                    required=parameter.default is parameter.empty
                    or name == "warehouse_dir",
                    default=date.today().isoformat() if name == "as_of" else None,
                )
    return parser


class _FailureCounter(logging.StreamHandler):
    """Log handler that prints each load's outcome and counts failures, since some jobs continue after them."""

    failures = 0

    def emit(self, record: logging.LogRecord) -> None:
        self.failures += record.levelno >= logging.ERROR
        super().emit(record)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested job. Return exit code 1 if any of its loads failed, otherwise 0."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"fleetwatt {args.job.__name__}"
    )
    job_kwargs = {}
    for name, parameter in inspect.signature(args.job).parameters.items():
        if parameter.annotation is SparkSession:
            job_kwargs[name] = spark
        elif (raw_value := getattr(args, name, None)) is not None:
            try:
                job_kwargs[name] = _get_option_type(parameter)[1](raw_value)
            except (ValueError, TypeError, OSError) as error:
                parser.error(f"--{name.replace('_', '-')}: {error}")
    logger = logging.getLogger("fleetwatt")
    failure_counter = _FailureCounter()
    logger.setLevel(logging.INFO)
    logger.addHandler(failure_counter)
    try:
        args.job(**job_kwargs).show(args.show, truncate=60)
    finally:
        logger.removeHandler(failure_counter)
    return 1 if failure_counter.failures else 0
