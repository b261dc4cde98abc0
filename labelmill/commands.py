"""Build a CLI from job functions, exposing each parameter after the SparkSession as a command-line argument."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import SparkSession

from labelmill.schemas import SchemaError
from labelmill.session import build_session
from labelmill.sources.stores import ParameterError
from labelmill.sources.table import LayoutError, UnfinishedChange


def build_job_parser(
    program: str,
    description: str,
    jobs: Sequence[Callable[..., None]],
    arg_specs: Mapping[str, Mapping[str, Any]],
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job.

    ``arg_specs`` maps parameter names to ``add_argument`` kwargs. Entries with a default become options.
    """
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        subparser = subparsers.add_parser(
            _to_kebab_case(job.__name__), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in list(inspect.signature(job).parameters)[1:]:
            subparser.add_argument(
                f"--{_to_kebab_case(name)}" if "default" in arg_specs[name] else name,
                **arg_specs[name],
            )
    return parser


def run_job(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run the job selected by ``argv``. Exit with an error message if the arguments or tables are invalid."""
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("labelmill").setLevel(logging.INFO)
    try:
        args.pop("job")(SparkSession.getActiveSession() or build_session(), **args)
    except (
        FileNotFoundError,
        FileExistsError,
        LayoutError,
        ParameterError,
        SchemaError,
        UnfinishedChange,
    ) as error:
        raise SystemExit(f"labelmill: {error}") from error


def _to_kebab_case(name: str) -> str:
    return name.strip("_").replace("_", "-")
