"""Command-line entry point for running jobs manually or from a scheduler."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from typing import Any, get_args, get_type_hints

from quotelake.jobs import JOBS
from quotelake.plans.elt import FailedRuns
from quotelake.plans.gates import GateError
from quotelake.session import build_session
from quotelake.sources.catalog import register_views
from quotelake.sources.tables import Dataset

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit code 1 if a quality gate or a run failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    settings = dict(item.partition("=")[::2] for item in args.set)
    if args.location:
        settings["location"] = args.location
    elif args.database:
        parser.error("--database needs --location")
    if "raise_on_failure" in inspect.signature(job).parameters:
        settings.setdefault("raise_on_failure", "true")
    try:
        job_kwargs = _parse_job_arguments(job, settings)
    except ValueError as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.database:
        register_views(Dataset(spark, args.location), args.database)
    try:
        result = job(spark, args.source, **job_kwargs)
    except (GateError, FailedRuns) as exc:
        logger.error("%s failed. %s", args.job, exc)
        return 1
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "source", help="a dataset, or a folder of <table>.parquet exports"
    )
    common.add_argument(
        "--location", help="the dataset that the job writes its tables to"
    )
    common.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job, such as k=5 or gates.strict_numbers=true",
    )
    common.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    common.add_argument(
        "--database", help="keep views of the dataset in this catalog database"
    )
    common.add_argument(
        "--master", help="the Spark master, if not run through spark-submit"
    )

    parser = argparse.ArgumentParser(
        "quotelake", description="Coin-market ELT and analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparsers.add_parser(
            name,
            parents=[common],
            help=description.splitlines()[0],
            description=description,
            epilog=f"Parameters and their defaults: {', '.join(_format_defaults(job)) or 'none'}",
        )
    return parser


def _format_defaults(target: Callable[..., Any]) -> Iterator[str]:
    """Yield ``name=default`` for each parameter intended to be configured with ``--set``."""
    for name, parameter in inspect.signature(target).parameters.items():
        if is_dataclass(parameter.default):
            yield from (
                f"{name}.{setting}"
                for setting in _format_defaults(type(parameter.default))
            )
        elif name not in ("spark", "source", "location", "raise_on_failure"):
            yield f"{name}={parameter.default}"


def _parse_job_arguments(
    target: Callable[..., Any], settings: Mapping[str, str]
) -> dict[str, Any]:
    """Parse string settings into typed keyword arguments. Dotted keys set dataclass fields."""
    type_hints, kwargs = get_type_hints(target), {}
    for name in {key.partition(".")[0] for key in settings}:
        param_type, prefix = type_hints.get(name), f"{name}."
        if is_dataclass(param_type) and name not in settings:
            nested_keys = [key for key in settings if key.startswith(prefix)]
            fields = {key.removeprefix(prefix): settings[key] for key in nested_keys}
            kwargs[name] = param_type(**_parse_job_arguments(param_type, fields))
        elif (
            param_type is not None and not is_dataclass(param_type) and name in settings
        ):
            kwargs[name] = _parse_value(
                settings[name], {param_type, *get_args(param_type)}
            )
        else:
            raise ValueError(f"cannot set {name} of {target.__name__}")
    return kwargs


def _parse_value(text: str, allowed_types: set[Any]) -> Any:
    if date_types := allowed_types & {date, datetime}:
        return date_types.pop().fromisoformat(text)
    return text if str in allowed_types else json.loads(text)
