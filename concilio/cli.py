"""Command-line entry point for running jobs: ``python -m concilio JOB --data DIR --out DIR``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
import re
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from importlib import import_module
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from concilio import plans
from concilio.session import build_session
from concilio.sources.sinks import write_table

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in the ``plans`` and ``streaming`` packages, keyed by name."""
    packages = [
        f"plans.{package.name}" for package in pkgutil.iter_modules(plans.__path__)
    ] + ["streaming"]
    return collect_jobs(
        *(import_module(f"concilio.{package}.queries") for package in packages)
    )


def collect_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` that take ``(spark, data_dir, ...)``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def parse_setting(setting: str) -> tuple[str, Any]:
    """Parse ``name=value``, where the value is JSON, an ISO date, ``@module:object`` or a plain string."""

    def parse_dates(value: Any) -> Any:
        if isinstance(value, list):
            return [parse_dates(item) for item in value]
        return (
            date.fromisoformat(value)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", str(value))
            else value
        )

    name, raw_value = setting.split("=", 1)
    if raw_value.startswith("@"):
        return name, pkgutil.resolve_name(raw_value[1:])
    try:
        return name, parse_dates(json.loads(raw_value))
    except json.JSONDecodeError:
        return name, parse_dates(raw_value)


def main(
    argv: Sequence[str] | None = None, known: Mapping[str, Job] | None = None
) -> None:
    known = known or discover_jobs()
    parser = argparse.ArgumentParser(
        prog="concilio", description="Run a job, or list the jobs if none is named."
    )
    parser.add_argument("job", nargs="?")
    parser.add_argument("--data", help="folder of the input tables")
    parser.add_argument("--out", help="folder for what the job writes")
    parser.add_argument(
        "--set",
        action="append",
        default=[],
        type=parse_setting,
        metavar="NAME=VALUE",
        help="a job parameter",
    )
    args = parser.parse_args(argv)
    if args.job is None:
        for name, job in sorted(known.items()):
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in known:
        parser.error(
            f"unknown job {args.job!r}; run without arguments to list the jobs"
        )
    if not args.data or not args.out:
        parser.error("a job needs --data and --out")

    job, job_params = known[args.job], dict(args.set)
    accepted_params = list(inspect.signature(job).parameters)[2:]
    if unknown_params := job_params.keys() - set(accepted_params):
        parser.error(
            f"{args.job} has no parameter {min(unknown_params)!r}; it takes {accepted_params}"
        )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("concilio").setLevel(logging.INFO)
    spark = build_session(f"concilio {args.job}")
    if "out_dir" in accepted_params:
        result_df = job(spark, args.data, **{"out_dir": args.out, **job_params})
    else:
        result_df = write_table(
            job(spark, args.data, **job_params), f"{args.out}/{args.job}"
        )
    result_df.show()
