"""Command-line interface: ``adloom list`` and ``adloom run JOB --config FILE``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from adloom.config import JobConfig, parse_job_arguments, parse_assignment
from adloom.plans.ads import jobs as ads
from adloom.plans.extracts import jobs as extracts
from adloom.plans.facts import jobs as facts
from adloom.plans.feeds import jobs as feeds
from adloom.plans.models import jobs as models
from adloom.plans.registry import jobs as registry
from adloom.plans.runs import jobs as runs
from adloom.plans.upkeep import jobs as upkeep
from adloom.session import build_session
from adloom.streaming import jobs as streams

WAREHOUSE_JOBS = (extracts, facts, ads, runs, feeds, registry, upkeep, models, streams)


def available_jobs(
    modules: Sequence[ModuleType] = WAREHOUSE_JOBS,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given ``jobs`` modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = WAREHOUSE_JOBS
) -> None:
    """Run the command in ``argv``. Command-line flags take precedence over the config file."""
    jobs = available_jobs(modules)
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "".join(
                f"{name:28}{inspect.getdoc(job).splitlines()[0]}\n"
                for name, job in jobs.items()
            ),
            end="",
        )
        return

    job = jobs[args.job]
    try:
        config = JobConfig.load(args.config) if args.config else JobConfig()
        options = _resolve_job_arguments(
            job, {**config.options, **dict(map(parse_assignment, args.set))}
        )
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))
    if not (data_dir := args.data_dir or config.data_dir):
        parser.error(
            "name the folder of the tables with --data-dir or in the config file"
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("adloom").setLevel(logging.INFO)
    spark = build_session(f"adloom {args.job}", args.master, config.spark)
    result_df = job(spark, data_dir, **options)
    if config.order_by:
        result_df = result_df.orderBy(*config.sort_order())
    if output_path := args.result or config.result:
        result_df.write.parquet(output_path)
    else:
        result_df.drop(*upkeep.SECRET_COLUMNS).show(truncate=40)


def _resolve_job_arguments(job: Callable[..., DataFrame], raw_options: dict) -> dict:
    """Validate and parse the job's options. ``as_of``, if the job accepts it, defaults to the current UTC minute."""
    signature = inspect.signature(job)
    signature.bind_partial(**raw_options)
    if "as_of" in signature.parameters:
        raw_options.setdefault(
            "as_of", datetime.now(UTC).replace(second=0, microsecond=0)
        )
    if "key" in signature.parameters and "key" not in raw_options:
        raise ValueError(
            'this job needs the option key = { env = "NAME" }, naming a variable with the key in hex'
        )
    return parse_job_arguments(raw_options)


def _build_parser(jobs: dict) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adloom", description="Ad report and warehouse jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument("job", choices=jobs, metavar="JOB")
    run_parser.add_argument("--config", help="a TOML file with the job's settings")
    run_parser.add_argument("--data-dir", help="the folder of the warehouse tables")
    run_parser.add_argument(
        "--result",
        help="a new folder for the result as Parquet; by default a preview is printed",
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="set one of the job's options",
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    return parser
