"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

from quayside.catalogue import JOBS, Job
from quayside.plans.quality import ExportQualityError
from quayside.plans.stages import MODES, StageError
from quayside.settings import Settings, SettingsError
from quayside.sources.sinks import URL_VARIABLE, DatabaseSink, PublishError
from quayside.sources.tables import MissingInputError
from quayside.streaming.runner import TriggerConfig

log = logging.getLogger(__name__)

# These errors are logged as a message only. Any other error propagates with its stack trace.
_EXPECTED_ERRORS = (
    MissingInputError,
    PublishError,
    SettingsError,
    StageError,
    ExportQualityError,
)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run the selected job, show or write its result, and return the exit code."""
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)

    job = jobs[args.job]
    try:
        job_kwargs = _build_job_arguments(job, args)
        spark = SparkSession.builder.appName(f"quayside {args.job}").getOrCreate()
        result_df = job(spark, **job_kwargs)
    except _EXPECTED_ERRORS as exc:
        log.error("%s failed: %s", args.job, exc)
        return 1

    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.printSchema()
        result_df.show()
    return 0


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quayside", description="Shipment analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    add = parser.add_argument
    for name, parameter in inspect.signature(job).parameters.items():
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        match name:
            case "data_dir":
                add(
                    "--data",
                    dest=name,
                    nargs="+",
                    required=True,
                    help="input folders, in order",
                )
            case "output_dir":
                add(
                    "--output",
                    dest=name,
                    required=True,
                    help="folder for all that is stored",
                )
            case "model_dir":
                add("--models", dest=name, nargs="+", help="folders with stored models")
            case "mode":
                add(name, nargs="?", type=str.lower, choices=MODES, default=default)
            case "batch_time" | "batch_times":
                add(
                    "--batch-time",
                    help="stamp of the published rows (default: now, in UTC)",
                )
            case "sink":
                add(
                    "--database",
                    action="store_true",
                    help=f"publish to ${URL_VARIABLE}",
                )
            case "pace":
                add(
                    "--files-per-batch",
                    type=int,
                    help="cut a backlog into batches of this size",
                )
                add(
                    "--interval",
                    help="keep running, with a batch this often, as in '1 minute'",
                )
            case "cleaned_dir":
                add(
                    flag,
                    nargs="+",
                    help="folders with cleaned shipments, to skip the cleaning",
                )
            case "copy_dir":
                add(flag, help="folder for the second copy")
            case "settings":
                add(flag, help="TOML file with settings that replace the defaults")
            case _ if isinstance(default, bool):
                add(flag, action="store_true")
            case _ if isinstance(default, int | float):
                add(
                    flag,
                    type=type(default),
                    default=default,
                    help=f"default: {default}",
                )
            case _ if name.endswith("_dir"):
                add(flag, help="folder to use instead of the default")
    add(
        "--result",
        help="write the result to this new Parquet folder instead of showing it",
    )


def _build_job_arguments(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    options = vars(args)
    batch_time = options.get("batch_time") or datetime.now(UTC).strftime(
        "%Y-%m-%dT%H:%M:%S"
    )
    derived = {
        "batch_time": batch_time,
        "batch_times": [batch_time],
        "pace": TriggerConfig(options.get("files_per_batch"), options.get("interval")),
        "settings": (
            Settings.from_file(path)
            if (path := options.get("settings"))
            else Settings()
        ),
    }
    if options.get("database"):
        derived["sink"] = DatabaseSink.from_environment()
        if derived["sink"] is None:
            raise PublishError(f"{URL_VARIABLE} is not set")
    parameters = inspect.signature(job).parameters
    return {
        name: value for name, value in (options | derived).items() if name in parameters
    }
