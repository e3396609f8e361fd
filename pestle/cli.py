"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import re
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from types import NoneType, UnionType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pestle.catalog import JOBS, Job
from pestle.errors import NotPublishedError, RunActiveError, SchemaError
from pestle.plans.scheduled import STATUS_FAILED, scheduled_reports_run
from pestle.session import build_session
from pestle.sinks.outputs import Outputs, current_folder, list_superseded_versions
from pestle.sinks.targets import publish

logger = logging.getLogger("pestle")

LIST_SUPERSEDED = "superseded"
SHOW_CURRENT = "current"
DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
RELATIVE_DAY_OFFSETS = {"today": 0, "yesterday": 1}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code. A run skipped because another is active counts as a success."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    command = options.pop("job")
    spark = SparkSession.getActiveSession() or build_session(f"pestle {command}")
    if command == LIST_SUPERSEDED:
        for version_dir in list_superseded_versions(spark, options["output_dir"]):
            print(version_dir)
        return 0
    if command == SHOW_CURRENT:
        return _show_current(spark, options["target_dir"])
    job = JOBS[command]
    try:
        result_df = run_job(spark, job, **options)
    except RunActiveError as error:
        logger.warning("skipped: %s", error)
        return 0
    except SchemaError as error:
        logger.error("%s", error)
        return 1
    if options["output_dir"] is None:
        result_df.show()
    has_failures = (
        job is scheduled_reports_run
        and not result_df.filter(F.col("outcome") == STATUS_FAILED).isEmpty()
    )
    return 1 if has_failures else 0


def _show_current(spark: SparkSession, target_dir: str) -> int:
    try:
        print(current_folder(spark, target_dir))
    except (NotPublishedError, ValueError) as error:
        logger.error("%s", error)
        return 1
    return 0


def run_job(
    spark: SparkSession,
    job: Job,
    data_dir: str,
    output_dir: str | None,
    csv: bool = False,
    **parameters: object,
) -> DataFrame:
    """Run a job. If it has no output targets of its own, publish its result under ``output_dir`` when given."""
    if _has_targets(job):
        return job(spark, data_dir, output_dir, **parameters)
    result_df = job(spark, data_dir, **parameters)
    if output_dir is None:
        return result_df
    outputs = Outputs(spark, output_dir, job.__name__)
    return publish(result_df, outputs.csv() if csv else outputs.table())


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the jobs' signatures and docstrings."""
    parser = argparse.ArgumentParser(
        prog="pestle", description="Run a report, stream or model on an extract."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = re.sub(r":\w+:|[`~]", "", inspect.getdoc(job))
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument("data_dir", help="folder of the extract")
        job_parser.add_argument(
            "output_dir",
            nargs="?",
            help="where to publish; without it, print the first rows",
        )
        if not _has_targets(job):
            job_parser.add_argument(
                "--csv", action="store_true", help="publish as CSV and not as Parquet"
            )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                required = param.default is param.empty
                job_parser.add_argument(
                    "--" + param.name.replace("_", "-"),
                    default=argparse.SUPPRESS,
                    required=required,
                    help=(
                        None
                        if required or param.default is None
                        else f"default: {_format_default(param.default)}"
                    ),
                    **_get_argparse_options(param.annotation),
                )
    list_parser = subparsers.add_parser(
        LIST_SUPERSEDED, help="Print the published versions that are no longer current."
    )
    list_parser.add_argument("output_dir")
    current_parser = subparsers.add_parser(
        SHOW_CURRENT, help="Print the folder that holds a target's current files."
    )
    current_parser.add_argument("target_dir", help="<output_dir>/<job>/<target>")
    return parser


def utc_time(text: str) -> datetime:
    """Parse 'now' or an ISO timestamp into a naive UTC datetime. Input without an offset is assumed to be UTC."""
    timestamp = (
        datetime.now(UTC).replace(microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_day(text: str) -> date:
    """Parse 'today', 'yesterday' or an ISO date."""
    if text in RELATIVE_DAY_OFFSETS:
        return datetime.now(UTC).date() - timedelta(days=RELATIVE_DAY_OFFSETS[text])
    return date.fromisoformat(text)


def duration(text: str) -> timedelta:
    """Parse a duration such as 30s, 15m, 5.5h or 180d."""
    if text[-1:] not in DURATION_UNITS:
        raise ValueError(f"{text!r} does not end in one of {', '.join(DURATION_UNITS)}")
    return timedelta(**{DURATION_UNITS[text[-1]]: float(text[:-1])})


ARGUMENT_PARSERS: dict[type, Callable[[str], object]] = {
    datetime: utc_time,
    date: utc_day,
    timedelta: duration,
}


def _get_argparse_options(annotation: object) -> dict[str, object]:
    """Return the ``add_argument`` options for a parameter's type annotation."""
    if isinstance(annotation, UnionType):
        annotation = next(
            member for member in typing.get_args(annotation) if member is not NoneType
        )
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(annotation) is Sequence:
        return {"nargs": "+", **_get_argparse_options(typing.get_args(annotation)[0])}
    return {"type": ARGUMENT_PARSERS.get(annotation, annotation)}


def _format_default(default: object) -> str:
    return ", ".join(map(str, default)) if isinstance(default, tuple) else str(default)


def _has_targets(job: Job) -> bool:
    return "output_dir" in inspect.signature(job).parameters
