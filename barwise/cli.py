"""Command-line interface: ``python -m barwise JOB DATA_DIR [options]``.

Each job's options come from its keyword-only parameters, and its help text from its docstring.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import Any, get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from barwise.errors import BarwiseError
from barwise.jobs import FILE_JOBS, JOBS
from barwise.session import build_session

# Parameters of other types can only be passed through the Python API.
_SUPPORTED_ARG_TYPES = (str, int, float, bool, date, datetime)

JobRegistry = Mapping[str, Callable[..., DataFrame]]
_ALL_JOBS: JobRegistry = JOBS | FILE_JOBS


def utc_moment(text: str) -> datetime:
    """Parse ``now`` or an ISO timestamp to a naive UTC datetime, assuming UTC if it has no zone."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    for parameter in inspect.signature(job).parameters.values():
        flag = f"--{parameter.name.replace('_', '-')}"
        arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        if (
            parameter.kind is not parameter.KEYWORD_ONLY
            or arg_type not in _SUPPORTED_ARG_TYPES
        ):
            continue
        if arg_type is bool:
            parser.add_argument(flag, action="store_true")
            continue
        if arg_type is datetime:
            # Required, because scheduled runs would otherwise silently reuse a fixed default.
            parser.add_argument(
                flag, type=utc_moment, required=True, help="UTC time, or 'now'"
            )
            continue
        parser.add_argument(
            flag,
            type=date.fromisoformat if arg_type is date else arg_type,
            nargs="+" if get_origin(parameter.annotation) is Sequence else None,
            default=parameter.default,
            help=f"default: {parameter.default}" if parameter.default else None,
        )


def build_parser(
    jobs: JobRegistry = _ALL_JOBS, program: str = "barwise"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=program, description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("data_dir", help="folder of input tables or files")
        subparser.add_argument(
            "--save", metavar="PATH", help="new folder for the result, as Parquet"
        )
        _add_job_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: JobRegistry = _ALL_JOBS,
    program: str = "barwise",
) -> int:
    """Run one job, then save its result or print the first rows. Return the exit status."""
    options: dict[str, Any] = vars(build_parser(jobs, program).parse_args(argv))
    job = jobs[options.pop("job")]
    data_dir = options.pop("data_dir")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barwise").setLevel(logging.INFO)
    try:
        result_df = job(build_session(), data_dir, **options)
        if output_path:
            result_df.write.parquet(output_path)
        else:
            result_df.show(truncate=60)
    except (BarwiseError, AnalysisException) as error:
        print(f"{program}: {error}", file=sys.stderr)
        return 1
    return 0
