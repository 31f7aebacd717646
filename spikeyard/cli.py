"""Command-line interface: `python -m spikeyard JOB DATA_DIR [options]`."""

import argparse
import inspect
import typing
from collections.abc import Mapping, Sequence

from spikeyard.catalog import JOBS, Job
from spikeyard.runtime import build_session

_OPTION_TYPES = (bool, int, float, str)


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    """Expose each of a job's scalar parameters as a CLI option of the same name."""
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[
            0
        ]
        flag = f"--{parameter.name.replace('_', '-')}"
        if option_type is bool:
            subparser.add_argument(flag, action="store_true")
        elif parameter.default is parameter.empty:
            subparser.add_argument(flag, type=option_type, required=True)
        elif option_type in _OPTION_TYPES:
            subparser.add_argument(
                flag,
                type=option_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="spikeyard", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "data_dir", help="folder with the tables as <name>.parquet"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run a job, then write its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    result_df = job(build_session(options.pop("master")), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
