"""Run a job from the command line: ``python -m tieout <job> <feeds folder or profile.toml> [options]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tieout.errors import FeedError
from tieout.plans.catalog import JOBS
from tieout.session import build_session
from tieout.settings import Profile
from tieout.storage.reports import ReportFolder
from tieout.storage.tables import save_table

# Maps the type annotation of a job's keyword-only parameter to argparse kwargs. Other types are not exposed on the CLI.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat},
    "Sequence[str]": {"type": str, "nargs": "+"},
    "Sequence[int]": {"type": int, "nargs": "+"},
    "Sequence[date]": {"type": date.fromisoformat, "nargs": "+"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tieout", description="Reconcile and value investment portfolios."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "source",
            help="where the input is: a folder, a profile ending in .toml, or a JDBC URL",
        )
        subparser.add_argument("--output-dir", help="where reports and tables go")
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print this many rows of the result",
        )
        for parameter in inspect.signature(job).parameters.values():
            argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
                parameter.annotation.removesuffix(" | None")
            )
            if (
                argparse_kwargs
                and parameter.kind is parameter.KEYWORD_ONLY
                and parameter.name != "output_dir"
            ):
                option = "--" + parameter.name.replace("_", "-")
                is_required = parameter.default is parameter.empty
                subparser.add_argument(
                    option,
                    required=is_required,
                    default=argparse.SUPPRESS,
                    **argparse_kwargs,
                )
    return parser


def run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    profile: Profile,
    **options: object,
) -> DataFrame:
    """Run a job with the profile's settings, overridden by ``options``.

    If the job does not write its own output, its result is saved as a table named after the job.
    """
    parameters = inspect.signature(job).parameters
    settings = {
        name: value for name, value in vars(profile).items() if name in parameters
    }
    result_df = job(
        spark,
        profile if "data" in parameters else profile.data_dir,
        **{**settings, **options},
    )
    if "output_dir" in parameters:
        return result_df
    return save_table(
        result_df, ReportFolder(spark, profile.output_dir).path(job.__name__)
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected job."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    job_name, source, output_dir, show_rows = (
        options.pop(name) for name in ("job", "source", "output_dir", "show")
    )
    profile = (
        Profile.from_toml(Path(source).read_text("utf-8"))
        if source.endswith(".toml")
        else Profile(source)
    )
    spark = SparkSession.getActiveSession() or build_session(f"tieout {job_name}")
    profile = replace(
        profile, output_dir=ReportFolder(spark, output_dir or profile.output_dir).root
    )
    try:
        result_df = run_job(spark, JOBS[job_name], profile, **options)
    except FeedError as error:
        parser.exit(1, f"{job_name}: {error}\n")
    if show_rows:
        result_df.show(show_rows)
    print(f"{job_name}: output is in {profile.output_dir}")
