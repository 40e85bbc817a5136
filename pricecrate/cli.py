"""Command-line interface: one subcommand per job, with options generated from the job's signature."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from pricecrate.descriptions import load_sites, utc_moment
from pricecrate.registry import JOBS
from pricecrate.session import build_session
from pricecrate.sources.table import save
from pricecrate.streaming.feed import Feed


def _pairs(text: str) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in text.split(","))


_OPTIONS_BY_TYPE = {
    str: {"metavar": "TEXT"},
    str | None: {"metavar": "TEXT"},
    int: {"type": int, "metavar": "N"},
    int | None: {"type": int, "metavar": "N"},
    float: {"type": float, "metavar": "X"},
    Decimal: {"type": Decimal, "metavar": "X"},
    Fraction: {"type": Fraction, "metavar": "A/B"},
    date: {"type": date.fromisoformat, "metavar": "DAY"},
    datetime: {"type": utc_moment, "metavar": "TIME"},
    timedelta: {
        "type": lambda text: timedelta(seconds=float(text)),
        "metavar": "SECONDS",
    },
    Sequence[str]: {"nargs": "*", "metavar": "TEXT"},
    Mapping[str, str]: {"type": _pairs, "metavar": "KEY=VALUE,..."},
}


def _add_job_subparser(
    subparsers: argparse.Action, job: Callable[..., DataFrame]
) -> None:
    description = inspect.getdoc(job).replace("``", "'")
    summary = description.splitlines()[0].replace("%", "%%")
    subparser = subparsers.add_parser(
        job.__name__, help=summary, description=description
    )
    subparser.set_defaults(job=job)
    subparser.add_argument(
        "--data", required=True, metavar="FOLDER", help="where the input tables lie"
    )
    subparser.add_argument(
        "--out",
        metavar="FOLDER",
        help="where to write; without it, the job is only a trial",
    )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="result rows to print (default: 20)",
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if name == "feed":
            subparser.add_argument(
                "--landing",
                metavar="FOLDER",
                help="where files arrive, if not in the input table",
            )
            subparser.add_argument(
                "--every",
                metavar="INTERVAL",
                help="keep running, and look for files this often",
            )
            subparser.add_argument(
                "--max-files", type=int, metavar="N", help="the most files in one batch"
            )
            subparser.add_argument(
                "--deliveries",
                type=int,
                default=1,
                help="parts to read the table in, one scan each",
            )
            subparser.add_argument(
                "--buckets",
                type=int,
                default=Feed.buckets,
                help="partitions of the log of facts",
            )
        elif name == "sites":
            subparser.add_argument(
                "--sites",
                metavar="FILE",
                help="JSON descriptions of redesigns and new retailers",
            )
            subparser.add_argument(
                "--renamed",
                type=_pairs,
                metavar="OLD=NEW,...",
                help="classes that retailers renamed",
            )
        elif (
            name not in ("data_dir", "out_dir")
            and parameter.annotation in _OPTIONS_BY_TYPE
        ):
            optional_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s",
            }
            extra_kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else optional_kwargs
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                **_OPTIONS_BY_TYPE[parameter.annotation],
                **extra_kwargs,
            )


def build_parser(
    jobs: Sequence[Callable[..., DataFrame]] = JOBS,
    name: str = "pricecrate",
    description: str = "Turn captured pages into price tables.",
) -> argparse.ArgumentParser:
    """Build the argument parser for ``jobs``, which defaults to all price jobs."""
    parser = argparse.ArgumentParser(prog=name, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        _add_job_subparser(subparsers, job)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job. If it writes no output itself and ``--out`` is set, save the result under its name."""
    parameters = inspect.signature(args.job).parameters
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "feed" in parameters:
        job_kwargs["feed"] = Feed(
            args.landing, args.every, args.max_files, args.deliveries, args.buckets
        )
    if "sites" in parameters:
        default_sites = parameters["sites"].default
        configured_sites = (
            load_sites(args.sites, default_sites) if args.sites else default_sites
        )
        job_kwargs["sites"] = [
            site.renamed(args.renamed or {}) for site in configured_sites
        ]
    if "out_dir" in parameters:
        return args.job(spark, args.data, out_dir=args.out, **job_kwargs)
    result_df = args.job(spark, args.data, **job_kwargs)
    return save(result_df, f"{args.out}/{args.job.__name__}") if args.out else result_df


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Run the job given on the command line and print the first rows of its result."""
    args = (parser or build_parser()).parse_args(argv)
    with build_session() as spark:
        run(spark, args).show(args.show, truncate=100)
