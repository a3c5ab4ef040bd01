"""Command-line interface: ``python -m creditloom JOB SOURCE [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from creditloom.models.classifiers import CLASSIFIERS
from creditloom.plans import (
    features,
    labels,
    loading,
    models,
    preparation,
    streams,
    underwriting,
)
from creditloom.session import start_session
from creditloom.sources.schemas import IncompleteSourceError
from creditloom.storage import files

JobRegistry = Mapping[str, Callable[..., DataFrame]]

_JOB_MODULES = (loading, labels, features, underwriting, preparation, models, streams)

# argparse settings for each keyword-only job parameter.
_OPTIONS = {
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the instant of the extract, in UTC",
    },
    "output": {"help": "folder for the tables, models and reports that the job stores"},
    "every": {
        "help": "keep running, with a batch at this interval, such as '10 minutes'"
    },
    "classifier": {"choices": list(CLASSIFIERS), "help": "the classifier to fit"},
    "max_fit_rows": {
        "type": int,
        "help": "the most training rows that the models learn from",
    },
    "baseline_end": {
        "type": datetime.fromisoformat,
        "help": "older payouts form the baseline",
    },
    "seed": {"type": int, "help": "seed of the draw"},
    "grace_periods": {
        "type": int,
        "nargs": "+",
        "help": "grace periods to compare, in days",
    },
    "test_days": {
        "type": int,
        "help": "length of the period before the extract to test on",
    },
    "block_list": {"help": "Parquet table with a column of URLs to block"},
    "readers": {"type": int, "help": "connections to the database at a time"},
}


def discover_jobs() -> JobRegistry:
    """Return all jobs by name: the public functions of the modules in :mod:`creditloom.plans`."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> None:
    """Run a job from ``offered`` (default: the loan book jobs) and save or show its result."""
    offered = offered or discover_jobs()
    parser = _build_parser(offered)
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = start_session(f"creditloom {args['job']}", dict(args["conf"]))
    if args["save"] and files.exists(spark, args["save"]):
        parser.exit(1, f"{args['save']} exists already; --save takes a new folder.\n")
    options = {name: value for name, value in args.items() if name in _OPTIONS}
    try:
        result = offered[args["job"]](spark, args["source"], **options)
    except (IncompleteSourceError, FileNotFoundError) as exc:
        parser.exit(1, f"{exc}\n")
    if args["save"]:
        result.write.parquet(args["save"])
    else:
        result.show(args["show"], truncate=False)


def _build_parser(offered: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="creditloom", description="Run a job on a folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in offered.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "source", help="folder of the Parquet tables that the job reads"
        )
        for option, default in (job.__kwdefaults__ or {}).items():
            flag = "--" + option.replace("_", "-")
            subparser.add_argument(flag, default=default, **_OPTIONS[option])
        subparser.add_argument(
            "--save", help="write the result to this new folder as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=70, help="otherwise, print this many rows"
        )
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
