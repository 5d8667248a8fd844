"""Command-line interface: ``frostline <job> <data_dir> [options]``, with one option per job parameter."""

from __future__ import annotations

import argparse
import ast
import dataclasses
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from functools import partial

from frostline.catalog import JOBS, Job
from frostline.errors import FrostlineError
from frostline.models.tuning import FULL_SEARCH, QUICK_SEARCH, Search
from frostline.runtime import build_session
from frostline.sources.csv_files import write_csv
from frostline.sources.tables import (
    SPLITTABLE_CSV_SETTING,
    STANDARD_MASTERS_SETTING,
    write_table,
)

SEARCHES = {"full": FULL_SEARCH, "quick": QUICK_SEARCH}

_FOLDER_HELP = {
    "output_dir": "where the job writes (default: a new folder under spark.checkpoint.dir)",
    "model_dir": "a trained bundle or a folder of releases (default: the model_trees table of the data folder)",
}
_SWITCHES = {
    "--splittable-csv": (
        SPLITTABLE_CSV_SETTING,
        "no CSV table has a quoted line break, so many tasks may read one",
    ),
    "--standard-masters": (
        STANDARD_MASTERS_SETTING,
        "use the standard master data where the data folder has none",
    ),
}


def _get_search_by_name(name: str) -> Search:
    if name not in SEARCHES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(SEARCHES)}")
    return SEARCHES[name]


def _parse_literal(text: str) -> object:
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def _parse_settings_overrides(defaults: object, text: str) -> object:
    """Parse ``name=value,name=value`` overrides and apply them to a copy of ``defaults``."""
    overrides = {
        name.strip(): _parse_literal(value)
        for name, _, value in (p.partition("=") for p in text.split(","))
    }
    if unknown := overrides.keys() - dataclasses.asdict(defaults).keys():
        raise argparse.ArgumentTypeError(
            f"there is no setting {', '.join(sorted(unknown))}"
        )
    return dataclasses.replace(defaults, **overrides)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    default = parameter.default
    add_argument = partial(parser.add_argument, "--" + parameter.name.replace("_", "-"))
    if parameter.name in _FOLDER_HELP:
        add_argument(metavar="FOLDER", help=_FOLDER_HELP[parameter.name])
    elif isinstance(default, Search):
        add_argument(
            type=_get_search_by_name,
            default="full",
            metavar="|".join(SEARCHES),
            help="default: full",
        )
    elif dataclasses.is_dataclass(default):
        default_text = ",".join(
            f"{name}={value}" for name, value in dataclasses.asdict(default).items()
        )
        add_argument(
            type=partial(_parse_settings_overrides, default),
            default=default,
            help=f"default: {default_text}",
        )
    else:
        add_argument(type=type(default), default=default, help=f"default: {default}")


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        _add_option(parser, parameter)
    for flag, (conf_key, help_text) in _SWITCHES.items():
        parser.add_argument(
            flag,
            dest="switches",
            action="append_const",
            const=conf_key,
            default=[],
            help=help_text,
        )
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result: as CSV to a .csv path, else as Parquet",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --save",
    )


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "frostline", description="Spoilage risk analytics for perishable freight."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        _add_job_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> int:
    """Run one job and return the exit status."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    output_path = options.pop("save")
    rows_to_show = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("frostline").setLevel(logging.INFO)
    spark = build_session(f"frostline {job_name}")
    for conf_key in options.pop("switches"):
        spark.conf.set(conf_key, "true")
    try:
        result = jobs[job_name](spark, **options)
    except FrostlineError as error:
        print(f"frostline {job_name}: {error}", file=sys.stderr)
        return 1
    if output_path is None:
        result.show(rows_to_show, truncate=False)
    elif output_path.endswith(".csv"):
        write_csv(result, output_path)
    else:
        write_table(result, output_path)
    return 0
