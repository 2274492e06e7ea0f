"""Run a job on the warehouse tables and store its result."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from parkpulse.jobs import JOBS, REPORT_JOBS, RESULT_TABLES
from parkpulse.plans.history import snapshot_refresh_merge
from parkpulse.session import build_session
from parkpulse.sources.published import expose_as_view, publish
from parkpulse.sources.tables import StoredTable
from parkpulse.streaming.feeds import FeedOptions

log = logging.getLogger(__name__)

_DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_INTERVAL = {
    "type": lambda interval: FeedOptions(interval=interval),
    "metavar": "INTERVAL",
}

# Maps each job parameter to its CLI flag and argparse settings.
OPTIONS = {
    "as_of": ("--as-of", _DATE | {"help": "day of the run (default: today)"}),
    "since": ("--since", _DATE | {"help": "a day in the first month to report"}),
    "run_dates": (
        "--run-dates",
        _DATE | {"nargs": "+", "help": "past runs to archive"},
    ),
    "boundaries": (
        "--boundaries",
        _DATE | {"nargs": "+", "help": "days on which a load begins"},
    ),
    "countries": ("--countries", {"nargs": "+", "help": "countries to report on"}),
    "database": (
        "--database",
        {"help": "catalog database in which to name the tables"},
    ),
    "pace": (
        "--every",
        _INTERVAL | {"help": "keep running, with a batch every '5 minutes', say"},
    ),
}


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.add_argument(
        "data_dir", help="folder of the warehouse tables, or catalog:DATABASE"
    )
    subparser.add_argument(
        "output_dir", help="folder for the tables that the job writes"
    )
    if job in RESULT_TABLES:
        subparser.add_argument(
            "--view", help="catalog view to point at the result, for SQL tools"
        )
    for parameter in inspect.signature(job).parameters:
        if parameter in OPTIONS:
            flag, settings = OPTIONS[parameter]
            default = date.today() if parameter == "as_of" else argparse.SUPPRESS
            subparser.add_argument(flag, dest=parameter, default=default, **settings)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(prog="parkpulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``. Reports are published as Parquet under the job's name."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("parkpulse").setLevel(logging.INFO)

    name, output_dir = args["job"], args["output_dir"]
    job = JOBS[name]
    job_params = inspect.signature(job).parameters
    spark = build_session()
    result = job(
        spark, **{key: value for key, value in args.items() if key in job_params}
    )
    if job in REPORT_JOBS:
        publish(result, f"{output_dir}/{name}")
    if view := args.get("view"):
        table_path = f"{output_dir}/{RESULT_TABLES[job]}"
        if job is snapshot_refresh_merge:
            (table_path,) = StoredTable(spark, table_path).data_folders()
        expose_as_view(spark, table_path, view)
    log.info("%s is done; its tables are under %s", name, output_dir)
