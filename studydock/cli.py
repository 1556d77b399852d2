"""Land, load and report on study records. Results are printed as one JSON object per line."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studydock.extract.manifests import Origin, rebuild_manifests
from studydock.functions.keys import DEFAULT_PREFIX, normalize_prefix
from studydock.load import outcomes
from studydock.load.loader import ACTIONS, Loader, NoDataFiles
from studydock.plans.refresh import refresh
from studydock.reports import dashboards
from studydock.reports.catalog import REPORT_NAMES, run_report
from studydock.reports.filters import DurationFilters
from studydock.schemas import API_PAGES
from studydock.session import get_session
from studydock.sources.filesystem import Folder
from studydock.sources.landing import LandingFolder
from studydock.sources.outputs import publish
from studydock.sources.tables import Dataset
from studydock.store.changes import diff_snapshots
from studydock.store.studies import create_store, delete_studies, open_store
from studydock.store.summaries import count_store_rows
from studydock.store.versioned import StoreError
from studydock.streaming import ingest

JOB_PACKAGES = (
    "extract",
    "records",
    "store",
    "load",
    "plans",
    "streaming",
    "quality",
    "reports",
    "insights",
    "models",
    "resolve",
)

# The parameters of jobs that the command line can set, besides filters and origin.
JOB_OPTIONS = {
    **dict.fromkeys(
        ("store", "landing", "output", "state", "prefix", "run_id", "key", "phase"), str
    ),
    "start_year": str,
    "page_size": int,
    "stop_after_page": int,
    "radius_km": float,
    "as_of": date.fromisoformat,
    "loaded_at": datetime.fromisoformat,
}

type Job = Callable[[SparkSession, str], DataFrame]
type Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """The jobs of every package, by name."""
    return collect_jobs(
        *(importlib.import_module(f"studydock.{name}.jobs") for name in JOB_PACKAGES)
    )


def collect_jobs(*modules: ModuleType) -> dict[str, Job]:
    """The public functions that the modules define, by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        result = args.command(get_session(), args)
    except (ValueError, NoDataFiles, StoreError, AnalysisException) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.save:
        publish(result, args.save)
        return
    lines = result.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    with suppress(BrokenPipeError):
        for (line,) in lines.toLocalIterator():
            print(line)


def _create(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Create a store, empty or with a copy of a dataset's tables."""
    rows = Dataset(spark, args.dataset) if args.dataset else None
    return count_store_rows(create_store(spark, args.store, rows).snapshot())


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load one file, one run or all files of a landing folder."""
    landing = LandingFolder(Folder(spark, args.landing))
    loader = Loader(
        open_store(spark, args.store), landing, force=args.force, strict=args.strict
    )
    return outcomes.build_file_report(
        loader.run(args.action, args.key, args.run_id, args.prefix)
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a landing folder's files as they appear."""
    store = open_store(spark, args.store)
    lines = LandingFolder(Folder(spark, args.landing)).stream(args.prefix)
    ingest.start(lines, store, args.every).awaitTermination()
    return count_store_rows(store.snapshot())


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land the pages in a log of calls to the registry service, and load them."""
    calls = spark.read.schema(API_PAGES.ddl).parquet(args.calls)
    store = open_store(spark, args.store)
    return refresh(
        calls, Folder(spark, args.landing), store, args.prefix, _origin_from_args(args)
    )


def _finalize(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the manifest of each run in a landing folder anew, from the files that lie there."""
    area = LandingFolder(Folder(spark, args.landing))
    prefix = normalize_prefix(args.prefix)
    return rebuild_manifests(
        area.lines(prefix),
        area.files(prefix),
        area.root,
        prefix,
        _origin_from_args(args),
    )


def _diff(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the studies and child rows that differ between two versions of a store."""
    store = open_store(spark, args.store)
    return diff_snapshots(store.snapshot(args.old), store.snapshot(args.new))


def _delete(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Delete studies with all their child rows."""
    nct_ids = spark.read.text(args.ids).toDF("nct_id")
    return count_store_rows(
        delete_studies(open_store(spark, args.store).snapshot(), nct_ids).commit()
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rewrite each table of a store as one merged folder."""
    return count_store_rows(open_store(spark, args.store).snapshot().compact().commit())


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one of the sixteen reports."""
    state = open_store(spark, args.store).snapshot(args.version)
    return run_report(state, args.name, _filters_from_args(args))


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write all panels of a dashboard into a new folder."""
    state = open_store(spark, args.store).snapshot(args.version)
    if args.name == "overview":
        return dashboards.overview(state, args.folder)
    return dashboards.duration(state, args.folder, _filters_from_args(args))


def _job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a job over a dataset: a folder with one Parquet file or folder per table."""
    job = discover_jobs()[args.name]
    given = {
        name: vars(args)[name] for name in JOB_OPTIONS if vars(args)[name] is not None
    }
    for name, value in {
        "filters": _filters_from_args(args),
        "origin": _origin_from_args(args),
    }.items():
        if value != type(value)():
            given[name] = value
    if unknown := sorted(given.keys() - inspect.signature(job).parameters):
        raise ValueError(f"The job {args.name} takes no {' and no '.join(unknown)}.")
    return job(spark, args.dataset, **given)


def _origin_from_args(args: argparse.Namespace) -> Origin:
    return Origin(args.service_url, args.bucket)


def _filters_from_args(args: argparse.Namespace) -> DurationFilters:
    return DurationFilters(
        args.year, args.country, args.multicountry, args.healthy_volunteers
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="studydock", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_")
        text = command.__doc__
        sub = commands.add_parser(
            name, help=text, description=text, parents=list(shared)
        )
        sub.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet instead"
        )
        sub.set_defaults(command=command)
        return sub

    store, landing, origin, filters = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    store.add_argument("--store", required=True, help="the store's folder")
    landing.add_argument(
        "--landing", required=True, help="the root folder of the landing area"
    )
    landing.add_argument(
        "--prefix", default=DEFAULT_PREFIX, help="the runs' folder below the root"
    )
    origin.add_argument("--service-url", help="the service's address, for manifests")
    origin.add_argument("--bucket", help="the bucket that manifests name")
    filters.add_argument("--year", type=int, help="completion year")
    filters.add_argument("--country", help="a country with a site")
    filters.add_argument(
        "--multicountry", action="store_true", help="sites in several countries"
    )
    filters.add_argument("--healthy-volunteers", action=argparse.BooleanOptionalAction)
    view = argparse.ArgumentParser(add_help=False, parents=[filters])
    view.add_argument(
        "--version", type=int, help="read an earlier version of the store"
    )

    add(_create, store).add_argument("--dataset", help="a folder of exported tables")
    load = add(_load, store, landing)
    load.add_argument("action", choices=list(ACTIONS))
    load.add_argument("--key", help="the file, as a path below the root")
    load.add_argument("--run-id")
    load.add_argument(
        "--force", action="store_true", help="also load files in the ledger"
    )
    load.add_argument(
        "--strict", action="store_true", help="refuse files that break a constraint"
    )
    add(_follow, store, landing).add_argument(
        "--every", help="keep running, e.g. '1 minute'"
    )
    add(_refresh, store, landing, origin).add_argument(
        "calls", help="the log of calls, as Parquet"
    )
    add(_finalize, landing, origin)
    diff = add(_diff, store)
    diff.add_argument("old", type=int)
    diff.add_argument("new", type=int, nargs="?", help="by default the newest version")
    add(_delete, store).add_argument(
        "ids", help="a text file with one study id per line"
    )
    add(_compact, store)
    add(_report, store, view).add_argument("name", choices=REPORT_NAMES)
    dashboard = add(_dashboard, store, view)
    dashboard.add_argument("name", choices=["overview", "duration"])
    dashboard.add_argument("folder")
    job = add(_job, filters, origin)
    for name, parse in JOB_OPTIONS.items():
        job.add_argument(f"--{name.replace('_', '-')}", type=parse)
    job.add_argument(
        "name", choices=sorted(discover_jobs()), metavar="NAME", help="%(choices)s"
    )
    job.add_argument("dataset")
    return parser
