"""The command line: `python -m tabulith --help`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabulith import plans, streaming
from tabulith.plans.activity.events import load_events
from tabulith.plans.catalog.documents import load_apps, load_categories, summarise_apps
from tabulith.plans.enrichment.jobs import run_enrichments
from tabulith.plans.show.refresh import refresh_warehouse
from tabulith.plans.toxicity.audit import FLAG_THRESHOLD, audit_comment_files
from tabulith.plans.travel.stores import load_exports
from tabulith.runtime import build_session, create_small_frame
from tabulith.sources.csv import load_folder
from tabulith.sources.warehouse import Warehouse
from tabulith.streaming.feeds import Feed
from tabulith.streaming.jobs import count_activity, upsert_stations

Job = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _warehouse(
    spark: SparkSession, args: argparse.Namespace, namespace: str | None = None
) -> Warehouse:
    namespace = namespace or args.namespace
    return Warehouse(spark, namespace, f"{args.root}/{namespace}")


def _build_feed(args: argparse.Namespace) -> Feed:
    return Feed(args.input, args.checkpoints, args.format, interval=args.interval)


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the batch and streaming jobs' `queries` modules that run on a dataset folder."""
    names = [
        found.name
        for package in (plans, streaming)
        for found in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    modules = [
        importlib.import_module(name) for name in names if name.endswith(".queries")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run one query on a dataset folder; `query --help` lists them all."""
    return find_queries()[args.name](spark, args.input)


def refresh_show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild the show's staging tables, star schema and data products from CSV files."""
    return refresh_warehouse(
        args.input,
        _warehouse(spark, args, f"{args.namespace}_staging"),
        _warehouse(spark, args),
    )


def load_activity(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Clean CSV exports of commits, issues and pull requests."""
    return load_events(args.input, _warehouse(spark, args))


def load_csv_folder(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load each CSV file of a folder into the table that its name ends in."""
    loaded = load_folder(args.input, _warehouse(spark, args), args.skip)
    outcomes = [
        *((name, "loaded") for name in loaded.tables),
        *((name, "skipped") for name in loaded.skipped_files),
    ]
    return create_small_frame(spark, outcomes, "name string, outcome string")


def load_travel(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV exports of shoppers, reservations and tickets, and reconcile them."""
    return load_exports(args.input, _warehouse(spark, args))


def load_catalog(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Upsert the nested category and app documents from CSV files."""
    warehouse = _warehouse(spark, args)
    load_categories(args.input, warehouse)
    return summarise_apps(load_apps(args.input, warehouse))


def audit_toxicity(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare model and human flags on the CSV comments that hold given terms."""
    return audit_comment_files(
        args.input, _warehouse(spark, args), args.terms, args.threshold
    )


def enrich(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write a Parquet log of model replies back to the staged films, cities, countries and languages."""
    staging = _warehouse(spark, args, args.staging)
    return run_enrichments(
        spark.read.parquet(args.input), staging, _warehouse(spark, args), args.run_id
    )


def stream_activity(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep monthly activity counts up to date as export files arrive."""
    return count_activity(
        _build_feed(args),
        _warehouse(spark, args),
        f"{args.root}/{args.namespace}_rejected",
    )


def stream_stations(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Keep each station's newest report as report files arrive."""
    return upsert_stations(_build_feed(args), _warehouse(spark, args))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabulith")
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that spark-submit names, else local",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_input_and_output(options: argparse.ArgumentParser, job: Job) -> None:
        options.set_defaults(job=job)
        options.add_argument("input", help="the folder to read")
        options.add_argument(
            "--output",
            help="a new folder for the result as Parquet; else its first rows are shown",
        )

    def command(job: Job) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        add_input_and_output(options, job)
        options.add_argument(
            "--root",
            required=True,
            help="the folder under which namespaces keep their tables",
        )
        options.add_argument(
            "--namespace", required=True, help="the namespace to write to"
        )
        return options

    queries = find_queries()
    listing = "\n".join(
        f"{name}\n    {function.__doc__.splitlines()[0]}"
        for name, function in queries.items()
    )
    querying = commands.add_parser(
        "query",
        help=query.__doc__,
        epilog=listing,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    querying.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    add_input_and_output(querying, query)

    for job in (refresh_show, load_activity, load_travel, load_catalog):
        command(job)
    command(load_csv_folder).add_argument(
        "--skip", nargs="*", default=(), help="tables not to load"
    )
    audit = command(audit_toxicity)
    audit.add_argument("--terms", nargs="+", required=True)
    audit.add_argument("--threshold", type=float, default=FLAG_THRESHOLD)
    enrichment = command(enrich)
    enrichment.add_argument(
        "--staging", required=True, help="the namespace of the staged tables"
    )
    enrichment.add_argument(
        "--run-id", required=True, help="give a stopped run's id again to resume it"
    )
    for job in (stream_activity, stream_stations):
        stream = command(job)
        stream.add_argument(
            "--checkpoints",
            required=True,
            help="the folder in which the stream records its progress",
        )
        stream.add_argument(
            "--format", default="parquet", choices=("parquet", "json", "orc")
        )
        stream.add_argument(
            "--interval", help="such as '1 minute'; without it, stop after catching up"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tabulith").setLevel(logging.INFO)
    result = args.job(
        SparkSession.getActiveSession() or build_session(args.master), args
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
