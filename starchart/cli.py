"""Command-line interface. Use ``@FILE`` to read additional arguments from a file, one per line."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import SparkSession

from starchart.catalog import JOBS
from starchart.errors import NotLoadedError, OutOfOrderError
from starchart.feeds.resources import ALLERGIES, CATEGORIES, FEEDS
from starchart.feeds.screening import filter_by_feed, read_feed
from starchart.functions.vocabulary import Vocabulary
from starchart.plans.dimensions import load_dimensions
from starchart.plans.export import export_star, import_star, load_into_database
from starchart.plans.facts import load_facts
from starchart.plans.load import load_deliveries, find_pending_runs
from starchart.plans.recovery import backfill_facts, repoint_stale_facts
from starchart.plans.staging import load_staging
from starchart.plans.views import star_status
from starchart.plans.warehouse import Warehouse
from starchart.schema import QUALITY_REPORTS, STAR_TABLES, STG_ALLERGY, STG_PATIENT
from starchart.scratch import scratch_scope
from starchart.session import build_session
from starchart.sources.deliveries import Delivery, find_deliveries
from starchart.sources.jdbc import Database
from starchart.sources.landing import land_delivery, stream_landing
from starchart.sources.store import TableStore
from starchart.sources.tables import read_tables
from starchart.streaming import orphans, records, validation
from starchart.streaming.warehouse import start_warehouse_load

log = logging.getLogger(__name__)

# Exit codes; any other failure exits with 1.
EXIT_BAD_INPUT = 2
EXIT_QUALITY_GATE_FAILED = 3

PASSWORD_ENV_VAR = "STARCHART_DB_PASSWORD"

_TABLE_STREAMS = {
    "quarantine": validation.start_quarantine,
    "alert-counts": validation.start_alert_counts,
    "allergy-upsert": records.start_allergy_upsert,
    "patient-history": records.start_patient_history,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code.

    Returns 0 on success, ``EXIT_QUALITY_GATE_FAILED`` if the quality gate fails, or
    ``EXIT_BAD_INPUT`` if input is missing or out of order.
    """
    options = _build_parser().parse_args(argv)
    handlers = [logging.StreamHandler()]
    if options.log_file:
        handlers.append(logging.FileHandler(options.log_file))
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(name)s: %(message)s", handlers=handlers
    )
    logging.getLogger("starchart").setLevel(logging.INFO)
    try:
        return options.command(build_session(options.master), options) or 0
    except (FileNotFoundError, NotLoadedError, OutOfOrderError) as error:
        log.error("%s", error)
        return EXIT_BAD_INPUT


def load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load staging, dimensions and facts for one delivery or all new ones in a drop folder."""
    warehouse, deliveries = Warehouse(spark, options.warehouse), _get_deliveries(
        spark, options
    )
    out_of_order = []
    if options.drop:
        pending, out_of_order = find_pending_runs(
            warehouse, (d.load_time for d in deliveries)
        )
        deliveries = [d for d in deliveries if d.load_time in pending]
    runs = load_deliveries(warehouse, deliveries, _build_category_vocabulary(options))
    if not all(run.quality.passed for run in runs):
        return EXIT_QUALITY_GATE_FAILED
    return EXIT_BAD_INPUT if out_of_order else 0


def stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run only the staging load."""
    warehouse = Warehouse(spark, options.warehouse)
    load_staging(
        warehouse, _get_deliveries(spark, options), _build_category_vocabulary(options)
    )


def dimensions(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run only the dimension load, reading from the staging tables."""
    load_dimensions(Warehouse(spark, options.warehouse), options.load_time)


def facts(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run only the fact load; the dimensions must already be loaded."""
    report = load_facts(Warehouse(spark, options.warehouse), options.load_time)
    return 0 if report.passed else EXIT_QUALITY_GATE_FAILED


def init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create missing tables and unknown members, optionally adopting an existing star first."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.adopt:
        warehouse.adopt(options.adopt, STAR_TABLES)
    warehouse.initialise(options.load_time)


def repoint(spark: SparkSession, options: argparse.Namespace) -> None:
    """Repoint stale facts to current patient versions when the source cannot resend them."""
    repoint_stale_facts(Warehouse(spark, options.warehouse))


def recover(spark: SparkSession, options: argparse.Namespace) -> int:
    """Backfill facts from failed runs and orphans of late-arriving patients, without a resend."""
    lines = read_feed(spark, options.retained, ALLERGIES)
    warehouse = Warehouse(spark, options.warehouse)
    report = backfill_facts(
        warehouse, lines, options.load_time, _build_category_vocabulary(options)
    )
    return 0 if report.passed else EXIT_QUALITY_GATE_FAILED


def status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show star schema table sizes and the quality reports for the latest runs."""
    warehouse = Warehouse(spark, options.warehouse)
    star_status(warehouse.star()).show()
    warehouse.read(QUALITY_REPORTS).orderBy("delivered_at", ascending=False).show(
        options.rows
    )


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL query against the staging, dw and audit namespaces."""
    Warehouse(spark, options.warehouse).register_views()
    spark.sql(options.query).show(options.rows, truncate=False)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact small-batch revisions into their tables. Run only when no load or stream is active."""
    log.info("compacted: %s", TableStore(spark, options.warehouse).compact())


def obsolete(spark: SparkSession, options: argparse.Namespace) -> None:
    """List folders of superseded versions and abandoned drafts for an external cleanup job."""
    for folder in TableStore(spark, options.warehouse).obsolete_folders():
        print(folder)


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the star schema to a relational database, overwriting the existing tables."""
    export_star(Warehouse(spark, options.warehouse).star(), _build_database(options))


def apply(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the staged batch into the dimension and fact tables of a relational database."""
    batch = read_tables(spark, options.warehouse, STG_PATIENT, STG_ALLERGY)
    report = load_into_database(_build_database(options), *batch, options.load_time)
    return 0 if report.passed else EXIT_QUALITY_GATE_FAILED


def migrate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Import a star schema from a relational database, preserving its history and keys."""
    import_star(_build_database(options), Warehouse(spark, options.warehouse))


def land(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write deliveries to the landing folder as numbered lines, for the feed jobs and streams."""
    for delivery in _get_deliveries(spark, options):
        land_delivery(spark, delivery, options.landing)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Start or resume a streaming query over a landing folder."""
    lines = stream_landing(spark, options.landing)
    if options.name == "load":
        warehouse = Warehouse(spark, options.output)
        query = start_warehouse_load(
            lines, warehouse, options.every, _build_category_vocabulary(options)
        )
    elif options.name == "orphan-watch":
        feeds = (filter_by_feed(lines, feed) for feed in FEEDS)
        query = orphans.start_orphan_watch(
            *feeds, TableStore(spark, options.output), options.every
        )
    else:
        start_query = _TABLE_STREAMS[options.name]
        query = start_query(lines, TableStore(spark, options.output), options.every)
    query.awaitTermination()


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a report, audit or model job on a warehouse, a landing folder or plain tables."""
    job = JOBS[options.job]
    kwargs = (
        {"output": options.output}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    with scratch_scope(spark):
        result = job(spark, options.tables, **kwargs)
        if options.output:
            result = TableStore(spark, options.output).save(
                f"result.{options.job}", result
            )
        result.show(options.rows)


def _get_deliveries(spark: SparkSession, options: argparse.Namespace) -> list[Delivery]:
    if options.drop:
        return find_deliveries(spark, options.drop)
    return [Delivery(options.load_time, *options.feeds)]


def _build_category_vocabulary(options: argparse.Namespace) -> Vocabulary:
    return CATEGORIES.extended(options.category, dict(options.synonym))


def _build_database(options: argparse.Namespace) -> Database:
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {name: value for name, value in credentials.items() if value} | dict(
        options.option
    )
    return Database(options.url, properties, options.namespace, options.connections)


def _build_parser() -> argparse.ArgumentParser:
    (
        warehouse_args,
        landing_args,
        display_args,
        time_args,
        vocab_args,
        delivery_args,
        jdbc_args,
    ) = (argparse.ArgumentParser(add_help=False) for _ in range(7))
    pair_kwargs = {"action": "append", "default": [], "nargs": 2}
    now = datetime.now(timezone.utc)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the warehouse"
    )
    landing_args.add_argument("--landing", required=True, help="the landing folder")
    display_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )
    time_args.add_argument(
        "--load-time", type=datetime.fromisoformat, default=now, help="default: now"
    )
    vocab_args.add_argument(
        "--category", action="append", default=[], help="a further category"
    )
    vocab_args.add_argument(
        "--synonym", **pair_kwargs, metavar=("SPELLING", "CATEGORY")
    )
    source = delivery_args.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--feeds", nargs=2, metavar=("PATIENTS", "ALLERGIES"), help="NDJSON paths"
    )
    source.add_argument(
        "--drop", help="folder of deliveries, as <time>/patient and <time>/allergy"
    )
    jdbc_args.add_argument("--url", required=True, help="JDBC URL")
    jdbc_args.add_argument(
        "--user", help=f"the password is read from ${PASSWORD_ENV_VAR}"
    )
    jdbc_args.add_argument("--namespace", help="database schema")
    jdbc_args.add_argument("--connections", type=int, default=8, help="per table")
    jdbc_args.add_argument(
        "--option", **pair_kwargs, metavar=("NAME", "VALUE"), help="a JDBC option"
    )

    parser = argparse.ArgumentParser(
        "starchart", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    parser.add_argument("--log-file", help="also append the log to this file")
    add_command = partial(
        _add_command, parser.add_subparsers(required=True, metavar="COMMAND")
    )

    add_command(load, warehouse_args, delivery_args, time_args, vocab_args)
    add_command(stage, warehouse_args, delivery_args, time_args, vocab_args)
    add_command(dimensions, warehouse_args, time_args)
    add_command(facts, warehouse_args, time_args)
    add_command(init, warehouse_args, time_args).add_argument(
        "--adopt", help="folder of the star's tables"
    )
    add_command(repoint, warehouse_args)
    add_command(recover, warehouse_args, time_args, vocab_args).add_argument(
        "--retained", required=True, help="landing folder, or folder of the feed tables"
    )
    add_command(status, warehouse_args, display_args)
    add_command(sql, warehouse_args, display_args).add_argument("query")
    add_command(compact, warehouse_args)
    add_command(obsolete, warehouse_args)
    add_command(export, warehouse_args, jdbc_args)
    add_command(apply, warehouse_args, jdbc_args, time_args)
    add_command(migrate, warehouse_args, jdbc_args)
    add_command(land, landing_args, delivery_args, time_args)

    stream_parser = add_command(stream, landing_args, vocab_args)
    stream_parser.add_argument(
        "name", choices=["load", "orphan-watch", *_TABLE_STREAMS]
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder of its tables and progress"
    )
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; without, stop once caught up"
    )

    run_parser = add_command(run, display_args)
    run_parser.add_argument("job", choices=sorted(JOBS), metavar="JOB")
    run_parser.add_argument("--tables", required=True, help="folder to read")
    run_parser.add_argument(
        "--output", help="folder for the result and all that the job writes"
    )
    run_parser.epilog = "\n".join(
        f"{name}\n    {job.__doc__}" for name, job in JOBS.items()
    )
    return parser


def _add_command(
    commands, action: Callable, *parents: argparse.ArgumentParser
) -> argparse.ArgumentParser:
    subparser = commands.add_parser(
        action.__name__,
        parents=parents,
        help=action.__doc__,
        description=action.__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.set_defaults(command=action)
    return subparser
