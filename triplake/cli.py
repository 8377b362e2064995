"""The command line: ``triplake <command> ...``, or the package's ``__main__.py`` under spark-submit."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import schemas, storage
from triplake.functions import names
from triplake.functions.names import PERIOD_COLUMNS
from triplake.jobs import loading, repair, serving, verifying
from triplake.jobs.history import (
    CannotUndoError,
    list_rewrites,
    plan_undo,
    undo_rewrite,
)
from triplake.jobs.reporting import REPORTS, run_report
from triplake.jobs.vacuum import vacuum_lake
from triplake.operators import dashboard, layout, listings, metrics, requests
from triplake.plans import all_plans
from triplake.session import create_session
from triplake.sources.deliveries import ParquetFileSource
from triplake.sources.lake import Lake
from triplake.sources.queues import FolderQueue, JobQueue, TableQueue
from triplake.streaming.arrivals import ArrivalProducer
from triplake.streaming.base import StreamingJob
from triplake.streaming.consumer import QueueConsumer
from triplake.streaming.on_demand import serve_on_demand


def load(spark: SparkSession, args: Namespace) -> int:
    """Clean trip files and append their trips and monthly metrics to the lake."""
    if args.id is None:
        refused = loading.process_trips(spark, args.paths, args.lake, args.quarantine)
    else:
        refused = loading.load_once(
            Lake(spark, args.lake), args.id, loading.read_in_batches(spark, args.paths)
        )
    return 1 if refused else 0


def reprocess(spark: SparkSession, args: Namespace) -> int:
    """Replace the months that trip files cover with the contents of those files."""
    intake = ParquetFileSource(spark).read(args.paths)
    refused = loading.report_rejected_files(intake)
    _write_or_show(
        repair.reprocess_files(Lake(spark, args.lake), intake).filter(
            F.col("action") != "kept"
        ),
        args,
    )
    return 1 if refused else 0


def consume(spark: SparkSession, args: Namespace) -> None:
    """Load the file that each queue message names, and record the outcomes in the ledger."""
    _run_stream(_create_consumer(spark, args), args)


def retry(spark: SparkSession, args: Namespace) -> None:
    """Queue the files again whose latest job failed."""
    _write_or_show(_create_consumer(spark, args).retry_failed(), args)


def announce(spark: SparkSession, args: Namespace) -> None:
    """Send a queue message for each storage notification of a new raw file."""
    lake = Lake(spark, args.lake)
    notifications = storage.read_parquet_stream(
        spark, args.notifications, schemas.NOTIFICATIONS
    )
    folder = lake.state_folder("announcer")
    _run_stream(
        ArrivalProducer(notifications, _create_queue(lake, args), lake.root, folder),
        args,
    )


def ask(spark: SparkSession, args: Namespace) -> None:
    """Show one month's metrics, or queue its original if they are missing."""
    lake = Lake(spark, args.lake)
    answered = serving.serve_request(
        lake, _create_queue(lake, args), args.year, args.month, args.taxi_type
    )
    response = dashboard.format_kpis(dashboard.with_payloads(answered)).first()
    print(f"{response.status}: {response.message}")
    if response.has_metrics:
        print(*(f"{name:<14} {response[name]}" for name in metrics.MEASURES), sep="\n")
        dashboard.preview_metrics(
            answered.select(*PERIOD_COLUMNS), lake.metrics.read([response])
        ).orderBy("row_rank").show()
    print(
        response.payload
        or "The month has output, but no metrics could be read from it."
    )


def answer(spark: SparkSession, args: Namespace) -> None:
    """Answer a Parquet table of requests, each with a year, month and taxi_type."""
    asked = spark.read.parquet(args.requests)
    if args.process:
        _write_or_show(serve_on_demand(asked, _create_consumer(spark, args)), args)
    else:
        _write_or_show(serving.answer_requests(asked, Lake(spark, args.lake)), args)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Build every month that is archived but has no output."""
    grid = requests.build_request_grid(
        spark, range(args.first_year, args.last_year + 1)
    )
    report = serving.backfill_archive(
        Lake(spark, args.lake), ParquetFileSource(spark), grid
    )
    _write_or_show(report.orderBy("action", *PERIOD_COLUMNS), args)


def resume(spark: SparkSession, args: Namespace) -> None:
    """Finish the months whose load stopped between the trips and the metrics."""
    _write_or_show(repair.resume_stopped_loads(Lake(spark, args.lake)), args)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Queue the months again that got an archived file after their metrics were written."""
    lake = Lake(spark, args.lake)
    _write_or_show(
        repair.queue_stale_periods(
            lake, lake.list_archive(), _create_queue(lake, args)
        ),
        args,
    )


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Take the trips of delivered files out of the lake, and correct the metrics of their months."""
    _write_or_show(
        repair.withdraw_files(Lake(spark, args.lake), args.names).filter(
            F.col("action") != "kept"
        ),
        args,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Leave only the newest row of each month in the metrics table, or merge the trips' small files."""
    _write_or_show(
        (repair.compact_trips if args.trips else repair.compact_metrics)(
            Lake(spark, args.lake)
        ),
        args,
    )


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Keep one copy of each load that was appended several times, and correct the metrics."""
    _write_or_show(
        repair.remove_repeated_loads(Lake(spark, args.lake)).filter(
            F.col("loads_before") > 1
        ),
        args,
    )


def history(spark: SparkSession, args: Namespace) -> None:
    """List the changes to stored trips, the latest first."""
    _write_or_show(
        list_rewrites(Lake(spark, args.lake)).orderBy(F.desc("started_at")), args
    )


def undo(spark: SparkSession, args: Namespace) -> int:
    """Take back one change to stored trips, and correct the metrics of its months."""
    lake = Lake(spark, args.lake)
    try:
        if args.dry_run:
            _write_or_show(plan_undo(lake, args.name), args)
        else:
            print(f"Undone by {undo_rewrite(lake, args.name, args.allow_repeats)}")
    except CannotUndoError as problem:
        logging.error("%s", problem)
        return 1
    return 0


def verify(spark: SparkSession, args: Namespace) -> int:
    """Show the months whose metrics disagree with the footers of their trip files."""
    faults = verifying.verify_lake(Lake(spark, args.lake)).filter(
        F.col("verdict") != verifying.SOUND
    )
    _write_or_show(faults, args)
    return 0 if faults.isEmpty() else 1


def recount(spark: SparkSession, args: Namespace) -> None:
    """Compute the metrics anew for the months that hold more trips than they report."""
    found = verifying.recount_periods(Lake(spark, args.lake))
    _write_or_show(found.filter(F.col("verdict") == verifying.UNCOUNTED_TRIPS), args)


def vacuum(spark: SparkSession, args: Namespace) -> None:
    """Retire old leftovers of stopped runs, consumed messages and folders without files."""
    _write_or_show(
        vacuum_lake(Lake(spark, args.lake), args.cutoff, args.dry_run).filter(
            "removed"
        ),
        args,
    )


def inventory(spark: SparkSession, args: Namespace) -> None:
    """List every object of the archive, processed and output zones, with its partition."""
    lake = Lake(spark, args.lake)
    zones = map(lake.list_files, (names.ACKNOWLEDGED_PREFIX, names.OUTPUT_PREFIX))
    _write_or_show(listings.lake_inventory(lake.list_archive(), *zones), args)


def catalog(spark: SparkSession, args: Namespace) -> None:
    """Show the rows and columns of each archived file, and whether a load would accept it."""
    files = Lake(spark, args.lake).catalog(
        names.RAW_PREFIX if args.raw else names.ARCHIVE_PREFIX
    )
    _write_or_show(files.withColumn("missing_columns", layout.missing_columns()), args)


def report(spark: SparkSession, args: Namespace) -> None:
    """Report on the trips that the lake has stored."""
    _write_or_show(run_report(Lake(spark, args.lake), args.name, args.where), args)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made plan over an export of the lake."""
    _write_or_show(all_plans()[args.plan](spark, args.export), args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a file or an undo was refused, or if `verify` found a fault."""
    args = _build_parser().parse_args(argv)
    if args.command is None:
        for name, plan in all_plans().items():
            print(f"{name:<28} {inspect.getdoc(plan)}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    return args.command(SparkSession.getActiveSession() or create_session(), args) or 0


def _create_queue(lake: Lake, args: Namespace) -> JobQueue:
    kind = TableQueue if args.queue_format == "parquet" else FolderQueue
    return kind(lake.spark, lake.root + names.QUEUE_PREFIX)


def _create_consumer(spark: SparkSession, args: Namespace) -> QueueConsumer:
    lake = Lake(spark, args.lake)
    return QueueConsumer(lake, _create_queue(lake, args), ParquetFileSource(spark))


def _run_stream(job: StreamingJob, args: Namespace) -> None:
    if args.drain:
        job.drain()
    else:
        job.watch().awaitTermination()


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    lake, paths, queue, stream, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    lake.add_argument("lake", help="root of the lake: a folder or any Hadoop URI")
    paths.add_argument("paths", nargs="+", help="monthly Parquet files")
    queue.add_argument(
        "--queue-format",
        choices=("json", "parquet"),
        default="json",
        help="whether the lake's queue/ holds a JSON file or a Parquet row per message",
    )
    stream.add_argument(
        "--drain",
        action="store_true",
        help="stop when done instead of waiting for more",
    )
    result.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    result.add_argument(
        "--rows", type=int, default=20, help="how many rows to print without --output"
    )

    parser = argparse.ArgumentParser(
        prog="triplake", description="Load, serve and analyse taxi trips."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        added = commands.add_parser(
            command.__name__, parents=parents, help=summary, description=summary
        )
        added.set_defaults(command=command)
        return added

    appending = add(load, lake, paths).add_mutually_exclusive_group()
    appending.add_argument(
        "--quarantine", action="store_true", help="keep the rejected rows"
    )
    appending.add_argument(
        "--id", help="store all files or none, and only once for this id"
    )
    add(reprocess, lake, paths, result)
    add(consume, lake, queue, stream)
    add(retry, lake, queue, result)
    add(announce, lake, queue, stream).add_argument(
        "notifications", help="folder of Parquet notifications"
    )
    asking = add(ask, lake, queue)
    for name, kind in zip(PERIOD_COLUMNS, (int, int, str)):
        asking.add_argument(name, type=kind)
    answering = add(answer, lake, queue, result)
    answering.add_argument("requests", help="Parquet table of requests")
    answering.add_argument(
        "--process", action="store_true", help="first build the months that are missing"
    )
    filling = add(backfill, lake, result)
    filling.add_argument("--first-year", type=int, default=requests.SELECTABLE_YEARS[0])
    filling.add_argument("--last-year", type=int, default=requests.SELECTABLE_YEARS[-1])
    add(resume, lake, result)
    add(refresh, lake, queue, result)
    add(withdraw, lake, result).add_argument(
        "names", nargs="+", help="names of files, without folders"
    )
    add(compact, lake, result).add_argument(
        "--trips", action="store_true", help="compact the trips table"
    )
    add(deduplicate, lake, result)
    add(history, lake, result)
    undoing = add(undo, lake, result)
    undoing.add_argument("name", help="one of those that `history` lists")
    undoing.add_argument(
        "--dry-run",
        action="store_true",
        help="only show how many trips would go and come back",
    )
    undoing.add_argument(
        "--allow-repeats",
        action="store_true",
        help="also restore files that were loaded again",
    )
    add(verify, lake, result)
    add(recount, lake, result)
    cleaning = add(vacuum, lake, result)
    cleaning.add_argument(
        "cutoff",
        type=datetime.fromisoformat,
        help="files modified since this time (UTC) stay",
    )
    cleaning.add_argument(
        "--dry-run", action="store_true", help="only show what would go"
    )
    add(inventory, lake, result)
    add(catalog, lake, result).add_argument(
        "--raw", action="store_true", help="look at the raw zone instead"
    )
    reporting = add(report, lake, result)
    reporting.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    reporting.add_argument(
        "--where", default="true", help="a SQL condition on the trips: year = 2024"
    )
    running = add(run, result)
    running.add_argument(
        "plan",
        choices=all_plans(),
        metavar="plan",
        help="one of those that `plans` lists",
    )
    running.add_argument("export", help="folder of exported tables")
    commands.add_parser("plans", help="List the ready-made plans.").set_defaults(
        command=None
    )
    return parser
