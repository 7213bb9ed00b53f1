"""Load, maintain and query a clickstream warehouse."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import dashboard
from shoptrail.functions.time import list_hours
from shoptrail.jobs import erasure, ingest, publish, rebuild, repair, schedule
from shoptrail.plans.catalog import QUERIES
from shoptrail.session import build_session
from shoptrail.sources import archives, tables
from shoptrail.sources.landing import ArchiveSource, ArchiveTable, LandingFolder
from shoptrail.storage.scratch import scratch_scope
from shoptrail.storage.table import BY_BATCH_HOUR
from shoptrail.storage.warehouse import Warehouse
from shoptrail.streaming import first_purchases
from shoptrail.streaming.catchup import catch_up
from shoptrail.streaming.marts import refresh_counts

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28} {_get_docstring_summary(query)}")
        return
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except ingest.InvalidDeliveryError as error:
        raise SystemExit(f"nothing was loaded: {error}") from error


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        _show(args.name, result_df, args)


def _bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from existing raw tables."""
    raw = tables.read_raw(spark, args.data)
    rebuild.bootstrap(Warehouse(spark, args.warehouse), raw, all_marts=True)


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load all new archives into the raw tables, core and marts. Run this hourly."""
    warehouse = Warehouse(spark, args.warehouse)
    first_purchases.ensure_built(warehouse)
    catch_up(
        _get_archive_source(spark, args),
        warehouse,
        args.progress or warehouse.progress("catch_up"),
    )
    refresh_counts(warehouse)
    if rejected := ingest.rejected_folders(warehouse).first():
        message = f"{rejected.folder}: {rejected.status}; the command 'rejected' lists all such folders"
        if args.strict:
            raise SystemExit(message)
        print(message)


def _run_schedule(spark: SparkSession, args: Namespace) -> None:
    """Run and log each hour of a range, and fail if any of them is missing or incomplete."""
    warehouse = Warehouse(spark, args.warehouse)
    hours = _parse_hour_range(args)
    schedule.run_hours(_get_archive_source(spark, args), warehouse, hours[0], hours[-1])
    runs_df = warehouse.run_log.read().where(BY_BATCH_HOUR.is_among(hours))
    _show("runs", runs_df.orderBy(BY_BATCH_HOUR.column), args)
    if failed_count := runs_df.where("failed").count():
        raise SystemExit(f"{failed_count} of {len(hours)} runs failed")


def _show_missing(spark: SparkSession, args: Namespace) -> None:
    """Show the expected archives that have not landed."""
    _show(
        "missing archives",
        archives.find_missing_archives(_get_archive_source(spark, args).read()),
        args,
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Append the archives in an hour range to the raw tables only, e.g. for a backfill."""
    hours = _parse_hour_range(args)
    files_df = _get_archive_source(spark, args).read(hours)
    if args.strict and (
        missing := archives.find_missing_archives(files_df, hours).first()
    ):
        raise ingest.InvalidDeliveryError(
            f"{missing.root} has no {missing.file_name} for {missing.file_key_date}"
        )
    delivery = ingest.inspect_delivery(files_df)
    if args.strict:
        delivery.require_sound()
    ingest.load(delivery, Warehouse(spark, args.warehouse))
    _show("folders", delivery.report().groupBy("status").count(), args)


def _show_rejected(spark: SparkSession, args: Namespace) -> None:
    """Show missing and rejected folders, with the reason for each."""
    _show(
        "rejected folders",
        ingest.rejected_folders(Warehouse(spark, args.warehouse)),
        args,
    )


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine and show the invalid lines that prevent folders from loading."""
    warehouse = Warehouse(spark, args.warehouse)
    ingest.quarantine_bad_lines(_get_archive_source(spark, args).read(), warehouse)
    _show("quarantined lines", warehouse.quarantine.read().drop("line"), args)


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Overwrite hourly partitions of the raw tables from their archives. Run repair afterwards."""
    files_df = _get_archive_source(spark, args).read(args.hour)
    ingest.reload_hours(files_df, Warehouse(spark, args.warehouse), args.hour)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Reconcile core and the marts with the raw tables, rewriting the data that differs."""
    reports = repair.repair_warehouse(Warehouse(spark, args.warehouse))
    for title, report_df in zip(("core", "purchases"), reports):
        _show(title, report_df, args)


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Recompute core and all batch marts from the raw tables."""
    rebuild.rebuild(Warehouse(spark, args.warehouse))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Register the tables and the live view of core as persistent catalog objects."""
    publish.publish(Warehouse(spark, args.warehouse), args.namespace)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase users inactive since a cutoff, along with their sessions. This cannot be undone."""
    counts_df = erasure.erase_inactive_users(
        Warehouse(spark, args.warehouse), args.inactive_since
    )
    _show("rows", counts_df, args)


def _show_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Show the events chart, then the totals and purchase charts with the given filters applied."""
    warehouse = Warehouse(spark, args.warehouse)
    _show(
        "events by hour",
        warehouse.events_per_hour.read().orderBy("hr", ascending=False),
        args,
    )
    filters = args.start, args.end, args.browser, args.device, args.source
    filtered_df = dashboard.apply_dashboard_filters(
        warehouse.purchases.read(), *filters
    )
    for title, chart_df in dashboard.build_charts(filtered_df).items():
        _show(title, chart_df, args)


def _get_archive_source(spark: SparkSession, args: Namespace) -> ArchiveSource:
    return (
        LandingFolder(spark, args.landing)
        if args.landing
        else ArchiveTable(spark, args.data)
    )


def _parse_hour_range(args: Namespace) -> list[datetime]:
    hours = [hour for hour in list_hours(args.start, args.end) if hour < args.end]
    if not hours:
        raise SystemExit("no batch hour lies from --start to before --end")
    return hours


def _show(title: str, df: DataFrame, args: Namespace) -> None:
    print(title)
    df.show(args.rows, truncate=False)


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="shoptrail", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show of each result"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_docstring_summary(handler), parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    data_options = ArgumentParser(add_help=False)
    data_options.add_argument(
        "--data", required=True, help="folder of <table>.parquet inputs"
    )
    warehouse_options = ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--warehouse", required=True, help="root folder of the stored tables"
    )
    source_options = ArgumentParser(add_help=False)
    source_group = source_options.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", help="folder below which the hourly folders land"
    )
    source_group.add_argument(
        "--data", help="folder with the archives as rows of feed_archives.parquet"
    )
    range_options = ArgumentParser(add_help=False)
    range_options.add_argument(
        "--start", type=_parse_utc_time, required=True, help="the first batch hour"
    )
    range_options.add_argument(
        "--end", type=_parse_utc_time, required=True, help="the hour after the last one"
    )

    query_parser = add_command("query", _run_query, data_options)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--out", help="write the result as Parquet to this new folder"
    )
    add_command("bootstrap", _bootstrap, data_options, warehouse_options)
    catch_up_parser = add_command(
        "catch-up", _catch_up, source_options, warehouse_options
    )
    catch_up_parser.add_argument(
        "--progress", help="where to record progress; by default in the warehouse"
    )
    catch_up_parser.add_argument(
        "--strict", action="store_true", help="fail if a folder has not loaded"
    )
    add_command(
        "schedule", _run_schedule, source_options, warehouse_options, range_options
    )
    add_command("missing", _show_missing, source_options)
    load_parser = add_command(
        "load", _load, source_options, warehouse_options, range_options
    )
    load_parser.add_argument(
        "--strict", action="store_true", help="load all hours or nothing"
    )
    add_command("rejected", _show_rejected, warehouse_options)
    add_command("quarantine", _quarantine, source_options, warehouse_options)
    reload_parser = add_command("reload", _reload, source_options, warehouse_options)
    reload_parser.add_argument(
        "--hour", type=_parse_utc_time, action="append", required=True
    )
    add_command("repair", _repair, warehouse_options)
    add_command("rebuild", _rebuild, warehouse_options)
    add_command("publish", _publish, warehouse_options).add_argument(
        "--namespace", required=True
    )
    erase_parser = add_command("erase", _erase, warehouse_options)
    erase_parser.add_argument(
        "--inactive-since", type=_parse_utc_time, required=True, metavar="TIME"
    )
    dashboard_parser = add_command("dashboard", _show_dashboard, warehouse_options)
    for time_flag in ("--start", "--end"):
        dashboard_parser.add_argument(time_flag, type=_parse_utc_time)
    for filter_flag in ("--browser", "--device", "--source"):
        dashboard_parser.add_argument(
            filter_flag, action="append", default=[], help="may be repeated"
        )
    return parser


def _parse_utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )
