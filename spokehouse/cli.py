"""Command-line interface with one subcommand per job, intended to be run by a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse import queries, schemas
from spokehouse.feeds import DYNAMIC_FEEDS
from spokehouse.plans import bronze, build, incremental_gold, poller_files, static_feeds
from spokehouse.plans.ledger import HOURLY_FEEDS, HourLedger
from spokehouse.plans.reconciliation import reconcile
from spokehouse.plans.warehouse import GOLD_DAILY, GOLD_HOURLY, Warehouse
from spokehouse.session import create_cluster_session, create_local_session
from spokehouse.sources.catalog import CatalogTable
from spokehouse.sources.compaction import Compaction
from spokehouse.sources.hours import HourRange
from spokehouse.sources.migration import Migration
from spokehouse.sources.raw import BATCH_BYTES, FileDocumentStore
from spokehouse.sources.rewriting import TARGET_BYTES
from spokehouse.streaming.hourly_gold import RawToGoldJob
from spokehouse.streaming.ingest import SnapshotIngest, WeatherIngest
from spokehouse.streaming.job import await_queries

log = logging.getLogger(__name__)

Options = argparse.Namespace

STATION_CLUSTERED_TABLES = ("silver_station_status", GOLD_HOURLY, GOLD_DAILY)
DAY_PARTITIONED_TABLES = (
    "bronze_station_status",
    "bronze_system_alerts",
    "bronze_weather",
    "silver_weather",
    *STATION_CLUSTERED_TABLES,
)


def whole_hour(text: str) -> datetime:
    """An ISO time at the start of an hour."""
    return HourRange(start=datetime.fromisoformat(text)).start


def _get_hour_ranges(options: Options) -> list[HourRange]:
    return [HourRange(options.start, options.end)]


def _get_document_files(warehouse: Warehouse, options: Options) -> FileDocumentStore:
    return FileDocumentStore(
        warehouse.spark, options.files, by_feed=False, name_glob=options.names
    )


def _get_load_exit_code(loads: Sequence[bronze.HourLoad]) -> int:
    return int(any(load.status == "failed" for load in loads))


def _get_files_exit_code(report: DataFrame) -> int:
    report.orderBy("landing_hour").show(100, truncate=False)
    return int(not report.filter("status = 'failed'").isEmpty())


def _get_report_exit_code(report: DataFrame, options: Options) -> int:
    report.orderBy("passed", "table_name", "check_name", "column_names").show(
        100, truncate=False
    )
    return int(options.strict and not report.filter("not passed").isEmpty())


def _output_results(df: DataFrame, options: Options) -> int:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)
    return 0


def land(warehouse: Warehouse, options: Options) -> int:
    """Write a Parquet table of polls to the raw area unchanged."""
    schema = schemas.POLL if options.area == "weather" else schemas.FEED_POLL
    polls = warehouse.spark.read.schema(schema).parquet(options.polls)
    getattr(warehouse, f"raw_{options.area}").land(polls)
    return 0


def compact(warehouse: Warehouse, options: Options) -> int:
    """Compact landed snapshots into bronze. Exits with 1 if an hour failed."""
    loads = bronze.compact_hours(warehouse, _get_hour_ranges(options), options.feeds)
    return _get_load_exit_code(
        bronze.repair_failed_hours(warehouse, loads) if options.repair else loads
    )


def reload(warehouse: Warehouse, options: Options) -> int:
    """Compact only the hours whose raw files are new or changed. Exits with 1 if one failed."""
    return _get_load_exit_code(
        HourLedger(warehouse).reload(_get_hour_ranges(options), options.feeds)
    )


def ledger(warehouse: Warehouse, options: Options) -> int:
    """Show the action each reload took for every changed hour."""
    changed_hours = HourLedger(warehouse).history().filter("action <> 'unchanged'")
    return _output_results(
        changed_hours.orderBy(F.desc("run_number"), "feed", "landing_hour"), options
    )


def migrate(warehouse: Warehouse, options: Options) -> int:
    """Show the schemas of hourly station status partitions and rewrite nonconforming ones."""
    table = warehouse.bronze_station_status
    migration = Migration(replace(table, location=options.folder or table.path))
    schema_inventory = migration.census(_get_hour_ranges(options))
    report = migration.report(schema_inventory).withColumn("types", F.to_json("types"))
    agg_exprs = (
        F.count("*").alias("hours"),
        F.min("landing_hour"),
        F.max("landing_hour"),
    )
    report.groupBy("schema_number", "conforms", "types").agg(*agg_exprs).show(
        100, False, vertical=True
    )
    if not options.census_only:
        migration.run(schema_inventory)
    return 0


def compact_files(warehouse: Warehouse, options: Options) -> int:
    """Compact the hourly partitions of JSON files that a poller wrote for one feed."""
    feed_dirs = {options.feed: options.files}
    hour_ranges = _get_hour_ranges(options)
    return _get_files_exit_code(
        poller_files.load_feed_files(warehouse, feed_dirs, hour_ranges, options.names)
    )


def load_weather_files(warehouse: Warehouse, options: Options) -> int:
    """Append the weather files that are named for the hour of their folder, and no others."""
    report = poller_files.load_weather_files(
        warehouse,
        options.files,
        _get_hour_ranges(options),
        options.prefix,
        options.ingest_date,
    )
    return _get_files_exit_code(report)


def import_parquet(warehouse: Warehouse, options: Options) -> int:
    """Import externally written hourly Parquet partitions of station status."""
    bronze.import_station_hours(warehouse, options.folder)
    return 0


def load_weather(warehouse: Warehouse, options: Options) -> int:
    """Append landed weather to bronze. Exits with 1 if an hour failed."""
    source = (
        _get_document_files(warehouse, options)
        if options.files
        else warehouse.raw_weather
    )
    if options.run_time:
        return _get_load_exit_code(
            bronze.load_weather_on_schedule(warehouse, source, options.run_time)
        )
    responses = source.read(_get_hour_ranges(options))
    return _get_load_exit_code(
        bronze.append_weather(warehouse, responses, options.ingest_date)
    )


def static_tables(warehouse: Warehouse, options: Options) -> int:
    """Flatten each landed daily feed into a table."""
    hour_ranges = [HourRange.of_day(options.day) if options.day else HourRange()]
    static_feeds.build_feed_tables(
        warehouse.raw_static.read(hour_ranges), warehouse.bronze_static
    )
    return 0


def build_models(warehouse: Warehouse, options: Options) -> int:
    """Build silver and gold from bronze and run the data quality checks."""
    return _get_report_exit_code(
        build.build_warehouse(warehouse, options.day, options.run_id), options
    )


def build_day(warehouse: Warehouse, options: Options) -> int:
    """Load one day into silver, then rebuild and check only the affected gold days."""
    return _get_report_exit_code(
        incremental_gold.build_day(warehouse, options.day), options
    )


def catch_up(warehouse: Warehouse, options: Options) -> int:
    """Reload the changed hours and update the affected days in silver and gold."""
    days = incremental_gold.catch_up(warehouse, options.feeds)
    log.info("Days taken in: %s", ", ".join(map(str, days)))
    return 0


def roll_back(warehouse: Warehouse, options: Options) -> int:
    """Roll both gold tables back to the previous release."""
    warehouse.gold.roll_back()
    return 0


def refresh(warehouse: Warehouse, options: Options) -> int:
    """Process newly fetched documents through every layer."""
    feed_polls = warehouse.spark.read.schema(schemas.FEED_POLL).parquet(
        options.feed_polls
    )
    weather_polls = warehouse.spark.read.schema(schemas.POLL).parquet(
        options.weather_polls
    )
    report = build.refresh_warehouse(
        warehouse, feed_polls, weather_polls, run_id=options.run_id
    )
    return _get_report_exit_code(report, options)


def check(warehouse: Warehouse, options: Options) -> int:
    """Run the declared data quality checks on the stored tables."""
    return _get_report_exit_code(build.check_warehouse(warehouse), options)


def reconcile_days(warehouse: Warehouse, options: Options) -> int:
    """Show the silver and gold days that are out of sync with bronze. Exits with 1 if any are."""
    out_of_sync = reconcile(warehouse).filter("not in_sync")
    _output_results(out_of_sync.orderBy("table_name", "stored_day"), options)
    return int(not out_of_sync.isEmpty())


def merge_files(warehouse: Warehouse, options: Options) -> int:
    """Compact the small files in a table's closed daily partitions."""
    Compaction(
        getattr(warehouse, options.table), options.first_open_day, options.bytes
    ).run()
    return 0


def stream(warehouse: Warehouse, options: Options) -> int:
    """Stream the raw area into a live copy of the hourly gold table."""
    job = RawToGoldJob(warehouse.spark, f"{warehouse.root}/live", options.interval)
    await_queries(
        job.start(warehouse.raw_dynamic.stream(), warehouse.raw_weather.stream())
    )
    return 0


def ingest(warehouse: Warehouse, options: Options) -> int:
    """Stream the raw area into live bronze tables and compact hourly partitions as they close."""
    root = f"{warehouse.root}/live/bronze"
    job = SnapshotIngest(warehouse.spark, root, options.interval, options.bytes)
    await_queries(
        job.start(warehouse.raw_dynamic.stream(maxBytesPerTrigger=options.batch_bytes))
    )
    return 0


def ingest_weather(warehouse: Warehouse, options: Options) -> int:
    """Stream raw weather into a live bronze table and compact its closed daily partitions."""
    root = f"{warehouse.root}/live/bronze_weather"
    job = WeatherIngest(warehouse.spark, root, options.interval, options.bytes)
    await_queries(
        job.start(warehouse.raw_weather.stream(maxBytesPerTrigger=options.batch_bytes))
    )
    return 0


def declare(warehouse: Warehouse, options: Options) -> int:
    """Register the tables in a catalog database, or refresh their partitions if they exist."""
    warehouse.declare_tables(options.database)
    return 0


def sync_table(warehouse: Warehouse, options: Options) -> int:
    """Sync a catalog table with externally written hourly partitions."""
    table = CatalogTable(warehouse.spark, options.name, options.folder)
    if not warehouse.spark.catalog.tableExists(options.name):
        table.declare()
    changes = table.sync(f"{warehouse.root}/reports/synced/{options.name}")
    for change_type, names in vars(changes).items():
        log.info("%s: %d %s", change_type, len(names), names[:10])
    return 0


def station(warehouse: Warehouse, options: Options) -> int:
    """Show or save one station's rows from a table, skipping files that cannot contain them."""
    return _output_results(
        getattr(warehouse, options.table).read_key(options.station_id), options
    )


def sql(warehouse: Warehouse, options: Options) -> int:
    """Run Spark SQL on the warehouse tables and show or save the result."""
    warehouse.create_views()
    return _output_results(warehouse.spark.sql(options.statement), options)


def query(spark: SparkSession, options: Options) -> int:
    """Run a named query on a dataset directory and show or save the result."""
    return _output_results(
        queries.catalog()[options.name](spark, options.data_dir), options
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokehouse", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[[Warehouse, Options], int]
    ) -> argparse.ArgumentParser:
        def run(spark: SparkSession, options: Options) -> int:
            return job(Warehouse(spark, options.warehouse), options)

        sub = subparsers.add_parser(
            name, help=inspect.getdoc(job), description=inspect.getdoc(job)
        )
        sub.add_argument("warehouse", help="root folder of the warehouse")
        sub.set_defaults(run=run)
        return sub

    def add_range_args(sub: argparse.ArgumentParser) -> None:
        sub.add_argument("--start", type=whole_hour, help="first landing hour, UTC")
        sub.add_argument("--end", type=whole_hour, help="first hour to leave out")

    sub = add_command("land", land)
    sub.add_argument("area", choices=["dynamic", "static", "weather"])
    sub.add_argument("polls")

    sub = add_command("compact", compact)
    add_range_args(sub)
    sub.add_argument("--feeds", nargs="+", choices=DYNAMIC_FEEDS, default=DYNAMIC_FEEDS)
    sub.add_argument(
        "--repair", action="store_true", help="load failed hours from what is valid"
    )

    reload_parser = add_command("reload", reload)
    add_range_args(reload_parser)
    for sub in (reload_parser, add_command("catch-up", catch_up)):
        sub.add_argument(
            "--feeds", nargs="+", choices=HOURLY_FEEDS, default=DYNAMIC_FEEDS
        )

    sub = add_command("migrate", migrate)
    add_range_args(sub)
    sub.add_argument(
        "--folder", help="holds the year= folders; default: the warehouse's bronze"
    )
    sub.add_argument(
        "--census-only", action="store_true", help="show the schemas and stop"
    )

    add_command("roll-back", roll_back)
    add_command("declare", declare).add_argument("database")

    sub = add_command("sync-table", sync_table)
    sub.add_argument("name", help="of the table, such as bikes.station_hours")
    sub.add_argument("folder", help="the folder that holds the year= folders")

    sub = add_command("compact-files", compact_files)
    add_range_args(sub)
    sub.add_argument("feed", choices=DYNAMIC_FEEDS)
    sub.add_argument("files", help="the folder that holds the feed's year= folders")
    sub.add_argument("--names", default="*", help="a glob for the names of the files")

    sub = add_command("import-parquet", import_parquet)
    sub.add_argument("folder", help="the folder that holds the year= folders")

    sub = add_command("load-weather", load_weather)
    add_range_args(sub)
    sub.add_argument(
        "--files", help="read a poller's year= folders instead of the raw area"
    )
    sub.add_argument("--names", default="*", help="a glob for the names of those files")
    sub.add_argument(
        "--ingest-date", type=date.fromisoformat, help="default: the landing day"
    )
    sub.add_argument(
        "--run-time", type=datetime.fromisoformat, help="load only this run's hour"
    )

    sub = add_command("load-weather-files", load_weather_files)
    add_range_args(sub)
    sub.add_argument("files", help="the folder that holds the year= folders")
    sub.add_argument(
        "--prefix", default="weather", help="of the names PREFIX_YYYYMMDD_HH*.json"
    )
    sub.add_argument(
        "--ingest-date", type=date.fromisoformat, help="default: the landing day"
    )

    sub = add_command("merge-files", merge_files)
    sub.add_argument("table", choices=DAY_PARTITIONED_TABLES)
    sub.add_argument("first_open_day", type=date.fromisoformat)
    sub.add_argument(
        "--bytes", type=int, default=TARGET_BYTES, help="the file size to aim for"
    )

    sub = add_command("static-tables", static_tables)
    sub.add_argument(
        "--day", type=date.fromisoformat, help="default: every landing day"
    )

    build_parser = add_command("build", build_models)
    refresh_parser = add_command("refresh", refresh)
    build_parser.add_argument(
        "--day", type=date.fromisoformat, help="update only this day of silver"
    )
    refresh_parser.add_argument("feed_polls")
    refresh_parser.add_argument("weather_polls")
    for sub in (build_parser, refresh_parser):
        sub.add_argument(
            "--run-id", help="name the run, so that a restart skips finished steps"
        )
    build_day_parser = add_command("build-day", build_day)
    build_day_parser.add_argument("day", type=date.fromisoformat)
    for sub in (
        build_parser,
        refresh_parser,
        build_day_parser,
        add_command("check", check),
    ):
        sub.add_argument(
            "--strict", action="store_true", help="exit with 1 if a check fails"
        )

    ingest_parsers = add_command("ingest", ingest), add_command(
        "ingest-weather", ingest_weather
    )
    for sub in ingest_parsers:
        sub.add_argument(
            "--bytes", type=int, default=TARGET_BYTES, help="file size to aim for"
        )
        sub.add_argument(
            "--batch-bytes", type=int, default=BATCH_BYTES, help="read per batch"
        )
    for sub in (*ingest_parsers, add_command("stream", stream)):
        sub.add_argument(
            "--interval", help="such as '1 minute'; default: work off the backlog"
        )

    station_parser = add_command("station", station)
    station_parser.add_argument("table", choices=STATION_CLUSTERED_TABLES)
    station_parser.add_argument("station_id")

    sql_parser = add_command("sql", sql)
    query_parser = subparsers.add_parser("query", help=inspect.getdoc(query))
    sql_parser.add_argument("statement")
    query_parser.add_argument("name", choices=sorted(queries.catalog()), metavar="NAME")
    query_parser.add_argument("data_dir")
    query_parser.set_defaults(run=query)
    report_parsers = add_command("reconcile", reconcile_days), add_command(
        "ledger", ledger
    )
    for sub in (sql_parser, query_parser, station_parser, *report_parsers):
        sub.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    spark = spark or (
        create_local_session(options.local)
        if options.local
        else create_cluster_session()
    )
    return options.run(spark, options)
