"""Load dated feeds into tables that keep row history, and maintain those tables."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quayside.frames import local_frame
from quayside.operators import audit, history, profiling
from quayside.operators.quality import field_violations
from quayside.operators.rejects import REJECT_TABLE, summarize_log
from quayside.plans import database, maintenance, warehouse
from quayside.plans.clean import clean_files
from quayside.plans.load import load_date_by_date, load_files, load_records
from quayside.plans.orphans import replay_orphans
from quayside.plans.report import batch_inventory, write_report
from quayside.queries.catalog import get_builtin_jobs
from quayside.retail import FEEDS
from quayside.scratch import scratch_scope
from quayside.session import build_session
from quayside.sources.database import Database
from quayside.sources.export import export_files
from quayside.sources.files import FileSource, read_folder
from quayside.sources.store import Store
from quayside.spec import FeedSpec, build_feed_specs
from quayside.streaming.intake import build_intake_report, start_intake
from quayside.streaming.loading import start_loading
from quayside.streaming.runtime import await_queries

_OPTIONS = {
    "job": dict(choices=get_builtin_jobs(), metavar="JOB", help="one of: %(choices)s"),
    "statement": dict(help="a SELECT statement"),
    "--data": dict(required=True, help="the folder of Parquet tables"),
    "--input": dict(required=True, help="the folder that deliveries arrive in"),
    "--store": dict(required=True, help="the store's folder"),
    "--feed": dict(required=True, help="the feed's name"),
    "--feeds": dict(nargs="+", metavar="FEED", help="only these feeds (default: all)"),
    "--date": dict(type=date.fromisoformat, help="only this batch date"),
    "--from": dict(type=date.fromisoformat, dest="first", help="the first batch date"),
    "--to": dict(type=date.fromisoformat, dest="last", help="the last batch date"),
    "--replace": dict(
        action="store_true",
        help="withdraw batches that are already loaded, and load them anew",
    ),
    "--timed": dict(
        action="store_true", help="load date by date, to measure the time of each batch"
    ),
    "--table": dict(required=True, help="the table's name"),
    "--tables": dict(
        nargs="+", metavar="TABLE", help="only these tables (default: all)"
    ),
    "--latest-only": dict(
        action="store_true", help="merge only each key's last delivered state"
    ),
    "--by-column": dict(action="store_true", help="one row per file and column"),
    "--columns": dict(
        nargs="+", metavar="COLUMN", help="only these columns (default: all)"
    ),
    "--active": dict(action="store_true", help="only active rows"),
    "--cutoff": dict(
        type=datetime.fromisoformat,
        required=True,
        help="undo the loads at or after this time",
    ),
    "--existing": dict(
        metavar="FOLDER",
        help="take over the <table>.parquet in this folder, without copying them",
    ),
    "--warehouse": dict(required=True, help="the warehouse's folder"),
    "--target": dict(required=True, help="the folder to deliver to"),
    "--every": dict(
        metavar="INTERVAL", help="keep running and look this often, such as '1 minute'"
    ),
}
_DATES = ("--date", "--from", "--to")


@dataclass
class ParsedArgs:
    """Parsed CLI arguments, with properties that resolve them to stores, feed specs and sources."""

    spark: SparkSession
    options: argparse.Namespace
    declared: Sequence[FeedSpec]

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.options.store)

    @cached_property
    def database(self) -> Database:
        return Database.from_settings(self.spark)

    @property
    def feed(self) -> FeedSpec:
        return next(spec for spec in self.declared if spec.name == self.options.feed)

    @property
    def feeds(self) -> list[FeedSpec]:
        return [
            spec
            for spec in self.declared
            if self.options.feeds is None or spec.name in self.options.feeds
        ]

    @property
    def dates(self) -> tuple[date | None, date | None]:
        return (
            self.options.date or self.options.first,
            self.options.date or self.options.last,
        )

    @property
    def files(self) -> FileSource:
        return read_folder(self.spark, self.options.input, self.feeds, *self.dates)

    @property
    def well_formed_records(self) -> DataFrame:
        source = read_folder(self.spark, self.options.input, [self.feed], *self.dates)
        return source.records(self.feed).filter("defect IS NULL")


Command = Callable[[ParsedArgs], DataFrame]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, options
        return command

    return register


@_register_command("check", "--input", "--feeds", *_DATES)
def _check_feeds(request: ParsedArgs) -> DataFrame:
    """Check that every feed arrived and that every header matches its schema."""
    return profiling.check_files(request.files)


@_register_command("preview", "--input", "--feeds", *_DATES)
def _preview(request: ParsedArgs) -> DataFrame:
    """Show the first five records of each file."""
    return profiling.preview(request.files, 5)


@_register_command("profile", "--input", "--feeds", *_DATES, "--by-column")
def _profile(request: ParsedArgs) -> DataFrame:
    """Count the records and missing values in files without loading them."""
    return (
        profiling.profile_columns
        if request.options.by_column
        else profiling.profile_files
    )(request.files)


@_register_command("incomplete", "--input", "--feed", *_DATES)
def _list_incomplete_records(request: ParsedArgs) -> DataFrame:
    """List the source locations of a feed's records that have missing values."""
    return profiling.incomplete_rows(request.well_formed_records, request.feed)


@_register_command("faults", "--input", "--feed", *_DATES)
def _list_field_violations(request: ParsedArgs) -> DataFrame:
    """List every field that violates a required, type or length constraint."""
    return field_violations(
        request.well_formed_records, request.feed, ["file_name", "num_ligne"]
    )


@_register_command("clean", "--input", "--store", "--feed", *_DATES)
def _clean(request: ParsedArgs) -> DataFrame:
    """Stage a feed's clean and rejected rows without modifying its target table."""
    return (
        clean_files(request.store, request.options.input, request.feed, *request.dates)
        .groupBy("defect")
        .count()
    )


@_register_command(
    "load", "--input", "--store", "--feeds", *_DATES, "--replace", "--timed"
)
def _load(request: ParsedArgs) -> DataFrame:
    """Load files from dated folders, parent tables first, and report on each batch."""
    options = request.options
    if options.timed and options.replace:
        raise ValueError(
            "batches are replaced in one pass, so they cannot be timed one by one"
        )
    load_args = request.store, options.input, request.feeds, *request.dates
    run = (
        load_date_by_date(*load_args)
        if options.timed
        else load_files(*load_args, options.replace)
    )
    return write_report(request.store, run)


@_register_command(
    "load-records", "--input", "--store", "--feed", "--replace", "--latest-only"
)
def _load_records(request: ParsedArgs) -> DataFrame:
    """Load a feed from a Parquet table of records, and report on each batch."""
    options = request.options
    tables = {request.feed: request.spark.read.parquet(options.input)}
    run = load_records(
        request.store, tables, options.input, options.replace, options.latest_only
    )
    return write_report(request.store, run)


@_register_command("watch", "--input", "--store", "--feeds", "--every")
def _watch(request: ParsedArgs) -> DataFrame:
    """Validate files as they arrive, and quarantine invalid data."""
    await_queries(
        start_intake(
            request.store, request.feeds, request.options.input, request.options.every
        )
    )
    return build_intake_report(request.store)


@_register_command("stream", "--input", "--store", "--feed", "--every")
def _stream(request: ParsedArgs) -> DataFrame:
    """Load batches of records as they arrive."""
    await_queries(
        start_loading(
            request.store, request.feed, request.options.input, request.options.every
        )
    )
    return batch_inventory(request.store, [request.feed])


@_register_command("create", "--store", "--existing")
def _create(request: ParsedArgs) -> DataFrame:
    """Create or replace the tables. They start empty unless existing data is imported."""
    if request.options.existing:
        maintenance.import_tables(
            request.store, request.declared, request.options.existing
        )
    else:
        maintenance.create_tables(request.store, request.declared)
    return _count(request)


@_register_command("count", "--store")
def _count(request: ParsedArgs) -> DataFrame:
    """Count the rows of every table."""
    return audit.count_rows(
        {table: request.store.read(table) for table in request.store.tables}
    )


@_register_command("scan", "--store", "--feed", "--columns", "--active")
def _scan(request: ParsedArgs) -> DataFrame:
    """Read a feed's table."""
    columns = request.options.columns or request.feed.table_columns
    return history.scan(
        request.store.read(request.feed.table), columns, request.options.active
    )


@_register_command("sql", "statement", "--store")
def _sql(request: ParsedArgs) -> DataFrame:
    """Query the tables with Spark SQL."""
    request.store.create_views()
    return request.spark.sql(request.options.statement)


@_register_command("audit", "--store", "--feed")
def _audit_duplicate_keys(request: ParsedArgs) -> DataFrame:
    """List the duplicate keys in a table."""
    return audit.find_duplicate_keys(
        request.store.read(request.feed.table), request.feed
    )


@_register_command("links", "--store", "--feeds")
def _audit_foreign_keys(request: ParsedArgs) -> DataFrame:
    """Count the rows whose foreign key references a missing or expired parent."""
    return audit.audit_links(request.feeds, lambda spec: request.store.read(spec.table))


@_register_command("rejects", "--store")
def _rejects(request: ParsedArgs) -> DataFrame:
    """Count the logged rejects per day, feed and reason."""
    return summarize_log(request.store.read(REJECT_TABLE))


@_register_command("repair", "--store", "--feed")
def _repair(request: ParsedArgs) -> DataFrame:
    """Repair a dimension's active flags so that each key has exactly one active row."""
    return (
        maintenance.repair_flags(request.store, request.feed)
        .groupBy("previous_flag", "bl_ligne_active")
        .count()
    )


@_register_command("compact", "--store", "--feed")
def _compact(request: ParsedArgs) -> DataFrame:
    """Drop unchanged row versions from a dimension table, or deduplicate a fact table."""
    compact_fn = (
        maintenance.compact_table
        if request.feed.is_dimension
        else maintenance.deduplicate_table
    )
    return audit.count_rows(
        {request.feed.table: compact_fn(request.store, request.feed)}
    )


@_register_command("replay", "--store", "--feed")
def _replay_orphans(request: ParsedArgs) -> DataFrame:
    """Replay logged orphan fact rows whose parent rows have since arrived."""
    return replay_orphans(request.store, request.feed, datetime.now())


@_register_command("roll-back", "--store", "--feeds", "--cutoff")
def _roll_back(request: ParsedArgs) -> DataFrame:
    """Roll back every load at or after the cutoff time."""
    maintenance.roll_back_tables(request.store, request.feeds, request.options.cutoff)
    return _count(request)


@_register_command("purge", "--store", "--tables")
def _purge(request: ParsedArgs) -> DataFrame:
    """Truncate the feed tables and the reject log. Their data files remain in storage, unreferenced."""
    return maintenance.purge_tables(
        request.store, request.declared, request.options.tables
    )


@_register_command("leftovers", "--store")
def _list_unreferenced_folders(request: ParsedArgs) -> DataFrame:
    """List the store's folders that are no longer referenced by any table."""
    return local_frame(
        request.spark, list(zip(request.store.leftovers())), {"folder": "string"}
    )


@_register_command("publish", "--store", "--warehouse")
def _publish(request: ParsedArgs) -> DataFrame:
    """Rebuild the retail warehouse's star schema, and refresh the store's daily sales summary."""
    target = Store(request.spark, request.options.warehouse)
    warehouse.build_star(request.store, target)
    warehouse.refresh_daily_sales(request.store)
    return audit.count_rows({table: target.read(table) for table in target.tables})


@_register_command("export", "--store", "--feed", "--target", "--date")
def _export(request: ParsedArgs) -> DataFrame:
    """Write a table's current rows as feed files, dated today unless a date is given."""
    spec = request.feed
    table_df = request.store.read(request.feed.table)
    current_df = (
        history.get_current_rows(table_df, spec) if spec.is_dimension else table_df
    ).select(*spec.columns)
    exported_df = export_files(
        current_df, spec, request.options.target, request.options.date or date.today()
    )
    return audit.count_rows({spec.table: exported_df})


@_register_command("create-database", "--store", "--feeds")
def _create_database(request: ParsedArgs) -> DataFrame:
    """Create the feed tables and the reject log in the configured database, and populate them from the store."""
    dfs_by_table = {table: request.store.read(table) for table in request.store.tables}
    database.create_tables(request.database, request.feeds, dfs_by_table)
    return _count_database(request)


@_register_command("load-database", "--input", "--feeds", *_DATES)
def _load_database(request: ParsedArgs) -> DataFrame:
    """Load files into the configured database, including rejected rows."""
    database.merge_files(
        request.database, request.options.input, request.feeds, *request.dates
    )
    return _count_database(request)


@_register_command("count-database", "--feeds")
def _count_database(request: ParsedArgs) -> DataFrame:
    """Count the rows of the tables in the configured database."""
    return database.count_tables(request.database, request.feeds)


@_register_command("scan-database", "--table", "--columns", "--active")
def _scan_database(request: ParsedArgs) -> DataFrame:
    """Read a table from the configured database."""
    tables = {table.name: table for table in database.database_tables(request.declared)}
    options = request.options
    return request.database.read_table(
        tables[options.table.lower()], options.columns, options.active
    )


@_register_command("unload-database", "--store")
def _unload_database(request: ParsedArgs) -> DataFrame:
    """Save the configured database's tables to a store, then truncate them."""
    return database.unload_tables(request.database, request.declared, request.store)


@_register_command("run", "job", "--data")
def _run(request: ParsedArgs) -> DataFrame:
    """Run a built-in job on a folder of Parquet tables."""
    return get_builtin_jobs()[request.options.job](request.spark, request.options.data)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.add_argument(
            "--declare",
            type=Path,
            help="a JSON file of feeds to use instead of the built-in ones",
        )
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            help="otherwise, the rows to print (default: 50)",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    feed_specs = (
        build_feed_specs(json.loads(options.declare.read_text("utf-8")))
        if options.declare
        else FEEDS
    )
    requested_feeds = {
        getattr(options, "feed", None),
        *(getattr(options, "feeds", None) or ()),
    } - {None}
    if unknown_feeds := requested_feeds - {spec.name for spec in feed_specs}:
        parser.error(f"unknown feeds: {', '.join(sorted(unknown_feeds))}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        result_df = _COMMANDS[options.command][0](
            ParsedArgs(spark, options, feed_specs)
        )
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(options.show, truncate=False)
