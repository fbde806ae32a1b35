"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

A job that aborts before publishing prints the reason and exits with status 1. Every job is safe
to rerun after a failure.
"""

import argparse
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from histmart.errors import RunOrderError, WarehouseError
from histmart.operators.snapshots import get_run_snapshot
from histmart.plans import (
    archive,
    database,
    history,
    layout,
    mart,
    sync,
    takeover,
    upkeep,
)
from histmart.plans.erasure import erase_entities
from histmart.plans.mending import repair_keys
from histmart.plans.warehouse import Warehouse
from histmart.queries.catalog import all_queries
from histmart.runtime import build_session
from histmart.sources.files import read_declared
from histmart.sources.jdbc import Database
from histmart.sources.store import TableStore, run_label
from histmart.spec import HistorySpec, MartSpec
from histmart.streaming.runner import read_landing
from histmart.streaming.snapshots import stream_snapshot_history

OPTIONS = {
    "source": {"required": True, "help": "where the input lies"},
    "format": {
        "choices": ("parquet", "orc", "store"),
        "default": "parquet",
        "help": "the format of the source; 'store' is an archive that 'ingest' filled",
    },
    "history": {"required": True, "help": "the location of the history"},
    "mart": {"required": True, "help": "the location of the mart"},
    "store": {
        "required": True,
        "help": "the location of a history, a mart or an archive",
    },
    "table": {"required": True, "help": "the name of the table"},
    "lenient": {
        "action": "store_true",
        "help": "report the mart's broken keys instead of refusing to publish them",
    },
    "with-keys": {
        "action": "store_true",
        "help": "declare primary and foreign keys there",
    },
    "landed-at": {
        "default": "landed_at",
        "help": "the column that tells when a row arrived",
    },
    "every": {
        "help": "the time between batches, such as '5 minutes'; else catch up and end"
    },
    "run-time": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "ISO time of the run; without an offset, the warehouse's wall-clock time",
    },
    "schema": {
        "type": pkgutil.resolve_name,
        "default": "histmart.sales:DELIVERY_SCHEMA",
        "help": "MODULE:NAME of the delivery's schema (default: %(default)s)",
    },
    "name": {
        "required": True,
        "choices": all_queries(),
        "metavar": "NAME",
        "help": "the query",
    },
    "output": {
        "help": "a new folder for the result as Parquet; else its first rows are shown"
    },
    "url": {"required": True, "help": "the JDBC URL of the database"},
    "connections": {
        "type": int,
        "default": 8,
        "help": "parallel connections (default: 8)",
    },
    "options-file": {
        "type": Path,
        "help": "a JSON object of JDBC options, such as the login",
    },
    "types-file": {
        "type": Path,
        "help": 'a JSON object of column types for new tables, such as {"email": "VARCHAR(4000)"}',
    },
    "mapping-file": {
        "type": Path,
        "help": "a JSON object that maps our column names to theirs",
    },
    "origins-file": {
        "type": Path,
        "help": 'a JSON object that maps our table names to {"table": ..., "columns": {...}}',
    },
}


class Context:
    """Resolves parsed command-line arguments into job inputs."""

    def __init__(self, args: argparse.Namespace):
        self.arguments = args

    @cached_property
    def spark(self) -> SparkSession:
        """The active Spark session, created lazily if there is none."""
        return SparkSession.getActiveSession() or build_session()

    @property
    def history_spec(self) -> HistorySpec:
        """The configured history spec, taken from the mart spec if one was given."""
        spec = self.arguments.spec
        return spec.history if isinstance(spec, MartSpec) else spec

    @property
    def mart_spec(self) -> MartSpec:
        """The configured spec, which must be a ``MartSpec``."""
        if not isinstance(self.arguments.spec, MartSpec):
            raise WarehouseError("this command needs --spec to name a MartSpec")
        return self.arguments.spec

    @property
    def run_time(self) -> datetime:
        """The run timestamp."""
        return self.arguments.run_time

    def store(self, option: str) -> TableStore:
        """Return the table store at the path given by ``option``."""
        return TableStore(self.spark, getattr(self.arguments, option))

    def both_stores(self) -> tuple[TableStore, TableStore, MartSpec]:
        """Return the history store, mart store and spec: the first arguments of every mart job."""
        return self.store("history"), self.store("mart"), self.mart_spec

    def json(self, option: str) -> dict:
        """Load the JSON file given by ``option``, or return an empty dict if it is unset."""
        path = getattr(self.arguments, option)
        return json.loads(path.read_text(encoding="utf-8")) if path else {}

    def warehouse(self) -> Warehouse:
        """Build a ``Warehouse`` from the history and mart stores."""
        return Warehouse(
            *self.both_stores(), strict=not getattr(self.arguments, "lenient", False)
        )

    def database(self) -> Database:
        """Build a ``Database``. Options come from a file to keep secrets off the command line."""
        options = {
            name: str(value) for name, value in self.json("options_file").items()
        }
        return Database(
            self.spark, self.arguments.url, options, self.arguments.connections
        )

    def source(self, schema: StructType | None = None) -> DataFrame:
        """Read the source with ``schema``, or infer the schema from its files if none is given."""
        path = self.arguments.source
        file_format = self.arguments.format
        if file_format == "store":
            return self.store("source").read(layout.SNAPSHOTS)
        if schema is None:
            return self.spark.read.load(path, file_format)
        return read_declared(self.spark, path, schema, file_format)

    def archive(self) -> DataFrame:
        """Read the source as an archive of snapshots from multiple runs."""
        return self.source(self.history_spec.archive_schema)

    def snapshot(self) -> DataFrame:
        """Read the run's snapshot, filtering the source by run if it has a run column."""
        spec = self.history_spec
        if self.arguments.format == "store":
            label = run_label(spec.local_time(self.run_time))
            archive_df = self.store("source").latest().read(layout.SNAPSHOTS, [label])
        elif spec.run_column in self.source().columns:
            archive_df = self.archive()
        else:
            return self.source(spec.source)
        snapshot_df = get_run_snapshot(archive_df, spec, self.run_time)
        if snapshot_df.isEmpty():
            raise RunOrderError(f"the source has no run of {self.run_time}")
        return snapshot_df


Command = Callable[[Context], None]
COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the given ``OPTIONS``."""

    def register(handler: Command) -> Command:
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


@command("source", "format", "history", "mart", "run-time", "lenient")
def daily(context: Context) -> None:
    """Apply a snapshot to the history and then to the mart; the first run initializes both."""
    context.warehouse().daily_run(context.snapshot(), context.run_time)


@command("history", "mart", "run-time", "lenient")
def rollback(context: Context) -> None:
    """Roll back a run and all later runs in the history and the mart."""
    context.warehouse().roll_back(context.run_time)


@command(
    "history", "mart", "run-time", "url", "options-file", "connections", "types-file"
)
def database_sync(context: Context) -> None:
    """Sync history and mart changes to a database, up to the given run."""
    column_types = context.json("types_file")
    sync.send_run(
        context.warehouse(), context.database(), context.run_time, column_types
    )


@command("source", "format", "store")
def erase(context: Context) -> None:
    """Erase the source's keys from all tables in a store and list the folders left to delete."""
    keys_df = context.source()
    key_cols = context.history_spec.key
    for path in erase_entities(keys_df, context.store("store"), key_cols):
        print(path)


@command("source", "format", "history", "run-time")
def history_load(context: Context) -> None:
    """Initialize a history from its first snapshot."""
    store = context.store("history")
    history.load_history(
        context.snapshot(), store, context.history_spec, context.run_time
    )


@command("source", "format", "history", "run-time")
def history_run(context: Context) -> None:
    """Merge one snapshot into the history."""
    store = context.store("history")
    history.run_history(
        context.snapshot(), store, context.history_spec, context.run_time
    )


@command("source", "format", "history")
def history_backlog(context: Context) -> None:
    """Apply an archive's pending runs to the history sequentially."""
    history.run_backlog(
        context.archive(), context.store("history"), context.history_spec
    )


@command("source", "format", "history")
def history_backfill(context: Context) -> None:
    """Rebuild and overwrite the history from all snapshots in an archive."""
    history.backfill_history(
        context.archive(), context.store("history"), context.history_spec
    )


@command("source", "history", "every")
def history_stream(context: Context) -> None:
    """Stream snapshot rows from incoming Parquet files into the history."""
    spec = context.history_spec
    args = context.arguments
    stream_df = read_landing(context.spark, args.source, spec.archive_schema)
    query = stream_snapshot_history(
        stream_df, context.store("history"), spec, args.every
    )
    query.awaitTermination()


@command("source", "format", "history", "landed-at")
def history_restate(context: Context) -> None:
    """Restate the history to account for an archive's late-arriving rows."""
    spec = context.history_spec
    late_df = context.source().filter(
        F.col(context.arguments.landed_at) > F.col(spec.run_column)
    )
    history.restate_history(context.archive(), late_df, context.store("history"), spec)


@command("history")
def history_retrack(context: Context) -> None:
    """Migrate the history to the configured spec, which tracks fewer columns."""
    history.migrate_history_columns(context.store("history"), context.history_spec)


@command("url", "options-file", "connections", "table", "mapping-file", "history")
def history_import(context: Context) -> None:
    """Import an existing history from a database table as the basis for future runs."""
    origin = takeover.Origin(context.arguments.table, context.json("mapping_file"))
    store = context.store("history")
    takeover.import_history(context.database(), origin, store, context.history_spec)


@command("history", "run-time")
def history_rollback(context: Context) -> None:
    """Roll back a history run and all later runs."""
    history.roll_back_history(
        context.store("history"), context.history_spec, context.run_time
    )


@command("history")
def history_repair(context: Context) -> None:
    """Repair the history so that every key has consistent validity intervals."""
    history.repair_history(context.store("history"), context.history_spec)


@command("history", "mart")
def mart_load(context: Context) -> None:
    """Create or replace the mart from the history's open versions."""
    mart.load_mart(*context.both_stores())


@command("history", "mart", "run-time")
def mart_refresh(context: Context) -> None:
    """Incrementally refresh the mart from one history run."""
    mart.refresh_mart(*context.both_stores(), context.run_time)


@command("history", "mart", "run-time")
def mart_catch_up(context: Context) -> None:
    """Bring the mart up to date after skipped or interrupted refreshes."""
    mart.catch_up_mart(*context.both_stores(), context.run_time)


@command("history", "mart")
def mart_resolve_keys(context: Context) -> None:
    """Insert late-arriving dimension members and resolve the fact table's null foreign keys."""
    for lookup in context.mart_spec.star.lookups:
        upkeep.resolve_late_keys(*context.both_stores(), lookup)


@command("history", "mart", "run-time")
def mart_purge_customers(context: Context) -> None:
    """Purge the customers whose versions have all expired."""
    upkeep.purge_customers(*context.both_stores(), context.run_time)


@command("history", "mart")
def mart_repair_keys(context: Context) -> None:
    """Repair primary and foreign key violations in an imported mart."""
    repair_keys(*context.both_stores())


@command("url", "options-file", "connections", "origins-file", "mart")
def mart_import(context: Context) -> None:
    """Import an existing mart from a database for future runs, preserving all its ids."""
    origins = {
        name: takeover.Origin(**cfg)
        for name, cfg in context.json("origins_file").items()
    }
    takeover.import_mart(
        context.database(), origins, context.store("mart"), context.mart_spec
    )


@command("mart", "url", "options-file", "connections", "with-keys", "types-file")
def mart_publish(context: Context) -> None:
    """Overwrite the mart's tables in a database and verify the published data."""
    release = context.store("mart").latest()
    target_db = context.database()
    with_keys = context.arguments.with_keys
    column_types = context.json("types_file")
    database.publish_mart(
        release, target_db, context.mart_spec, with_keys, column_types
    )
    database.verify_publication(release, target_db, context.mart_spec)


@command("source", "store", "schema")
def ingest(context: Context) -> None:
    """Ingest new delimited text deliveries from a landing folder into a snapshot archive."""
    landing_dir = context.arguments.source
    schema = context.arguments.schema
    run_col = context.history_spec.run_column
    archive.ingest_deliveries(landing_dir, context.store("store"), schema, run_col)


@command("source", "format", "store")
def change_feed(context: Context) -> None:
    """Publish the inserts, updates and deletes between the snapshots of an archive."""
    archive.publish_change_feed(
        context.archive(), context.store("store"), context.history_spec
    )


@command("source", "store", "table")
def attach(context: Context) -> None:
    """Register an existing Parquet table, such as an exported history, without copying it."""
    path = context.arguments.source
    with context.store("store").publish() as draft:
        draft.attach(
            context.arguments.table, path, context.spark.read.parquet(path).schema
        )


@command("source", "format", "store", "table", "mapping-file")
def import_files(context: Context) -> None:
    """Import an exported history or mart table, restoring its declared column names and types."""
    table = context.arguments.table
    schemas = takeover.table_schemas(context.history_spec)
    schemas |= takeover.table_schemas(context.arguments.spec)
    if table not in schemas:
        raise WarehouseError(f"--table must be one of {', '.join(schemas)}")
    df = takeover.restore_layout(
        context.source(), schemas[table], context.json("mapping_file")
    )
    takeover.import_tables({table: df}, context.store("store"), context.history_spec)


@command("store")
def unused_folders(context: Context) -> None:
    """List the folders in a store that its latest release no longer references."""
    for path in context.store("store").unused_folders():
        print(path)


@command()
def queries(context: Context) -> None:
    """List the built-in audits, reports and job dry runs for the sales warehouse."""
    for name, query_fn in all_queries().items():
        print(f"{name}: {query_fn.__doc__.splitlines()[0]}")


@command("name", "source", "output")
def query(context: Context) -> None:
    """Run a built-in query against a folder of tables."""
    result_df = all_queries()[context.arguments.name](
        context.spark, context.arguments.source
    )
    if context.arguments.output:
        result_df.write.parquet(context.arguments.output)
    else:
        result_df.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all ``COMMANDS``."""
    parser = argparse.ArgumentParser(prog="histmart", description=__doc__)
    parser.add_argument(
        "--spec",
        type=pkgutil.resolve_name,
        default="histmart.sales:MART",
        help="MODULE:NAME of a MartSpec or HistorySpec (default: %(default)s)",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        summary = handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("histmart").setLevel(logging.INFO)
    try:
        args.command(Context(args))
    except WarehouseError as exc:
        print(f"histmart: {exc}", file=sys.stderr)
        return 1
    return 0
