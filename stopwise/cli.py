"""The command line: `python -m stopwise <command> ...`."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stopwise.functions.fields import NullPolicy
from stopwise.plans import (
    arrivals,
    editions,
    feeds,
    history,
    realtime,
    retention,
    schedule,
    setup,
)
from stopwise.queries.catalog import get_named_queries
from stopwise.schemas import AUTHORITY_BUCKETS, to_ddl
from stopwise.scratch import materialize
from stopwise.session import build_session
from stopwise.sinks.database import Database
from stopwise.sources.dataset import INPUT_COLUMNS, Dataset
from stopwise.sources.landing import landed_archives, landed_snapshots, read_manifest
from stopwise.sources.snapshots import decode_feed, extract_entities
from stopwise.store import Store
from stopwise.streaming import entities as entity_streams
from stopwise.streaming import feeds as feed_streams

Arguments = argparse.Namespace


def create_store(spark: SparkSession, args: Arguments) -> None:
    """Create or reset a store, optionally with the timetable of a dataset folder."""
    timetable = Dataset(spark, args.timetable) if args.timetable else None
    setup.create_store(Store(spark, args.store), timetable, args.buckets).show(
        truncate=False
    )


def load_schedule(spark: SparkSession, args: Arguments) -> None:
    """Merge the landed schedule archives that are new into the timetable."""
    store = Store(spark, args.store)
    archives = landed_archives(spark, *args.archives, new_to=store)
    schedule.load_schedule(store, archives, args.reload_shapes).summary().show()


def poll(spark: SparkSession, args: Arguments) -> None:
    """Apply one landed poll, or all that are new, and refresh the live arrivals."""
    store = Store(spark, args.store)
    snapshots = landed_snapshots(
        spark, *args.snapshots, new_to=None if args.at else store
    )
    if args.at:
        polled = read_manifest(spark, args.snapshots[1])
        if args.authority:
            polled = polled.filter(polled.authority.isin(args.authority))
            snapshots = snapshots.filter(snapshots.authority.isin(args.authority))
        realtime.run_poll(store, snapshots, args.at, args.policy, args.zone, polled)
    else:
        realtime.catch_up(store, snapshots, args.policy, args.zone)


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Merge the landed snapshots that are new into the entity state, without a refresh."""
    snapshots = landed_snapshots(spark, *args.snapshots)
    realtime.ingest_snapshots(Store(spark, args.store), snapshots, args.policy)


def record_history(spark: SparkSession, args: Arguments) -> None:
    """Add the landed snapshots to the histories of vehicle reports and stop predictions."""
    store = Store(spark, args.store)
    snapshots = landed_snapshots(spark, *args.snapshots)
    entities = materialize(extract_entities(decode_feed(snapshots)))
    history.record_vehicle_reports(store, entities)
    history.record_stop_predictions(store, entities)


def run_feeds(spark: SparkSession, args: Arguments) -> None:
    """Run the schedule job, the realtime job or both, and write the arrival board."""
    archives = landed_archives(spark, *args.archives) if args.archives else None
    snapshots = landed_snapshots(spark, *args.snapshots) if args.snapshots else None
    feeds.run_feeds(Store(spark, args.store), archives, snapshots)


def follow_schedule(spark: SparkSession, args: Arguments) -> None:
    """Keep the timetable current as archives land."""
    archives = landed_archives(spark, *args.archives, stream=True)
    feed_streams.follow_archives(
        Store(spark, args.store), archives, args.every
    ).awaitTermination()


def follow_realtime(spark: SparkSession, args: Arguments) -> None:
    """Keep the entity state and the live arrivals current as polls land."""
    snapshots = landed_snapshots(spark, *args.snapshots, stream=True)
    feed_streams.follow_snapshots(
        Store(spark, args.store), snapshots, args.every, args.policy, args.zone
    ).awaitTermination()


def follow_entities(spark: SparkSession, args: Arguments) -> None:
    """Keep a table current as Parquet files of decoded entities land."""
    stream = spark.readStream.schema(to_ddl(INPUT_COLUMNS["rt_entities"])).parquet(
        args.entities
    )
    store = Store(spark, args.store)
    entity_streams.follow_entities(
        store, stream, args.table, args.every
    ).awaitTermination()


def publish(spark: SparkSession, args: Arguments) -> None:
    """Bring a database table up to date with the stored live arrivals."""
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    database = Database(args.url, properties)
    changed = arrivals.publish_arrivals(Store(spark, args.store), database, args.table)
    print(f"{changed} rows changed")


def expire(spark: SparkSession, args: Arguments) -> None:
    """Delete old fetches from the log, and optionally the entities not heard of since."""
    store = Store(spark, args.store)
    if args.entities:
        retention.expire_entities(store, args.before).show(truncate=False)
    retention.expire_fetches(store, args.before)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Merge the small folders that logs and quarantines gather."""
    retention.compact(Store(spark, args.store))


def retire(spark: SparkSession, args: Arguments) -> None:
    """Delete the services that never run again, with all that only they need."""
    lost = editions.retire_timetable(Store(spark, args.store), args.since)
    lost.groupBy("table_name").sum("rows_deleted").show()


def export(spark: SparkSession, args: Arguments) -> None:
    """Write the timetable as one schedule zip for each agency."""
    editions.export_schedule_feeds(Store(spark, args.store), args.folder).show(
        truncate=False
    )


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run Spark SQL over the tables of a store."""
    Store(spark, args.store).current().create_views()
    _write_or_show(spark.sql(args.statement), args.output)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query over a dataset folder."""
    _write_or_show(get_named_queries()[args.name](spark, args.data), args.output)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stopwise", description="Transit data jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, on_store: bool = True) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        if on_store:
            added.add_argument("store", help="folder of the store")
        return added

    def landing(
        added: argparse.ArgumentParser, option: str, required: bool = True
    ) -> None:
        added.add_argument(
            option, nargs=2, metavar=("FOLDER", "MANIFEST"), required=required
        )

    def ingesting(added: argparse.ArgumentParser) -> None:
        landing(added, "--snapshots")
        added.add_argument(
            "--policy",
            type=NullPolicy,
            choices=list(NullPolicy),
            default=NullPolicy.PARITY,
        )

    def polling(added: argparse.ArgumentParser) -> None:
        ingesting(added)
        added.add_argument("--zone", default="UTC", help="time zone of the timetable")

    def streaming(added: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added.add_argument(
            "--every", help='keep running and look this often, e.g. "30 seconds"'
        )
        return added

    def printing(added: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added.add_argument("--output", help="write all rows to this new Parquet folder")
        return added

    added = command(create_store)
    added.add_argument("--timetable", metavar="DATASET")
    added.add_argument(
        "--buckets", type=int, default=AUTHORITY_BUCKETS, help="of authorities"
    )

    added = command(load_schedule)
    landing(added, "--archives")
    added.add_argument(
        "--reload-shapes", action="store_true", help="replace shapes per agency"
    )

    added = command(poll)
    polling(added)
    added.add_argument(
        "--at", type=datetime.fromisoformat, help="start of the poll, in UTC"
    )
    added.add_argument(
        "--authority", nargs="+", help="with --at: those polled, if not all"
    )

    ingesting(command(ingest))
    landing(command(record_history), "--snapshots")

    added = command(run_feeds)
    landing(added, "--archives", required=False)
    landing(added, "--snapshots", required=False)

    landing(streaming(command(follow_schedule)), "--archives")
    polling(streaming(command(follow_realtime)))

    added = streaming(command(follow_entities))
    added.add_argument("table", choices=list(entity_streams.JOBS))
    added.add_argument("--entities", metavar="FOLDER", required=True)

    added = command(publish)
    added.add_argument("url", help="JDBC address")
    added.add_argument("--table", default="live_eta")
    added.add_argument(
        "--properties", type=Path, help="JSON file with user, password and the like"
    )

    added = command(expire)
    added.add_argument(
        "--before", type=datetime.fromisoformat, required=True, help="a UTC time"
    )
    added.add_argument("--entities", action="store_true")

    command(compact)
    command(retire).add_argument("--since", type=date.fromisoformat, required=True)
    command(export).add_argument("folder", help="a new folder for the zips")
    printing(command(sql)).add_argument("statement")

    added = printing(command(query, on_store=False))
    added.add_argument(
        "name", choices=sorted(get_named_queries()), metavar="name", help="%(choices)s"
    )
    added.add_argument("data", help="dataset folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stopwise").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(args.master), args)
