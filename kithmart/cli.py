"""Command-line interface for running warehouse jobs from a scheduler. Failed commands are safe to retry."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from kithmart.detail.deletion import DELETION_MARKER_FIELDS
from kithmart.detail.incremental import load_new_batches, load_report
from kithmart.detail.load import read_detail
from kithmart.graph.export import export_graph
from kithmart.ingest.batches import land_tables
from kithmart.ingest.landing import (
    ingest_announced,
    ingest_folder,
    run_totals,
    watch_folder,
)
from kithmart.ingest.outbound import FILE_ENTITIES, export_batches, publish_events
from kithmart.ingest.rollup import roll_up_batches
from kithmart.ingest.topics import DEFAULT_CONSUMER, drain_topics, start_topic_stream
from kithmart.marts.publish import backfill, publish_marts
from kithmart.plans.pipeline import (
    erase,
    keep_current,
    recover,
    restate_new_rows,
    run_pipeline,
    superseded_folders,
    sync_new_rows,
    tidy,
)
from kithmart.session import build_session
from kithmart.sources.brokers import SEGMENT_SIZE, Broker, FolderBroker, KafkaBroker
from kithmart.sources.connections import get_named_store
from kithmart.sources.stores import Store
from kithmart.sources.tables import SourceTables
from kithmart.warehouse.backups import (
    RETENTION_DAYS,
    TABLES_BY_NAME,
    Backup,
    BackupStore,
)
from kithmart.warehouse.catalog import Warehouse
from kithmart.warehouse.maintenance import TARGET_FILE_BYTES, compact

DELETABLE_ENTITIES = {entity.name: entity for entity in DELETION_MARKER_FIELDS}
STORE_HELP = "a path, or store:NAME for the store that the settings spark.kithmart.store.NAME.* describe"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = build_parser().parse_args(argv)
    spark = spark or build_session(options.master)
    options.run(
        Warehouse(spark, options.warehouse, options.name, options.buckets), options
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kithmart", description=__doc__)
    parser.add_argument("--warehouse", required=True, help="the warehouse's location")
    parser.add_argument("--name", help="the prefix of its namespaces in the catalog")
    parser.add_argument("--buckets", type=int, help="bucket new detail tables by key")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Warehouse, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("init", _init)

    tables_parser = add_command("land-tables", _land_tables)
    tables_parser.add_argument("data_dir")
    tables_parser.add_argument(
        "--batch",
        required=True,
        help="a name for this delivery, to be used again only for a retry",
    )

    topics_parser = add_command("ingest-topics", _ingest_topics)
    _add_broker_args(topics_parser, required=True)
    topics_parser.add_argument("--topics", nargs="+")
    topics_parser.add_argument("--batch-size", type=int)
    topics_parser.add_argument("--batches-per-write", type=int, default=1)
    topics_parser.add_argument(
        "--consumer", default=DEFAULT_CONSUMER, help="names the recorded offsets"
    )
    topics_parser.add_argument(
        "--every", help='keep running at this interval, such as "2 minutes"'
    )

    bucket_parser = add_command("ingest-bucket", _ingest_bucket)
    bucket_parser.add_argument("store", help=STORE_HELP)
    bucket_parser.add_argument("--prefix", default="")
    bucket_parser.add_argument(
        "--json-lines",
        action="store_true",
        help="the files are JSON Lines, of any size",
    )
    bucket_parser.add_argument(
        "--every", help='keep running at this interval, such as "2 minutes"'
    )
    bucket_parser.add_argument(
        "--manifests",
        help="land the files announced in this folder instead of listing the store",
    )
    bucket_parser.add_argument(
        "--reconcile-every",
        default="1 day",
        help="with both of the above, how often to list it too",
    )

    add_command("load", _load)
    add_command("sync-graph", _sync_graph)
    _add_date_range_args(add_command("marts", _marts))
    _add_date_range_args(add_command("backfill", _backfill), required=True)
    add_command("restate", _restate)
    _add_date_range_args(add_command("refresh", _refresh))

    run_parser = add_command("run", _run)
    _add_broker_args(run_parser, required=False)
    run_parser.add_argument("--bucket", help=STORE_HELP)
    _add_date_range_args(run_parser)

    delete_parser = add_command("delete", _delete)
    delete_parser.add_argument("entity", choices=DELETABLE_ENTITIES)
    delete_parser.add_argument("ids", help="a text file or folder with one id per line")

    compact_parser = add_command("compact", _compact)
    compact_parser.add_argument("table", choices=TABLES_BY_NAME, metavar="LAYER.TABLE")
    compact_parser.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)

    add_command("roll-up", _roll_up)
    add_command("tidy", _tidy)
    add_command("superseded", _superseded)

    backup_parser = add_command("backup", _backup)
    backup_parser.add_argument("location")
    backup_parser.add_argument("--keep-days", type=float, default=RETENTION_DAYS)
    backup_parser.add_argument("--manual", action="store_true", help="expire nothing")
    backup_parser.add_argument(
        "--no-derived",
        action="store_true",
        help="leave out the graph and marts, which can be rebuilt",
    )
    add_command("backups", _backups).add_argument("location")
    _add_backup_args(add_command("restore", _restore))
    recover_parser = add_command("recover", _recover)
    _add_backup_args(recover_parser)
    _add_broker_args(recover_parser, required=False)
    recover_parser.add_argument("--bucket", help=STORE_HELP)
    _add_date_range_args(recover_parser, required=True)

    _add_broker_args(add_command("publish", _publish), required=True)
    export_parser = add_command("export", _export)
    export_parser.add_argument("store", help=STORE_HELP)
    export_parser.add_argument("--manifests", help="announce the files in this folder")
    add_command("export-graph", _export_graph).add_argument("folder")
    return parser


def _init(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create the namespaces and tables."""
    warehouse.create()


def _land_tables(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Land a folder of raw_* Parquet tables in the raw layer."""
    land_tables(
        warehouse,
        SourceTables(warehouse.spark, options.data_dir).landed_layer(),
        options.batch,
    )


def _ingest_topics(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Land new messages in the raw layer."""
    broker = _resolve_broker(warehouse, options)
    kwargs = {
        name: getattr(options, name)
        for name in ("topics", "batch_size", "consumer", "batches_per_write")
    }
    if options.every:
        start_topic_stream(
            warehouse, broker, options.every, **kwargs
        ).awaitTermination()
    else:
        drain_topics(warehouse, broker, **kwargs)


def _ingest_bucket(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Land new files in the raw layer."""
    store = _resolve_store(warehouse, options.store)
    kwargs = {"prefix": options.prefix, "json_lines": options.json_lines}
    if options.manifests:
        ingest_announced(warehouse, store, options.manifests, options.every, **kwargs)
    if options.every:
        watch_folder(
            warehouse,
            store,
            options.reconcile_every if options.manifests else options.every,
            **kwargs,
        )
        warehouse.spark.streams.awaitAnyTermination()
    elif not options.manifests:
        print(
            json.dumps(
                run_totals(ingest_folder(warehouse, store, **kwargs)).first().asDict()
            )
        )


def _load(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load new raw batches and pending orphan rows into the detail layer, and report OK and error counts per entity."""
    print(
        json.dumps(
            {
                "batches": load_new_batches(warehouse),
                "entities": _collect_load_counts(warehouse),
            }
        )
    )


def _sync_graph(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Merge newly loaded rows into the property graph."""
    sync_new_rows(warehouse)


def _marts(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild the four marts for a day or a date range."""
    with warehouse.turn("load"):
        publish_marts(warehouse, read_detail(warehouse), options.first, options.last)


def _backfill(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Backfill the days in a date range that are missing from the marts."""
    with warehouse.turn("load"):
        backfilled_days = backfill(
            warehouse, read_detail(warehouse), options.first, options.last
        )
    print(json.dumps({mart.name: len(days) for mart, days in backfilled_days.items()}))


def _restate(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild the published days affected by late-arriving rows, and report the corrected row count per mart."""
    print(
        json.dumps(
            {mart.name: df.count() for mart, df in restate_new_rows(warehouse).items()}
        )
    )


def _refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load new raw batches, sync the graph, rebuild the published days that changed and backfill missing days."""
    keep_current(warehouse, options.first, options.last)
    print(json.dumps({"entities": _collect_load_counts(warehouse)}))


def _run(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Ingest, load, sync the graph and rebuild the marts."""
    run_pipeline(
        warehouse,
        _resolve_broker(warehouse, options),
        _resolve_store(warehouse, options.bucket),
        options.first,
        options.last,
    )
    print(json.dumps({"entities": _collect_load_counts(warehouse)}))


def _delete(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Delete users, communities or posts from the detail layer, graph and marts, cascading to dependent rows."""
    entity = DELETABLE_ENTITIES[options.entity]
    result = erase(
        warehouse, {entity: warehouse.spark.read.text(options.ids).toDF(*entity.key)}
    )
    counts = {entity.table: df.count() for entity, df in result.removed.items()}
    print(
        json.dumps(
            {
                "removed": counts,
                "complete": result.is_complete,
                "superseded": result.superseded,
            }
        )
    )


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Compact a table's small files."""
    with warehouse.turn():
        compact(warehouse, TABLES_BY_NAME[options.table], options.target_bytes)


def _roll_up(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Consolidate the loaded raw batches into one partition per day and entity."""
    print(json.dumps({"batches": roll_up_batches(warehouse)}))


def _tidy(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Roll up raw batches and compact the pending rows, run logs and key filters accumulated by recurring runs."""
    print(json.dumps({"superseded": tidy(warehouse)}))


def _superseded(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the folders that no table references any more. They are safe to delete while no job is writing."""
    print(json.dumps(superseded_folders(warehouse)))


def _backup(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create and verify a backup, expire old backups, and list all expired backup folders for removal."""
    store = BackupStore(warehouse.spark, options.location, options.keep_days)
    backup = store.back_up(
        warehouse, layers=("raw", "dds") if options.no_derived else ()
    )
    retention_stats = {} if options.manual else store.expire(backup.taken_at).totals()
    print(
        json.dumps(
            {"path": backup.path, **retention_stats, "leftovers": store.leftovers()}
        )
    )


def _backups(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """List the backups that can be restored, newest first."""
    backups = BackupStore(warehouse.spark, options.location).backups()
    rows = [
        {
            "path": backup.path,
            "taken_at": backup.taken_at,
            "bytes": backup.bytes,
            "age": backup.age(),
        }
        for backup in backups
    ]
    print(json.dumps(rows, default=str))


def _restore(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Replace all tables with the latest backup, or with the latest one as of a given time."""
    BackupStore(warehouse.spark, options.location).restore(
        _resolve_backup(warehouse, options), warehouse
    )


def _recover(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Restore a backup, re-ingest and reload the data that arrived after it, and update the graph and marts."""
    sources = _resolve_broker(warehouse, options), _resolve_store(
        warehouse, options.bucket
    )
    recover(
        warehouse,
        _resolve_backup(warehouse, options),
        *sources,
        options.first,
        options.last,
    )
    print(json.dumps({"entities": _collect_load_counts(warehouse)}))


def _publish(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Publish the detail layer's rows as events."""
    publish_events(_resolve_broker(warehouse, options), read_detail(warehouse))


def _export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Export the detail layer's communities, memberships, media and pins as dated JSON files."""
    export_batches(
        read_detail(warehouse, FILE_ENTITIES),
        _resolve_store(warehouse, options.store),
        manifests=options.manifests,
    )


def _export_graph(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Export the property graph as CSV files for a graph database's bulk loader."""
    export_graph(warehouse, options.folder)


def _collect_load_counts(warehouse: Warehouse) -> dict[str, dict[str, int]]:
    count_columns = ("ok_rows", "error_rows", "waiting")
    return {
        row.entity_type: {name: row[name] for name in count_columns}
        for row in load_report(warehouse).collect()
    }


def _add_broker_args(parser: argparse.ArgumentParser, required: bool) -> None:
    group = parser.add_mutually_exclusive_group(required=required)
    group.add_argument("--kafka", metavar="SERVERS", help="Kafka bootstrap servers")
    group.add_argument("--topic-folder", help="a folder that stands in for a broker")
    parser.add_argument(
        "--segment-size",
        type=int,
        default=SEGMENT_SIZE,
        help="the most messages in a file there",
    )


def _add_backup_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("location")
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.max,
        help="a time in UTC",
    )


def _add_date_range_args(
    parser: argparse.ArgumentParser, required: bool = False
) -> None:
    parser.add_argument(
        "--first",
        required=required,
        help="an ISO date" + ("" if required else "; today by default"),
    )
    parser.add_argument("--last", required=required, help="the last day of the range")


def _resolve_backup(warehouse: Warehouse, options: argparse.Namespace) -> Backup:
    for backup in BackupStore(warehouse.spark, options.location).backups():
        if backup.taken_at <= options.as_of:
            return backup
    raise SystemExit(f"There is no such backup at {options.location}.")


def _resolve_store(warehouse: Warehouse, location: str | None) -> Store | str | None:
    is_named = location and location.startswith("store:")
    return (
        get_named_store(warehouse.spark, location.removeprefix("store:"))
        if is_named
        else location
    )


def _resolve_broker(warehouse: Warehouse, options: argparse.Namespace) -> Broker | None:
    if options.kafka:
        return KafkaBroker(warehouse.spark, options.kafka)
    return (
        FolderBroker(warehouse.spark, options.topic_folder, options.segment_size)
        if options.topic_folder
        else None
    )
