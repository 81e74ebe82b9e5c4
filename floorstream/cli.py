"""Run the streaming jobs, reports and store maintenance for camera detection streams."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from floorstream import schema
from floorstream.operators.parsing import JSON_WRITE_OPTIONS
from floorstream.plans import catalog
from floorstream.session import session_builder
from floorstream.sinks import backfill, documents, publishing, reprocessing
from floorstream.sources.batch_files import read_camera_batch_files
from floorstream.sources.streams import floor_stream, frame_stream, raw_stream
from floorstream.storage.store import TableStore
from floorstream.streaming import (
    crowds,
    deduplication,
    heatmaps,
    monitoring,
    occupancy,
    synchronisation,
)
from floorstream.streaming.analytics import start_analytics
from floorstream.streaming.router import start_router

# Maps each live job to its stream reader and start function.
LIVE_JOBS = {
    "deduplicate": (raw_stream, deduplication.start_deduplication),
    "feed-health": (raw_stream, monitoring.start_feed_health),
    "live-heatmap": (floor_stream, heatmaps.start_live_heatmap),
    "registry-check": (floor_stream, monitoring.start_registry_check),
    "heavy-cells": (frame_stream, heatmaps.start_heavy_cells),
    "sliding-occupancy": (frame_stream, occupancy.start_sliding_occupancy),
    "activity-sessions": (frame_stream, occupancy.start_activity_sessions),
    "crowd-alerts": (frame_stream, crowds.start_crowd_alerts),
    "silence-alerts": (frame_stream, monitoring.start_silence_alerts),
    "synchronise": (frame_stream, synchronisation.start_synchronisation),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="floorstream", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    stream = argparse.ArgumentParser(add_help=False)
    stream.add_argument(
        "--source", required=True, help="kafka://host:port/topic, or a folder"
    )
    stream.add_argument(
        "--checkpoint", required=True, help="the job's own checkpoint folder"
    )
    stream.add_argument(
        "--interval", help="such as '30 seconds'; without it, catch up and stop"
    )
    stream.add_argument(
        "--option", **key_value_kwargs, help="an option of Spark's stream source"
    )
    store = argparse.ArgumentParser(add_help=False)
    store.add_argument("--store", required=True, help="the folder of the job's tables")
    registry = argparse.ArgumentParser(add_help=False)
    registry.add_argument("--floors", help="a Parquet table of whole floor documents")
    registry.add_argument("--cameras", help="a Parquet table of whole camera documents")

    route = add_command("route", _run_routing, stream)
    route.add_argument("--target", required=True, help="kafka://host:port, or a folder")
    route.add_argument(
        "--compact", action="store_true", help="the source is a low-bandwidth feed"
    )
    analytics = add_command("analytics", _run_analytics, stream, store)
    analytics.add_argument(
        "--topic", action="append", default=[], help="default: all floors"
    )
    add_command("live", _run_live_job, stream, store, registry).add_argument(
        "job", choices=LIVE_JOBS
    )
    load = add_command("load-files", _load_files)
    load.add_argument(
        "--source", required=True, help="a folder of multi-frame JSON files"
    )
    load.add_argument("--output", required=True, help="a new folder for the tables")
    add_command("import-documents", _import_documents, store, registry)
    export = add_command("export-documents", _export_documents, store)
    export.add_argument("kind", choices=["floors", "cameras"])
    export.add_argument(
        "--format", default="parquet", help="any Spark sink, such as mongodb"
    )
    export.add_argument(
        "--option",
        **key_value_kwargs,
        help="an option of that sink, such as path=FOLDER",
    )
    publish = add_command("publish-documents", _publish_documents, store)
    publish.add_argument(
        "--target", required=True, help="the folder of the published tables"
    )
    read = add_command("read-document", _read_document, store)
    read.add_argument("kind", choices=documents.TABLES_BY_KIND)
    read.add_argument("id", help="the document's UUID, in any spelling")
    read.add_argument(
        "--since", type=datetime.fromisoformat, help="UTC unless it names a zone"
    )
    read.add_argument(
        "--until", type=datetime.fromisoformat, help="the first time left out"
    )
    read.add_argument(
        "--output", help="a new folder for JSON lines; default: show some entries"
    )
    reprocess = add_command(
        "reprocess-quarantine", _reprocess_quarantine, store, registry
    )
    reprocess.add_argument(
        "--messages", required=True, help="a Parquet table of the messages"
    )
    add_command("compact-documents", _compact_documents, store)
    add_command("list", _list_jobs)
    run = add_command("run", _run_batch_job)
    run.add_argument(
        "name", choices=catalog(), metavar="NAME", help="see the list command"
    )
    run.add_argument("--data", required=True, help="the folder of recorded tables")
    run.add_argument(
        "--output", help="the folder for new result tables; default: show some rows"
    )
    run.add_argument(
        "--set",
        **key_value_kwargs,
        help="a further argument, such as cutoff=2024-03-01",
    )
    return parser


def _run_routing(args: argparse.Namespace) -> None:
    """Split a raw camera stream into one stream per floor."""
    messages = raw_stream(_spark(), args.source, options=dict(args.option))
    router = start_router(
        messages, args.target, args.checkpoint, args.interval, args.compact
    )
    router.awaitTermination()


def _run_analytics(args: argparse.Namespace) -> None:
    """Keep the floor and camera documents up to date from the floor streams."""
    messages = floor_stream(_spark(), args.source, args.topic, dict(args.option))
    start_analytics(
        messages, _open_store(args), args.checkpoint, args.interval
    ).awaitTermination()


def _run_live_job(args: argparse.Namespace) -> None:
    """Run a streaming job that maintains one of the live tables."""
    read_stream, start_job = LIVE_JOBS[args.job]
    if args.job == "registry-check":
        if not (args.floors and args.cameras):
            raise SystemExit("registry-check needs --floors and --cameras.")
        start_job = partial(
            start_job, floors=_read_floors(args), cameras=_read_cameras(args)
        )
    stream = read_stream(_spark(), args.source, options=dict(args.option))
    start_job(
        stream, _open_store(args), args.checkpoint, args.interval
    ).awaitTermination()


def _load_files(args: argparse.Namespace) -> None:
    """Load uploaded camera files into a frame table, and list unreadable files."""
    backfill.load_files(read_camera_batch_files(_spark(), args.source), args.output)


def _import_documents(args: argparse.Namespace) -> None:
    """Import complete documents from another database into a document store."""
    with _open_store(args).transaction() as txn:
        if args.floors:
            documents.import_floors(_read_floors(args), txn)
        if args.cameras:
            documents.import_cameras(_read_cameras(args), txn)


def _export_documents(args: argparse.Namespace) -> None:
    """Export floors or cameras as nested records, writing new files or upserting by id."""
    build_documents = (
        documents.floor_documents
        if args.kind == "floors"
        else documents.camera_documents
    )
    options = dict(args.option)
    # A document database upserts by ``_id``, but appending to a file sink would create duplicates.
    mode = "errorifexists" if "path" in options else "append"
    build_documents(_open_store(args).snapshot()).write.save(
        format=args.format, mode=mode, **options
    )


def _publish_documents(args: argparse.Namespace) -> None:
    """Incrementally sync a store to a directory of nested documents."""
    publishing.publish(_open_store(args).snapshot(), TableStore(_spark(), args.target))


def _read_document(args: argparse.Namespace) -> None:
    """Read one floor or camera document, including its history within a time range."""
    snapshot = _open_store(args).snapshot()
    entries = documents.read_document(
        snapshot, args.kind, args.id, args.since, args.until
    )
    if args.output:
        entries.orderBy("position").write.options(**JSON_WRITE_OPTIONS).json(
            args.output
        )
    else:
        entries.orderBy("position").show(truncate=40)


def _reprocess_quarantine(args: argparse.Namespace) -> None:
    """Store quarantined frames recoverable from known documents. Stop the analytics job first."""
    if not (args.floors and args.cameras):
        raise SystemExit("reprocess-quarantine needs --floors and --cameras.")
    messages = _spark().read.schema(schema.MESSAGE).parquet(args.messages)
    reprocessing.reprocess_quarantine(
        messages, _read_floors(args), _read_cameras(args), _open_store(args)
    )


def _compact_documents(args: argparse.Namespace) -> None:
    """Compact the small files in a document store. Stop its analytics job first."""
    with _open_store(args).transaction() as txn:
        for table in documents.TABLES:
            txn.compact(table)


def _list_jobs(args: argparse.Namespace) -> None:
    """List the reports and batch jobs."""
    for name, job in sorted(catalog().items()):
        print(f"{name:36} {job.__doc__.splitlines()[0]}")


def _run_batch_job(args: argparse.Namespace) -> None:
    """Run a report or batch job over recorded tables."""
    job = catalog()[args.name]
    params = list(inspect.signature(job).parameters.values())[2:]
    defaults = {param.name: param.default for param in params}
    if unknown := dict(args.set).keys() - defaults:
        raise SystemExit(f"{args.name} has no setting {', '.join(sorted(unknown))}.")
    overrides = {name: _parse_setting(defaults[name], text) for name, text in args.set}
    if args.output and "output_dir" in defaults:
        overrides["output_dir"] = args.output
    result = job(_spark(), args.data, **overrides)
    if args.output:
        result.write.parquet(f"{args.output}/{args.name}")
    else:
        result.show(truncate=40)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_setting(default: object, text: str) -> object:
    """Parse ``text`` as a datetime or bool if ``default`` is one; otherwise return it unchanged."""
    if isinstance(default, datetime):
        return datetime.fromisoformat(text)
    return text.lower() == "true" if isinstance(default, bool) else text


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _open_store(args: argparse.Namespace) -> TableStore:
    return TableStore(_spark(), args.store)


def _read_floors(args: argparse.Namespace) -> DataFrame:
    return _spark().read.schema(schema.FLOOR_DOCUMENT).parquet(args.floors)


def _read_cameras(args: argparse.Namespace) -> DataFrame:
    return _spark().read.schema(schema.CAMERA_DOCUMENT).parquet(args.cameras)
