"""Publish a store's documents as nested records to a separate serving store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    collect_set,
    count,
    explode,
    sha2,
    struct,
    to_json,
)

from floorstream import schema
from floorstream.operators.parsing import JSON_WRITE_OPTIONS
from floorstream.sinks.documents import camera_documents, floor_documents
from floorstream.storage.scratch import materialize
from floorstream.storage.store import Snapshot, Table, TableStore, Transaction

_RECORD_COLUMNS = "_id string, digest string"

PUBLISHED_FLOORS = Table(
    "published_floors",
    f"{_RECORD_COLUMNS}, bucket string, part int, {schema.FLOOR_DOCUMENT}",
    key=("_id",),
    order=("_id",),
)
PUBLISHED_CAMERAS = Table(
    "published_cameras",
    f"{_RECORD_COLUMNS}, page int, {schema.CAMERA_DOCUMENT}",
    key=("_id",),
    order=("_id",),
)

RecordsByTable = dict[Table, DataFrame]


def build_nested_records(snapshot: Snapshot) -> RecordsByTable:
    """Build and materialize each published table's records for reuse across publish calls."""

    def with_digests(records: DataFrame) -> DataFrame:
        record_json = to_json(struct("*"), JSON_WRITE_OPTIONS)
        return materialize(records.withColumn("digest", sha2(record_json, 256)))

    return {
        PUBLISHED_FLOORS: floor_documents(snapshot, finish=with_digests),
        PUBLISHED_CAMERAS: camera_documents(snapshot, finish=with_digests),
    }


def publish(snapshot: Snapshot | RecordsByTable, target: TableStore) -> None:
    """Sync the target to match the snapshot's documents, stored as records with stable ids.

    New and changed records are detected by digest, and only those are written, in a single commit.
    Republishing the same documents is a no-op. To publish a snapshot repeatedly or to multiple
    targets, pass the result of :func:`build_nested_records`.
    """
    records_by_table = (
        build_nested_records(snapshot) if isinstance(snapshot, Snapshot) else snapshot
    )
    with target.transaction() as txn:
        for table, records in records_by_table.items():
            if table.name in txn.segments:
                _write_changes(records, table, txn)
            elif not records.isEmpty():
                txn.upsert(table, records)


def _write_changes(records: DataFrame, table: Table, txn: Transaction) -> None:
    """Diff ids and digests in a single pass, then apply the inserts, updates and deletes."""
    published_digests = txn.read(table).selectExpr("_id", "digest AS published")
    diff_df = materialize(
        records.select("_id", "digest")
        .unionByName(published_digests, allowMissingColumns=True)
        .groupBy("_id")
        .agg(
            array_except(collect_set("digest"), collect_set("published")).alias(
                "missing"
            ),
            (count("digest") == 0).alias("is_withdrawn"),
        )
        .filter("is_withdrawn OR size(missing) > 0")
    )
    if not diff_df.isEmpty():
        changed_keys = diff_df.select("_id", explode("missing").alias("digest"))
        changed_records = records.join(changed_keys, ["_id", "digest"], "left_semi")
        txn.upsert(table, changed_records, replacing=diff_df.filter("is_withdrawn"))
