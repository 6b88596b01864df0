"""Change-feed streams: deduplicated deliveries, hourly volume, and the upsert of current versions.

Deliveries are at-least-once: a copy of a row (same delta_id, identical
columns) can arrive much later.  Copies share fetched_at, so they fall on
the same UTC day; the deduplicated table is partitioned by that day and each
batch's anti-join only reads the days it touches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnspark.functions.documents import metadata, parse_documents
from vulnspark.operators.versions import (
    VERSION_COLUMNS,
    affected_from_payload,
    apply_versions,
    core_from_payload,
    current_versions,
    delta_versions,
    export_versions,
)
from vulnspark.sources.workspace import hadoop_path, location_exists
from vulnspark.streaming.common import (
    DELTA_SCHEMA,
    append_new,
    file_stream,
    overwrite_partitions,
    read_or_empty,
    run_to_completion,
    stream_batch_name,
    utc_day,
)


DAY = T.StructField("day", T.DateType())


def store_deliveries(
    batch: DataFrame, target: str, schema: T.StructType, describe: Callable[[DataFrame], DataFrame]
) -> None:
    """Append the deliveries of a batch that `target` does not hold yet, one row per delta_id.

    `describe` makes the stored rows (of `schema`, without the day) from change-feed
    rows.  It is handed new deliveries only, so repeated ones are never parsed.
    """
    dated = batch.withColumn("day", utc_day(F.col("fetched_at")))

    def finish(fresh: DataFrame) -> DataFrame:
        return describe(fresh.dropDuplicates(["delta_id"])).withColumn("day", utc_day(F.col("fetched_at")))

    append_new(dated, target, ["day", "delta_id"], T.StructType(schema.fields + [DAY]), ["day"], finish)


def _with_id(deltas: DataFrame) -> DataFrame:
    return parse_documents(deltas).select("delta_id", "fetched_at", "change_type", metadata("cveId").alias("cve_id"), "json_data")


def delta_dedup_stream(
    spark: SparkSession,
    source_folder: str,
    target: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process the change feed as a stream into a table with one row per delta_id."""
    stream = file_stream(spark, source_folder, DELTA_SCHEMA, glob, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store_deliveries(batch, target, DEDUPLICATED_SCHEMA, _with_id)

    run_to_completion(stream.writeStream.foreachBatch(each_batch), checkpoint)
    return read_deduplicated(spark, target)


DEDUPLICATED_SCHEMA = T.StructType(
    [
        T.StructField("delta_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("cve_id", T.StringType()),
        T.StructField("json_data", T.StringType()),
    ]
)

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("deltas", T.LongType()),
        T.StructField("records", T.LongType()),
    ]
)


def read_deliveries(spark: SparkSession, target: str, schema: T.StructType = DEDUPLICATED_SCHEMA) -> DataFrame:
    """The deliveries that `store_deliveries` keeps, with their day."""
    return read_or_empty(spark, target, T.StructType(schema.fields + [DAY]))


def read_deduplicated(spark: SparkSession, target: str) -> DataFrame:
    return read_deliveries(spark, target).select(*DEDUPLICATED_SCHEMA.fieldNames())


def hourly_volume(deliveries: DataFrame) -> DataFrame:
    """Per one-hour tumbling window (aligned to UTC hours): distinct deliveries and record ids."""
    counts = deliveries.groupBy(F.window("fetched_at", "1 hour").alias("w")).agg(
        F.count_distinct("delta_id").alias("deltas"), F.count_distinct("cve_id").alias("records")
    )
    return counts.select(F.col("w.start").alias("window_start"), "deltas", "records")


def delta_hourly_volume(
    spark: SparkSession,
    source_folder: str,
    target: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly arrival counts kept current as the change feed streams in.

    Each batch appends its first deliveries to `target/deliveries`, then
    recounts only the days the batch touched and replaces those day
    partitions of `target/hourly`.  A late row simply recounts its day.
    """
    deliveries_path = f"{target}/deliveries"
    hourly_path = f"{target}/hourly"
    stream = file_stream(spark, source_folder, DELTA_SCHEMA, glob, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store_deliveries(batch, deliveries_path, DEDUPLICATED_SCHEMA, _with_id)
        days = batch.select(utc_day(F.col("fetched_at")).alias("day")).distinct()
        touched = read_deliveries(spark, deliveries_path).join(days, "day", "left_semi")
        counts = hourly_volume(touched).withColumn("day", utc_day(F.col("window_start")))
        overwrite_partitions(counts, hourly_path, ["day"])

    run_to_completion(stream.writeStream.foreachBatch(each_batch), checkpoint)
    hourly = read_or_empty(spark, hourly_path, T.StructType(HOURLY_SCHEMA.fields + [DAY]))
    return hourly.select(*HOURLY_SCHEMA.fieldNames())


class VersionStore:
    """Current version of every record: a snapshot, and the changes since.

    Each stored row is a record's current version (VERSION_COLUMNS) with its
    derived silver row and affected entries (PAYLOAD_COLUMNS).  The core and
    affected_products tables are projections of it, so they can never
    disagree with the versions.

    A batch of changes goes to a folder of its own, so applying it parses only
    the incoming documents and never touches stored ones; a batch that runs
    again replaces its own folder.  `compact` folds the changes into a new
    snapshot.  Snapshots are numbered, each with its changes beside it; the
    last complete one counts, so a stop while one is written changes nothing.
    Because the choice of current version is a max, applying the same
    versions twice, or in another order, gives the same table.  Seeding and
    compacting must not run at the same time as other writes.
    """

    def __init__(self, spark: SparkSession, root: str, year: int = 2024):
        self.spark = spark
        self.root = root
        self.year = year
        no_deltas = spark.createDataFrame([], DELTA_SCHEMA)
        self.schema = current_versions(delta_versions(no_deltas, payload=True)).schema

    def _folder(self, number: int) -> str:
        return f"{self.root}/{number:06d}"

    def _current(self) -> int:
        """Number of the last complete snapshot; 0 before the first."""
        fs, path = hadoop_path(self.spark, self.root)
        names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
        complete = (int(n) for n in names if location_exists(self.spark, f"{self.root}/{n}/snapshot/_SUCCESS"))
        return max(complete, default=0)

    def _write_snapshot(self, records: DataFrame) -> None:
        records.write.mode("overwrite").parquet(f"{self._folder(self._current() + 1)}/snapshot")

    def _read(self, path: str) -> DataFrame:
        if not location_exists(self.spark, path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", True).parquet(path)

    def seed(self, feed: DataFrame) -> None:
        """Start the store from an export (replaces any earlier content)."""
        self._write_snapshot(current_versions(export_versions(feed, payload=True)))

    def apply(self, deltas: DataFrame, batch: str | None = None) -> None:
        """Upsert the versions carried by change-feed rows; `batch` names them for a repeated run."""
        incoming = current_versions(delta_versions(deltas, payload=True))
        incoming.write.mode("overwrite").parquet(f"{self._folder(self._current())}/changes/{batch or uuid.uuid4().hex}")

    def compact(self) -> None:
        """Fold all changes into a new snapshot, which makes later reads cheaper."""
        self._write_snapshot(self.records())

    def records(self) -> DataFrame:
        """All current versions; only records with changes are compared and shuffled whole."""
        folder = self._folder(self._current())
        snapshot, changes = self._read(f"{folder}/snapshot"), self._read(f"{folder}/changes")
        changed = changes.select("cve_id").distinct()
        touched = apply_versions(snapshot.join(changed, "cve_id", "left_semi"), changes)
        return snapshot.join(changed, "cve_id", "left_anti").unionByName(touched)

    def versions(self) -> DataFrame:
        return self.records().select(*VERSION_COLUMNS)

    def core(self) -> DataFrame:
        return core_from_payload(self.records(), self.year)

    def affected(self) -> DataFrame:
        return affected_from_payload(self.records(), self.year)


def apply_change_feed(
    spark: SparkSession,
    store: VersionStore,
    source_folder: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Stream the change feed into a VersionStore until the available files are done."""
    stream = file_stream(spark, source_folder, DELTA_SCHEMA, glob, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, stream_batch_name(spark, checkpoint, batch_id))

    run_to_completion(stream.writeStream.foreachBatch(each_batch), checkpoint)
