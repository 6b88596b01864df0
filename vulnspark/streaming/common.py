"""Shared pieces of the streaming jobs.

All streaming jobs here follow one pattern: a file stream source, a
`foreachBatch` sink, and a write step that is idempotent, so a micro-batch
replayed after a crash (Structured Streaming replays the last uncommitted
batch) leaves the same tables as a single run:

* appends drop rows whose key the target already holds (anti-join), and
* replacements recompute whole partitions from stored data and overwrite
  exactly those partitions (dynamic partition overwrite).

Progress lives in the query's checkpoint folder; the deduplication state
lives in the target table itself, so it never grows a separate state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from vulnspark.functions.dates import utc_date
from vulnspark.sources.workspace import hadoop_path, location_exists

FEED_SCHEMA = T.StructType([T.StructField("json_data", T.StringType())])
DELTA_SCHEMA = T.StructType(
    [
        T.StructField("delta_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("change_type", T.StringType()),
        T.StructField("json_data", T.StringType()),
    ]
)


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A stream over the files of `folder` (optionally only names matching `glob`)."""
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def stream_source(spark: SparkSession, table_path: str) -> tuple[str, str | None]:
    """(folder, glob) to stream a table that is either one parquet file or a folder of them."""
    fs, path = hadoop_path(spark, table_path)
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return table_path, None
    return table_path.rsplit("/", 1)[0], table_path.rsplit("/", 1)[1]


def read_or_empty(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The parquet table at target, or an empty one when no batch has written it yet.

    The schema is given, not read from a file: a stop during the first write,
    or batches without rows, leave a folder without any.
    """
    if location_exists(spark, target):
        return spark.read.schema(schema).parquet(target)
    return spark.createDataFrame([], schema)


def utc_day(ts: Column) -> Column:
    return utc_date(ts)


def new_rows(batch: DataFrame, target: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The rows of batch whose keys are not in target yet; `schema` is that of the target.

    The target is probed with a semi-join against the batch's own keys, so
    adaptive execution can broadcast the (bounded) batch side and scan the
    target's key columns without shuffling them; when the partition columns
    are among the keys, only the target partitions the batch touches are
    read (dynamic partition pruning).  A target that does not exist yet holds
    no keys, so the first load is neither looked up nor shuffled for it.
    """
    if not location_exists(batch.sparkSession, target):
        return batch
    held = read_or_empty(batch.sparkSession, target, schema).select(*keys)
    present = held.join(batch.select(*keys).distinct(), keys, "left_semi")
    return batch.join(present, keys, "left_anti")


def append_new(
    batch: DataFrame,
    target: str,
    keys: list[str],
    schema: T.StructType,
    partition_by: list[str] | None = None,
    finish: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Append the `new_rows` of batch to target; `finish` turns them into rows of target."""
    writer = finish(new_rows(batch, target, keys, schema)).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)


def stream_batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a micro-batch that stays the same when the batch runs again after a stop."""
    return f"{spark.read.json(f'{checkpoint}/metadata').first()['id']}-{batch_id}"


def overwrite_partitions(df: DataFrame, target: str, partition_by: list[str], mode: str = "dynamic") -> None:
    """Replace the partitions of target that df holds rows for (all of them with mode="static").

    Rows are rebalanced on the partition columns first, so a partition
    directory is written by few tasks as few files; adaptive execution splits
    a partition that is much larger than the rest (a skewed bucket) over
    several tasks instead of one.
    """
    (
        df.hint("rebalance", *partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*partition_by)
        .parquet(target)
    )


def run_to_completion(query_writer, checkpoint: str, available_now: bool = True):
    """Start a foreachBatch stream with its checkpoint, process what is there, stop."""
    writer = query_writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    query.awaitTermination()
    return query
