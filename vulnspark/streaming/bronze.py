"""Bronze built incrementally from the raw export read as a stream.

Each micro-batch parses its documents, keeps the year's records with an id,
keeps per id the row that comes first in table order (file, then row
position), drops ids bronze already holds, and appends.  Replaying a batch
after a crash appends nothing twice, and ids seen in an earlier batch are
never written again, so stopping and restarting gives the same table as one
uninterrupted run.  The row minimum of the batch gate does not apply here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnspark.operators.bronze import DEFAULT_YEAR, bronze_from_parsed, parse_feed
from vulnspark.schema import BRONZE_COLUMNS
from vulnspark.sources.workspace import location_exists
from vulnspark.streaming.common import FEED_SCHEMA, append_new, file_stream, read_or_empty, run_to_completion

ORDER = "__order"

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("cve_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("date_published", T.TimestampType()),
        T.StructField("json_data", T.StringType()),
    ]
)


def first_rows_per_id(bronze: DataFrame) -> DataFrame:
    """Per cve_id the row earliest in table order: a min aggregate, no global sort."""
    ranked = bronze.select("cve_id", F.struct(ORDER, *BRONZE_COLUMNS).alias("__r"))
    first = ranked.groupBy("cve_id").agg(F.min("__r").alias("__r"))
    return first.select(*[F.col(f"__r.{c}").alias(c) for c in BRONZE_COLUMNS])


def bronze_stream_ingest(
    spark: SparkSession,
    source_folder: str,
    target: str,
    checkpoint: str,
    year: int = DEFAULT_YEAR,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the stream over the files available now; return the bronze table."""
    stream = file_stream(spark, source_folder, FEED_SCHEMA, glob, max_files_per_trigger).select(
        "json_data",
        F.struct(
            F.col("_metadata.file_modification_time").alias("modified"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ).alias(ORDER),
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = bronze_from_parsed(parse_feed(batch, keep=(ORDER,)), year, keep=(ORDER,))
        first = first_rows_per_id(rows.where(F.col("cve_id").isNotNull()))
        if location_exists(spark, target):
            # Read twice: for the ids to look up, and for what is then appended.
            first.persist()
        try:
            append_new(first, target, ["cve_id"], BRONZE_SCHEMA)
        finally:
            first.unpersist()

    run_to_completion(stream.writeStream.foreachBatch(each_batch), checkpoint)
    return read_or_empty(spark, target, BRONZE_SCHEMA).select(*BRONZE_COLUMNS)
