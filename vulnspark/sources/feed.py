"""Reading the raw feed, and staging it as JSON lines.

The feed is a table with one JSON document per row in `json_data`.  Parsing
straight from that column (`from_json` with the declared schema) is the
normal path.  Staging the documents as text lines and reading them back with
schema inference is kept for callers that want an inferred schema; it costs
a full copy and an extra pass, and documents spread over several lines come
back as corrupt lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vulnspark.functions.documents import parse_whole, whole_object
from vulnspark.sources.workspace import ensure_checkpoint_dir, fresh_location, remove_own_folder

DOCUMENT_COLUMN = "json_data"
STAGING_PURPOSE = "json-lines-staging"


class FeedSchemaError(ValueError):
    """The source has no string column holding the documents."""


def require_document_column(df: DataFrame, column: str = DOCUMENT_COLUMN) -> DataFrame:
    """df projected to its document column; raises when that column is missing or not a string."""
    field = next((f for f in df.schema.fields if f.name == column), None)
    if field is None:
        raise FeedSchemaError(f"source has no column {column!r}; columns are {df.columns}")
    if not isinstance(field.dataType, T.StringType):
        raise FeedSchemaError(f"column {column!r} must be a string, found {field.dataType.simpleString()}")
    return df.select(column)


def feed_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw feed at `path`, checked and projected to json_data."""
    return require_document_column(spark.read.format(fmt).load(path))


def stage_json_text(feed: DataFrame, path: str) -> DataFrame:
    """Write every document as text (one value plus a line break), replacing `path`.

    Returns the folder read back as lines (`line`).
    """
    require_document_column(feed).write.mode("overwrite").text(path)
    return feed.sparkSession.read.text(path).withColumnRenamed("value", "line")


def json_lines_scan(
    spark: SparkSession, path: str, sampling_ratio: float = 1.0, schema: T.StructType | None = None
) -> DataFrame:
    """Staged lines parsed as JSON with an inferred schema.

    One row per non-blank line: cve_id (cveMetadata.cveId as given) and
    `corrupt`, true when the line is not one complete JSON object.  The
    schema is inferred by Spark's JSON reader (optionally from a sample);
    each line is then parsed on its own against it, so a line holding an
    array or a fragment of a multi-line document is one corrupt row.  Fields
    absent from every document read as null instead of failing the read.
    With `schema` the inference pass is skipped.
    """
    inferred = schema or _inferred_schema(spark, path, sampling_ratio)
    wanted = T.StructType([f for f in inferred.fields if f.name == "cveMetadata"])
    text = F.col("value")
    lines = spark.read.text(path).where(text.rlike(r"\S")).select(parse_whole(text, wanted).alias("parsed"))
    objects = lines.select(whole_object(F.col("parsed")).alias("p"))
    cve_id = _field_or_null(wanted, ["cveMetadata", "cveId"], "p")
    return objects.select(cve_id.alias("cve_id"), F.col("p").isNull().alias("corrupt"))


def _inferred_schema(spark: SparkSession, path: str, sampling_ratio: float) -> T.StructType:
    """The schema of JSON lines; keys that differ only by case are fields of their own."""
    setting = "spark.sql.caseSensitive"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        return spark.read.option("samplingRatio", sampling_ratio).json(path).schema
    finally:
        spark.conf.set(setting, before)


def _field_or_null(schema: T.StructType, path: list[str], prefix: str):
    """A nested field as text; null where no document has it.

    An object that other documents give as plain text is inferred, and read, as its JSON text.
    """
    dtype = schema
    for depth, name in enumerate(path):
        if depth and isinstance(dtype, T.StringType):
            return F.get_json_object(".".join([prefix] + path[:depth]), ".".join(["$"] + path[depth:]))
        if not isinstance(dtype, T.StructType) or name not in dtype.fieldNames():
            return F.lit(None).cast("string")
        dtype = dtype[name].dataType
    return F.col(".".join([prefix] + path)).cast("string")


def stage_and_scan(feed: DataFrame) -> DataFrame:
    """Stage the documents, read them as JSON lines, keep the result, remove the staging.

    The staging folder is a new folder that this call creates under the
    shared checkpoint folder and deletes once the result is checkpointed.
    """
    spark = feed.sparkSession
    ensure_checkpoint_dir(spark)
    staging = fresh_location(spark, STAGING_PURPOSE)
    stage_json_text(feed, staging)
    scanned = json_lines_scan(spark, staging).checkpoint(eager=True)
    remove_own_folder(spark, staging)
    return scanned
