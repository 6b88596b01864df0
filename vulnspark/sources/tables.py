"""Table reads and writes by path or by catalog name.

The table format is a parameter (parquet by default; any format Spark can
load, such as delta, when its library is on the classpath).  Timestamps are
written as INT64 microseconds so that parquet min/max statistics on them are
usable for pruning.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FORMAT = "parquet"


@contextmanager
def _micros_timestamps(spark: SparkSession):
    key = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def path_sink(
    df: DataFrame,
    path: str,
    fmt: str = DEFAULT_FORMAT,
    partitions: int | None = None,
    partition_by: list[str] | None = None,
    options: dict[str, str] | None = None,
) -> None:
    """Replace the table at `path` with df.

    `partitions` fixes the number of output files with a round-robin
    repartition; leave it None to keep the plan's own partitioning (adaptive
    execution then sizes the final stage).
    """
    out = df.repartition(partitions) if partitions else df
    writer = out.write.format(fmt).mode("overwrite").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with _micros_timestamps(df.sparkSession):
        writer.save(path)


def path_scan(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return spark.read.format(fmt).load(path)


def table_sink(df: DataFrame, name: str, fmt: str = DEFAULT_FORMAT, path: str | None = None) -> None:
    """Create the schema if needed and replace the named table.

    With `path` the table is external at that location; otherwise managed.
    """
    spark = df.sparkSession
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    writer = df.write.format(fmt).mode("overwrite")
    if path:
        writer = writer.option("path", path)
    with _micros_timestamps(spark):
        writer.saveAsTable(name)


def _quote_properties(properties: dict[str, str]) -> str:
    def q(v: str) -> str:
        return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"

    return ", ".join(f"{q(k)} = {q(v)}" for k, v in properties.items())


def table_from_path(
    spark: SparkSession,
    path: str,
    name: str,
    fmt: str = DEFAULT_FORMAT,
    properties: dict[str, str] | None = None,
    schema_location: str | None = None,
) -> DataFrame:
    """Register the files at `path` as catalog table `name`, replacing any earlier one.

    The table points at the existing files (no second copy of the data).
    Registering twice gives the same table.
    """
    if "." in name:
        database = name.rsplit(".", 1)[0]
        where = f" LOCATION '{schema_location}'" if schema_location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {database}{where}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    props = f" TBLPROPERTIES ({_quote_properties(properties)})" if properties else ""
    spark.sql(f"CREATE TABLE {name} USING {fmt} LOCATION '{path}'{props}")
    return spark.table(name)


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def sql_over_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Expose df to SQL as temporary view `name` and run `query` over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)


def file_profile(df: DataFrame) -> DataFrame:
    """Rows, data files and bytes of a file-based table, computed on the executors."""
    files = df.select(F.col("_metadata.file_path").alias("f"), F.col("_metadata.file_size").alias("b"))
    per_file = files.groupBy("f").agg(F.count(F.lit(1)).alias("rows"), F.first("b").alias("bytes"))
    return per_file.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("files"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
    )


def table_inventory(spark: SparkSession, database: str) -> DataFrame:
    """One row per table in `database`: table, columns, rows, files, bytes.

    The table list comes from the catalog (a handful of names); each table's
    counts are an aggregate over its file metadata, and the per-table rows
    are unioned.
    """
    names = sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    parts = []
    for name in names:
        table = spark.table(f"{database}.{name}")
        profile = file_profile(table).select(
            F.lit(name).alias("table"), F.lit(len(table.columns)).cast("int").alias("columns"), "rows", "files", "bytes"
        )
        parts.append(profile)
    if not parts:
        return spark.createDataFrame([], "table string, columns int, rows bigint, files bigint, bytes bigint")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
