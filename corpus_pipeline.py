"""Prepare a text corpus for training, in five stages.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last one writes token files and returns their
index.  ``run`` writes every stage's result to the shared folder and reads it
again, so a lost executor never sets the work back by more than one stage.  A
new call starts from the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vulnspark.llm.decontamination import remove_leaks
from vulnspark.llm.mixing import mix
from vulnspark.llm.quality_rules import keep_good
from vulnspark.llm.similar_documents import keep_one_of_each_group
from vulnspark.llm.token_files import default_tokenizer, tokenize
from vulnspark.sources.workspace import fresh_location

BATCH_ROWS = 1000
SHINGLE_WORDS, SIMILAR = 5, (80, 100)
"""Documents that share four fifths of their runs of five words are near copies."""


def send_few_texts(spark: SparkSession) -> None:
    """Let Spark hand at most ``BATCH_ROWS`` texts at a time to Python.

    Every core holds a batch in the JVM and one in Python, and texts are long.
    A lower setting of the session stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= BATCH_ROWS:
        spark.conf.set(name, str(BATCH_ROWS))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    send_few_texts(spark)
    return keep_good(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    send_few_texts(spark)
    return keep_one_of_each_group(docs, SHINGLE_WORDS, SIMILAR)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    send_few_texts(spark)
    return remove_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents until each source has its target size."""
    send_few_texts(spark)
    return mix(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files and return the index of these files."""
    send_few_texts(spark)
    return tokenize(spark, docs, default_tokenizer())


STAGES = [
    ("quality rules", apply_quality_rules),
    ("n-gram Jaccard join", drop_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_sources),
    ("token-ID / binary output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        location = fresh_location(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(location)
        docs = spark.read.parquet(location)
    return docs
