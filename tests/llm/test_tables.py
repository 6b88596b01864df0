"""Joins whose rows may mostly share one key."""

from pyspark.sql import functions as F

from vulnspark.llm.tables import join_totals


def test_rows_of_frequent_and_rare_keys_are_joined_once(spark):
    keys = [0] * 3_000 + [1] * 4 + list(range(2, 1_500))
    rows = spark.createDataFrame([(key, place) for place, key in enumerate(keys)], "key bigint, place bigint")
    totals = rows.groupBy("key").agg(F.max("place").alias("last"), F.count("*").alias("held"))
    found = join_totals(rows, totals, "key", len(keys))
    last = {key: place for place, key in enumerate(keys)}
    assert found.columns == ["key", "place", "last"]
    assert sorted(tuple(row) for row in found.collect()) == sorted((key, place, last[key]) for place, key in enumerate(keys))


def test_tables_without_rows_join_to_none(spark):
    rows = spark.createDataFrame([], "key bigint, place bigint")
    totals = rows.groupBy("key").agg(F.count("*").alias("held"))
    assert join_totals(rows, totals, "key", 0).count() == 0
