"""The text of web pages, also of broken ones."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from vulnspark.llm.url_filter import page_text, page_verdicts


def texts(spark, pages):
    return [r[0].split() for r in spark.createDataFrame([(p,) for p in pages], "html string").select(page_text(F.col("html"))).collect()]


def test_scripts_comments_and_tags_go(spark):
    page = "<!DOCTYPE html><p class='a>b'>One</p><script>if (a < b) x</script > two <!-- <b>no</b> --><STYLE>p {}</STYLE>three 1 < 2"
    assert texts(spark, [page, "a<br", "a <!-- b", "a <script> b", "", "plain"]) == [
        ["b'>One", "two", "three", "1", "<", "2"], ["a"], ["a"], ["a"], [], ["plain"],
    ]


def test_broken_pages_are_read_once(spark):
    began = time.time()
    assert len(texts(spark, ["<" * 1_000_000, "<a " * 300_000, "<!-- " * 300_000, "<script>" * 200_000, "< " * 500_000])) == 5
    assert time.time() - began < 30


def test_odd_pages(spark, scratch):
    rows = [(1, "http://a.com/x", "<p>x</p>", "y")] * 2 + [(1, None, None, None), (None, "no url", "", "y")]
    schema = "page_id long, url string, html string, host string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/pages.parquet")
    found = page_verdicts(spark, scratch).collect()
    assert sorted((r.page_id or 0, r.host, r.path) for r in found) == [(0, "", ""), (1, "", ""), (1, "a.com", "/x"), (1, "a.com", "/x")]
    assert {r.verdict for r in found} <= {"allow", "block"}
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/empty/pages.parquet")
    assert page_verdicts(spark, f"{scratch}/empty").collect() == []
