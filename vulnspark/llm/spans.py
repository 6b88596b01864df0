"""Arrays of found spans: structs with kind, start and end (in characters, end exclusive)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Summarise ``doc_id, spans``: counts and a checksum of the given kinds, and all spans as text."""
    names = F.transform("spans", lambda s: s["kind"])
    counts = ((F.size("spans") - F.size(F.array_remove(names, kind))).cast("bigint").alias(f"n_{kind}") for kind in kinds)
    listed = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *counts, F.sha2(as_text(listed), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
