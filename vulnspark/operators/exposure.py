"""Which releases of a product are affected by how many vulnerabilities.

Records give the versions they affect as single releases or as ranges, whose
status may change on the way.  Joining every range with every release it
covers would multiply the rows, so ranges are turned into steps instead: +1
where a record begins to affect a product, -1 where it stops.  A release is
then affected by the sum of the steps up to it.

Steps are added up per product and release before they are put in order, so
one task holds at most the distinct releases of a product, however many records
name it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vulnspark.functions.releases import is_release, just_after, release_key, release_text

AFFECTED = "affected"
PRODUCT = ["vendor", "product"]


def _release(text: Column) -> Column:
    """Struct of the sortable key and the plain text of a release; null for null."""
    plain = release_text(text)
    return F.when(text.isNotNull(), F.struct(release_key(plain).alias("key"), plain.alias("release")))


def release_ranges(affected: DataFrame) -> DataFrame:
    """The elements of the versions lists that speak of releases only.

    Columns: cve_id, vendor, product, status, `start`, `below` and `last`
    (releases, null without such a bound) and `changes` (release and status).
    Elements of source revisions, without a version, or with anything but a
    release in a version field are left out.
    """
    named = affected.where(F.col("vendor").isNotNull() & F.col("product").isNotNull())
    elements = named.select("cve_id", *PRODUCT, F.explode("versions").alias("v"))
    points = F.coalesce(F.transform("v.changes", lambda c: c["at"]), F.array())
    fields = F.concat(F.array("v.version", "v.lessThan", "v.lessThanOrEqual"), points)
    numbered = (
        F.col("v.version").isNotNull()
        & ~F.col("v.versionType").eqNullSafe("git")
        & F.forall(fields, lambda f: f.isNull() | is_release(f))
    )
    changes = F.filter(F.coalesce("v.changes", F.expr("array()")), lambda c: c["at"].isNotNull())
    return elements.where(numbered).select(
        "cve_id",
        *PRODUCT,
        F.col("v.status").alias("status"),
        _release(F.col("v.version")).alias("start"),
        _release(F.col("v.lessThan")).alias("below"),
        _release(F.col("v.lessThanOrEqual")).alias("last"),
        F.transform(changes, lambda c: F.struct(_release(c["at"]).alias("at"), c["status"].alias("status"))).alias("changes"),
    )


def affected_spans(ranges: DataFrame) -> DataFrame:
    """cve_id, vendor, product, and the bounds `low` (included) and `high` (excluded) of affected releases.

    A range ends below `below`; without it, after `last`; without both, it is
    its first release alone.  From each change on its status holds; of several
    at one release the last listed.
    """
    start = F.col("start.key")
    end = F.coalesce("below.key", just_after(F.col("last.key")), just_after(start))
    # Changes at or before the start take effect there, the highest of them in the end.
    turns = F.transform(
        "changes",
        lambda c, i: F.struct(
            F.greatest(c["at"]["key"], start).alias("low"), c["at"]["key"].alias("at"), i.alias("place"), c["status"].alias("status")
        ),
    )
    first = F.struct(start.alias("low"), F.lit("").alias("at"), F.lit(-1).alias("place"), F.col("status"))
    turned = ranges.select("cve_id", *PRODUCT, F.array_sort(F.concat(F.array(first), turns)).alias("turns"), end.alias("end"))
    spans = F.transform(
        "turns",
        lambda t, i: F.struct(
            t["low"].alias("low"),
            F.least(F.coalesce(F.get("turns", i + 1)["low"], F.col("end")), F.col("end")).alias("high"),
            t["status"].alias("status"),
        ),
    )
    listed = turned.select("cve_id", *PRODUCT, F.inline(spans))
    return listed.where((F.col("status") == AFFECTED) & (F.col("low") < F.col("high"))).drop("status")


def release_exposure(affected: DataFrame) -> DataFrame:
    """For every release that a product's version lists name, the records that affect it (0 if none)."""
    # Both the releases and the counts read the ranges, so the documents are parsed for them once.
    ranges = release_ranges(affected).checkpoint()
    named = F.concat(F.array("start", "below", "last"), F.transform("changes", lambda c: c["at"]))
    releases = ranges.select(*PRODUCT, F.explode(F.array_distinct(named)).alias("r")).where(F.col("r").isNotNull())
    releases = releases.select(*PRODUCT, "r.key", "r.release", F.lit(0).cast("long").alias("step"))

    # Within a record, overlapping ranges count once: each adds what lies above all before it.
    spans = affected_spans(ranges).where(F.col("cve_id").isNotNull()).distinct()
    before = Window.partitionBy("cve_id", *PRODUCT).orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    fresh = spans.withColumn("low", F.greatest("low", F.max("high").over(before))).where("low < high")
    bounds = F.array(
        F.struct(F.col("low").alias("key"), F.lit(1).cast("long").alias("step")),
        F.struct(F.col("high").alias("key"), F.lit(-1).cast("long").alias("step")),
    )
    steps = fresh.select(*PRODUCT, F.inline(bounds)).withColumn("release", F.lit(None).cast("string"))

    summed = releases.unionByName(steps).groupBy(*PRODUCT, "key").agg(F.max("release").alias("release"), F.sum("step").alias("step"))
    so_far = Window.partitionBy(*PRODUCT).orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    counted = summed.withColumn("cve_count", F.sum("step").over(so_far))
    return counted.where(F.col("release").isNotNull()).select(*PRODUCT, "release", "cve_count")
