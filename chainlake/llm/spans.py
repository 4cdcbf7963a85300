"""Places of regular expressions in texts, with column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTEXT = 24


def matches(text: Column, kind: str, pattern: str, needs: str | None = None) -> Column:
    """All leftmost non-overlapping matches: ``kind``, ``number`` (from 0), ``match``, the length of the ``gap``
    since the previous one, and some characters ``before`` and ``after``.

    Texts without the substring ``needs`` are not searched.  The text between matches is split
    off only where there are any.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    if needs:
        found = F.when(F.contains(text, F.lit(needs)), found)
    gaps = F.split(text, pattern)
    zipped = F.when(F.size(found) > 0, F.arrays_zip(found.alias("match"), gaps.alias("gap"), F.slice(gaps, F.lit(2), F.size(gaps)).alias("next")))
    listed = F.transform(zipped, lambda z, i: F.struct(
        F.lit(kind).alias("kind"), i.alias("number"), z["match"].alias("match"), F.length(z["gap"]).alias("gap"),
        F.right(z["gap"], F.lit(CONTEXT)).alias("before"), F.left(z["next"], F.lit(CONTEXT)).alias("after")))
    return F.coalesce(F.filter(listed, lambda x: x["match"].isNotNull()), F.array())


def placed(found: DataFrame) -> DataFrame:
    """Adds ``start`` and ``end`` (characters, end exclusive) to the matches of each ``at`` and ``kind``."""
    so_far = Window.partitionBy("at", "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("match")).over(so_far)
    return found.withColumn("end", end).withColumn("start", F.col("end") - F.length("match"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
