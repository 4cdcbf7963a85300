"""Credentials in texts: certain ones by their format, weak candidates only where parts of a credential meet.

A credential has several parts: an identifier (access key id, user or client name), a secret
and an endpoint that takes them.  Assigned secrets, access key ids and long hexadecimal
strings are reported wherever they stand.  Identifiers, opaque strings and endpoints are
common in harmless text, so each is reported only when a complementary part lies in the same
scope, a stretch of characters around it.  Parts that overlap are one string, such as the path
of a link, and never complement each other: the first of them stands for it.  The interval join sweeps over the parts of a text
in order of place and carries the nearest part of each role from both sides, so its rows stay
as many as the parts.

Column functions only; no Python runs in tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.llm.spans import matches, placed
from chainlake.llm.text import stored

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
CERTAIN = ("assign", "access", "hex")
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "opaque": "secret", "login": "identifier", "endpoint": "endpoint"}


def _candidates(text: Column) -> Column:
    login = r"""(?i)(?<![a-z])(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
    return F.concat(
        matches(text, "assign", ASSIGNED), matches(text, "access", "AKIA[A-Z0-9]+", "AKIA"), matches(text, "hex", "[0-9a-f]{24,}"),
        matches(text, "endpoint", r"""[A-Za-z][A-Za-z0-9+.-]{1,15}://[^\s"'<>]+""", "://"), matches(text, "login", login),
        matches(text, "opaque", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+_-]{0,64}[0-9])(?=[0-9a-z+_-]{0,64}[A-Z])[A-Za-z0-9+_-]{20,}={0,2}"))


def credential_spans(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     scope: int = 200) -> DataFrame:
    """One row per row of ``docs``: ``doc_id`` and ``spans`` (``kind``, ``start``, ``end`` in characters, end exclusive), by start.

    A weak candidate needs a part of another role at most ``scope`` characters away and is
    left out where it overlaps a certain span.  Null and empty texts have no spans.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    rows = stored(spark, docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("at"), _candidates(text).alias("found")),
                  "credential-candidates")
    parts = placed(rows.where(F.size("found") > 0).select("at", F.explode("found").alias("m")).select("at", "m.*"))
    value = F.regexp_extract("match", ASSIGNED, 2)
    parts = parts.where(~(((F.col("kind") == "assign") & (F.length(value) < 6)) | ((F.col("kind") == "access") & (F.length("match") < 20))))
    sure, role = F.col("kind").isin(*CERTAIN), F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])[F.col("kind")]
    order = Window.partitionBy("at").orderBy("start", F.desc("end"), "kind")
    inside = F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)) > F.col("start"), F.lit(False))
    parts = parts.withColumn("inside", inside).where(sure | ~F.col("inside"))
    earlier, later = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(1, Window.unboundedFollowing)
    near = F.lit(False)
    for other in ("identifier", "secret", "endpoint"):
        there = F.col("role") == other
        close = ((F.col("start") - F.max(F.when(there, F.col("end"))).over(earlier) <= scope)
                 | (F.min(F.when(there, F.col("start"))).over(later) - F.col("end") <= scope))
        near = near | ((F.col("role") != other) & F.coalesce(close, F.lit(False)))
    covered = ((F.max(F.when(sure, F.col("end"))).over(earlier) > F.col("start"))
               | (F.min(F.when(sure, F.col("start"))).over(later) < F.col("end")))
    linked = parts.withColumn("role", role).withColumn("near", near).withColumn("covered", F.coalesce(covered, F.lit(False)))
    kept = linked.where(sure | (F.col("near") & ~F.col("covered")))
    rank = F.array_position(F.array(*[F.lit(k) for k in ROLES]), F.col("kind")).cast("int")
    spans = kept.groupBy("at").agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans"))
    return rows.select("at", "doc_id").join(spans, "at", "left").select("doc_id", F.transform(
        F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
