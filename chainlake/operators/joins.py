"""Interval and as-of joins as compositions of equi joins, aggregations and windows.

Spark plans a pure range condition as a nested-loop join, and has no as-of join.  Both
operators here turn time into an equi-join key by cutting it into buckets of a chosen
width, so every shuffle is keyed, every window partition is bounded by one bucket of one
key, and a key that holds a large share of all rows is spread over many buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _bucket(ts: Column, width: int) -> Column:
    return F.floor(ts / F.lit(width)).cast("bigint")


LEVEL_BITS = 4                  # a level's buckets are 16 times as wide as those of the level below
BROADCAST_INTERVALS = 20_000    # long intervals up to this number are sent to all tasks


def interval_join(points: DataFrame, point_ts: str, intervals: DataFrame, lo: str, hi: str,
                  width: int | None = None) -> DataFrame:
    """Attach to each point the interval with ``lo <= point_ts <= hi`` (both ends inclusive).

    Each interval is listed under every bucket it overlaps and each point under its own
    bucket, then the two are equi-joined on the bucket with the exact range test as a
    residual.  Buckets are ``width`` wide, by default about the median interval length.
    Intervals over 16 times as long have wider buckets of their own, in levels, so one very
    long interval neither widens the buckets of the others nor is listed often; being few,
    they are sent to the tasks that hold the points.  Interval lengths are counted first, in
    one small aggregation.  A point inside several intervals matches each.
    """
    bits = F.ceil(F.log2(F.col(hi) - F.col(lo) + 1)).cast("int")
    counts = sorted((r[0], r[1]) for r in intervals.groupBy(bits).count().collect() if r[0] is not None)
    seen, half, median = 0, sum(n for _, n in counts) / 2, 0
    for size, n in counts:
        seen += n
        if seen >= half:
            median = size
            break
    base = width or 1 << median
    levels: dict[int, list[tuple[int, int]]] = {}
    for size, n in counts:
        levels.setdefault(max(0, (size - base.bit_length()) // LEVEL_BITS), []).append((size, n))
    joined = None
    for level, sizes in (levels or {0: [(0, 0)]}).items():
        wide = base << LEVEL_BITS * level
        iv = intervals if len(levels) < 2 else intervals.where(bits.isin([size for size, _ in sizes]))
        iv = iv.withColumn("_bucket", F.explode(F.sequence(_bucket(F.col(lo), wide), _bucket(F.col(hi), wide))))
        if level and sum(n for _, n in sizes) <= BROADCAST_INTERVALS:
            iv = F.broadcast(iv)
        pt = points.withColumn("_bucket", _bucket(F.col(point_ts), wide))
        part = pt.join(iv, "_bucket").where(F.col(point_ts).between(F.col(lo), F.col(hi))).drop("_bucket")
        joined = part if joined is None else joined.unionByName(part)
    return joined


def asof_join(probes: DataFrame, probe_ts: str, versions: DataFrame, version_ts: str,
              keys: Sequence[str], payload: Sequence[str], width: int,
              out: str = "version") -> DataFrame:
    """For every probe, the latest version of the same key whose time is at or before it.

    ``probes`` and ``versions`` share the ``keys`` columns; ``probe_ts``/``version_ts`` are
    exact ``long`` times (nanoseconds).  Versions that agree in keys and time are copies.  The
    result is ``probes`` plus one struct column ``out`` holding ``version_ts`` and the
    ``payload`` columns of the matching version, or null when the key has no version yet.  A
    version at exactly the probe time matches.

    Plan: first only the matching version's time is found, with time cut into buckets of
    ``width``.  (1) The last version of every (key, bucket) is found by aggregation.  (2) A
    window over those per-bucket summaries, partitioned by key, carries the latest time from
    earlier buckets into every bucket that has probes -- its size is the number of buckets,
    not of rows.  (3) Inside each (key, bucket), the greatest time up to each probe is taken.
    Then the payload, which can be long, is attached by key and time, so it is shuffled once.
    Its fields stay together: a null in the newest version is never filled from an older one.
    """
    keys = list(keys)
    v = versions.select(*keys, F.col(version_ts).alias("_v")).withColumn("_b", _bucket(F.col("_v"), width))
    p = probes.withColumn("_b", _bucket(F.col(probe_ts), width))
    none = F.lit(None).cast("bigint")

    # (1) latest version per (key, bucket)
    per_bucket = v.groupBy(*keys, "_b").agg(F.max("_v").alias("_v"))
    # (2) version in force at the start of every bucket holding probes
    marks = (p.select(*keys, "_b").distinct().select(*keys, "_b", none.alias("_v"), F.lit(0).alias("_k"))
             .unionByName(per_bucket.withColumn("_k", F.lit(1))))
    before = Window.partitionBy(*keys).orderBy("_b", "_k").rowsBetween(Window.unboundedPreceding, -1)
    carried = marks.withColumn("_v", F.max("_v").over(before)).where((F.col("_k") == 0) & F.col("_v").isNotNull())
    # (3) resolve inside each bucket: carried-in first, then versions before probes at equal time
    rows = (p.withColumns({"_t": F.col(probe_ts), "_v": none, "_k": F.lit(2)})
            .unionByName(v.withColumns({"_t": F.col("_v"), "_k": F.lit(1)}), allowMissingColumns=True)
            .unionByName(carried.withColumns({"_t": none, "_k": F.lit(0)}), allowMissingColumns=True))
    w = (Window.partitionBy(*keys, "_b").orderBy(F.col("_t").asc_nulls_first(), "_k")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    resolved = rows.withColumn("_v", F.max("_v").over(w)).where(F.col("_k") == 2).drop("_b", "_t", "_k")
    found = (versions.groupBy(*keys, F.col(version_ts).alias("_v"))
             .agg(F.any_value(F.struct(version_ts, *payload)).alias(out)))
    return resolved.join(found, [*keys, "_v"], "left").select(*probes.columns, out)
