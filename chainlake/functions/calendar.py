"""Gap-free calendars built from data bounds, without driver round trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spine_from_bounds(bounds: DataFrame, start: Column, end: Column, name: str = "date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, evaluated on the (one-row) ``bounds`` frame.

    Reversed or null bounds give no rows instead of an error.  Other columns of ``bounds``
    are carried along, so callers can keep flags such as the requested window.
    """
    days = F.when(start <= end, F.sequence(start, end, F.expr("interval 1 day"))).otherwise(
        F.array().cast("array<date>"))
    return bounds.select("*", F.explode(days).alias(name))


def fill_calendar(daily: DataFrame, values: list[str], name: str = "date") -> DataFrame:
    """Every day from the first to the last ``name`` of a per-day table, gaps with null ``values``.

    Each row expands to the days up to the next row's day, so the per-day table is read
    once.  The window holds one row per day with data: small, hence unpartitioned.
    """
    w = Window.orderBy(name)
    nxt = F.lead(name).over(w)
    spans = daily.withColumn("_next", nxt)
    days = F.sequence(F.col(name), F.coalesce(F.date_sub("_next", 1), F.col(name)))
    out = spans.select(F.explode(days).alias("_day"), *[F.col(c) for c in [name, *values]])
    return out.select(F.col("_day").alias(name),
                      *(F.when(F.col("_day") == F.col(name), F.col(v)).alias(v) for v in values))


def date_spine(spark, start: str, end: str, name: str = "date") -> DataFrame:
    """One row per day between two literal ISO dates, inclusive."""
    one = spark.range(1).select(F.to_date(F.lit(start)).alias("_s"), F.to_date(F.lit(end)).alias("_e"))
    return spine_from_bounds(one, F.col("_s"), F.col("_e"), name).select(name)
