"""Declarative data-quality rules that return their violations as rows.

All row-level rules of one table run in a single pass: each row yields an array of the
rules it breaks, which is exploded.  Only the uniqueness rule needs its own aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["check", "column_name", "key", "value"]


def _violation(check: str, column: str, key: Column, value: Column) -> Column:
    return F.struct(F.lit(check).alias("check"), F.lit(column).alias("column_name"),
                    key.alias("key"), value.cast("string").alias("value"))


def row_violations(df: DataFrame, key: str, not_null: Iterable[str] = (),
                   accepted_values: Mapping[str, Sequence[str]] | None = None,
                   min_value: Mapping[str, float] | None = None,
                   max_value: Mapping[str, float] | None = None,
                   min_inclusive: bool = True) -> DataFrame:
    """Violations of not-null, accepted-value and range rules, one row each.

    ``accepted_values`` lets nulls pass; range rules ignore nulls (the not-null rule
    reports those).  The output key column keeps the name and type of ``key``.
    """
    k = F.col(key)
    rules: list[Column] = []
    for c in not_null:
        rules.append(F.when(F.col(c).isNull(), _violation("not_null", c, k, F.lit(None))))
    for c, values in (accepted_values or {}).items():
        rules.append(F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(values)),
                            _violation("accepted_values", c, k, F.col(c))))
    for c, lo in (min_value or {}).items():
        broken = F.col(c) < F.lit(lo) if min_inclusive else F.col(c) <= F.lit(lo)
        rules.append(F.when(broken, _violation("min_value", c, k, F.col(c))))
    for c, hi in (max_value or {}).items():
        rules.append(F.when(F.col(c) > F.lit(hi), _violation("max_value", c, k, F.col(c))))
    if not rules:
        raise ValueError("no rules given")
    found = F.filter(F.array(*rules), lambda v: v.isNotNull())
    return (df.select(F.explode(found).alias("v"))
            .select(F.col("v.check").alias("check"), F.col("v.column_name").alias("column_name"),
                    F.col("v.key").alias(key), F.col("v.value").alias("value")))


def unique_violations(df: DataFrame, key: str) -> DataFrame:
    """Non-null key values on more than one row, with the row count as text."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
            .select(F.lit("unique").alias("check"), F.lit(key).alias("column_name"),
                    F.col(key), F.col("count").cast("string").alias("value")))


def run_checks(df: DataFrame, key: str, unique: bool = True, **rules) -> DataFrame:
    """All violations of a table: uniqueness of ``key`` plus the row-level ``rules``."""
    out = row_violations(df, key, **rules)
    if unique:
        out = unique_violations(df, key).unionByName(out)
    return out
