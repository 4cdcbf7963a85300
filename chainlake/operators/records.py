"""Nested API records: flattening, unnesting list envelopes, exploding child lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace struct columns by their leaves, named ``parent<sep>child``; arrays stay whole."""
    def leaves(schema: StructType, prefix: list[str]) -> list[Column]:
        out = []
        for f in schema.fields:
            path = prefix + [f.name]
            if isinstance(f.dataType, StructType):
                out.extend(leaves(f.dataType, path))
            else:
                out.append(F.col(".".join(f"`{p}`" for p in path)).alias(sep.join(path)))
        return out
    return df.select(*leaves(df.schema, []))


def explode_nested(df: DataFrame, array_col: Column | str, parents: Sequence[str],
                   index_name: str | None = None, element: str = "_e") -> DataFrame:
    """One row per element of an array column with the chosen parent columns.

    Null and empty arrays give no rows.  With ``index_name`` the 0-based position is kept.
    The element is returned as struct column ``element`` for the caller to project.
    """
    arr = F.col(array_col) if isinstance(array_col, str) else array_col
    if index_name:
        return df.select(*parents, F.posexplode(arr).alias(index_name, element))
    return df.select(*parents, F.explode(arr).alias(element))


def distinct_copies(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows once each, for tables whose repeated keys are exact copies.

    Projecting first means only the needed columns are shuffled, and ``distinct`` plans a
    hash aggregation keyed by those columns.  ``dropDuplicates(key)`` would instead carry
    every other column through ``first()``, which Spark can only aggregate by sorting.
    """
    return (df.select(*columns) if columns else df).distinct()


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name; columns missing from a batch become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
