"""Landed raw tables.

Every table is stored as Parquet under one folder, one dataset per table name.  Reads go
through ``spark.read.parquet`` so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table by name from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))
