"""Partitioned Parquet and CSV sinks with idempotent reruns.

Tables are partitioned by the first height of their chain partition.  Writes use dynamic
partition overwrite: a rerun replaces exactly the partitions present in the new data and
leaves every other partition untouched, so reprocessing a range never duplicates rows.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

PARTITION_COLUMN = "partition_start"


def write_partitions(df: DataFrame, path: str, partition_col: str = PARTITION_COLUMN,
                     max_records_per_file: int = 5_000_000) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_col``, replacing only those partitions.

    Rows are clustered by partition with a ``rebalance`` hint: each partition is written by
    few tasks, and adaptive execution splits an oversized partition over several tasks and
    merges small ones, so an hour-long chain partition never lands on one writer.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(partition_col).parquet(path))


def stored_files(spark: SparkSession, path: str, chosen: DataFrame, partition_col: str = PARTITION_COLUMN) -> dict[int, str]:
    """The name of one file of each ``chosen`` partition that the table holds; empty for an absent table."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return {}
        raise
    found = (table.groupBy(F.col(partition_col).cast("bigint").alias(partition_col)).agg(F.max("_metadata.file_name"))
             .join(chosen, partition_col, "left_semi"))
    return dict(map(tuple, found.collect()))


def empty_stale_partitions(spark: SparkSession, path: str, chosen: DataFrame, before: dict[int, str],
                           partition_col: str = PARTITION_COLUMN) -> None:
    """Overwrite with no rows those ``chosen`` partitions that a rewrite left as they were.

    A dynamic overwrite does not touch a partition that has no rows any more.  ``before`` is
    :func:`stored_files` from before the rewrite.  Every write names its files anew, so a
    partition that still has the same one is stale.
    """
    for partition, name in (stored_files(spark, path, chosen, partition_col) if before else {}).items():
        if before.get(partition) == name:
            (spark.read.parquet(path).drop(partition_col).limit(0).write.mode("overwrite").option("partitionOverwriteMode", "static")
             .parquet(f"{path}/{partition_col}={partition}"))


def nested_as_json(df: DataFrame) -> DataFrame:
    """Turn struct, array and map columns into compact JSON text; other columns stay."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (StructType, ArrayType, MapType)):
            cols.append(F.to_json(F.col(f"`{f.name}`")).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


# Quotes are doubled, as CSV readers in general expect; a null is an empty field, an empty text is "".
CSV_OPTIONS = {"header": "true", "escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_WRITE_OPTIONS = {**CSV_OPTIONS, "nullValue": "", "emptyValue": '""'}
CSV_READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\u0001", "emptyValue": ""}


def write_csv_partitions(df: DataFrame, path: str, partition_col: str = PARTITION_COLUMN) -> None:
    """Write ``df`` as CSV with a header per partition; nested values become JSON text."""
    flat = nested_as_json(df)
    (flat.hint("rebalance", partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").options(**CSV_WRITE_OPTIONS)
     .partitionBy(partition_col).csv(path))


def read_csv_partitions(spark, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_csv_partitions` with the flat (JSON-text) schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
