"""Landed tables as files: CSV copies of raw tables and partition-range backfills.

Both jobs write partitioned outputs with dynamic partition overwrite, so rerunning them
replaces the same partitions and touches nothing else.  Their returned rows are counted
from what was actually written, read back from the output folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.timestamps import consensus_ns
from chainlake.functions.tokens import HEDERA_PARTITION_SIZE
from chainlake.plans import hedera
from chainlake.sources.sinks import (CSV_READ_OPTIONS, PARTITION_COLUMN, empty_stale_partitions, stored_files,
                                     write_csv_partitions, write_partitions)

REPORT_SCHEMA = "table_name string, partition_start bigint, rows bigint"


def _written_counts(spark: SparkSession, name: str, path: str, fmt: str, partitions: DataFrame) -> DataFrame:
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_READ_OPTIONS)
    written = reader.load(path).select(F.col(PARTITION_COLUMN).cast("bigint").alias(PARTITION_COLUMN))
    counts = written.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))
    return (counts.join(partitions, PARTITION_COLUMN, "left_semi")
            .select(F.lit(name).alias("table_name"), PARTITION_COLUMN, "rows"))


def raw_csv_export(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write each landed table as CSV per partition (nested values as JSON text).

    ``tables`` maps a table name to its landed rows, each with ``partition_start``.
    Returns one row per table and partition written, with the data rows in the file.
    """
    reports = []
    for name, df in tables.items():
        path = f"{out_root.rstrip('/')}/{name}"
        write_csv_partitions(df, path)
        written = df.select(PARTITION_COLUMN).distinct()
        reports.append(_written_counts(spark, name, path, "csv", written))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def _restrict_blocks(blocks: DataFrame, first_partition: int | None, last_partition: int | None) -> DataFrame:
    b = blocks
    if first_partition is not None:
        b = b.where(F.col("number") >= F.lit(first_partition))
    if last_partition is not None:
        b = b.where(F.col("number") <= F.lit(last_partition + HEDERA_PARTITION_SIZE - 1))
    return b


def hedera_detail_tables(landed_txns: DataFrame, token_versions: DataFrame, contract_versions: DataFrame,
                         slot_writes: DataFrame, responses: DataFrame, earlier_ids: DataFrame) -> dict[str, DataFrame]:
    """Every Hedera detail table for the given landed transactions, keyed by their partition.

    The landed transactions are the probes of every lookup, so the details cover exactly
    their partitions; version histories are read whole, since an as-of match may reach back
    before the range.  A call trace belongs to the first partition of its transaction id, so
    ids in ``earlier_ids`` (``transaction_id`` of transactions before the range) have theirs elsewhere.
    """
    part_of_ts = landed_txns.select("consensus_timestamp", PARTITION_COLUMN)
    part_of_id = landed_txns.groupBy("transaction_id").agg(F.min(PARTITION_COLUMN).alias(PARTITION_COLUMN))
    part_of_id = part_of_id.join(earlier_ids, "transaction_id", "left_anti")
    t = landed_txns.select(*hedera.TRANSACTION_COLUMNS)

    def by_ts(df: DataFrame, ts: str = "consensus_timestamp") -> DataFrame:
        return df.join(part_of_ts.withColumnRenamed("consensus_timestamp", ts), ts, "inner")

    return {
        "messages": by_ts(hedera.message_ingest(t, responses)),
        "tokens": by_ts(hedera.token_snapshot_ingest(t, token_versions)),
        "contracts": by_ts(hedera.contract_snapshot_ingest(t, contract_versions)),
        "contract_states": by_ts(hedera.contract_state_ingest(t, slot_writes)),
        "contract_results": by_ts(hedera.contract_result_ingest(t, responses), "timestamp"),
        "contract_actions": hedera.contract_action_ingest(t, responses).join(part_of_id, "transaction_id", "inner"),
        "state_proofs": by_ts(hedera.state_proof_ingest(t, responses)),
    }


def chain_partition_backfill(spark: SparkSession, blocks: DataFrame, txns: DataFrame, token_versions: DataFrame,
                             contract_versions: DataFrame, slot_writes: DataFrame, responses: DataFrame,
                             out_root: str, first_partition: int, last_partition: int) -> DataFrame:
    """Re-ingest block partitions ``first_partition..last_partition`` into every landed table.

    Only those partitions of each table are replaced; running it twice gives the same
    tables.  Returns one row per table and partition rewritten, with its row count.
    """
    if first_partition % HEDERA_PARTITION_SIZE or last_partition % HEDERA_PARTITION_SIZE:
        raise ValueError("partitions start at multiples of 3600")
    chosen = spark.range(first_partition, last_partition + 1, HEDERA_PARTITION_SIZE).select(
        F.col("id").alias(PARTITION_COLUMN))
    root = out_root.rstrip("/")
    b = _restrict_blocks(blocks, first_partition, last_partition)
    names = ["blocks", "transactions", "messages", "tokens", "contracts", "contract_states", "contract_results",
             "contract_actions", "state_proofs"]
    before = {name: stored_files(spark, f"{root}/{name}", chosen) for name in names}

    def write(name: str, df: DataFrame) -> None:
        write_partitions(df, f"{root}/{name}")
        empty_stale_partitions(spark, f"{root}/{name}", chosen, before[name])

    write("blocks", hedera.block_ingest(b))
    # only transactions inside the range's time span reach the de-duplication shuffle
    span = hedera.distinct_blocks(b).agg(F.min("from_ns").alias("lo"), F.max("to_ns").alias("hi")).first()
    in_span = txns.where(consensus_ns("consensus_timestamp").between(span["lo"], span["hi"]))
    write("transactions", hedera.transaction_ingest(in_span, b))
    # the details read the landed transactions back: the interval join runs once, not per table
    landed = (spark.read.parquet(f"{root}/transactions")
              .where(F.col(PARTITION_COLUMN).between(first_partition, last_partition)))
    # ids that an earlier partition holds too; a transaction in no block has no partition
    earlier = txns.where(consensus_ns("consensus_timestamp") < span["lo"]).join(landed.select("transaction_id").distinct(), "transaction_id", "left_semi")
    earlier_ids = hedera.in_blocks(earlier, blocks.where(F.col("number") < first_partition), ["transaction_id"]).select("transaction_id").distinct()
    details = hedera_detail_tables(landed, token_versions, contract_versions, slot_writes, responses, earlier_ids)
    reports = []
    for name in names:
        path = f"{root}/{name}"
        if name in details:
            write(name, details[name])
        try:
            reports.append(_written_counts(spark, name, path, "parquet", chosen))
        except Exception as e:  # a table with no rows in the range writes no folder
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                continue
            raise
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
