"""Chain partitioning: the stored head, ranges still to ingest, and per-partition manifests.

Hedera history is cut into runs of 3,600 blocks from block 0 and Stellar into runs of 720
ledgers from ledger 2.  The newest partition is only ingested once the chain is a whole
partition past its end (the "safe end"), so a partition is never landed half-full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.functions.tokens import (HEDERA_ORIGIN, HEDERA_PARTITION_SIZE, STELLAR_ORIGIN,
                                        STELLAR_PARTITION_SIZE, partition_start)
from chainlake.operators.records import distinct_copies

CHAINS = {"hedera": (HEDERA_ORIGIN, HEDERA_PARTITION_SIZE), "stellar": (STELLAR_ORIGIN, STELLAR_PARTITION_SIZE)}


def _heights(blocks: DataFrame, ledgers: DataFrame) -> dict[str, DataFrame]:
    return {"hedera": blocks.select(F.col("number").alias("height")),
            "stellar": ledgers.select(F.col("sequence").alias("height"))}


def _last_complete_start(safe_end: Column, origin: int, size: int) -> Column:
    k = F.floor((safe_end - F.lit(origin) + 1) / F.lit(size)) - 1
    return F.when(k >= 0, (F.lit(origin) + k * F.lit(size)).cast("bigint"))


def _head(heights: DataFrame, chain: str) -> DataFrame:
    origin, size = CHAINS[chain]
    safe_end = F.col("head") - F.lit(size)
    return (heights.agg(F.max("height").cast("bigint").alias("head"))
            .select(F.lit(chain).alias("chain"), "head", F.lit(size).cast("bigint").alias("partition_size"),
                    safe_end.cast("bigint").alias("safe_end"),
                    _last_complete_start(safe_end, origin, size).alias("last_complete_start")))


def chain_head(blocks: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Latest stored height per chain, the safe end one partition behind it, and the last full range."""
    h = _heights(blocks, ledgers)
    return _head(h["hedera"], "hedera").unionByName(_head(h["stellar"], "stellar"))


def ranges(heights: DataFrame, chain: str) -> DataFrame:
    """One chain's ranges from its origin through the safe end, from a table of stored ``height`` values."""
    origin, size = CHAINS[chain]
    head = _head(heights, chain)
    starts = F.when(F.col("last_complete_start").isNotNull(),
                    F.sequence(F.lit(origin).cast("bigint"), F.col("last_complete_start"),
                               F.lit(size).cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
    cut = head.select("chain", F.explode(starts).alias("partition_start"))
    stored = (heights.where(F.col("height").isNotNull())
              .groupBy(partition_start("height", size, origin).alias("partition_start"))
              .agg(F.count_distinct("height").alias("stored")))
    return (cut.join(stored, "partition_start", "left")
            .select("chain", "partition_start", (F.col("partition_start") + F.lit(size - 1)).alias("partition_end"),
                    F.coalesce(F.col("stored"), F.lit(0)).cast("bigint").alias("stored")))


def block_partitions(blocks: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Every range from the origin through the safe end, with the number of heights stored in it."""
    h = _heights(blocks, ledgers)
    return ranges(h["hedera"], "hedera").unionByName(ranges(h["stellar"], "stellar"))


def ledger_partition_manifest(blocks: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Per stored partition: first/last height and time, row count and expected count."""
    def manifest(df: DataFrame, chain: str, height: str, first_time: str, last_time: str) -> DataFrame:
        origin, size = CHAINS[chain]
        columns = list(dict.fromkeys([height, first_time, last_time]))
        d = distinct_copies(df, columns).where(F.col(height).isNotNull())
        return (d.groupBy(partition_start(height, size, origin).alias("partition_start")).agg(
            F.min(height).alias("first_height"), F.max(height).alias("last_height"),
            F.count(F.lit(1)).alias("row_count"),
            F.min_by(first_time, height).alias("first_time"), F.max_by(last_time, height).alias("last_time"))
            .select(F.lit(chain).alias("chain"), "partition_start", "first_height", "last_height", "row_count",
                    F.lit(size).cast("bigint").alias("expected_count"), "first_time", "last_time"))

    return (manifest(blocks, "hedera", "number", "timestamp_from", "timestamp_to")
            .unionByName(manifest(ledgers, "stellar", "sequence", "closed_at", "closed_at")))
