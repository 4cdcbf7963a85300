"""Sharding by fixed virtual slots.

Records hash into a fixed number of slots, and a map says which shard owns each slot.  The
bytes of each slot are added up over all records; rebalancing edits the map, moving as few
slots as bring the shards' sizes together, and stores it as a new version.  A record's shard
follows from its slot and the map alone, so readers of an older version find every record
where that version put it.
"""

from __future__ import annotations

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.llm.text import stored

SLOTS = 16_384


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end, so that no record is free; null counts as empty."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def virtual_slot(key: Column, text: Column) -> Column:
    """The slot of a record, by its key; records without a key spread by their text."""
    return F.pmod(F.xxhash64(F.coalesce(key.cast("string"), text, F.lit(""))), F.lit(SLOTS)).cast("int")


def even_map(shards: int) -> np.ndarray:
    """The owner of each slot before anything is known about sizes."""
    return np.arange(SLOTS) % shards


def rebalanced(owners: np.ndarray, sizes: np.ndarray, shards: int, tolerance: float = 0.0005) -> np.ndarray:
    """``owners`` with slots moved until the fullest and emptiest of ``shards`` differ by at most
    ``tolerance`` of the mean, or no single move brings them closer.

    Slots of shards that no longer exist go to the emptiest ones, largest first.  A new shard
    starts empty and draws slots from the fullest ones.
    """
    owners = owners.copy()
    lost = np.flatnonzero(owners >= shards)
    load = np.bincount(owners[owners < shards], sizes[owners < shards], shards).astype(np.int64)
    for slot in lost[np.argsort(-sizes[lost], kind="stable")]:
        owners[slot] = load.argmin()
        load[owners[slot]] += sizes[slot]
    while True:
        full, empty = load.argmax(), load.argmin()
        gap = load[full] - load[empty]
        held = np.flatnonzero((owners == full) & (sizes > 0) & (sizes < gap))
        if gap <= tolerance * load.mean() or not len(held):
            return owners
        slot = held[np.abs(2 * sizes[held] - gap).argmin()]
        owners[slot] = empty
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]


def stored_versions(spark: SparkSession, maps: str) -> dict[int, bool]:
    """Versions of the slot map below ``maps``, and whether each names the owner of every slot."""
    try:
        found = spark.read.parquet(maps).groupBy("version").count().collect()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return {}
        raise
    return {r["version"]: r["count"] == SLOTS for r in found}


def load_map(spark: SparkSession, maps: str, version: int) -> np.ndarray:
    """The owner of each slot in a stored version."""
    rows = spark.read.parquet(f"{maps}/version={version}").orderBy("slot").collect()
    return np.array([r["shard"] for r in rows], np.int64)


def save_map(spark: SparkSession, maps: str, version: int, owners: np.ndarray) -> None:
    """Store a version of the map; a version that exists is never replaced."""
    rows = spark.createDataFrame([(s, int(o)) for s, o in enumerate(owners)], "slot int, shard int")
    rows.coalesce(1).write.parquet(f"{maps}/version={version}")


def rebalance(spark: SparkSession, maps: str, sizes: np.ndarray, shards: int) -> int:
    """Edit the newest map below ``maps`` for the slots' ``sizes`` and return its version.

    The first version deals the slots evenly.  A map that needs no edit keeps its version; one
    that a lost writer left incomplete is passed over.
    """
    versions = stored_versions(spark, maps)
    last = max(versions, default=-1)
    version = max((v for v, whole in versions.items() if whole), default=None)
    if version is None:
        version = last = last + 1
        save_map(spark, maps, version, even_map(shards))
    owners = load_map(spark, maps, version)
    edited = rebalanced(owners, sizes, shards)
    if (edited != owners).any():
        version = last + 1
        save_map(spark, maps, version, edited)
    return version


def sharded(spark: SparkSession, docs: DataFrame, shards: int, maps: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of ``key``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``, ``place`` (from 0 in each shard) and
    ``version`` (of the map), one for each row of ``docs``.

    Shards come out near equal in bytes.  The map below the folder ``maps`` is edited first.
    Copies of a text under different keys are separate records, so no group of them fills a
    shard; rows that share a key share a slot.  Texts are read once and not shuffled.  Places
    are counted within slots, after the rows of the shard's earlier slots, so no task sorts a
    whole shard.
    """
    given = F.col(f"`{text}`")
    rows = stored(spark, docs.select(F.col(f"`{key}`").alias("key"), text_bytes(given).alias("size"),
                                     F.crc32(F.coalesce(given, F.lit(""))).alias("text_crc32"),
                                     virtual_slot(F.col(f"`{key}`"), given).alias("virtual_slot")), "record-sizes")
    sizes, counts = np.zeros(SLOTS, np.int64), np.zeros(SLOTS, np.int64)
    for slot, size, count in rows.groupBy("virtual_slot").agg(F.sum("size"), F.count("*")).collect():
        sizes[slot], counts[slot] = size, count
    version = rebalance(spark, maps, sizes, shards)
    owners = load_map(spark, maps, version)
    begun = np.zeros(SLOTS, np.int64)
    for shard in range(shards):
        held = np.flatnonzero(owners == shard)
        begun[held] = np.cumsum(counts[held]) - counts[held]
    table = spark.createDataFrame([(s, int(owners[s]), int(begun[s])) for s in np.flatnonzero(counts).tolist()],
                                  "virtual_slot int, shard int, begun long")
    inside = Window.partitionBy("virtual_slot").orderBy("key", "text_crc32", "size")
    return (rows.withColumn("inside", F.row_number().over(inside)).join(F.broadcast(table), "virtual_slot")
            .select("key", "size", "text_crc32", "virtual_slot", "shard", (F.col("begun") + F.col("inside") - 1).alias("place"),
                    F.lit(version).alias("version")))
