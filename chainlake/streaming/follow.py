"""Structured Streaming followers that land chain partitions as raw rows arrive.

Each raw table is read as a file stream.  Every micro-batch is first landed as-is, in
folders keyed by a coarse landing key (the chain partition, or a consensus time slot for
Hedera transactions) and by its batch id: a replayed batch overwrites its own folders, so
a restart never lands a row twice, and an emission reads only the landing keys it needs.
Then the follower emits partitions:

* a partition is emitted once its last height is at least one partition below the
  greatest height seen, i.e. the chain has moved a whole partition past it;
* a partition that receives rows after it was emitted is emitted again, merged;
* when the input ends, every remaining partition is emitted.

Emitting runs the batch ingest jobs on the landed rows of the chosen partitions and
replaces exactly those partitions of the output tables (dynamic partition overwrite), so
emitting twice gives the same tables.

What the follower must remember is one row per partition: its greatest height, its time span
and whether it was emitted.  These rows are stored after every batch and read once at the
start, so a micro-batch looks at its own rows and at the landing folders of the partitions it
emits, never at the history before them.  Progress lives in the streaming checkpoints, the
landing folders and this state, all below one root folder.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.timestamps import consensus_ns, whole_seconds
from chainlake.functions.tokens import (HEDERA_ORIGIN, HEDERA_PARTITION_SIZE, STELLAR_ORIGIN,
                                        STELLAR_PARTITION_SIZE, partition_start)
from chainlake.plans import hedera, stellar
from chainlake.sources.sinks import write_partitions


def stream_glob(path: str) -> str:
    """A glob naming exactly one landed table, usable by the file stream source for a file or a folder."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


STATE_SCHEMA = "partition_start bigint, top bigint, first bigint, last bigint, emitted boolean"
FOLDERS_BY_NAME = 500    # up to this many landing folders are opened by name, without listing the others


@dataclass
class Partition:
    """Greatest height landed, earliest and latest landing key of its other rows, and whether it was emitted."""
    top: int
    first: int | None = None
    last: int | None = None
    emitted: bool = False


def merged_ranges(ranges: Iterable[tuple[int, int]], step: int) -> list[tuple[int, int]]:
    """Inclusive ranges of keys ``step`` apart, with overlapping and adjoining ones joined."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + step:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


class ChainFollower:
    """Generic follower: subclasses say how heights, partitions and emission work."""

    size: int
    origin: int
    head_source: str

    def __init__(self, spark: SparkSession, sources: dict[str, str], root: str,
                 max_files_per_trigger: int | None = None, landing_seconds: int = 3600):
        self.spark = spark
        self.landing_seconds = landing_seconds
        self.sources = sources
        self.root = root.rstrip("/")
        self.max_files = max_files_per_trigger
        self._lock = threading.Lock()
        self._version, self.state = self._stored_state()

    # ------------------------------------------------------------------ paths and state

    def landing(self, name: str) -> str:
        return f"{self.root}/landing/{name}"

    def output(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def _read(self, path: str, **options: str) -> DataFrame | None:
        try:
            return self.spark.read.options(**options).parquet(path)
        except AnalysisException as e:
            if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _stored_state(self) -> tuple[int, dict[int, Partition]]:
        """The newest stored version of the state; each version is one file, so it is whole or absent."""
        found = self._read(f"{self.root}/state")
        if found is None:
            return 0, {}
        version = found.agg(F.max("version")).first()[0]
        rows = found.where(F.col("version") == version).drop("version").collect()
        return version, {r["partition_start"]: Partition(r["top"], r["first"], r["last"], r["emitted"]) for r in rows}

    def _store_state(self) -> None:
        self._version += 1
        rows = [(p, s.top, s.first, s.last, s.emitted) for p, s in self.state.items()]
        self.spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{self.root}/state/version={self._version}")

    def landed(self, name: str, ranges: list[tuple[int, int]]) -> DataFrame | None:
        """Landed rows of one source whose landing keys lie in ``ranges``; only their folders are read."""
        key, _, step = self.landing_key(name)
        base = self.landing(name)
        if sum((last - first) // step + 1 for first, last in ranges) <= FOLDERS_BY_NAME:
            keys = ",".join(str(k) for first, last in ranges for k in range(first, last + 1, step))
            d = self._read(f"{base}/{key}={{{keys}}}", basePath=base)
        else:
            d = self._read(base)
            d = None if d is None else d.where(reduce(or_, [F.col(key).between(first, last) for first, last in ranges]))
        return None if d is None else d.drop("batch_id", key)

    # ------------------------------------------------------------------ per chain

    def landing_key(self, name: str) -> tuple[str, Column, int]:
        """The column that the landing area of one source is partitioned by, its value, and the step between values."""
        raise NotImplementedError

    def heads(self, batch: DataFrame) -> DataFrame:
        """``partition_start``, ``top``, ``first`` and ``last`` (see :class:`Partition`) of a batch of the head source."""
        raise NotImplementedError

    def touched(self, batch: DataFrame) -> set[int]:
        """Known partitions that a batch of the other source may belong to."""
        raise NotImplementedError

    def emit(self, partitions: list[int]) -> None:
        """Rebuild the output tables' rows of ``partitions`` from the landed data."""
        raise NotImplementedError

    # ------------------------------------------------------------------ driving the streams

    def landing_key(self, name: str) -> tuple[str, Column]:
        """Column the landing area of one source is partitioned by, so emissions can prune it."""
        raise NotImplementedError

    def _on_batch(self, name: str) -> Callable[[DataFrame, int], None]:
        def handle(batch: DataFrame, batch_id: int) -> None:
            key, value, _ = self.landing_key(name)
            # a replayed batch overwrites exactly its own (key, batch) folders
            # clustered by key first: few files per landing folder and batch, not one per task
            (batch.withColumn(key, value).withColumn("batch_id", F.lit(batch_id)).hint("rebalance", key)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(key, "batch_id").parquet(self.landing(name)))
            with self._lock:
                touched = self._learn(batch) if name == self.head_source else self.touched(batch)
                self._advance(touched, final=False)
                self._store_state()
        return handle

    def _learn(self, batch: DataFrame) -> set[int]:
        """Take a batch of the head source into the state; learning it twice changes nothing."""
        touched = set()
        for r in self.heads(batch).where("partition_start is not null").collect():
            known = self.state.setdefault(r["partition_start"], Partition(r["top"], r["first"], r["last"]))
            known.top = max(known.top, r["top"])
            if r["first"] is not None:
                known.first = r["first"] if known.first is None else min(known.first, r["first"])
                known.last = r["last"] if known.last is None else max(known.last, r["last"])
            touched.add(r["partition_start"])
        return touched

    def _advance(self, touched: set[int], final: bool) -> None:
        top = max((s.top for s in self.state.values()), default=0)
        ready = {p for p, s in self.state.items() if final or p + self.size - 1 <= top - self.size}
        todo = sorted(p for p in self.state if (p in ready and not self.state[p].emitted) or (p in touched and self.state[p].emitted))
        if todo:
            self.emit(todo)
        for p in todo:
            self.state[p].emitted = True

    def run(self) -> None:
        """Process everything available now (resuming from the checkpoints), then emit the rest."""
        queries = []
        for name, path in self.sources.items():
            schema = self.spark.read.parquet(path).schema
            reader = self.spark.readStream.schema(schema)
            if self.max_files:
                reader = reader.option("maxFilesPerTrigger", self.max_files)
            stream = reader.parquet(stream_glob(path))
            q = (stream.writeStream.foreachBatch(self._on_batch(name))
                 .option("checkpointLocation", f"{self.root}/checkpoints/{name}")
                 .trigger(availableNow=True).start())
            queries.append(q)
        for q in queries:
            q.awaitTermination()
        with self._lock:
            self._advance(set(), final=True)
            self._store_state()

    def _partition_ranges(self, partitions: list[int]) -> list[tuple[int, int]]:
        return merged_ranges([(p, p) for p in partitions], self.size)


class HederaFollower(ChainFollower):
    """Follows landed Hedera blocks and transactions; emits blocks and transactions tables.

    Blocks land by partition and transactions by consensus time slot (``landing_seconds``,
    one hour by default: about the span of a 3,600-block partition), so rebuilding a
    partition reads only its blocks and the slots its time span covers.
    """

    size, origin, head_source = HEDERA_PARTITION_SIZE, HEDERA_ORIGIN, "blocks"

    def landing_key(self, name: str) -> tuple[str, Column, int]:
        if name == "blocks":
            return "landing_partition", partition_start("number", self.size, self.origin), self.size
        return "landing_slot", self._slot("consensus_timestamp"), 1

    def _slot(self, time: str) -> Column:
        return F.floor(whole_seconds(consensus_ns(time)) / self.landing_seconds).cast("bigint")

    def heads(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy(partition_start("number", self.size, self.origin).alias("partition_start")).agg(
            F.max("number").alias("top"), F.min(self._slot("timestamp_from")).alias("first"), F.max(self._slot("timestamp_to")).alias("last"))

    def touched(self, batch: DataFrame) -> set[int]:
        # partitions whose time span meets the batch's; emitting one that got no row changes nothing
        slots = batch.agg(F.min(self._slot("consensus_timestamp")), F.max(self._slot("consensus_timestamp"))).first()
        return set() if slots[0] is None else {
            p for p, s in self.state.items() if s.first is not None and s.first <= slots[1] and slots[0] <= s.last}

    def emit(self, partitions: list[int]) -> None:
        blocks = self.landed("blocks", self._partition_ranges(partitions))
        write_partitions(hedera.block_ingest(blocks), self.output("blocks"))
        slots = [(s.first, s.last) for s in map(self.state.get, partitions) if s.first is not None]
        txns = self.landed("transactions", merged_ranges(slots, 1)) if slots else None
        if txns is not None:
            write_partitions(hedera.transaction_ingest(txns, blocks), self.output("transactions"))

    def transactions(self) -> DataFrame:
        return self.spark.read.parquet(self.output("transactions"))


class StellarFollower(ChainFollower):
    """Follows landed Stellar ledgers and list pages; emits ledgers and transactions tables."""

    size, origin, head_source = STELLAR_PARTITION_SIZE, STELLAR_ORIGIN, "ledgers"

    def landing_key(self, name: str) -> tuple[str, Column, int]:
        col = "sequence" if name == "ledgers" else "ledger"
        return "landing_partition", partition_start(col, self.size, self.origin), self.size

    def heads(self, batch: DataFrame) -> DataFrame:
        none = F.lit(None).cast("bigint")
        return (batch.groupBy(partition_start("sequence", self.size, self.origin).alias("partition_start"))
                .agg(F.max("sequence").alias("top")).withColumns({"first": none, "last": none}))

    def touched(self, batch: DataFrame) -> set[int]:
        found = batch.select(partition_start("ledger", self.size, self.origin)).distinct().collect()
        return {r[0] for r in found} & set(self.state)

    def emit(self, partitions: list[int]) -> None:
        ranges = self._partition_ranges(partitions)
        ledgers = self.landed("ledgers", ranges)
        write_partitions(stellar.ledger_ingest(ledgers), self.output("ledgers"))
        pages = self.landed("pages", ranges)
        if pages is not None:
            write_partitions(stellar.transaction_ingest(ledgers, pages), self.output("transactions"))

    def transactions(self) -> DataFrame:
        return self.spark.read.parquet(self.output("transactions"))


HEDERA_FOLLOW_COLUMNS = ["consensus_timestamp", "transaction_id", "name", "result", "entity_id", "charged_tx_fee",
                         "consensus_ns", "block_number", "partition_start"]
STELLAR_FOLLOW_COLUMNS = ["id", "ledger", "successful", "source_account", "fee_charged", "operation_count", "token",
                          "partition_start"]


def hedera_chain_follow(spark: SparkSession, blocks_path: str, txns_path: str, root: str,
                        max_files_per_trigger: int | None = None, landing_seconds: int = 3600) -> DataFrame:
    f = HederaFollower(spark, {"blocks": blocks_path, "transactions": txns_path}, root, max_files_per_trigger,
                       landing_seconds)
    f.run()
    return f.transactions().select(*HEDERA_FOLLOW_COLUMNS)


def stellar_chain_follow(spark: SparkSession, ledgers_path: str, pages_path: str, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    f = StellarFollower(spark, {"ledgers": ledgers_path, "pages": pages_path}, root, max_files_per_trigger)
    f.run()
    return f.transactions().select(*STELLAR_FOLLOW_COLUMNS)
