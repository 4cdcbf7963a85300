"""Incremental refresh of the daily XRP tables as raw rows land.

Rows arrive in loads (rows whose ``loaded_at`` falls in one window).  A run applies all loads
that are not finished yet in one pass:

1. the high-water mark of a load is the latest date stored before it: that of the daily
   table, or a later one from an earlier load of the same pass;
2. rows dated on or after ``mark - lookback_days`` are kept (all rows when the target is
   empty) and merged into the parsed staging table, which is partitioned by month and load
   so a refresh opens only the months it recomputes;
3. the first-seen lookup gains the accounts it lacks, and an earlier late row lowers a recent
   entry; the lookup lies in buckets by account, of which only those of the pass are read;
4. every day from the first load's cutoff on is recomputed, and exactly those dates are
   overwritten, carrying the escrow balance from the last stored day before the cutoff.

The mark is recorded before a pass writes anything.  A pass repeated after a failure reuses
it and leaves out what its own first attempt stored, so it gives the same tables wherever the
first attempt stopped.  State lives in folders below one root, and a small manifest records
finished loads so a restarted run resumes after the last one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.functions.amounts import sum_in_units
from chainlake.functions.timestamps import utc_date
from chainlake.session import work_root
from chainlake.plans.xrp import (ESCROW_CLOSES, ESCROW_CREATE, FEES, SUCCESS, UNL_MODIFY, XRP_DECIMALS,
                                 distinct_parsed, parsed_rows)

DAILY_COLUMNS = ["date", "active_addresses", "new_addresses", "total_transactions", "successful_transactions",
                 "transaction_fees", "active_contracts"]
PERIODS = ("day", "week", "month", "quarter")

# Schemas of the stored state, given to every read so no file footers are inspected.
PARSED_SCHEMA = ("date date, hash string, account string, transaction_result string, transaction_type string, "
                 "fee bigint, loaded_at timestamp, month date, load_id string")
FIRST_SEEN_SCHEMA = "account string, first_date date, bucket int, load_id string"
FIRST_SEEN_BUCKETS = 32
DAILY_SCHEMA = ("date date, active_addresses bigint, new_addresses bigint, total_transactions bigint, "
                "successful_transactions bigint, transaction_fees decimal(38,6), active_contracts bigint, month date")
MANIFEST_SCHEMA = "load_id string, cutoff string"
START_SCHEMA = "load_id string, latest date, earliest date"
LOAD_SCHEMA = "_load date, cutoff date"


def load_window(loaded_at: Column, period: str) -> Column:
    """Start (UTC) of the load window a landing time belongs to."""
    day = utc_date(loaded_at)
    if period == "day":
        return day
    if period == "week":
        return F.to_date(F.date_trunc("week", day))
    return F.trunc(day, period)


class IncrementalXrpTables:
    """Daily XRP tables kept current load by load under ``root``."""

    def __init__(self, spark: SparkSession, root: str, lookback_days: int = 3, strict: bool = False):
        """``strict=True`` keeps only rows dated after the stored maximum (no lookback at all):
        rows landing for a day already stored are dropped, as a plain high-water-mark load does."""
        if lookback_days < 0:
            raise ValueError("lookback_days must be >= 0")
        self.strict = strict
        self.spark = spark
        work_root(spark)   # loads cut lineage with checkpoints below the shared work folder
        self.root = root.rstrip("/")
        self.lookback_days = lookback_days
        self.parsed_path = f"{self.root}/transactions_parsed"
        self.first_seen_path = f"{self.root}/first_seen_accounts"
        self.daily_path = f"{self.root}/daily_usage"
        self.manifest_path = f"{self.root}/loads"
        self.start_path = f"{self.root}/load_starts"

    # ------------------------------------------------------------------ reading state

    def _read(self, path: str, schema: str | None = None) -> DataFrame | None:
        try:
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            df = reader.parquet(path)
            if schema:
                df.inputFiles()   # an absent folder must fail here, not at the first action
            return df
        except Exception as e:  # an absent folder means an empty table
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e) or "does not exist" in str(e):
                return None
            raise

    def daily(self) -> DataFrame | None:
        return self._read(self.daily_path, DAILY_SCHEMA)

    def high_water_mark(self) -> dt.date | None:
        d = self.daily()
        return None if d is None else d.agg(F.max("date")).first()[0]

    def finished_loads(self) -> set:
        m = self._read(self.manifest_path, MANIFEST_SCHEMA)
        return set() if m is None else {r[0] for r in m.select("load_id").collect()}

    # ------------------------------------------------------------------ one pass over pending loads

    def _overwrite_months(self, df: DataFrame, path: str) -> None:
        # clustered by month (adaptive execution splits a big month); only the months present are replaced
        (df.withColumn("month", F.trunc("date", "month")).hint("rebalance", "month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))

    def _cutoffs(self, latest: dict[dt.date, dt.date | None], mark: dt.date | None) -> dict[dt.date, dt.date | None]:
        """The first date that each load may change; None where the target is still empty.

        A load's own rows raise the mark of the next one.  Those it leaves out lie before its
        mark, so its latest date tells the next mark whether or not that row is kept.
        """
        found, after = {}, 1 if self.strict else -self.lookback_days
        for load in sorted(latest):
            found[load] = None if mark is None else mark + dt.timedelta(days=after)
            mark = max((d for d in (mark, latest[load]) if d is not None), default=None)
        return found

    def apply_loads(self, loads: list[dt.date], rows: DataFrame) -> None:
        """Merge pending ``loads`` of raw rows (column ``_load``) and refresh every affected date.

        The staging table holds each load's kept rows in that load's own partitions (a rerun
        replaces them).  The daily table is partitioned by month; days of the first cutoff's
        month before the cutoff are written back as stored.
        """
        spark, ids = self.spark, [load.isoformat() for load in loads]
        stats = self._started(ids[0])
        mark, stored_min = stats if stats else (None, None)
        latest = dict(map(tuple, parsed_rows(rows, "_load").groupBy("_load").agg(F.max("date")).collect()))
        cutoffs = self._cutoffs({load: latest.get(load) for load in loads}, mark)
        cutoff = cutoffs[loads[0]]

        # (2) staging table: the loads' kept rows, once each; one row per load is broadcast
        table = F.broadcast(spark.createDataFrame(list(cutoffs.items()), LOAD_SCHEMA))
        staged = distinct_parsed(rows, "loaded_at", "_load").join(table, "_load").where("date is not null and (cutoff is null or date >= cutoff)")
        (staged.withColumn("month", F.trunc("date", "month")).withColumn("load_id", F.col("_load").cast("string")).drop("_load", "cutoff")
         .hint("rebalance", "month").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("month", "load_id").parquet(self.parsed_path))
        merged = spark.read.schema(PARSED_SCHEMA).parquet(self.parsed_path)
        window = merged if cutoff is None else merged.where(
            (F.col("month") >= F.lit(cutoff.replace(day=1))) & (F.col("date") >= F.lit(cutoff)))

        # (3) first-seen lookup: add missing accounts, lower entries a late row predates
        counted = F.col("transaction_type").isNotNull() & (F.col("transaction_type") != F.lit(UNL_MODIFY))
        candidates = (window.where(counted & F.col("account").isNotNull())
                      .groupBy("account").agg(F.min("date").alias("first_date"))
                      .withColumn("bucket", F.pmod(F.xxhash64("account"), F.lit(FIRST_SEEN_BUCKETS)).cast("int")))
        seen = self._with_stored_dates(candidates, ids).checkpoint(eager=True)  # the lookup is read here and written below
        (seen.where("stored_date is null or first_date < stored_date").select("account", "first_date", "bucket", F.lit(ids[0]).alias("load_id"))
         .hint("rebalance", "bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "load_id").parquet(self.first_seen_path))
        new_accounts = seen if cutoff is None else seen.where(F.col("stored_date").isNull() | (F.col("stored_date") >= F.lit(cutoff)))
        new_per_day = new_accounts.groupBy(F.col("first_date").alias("date")).agg(
            F.count(F.lit(1)).alias("new_addresses"))

        # (4) recompute the days from the cutoff on, carrying the escrow balance in
        if cutoff is not None and stored_min <= cutoff:
            start = cutoff          # the stored calendar already covers the cutoff
        else:
            first_row_day = window.agg(F.min("date")).first()[0]
            if first_row_day is None:
                self._finish(cutoffs)
                return
            start = first_row_day if cutoff is None else max(cutoff, min(stored_min, first_row_day))
        carried = 0
        if stats:
            prev = self.daily().where(F.col("date") == F.lit(start - dt.timedelta(days=1))).select(
                "active_contracts").first()
            carried = 0 if prev is None or prev[0] is None else int(prev[0])
        ok = F.col("transaction_result") == F.lit(SUCCESS)
        per_day = window.groupBy("date").agg(
            F.count_distinct(F.when(counted, F.col("account"))).alias("active_addresses"),
            F.count("hash").alias("total_transactions"),
            F.count(F.when(ok, F.col("hash"))).alias("successful_transactions"),
            sum_in_units(F.col("fee"), XRP_DECIMALS).alias("transaction_fees"),
            F.count_if(ok & (F.col("transaction_type") == ESCROW_CREATE)).alias("created"),
            F.count_if(ok & F.col("transaction_type").isin(ESCROW_CLOSES)).alias("closed"))
        last = window.agg(F.max("date")).first()[0]
        span = spark.range(1).select(F.lit(start).alias("_s"), F.lit(last).cast("date").alias("_e")).where("_s <= _e")
        days = span.select(F.explode(F.sequence("_s", "_e", F.expr("interval 1 day"))).alias("date"))
        # one row per recomputed day: an unpartitioned running sum is cheap
        w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)

        def zero(c: str) -> Column:
            return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

        refreshed = (days.join(per_day, "date", "left").join(new_per_day, "date", "left")
                     .withColumn("_change", zero("created") - zero("closed"))
                     .select("date", zero("active_addresses").alias("active_addresses"),
                             zero("new_addresses").alias("new_addresses"),
                             zero("total_transactions").alias("total_transactions"),
                             zero("successful_transactions").alias("successful_transactions"),
                             F.coalesce(F.col("transaction_fees"), F.lit(0).cast(FEES)).cast(FEES)
                             .alias("transaction_fees"),
                             (F.lit(carried) + F.sum("_change").over(w)).cast("bigint").alias("active_contracts")))
        if stats:
            kept = self.daily().where((F.col("month") == F.lit(start.replace(day=1))) & (F.col("date") < F.lit(start))).drop("month")
            # less than a month of rows; held here as the table that they come from is overwritten
            refreshed = refreshed.unionByName(spark.createDataFrame(kept.collect(), kept.schema))
        self._overwrite_months(refreshed, self.daily_path)
        self._finish(cutoffs)

    def _with_stored_dates(self, candidates: DataFrame, pending: list[str]) -> DataFrame:
        """``candidates`` with ``stored_date`` from the first-seen lookup, entries of ``pending`` loads left out.

        Only the lookup's buckets that hold candidates are opened.
        """
        stored = self._read(self.first_seen_path, FIRST_SEEN_SCHEMA)
        if stored is None:
            return candidates.withColumn("stored_date", F.lit(None).cast("date"))
        buckets = [r[0] for r in candidates.select("bucket").distinct().collect()]
        current = (stored.where(F.col("bucket").isin(buckets) & ~F.col("load_id").isin(pending))
                   .join(candidates.select("account"), "account", "left_semi")
                   .groupBy("account").agg(F.min("first_date").alias("stored_date")))
        return candidates.join(current, "account", "left")

    def _started(self, load_id: str):
        """Latest and earliest stored date from before the load's first attempt, recorded by that attempt."""
        starts = self._read(self.start_path, START_SCHEMA)
        row = None if starts is None else starts.where(F.col("load_id") == load_id).select("latest", "earliest").first()
        if row is None:
            row = self._daily_stats() or (None, None)
            self.spark.createDataFrame([(load_id, *row)], START_SCHEMA).write.mode("append").parquet(self.start_path)
        return None if row[0] is None else (row[0], row[1])

    def _daily_stats(self):
        d = self.daily()
        if d is None:
            return None
        row = d.agg(F.max("date"), F.min("date")).first()
        return None if row[0] is None else (row[0], row[1])

    def _finish(self, cutoffs: dict[dt.date, dt.date | None]) -> None:
        rows = [(load.isoformat(), str(cutoff) if cutoff else None) for load, cutoff in cutoffs.items()]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)

    # ------------------------------------------------------------------ a run over everything pending

    def run(self, raw: DataFrame, period: str = "month") -> DataFrame:
        """Apply every load window of ``raw`` that is not finished yet, in one pass."""
        if period not in PERIODS:
            raise ValueError(f"period must be one of {sorted(PERIODS)}")
        done = [dt.date.fromisoformat(load) for load in self.finished_loads()]
        pending = raw.withColumn("_load", load_window(F.col("loaded_at"), period)).where(F.col("_load").isNotNull() & ~F.col("_load").isin(done))
        loads = sorted(r[0] for r in pending.select("_load").distinct().collect())
        if loads:
            # rows that landed before the first pending load need not be opened
            first = F.lit(dt.datetime.combine(loads[0], dt.time(), dt.timezone.utc))
            self.apply_loads(loads, pending.where((F.col("loaded_at") >= first) & F.col("_load").isin(loads)))
        return self.result()

    def result(self) -> DataFrame:
        d = self.daily()
        if d is None:
            return self.spark.createDataFrame([], "date date, active_addresses bigint, new_addresses bigint, "
                                                  "total_transactions bigint, successful_transactions bigint, "
                                                  "transaction_fees decimal(38,6), active_contracts bigint")
        return d.select(*DAILY_COLUMNS)


def incremental_refresh(spark: SparkSession, raw: DataFrame, root: str, lookback_days: int = 3,
                        period: str = "month") -> DataFrame:
    """Build the daily tables under ``root`` from all loads of ``raw`` but the latest, add that one, and return the daily table."""
    tables = IncrementalXrpTables(spark, root, lookback_days)
    latest = raw.agg(F.max(load_window(F.col("loaded_at"), period))).first()[0]
    if latest is not None:
        tables.run(raw.where(F.col("loaded_at") < F.lit(dt.datetime.combine(latest, dt.time(), dt.timezone.utc))), period)
    return tables.run(raw, period)
