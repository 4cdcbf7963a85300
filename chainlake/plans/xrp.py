"""XRP ledger: daily network-usage metrics from raw transactions.

The raw table holds one row per transaction with a human close time, the sending account,
the transaction type, the fee in drops (millionths of a coin) and the metadata JSON text
that carries ``TransactionResult``.  Landing can repeat rows exactly; every job that sums
or counts rows removes those repeats first (rows that share a hash are copies).

Shape of the plans: one staging projection (``transactions_parsed``), per-day
aggregations that Spark partially aggregates before the shuffle, and small per-day tables
joined onto a calendar.  Per-day tables are bounded by the number of days, not the number
of transactions, so the windows over them (running balances) are cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.amounts import sum_in_units
from chainlake.functions.calendar import spine_from_bounds
from chainlake.functions.timestamps import xrp_close_date, xrp_close_time
from chainlake.operators.quality import run_checks
from chainlake.operators.records import distinct_copies

UNL_MODIFY = "UNLModify"          # ledger-amendment pseudo-transaction, not user activity
SUCCESS = "tesSUCCESS"
ESCROW_CREATE = "EscrowCreate"     # escrows stand in for contract deployments
ESCROW_CLOSES = ["EscrowCancel", "EscrowFinish"]
XRP_DECIMALS = 6                   # 1 XRP = 10^6 drops
NETWORK, SLUG, FEE_TOKEN = "XRP", "xrp", "XRP"

FEES = "decimal(38,6)"
USAGE_METRICS = ["active_addresses", "new_addresses", "returning_addresses", "total_transactions",
                 "successful_transactions", "unsuccessful_transactions", "transaction_fees",
                 "active_contracts", "new_contracts_deployed"]


# ---------------------------------------------------------------------------- staging

def parsed_rows(raw: DataFrame, *extra: str) -> DataFrame:
    meta = F.try_parse_json("meta_data")
    return raw.select(
        xrp_close_date("close_time_human").alias("date"),
        "hash", "account",
        F.try_variant_get(meta, "$.TransactionResult", "string").alias("transaction_result"),
        "transaction_type", F.col("fee").cast("bigint").alias("fee"), *extra)


def distinct_parsed(raw: DataFrame, *extra: str) -> DataFrame:
    """Parsed rows once each.  Rows sharing a hash are exact copies, so de-duplicating the
    six parsed columns (hash among them) is exact, and the shuffle carries the short result
    code instead of the metadata JSON."""
    return distinct_copies(parsed_rows(raw, *extra))


def transactions_parsed(raw: DataFrame) -> DataFrame:
    """Date, hash, account, result, type and fee of every distinct raw transaction."""
    return distinct_parsed(raw)


def _counted(_df: DataFrame | None = None) -> Column:
    """Rows that count as account activity: a known type other than ledger amendments."""
    t = F.col("transaction_type")
    return t.isNotNull() & (t != F.lit(UNL_MODIFY))


def _fees(fee: Column) -> Column:
    return sum_in_units(fee, XRP_DECIMALS)


def _success() -> Column:
    return F.col("transaction_result") == F.lit(SUCCESS)


# ---------------------------------------------------------------------------- daily facts

def active_accounts(raw: DataFrame) -> DataFrame:
    """``date`` and ``account`` of every counted row."""
    return parsed_rows(raw).where(_counted()).select("date", "account")


def active_addresses(raw: DataFrame) -> DataFrame:
    """Distinct accounts per day over counted rows; repeats do not change a distinct count."""
    return active_accounts(raw).groupBy("date").agg(
        F.count_distinct("account").alias("active_addresses"))


def first_seen_accounts(raw: DataFrame) -> DataFrame:
    """First day each account appears in a counted row (any result)."""
    p = parsed_rows(raw)
    return (p.where(_counted(p) & F.col("account").isNotNull())
            .groupBy("account").agg(F.min("date").alias("first_date")))


def new_addresses(raw: DataFrame) -> DataFrame:
    """Number of accounts whose first counted day is each day."""
    return (first_seen_accounts(raw).groupBy(F.col("first_date").alias("date"))
            .agg(F.count(F.lit(1)).alias("new_addresses")))


def total_transactions(raw: DataFrame) -> DataFrame:
    """Transactions and fees in whole coins per day, all types and results."""
    return transactions_parsed(raw).groupBy("date").agg(
        F.count("hash").alias("total_transactions"), _fees(F.col("fee")).alias("transaction_fees"))


def successful_transactions(raw: DataFrame) -> DataFrame:
    """Transactions per day whose result is exactly success."""
    return (transactions_parsed(raw).where(_success()).groupBy("date")
            .agg(F.count("hash").alias("successful_transactions")))


def new_contracts_deployed(raw: DataFrame) -> DataFrame:
    """Successful escrow creations per day."""
    return (transactions_parsed(raw).where(_success() & (F.col("transaction_type") == ESCROW_CREATE))
            .groupBy("date").agg(F.count(F.lit(1)).alias("new_contracts_deployed")))


def escrows_closed(raw: DataFrame) -> DataFrame:
    """Successful escrow cancellations and completions per day."""
    return (transactions_parsed(raw).where(_success() & F.col("transaction_type").isin(ESCROW_CLOSES))
            .groupBy("date").agg(F.count(F.lit(1)).alias("escrows_closed")))


def _escrow_counts(parsed: DataFrame) -> list[Column]:
    ok = _success()
    return [F.count_if(ok & (F.col("transaction_type") == ESCROW_CREATE)).alias("created"),
            F.count_if(ok & F.col("transaction_type").isin(ESCROW_CLOSES)).alias("closed")]


def escrow_daily_change(raw: DataFrame) -> DataFrame:
    """Escrows created, closed and their net change on each day with escrow activity.

    A full outer combination of the two kinds: a day with only creations or only
    closures still gets a row, with 0 for the missing kind.
    """
    p = transactions_parsed(raw).where(
        _success() & F.col("transaction_type").isin([ESCROW_CREATE, *ESCROW_CLOSES]))
    return (p.groupBy("date").agg(*_escrow_counts(p))
            .withColumn("daily_change", F.col("created") - F.col("closed")))


def _dates(raw: DataFrame) -> DataFrame:
    """Close days of all raw rows: bounds need no de-duplication, so this is one pruned scan."""
    return raw.select(xrp_close_date("close_time_human").alias("date"))


def _bounds(dates: DataFrame, start: str | dt.date | None, end: str | dt.date | None) -> DataFrame:
    """One row: first/last data date and the requested window (defaults: the data's span)."""
    lo, hi = F.min("date"), F.max("date")
    s = F.to_date(F.lit(str(start))) if start is not None else lo
    e = F.to_date(F.lit(str(end))) if end is not None else hi
    return dates.agg(lo.alias("_first"), s.alias("_start"), e.alias("_end"))


def _running_balance(daily: DataFrame, bounds: DataFrame) -> DataFrame:
    """Calendar from min(first date, start) to end with the escrow balance carried over.

    The calendar starts at the data's first day even when the requested start is later,
    so the balance includes every earlier day.  One row per day: small enough for an
    unpartitioned window.
    """
    spine = spine_from_bounds(bounds, F.least(F.col("_first"), F.col("_start")), F.col("_end"))
    days = spine.join(daily, "date", "left")
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.coalesce(F.col("created"), F.lit(0)) - F.coalesce(F.col("closed"), F.lit(0))
    return (days.withColumn("active_contracts", F.sum(change).over(w).cast("bigint"))
            .where(F.col("date") >= F.col("_start")))


def active_contracts(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Open escrows per day: running balance of created minus closed, on a gap-free calendar."""
    parsed = transactions_parsed(raw)
    daily = parsed.groupBy("date").agg(*_escrow_counts(parsed))
    days = _running_balance(daily, _bounds(_dates(raw), start, end))
    created = F.coalesce(F.col("created"), F.lit(0)).cast("bigint")
    closed = F.coalesce(F.col("closed"), F.lit(0)).cast("bigint")
    return days.select("date", created.alias("created"), closed.alias("closed"),
                       (created - closed).alias("daily_change"), "active_contracts")


# ---------------------------------------------------------------------------- assembled tables

def daily_activity(parsed: DataFrame) -> DataFrame:
    """Every per-day count of the usage table in one aggregation over distinct transactions."""
    counted = _counted(parsed)
    return parsed.groupBy("date").agg(
        F.count_distinct(F.when(counted, F.col("account"))).alias("active_addresses"),
        F.count("hash").alias("total_transactions"),
        F.count(F.when(_success(), F.col("hash"))).alias("successful_transactions"),
        _fees(F.col("fee")).alias("transaction_fees"),
        *_escrow_counts(parsed))


def network_usage_metrics(raw: DataFrame, start=None, end=None) -> DataFrame:
    """The daily usage table: one row per calendar day with 0 on days without rows."""
    parsed = transactions_parsed(raw)
    daily = daily_activity(parsed)
    firsts = (parsed_rows(raw).where(_counted() & F.col("account").isNotNull())
              .groupBy("account").agg(F.min("date").alias("date"))
              .groupBy("date").agg(F.count(F.lit(1)).alias("new_addresses")))
    days = _running_balance(daily, _bounds(_dates(raw), start, end)).join(firsts, "date", "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    null_long = F.lit(None).cast("bigint")
    return days.select(
        "date", F.lit(NETWORK).alias("network"), F.lit(SLUG).alias("slug"),
        zero("active_addresses").alias("active_addresses"),
        zero("new_addresses").alias("new_addresses"),
        (zero("active_addresses") - zero("new_addresses")).alias("returning_addresses"),
        zero("total_transactions").alias("total_transactions"),
        zero("successful_transactions").alias("successful_transactions"),
        (zero("total_transactions") - zero("successful_transactions")).alias("unsuccessful_transactions"),
        F.coalesce(F.col("transaction_fees"), F.lit(0).cast(FEES)).cast(FEES).alias("transaction_fees"),
        F.lit(FEE_TOKEN).alias("transaction_fee_token"),
        "active_contracts",
        null_long.alias("total_contract_calls"), null_long.alias("new_contracts_called"),
        null_long.alias("returning_contracts_called"), null_long.alias("unique_contract_callers"),
        zero("created").alias("new_contracts_deployed"))


def consensus_metrics(raw: DataFrame, start=None, end=None) -> DataFrame:
    """Daily consensus table on a calendar; the source supplies no validator or stake data."""
    spine = spine_from_bounds(_bounds(_dates(raw), start, end), F.col("_start"), F.col("_end"))
    return spine.select(
        "date", F.lit(NETWORK).alias("network"), F.lit(SLUG).alias("slug"),
        F.lit(None).cast("bigint").alias("total_validators"),
        F.lit(None).cast("bigint").alias("total_block_producers"),
        F.lit(None).cast("double").alias("total_stake"),
        F.lit(None).cast("string").alias("stake_token"),
        F.lit(None).cast("bigint").alias("estimated_nakamoto_coefficient"))


def usage_table_violations(usage: DataFrame) -> DataFrame:
    """Declared checks of the usage table: unique dates, not-null, accepted constants, non-negative."""
    metrics = USAGE_METRICS
    return run_checks(
        usage, "date", unique=True,
        not_null=["date", *metrics],
        accepted_values={"network": [NETWORK], "slug": [SLUG], "transaction_fee_token": [FEE_TOKEN]},
        min_value={m: 0 for m in metrics},
    ).select("check", "column_name", "date", "value")


def daily_quality_checks(raw: DataFrame) -> DataFrame:
    """Every violation of the declared checks on the usage table built from ``raw``."""
    return usage_table_violations(network_usage_metrics(raw))


def write_usage_table(usage: DataFrame, path: str) -> None:
    """Write the usage table keyed by date; rerunning replaces only the dates written.

    The table is partitioned by month, so few files hold it.  It has one row per day, few
    enough to hold here while the months that lose or keep some of them are written anew.
    """
    spark, rows = usage.sparkSession, {r["date"]: r for r in usage.collect()}
    months = {day.replace(day=1) for day in rows}
    try:
        stored = spark.read.parquet(path)
        kept = stored.where(F.col("month").isin(list(months))).select(*usage.columns).collect() if months else []
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        kept = []
    table = spark.createDataFrame([*rows.values(), *(r for r in kept if r["date"] not in rows)], usage.schema)
    (table.withColumn("month", F.trunc("date", "month")).coalesce(1).sortWithinPartitions("date").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path))


# ---------------------------------------------------------------------------- gaps in the landed data

LEDGERS_PER_BUCKET = 100_000


def missing_transactions(raw: DataFrame) -> DataFrame:
    """Per day: ledgers, transactions landed, transactions missing by their numbers, and ledgers skipped.

    A ledger numbers its transactions from 0, so its greatest known number tells how many it
    had.  Each ledger is compared with the one below it within buckets of the ledger index;
    only the lowest of a bucket looks at the bucket before.
    """
    number = F.try_variant_get(F.try_parse_json("meta_data"), "$.TransactionIndex", "bigint")
    rows = distinct_copies(raw.select("hash", "ledger_index", xrp_close_date("close_time_human").alias("date"), number.alias("number")))
    bucket = F.floor(F.col("ledger_index") / LEDGERS_PER_BUCKET)
    ledgers = (rows.groupBy("ledger_index").agg(F.count(F.lit(1)).alias("landed"), F.max("number").alias("last"), F.min("date").alias("date"))
               .withColumn("bucket", bucket))
    ends = (ledgers.groupBy("bucket").agg(F.max("ledger_index").alias("end"))      # one row per bucket
            .select("bucket", F.lag("end").over(Window.orderBy("bucket")).alias("end_before")))
    below = F.coalesce(F.lag("ledger_index").over(Window.partitionBy("bucket").orderBy("ledger_index")), F.col("end_before"))
    found = ledgers.join(ends, "bucket").select(
        "date", "landed", F.greatest(F.coalesce(F.col("last") + 1 - F.col("landed"), F.lit(0)), F.lit(0)).alias("missing"),
        F.coalesce(F.col("ledger_index") - below - 1, F.lit(0)).alias("skipped"))
    return (found.groupBy("date").agg(F.count(F.lit(1)).alias("ledgers"), F.sum("landed").alias("landed"), F.sum("missing").alias("missing"),
                                      F.sum("skipped").alias("skipped_ledgers"))
            .select("date", "ledgers", "landed", "missing", (F.col("missing") / (F.col("landed") + F.col("missing"))).alias("missing_share"), "skipped_ledgers"))


# ---------------------------------------------------------------------------- dashboards

def active_addresses_approx(raw: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct active accounts per day, ISO week and month.

    One pass builds a mergeable HLL sketch per day; weeks and months union the day sketches,
    so the raw rows are read once whatever the number of grains.
    """
    p = parsed_rows(raw)
    days = (p.where(_counted(p) & F.col("account").isNotNull()).groupBy("date")
            .agg(F.hll_sketch_agg("account", lg_config_k).alias("sketch")))

    def roll(grain: str, start: Column) -> DataFrame:
        return (days.groupBy(start.alias("period_start"))
                .agg(F.hll_union_agg("sketch").alias("sketch"))
                .select(F.lit(grain).alias("grain"), "period_start",
                        F.hll_sketch_estimate("sketch").alias("approx_active_addresses")))

    day = days.select(F.lit("day").alias("grain"), F.col("date").alias("period_start"),
                      F.hll_sketch_estimate("sketch").alias("approx_active_addresses"))
    week = roll("week", F.to_date(F.date_trunc("week", F.col("date"))))
    month = roll("month", F.trunc(F.col("date"), "month"))
    return day.unionByName(week).unionByName(month)


def fee_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: approximate fee median, p90 and p99 (rank error 1/accuracy), exact max and count."""
    p = transactions_parsed(raw).where(F.col("fee").isNotNull() & (F.col("fee") != 0))
    q = F.percentile_approx("fee", [0.5, 0.9, 0.99], accuracy)
    return (p.groupBy("date").agg(F.count(F.lit(1)).alias("n_fees"), q.alias("q"),
                                  F.max("fee").alias("fee_max"))
            .select("date", "n_fees", F.col("q")[0].cast("bigint").alias("fee_p50"),
                    F.col("q")[1].cast("bigint").alias("fee_p90"),
                    F.col("q")[2].cast("bigint").alias("fee_p99"), "fee_max"))


def _month_index(c: Column) -> Column:
    return F.year(c) * 12 + F.month(c)


def account_retention(raw: DataFrame) -> DataFrame:
    """Monthly cohorts of new accounts and how many are active in each later month.

    Each account's active months are collected in one aggregation (a set bounded by the
    number of months), so cohort and activity come from the same shuffle with no join on
    accounts.  Everything after that holds one row per (cohort, month) pair.
    """
    p = parsed_rows(raw)
    per_account = (p.where(_counted(p) & F.col("account").isNotNull())
                   .groupBy("account").agg(F.collect_set(F.trunc("date", "month")).alias("months")))
    activity = per_account.select(F.array_min("months").alias("cohort_month"),
                                  F.explode("months").alias("month"))
    offset = (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int")
    retained = (activity.groupBy("cohort_month", offset.alias("month_offset"))
                .agg(F.count(F.lit(1)).alias("retained")))
    # the last month of the data, attached to every (cohort, month) row of this small table
    last_index = F.max(_month_index(F.col("cohort_month")) + F.col("month_offset")).over(
        Window.partitionBy())
    sizes = (retained.withColumn("_last", last_index).where(F.col("month_offset") == 0)
             .select("cohort_month", F.col("retained").alias("cohort_size"),
                     (F.col("_last") - _month_index(F.col("cohort_month"))).alias("_span")))
    grid = sizes.select("cohort_month", "cohort_size",
                        F.explode(F.sequence(F.lit(0), F.col("_span").cast("int"))).alias("month_offset"))
    out = grid.join(retained, ["cohort_month", "month_offset"], "left")
    kept = F.coalesce(F.col("retained"), F.lit(0)).cast("bigint")
    return out.select("cohort_month", F.col("month_offset").cast("int").alias("month_offset"),
                      F.col("cohort_size").cast("bigint").alias("cohort_size"),
                      kept.alias("retained"),
                      (kept / F.col("cohort_size")).cast("double").alias("retention"))


def top_accounts_daily(raw: DataFrame, k: int = 10) -> DataFrame:
    """Per day the ``k`` accounts with most transactions (ties by account), counts and fees.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so a
    busy day sends at most ``k`` rows per map task to the final ranking.
    """
    per = (transactions_parsed(raw).where(F.col("account").isNotNull())
           .groupBy("date", "account")
           .agg(F.count(F.lit(1)).alias("transactions"), _fees(F.col("fee")).alias("fees_xrp")))
    w = Window.partitionBy("date").orderBy(F.col("transactions").desc(), F.col("account").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("date", F.col("rank").cast("int").alias("rank"), "account", "transactions",
                    F.coalesce(F.col("fees_xrp"), F.lit(0).cast(FEES)).cast(FEES).alias("fees_xrp")))


def transaction_type_daily(raw: DataFrame) -> DataFrame:
    """Count, successes, fees and distinct accounts per day and transaction type."""
    return transactions_parsed(raw).groupBy("date", "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(_success()).alias("successful"),
        _fees(F.col("fee")).alias("fees_xrp"),
        F.count_distinct("account").alias("accounts"))


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Rows that landed more than a day after the end of their close day, per close day."""
    p = distinct_parsed(raw, "loaded_at", "close_time_human")
    deadline = F.timestamp_seconds((F.unix_date("date").cast("bigint") + 2) * 86_400)
    late = p.where(F.col("loaded_at") > deadline)
    delay_hours = (F.unix_micros("loaded_at") - F.unix_micros(xrp_close_time("close_time_human"))) / 3.6e9
    return late.groupBy("date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct("hash").alias("late_hashes"),
        F.max(delay_hours).cast("double").alias("max_delay_hours"))


# ---------------------------------------------------------------------------- without corrections

def network_usage_metrics_uncorrected(raw: DataFrame, start=None, end=None) -> DataFrame:
    """The usage table without the corrections, to reconcile with figures computed that way.

    Differences from :func:`network_usage_metrics`: raw rows are not de-duplicated; the
    first-seen lookup covers every transaction type (so returning addresses can go
    negative); the escrow change per day inner-joins creations and closures, so only days
    with both count toward the running balance, and other days show 0; and
    ``returning``/``unsuccessful`` are ``coalesce(a - b, 0)``, which is 0 whenever either
    side is missing.
    """
    parsed = parsed_rows(raw)
    ok = _success()
    counted = _counted()
    daily = parsed.groupBy("date").agg(
        F.count_distinct(F.when(counted, F.col("account"))).alias("active_addresses"),
        F.count("hash").alias("total_transactions"),
        _fees(F.col("fee")).alias("transaction_fees"))
    active = daily.where(F.col("active_addresses") > 0).select("date", "active_addresses")
    totals = daily.select("date", "total_transactions", "transaction_fees")
    successes = (parsed.where(ok).groupBy("date")
                 .agg(F.count("hash").alias("successful_transactions")))
    created = (parsed.where(ok & (F.col("transaction_type") == ESCROW_CREATE)).groupBy("date")
               .agg(F.count(F.lit(1)).alias("created")))
    closed = (parsed.where(ok & F.col("transaction_type").isin(ESCROW_CLOSES)).groupBy("date")
              .agg(F.count(F.lit(1)).alias("closed")))
    both = created.join(closed, "date", "inner")
    balance = both.select("date", F.sum(F.col("created") - F.col("closed")).over(
        Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("bigint").alias("active_contracts"))
    firsts = (parsed.where(F.col("account").isNotNull()).groupBy("account").agg(F.min("date").alias("date"))
              .groupBy("date").agg(F.count(F.lit(1)).alias("new_addresses")))
    spine = spine_from_bounds(_bounds(_dates(raw), start, end), F.col("_start"), F.col("_end")).select("date")
    days = (spine.join(active, "date", "left").join(firsts, "date", "left").join(totals, "date", "left")
            .join(successes, "date", "left").join(balance, "date", "left").join(created, "date", "left"))

    def zero(c) -> Column:
        c = F.col(c) if isinstance(c, str) else c
        return F.coalesce(c, F.lit(0)).cast("bigint")

    null_long = F.lit(None).cast("bigint")
    return days.select(
        "date", F.lit(NETWORK).alias("network"), F.lit(SLUG).alias("slug"),
        zero("active_addresses").alias("active_addresses"), zero("new_addresses").alias("new_addresses"),
        zero(F.col("active_addresses") - F.col("new_addresses")).alias("returning_addresses"),
        zero("total_transactions").alias("total_transactions"),
        zero("successful_transactions").alias("successful_transactions"),
        zero(F.col("total_transactions") - F.col("successful_transactions")).alias("unsuccessful_transactions"),
        F.coalesce(F.col("transaction_fees"), F.lit(0).cast(FEES)).cast(FEES).alias("transaction_fees"),
        F.lit(FEE_TOKEN).alias("transaction_fee_token"),
        zero("active_contracts").alias("active_contracts"),
        null_long.alias("total_contract_calls"), null_long.alias("new_contracts_called"),
        null_long.alias("returning_contracts_called"), null_long.alias("unique_contract_callers"),
        zero("created").alias("new_contracts_deployed"))


def fee_burn_monthly(raw: DataFrame) -> DataFrame:
    """Per month and transaction type: transactions, fees destroyed, and the type's share of both in its month."""
    month = F.trunc("date", "month").alias("month")
    by_type = distinct_parsed(raw).groupBy(month, "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"), F.coalesce(_fees(F.col("fee")), F.lit(0)).cast(FEES).alias("fees_xrp"))
    whole = Window.partitionBy("month")  # a row per transaction type
    fees = F.sum("fees_xrp").over(whole).cast(FEES)
    return (by_type.withColumn("month_fees_xrp", fees).withColumn("all", F.sum("transactions").over(whole))
            .select("month", "transaction_type", "transactions", "fees_xrp", "month_fees_xrp",
                    F.when(F.col("month_fees_xrp") != 0, F.col("fees_xrp").cast("double") / F.col("month_fees_xrp").cast("double")).alias("fee_share"),
                    (F.col("transactions") / F.col("all")).alias("transaction_share")))
