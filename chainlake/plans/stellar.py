"""Stellar: landing ledgers, list pages of transactions/operations/effects, and trades.

Ledgers are partitioned in runs of 720 counted from ledger 2.  A ledger holds at most its
``max_tx_set_size`` operations, so a partition's records are bounded by the protocol and
chain-order positions are ranked with one window per partition (ranking per ledger would
need a second pass over the parsed pages to count them).  Child records arrive as
landed list pages (``{"_embedded": {"records": [...]}}``); a page counts only when its
status is 200 and its body parses completely.  Records repeat across overlapping pages and
are kept once per id.  Paging tokens are exact 64-bit integers: a ledger's token is
``sequence << 32`` and every record of the ledger lies below the next ledger's token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.amounts import sum_in_units
from chainlake.functions.calendar import fill_calendar
from chainlake.functions.json import is_json_object
from chainlake.functions.timestamps import iso_timestamp, utc_date
from chainlake.functions.tokens import (LEDGER_TOKEN_SHIFT, LEDGER_TOKEN_STEP, ledger_of_token, order_of,
                                        stellar_partition, token_of)
from chainlake.operators.ranking import position_by
from chainlake.operators.records import distinct_copies

NETWORK, SLUG, FEE_TOKEN = "STELLAR", "stellar", "XLM"
XLM_DECIMALS = 7                            # 1 lumen = 10^7 stroops
NATIVE = "native"

LEDGER_COLUMNS = ["id", "paging_token", "hash", "prev_hash", "sequence", "successful_transaction_count",
                  "failed_transaction_count", "operation_count", "tx_set_operation_count", "closed_at",
                  "total_coins", "fee_pool", "base_fee_in_stroops", "base_reserve_in_stroops", "max_tx_set_size",
                  "protocol_version", "header_xdr"]
TRANSACTION_FIELDS = [("id", "string"), ("paging_token", "string"), ("successful", "boolean"),
                      ("hash", "string"), ("ledger", "bigint"), ("created_at", "string"),
                      ("source_account", "string"), ("source_account_sequence", "string"),
                      ("fee_account", "string"), ("fee_charged", "string"), ("max_fee", "string"),
                      ("operation_count", "bigint"), ("envelope_xdr", "string"), ("result_xdr", "string"),
                      ("memo_type", "string"), ("memo", "string"), ("signatures", "array<string>")]
EFFECT_FIELDS = [("id", "string"), ("paging_token", "string"), ("account", "string"), ("type", "string"),
                 ("type_i", "bigint"), ("created_at", "string"), ("amount", "string"), ("asset_type", "string")]
# operation fields with their own column; every other field of a record goes to ``details``
OPERATION_FIXED = [("id", "string"), ("type", "string"), ("type_i", "bigint"),
                   ("transaction_successful", "boolean"), ("source_account", "string"), ("created_at", "string"),
                   ("transaction_hash", "string")]
TRADE_COLUMNS = ["id", "paging_token", "ledger_close_time", "trade_type", "base_offer_id", "base_account",
                 "base_amount", "base_asset_type", "base_asset_code", "base_asset_issuer", "base_liquidity_pool_id",
                 "liquidity_pool_fee_bp", "counter_offer_id", "counter_account", "counter_amount",
                 "counter_asset_type", "counter_asset_code", "counter_asset_issuer", "base_is_seller", "price_n",
                 "price_d"]


def _struct_type(fields) -> str:
    return "struct<" + ",".join(f"`{n}`:{t}" for n, t in fields) + ">"


# ---------------------------------------------------------------------------- ledgers

def distinct_ledgers(ledgers: DataFrame) -> DataFrame:
    return (distinct_copies(ledgers)
            .withColumn("partition_start", stellar_partition("sequence")))


def ledger_ingest(ledgers: DataFrame) -> DataFrame:
    """One row per ledger with exact token, UTC close time, partition and position."""
    led = distinct_ledgers(ledgers).withColumn("token", F.col("paging_token").try_cast("bigint"))
    led = led.withColumn("closed_at_ts", iso_timestamp("closed_at"))
    led = position_by(led, "partition_start", ["sequence"])
    return led.select(*LEDGER_COLUMNS, "token", "closed_at_ts", "partition_start", "position")


def transaction_active_ledgers(ledgers: DataFrame, both: bool = False) -> DataFrame:
    """Ledgers with any transaction: either count non-zero (null is not non-zero).

    ``both=True`` is a narrower rule, needing successful *and* failed transactions, which
    skips ledgers where every transaction succeeded; it reconciles tables landed under it.
    """
    ok = ~F.coalesce(F.col("successful_transaction_count"), F.lit(0)).eqNullSafe(0)
    failed = ~F.coalesce(F.col("failed_transaction_count"), F.lit(0)).eqNullSafe(0)
    return ledgers.where((ok & failed) if both else (ok | failed)).select(F.col("sequence").alias("ledger")).distinct()


def operation_active_ledgers(ledgers: DataFrame) -> DataFrame:
    """Ledgers with any operation, successful or not."""
    ops = ~F.coalesce(F.col("operation_count"), F.lit(0)).eqNullSafe(0)
    tx_set = ~F.coalesce(F.col("tx_set_operation_count"), F.lit(0)).eqNullSafe(0)
    return ledgers.where(ops | tx_set).select(F.col("sequence").alias("ledger")).distinct()


# ---------------------------------------------------------------------------- list pages

def usable_pages(pages: DataFrame, kind: str) -> DataFrame:
    return pages.where((F.col("kind") == kind) & (F.col("http_status") == 200) & is_json_object("body"))


def unparsable_pages(pages: DataFrame) -> DataFrame:
    """Pages answered with 200 whose body does not parse completely (candidates for a refetch)."""
    return (pages.where((F.col("http_status") == 200) & ~is_json_object("body"))
            .select("url", "kind", "ledger", "page").distinct())


def page_records(pages: DataFrame, kind: str, record_type: str) -> DataFrame:
    """Every record of the usable pages of one kind, as column ``r`` of ``record_type``."""
    envelope = f"_embedded struct<records:array<{record_type}>>"
    body = F.from_json("body", envelope)
    return usable_pages(pages, kind).select(F.explode(body["_embedded"]["records"]).alias("r"))


def _transaction_records(pages: DataFrame) -> DataFrame:
    recs = page_records(pages, "transactions", _struct_type(TRANSACTION_FIELDS))
    return recs.select(*(F.col(f"r.`{n}`").alias(n) for n, _ in TRANSACTION_FIELDS)).dropDuplicates(["id"])


def transaction_ingest(ledgers: DataFrame, pages: DataFrame, both_counts: bool = False) -> DataFrame:
    """Transactions (failed ones too) of ledgers with any transaction, in token order.

    ``both_counts=True`` keeps only ledgers with successful and failed transactions, to
    reconcile with tables landed under that narrower rule.
    """
    tx = _transaction_records(pages).join(transaction_active_ledgers(ledgers, both_counts), "ledger", "left_semi")
    tx = (tx.withColumn("token", F.col("paging_token").try_cast("bigint"))
          .withColumn("partition_start", stellar_partition("ledger")))
    tx = position_by(tx, "partition_start", ["token"])
    return tx.select(*(n for n, _ in TRANSACTION_FIELDS), "token", "partition_start", "position")


def _operation_records(pages: DataFrame) -> DataFrame:
    recs = page_records(pages, "operations", "map<string,string>")
    fixed = [n for n, _ in OPERATION_FIXED]
    m = F.col("r")
    token = m["paging_token"].try_cast("bigint")
    details = F.map_filter(m, lambda k, _v: ~k.isin(fixed))
    return (recs.select(*(m[n].try_cast(t).alias(n) for n, t in OPERATION_FIXED), token.alias("token"),
                        details.alias("details"))
            .dropDuplicates(["id"]).withColumn("ledger", ledger_of_token("token")))


def operation_ingest(ledgers: DataFrame, pages: DataFrame) -> DataFrame:
    """All operations as one sparse table: fixed columns plus a map of the other fields."""
    ops = _operation_records(pages).join(operation_active_ledgers(ledgers), "ledger", "left_semi")
    ops = ops.withColumn("partition_start", stellar_partition("ledger"))
    ops = position_by(ops, "partition_start", ["token"])
    return ops.select("id", "token", "ledger", "type", "type_i", "transaction_successful", "source_account",
                      "created_at", "transaction_hash", "details", "partition_start", "position")


def effect_ingest(ledgers: DataFrame, pages: DataFrame) -> DataFrame:
    """Effects of ledgers with operations, keyed and ordered by numeric (token, order)."""
    recs = page_records(pages, "effects", _struct_type(EFFECT_FIELDS))
    eff = (recs.select(*(F.col(f"r.`{n}`").alias(n) for n, _ in EFFECT_FIELDS)).dropDuplicates(["id"])
           .withColumn("token", token_of("paging_token")).withColumn("order", order_of("paging_token"))
           .withColumn("ledger", ledger_of_token("token")))
    eff = eff.join(operation_active_ledgers(ledgers), "ledger", "left_semi")
    eff = eff.withColumn("partition_start", stellar_partition("ledger"))
    eff = position_by(eff, "partition_start", ["token", "order"])
    return eff.select("id", "paging_token", "token", "order", "ledger", "account", "type", "type_i",
                      "created_at", "amount", "asset_type", "partition_start", "position")


# ---------------------------------------------------------------------------- trades

def partition_token_bounds(ledgers: DataFrame) -> DataFrame:
    """Per stored ledger partition: the inclusive token range its trades fall into."""
    led = distinct_ledgers(ledgers)
    return led.groupBy("partition_start").agg(
        F.shiftleft(F.min("sequence").cast("bigint"), LEDGER_TOKEN_SHIFT).alias("lo"),
        (F.shiftleft(F.max("sequence").cast("bigint"), LEDGER_TOKEN_SHIFT) + F.lit(LEDGER_TOKEN_STEP - 1))
        .alias("hi"))


def trade_ingest(ledgers: DataFrame, trades: DataFrame) -> DataFrame:
    """Trades assigned to ledger partitions by token range, repeats dropped, in (token, order) order.

    Partition ranges are disjoint and lie inside their partition's ledgers, so the range
    test is an equi join on the partition of the trade's ledger plus a residual bound check.
    """
    t = (distinct_copies(trades)
         .withColumn("token", token_of("paging_token")).withColumn("order", order_of("paging_token"))
         .withColumn("ledger", ledger_of_token("token"))
         .withColumn("partition_start", stellar_partition("ledger")))
    b = partition_token_bounds(ledgers)
    j = t.join(b, "partition_start", "inner").where(F.col("token").between(F.col("lo"), F.col("hi")))
    j = position_by(j, "partition_start", ["token", "order"])
    return j.select(*TRADE_COLUMNS, "token", "order", "ledger", "partition_start", "position")


def _asset(kind: str) -> Column:
    return F.when(F.col(f"{kind}_asset_type") == NATIVE, F.lit(NATIVE)).otherwise(
        F.concat(F.col(f"{kind}_asset_code"), F.lit(":"), F.col(f"{kind}_asset_issuer")))


def pair_daily_ohlc(ledgers: DataFrame, trades: DataFrame) -> DataFrame:
    """Daily open/high/low/close price and volumes per asset pair.

    Open and close are the prices of the first and last trade by numeric (token, order),
    found with ``min_by``/``max_by`` -- no sort of the day's trades.
    """
    t = trade_ingest(ledgers, trades).select(
        utc_date(iso_timestamp("ledger_close_time")).alias("date"), _asset("base").alias("base_asset"),
        _asset("counter").alias("counter_asset"),
        F.try_divide(F.col("price_n").cast("double"), F.col("price_d").cast("double")).alias("price"),
        F.struct("token", "order").alias("_k"),
        F.col("base_amount").try_cast("decimal(38,7)").alias("base_amount"),
        F.col("counter_amount").try_cast("decimal(38,7)").alias("counter_amount"))
    return t.groupBy("date", "base_asset", "counter_asset").agg(
        F.count(F.lit(1)).alias("trades"), F.min_by("price", "_k").alias("open"), F.max("price").alias("high"),
        F.min("price").alias("low"), F.max_by("price", "_k").alias("close"),
        F.sum("base_amount").cast("decimal(38,7)").alias("base_volume"),
        F.sum("counter_amount").cast("decimal(38,7)").alias("counter_volume"))


def trade_volume_daily(ledgers: DataFrame, trades: DataFrame) -> DataFrame:
    """Per day and asset: trades with the asset on either side, volume by side and distinct traders.

    Each trade yields a row per side and account, so one aggregation counts both.  A trade of
    an asset against itself counts once; an asset with a missing part is null.
    """
    t = trade_ingest(ledgers, trades).select(
        utc_date(iso_timestamp("ledger_close_time")).alias("date"), _asset("base").alias("base"), _asset("counter").alias("counter"),
        "base_account", "counter_account", *[F.col(f"{side}_amount").try_cast("decimal(38,7)").alias(f"{side}_amount") for side in ("base", "counter")])
    zero = F.lit(0).cast("decimal(38,7)")
    new = F.when(F.col("base").eqNullSafe(F.col("counter")), 0).otherwise(1)
    sides = F.array(
        F.struct(F.col("base").alias("asset"), F.lit(1).alias("trades"), F.col("base_amount").alias("base_volume"), zero.alias("counter_volume"), F.col("base_account").alias("trader")),
        F.struct(F.col("base").alias("asset"), F.lit(0).alias("trades"), zero.alias("base_volume"), zero.alias("counter_volume"), F.col("counter_account").alias("trader")),
        F.struct(F.col("counter").alias("asset"), new.alias("trades"), zero.alias("base_volume"), F.col("counter_amount").alias("counter_volume"), F.col("base_account").alias("trader")),
        F.struct(F.col("counter").alias("asset"), F.lit(0).alias("trades"), zero.alias("base_volume"), zero.alias("counter_volume"), F.col("counter_account").alias("trader")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,7)")
    part = lambda c: F.col(c).cast("decimal(37,7)")  # a sum of two needs the digit left free to stay exact
    return (t.select("date", F.explode(sides).alias("s")).select("date", "s.*").groupBy("date", "asset")
            .agg(F.sum("trades").alias("trades"), total("base_volume").alias("base_volume"), total("counter_volume").alias("counter_volume"),
                 F.count_distinct("trader").alias("traders"))
            .select("date", "asset", "trades", "base_volume", "counter_volume",
                    (part("base_volume") + part("counter_volume")).alias("volume"), "traders"))


def round_trip_volume(ledgers: DataFrame, trades: DataFrame) -> DataFrame:
    """Per day and asset: volume moved between accounts, and how much of it went back and forth between the same two.

    A trade moves an asset each way.  Moves are summed per pair of accounts and direction
    before anything else, so traders that deal with each other all day make one row.
    """
    t = trade_ingest(ledgers, trades).where(F.col("base_account").isNotNull() & F.col("counter_account").isNotNull())

    def move(asset: str, giver: str, taker: str) -> Column:
        return F.struct(_asset(asset).alias("asset"), F.col(f"{asset}_amount").try_cast("decimal(38,7)").alias("amount"),
                        F.col(f"{giver}_account").alias("giver"), F.col(f"{taker}_account").alias("taker"))

    moves = t.select(utc_date(iso_timestamp("ledger_close_time")).alias("date"),
                     F.inline(F.array(move("base", "base", "counter"), move("counter", "counter", "base"))))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,7)")
    part = lambda c: F.col(c).cast("decimal(37,7)")  # a sum of two needs the digit left free to stay exact
    amount, giver, taker = F.col("amount"), F.col("giver"), F.col("taker")
    pairs = (moves.groupBy("date", "asset", F.least(giver, taker).alias("one"), F.greatest(giver, taker).alias("other"))
             .agg(total(amount).alias("moved"), total(F.when(giver == taker, amount)).alias("self"),
                  total(F.when(giver < taker, amount)).alias("there"), total(F.when(giver > taker, amount)).alias("back")))
    back_and_forth = F.least(part("there"), part("back"))
    return (pairs.withColumn("round", back_and_forth + back_and_forth).groupBy("date", "asset")
            .agg(total("moved").alias("moved"), total("self").alias("self_traded"), total("round").alias("round_trip"))
            .withColumn("suspect_share", F.try_divide((part("self_traded") + part("round_trip")).cast("double"), F.col("moved").cast("double"))))


# ---------------------------------------------------------------------------- checks and daily tables

def token_continuity(ledgers: DataFrame) -> DataFrame:
    """Ledgers whose token is not exactly one step (2^32) above the previous stored ledger of the partition."""
    led = distinct_ledgers(ledgers).withColumn("token", F.col("paging_token").try_cast("bigint"))
    w = Window.partitionBy("partition_start").orderBy("sequence")
    led = (led.withColumn("prev_sequence", F.lag("sequence").over(w))
           .withColumn("token_step", F.col("token") - F.lag("token").over(w)))
    return (led.where(F.col("prev_sequence").isNotNull()
                      & ~F.col("token_step").eqNullSafe(F.lit(LEDGER_TOKEN_STEP)))
            .select("partition_start", "sequence", "prev_sequence", "token_step"))


def close_intervals(ledgers: DataFrame) -> DataFrame:
    """Seconds between consecutive ledger closes, per UTC day (equi join on sequence - 1)."""
    led = distinct_copies(ledgers, ["sequence", "closed_at"]).select("sequence", iso_timestamp("closed_at").alias("ts"))
    prev = led.select((F.col("sequence") + 1).alias("sequence"), F.col("ts").alias("prev_ts"))
    j = led.join(prev, "sequence", "inner")
    seconds = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(1e6)
    return (j.select(utc_date(F.col("ts")).alias("date"), seconds.alias("s"))
            .groupBy("date").agg(F.count(F.lit(1)).alias("intervals"), F.avg("s").alias("mean_seconds"),
                                 F.max("s").cast("double").alias("max_seconds")))


def ledger_activity_audit(ledgers: DataFrame, pages: DataFrame) -> DataFrame:
    """Ledgers whose declared transaction or operation counts differ from the landed records."""
    led = distinct_copies(ledgers, ["sequence", "successful_transaction_count", "failed_transaction_count",
                                    "operation_count"])
    tx = (_transaction_records(pages).groupBy("ledger")
          .agg(F.count_if(F.col("successful")).alias("landed_successful"),
               F.count_if(~F.col("successful")).alias("landed_failed")))
    ops = (_operation_records(pages).groupBy("ledger")
           .agg(F.count_if(F.col("transaction_successful")).alias("landed_operations")))
    j = (led.select("sequence", F.col("successful_transaction_count").alias("declared_successful"),
                    F.col("failed_transaction_count").alias("declared_failed"),
                    F.col("operation_count").alias("declared_operations"))
         .join(tx.withColumnRenamed("ledger", "sequence"), "sequence", "left")
         .join(ops.withColumnRenamed("ledger", "sequence"), "sequence", "left"))
    landed = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
              for c in ("landed_successful", "landed_failed", "landed_operations")}

    def differs(declared: str, landed_col: Column) -> Column:
        d = F.col(declared)
        return F.when(d.isNull(), landed_col != 0).otherwise(d != landed_col)

    bad = (differs("declared_successful", landed["landed_successful"])
           | differs("declared_failed", landed["landed_failed"])
           | differs("declared_operations", landed["landed_operations"]))
    return j.where(bad).select("sequence", "declared_successful", landed["landed_successful"].alias("landed_successful"),
                               "declared_failed", landed["landed_failed"].alias("landed_failed"),
                               "declared_operations", landed["landed_operations"].alias("landed_operations"))


def daily_network_metrics(ledgers: DataFrame, pages: DataFrame) -> DataFrame:
    """Daily usage: source accounts, transactions, successes, operations and fees on a calendar."""
    tx = transaction_ingest(ledgers, pages).select(
        utc_date(iso_timestamp("created_at")).alias("date"), "source_account", "successful", "operation_count",
        F.col("fee_charged").try_cast("bigint").alias("fee"))
    daily = tx.groupBy("date").agg(
        F.count_distinct("source_account").alias("active_addresses"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("successful")).alias("successful_transactions"),
        F.sum("operation_count").alias("operations"),
        sum_in_units(F.col("fee"), XLM_DECIMALS).alias("transaction_fees"))
    firsts = (tx.where(F.col("source_account").isNotNull()).groupBy("source_account")
              .agg(F.min("date").alias("date")).groupBy("date").agg(F.count(F.lit(1)).alias("new_addresses")))
    days = fill_calendar(daily, [c for c in daily.columns if c != "date"]).join(firsts, "date", "left")

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    fees = f"decimal(38,{XLM_DECIMALS})"
    return days.select(
        "date", F.lit(NETWORK).alias("network"), F.lit(SLUG).alias("slug"),
        zero("active_addresses").alias("active_addresses"), zero("new_addresses").alias("new_addresses"),
        (zero("active_addresses") - zero("new_addresses")).alias("returning_addresses"),
        zero("total_transactions").alias("total_transactions"),
        zero("successful_transactions").alias("successful_transactions"),
        (zero("total_transactions") - zero("successful_transactions")).alias("unsuccessful_transactions"),
        zero("operations").alias("operations"),
        F.coalesce(F.col("transaction_fees"), F.lit(0).cast(fees)).cast(fees).alias("transaction_fees"),
        F.lit(FEE_TOKEN).alias("transaction_fee_token"))


def operation_type_daily(ledgers: DataFrame, pages: DataFrame) -> DataFrame:
    """Per day and operation type: operations, successful, failed and distinct sources."""
    ops = operation_ingest(ledgers, pages).withColumn("date", utc_date(iso_timestamp("created_at")))
    return (ops.groupBy("date", "type").agg(
        F.count(F.lit(1)).alias("operations"),
        F.count_if(F.col("transaction_successful")).alias("successful"),
        F.count_distinct("source_account").alias("sources"))
        .select("date", "type", "operations", "successful",
                (F.col("operations") - F.col("successful")).alias("failed"), "sources"))


def account_daily_flow(ledgers: DataFrame, pages: DataFrame) -> DataFrame:
    """Per account, UTC day and asset: amounts received and sent by successful payment operations.

    Each payment is two legs, a debit of its sender and a credit of its receiver, so an
    account that pays itself nets to zero.  Amounts are exact seven-place decimals.
    """
    ops = operation_ingest(ledgers, pages).where((F.col("type") == "payment") & F.col("transaction_successful"))
    d = F.col("details")
    asset = F.when(d["asset_type"] == NATIVE, F.lit(NATIVE)).otherwise(
        F.concat(d["asset_code"], F.lit(":"), d["asset_issuer"]))
    amount = d["amount"].try_cast("decimal(38,7)")
    legs = ops.select(utc_date(iso_timestamp("created_at")).alias("date"), asset.alias("asset"), F.inline(F.array(
        F.struct(d["from"].alias("account"), (-amount).alias("amount")),
        F.struct(d["to"].alias("account"), amount.alias("amount")))))
    dec = "decimal(38,7)"
    received = F.coalesce(F.sum(F.when(F.col("amount") > 0, F.col("amount"))), F.lit(0).cast(dec)).cast(dec)
    sent = F.coalesce(F.sum(F.when(F.col("amount") < 0, -F.col("amount"))), F.lit(0).cast(dec)).cast(dec)
    # the net is summed directly: subtracting two decimal(38,7) sums would round to 6 places
    net = F.coalesce(F.sum("amount"), F.lit(0).cast(dec)).cast(dec)
    return legs.groupBy("account", "date", "asset").agg(received.alias("received"), sent.alias("sent"),
                                                        net.alias("net"), F.count(F.lit(1)).alias("legs"))
