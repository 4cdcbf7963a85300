"""Daily usage of all networks side by side, with the addresses active over the last days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.timestamps import consensus_date, iso_timestamp, utc_date
from chainlake.plans import hedera, stellar, xrp

SPANS = (7, 30)
USAGE_COLUMNS = ["new_addresses", "returning_addresses", "total_transactions", "successful_transactions", "unsuccessful_transactions"]


def active_within(active: DataFrame, calendar: DataFrame, days: int) -> DataFrame:
    """``network``, ``date`` and ``active_addresses_<days>d`` for each row of ``calendar`` (``network``, ``date``).

    ``active`` has one row per network, address and day of activity.  An address counts from
    such a day on until ``days`` days have passed or it is active again, so each row adds one
    arrival and one departure, and a running sum over the days gives the distinct addresses
    without pairing addresses with every day that they count for.
    """
    next_day = F.lead("date").over(Window.partitionBy("network", "address").orderBy("date"))
    leaves = F.least(F.date_add("date", days), next_day)
    change = F.array(F.struct(F.col("date"), F.lit(1).alias("change")), F.struct(leaves.alias("date"), F.lit(-1).alias("change")))
    moves = active.select("network", change.alias("moves")).select("network", F.inline("moves"))
    per_day = (moves.unionByName(calendar.select("network", "date", F.lit(0).alias("change")))
               .groupBy("network", "date").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("network").orderBy("date")     # one row per network and day
    return per_day.select("network", "date", F.sum("change").over(so_far).alias(f"active_addresses_{days}d"))


def usage_daily(xrp_txns: DataFrame, hedera_txns: DataFrame, stellar_ledgers: DataFrame, stellar_pages: DataFrame) -> DataFrame:
    """One row per network and day of its own usage table, fees in the network's coin."""
    usage = None
    for table in (xrp.network_usage_metrics(xrp_txns), hedera.daily_network_metrics(hedera_txns),
                  stellar.daily_network_metrics(stellar_ledgers, stellar_pages)):
        table = table.select("network", "date", "slug", "active_addresses", *USAGE_COLUMNS,
                             F.col("transaction_fees").cast("decimal(38,8)").alias("transaction_fees"), "transaction_fee_token")
        usage = table if usage is None else usage.unionByName(table)
    payments = stellar.transaction_ingest(stellar_ledgers, stellar_pages)
    active = (xrp.active_accounts(xrp_txns).select(F.lit(xrp.NETWORK).alias("network"), F.col("account").alias("address"), "date")
              .unionByName(hedera_txns.select(F.lit(hedera.NETWORK).alias("network"), F.substring_index("transaction_id", "-", 1).alias("address"),
                                              consensus_date("consensus_timestamp").alias("date")))
              .unionByName(payments.select(F.lit(stellar.NETWORK).alias("network"), F.col("source_account").alias("address"),
                                           utc_date(iso_timestamp("created_at")).alias("date")))
              .where("address is not null and date is not null").distinct())
    calendar = usage.select("network", "date")
    for days in SPANS:
        usage = usage.join(active_within(active, calendar, days), ["network", "date"])
    return usage.select("network", "date", "slug", "active_addresses", *[f"active_addresses_{d}d" for d in SPANS], *USAGE_COLUMNS,
                        "transaction_fees", "transaction_fee_token")
