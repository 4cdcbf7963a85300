"""Volumes, holders and fees of small made-up rows, with results worked out by hand."""

import datetime as dt
import json
from decimal import Decimal

from chainlake.plans import hedera, stellar, xrp


def test_token_holders(spark):
    legs = lambda *moves: json.dumps([{"token_id": t, "account": a, "amount": n, "is_approval": False} for t, a, n in moves])
    rows = [("9.000000000", "x", "CRYPTOTRANSFER", "SUCCESS", legs(("t", "a", 30), ("t", "b", 10), ("t", "c", -40))),
            ("10.000000000", "y", "CRYPTOTRANSFER", "SUCCESS", legs(("t", "b", -10), ("t", "a", 10), (None, "a", 5))),
            ("11.000000000", "z", "CRYPTOTRANSFER", "FAIL", legs(("t", "d", 99)))]
    txns = spark.createDataFrame(rows, "consensus_timestamp string, transaction_id string, name string, result string, token_transfers string")
    got = {r["account"]: (r["balance"], r["last_moved"], r["share"]) for r in hedera.token_holders(txns).collect()}
    assert got == {"a": (40, "10.000000000", 1.0), "c": (-40, "9.000000000", None)}


def test_fee_burn(spark):
    when = dt.datetime(2023, 1, 3)
    rows = [(f"h{i}", "2023-Jan-02 10:00:00.000000000 UTC", "a", None, kind, fee, i, when) for i, (kind, fee) in
            enumerate([("Payment", 3_000_000), ("Payment", 0), (None, 1_000_000), ("payment", 0)])]
    raw = spark.createDataFrame(rows + rows[:1], "hash string, close_time_human string, account string, meta_data string, "
                                                 "transaction_type string, fee long, ledger_index long, loaded_at timestamp")
    got = {r["transaction_type"]: (r["transactions"], r["fees_xrp"], r["month_fees_xrp"], r["fee_share"], r["transaction_share"])
           for r in xrp.fee_burn_monthly(raw).collect()}
    assert got == {"Payment": (2, Decimal(3), Decimal(4), 0.75, 0.5), None: (1, Decimal(1), Decimal(4), 0.25, 0.25),
                   "payment": (1, Decimal(0), Decimal(4), 0.0, 0.25)}


def test_trade_volume_adds_up_to_all_trades(spark, odd):
    from pyspark.sql import functions as F
    ledgers, trades = (spark.read.parquet(f"{odd}/stellar_{t}.parquet") for t in ("ledgers", "trades"))
    landed = stellar.trade_ingest(ledgers, trades)
    daily = stellar.trade_volume_daily(ledgers, trades)
    assert all(r["volume"] == r["base_volume"] + r["counter_volume"] for r in daily.collect())
    got = daily.agg(F.sum("base_volume"), F.sum("counter_volume"), F.sum("trades")).first()
    want = landed.agg(*[F.sum(F.col(f"{s}_amount").try_cast("decimal(38,7)")) for s in ("base", "counter")], F.count("*")).first()
    assert (got[0], got[1]) == (want[0], want[1]) and want[2] <= got[2] <= 2 * want[2]


def test_round_trips_match_sums_per_pair(spark, odd):
    from collections import defaultdict
    from decimal import Decimal

    from chainlake.plans import stellar
    from chainlake.sources.tables import read_table
    tables = read_table(spark, odd, "stellar_ledgers"), read_table(spark, odd, "stellar_trades")
    moved = defaultdict(lambda: defaultdict(Decimal))
    for r in stellar.trade_ingest(*tables).collect():
        if r["base_account"] is None or r["counter_account"] is None:
            continue
        for side, giver, taker in (("base", r["base_account"], r["counter_account"]), ("counter", r["counter_account"], r["base_account"])):
            parts = r[f"{side}_asset_code"], r[f"{side}_asset_issuer"]
            asset = "native" if r[f"{side}_asset_type"] == "native" else None if None in parts else parts
            moved[r["ledger_close_time"][:10], asset][giver, taker] += Decimal(r[f"{side}_amount"])
    want = []
    for pairs in moved.values():
        twice = sum(min(amount, pairs.get((b, a), Decimal(0))) for (a, b), amount in pairs.items() if a != b)
        want.append((sum(pairs.values()), sum(v for (a, b), v in pairs.items() if a == b), twice))
    found = stellar.round_trip_volume(*tables).collect()
    assert sorted((r["moved"], r["self_traded"], r["round_trip"]) for r in found) == sorted(want) and any(w[2] for w in want)
    assert all(0 <= r["suspect_share"] <= 1 for r in found if r["suspect_share"] is not None)
