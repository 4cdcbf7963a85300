"""Usage of all networks together, and acceptance tests in one network's traffic."""

import base64
from datetime import timedelta

from pyspark.sql import functions as F

from chainlake import jobs
from chainlake.plans import hedera, xrp
from chainlake.sources.tables import read_table


def test_rolling_addresses_match_a_count_of_each_window(spark, odd):
    found = {(r["network"], r["date"]): r for r in jobs.all_networks_usage_daily(spark, odd).collect()}
    tables = [jobs.xrp_network_usage_metrics(spark, odd), jobs.hedera_daily_network_metrics(spark, odd), jobs.stellar_daily_network_metrics(spark, odd)]
    assert len(found) == sum(t.count() for t in tables)
    assert all(r["active_addresses"] <= r["active_addresses_7d"] <= r["active_addresses_30d"] for r in found.values())
    rows = xrp.active_accounts(read_table(spark, odd, "xrp_txns")).where("account is not null").distinct().collect()
    days = {}
    for r in rows:
        days.setdefault(r["date"], set()).add(r["account"])
    usage = [r for (network, _), r in found.items() if network == xrp.NETWORK]
    assert usage
    for r in usage:
        for span in (7, 30):
            want = set().union(*(days.get(r["date"] - timedelta(days=n), set()) for n in range(span)))
            assert r[f"active_addresses_{span}d"] == len(want), (r["date"], span)


def test_acceptance_tests_are_told_by_their_memo(spark):
    encode = lambda b: base64.b64encode(b).decode()
    memos = [encode(b"Mirror Node acceptance test: 5"), encode(b"\xff\xfeacceptance test\x00"), encode(b"Acceptance Test"), "acceptance test", "", None, "!!", encode(b"x" * 300)]
    rows = [(f"{86_400 + i}.000000000", "A" if i < 6 else "B", i + 1, m) for i, m in enumerate(memos)]
    txns = spark.createDataFrame(rows + rows[:1], "consensus_timestamp string, name string, charged_tx_fee long, memo_base64 string")
    found = {r["name"]: r for r in hedera.acceptance_test_load(txns).withColumn("date", F.col("date").cast("string")).collect()}
    assert tuple(found["A"]) == ("1970-01-02", "A", 6, 2, 2 / 6, 21, 3) and tuple(found["B"]) == ("1970-01-02", "B", 2, 0, 0.0, 15, 0)
