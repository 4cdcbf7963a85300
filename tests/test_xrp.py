import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from chainlake.plans import xrp
from chainlake.plans.xrp_incremental import IncrementalXrpTables
from chainlake.sources.tables import read_table

RAW = ("hash string, close_time_human string, account string, meta_data string, transaction_type string, "
       "fee long, ledger_index long, loaded_at timestamp")


def _row(h, day, account, kind, ok=True, fee=12, loaded=None):
    meta = '{"TransactionResult":"%s"}' % ("tesSUCCESS" if ok else "tecNO_DST")
    close = dt.datetime(2024, 3, day, 12, 0, 0)
    return (h, close.strftime("%Y-%b-%d %H:%M:%S.000000000 UTC"), account, meta, kind, fee, 1,
            loaded or close + dt.timedelta(minutes=5))


def test_escrow_balance_counts_one_sided_days(spark):
    # made-up rows: day 1 only creations, day 3 only a closure, day 2 empty
    rows = [_row("a", 1, "r1", "EscrowCreate"), _row("b", 1, "r2", "EscrowCreate"),
            _row("c", 3, "r1", "EscrowFinish"), _row("d", 3, "r1", "EscrowCancel", ok=False)]
    got = {r.date.day: r for r in xrp.active_contracts(spark.createDataFrame(rows, RAW)).collect()}
    assert [got[d].active_contracts for d in (1, 2, 3)] == [2, 2, 1]
    assert got[2].daily_change == 0 and got[3].closed == 1


def test_malformed_metadata_is_not_success(spark):
    rows = [_row("a", 1, "r1", "Payment"), ("b", "2024-Mar-01 00:00:01.000000000 UTC", "r1",
                                             '{"TransactionResult":"tesSUCC', "Payment", 10, 1, None),
            ("c", "2024-Mar-01 00:00:02.000000000 UTC", None, None, None, 10, 1, None)]
    p = {r.hash: r for r in xrp.transactions_parsed(spark.createDataFrame(rows, RAW)).collect()}
    assert p["a"].transaction_result == "tesSUCCESS" and p["b"].transaction_result is None
    usage = xrp.network_usage_metrics(spark.createDataFrame(rows, RAW)).first()
    assert (usage.total_transactions, usage.successful_transactions, usage.active_addresses) == (3, 1, 1)


def test_usage_table_passes_its_checks(spark, sf_small):
    assert xrp.usage_table_violations(xrp.network_usage_metrics(read_table(spark, sf_small, "xrp_txns"))
                                      .where("active_contracts >= 0")).count() == 0


def test_checks_report_each_violation(spark, sf_small):
    usage = xrp.network_usage_metrics(read_table(spark, sf_small, "xrp_txns"))
    first = usage.orderBy("date").limit(1)
    broken = usage.unionByName(first.withColumn("network", F.lit("BTC")).withColumn("new_addresses", F.lit(-1).cast("bigint")))
    checks = {(r.check, r.column_name) for r in xrp.usage_table_violations(broken).collect()}
    assert {("unique", "date"), ("accepted_values", "network"), ("min_value", "new_addresses")} <= checks


def test_approx_active_within_bounds(spark, odd):
    raw = read_table(spark, odd, "xrp_txns")
    approx = xrp.active_addresses_approx(raw)
    exact = xrp.active_addresses(raw).withColumnRenamed("active_addresses", "exact")
    day = approx.where("grain = 'day'").join(exact.withColumnRenamed("date", "period_start"), "period_start")
    for r in day.collect():
        bound = 0.05 * r.exact if r.exact >= 1000 else 50
        assert abs(r.approx_active_addresses - r.exact) <= bound
    weeks = approx.where("grain = 'week'").collect()
    assert weeks and all(r.period_start.weekday() == 0 for r in weeks)


def test_fee_quantiles_rank_bound(spark, odd):
    raw = read_table(spark, odd, "xrp_txns")
    q = {r.date: r for r in xrp.fee_quantiles(raw).collect()}
    fees = {}
    for r in xrp.transactions_parsed(raw).where("fee is not null and fee != 0").collect():
        fees.setdefault(r.date, []).append(r.fee)
    for d, vals in fees.items():
        vals.sort()
        n = len(vals)
        assert q[d].n_fees == n and q[d].fee_max == vals[-1]
        for level, got in ((0.5, q[d].fee_p50), (0.9, q[d].fee_p90), (0.99, q[d].fee_p99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(rk - level * n) for rk in ranks) <= max(0.01 * n, 1)


def landed_until(raw, *days):
    """The raw table as it stood on each of ``days``, and as it is."""
    return [*(raw.where(F.col("loaded_at") < F.lit(day)) for day in days), raw]


def test_large_lookback_is_full_history(spark, sf_small):
    raw = read_table(spark, sf_small, "xrp_txns")
    got = IncrementalXrpTables(spark, tempfile.mkdtemp(prefix="xrp-inc-full-"), lookback_days=10_000).run(raw, "quarter")
    want = xrp.network_usage_metrics(raw).select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_usage_table_write_replaces_only_rewritten_dates(spark, sf_small):
    usage = xrp.network_usage_metrics(read_table(spark, sf_small, "xrp_txns"))
    path = tempfile.mkdtemp(prefix="usage-")
    xrp.write_usage_table(usage, path)
    first_day = usage.agg(F.min("date")).first()[0]
    # rewrite one date with a made-up change; every other date must stay as written
    xrp.write_usage_table(usage.where(F.col("date") == F.lit(first_day))
                          .withColumn("total_transactions", F.lit(-1).cast("bigint")), path)
    stored = spark.read.parquet(path)
    assert stored.count() == usage.count()
    assert stored.where(F.col("total_transactions") == -1).select("date").collect()[0][0] == first_day
    assert xrp.usage_table_violations(stored.select(*usage.columns)).where(
        "check = 'min_value' and column_name = 'total_transactions'").count() == 1


def test_incremental_restart_after_any_write(spark, monkeypatch):
    """Two made-up loads; the second stops right after each of its writes in turn and is repeated."""
    from pyspark.sql.readwriter import DataFrameWriter
    rows = [(f"h{i}", f"2023-Jan-{1 + i % 20:02d} 10:00:00.000000000 UTC" if i < 20 else f"2023-Feb-{1 + i % 9:02d} 10:00:00.000000000 UTC",
             f"a{i % 7}", '{"TransactionResult": "tesSUCCESS"}', "EscrowCreate" if i % 3 else "Payment", 10, i,
             dt.datetime(2023, 1 if i < 20 else 2, 25)) for i in range(45)]
    raw = spark.createDataFrame(rows, "hash string, close_time_human string, account string, meta_data string, "
                                      "transaction_type string, fee long, ledger_index long, loaded_at timestamp")
    whole = sorted(map(tuple, IncrementalXrpTables(spark, tempfile.mkdtemp(prefix="xrp-inc-whole-")).run(raw).collect()))
    assert sum(r[3] for r in whole) == 45
    original, calls = DataFrameWriter.parquet, []
    steps = landed_until(raw, dt.datetime(2023, 2, 1))
    for stop in range(1, 11):            # each load makes five writes
        calls.clear()

        def stopping(self, *args, stop=stop, **kwargs):
            original(self, *args, **kwargs)
            calls.append(1)
            if len(calls) == stop:
                raise RuntimeError("stopped after a write")

        root = tempfile.mkdtemp(prefix="xrp-inc-stop-")
        monkeypatch.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(RuntimeError, match="stopped after a write"):
            for step in steps:
                IncrementalXrpTables(spark, root).run(step)
        monkeypatch.setattr(DataFrameWriter, "parquet", original)
        assert sorted(map(tuple, IncrementalXrpTables(spark, root).run(raw).collect())) == whole, stop


def test_uncorrected_usage_counts_copies(spark):
    """Made-up rows: one transaction landed twice counts twice, and failed ones count as transactions."""
    row = ("h1", "2023-Jan-01 10:00:00.000000000 UTC", "a", '{"TransactionResult": "tesSUCCESS"}', "Payment", 2_000_000, 1, dt.datetime(2023, 1, 1))
    failed = ("h2", "2023-Jan-01 11:00:00.000000000 UTC", "b", '{"TransactionResult": "tecPATH_DRY"}', "Payment", 1_000_000, 2, dt.datetime(2023, 1, 1))
    raw = spark.createDataFrame([row, row, failed], "hash string, close_time_human string, account string, meta_data string, "
                                                    "transaction_type string, fee long, ledger_index long, loaded_at timestamp")
    got = xrp.network_usage_metrics_uncorrected(raw).first()
    assert (got["active_addresses"], got["total_transactions"], got["successful_transactions"], int(got["transaction_fees"])) == (2, 3, 2, 5)


def test_missing_transactions_are_told_by_their_numbers(spark, monkeypatch):
    """Made-up ledgers: 5 lacks number 1, 6 has no known number, 7 to 9 are absent, 10 is whole, 25 lacks its first two."""
    monkeypatch.setattr(xrp, "LEDGERS_PER_BUCKET", 10)
    row = lambda h, ledger, meta, day=1: (h, f"2023-Jan-{day:02d} 10:00:00.000000000 UTC", "a", meta, "Payment", 10, ledger, dt.datetime(2023, 1, 1))
    index = lambda n: f'{{"TransactionIndex": {n}, "TransactionResult": "tesSUCCESS"}}'
    rows = [row("a", 5, index(0)), row("b", 5, index(2)), row("c", 6, None), row("d", 6, '{"TransactionInd'), row("e", 10, index(0), 2), row("f", 25, index(2), 2)]
    raw = spark.createDataFrame(rows + rows[:2], "hash string, close_time_human string, account string, meta_data string, "
                                                 "transaction_type string, fee long, ledger_index long, loaded_at timestamp")
    found = [tuple(r)[1:] for r in xrp.missing_transactions(raw).orderBy("date").collect()]
    assert found == [(2, 4, 1, 0.2, 0), (2, 2, 2, 0.5, 3 + 14)]
