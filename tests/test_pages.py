"""Landed REST answers and the requests still needed, on small tables with results worked out by hand."""

import json
from datetime import datetime

from chainlake.plans import pages, requests

PAGES = "url string, kind string, fetched_at timestamp, http_status int, body string"
EARLY, LATE = datetime(2024, 6, 1), datetime(2024, 6, 2)
STEP = 1 << 32


def _block(number, start, end):
    return json.dumps({"number": number, "count": 1, "timestamp": {"from": f"{start}.000000000", "to": f"{end}.999999999"}})


def _transaction(second, **fields):
    return {"consensus_timestamp": f"{second}.000000000", "transaction_id": "0.0.5-1-1", "name": "CRYPTOTRANSFER", **fields}


def test_answers_become_transactions_with_their_blocks(spark, tmp_path):
    first = {"transactions": [_transaction(101, transfers=[{"amount": -5, "account": "0.0.5"}], bytes=None), _transaction(100)],
             "links": {"next": "/page2"}}
    rows = [("b/1", "block", EARLY, 200, _block(1, 100, 109)), ("b/2", "block", EARLY, 200, _block(2, 110, 119)),
            ("b/3", "block", EARLY, 429, None), ("b/2", "block", EARLY, 500, "{"),
            ("t/1", "transactions", EARLY, 200, json.dumps(first, separators=(",", ":"))),
            ("t/2", "transactions", EARLY, 200, json.dumps({"transactions": []})),
            ("t/3", "transactions", EARLY, 200, json.dumps({"transactions": [_transaction(110, result="OLD"), _transaction(500)]})),
            ("t/4", "transactions", LATE, 200, json.dumps({"transactions": [_transaction(110, result="NEW")]})),
            ("t/5", "transactions", LATE, 200, '{"transactions": [{"consensus_timestamp": "102.0')]
    landed = spark.createDataFrame(rows + rows[:3], PAGES)
    found = pages.land_hedera(spark, landed, str(tmp_path)).orderBy("position").collect()
    assert [(r["consensus_ns"] // 10**9, r["block_number"], r["position"], r["result"]) for r in found] == [
        (100, 1, 0, None), (101, 1, 1, None), (110, 2, 2, "NEW")]
    assert found[1]["transfers"] == '[{"amount":-5,"account":"0.0.5"}]' and found[0]["transfers"] is None
    unanswered = spark.read.parquet(f"{tmp_path}/unanswered_requests.parquet").collect()
    assert {tuple(r) for r in unanswered} == {("block", "b/3"), ("transactions", "t/5")}


def test_cursor_lists_become_trades_of_read_ledgers(spark, tmp_path):
    def listed(kind, at, *records):
        return (f"{kind}/{len(records)}", kind, at, 200, json.dumps({"_embedded": {"records": records}}))

    def trade(ledger, order, **more):
        token = f"{ledger * STEP + 5}-{order}"
        return {"id": token, "paging_token": token, "price": {"n": 3, "d": "7"}, **more}

    ledgers = [{"id": f"l{n}", "sequence": n, "paging_token": str(n * STEP)} for n in (10, 11)]
    landed = spark.createDataFrame([
        listed("ledgers", EARLY, *ledgers), listed("ledgers", EARLY, ledgers[1]),
        listed("trades", EARLY, trade(10, 10), trade(10, 2), trade(11, 0, base_amount="1")),
        listed("trades", LATE, trade(11, 0, base_amount="2"), trade(12, 0))], PAGES)
    found = pages.land_stellar(spark, landed, str(tmp_path)).orderBy("position").collect()
    assert [(r["ledger"], r["order"], r["position"], r["base_amount"]) for r in found] == [
        (10, 2, 0, None), (10, 10, 1, None), (11, 0, 2, "2")]
    assert {(r["price_n"], r["price_d"]) for r in found} == {(3, 7)}


def test_unfinished_reads(spark):
    def linked(to):
        return json.dumps({"links": {"next": to}})

    chain = spark.createDataFrame([
        ("https://h/a", "block", EARLY, 200, linked("/b")), ("https://h/b", "block", EARLY, 503, None),
        ("https://h/c", "block", EARLY, 200, "{"), ("https://h/c", "block", LATE, 200, linked(None)),
        ("https://h/d?x=1", "transactions", EARLY, 200, linked("/e?x=2")),
        ("https://h/self", "transactions", EARLY, 200, linked("https://h/self"))], PAGES)
    other = spark.createDataFrame([("https://s/1", "trades", EARLY, 200, json.dumps({"_links": {"next": {"href": "https://s/2"}}}))], PAGES)
    assert {tuple(r) for r in pages.unfinished_reads(chain, other).collect()} == {
        ("hedera", "https://h/b", "block", "failed"), ("hedera", "https://h/e?x=2", "transactions", "not_asked"),
        ("stellar", "https://s/2", "trades", "not_asked")}


def test_lookups_and_their_answers(spark):
    txns = spark.createDataFrame([
        ("1.0", "T1", "CONTRACTCALL", "SUCCESS", "0.0.7"), ("1.0", "T1", "CONTRACTCALL", "SUCCESS", "0.0.7"),
        ("2.0", "T1", "CONSENSUSSUBMITMESSAGE", "SUCCESS", None), ("3.0", "T3", "TOKENMINT", "FAILED", "0.0.8"),
        ("4.0", "T4", "ETHEREUMTRANSACTION", "SUCCESS", None)],
        "consensus_timestamp string, transaction_id string, name string, result string, entity_id string")
    responses = spark.createDataFrame([("contract_result", "0.0.7@1.0", 200, "{}"), ("state_proof", "T1", 200, "{"), ("state_proof", "T4", 404, "{}")],
                                      "kind string, request_key string, http_status int, body string")
    found = requests.hedera_lookups(txns, responses).select("kind", "path", "answered").collect()
    assert sorted(map(tuple, found)) == [
        ("contract_actions", "/api/v1/contracts/results/T1/actions", False),
        ("contract_result", "/api/v1/contracts/0.0.7/results/1.0", True),
        ("contract_state", "/api/v1/contracts/0.0.7/state/?timestamp=1.0", None),
        ("message", "/api/v1/topics/messages/2.0", False),
        ("state_proof", "/api/v1/transactions/T1/stateproof", False), ("state_proof", "/api/v1/transactions/T4/stateproof", False)]


def test_ledger_reads(spark):
    ledgers = spark.createDataFrame([(2, 1, 0, 0, None), (3, 0, None, 1, None), (3, 0, None, 1, None), (1500, 0, 0, 0, 0)],
                                    "sequence long, successful_transaction_count long, failed_transaction_count long, operation_count long, tx_set_operation_count long")
    found = requests.stellar_reads(ledgers).collect()
    tail = "order=asc&limit=200"
    reads = {(r["kind"], r["path"]): (r["partition_start"], r["end_token"]) for r in found}
    assert len(reads) == len(found)
    assert reads.pop(("ledgers", f"/ledgers?cursor={2 * STEP - 1}&{tail}")) == (2, 721 * STEP)
    assert reads.pop(("transactions", f"/ledgers/2/transactions?{tail}&include_failed=true")) == (2, None)
    for kind in ("operations", "effects"):
        assert reads.pop((kind, f"/ledgers/3/{kind}?{tail}&include_failed=true")) == (2, None)
    low, high = 2 * STEP - 1, 4 * STEP - 1
    cuts = [low + i * (high - low) // 10 for i in range(11)]
    for a, b in zip(cuts, cuts[1:]):
        assert reads.pop(("trades", f"/trades?cursor={a}&{tail}")) == (2, b)
    assert len(reads) == 10 and {start for start, _ in reads.values()} == {1442}
