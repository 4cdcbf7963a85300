import json

from chainlake.plans import hedera, requests
from chainlake.sources.rest import at_host, fetch_lookups, follow_pages, get_with_retries, hedera_next, live_fetch, stellar_next
from tests.recorded import RecordedTransport

GOOD = json.dumps({"ok": 1})


def test_retries_transient_then_succeeds():
    t = RecordedTransport({"u": [(429, "{}"), (503, None), (200, GOOD)]})
    out = get_with_retries(t, "u", pause=0)
    assert out.complete and out.attempts == 3


def test_truncated_body_is_retried_and_404_is_final():
    t = RecordedTransport({"u": [(200, '{"ok":'), (200, GOOD)], "v": [(404, None), (200, GOOD)]})
    assert get_with_retries(t, "u", pause=0).attempts == 2
    out = get_with_retries(t, "v", pause=0)
    assert out.status == 404 and not out.complete and out.attempts == 1


def test_exhausted_retries_report_failure():
    t = RecordedTransport({"u": [(502, None)]})
    out = get_with_retries(t, "u", attempts=5, pause=0)
    assert not out.complete and out.attempts == 5 and t.calls["u"] == 5


def _page(records, nxt):
    return json.dumps({"_links": {"next": {"href": nxt}}, "_embedded": {"records": records}})


def test_paging_stops_on_empty_page_and_repeated_link():
    t = RecordedTransport({"p0": [(200, _page([1], "p1"))], "p1": [(200, _page([2], "p2"))],
                           "p2": [(200, _page([], "p2"))]})
    pages = list(follow_pages(t, "p0", stellar_next, pause=0))
    assert [u for _, u, _ in pages] == ["p0", "p1", "p2"]
    loop = RecordedTransport({"a": [(200, _page([1], "b"))], "b": [(200, _page([2], "a"))]})
    assert [u for _, u, _ in follow_pages(loop, "a", stellar_next, pause=0)] == ["a", "b"]


def _hedera_page(name, records, link):
    return json.dumps({name: records, "links": {"next": link}})


def test_hedera_paging_follows_relative_links_past_empty_pages():
    host = "https://mirror.example.invalid"
    t = RecordedTransport({f"{host}/api/v1/state?x": [(200, _hedera_page("state", [1], "/api/v1/state?x&p=2"))],
                           f"{host}/api/v1/state?x&p=2": [(200, _hedera_page("state", [], "/api/v1/state?x&p=3"))],
                           f"{host}/api/v1/state?x&p=3": [(200, _hedera_page("state", [2], None))]})
    assert [p for p, _, _ in follow_pages(t, f"{host}/api/v1/state?x", hedera_next, pause=0)] == [0, 1, 2]


def test_paging_has_no_page_limit():
    class Endless:
        def get(self, url):
            n = int(url.rsplit("=", 1)[1])
            return 200, _hedera_page("transactions", [n], f"?p={n + 1}" if n < 12_000 else None)

    pages = list(follow_pages(Endless(), "https://mirror.example.invalid/list?p=0", hedera_next, pause=0))
    assert len(pages) == 12_001 and all(out.complete for _, _, out in pages)


class _Recorded:
    """Factory of recorded transports: made-up answers standing in for a live host in tests."""

    def __init__(self, answers):
        self.answers = answers

    def __call__(self, _rate):
        return RecordedTransport(self.answers)


def test_live_fetch_runs_paging_on_executors(spark):
    from chainlake.sources.rest import hedera_transaction_requests
    # made-up blocks and pages: two blocks, the first with two pages of transactions
    blocks = spark.createDataFrame([(1, "10.000000000", "10.999999999"), (2, "11.000000000", "11.999999999")],
                                   "number long, timestamp_from string, timestamp_to string")
    requests = hedera_transaction_requests(blocks, "https://mirror.example.invalid")
    urls = sorted(r.url for r in requests.collect())
    second = "https://mirror.example.invalid/api/v1/transactions/?p=2"
    first_page = json.dumps({"transactions": [{"consensus_timestamp": "10.1"}], "links": {"next": "?p=2"}})
    second_page = json.dumps({"transactions": [{"consensus_timestamp": "10.2"}], "links": {"next": None}})
    empty = json.dumps({"transactions": [], "links": {"next": None}})
    answers = {urls[0]: [(503, None), (200, first_page)], second: [(200, second_page)], urls[1]: [(200, empty)]}
    got = live_fetch(requests, chain="hedera", tasks=2, pause=0, transport_factory=_Recorded(answers)).collect()
    by_url = {r.url: r for r in got}
    assert set(by_url) == {urls[0], second, urls[1]}
    assert by_url[urls[0]].attempts == 2 and all(r.complete for r in got)
    assert "timestamp=gte:10.000000000&timestamp=lte:10.999999999" in urls[0]


STEP = 1 << 32
HORIZON = "https://horizon.example.invalid"


class Cursor:
    """A made-up chain of ledgers without end, each with ``trades`` trades; lists are read by cursor, 200 records a page."""

    def __init__(self, _rate=0.0, trades=3):
        self.trades, self.urls = trades, []

    def tokens(self, kind, cursor):
        token, _, order = cursor.partition("-")
        ledger = int(token) // STEP + (0 if order or int(token) % STEP else 1)
        while True:
            for i in range(self.trades if kind == "trades" else 1):
                made = (ledger * STEP + 4097, i) if kind == "trades" else (ledger * STEP, -1)
                if made > (int(token), int(order or 10**9)):
                    yield f"{made[0]}-{i}" if kind == "trades" else str(made[0])
            ledger += 1

    def get(self, url):
        self.urls.append(url)
        kind, cursor = url.split("/")[-1].split("?")[0], url.split("cursor=")[1].split("&")[0]
        found = [t for t, _ in zip(self.tokens(kind, cursor), range(200))]
        records = [{"paging_token": t, "id": t} for t in found]
        link = f"{HORIZON}/{kind}?cursor={found[-1]}&order=asc&limit=200"
        return 200, json.dumps({"_links": {"next": {"href": link}}, "_embedded": {"records": records}})


def _tokens(pages):
    return [r["paging_token"] for _, _, out in pages for r in json.loads(out.body)["_embedded"]["records"]]


def test_ledger_read_stops_at_its_end_token():
    chain = Cursor()
    pages = list(follow_pages(chain, f"{HORIZON}/ledgers?cursor={2 * STEP - 1}", stellar_next, end_token=401 * STEP, pause=0))
    assert len(chain.urls) == 2 and _tokens(pages) == [str(n * STEP) for n in range(2, 402)]
    chain = Cursor()
    list(follow_pages(chain, f"{HORIZON}/ledgers?cursor={2 * STEP - 1}", stellar_next, end_token=402 * STEP, pause=0))
    assert len(chain.urls) == 3


def test_trades_of_the_end_token_are_read_to_their_last():
    end = 10 * STEP + 4097
    chain = Cursor(trades=250)
    pages = list(follow_pages(chain, f"{HORIZON}/trades?cursor={10 * STEP - 1}", stellar_next, end_token=end, pause=0))
    # the first page ends inside the token's 250 trades, the second passes them
    assert len(chain.urls) == 2 and [t for t in _tokens(pages) if t.startswith(f"{end}-")] == [f"{end}-{i}" for i in range(250)]


def test_planned_trade_segments_are_read_across_tasks_without_a_gap(spark):
    ledgers = spark.createDataFrame([(n, 1, 0, 1, 1) for n in range(2, 722)], "sequence long, successful_transaction_count long, "
                                    "failed_transaction_count long, operation_count long, tx_set_operation_count long")
    planned = at_host(requests.stellar_reads(ledgers).where("kind = 'trades'"), HORIZON)
    pages = live_fetch(planned, tasks=3, pause=0, transport_factory=Cursor).collect()
    assert {r["kind"] for r in pages} == {"trades"} and all(r["complete"] and r["fetched_at"] for r in pages)
    found = {r["paging_token"] for p in pages for r in json.loads(p["body"])["_embedded"]["records"]}
    assert found >= {f"{n * STEP + 4097}-{i}" for n in range(2, 722) for i in range(3)}
    # 216 trades a segment: two pages each, and never a third
    assert len(pages) == 20 and len({r["request"] for r in pages}) == 10


# Made-up transactions and answers of a mirror host.
MIRROR = "https://mirror.example.invalid"


def _list(records, link=None):
    return json.dumps({"actions": records, "links": {"next": link}})


def test_planned_lookups_land_beside_their_keys(spark):
    txns = spark.createDataFrame([("5.000000001", "0.0.7-4-1", "CONTRACTCALL", "SUCCESS", "0.0.9"), ("6.000000001", "0.0.7-5-1", "CONSENSUSSUBMITMESSAGE", "SUCCESS", None),
                                  ("7.000000001", "0.0.7-6-1", "CONTRACTCALL", "SUCCESS", "0.0.9")],
                                 "consensus_timestamp string, transaction_id string, name string, result string, entity_id string")
    landed = spark.createDataFrame([], "kind string, request_key string, body string, fetched_at timestamp, http_status int, attempt int")
    actions = f"{MIRROR}/api/v1/contracts/results"
    answers = {f"{MIRROR}/api/v1/topics/messages/6.000000001": [(429, None), (200, '{"topic'), (200, '{"topic_id":"0.0.3","sequence_number":1}')],
               f"{actions}/0.0.7-4-1/actions": [(200, _list([{"index": 0}], "/api/v1/contracts/results/0.0.7-4-1/actions?index=gt:0"))],
               f"{actions}/0.0.7-4-1/actions?index=gt:0": [(503, None), (200, _list([{"index": 1}]))],
               f"{actions}/0.0.7-6-1/actions": [(200, _list([{"index": 0}], "/api/v1/gone"))]}
    planned = requests.hedera_lookups(txns, landed)
    found = fetch_lookups(planned.where("kind in ('message', 'contract_actions', 'state_proof')"), MIRROR, tasks=2, pause=0, transport_factory=_Recorded(answers)).cache()
    assert found.schema.simpleString() == landed.schema.simpleString()
    tries = {(r["kind"], r["request_key"], r["attempt"]): r["http_status"] for r in found.collect()}
    assert tries == {("message", "6.000000001", 1): 429, ("message", "6.000000001", 2): 200, ("message", "6.000000001", 3): 200,
                     ("contract_actions", "0.0.7-4-1", 1): 200, ("contract_actions", "0.0.7-6-1", 1): 404,
                     **{("state_proof", f"0.0.7-{n}-1", 1): 404 for n in (4, 5, 6)}}
    assert [r["sequence_number"] for r in hedera.message_ingest(txns, found).collect()] == [1]
    # the list on two pages is whole; the one whose second page is gone does not count as answered
    assert sorted((r["transaction_id"], r["index"]) for r in hedera.contract_action_ingest(txns, found).collect()) == [("0.0.7-4-1", 0), ("0.0.7-4-1", 1)]
    left = requests.hedera_lookups(txns, found).where("not answered and kind in ('message', 'contract_actions')").collect()
    assert [(r["kind"], r["request_key"]) for r in left] == [("contract_actions", "0.0.7-6-1")]
