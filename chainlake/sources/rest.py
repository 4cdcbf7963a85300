"""Paged REST reads with retries and pacing, run inside Spark tasks.

The chains' REST interfaces return JSON pages: Hedera lists carry ``links.next`` and
Stellar lists ``_links.next.href`` (the last Stellar page is empty and links to itself).
A request is retried only on transient outcomes -- 429, 5xx, a network error, or a 200
whose body is cut off -- with a pause before each retry; 404 and other client errors are
final.  Requests are spread over tasks, and each task paces itself to its share of the
request budget, so the whole job respects the interface's rate limit.

A list read by cursor can carry the paging token at which it ends, and then asks for no page
beyond it.  Lookups of single records keep their key, so each answer lands beside it.

The transport is pluggable; ``HttpTransport`` talks to a live host.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks receive this module's functions by value, so executors need only the standard
# library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRANSIENT_STATUSES = {429, 500, 502, 503, 504}
DEFAULT_ATTEMPTS = 5          # attempts per request, as the landing jobs use
DEFAULT_PAUSE_SECONDS = 1.0   # pause before a retry


@dataclass
class Outcome:
    status: int | None
    body: str | None
    attempts: int
    complete: bool


def parse_complete(body: str | None):
    """The parsed JSON object, or None when the body is missing or cut off."""
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


class HttpTransport:
    """GET over HTTP(S) with a timeout and a minimum interval between requests."""

    def __init__(self, requests_per_second: float = 10.0, timeout: float = 30.0):
        self.interval = 1.0 / requests_per_second if requests_per_second > 0 else 0.0
        self.timeout = timeout
        self._last = 0.0

    def get(self, url: str) -> tuple[int | None, str | None]:
        wait = self._last + self.interval - time.monotonic()
        if wait > 0:
            time.sleep(wait)
        self._last = time.monotonic()
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, e.read().decode("utf-8", errors="replace") if e.fp else None
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None


def answers(transport, url: str, attempts: int = DEFAULT_ATTEMPTS, pause: float = DEFAULT_PAUSE_SECONDS,
            sleep: Callable[[float], None] = time.sleep) -> Iterator[Outcome]:
    """Every answer to one request, retried on transient outcomes only; the last one is final."""
    for n in range(1, attempts + 1):
        if n > 1 and pause:
            sleep(pause)
        status, body = transport.get(url)
        complete = status == 200 and parse_complete(body) is not None
        yield Outcome(status, body, n, complete)
        # a cut-off body is worth another try
        if complete or status not in (200, None, *TRANSIENT_STATUSES):
            return


def get_with_retries(transport, url: str, **retry) -> Outcome:
    """The final answer to one request."""
    outcome = Outcome(None, None, 0, False)
    for outcome in answers(transport, url, **retry):
        pass
    return outcome


def stellar_next(page: dict) -> str | None:
    """The next link of a Stellar list; its last page is empty and has none worth following."""
    if not stellar_records(page):
        return None
    return ((page.get("_links") or {}).get("next") or {}).get("href")


def stellar_records(page: dict) -> list:
    return (page.get("_embedded") or {}).get("records") or []


def hedera_next(page: dict) -> str | None:
    """The next link of a Hedera list, whatever it lists; pages before the last can be empty."""
    return (page.get("links") or {}).get("next")


def reaches(page: dict, end_token: int) -> bool:
    """Whether a Stellar list page holds everything up to the paging token ``end_token``.

    Tokens are ``<token>`` or ``<token>-<order>``; a token's records of any order come before
    the plain token, so a page that ends with one of them may continue.
    """
    records = stellar_records(page)
    token, _, order = str(records[-1].get("paging_token") or "0").partition("-") if records else ("0", "", "")
    return int(token) > end_token or (int(token) == end_token and not order)


def follow_pages(transport, first_url: str, next_of: Callable[[dict], str | None], end_token: int | None = None,
                 **retry) -> Iterator[tuple[int, str, Outcome]]:
    """Pages from ``first_url`` on, until a missing or repeated next link, a failure or ``end_token``.

    Links may be relative to the page that holds them.  The last page is passed on whole, so it
    can hold records past ``end_token``.
    """
    url, seen, page = first_url, set(), 0
    while url and url not in seen:
        seen.add(url)
        out = get_with_retries(transport, url, **retry)
        yield page, url, out
        found = parse_complete(out.body) if out.complete else None
        if found is None or (end_token is not None and reaches(found, end_token)):
            return
        link = next_of(found)
        url, page = urllib.parse.urljoin(url, link) if link else None, page + 1


FETCH_SCHEMA = ("request string, page int, url string, kind string, http_status int, attempts int, complete boolean, "
                "fetched_at timestamp, body string")
LOOKUP_SCHEMA = "kind string, request_key string, body string, fetched_at timestamp, http_status int, attempt int"


def _now() -> datetime:
    return datetime.now(timezone.utc)


def _across_tasks(requests: DataFrame, fetch: Callable[[object, tuple], Iterator[tuple]], schema: str, requests_per_second: float,
                  tasks: int, transport_factory: Callable[[float], object] | None, rows_at_once: int) -> DataFrame:
    """The rows that ``fetch(transport, request)`` gives for each row of ``requests``, passed on every ``rows_at_once`` rows.

    Each task builds its own transport with ``requests_per_second / tasks`` of the budget.
    """
    make, share = transport_factory or HttpTransport, requests_per_second / max(tasks, 1)
    columns = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = make(share)
        rows = (row for batch in batches for request in batch.astype(object).itertuples(index=False, name=None) for row in fetch(transport, request))
        while some := list(islice(rows, rows_at_once)):
            yield pd.DataFrame(some, columns=columns)

    return requests.repartition(tasks).mapInPandas(run, schema)


def live_fetch(requests: DataFrame, chain: str = "stellar", requests_per_second: float = 10.0, tasks: int = 8,
               attempts: int = DEFAULT_ATTEMPTS, pause: float = DEFAULT_PAUSE_SECONDS,
               transport_factory: Callable[[float], object] | None = None, pages_at_once: int = 20) -> DataFrame:
    """Fetch every page of each list request (column ``url``) from a live host, across ``tasks`` tasks.

    Requests may also have ``kind``, which is kept, and ``end_token``, at which a read by cursor
    stops.  ``chain`` is ``stellar`` or ``hedera`` for their lists, anything else for single
    records.  Returns one row per page fetched (:data:`FETCH_SCHEMA`), in the shape of the landed pages.
    """
    next_of = {"stellar": stellar_next, "hedera": hedera_next}.get(chain, _no_next)

    def fetch(transport, request: tuple) -> Iterator[tuple]:
        first, kind, end = request
        for page, url, out in follow_pages(transport, first, next_of, int(end) if end else None, attempts=attempts, pause=pause):
            yield first, page, url, kind, out.status, out.attempts, out.complete, _now(), out.body

    # The token travels as text: pandas would turn a column of long values with nulls into doubles.
    given = [F.col(c).cast("string") if c in requests.columns else F.lit(None).cast("string").alias(c) for c in ("url", "kind", "end_token")]
    return _across_tasks(requests.select(*given), fetch, FETCH_SCHEMA, requests_per_second, tasks, transport_factory, pages_at_once)


def lookup_answers(transport, url: str, **retry) -> Iterator[Outcome]:
    """Every answer to the lookup of one record, failed tries included.

    Some records are lists that continue on further pages.  Their lists are put together in the
    one complete answer; if a page of them can't be had, its failure takes the answer's place,
    so that part of a list never passes for all of it.
    """
    for out in answers(transport, url, **retry):
        whole = parse_complete(out.body) if out.complete else None
        if whole is None or not hedera_next(whole):
            yield out
            continue
        lists = [name for name, value in whole.items() if isinstance(value, list)]
        following = urllib.parse.urljoin(url, hedera_next(whole))
        for _, _, more in follow_pages(transport, following, hedera_next, **retry):
            if not more.complete:
                yield Outcome(more.status, None, out.attempts, False)
                return
            page = parse_complete(more.body)
            for name in lists:
                whole[name] += page.get(name) or []
        whole["links"] = {**whole["links"], "next": None}
        yield Outcome(out.status, json.dumps(whole, separators=(",", ":")), out.attempts, True)


def fetch_lookups(requests: DataFrame, host: str, requests_per_second: float = 10.0, tasks: int = 8,
                  attempts: int = DEFAULT_ATTEMPTS, pause: float = DEFAULT_PAUSE_SECONDS,
                  transport_factory: Callable[[float], object] | None = None, rows_at_once: int = 200) -> DataFrame:
    """Look up single records at a live host and keep each answer beside its request's key.

    ``requests`` has ``kind``, ``request_key`` and ``path``, as ``plans.requests.hedera_lookups``
    gives them.  Returns one row per try (:data:`LOOKUP_SCHEMA`), in the shape of the landed responses.
    """
    base = host.rstrip("/")

    def fetch(transport, request: tuple) -> Iterator[tuple]:
        kind, key, path = request
        for out in lookup_answers(transport, base + path, attempts=attempts, pause=pause):
            yield kind, key, out.body, _now(), out.status, out.attempts

    return _across_tasks(requests.select("kind", "request_key", "path"), fetch, LOOKUP_SCHEMA, requests_per_second, tasks,
                         transport_factory, rows_at_once)


def _no_next(_page: dict) -> None:
    return None


def at_host(requests: DataFrame, host: str) -> DataFrame:
    """Planned reads (column ``path``) as requests to ``host`` (column ``url``)."""
    return requests.withColumn("url", F.concat(F.lit(host.rstrip("/")), F.col("path"))).drop("path")


def hedera_transaction_requests(blocks, host: str):
    """One list request per landed block: its transactions between the block's time bounds.

    ``blocks`` needs ``timestamp_from`` and ``timestamp_to``; the bounds are inclusive and
    pages hold 100 transactions, in consensus order.
    """
    url = F.concat(F.lit(f"{host.rstrip('/')}/api/v1/transactions/?timestamp=gte:"), F.col("timestamp_from"),
                   F.lit("&timestamp=lte:"), F.col("timestamp_to"), F.lit("&limit=100&order=asc"))
    return blocks.select("number", url.alias("url"))


def stellar_list_requests(ledgers, host: str, kind: str):
    """One list request per ledger sequence for ``kind`` (transactions, operations or effects)."""
    url = F.concat(F.lit(f"{host.rstrip('/')}/ledgers/"), F.col("sequence").cast("string"),
                   F.lit(f"/{kind}?order=asc&limit=200&include_failed=true"))
    return ledgers.select("sequence", url.alias("url"))
