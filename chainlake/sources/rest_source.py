"""A Spark data source that pages a ledger REST interface in parallel.

``spark.read.format("ledger_pages")`` lists, for every ledger of an inclusive range, every
page of one record kind (transactions, operations or effects) by following the pages'
next links.  The range is cut into input partitions of ``ledgers_per_partition`` ledgers,
so executors fetch in parallel; each task paces itself to its share of
``requests_per_second`` and retries only transient failures.  Filters on ``ledger``
narrow the range before any request is sent (``register`` turns on
``spark.sql.python.filterPushdown.enabled`` for that).

Options: ``host`` (base URL), ``kind``, ``first`` and ``last`` ledger, ``ledgers_per_partition``
(default 100), ``attempts`` (default 5), ``requests_per_second`` of the whole job (default 10) and
``concurrent_tasks`` (default 8), the tasks that can run at a time and so share that rate.

As a stream (``spark.readStream.format("ledger_pages")``) the offset is the next ledger:
each micro-batch reads the new ledgers up to ``safety_ledgers`` (one partition, 720) behind
the head; checkpointed offsets make a restarted query continue where it stopped.

Register once per session with ``register(spark)``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceStreamReader, GreaterThan,
                                    GreaterThanOrEqual, InputPartition, LessThan, LessThanOrEqual)

from chainlake.sources import rest

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = ("url string, kind string, ledger bigint, page int, http_status int, attempts int, complete boolean, "
          "body string")


def list_url(host: str, ledger: int, kind: str) -> str:
    return f"{host.rstrip('/')}/ledgers/{ledger}/{kind}?order=asc&limit=200&include_failed=true"


class LedgerRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first, self.last = first, last


class LedgerPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.host = options.get("host", "")
        self.kind = options.get("kind", "transactions")
        self.first = int(options["first"])
        self.last = int(options["last"])
        self.step = int(options.get("ledgers_per_partition", 100))
        self.rate = float(options.get("requests_per_second", 10))
        self.attempts = int(options.get("attempts", rest.DEFAULT_ATTEMPTS))
        self.concurrent_tasks = max(1, int(options.get("concurrent_tasks", 8)))

    def pushFilters(self, filters):
        for f in filters:
            column = f.attribute[0] if getattr(f, "attribute", None) else None
            if column != "ledger" or not isinstance(getattr(f, "value", None), int):
                yield f
                continue
            if isinstance(f, GreaterThanOrEqual):
                self.first = max(self.first, f.value)
            elif isinstance(f, GreaterThan):
                self.first = max(self.first, f.value + 1)
            elif isinstance(f, LessThanOrEqual):
                self.last = min(self.last, f.value)
            elif isinstance(f, LessThan):
                self.last = min(self.last, f.value - 1)
            else:
                yield f

    def partitions(self):
        return [LedgerRange(lo, min(lo + self.step - 1, self.last)) for lo in range(self.first, self.last + 1, self.step)]

    def transport(self):
        """A task's connection, with its share of the request rate."""
        return rest.HttpTransport(self.rate / self.concurrent_tasks)

    def read(self, partition: LedgerRange):
        transport = self.transport()
        for ledger in range(partition.first, partition.last + 1):
            start = list_url(self.host, ledger, self.kind)
            for page, url, out in rest.follow_pages(transport, start, rest.stellar_next, attempts=self.attempts):
                yield (url, self.kind, ledger, page, out.status, out.attempts, out.complete, out.body)


class LedgerPagesStreamReader(DataSourceStreamReader):
    """Streams the pages of new ledgers, keeping one partition of ledgers behind the head.

    The offset is the next ledger to read.  Each micro-batch reads every ledger up to
    ``head - safety_ledgers``, split into ranges of ``ledgers_per_partition`` ledgers read
    by parallel tasks.  The head is read from the interface (``/ledgers?order=desc&limit=1``),
    or is the ``head`` option where it is given.  (Python stream readers get
    no admission-control hook, and the start of a batch is not known when its end is
    chosen, so batches are not capped.)
    """

    def __init__(self, options: dict, reader: type[LedgerPagesReader] = LedgerPagesReader):
        self.options = dict(options)
        self.batch = reader({**self.options, "last": self.options.get("first", "0")})
        self.first = int(self.options["first"])
        self.safety = int(self.options.get("safety_ledgers", 720))

    def _head(self) -> int:
        if "head" in self.options:
            return int(self.options["head"])
        transport = self.batch.transport()
        out = rest.get_with_retries(transport, f"{self.batch.host.rstrip('/')}/ledgers?order=desc&limit=1")
        records = rest.stellar_records(rest.parse_complete(out.body) or {})
        return int(records[0]["sequence"]) if records else self.first

    def initialOffset(self) -> dict:
        return {"ledger": self.first}

    def latestOffset(self) -> dict:
        # exclusive end, never moving backwards: every ledger at least one safety margin
        # behind the head.  A batch is split into ledger ranges read by parallel tasks.
        self._last = max(getattr(self, "_last", self.first), self._head() - self.safety + 1)
        return {"ledger": self._last}

    def partitions(self, start: dict, end: dict):
        lo, hi = int(start["ledger"]), int(end["ledger"]) - 1
        step = self.batch.step
        return [LedgerRange(a, min(a + step - 1, hi)) for a in range(lo, hi + 1, step)]

    def read(self, partition: LedgerRange):
        self.batch.first, self.batch.last = partition.first, partition.last
        return self.batch.read(partition)

    def commit(self, end: dict) -> None:
        pass


class LedgerPagesDataSource(DataSource):
    """``ledger_pages``: every list page of one record kind for a range of ledgers."""

    @classmethod
    def name(cls) -> str:
        return "ledger_pages"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> LedgerPagesReader:
        return LedgerPagesReader(self.options)

    def streamReader(self, schema) -> LedgerPagesStreamReader:
        return LedgerPagesStreamReader(self.options)


def register(spark) -> None:
    """Register the source; ledger filters are pushed into it, which Spark must be told to allow."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(LedgerPagesDataSource)
