import json
import tempfile

import pytest
from pyspark.sql import functions as F

from chainlake.sources import rest_source
from chainlake.sources.tables import read_table


def register_recorded(spark):
    """A source like ``ledger_pages`` that takes its answers from the file named by the option ``answers``."""
    class Reader(rest_source.LedgerPagesReader):
        def __init__(self, options):
            super().__init__(options)
            self.answers = options["answers"]

        def transport(self):
            from tests.recorded import RecordedTransport
            found = {}
            with open(self.answers, encoding="utf-8") as lines:
                for url, status, body in map(json.loads, lines):
                    found.setdefault(url, []).append((status, body))
            return RecordedTransport(found)

    class Source(rest_source.LedgerPagesDataSource):
        @classmethod
        def name(cls):
            return "recorded_pages"

        def reader(self, schema):
            return Reader(self.options)

        def streamReader(self, schema):
            return rest_source.LedgerPagesStreamReader(self.options, Reader)

    rest_source.register(spark)
    spark.dataSource.register(Source)


@pytest.fixture(scope="module")
def landed(spark, odd):
    """Complete landed pages of transactions: options of the source, and the ledgers they cover."""
    pages = read_table(spark, odd, "stellar_pages").where("kind = 'transactions'")
    rows = pages.where("http_status = 200").orderBy("fetched_at").select("url", "http_status", "body", "ledger").collect()
    whole = [r for r in rows if r.body and r.body.endswith("}}")]
    answers = tempfile.mkstemp(suffix=".jsonl")[1]
    with open(answers, "w", encoding="utf-8") as out:
        out.writelines(json.dumps([r.url, r.http_status, r.body]) + "\n" for r in whole)
    register_recorded(spark)
    first, last = min(r.ledger for r in whole), max(r.ledger for r in whole)
    return {"answers": answers, "host": whole[0].url.split("/ledgers/")[0], "kind": "transactions", "first": first}, first, last


def test_source_reads_every_ledger_in_parallel_ranges(spark, landed):
    options, first, last = landed
    got = spark.read.format("recorded_pages").options(**options, last=last, ledgers_per_partition=3).load()
    assert got.rdd.getNumPartitions() == (last - first) // 3 + 1
    assert got.select("ledger").distinct().count() == last - first + 1
    assert [r.ledger for r in got.where(F.col("ledger") <= first).select("ledger").distinct().collect()] == [first]


def test_stream_stays_behind_head_and_resumes(spark, landed):
    options, first, last = landed
    out, checkpoint = tempfile.mkdtemp(prefix="stream-out-"), tempfile.mkdtemp(prefix="stream-ckpt-")

    def run(head):
        stream = spark.readStream.format("recorded_pages").options(**options, head=head, safety_ledgers=2, ledgers_per_partition=2).load()
        query = (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
                 .trigger(processingTime="0 seconds").start())
        query.processAllAvailable()
        query.stop()
        return spark.read.parquet(out)

    middle = (first + last) // 2
    assert run(middle).agg(F.max("ledger")).first()[0] == middle - 2
    got = [r.url for r in run(last + 2).where("complete").collect()]
    whole = spark.read.format("recorded_pages").options(**options, last=last).load().where("complete")
    assert len(got) == len(set(got)) and set(got) == {r.url for r in whole.collect()}
