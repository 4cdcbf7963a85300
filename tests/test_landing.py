import csv
import glob
import tempfile

from pyspark.sql import functions as F

from chainlake.plans import hedera, landing, stellar
from chainlake.sources.sinks import nested_as_json, read_csv_partitions, write_partitions
from chainlake.sources.tables import read_table
from tests.compare import rows


def test_csv_round_trip_equals_parquet(spark, odd):
    ledgers = read_table(spark, odd, "stellar_ledgers")
    txns = stellar.transaction_ingest(ledgers, read_table(spark, odd, "stellar_pages"))
    out = tempfile.mkdtemp(prefix="csv-")
    report = landing.raw_csv_export(spark, {"stellar_transactions": txns, "stellar_ledgers": stellar.ledger_ingest(ledgers)},
                                    out)
    flat = nested_as_json(txns)
    back = read_csv_partitions(spark, f"{out}/stellar_transactions", flat.schema)
    cols = flat.columns
    assert rows(back.select(*cols).toPandas(), cols) == rows(flat.toPandas(), cols)
    counts = {r.partition_start: r.rows for r in report.where("table_name = 'stellar_transactions'").collect()}
    assert counts == {r.partition_start: r["count"] for r in txns.groupBy("partition_start").count().collect()}


def test_partition_writes_are_idempotent_and_local(spark, odd):
    out = tempfile.mkdtemp(prefix="parts-")
    blocks = hedera.block_ingest(read_table(spark, odd, "hedera_blocks"))
    other = blocks.limit(3).withColumn("partition_start", F.lit(-3600).cast("bigint"))
    write_partitions(other, out)
    write_partitions(blocks, out)
    write_partitions(blocks, out)
    stored = spark.read.parquet(out)
    assert stored.where("partition_start = -3600").count() == 3          # untouched
    assert stored.where("partition_start >= 0").count() == blocks.count()  # rerun did not duplicate


def test_backfill_twice_gives_same_tables(spark, sf_small):
    R = lambda n: read_table(spark, sf_small, f"hedera_{n}")
    args = [R("blocks"), R("txns"), R("token_versions"), R("contract_versions"), R("slot_writes"), R("responses")]
    out = tempfile.mkdtemp(prefix="backfill-")
    first = sorted(map(tuple, landing.chain_partition_backfill(spark, *args, out, 61200000, 61200000).collect()))
    again = sorted(map(tuple, landing.chain_partition_backfill(spark, *args, out, 61200000, 61200000).collect()))
    assert first == again
    counts = dict(((t, p), n) for t, p, n in first)
    assert counts[("transactions", 61200000)] == hedera.transaction_ingest(R("txns"), R("blocks")).count()
    assert counts[("tokens", 61200000)] == hedera.token_snapshot_ingest(R("txns"), R("token_versions")).count()


def test_csv_is_read_alike_by_spark_and_other_tools(spark):
    """Made-up rows with quotes, line breaks, edge spaces, empty texts and nulls."""
    values = ['{"a":"x, \\"y\\""}', "two\nlines", " edges ", "", None, '"quoted"']
    df = spark.createDataFrame([(0, i, v, "end") for i, v in enumerate(values)], "partition_start long, n long, value string, last string")
    out = tempfile.mkdtemp(prefix="csv-tools-")
    landing.raw_csv_export(spark, {"t": df}, out)
    back = read_csv_partitions(spark, f"{out}/t", df.schema)
    assert [r.value for r in back.orderBy("n").collect()] == values
    found = []
    for path in glob.glob(f"{out}/t/*/*.csv"):
        with open(path, encoding="utf-8", newline="") as lines:
            found += list(csv.reader(lines))[1:]
    assert sorted(found) == sorted([str(i), v or "", "end"] for i, v in enumerate(values))


def test_backfill_leaves_call_traces_with_the_first_partition_and_empties_stale_ones(spark, sf_small):
    R = lambda n: read_table(spark, sf_small, f"hedera_{n}")
    blocks, txns = R("blocks"), R("txns")
    # the later half of the blocks is moved one partition up, so some transaction ids lie on both sides
    middle = blocks.selectExpr("percentile_approx(number, 0.5)").first()[0]
    moved = blocks.withColumn("number", F.when(F.col("number") > middle, F.col("number") + 3600).otherwise(F.col("number")))
    traced = R("responses").where("kind = 'contract_actions'").select(F.col("request_key").alias("transaction_id")).distinct()
    late = moved.where(F.col("number") > middle).agg(F.min("timestamp_to")).first()[0]
    copies = txns.join(traced, "transaction_id", "left_semi").where(F.col("consensus_timestamp") > late).limit(5)
    when = blocks.orderBy("number").select("timestamp_from").first()[0]
    both = txns.unionByName(copies.withColumn("consensus_timestamp", F.lit(when)))
    args = [R("token_versions"), R("contract_versions"), R("slot_writes"), R("responses")]
    low = middle // 3600 * 3600
    whole, later = tempfile.mkdtemp(prefix="backfill-all-"), tempfile.mkdtemp(prefix="backfill-late-")
    full = landing.chain_partition_backfill(spark, moved, both, *args, whole, low, low + 3600).where(f"partition_start = {low + 3600}")
    # earlier copies that lie in no block have no partition, so they keep no call trace
    nowhere = txns.join(traced, "transaction_id", "left_semi").withColumn("consensus_timestamp", F.lit("1.000000000"))
    part = landing.chain_partition_backfill(spark, moved, both.unionByName(nowhere), *args, later, low + 3600, low + 3600)
    assert sorted(map(tuple, part.collect())) == sorted(map(tuple, full.collect()))
    nothing = landing.chain_partition_backfill(spark, moved, both.where("name <> 'CONSENSUSSUBMITMESSAGE'"), *args, later, low + 3600, low + 3600)
    assert "messages" not in {r.table_name for r in nothing.collect()}
