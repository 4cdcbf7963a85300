from pyspark.sql import functions as F

from chainlake.functions.timestamps import consensus_text
from chainlake.operators.records import explode_nested, flatten, union_batches
from chainlake.plans import hedera, stellar
from chainlake.sources.tables import read_table


def test_broken_block_link_is_reported(spark, odd):
    blocks = read_table(spark, odd, "hedera_blocks")
    first = blocks.agg(F.min("number")).first()[0]
    # made-up corruption: the second block points at a wrong parent hash
    bad = blocks.withColumn("previous_hash", F.when(F.col("number") == first + 1, F.lit("0xbad"))
                            .otherwise(F.col("previous_hash")))
    assert hedera.broken_block_links(blocks).count() == 0
    assert [r.number for r in hedera.broken_block_links(bad).collect()] == [first + 1]


def test_probe_before_first_version_is_reported(spark):
    txns = spark.createDataFrame(
        [("10.000000000", "TOKENMINT", "SUCCESS", "0.0.7"), ("20.000000000", "TOKENMINT", "SUCCESS", "0.0.7"),
         ("30.000000000", "TOKENMINT", "INVALID", "0.0.7")],
        "consensus_timestamp string, name string, result string, entity_id string")
    cols = hedera.TOKEN_VERSION_COLUMNS
    versions = spark.createDataFrame([("0.0.7", "15.000000000")], "token_id string, modified_timestamp string")
    for c in cols[1:]:
        versions = versions.withColumn(c, F.lit(None).cast("string"))
    missing = hedera.token_probes_without_version(txns, versions)
    assert [r.consensus_timestamp for r in missing.collect()] == ["10.000000000"]
    assert [r.consensus_timestamp for r in hedera.token_snapshot_ingest(txns, versions).collect()] == ["20.000000000"]


def test_unparsable_pages(spark, odd):
    import json
    pages = read_table(spark, odd, "stellar_pages").where("http_status = 200").select("url", "body").collect()

    def parses(body):
        try:
            return isinstance(json.loads(body), dict)
        except (TypeError, ValueError):
            return False

    want = {r.url for r in pages if not parses(r.body)}
    got = {r.url for r in stellar.unparsable_pages(read_table(spark, odd, "stellar_pages")).collect()}
    assert got == want and want


def test_flatten_explode_and_union(spark):
    df = spark.createDataFrame([(1, {"from": "a", "to": "b"}, [(5, "x"), (6, "y")]), (2, None, [])],
                               "n long, timestamp struct<`from`:string,`to`:string>, "
                               "items array<struct<amount:long,account:string>>")
    flat = flatten(df)
    assert flat.columns == ["n", "timestamp_from", "timestamp_to", "items"]
    legs = explode_nested(df, "items", ["n"], index_name="i").select("n", "i", "_e.amount").collect()
    assert [(r.n, r.i, r.amount) for r in legs] == [(1, 0, 5), (1, 1, 6)]
    u = union_batches([df.select("n"), df.select("n", F.lit("z").alias("extra"))])
    assert u.columns == ["n", "extra"] and u.where("extra is null").count() == 2


def test_consensus_text_is_canonical(spark):
    df = spark.createDataFrame([(5,), (1717200000123456789,)], "n long")
    assert [r[0] for r in df.select(consensus_text("n")).collect()] == ["0.000000005", "1717200000.123456789"]


def test_both_counts_rule_is_narrower(spark, odd):
    ledgers, pages = read_table(spark, odd, "stellar_ledgers"), read_table(spark, odd, "stellar_pages")
    wide = {r.id for r in stellar.transaction_ingest(ledgers, pages).collect()}
    narrow = {r.id for r in stellar.transaction_ingest(ledgers, pages, both_counts=True).collect()}
    assert narrow <= wide and len(narrow) < len(wide)
