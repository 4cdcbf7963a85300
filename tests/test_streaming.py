import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from chainlake.plans import hedera, stellar
from chainlake.sources.tables import read_table, table_path
from chainlake.streaming import follow
from tests.compare import rows


def _same(a, b):
    cols = list(b.columns)
    return rows(a.toPandas(), cols) == rows(b.toPandas(), cols)


def test_hedera_follow_survives_restarts(spark, sf_small):
    blocks, txns = read_table(spark, sf_small, "hedera_blocks"), read_table(spark, sf_small, "hedera_txns")
    want = hedera.transaction_ingest(txns, blocks).select(*follow.HEDERA_FOLLOW_COLUMNS)
    land, root = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="follow-")
    b = blocks.withColumn("_k", F.ntile(3).over(Window.orderBy("number")))
    t = txns.withColumn("_k", F.abs(F.hash("consensus_timestamp")) % 3)
    for step in range(3):   # rows land in three steps; the follower stops and restarts between them
        b.where(F.col("_k") == step + 1).drop("_k").coalesce(1).write.mode("append").parquet(f"{land}/blocks")
        t.where(F.col("_k") == step).drop("_k").coalesce(1).write.mode("append").parquet(f"{land}/txns")
        f = follow.HederaFollower(spark, {"blocks": f"{land}/blocks", "transactions": f"{land}/txns"}, root, 1)
        f.run()
    assert _same(f.transactions().select(*follow.HEDERA_FOLLOW_COLUMNS), want)
    f.run()   # nothing new: same result, no repeats
    assert _same(f.transactions().select(*follow.HEDERA_FOLLOW_COLUMNS), want)


def test_stellar_follow_matches_batch(spark, odd):
    got = follow.stellar_chain_follow(spark, table_path(odd, "stellar_ledgers"), table_path(odd, "stellar_pages"),
                                      tempfile.mkdtemp(prefix="follow-s-"))
    want = stellar.transaction_ingest(read_table(spark, odd, "stellar_ledgers"),
                                      read_table(spark, odd, "stellar_pages")).select(*follow.STELLAR_FOLLOW_COLUMNS)
    assert _same(got, want)


def test_follower_reads_only_the_folders_of_the_partitions_it_emits(spark):
    """Made-up blocks of a minute each in five partitions of 3,600, with a transaction in each; a late one comes last."""
    stamp = lambda seconds, ns=0: f"{1_600_000_000 + seconds}.{ns:09d}"
    block = lambda n: (n, 1, 0, 1, "0", f"h{n}", f"h{n - 1}", "", "b", stamp(60 * n), stamp(60 * n + 59, 999_999_999))
    txn = lambda n, at: (stamp(60 * n + at), f"0.0.7-{n}-{at}", "aa", "CRYPTOTRANSFER", "SUCCESS", None, "0.0.3", 1, 1, "", 0, 120, stamp(60 * n), False, None, None, "[]")
    blocks = "number long, count long, gas_used long, size long, hapi_version string, hash string, previous_hash string, logs_bloom string, name string, timestamp_from string, timestamp_to string"
    txns = ("consensus_timestamp string, transaction_id string, transaction_hash string, name string, result string, entity_id string, node string, charged_tx_fee long, "
            "max_fee long, memo_base64 string, nonce long, valid_duration_seconds long, valid_start_timestamp string, scheduled boolean, parent_consensus_timestamp string, "
            "transfers string, token_transfers string")
    land, root, heights = tempfile.mkdtemp(prefix="land-"), tempfile.mkdtemp(prefix="follow-"), [0, 5, 3600, 7200, 10_800, 14_400]

    def run(block_rows, txn_rows):
        for name, rows_, schema in (("blocks", block_rows, blocks), ("txns", txn_rows, txns)):
            if rows_:
                spark.createDataFrame(rows_, schema).coalesce(1).write.mode("append").parquet(f"{land}/{name}")
        f = follow.HederaFollower(spark, {"blocks": f"{land}/blocks", "transactions": f"{land}/txns"}, root)
        opened, landed = [], f.landed

        def watched(name, ranges):
            found = landed(name, ranges)
            opened.extend(found.inputFiles() if found is not None else [])
            return found

        f.landed = watched
        f.run()
        return f, opened

    run([block(n) for n in heights], [txn(n, 1) for n in heights])
    f, opened = run([], [txn(3600, 2)])
    assert {r["transaction_id"] for r in f.transactions().collect()} == {f"0.0.7-{n}-1" for n in heights} | {"0.0.7-3600-2"}
    assert opened and all("landing_partition=3600/" in name for name in opened if "/landing/blocks/" in name)
    assert {name.split("landing_slot=")[1].split("/")[0] for name in opened if "/landing/transactions/" in name} == {str((1_600_000_000 + 216_000) // 3600)}
    assert [s.emitted for s in f.state.values()] == [True] * 5
    assert run([], [])[1] == []
