"""Rules of landed Hedera data, each broken by made-up rows, and the split of busy contracts."""

from pyspark.sql import functions as F

from chainlake.plans import hedera
from chainlake.sources.tables import read_table

BLOCK = "number long, count long, timestamp_from string, timestamp_to string"
TRANSACTION = ("consensus_timestamp string, transaction_id string, name string, result string, node string, scheduled boolean, "
               "transaction_hash string, valid_start_timestamp string, valid_duration_seconds long")


def test_each_rule_counts_each_broken_row_once(spark):
    good = ("7200.5", "0.0.7-1-1", "CRYPTOTRANSFER", "SUCCESS", "0.0.3", False, "aa", "7199.0", 120)

    def broken(time, **changed):
        row = dict(zip([c.split()[0] for c in TRANSACTION.split(", ")], good), consensus_timestamp=time) | changed
        return tuple(row.values())

    blocks = [(n, 1, f"{2 * n + 1}.000000000", f"{2 * n + 2}.999999999") for n in range(3600, 3603)]
    blocks += [(-1, 1, "0.000000000", "0.999999999"), (3603, None, "7207.000000000", None), (7200, None, "14401.000000000", "14402.999999999")]
    txns = [good, good, *(broken(f"7201.{i}", **{c: None}) for i, c in enumerate(["transaction_id", "name", "result", "node", "scheduled", "transaction_hash", "valid_start_timestamp"])),
            broken("7203.5", valid_start_timestamp="0.000000000", valid_duration_seconds=0), broken("7204.5", transaction_id="0.0.7-1"), broken("0.5", node=None),
            broken("99999999.5", node=None)]  # held by no block
    found = hedera.raw_invariant_checks(spark.createDataFrame(blocks + blocks[:1], BLOCK), spark.createDataFrame(txns, TRANSACTION))
    assert {(r["partition_start"], r["rule"]): r["violations"] for r in found.collect()} == {
        (-3600, "block_count"): 3599, (-3600, "negative_height"): 1, (-3600, "nonpositive_time"): 1, (-3600, "null_required"): 1,
        (3600, "block_count"): 3596, (3600, "null_required"): 8, (3600, "nonpositive_time"): 1, (3600, "bad_duration"): 1,
        (3600, "bad_transaction_id"): 1, (7200, "null_required"): 1}


def test_busy_contracts_are_dealt_over_tasks_with_the_same_result(spark, odd):
    txns, writes = read_table(spark, odd, "hedera_txns"), read_table(spark, odd, "hedera_slot_writes")
    whole = hedera.contract_state_ingest(txns, writes)
    dealt = hedera.contract_state_ingest(txns, writes, probes_per_task=3)
    assert whole.count() > 0 and sorted(map(tuple, whole.collect())) == sorted(map(tuple, dealt.collect()))
    probes = whole.groupBy("contract_id").agg(F.count_distinct("consensus_timestamp").alias("n"))
    assert probes.where("n > 3").count() > 0
