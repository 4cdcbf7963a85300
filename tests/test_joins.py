"""As-of and interval joins against brute force, including hot keys spread over many buckets."""

import random


from chainlake.operators.joins import asof_join, interval_join


def _brute_asof(probes, versions):
    out = {}
    for key, t in probes:
        best = None
        for vk, vt, val in versions:
            if vk == key and vt <= t and (best is None or vt >= best[0]):
                best = (vt, val)
        out[(key, t)] = best
    return out


def test_asof_matches_brute_force_with_tiny_buckets(spark):
    rng = random.Random(7)
    # one hot key holds most rows; times collide on purpose (a version exactly at a probe)
    keys = ["hot"] * 8 + ["a", "b"]
    versions = list({(rng.choice(keys), rng.randrange(0, 500), rng.randrange(1000)) for _ in range(150)})
    versions = list({(k, t): (k, t, v) for k, t, v in versions}.values())
    probes = list({(rng.choice(keys + ["none"]), rng.randrange(0, 520)) for _ in range(300)})
    probes += [(k, t) for k, t, _ in versions[:20]]
    probes = list(set(probes))
    p = spark.createDataFrame(probes, "k string, t long")
    v = spark.createDataFrame(versions, "k string, vt long, val long")
    for width in (7, 50, 10_000):
        got = asof_join(p, "t", v, "vt", ["k"], ["val"], width).collect()
        want = _brute_asof(probes, versions)
        assert len(got) == len(probes)
        for r in got:
            exp = want[(r.k, r.t)]
            if exp is None:
                assert r.version is None
            else:
                assert (r.version.vt, r.version.val) == exp


def test_asof_keeps_newest_version_nulls(spark):
    v = spark.createDataFrame([("x", 1, "old", "m1"), ("x", 5, "new", None)], "k string, t long, name string, memo string")
    p = spark.createDataFrame([("x", 5), ("x", 4), ("x", 0)], "k string, t2 long")
    got = {r.t2: r.version for r in asof_join(p, "t2", v, "t", ["k"], ["name", "memo"], 2).collect()}
    assert got[5].name == "new" and got[5].memo is None       # not filled from the older version
    assert got[4].name == "old" and got[0] is None


def test_interval_join_inclusive_bounds(spark):
    blocks = spark.createDataFrame([(1, 0, 999), (2, 1000, 1999), (3, 2000, 50_000)], "b long, lo long, hi long")
    pts = spark.createDataFrame([(0,), (999,), (1000,), (1999,), (2000,), (49_999,), (50_001,)], "t long")
    got = {r.t: r.b for r in interval_join(pts, "t", blocks, "lo", "hi", 700).collect()}
    assert got == {0: 1, 999: 1, 1000: 2, 1999: 2, 2000: 3, 49_999: 3}


def test_interval_join_with_very_long_intervals(spark):
    rng = random.Random(3)
    edges = sorted(rng.sample(range(0, 20_000), 400)) + [20_000, 3_000_000, 3_000_050, 900_000_000]
    blocks = [(i, lo, hi - 1) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))] + [(900, 5, None), (901, 9, 3)]
    points = [rng.randrange(0, 21_000) for _ in range(500)] + [2_999_999, 3_000_000, 3_000_049, 3_000_050, 899_999_999, 900_000_000]
    found = interval_join(spark.createDataFrame([(t,) for t in set(points)], "t long"), "t", spark.createDataFrame(blocks, "b long, lo long, hi long"), "lo", "hi")
    assert {(r.t, r.b) for r in found.collect()} == {(t, b) for t in points for b, lo, hi in blocks if hi is not None and lo <= t <= hi}
    # the narrow buckets are about as wide as the short intervals, and the long ones need no shuffle of the points
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "/ 64.0" in plan or "/ 32.0" in plan, plan
    assert found.count() == len({(t, b) for t in points for b, lo, hi in blocks if hi is not None and lo <= t <= hi})


def test_no_nested_loop_in_join_plans(spark, sf_small):
    from chainlake import jobs
    from chainlake.plans import hedera
    from chainlake.sources.tables import read_table

    def transactions(spark, base):
        return hedera.transaction_ingest(read_table(spark, base, "hedera_txns"), read_table(spark, base, "hedera_blocks"))

    for job in (transactions, jobs.hedera_token_snapshot_ingest, jobs.hedera_contract_state_ingest, jobs.stellar_trade_ingest):
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan, job.__name__


def test_top_accounts_limits_each_task_before_the_shuffle(spark, sf_small):
    from chainlake import jobs
    plan = jobs.xrp_top_accounts_daily(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
