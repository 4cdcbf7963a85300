"""Whitening, hard negatives and shards against plain computations on small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlake.llm import hard_negatives, jobs, sharding, whitening

VECTORS = "vec_id long, embedding array<double>, label int, row string"


def vectors(seed, count, width, spread=0.2, labels=3):
    rng = np.random.default_rng(seed)
    return [(i, [float(x) for x in rng.normal(0, spread, width)], int(rng.integers(labels)), "x") for i in range(count)]


ODD = [(900, None, 1, "x"), (901, [1.0, None, 1.0, 1.0], 1, "x"), (902, [float("nan")] * 4, 1, "x"), (903, [float("inf")] * 4, 1, "x")]


def test_roots_and_components_of_repeated_and_zero_eigenvalues(spark):
    rng = np.random.default_rng(0)
    low = rng.integers(-9, 9, (10, 4))
    for matrix in (np.diag([5, 5, 5, 3, 1, 0]), np.full((5, 5), 4), np.eye(4, dtype=int) * 7, low @ low.T, np.array([[6]]), np.array([[2, 1], [1, 2]])):
        values, columns = whitening.principal_components(spark, matrix.astype(object), 32)
        found, want = np.array([float(v) for v in values]), np.linalg.eigvalsh(matrix)[::-1]
        assert len(found) == np.linalg.matrix_rank(matrix) and np.allclose(found, want[:len(found)], rtol=1e-12)
        assert np.allclose(matrix @ columns, columns * found, atol=1e-11) and np.allclose(columns.T @ columns, np.eye(len(found)), atol=1e-14)


def test_characteristic_polynomial_is_exact(spark):
    matrix = np.array([[2, 1, 0], [1, 3, 1], [0, 1, 10**6]], object)
    # det(x - matrix), expanded by hand
    assert whitening.characteristic_polynomial(spark, matrix) == [2 - 5 * 10**6, 5 * 10**6 + 4, -(10**6 + 5), 1]


@pytest.mark.parametrize("offset", [0.0, 20_000.0])
def test_whitened_vectors_match_a_plain_decomposition(spark, offset):
    rows = [(i, [x * (1 + k) + offset for k, x in enumerate(v)], c, r) for i, v, c, r in vectors(5, 300, 4)]
    frame = spark.createDataFrame(rows + rows[:1] + ODD, VECTORS)
    model = whitening.fit(spark, frame)
    found = whitening.whitened(frame, model)
    x = np.floor(64 * np.array([v for _, v, _, _ in rows + rows[:1]])).astype(int)
    values, columns = np.linalg.eigh(np.cov((x - x[0]).T, bias=True))
    want = np.abs((x - x.mean(axis=0)) @ columns[:, ::-1] / np.sqrt(values[::-1]))
    got = {r["key"]: r for r in found.collect()}
    assert found.count() == 301 and np.allclose([np.abs(got[i]["whitened"]) for i in range(300)], want[:300], atol=1e-8)
    assert [int(got[i]["deviation"]) for i in range(300)] == ((301 * x - x.sum(axis=0)) ** 2).sum(axis=1)[:300].tolist()
    assert np.allclose(model.explained, values[::-1] / values.sum()) and whitening.identity_error(found, 4) < 1e-9


def test_whitening_without_vectors_or_variance(spark):
    frame = spark.createDataFrame(ODD, VECTORS)
    for given in (frame, frame.limit(0), spark.createDataFrame([(1, [2.0, 3.0], 0, "x")] * 3, VECTORS)):
        model = whitening.fit(spark, given)
        assert model.components.shape[1] == 0 and all(r["whitened"] == [] for r in whitening.whitened(given, model).collect())


@pytest.mark.parametrize("width", [1, 4, 9])
def test_hard_negatives_match_comparison_with_every_vector(spark, width):
    rows = vectors(width, 600, width, labels=4)
    rows += [(600 + i, rows[0][1], i % 4, "x") for i in range(40)]  # ties
    frame = spark.createDataFrame(rows + rows[:5] + ODD + [(None, rows[1][1], 1, "x"), (905, rows[1][1], None, "x")], VECTORS)
    found = hard_negatives.mine(spark, frame, F.col("vec_id") % 50 == 0, block_rows=200)
    ids, labels = np.arange(640), np.array([c for _, _, c, _ in rows])
    x, want = np.floor(256 * np.array([v for _, v, _, _ in rows])).astype(int), set()
    for a in range(0, 640, 50):
        scores = x @ x[a]
        order = [i for i in np.lexsort((ids, -scores)).tolist() if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            inside = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            want |= {(a, p, rank, i, scores[p], scores[i]) for rank, i in enumerate(inside, 1)}
    assert set(map(tuple, found.collect())) == want and found.count() == len(want)
    assert hard_negatives.mine(spark, frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_multi_index_stops_early_on_clustered_vectors():
    rng = np.random.default_rng(2)
    centres = rng.normal(0, 100, (40, 8))
    x = np.floor(centres[np.arange(8000) % 40] + rng.normal(0, 2, (8000, 8))).astype(int)
    index = hard_negatives.MultiIndex(np.arange(8000), np.zeros(8000, int), x)
    seen, visits = [], index.visits
    index.visits = lambda query: ((seen.append(len(rows)) or (rows, bound)) for rows, bound in visits(query))
    rows, scores = hard_negatives.positives_of(index, -1, 0, x[7], 5)
    assert scores.tolist() == sorted((x @ x[7]).tolist())[:-6:-1] and sum(seen) < 4000


def test_slot_map_versions_balance_shards_and_move_few_slots(spark, tmp_path):
    rng = np.random.default_rng(4)
    sizes = rng.integers(0, 10_000, sharding.SLOTS)
    maps = f"{tmp_path}/maps"
    assert sharding.rebalance(spark, maps, sizes, 8) == 1 and sharding.rebalance(spark, maps, sizes, 8) == 1
    assert sharding.rebalance(spark, maps, sizes, 9) == 2 and sharding.rebalance(spark, maps, sizes, 5) == 3
    even, first, grown, shrunk = (sharding.load_map(spark, maps, v) for v in range(4))
    for owners, shards in ((first, 8), (grown, 9), (shrunk, 5)):
        load = np.bincount(owners, sizes, shards)
        assert len(load) == shards and load.max() - load.min() <= 0.0005 * load.mean()
    assert (even != first).mean() < 0.01 and (first != grown).mean() < 0.13 and (grown != shrunk).mean() < 0.46
    assert (grown[first != grown] == 8).mean() > 0.99  # but for a few small slots that even out the rest


def test_shards_hold_every_record_once(spark, tmp_path):
    texts = [None, "", "é" * 7, "word " * 60_000] + [f"text {i % 50}" for i in range(400)]
    docs = spark.createDataFrame([(i if i != 9 else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    found = sharding.sharded(spark, docs, 4, f"{tmp_path}/maps").toPandas()
    assert len(found) == len(texts) and sorted(found["key"].dropna()) == [i for i in range(len(texts)) if i != 9]
    assert found.set_index("key")["size"][[0, 1, 2, 3]].tolist() == [1, 1, 15, 300_001]
    small = found[found["size"] < 1000].groupby("shard")["size"].sum()
    assert len(small) == 3 and small.max() - small.min() < 20  # the very long text has a shard to itself
    for _, rows in found.groupby("shard"):
        assert sorted(rows["place"]) == list(range(len(rows)))
    assert sharding.sharded(spark, docs.limit(0), 4, f"{tmp_path}/none").count() == 0


def test_jobs_on_odd_tables(spark, odd):
    table = spark.read.parquet(f"{odd}/embeddings.parquet")
    found = jobs.whitened_embeddings(spark, odd)
    first = found.first()
    assert found.count() == 32 * first["n"] and first["n"] <= table.count() and first["identity_error"] < 1e-9
    docs = jobs.document_shards(spark, odd)
    rows = spark.read.parquet(f"{odd}/documents.parquet")
    assert docs.count() == rows.count() and docs.agg(F.sum("size")).first()[0] == rows.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
    assert docs.where("law <> 'bytes' or grown_shard is not null").count() == 0
