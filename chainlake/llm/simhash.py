"""Near-duplicates by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority of that bit over the hashes of the text's
word shingles.  Texts are linked when their fingerprints differ in few bits, and linked
texts form groups.

Close fingerprints are found by a generalised pigeonhole principle.  The 64 bits are split
into parts, each with a threshold of its own, chosen so that two fingerprints within the
allowed distance must agree in at least one part up to that part's threshold.  Bits that
vary together share a part, which leaves the parts as independent as possible.  Dynamic
programming allots the thresholds to minimise the expected probes and candidates, both
estimated from a sample; the number of parts follows from the same estimate, so a larger
corpus gets fewer, wider parts.  Candidates are verified on all bits.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.components import connected_components
from chainlake.llm.text import stored, text_key, whole_rows

BITS = 64
SEED = 42
COMPARISON = 1 / 500  # cost of comparing two values of a bucket, in probes
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_BYTE_SLOTS = np.arange(8, dtype=np.int64) * 256


def fingerprint_text(text: bytes, shingle_words: int) -> int:
    """Unsigned fingerprint of a text; 0 without words, one shingle when the words are too few."""
    words = text.lower().split()
    if not words:
        return 0
    line, width = b" ".join(words), min(shingle_words, len(words))
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(line)]
    shingles = [line[a:b] for a, b in zip(starts, ends[width - 1:])]
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(-1, 8)
    slots = hashes[:, ::-1] + _BYTE_SLOTS
    counts = np.bincount(slots.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Fingerprint as a signed long; a null text has no words."""
    @F.arrow_udf("long")
    def of(values: pa.Array) -> pa.Array:
        found = [fingerprint_text(t or b"", shingle_words) for t in values.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of(text)


@dataclass(frozen=True)
class Part:
    bits: tuple[int, ...]
    threshold: int


def _grouped_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Splits bit positions into equal parts; each grows by the bit most correlated with its own."""
    spread = bits - bits.mean(axis=0)
    scale = np.sqrt((spread ** 2).sum(axis=0)) + 1e-9
    related = np.abs(spread.T @ spread) / np.outer(scale, scale)
    left, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(left) // (parts - k)
        group = [min(left)]
        left.remove(group[0])
        while len(group) < size:
            best = max(left, key=lambda b: (related[b, group].sum(), -b))
            group.append(best)
            left.remove(best)
        groups.append(group)
    return groups


def _costs(bits: np.ndarray, group: list[int], rows: int, distance: int) -> list[float]:
    """Expected cost of the probes and candidate pairs of one part for thresholds -1 (unused) to ``distance``."""
    part = bits[:, group].astype(np.float32)
    apart = part @ (1 - part).T
    apart = np.rint(apart + apart.T)[np.triu_indices(len(part), 1)]
    costs, chance = [0.0], 0.0
    for t in range(distance + 1):
        probes = sum(comb(len(group), i) for i in range(t + 1))
        chance = max((apart <= t).mean() if len(apart) else 0.0, probes / 2 ** len(group))
        costs.append(rows * probes + rows * rows / 2 * chance * COMPARISON)
    return costs


def plan_parts(sample: np.ndarray, rows: int, distance: int, most_parts: int = 6) -> list[Part]:
    """The cheapest parts and thresholds for ``rows`` fingerprints, from a sample of them.

    Thresholds plus one sum to ``distance`` + 1: if every part differed by more than its
    threshold, the whole would differ by more than ``distance``.
    """
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float64)
    best: tuple[float, list[Part]] | None = None
    for parts in range(1, most_parts + 1):
        groups = _grouped_bits(bits, parts)
        reach = {0: (0.0, [])}
        for group in groups:
            costs, after = _costs(bits, group, rows, distance), {}
            for spent, (cost, chosen) in reach.items():
                for more, extra in enumerate(costs[:distance + 2 - spent]):
                    option = (cost + extra, chosen + [more - 1])
                    if spent + more not in after or option < after[spent + more]:
                        after[spent + more] = option
            reach = after
        if distance + 1 in reach and (best is None or reach[distance + 1][0] < best[0]):
            cost, chosen = reach[distance + 1]
            best = cost, [Part(tuple(g), t) for g, t in zip(groups, chosen) if t >= 0]
    return best[1]


def _probes(value: Column, parts: list[Part]) -> Column:
    """All (part, bits of the part) under which a fingerprint is filed: its own and, up to the threshold, those nearby."""
    def signed(number: int) -> Column:
        return F.lit(number - (1 << BITS) if number >> (BITS - 1) else number)

    def filed(k: int, part: Part) -> Column:
        own = value.bitwiseAND(signed(sum(1 << b for b in part.bits)))
        flips = [signed(sum(1 << b for b in some)) for n in range(part.threshold + 1) for some in combinations(part.bits, n)]
        return F.transform(F.array(*flips), lambda flip: F.struct(F.lit(k).alias("part"), own.bitwiseXOR(flip).alias("bits")))

    keys = [filed(k, part) for k, part in enumerate(parts)]
    return F.flatten(F.array(*keys))


def _close_in(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join every group of close values; at most one for each value.

    Each found value is compared once with those not yet found, so that a dense group,
    whose pairs would grow with its square, costs little more than its size.
    """
    links, left = [], values.view(np.uint64)
    while len(left) > 1:
        root, front, left = left[0], left[:1], left[1:]
        while len(front) and len(left):
            near = np.zeros(len(left), bool)
            for value in front:
                near |= np.bitwise_count(left ^ value) <= distance
                if near.all():
                    break
            front, left = left[near], left[~near]
            links += [(root, x) for x in front]
    return [(int(np.int64(a)), int(np.int64(b))) for a, b in (np.array(links, np.uint64).view(np.int64).tolist())] if links else []


def close_fingerprints(spark: SparkSession, values: DataFrame, distance: int, tile: int = 4096,
                       sample_rows: int = 1500) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``distance`` bits of each other.

    Links join the members of a group and need not list its close pairs.  A bucket of more
    than about ``tile`` values is cut into tiles, and every two tiles are compared in a task
    of their own.  The parts are planned on ``sample_rows`` values; all values are compared.
    """
    rows = values.count()
    sample = values.orderBy(F.xxhash64("fingerprint")).limit(sample_rows).collect()
    if rows < 2:
        return values.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    parts = plan_parts(np.array([r[0] for r in sample], np.int64).view(np.uint64), rows, distance)
    filed = values.select("fingerprint", F.explode(_probes(F.col("fingerprint"), parts)).alias("key")).select("key.*", "fingerprint")
    large = (filed.groupBy("part", "bits").count().where(F.col("count") > tile)
             .select("part", "bits", F.ceil(F.col("count") / tile).cast("int").alias("tiles")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda t: F.struct(
        F.least(t, own).alias("low"), F.greatest(t, own).alias("high")))
    tiled = (filed.join(large, ["part", "bits"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
             .select("part", "bits", "fingerprint", F.explode(pairs).alias("pair")))

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def link(found: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
        return pa.array([[{"a": a, "b": b} for a, b in _close_in(np.array(x, np.int64), distance)]
                         for x in found.to_pylist()], kind)

    return (tiled.groupBy("part", "bits", "pair").agg(F.collect_list("fingerprint").alias("found"))
            .where(F.size("found") > 1).select(F.explode(link("found")).alias("link")).select("link.*").distinct())


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest id in the group of documents that links connect.
    Texts without words, null ones included, share the fingerprint 0 and are linked like
    any others.  A group in which every id is null has a null ``component_id``.
    """
    prints = stored(spark, docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fingerprint")),
                    "fingerprints")
    return group_fingerprints(spark, prints, distance)


def group_fingerprints(spark: SparkSession, prints: DataFrame, distance: int) -> DataFrame:
    """Adds ``component_id`` to rows of ``doc_id`` and ``fingerprint``."""
    smallest = stored(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "fingerprint-values")
    links = close_fingerprints(spark, smallest.select("fingerprint"), distance)
    groups = connected_components(spark, links).withColumnRenamed("node", "fingerprint")
    member = smallest.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = member.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return prints.join(member.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint")


def one_of_each_group(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      shingle_words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that of the smallest id, nulls last.

    Repeated rows form a group too, so one of them stays.
    """
    prints = stored(spark, docs.select(text_key(F.col(doc_id), F.col(text)).alias("doc_id"), fingerprint(F.col(text), shingle_words).alias("fingerprint")),
                    "fingerprints")
    grouped = group_fingerprints(spark, prints, distance).where("doc_id = component_id")
    kept = stored(spark, grouped.groupBy(F.col("doc_id").alias("key")).agg(F.count("*").alias("copies")), "representatives")
    found = whole_rows(docs, doc_id, text).join(kept, "key")
    return (found.dropDuplicates(["key"]) if kept.where("copies > 1").limit(1).count() else found).select("row.*")
