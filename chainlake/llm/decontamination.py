"""Benchmark passages in documents, found by a prefix-filtered join of word shingles.

An item occurs in a document where one of its windows, a run of consecutive words, does.  A
window can only occur where all its shingles do, so it is enough to look where its rarest
one occurs: that shingle is the window's prefix token.  Steps:

1. One pass over the texts notes where any shingle of the benchmark may occur, with the words
   around.  A bitmap of fixed size tells; a false alarm costs a row and no more.
2. The notes count how often each shingle occurs in the corpus, which orders a window's
   shingles by rarity.  A window with a shingle that never occurs is dropped.
3. Notes and windows are joined on the prefix token.  The window must lie within the document,
   and the words must be equal.

Everything is columns and joins; no Python runs in tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainlake.llm.text import ascii_lower, stored

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE = 3
MOST_BITS = 1 << 20


def words(text: Column) -> Column:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters; none for a null text."""
    return F.array_remove(F.split(F.coalesce(ascii_lower(text), F.lit("")), SEPARATORS), "")


def _shingle(of: Column, at: Column, width: int) -> Column:
    return F.xxhash64(*[F.get(of, at + k) for k in range(width)])


def _slots(hashed: Column, bits: int) -> list[Column]:
    """Two bits of the bitmap for a hash."""
    return [F.pmod(part, F.lit(bits)).cast("int") for part in (hashed, F.shiftright(hashed, 32))]


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """Distinct windows: ``window`` (words), ``width`` of their shingles and ``items`` that hold them."""
    rows = items.select(F.col(item_id).alias("item_id"), words(F.col(text)).alias("w")).where(F.size("w") > 0)
    size = F.least(F.size("w"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("w") - size + 1)
    return (rows.select("item_id", F.explode(F.transform(starts, lambda s: F.slice("w", s, size))).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("items"))
            .withColumn("width", F.least(F.size("window"), F.lit(SHINGLE))))


def _bitmap(hashes: DataFrame) -> tuple[Column, int]:
    """A bitmap of the column ``hash`` as an array of longs, and its number of bits (at most ``MOST_BITS``)."""
    bits = 1 << 12
    while bits < min(MOST_BITS, 32 * hashes.count()):
        bits *= 2
    slots = np.array([r[0] for r in hashes.select(F.explode(F.array(*_slots(F.col("hash"), bits)))).distinct().collect()], np.int64)
    held = np.zeros(bits // 64, np.uint64)
    np.bitwise_or.at(held, slots // 64, np.uint64(1) << (slots % 64).astype(np.uint64))
    return F.lit(held.view(np.int64)), bits


def occurrences(spark: SparkSession, docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                item_id: str = "item_id", item_text: str = "text", window: int = 10) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``spans`` (first and last hit word of each occurring
    window, from 0) and ``items`` (ids with an occurring window).

    A window is ``window`` consecutive words of an item, or all words of a shorter one.  Texts
    without words hold nothing, items without words occur nowhere.
    """
    windows = stored(spark, item_windows(items, item_id, item_text, window), "item-windows")
    parts = [windows.where(F.col("width") == n).select("window", "items", F.explode(_numbered(F.col("window"), n)).alias("s"))
             .select("window", "items", "s.*") for n in range(1, SHINGLE + 1)]
    tokens = parts[0].unionByName(parts[1]).unionByName(parts[2])
    widths = sorted(r[0] for r in windows.select("width").distinct().collect())
    bitmap, bits = _bitmap(tokens.select("hash").distinct())
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("at"), words(F.col(text)).alias("w"))
    notes = [_notes(F.col("w"), n, bitmap, bits, window) for n in widths]
    none = F.array().cast("array<struct<at: int, hash: bigint, first: int, near: array<string>>>")
    seen = stored(spark, rows.select("doc_id", "at", F.size("w").cast("long").alias("n_words"), F.concat(none, *notes).alias("notes")), "shingle-notes")
    noted = seen.where(F.size("notes") > 0).select(F.col("at").alias("row"), "n_words", F.explode("notes").alias("note")).select("row", "n_words", "note.*")
    often = noted.groupBy("hash").agg(F.count("*").alias("n"))
    order = Window.partitionBy("window").orderBy("n", "hash", "offset")
    prefixes = (tokens.join(often, "hash", "left").withColumn("absent", F.max(F.col("n").isNull()).over(Window.partitionBy("window")))
                .where("not absent").withColumn("rank", F.row_number().over(order)).where("rank = 1")
                .select("hash", "offset", "window", "items"))
    start = F.col("at") - F.col("offset")
    hits = (noted.join(prefixes, "hash").withColumn("start", start)
            .where((F.col("start") >= 0) & (F.col("start") + F.size("window") <= F.col("n_words")))
            .where(F.slice("near", F.col("start") - F.col("first") + 1, F.size("window")) == F.col("window"))
            .groupBy("row").agg(F.collect_set(F.struct("start", (F.col("start") + F.size("window") - 1).alias("end"))).alias("spans"),
                                F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")))
    return (seen.drop("notes").join(hits, F.col("at") == F.col("row"), "left")
            .select("doc_id", "n_words", F.array_sort(F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>"))).alias("spans"),
                    F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items")))


def _numbered(of: Column, width: int) -> Column:
    """Offset and hash of each shingle of a window."""
    return F.transform(F.sequence(F.lit(0), F.size(of) - width), lambda o: F.struct(o.alias("offset"), _shingle(of, o, width).alias("hash")))


def _notes(of: Column, width: int, bitmap: Column, bits: int, window: int) -> Column:
    """Shingles of a text that may be the benchmark's: place, hash and the words that a window around could cover."""
    def marked(hashed: Column) -> Column:
        one, two = [F.getbit(F.get(bitmap, F.shiftright(slot, 6)), slot.bitwiseAND(63)) == 1 for slot in _slots(hashed, bits)]
        return one & two

    hashes = F.when(F.size(of) >= width, F.transform(F.sequence(F.lit(0), F.size(of) - width), lambda i: _shingle(of, i, width)))
    found = F.filter(F.transform(hashes, lambda h, i: F.when(marked(h), F.struct(i.alias("at"), h.alias("hash")))), lambda x: x.isNotNull())
    first = lambda x: F.greatest(x["at"] - (window - width), F.lit(0))
    return F.coalesce(F.transform(found, lambda x: F.struct(x["at"].alias("at"), x["hash"].alias("hash"), first(x).alias("first"),
                                                            F.slice(of, first(x) + 1, 2 * window - width).alias("near"))), F.array())


def hit_words(spans: Column) -> Column:
    """Number of words that sorted ``spans`` cover together."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).alias("end"))
    return F.aggregate(spans, start, lambda a, x: F.struct(
        (a["n"] + F.greatest(x["end"] - F.greatest(a["end"], x["start"] - 1), F.lit(0))).alias("n"),
        F.greatest(a["end"], x["end"]).alias("end")), lambda a: a["n"])
