"""Removal of passages that repeat across or within documents.

Texts are cut into units, the sentences of each line.  A unit is normalised to its lower-case
words, so copies that differ in case, punctuation or spacing count as equal, and hashed.  A
short sentence repeats by chance, so it is hashed with the words before it: it counts as a copy
inside a longer repeated passage only.  Scripts without spaces are normalised to their letters,
and their sentences are as long as the words that so many letters usually make.
Of all units with the same digest the earliest stays, by document id and then position;
every other one is removed.  Offsets always refer to the original text.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.text import stored

_BREAK = re.compile(r"(?:[.!?]+(?=\s)|[\u3002\uff01\uff0e\uff1f\uff61]+[\u300d\u300f\u201d\u2019\uff09]*|\n)\s*")
_WORD = re.compile(r"\w+")
# Chinese and Japanese take about two letters a word; Thai, Lao, Burmese and Khmer about four.
_TWO = "\u3005-\u3007\u3041-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_FOUR = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
_UNSPACED = re.compile(f"[{_TWO}{_FOUR}]")
_LETTER_OR_WORD = re.compile(f"(?=\\w)[{_TWO}{_FOUR}]|[^\\W{_TWO}{_FOUR}]+")
_QUARTERS = re.compile(f"([{_TWO}])|[{_FOUR}]")


def _quarters(word: str) -> int:
    """Length of a word or letter in quarters of a word."""
    letter = _QUARTERS.match(word)
    return 4 if letter is None else 2 if letter[1] else 1


def _lead(before: list[str], missing: int) -> list[str] | None:
    """The last words of ``before`` that make up for ``missing`` quarters; none if there are too few."""
    for at in range(len(before) - 1, -1, -1):
        missing -= _quarters(before[at])
        if missing <= 0:
            return before[at:]
    return None


def text_units(text: str, least_words: int) -> list[tuple[int, int, int, int]]:
    """(start, end, digest high, digest low) of each sentence that has, with the words before it, ``least_words`` words."""
    found, start, before = [], 0, []
    spaced = _UNSPACED.search(text) is None
    pattern, kept = (_WORD, least_words) if spaced else (_LETTER_OR_WORD, 4 * least_words)
    for end in [*(m.end() for m in _BREAK.finditer(text)), len(text)]:
        words = pattern.findall(text[start:end].lower())
        missing = 4 * least_words - (4 * len(words) if spaced else sum(map(_quarters, words)))
        lead = _lead(before, missing) if missing > 0 else []
        if words and lead is not None:
            digest = xxhash.xxh3_128_digest(" ".join([*lead, ".", *words] if lead else words).encode())
            found.append((start, end, int.from_bytes(digest[:8], signed=True), int.from_bytes(digest[8:], signed=True)))
        start, before = end, [*before, *words[-kept:]][-kept:]
    return found


def _units(text: Column, least_words: int) -> Column:
    @F.arrow_udf("array<struct<start: int, end: int, high: long, low: long>>")
    def cut(values: pa.Array) -> pa.Array:
        starts, rows = [0], []
        for text in values.to_pylist():
            rows += text_units(text or "", least_words)
            starts.append(len(rows))
        columns = zip(*rows) if rows else ([], [], [], [])
        kinds = (pa.int32(), pa.int32(), pa.int64(), pa.int64())
        flat = pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["start", "end", "high", "low"])
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), flat)

    return cut(text)


MOST_COMMON = 10_000


def _repeats(spark: SparkSession, rows: DataFrame, least_words: int) -> DataFrame:
    """Removed units of ``rows`` (``at``, ``doc_id``, ``text``), each with the place of the one that stays."""
    units = stored(spark, rows.select("at", "doc_id", F.explode(_units(F.col("text"), least_words)).alias("unit"))
                   .select("at", "doc_id", "unit.*"), "text-units")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "at", "start")
    first = stored(spark, units.groupBy("high", "low").agg(F.count("*").alias("copies"), F.min(place).alias("kept"))
                   .where("copies > 1").select("high", "low", "copies", "kept"), "repeated-units")
    # A digest with over 1 / MOST_COMMON of all units would fill a task of the join.  There are
    # fewer than MOST_COMMON of them, so they go to the units instead.
    common = F.broadcast(first.where(F.col("copies") > units.count() / MOST_COMMON))
    joined = (units.join(common, ["high", "low"])
              .unionByName(units.join(common, ["high", "low"], "left_anti").join(first, ["high", "low"])))
    return (joined.where((F.col("at") != F.col("kept.at")) | (F.col("start") != F.col("kept.start")))
            .select("at", "doc_id", "start", "end", F.col("kept.doc_id").alias("kept_doc_id"),
                    F.col("kept.start").alias("kept_start"), "copies"))


def _rows(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.monotonically_increasing_id().alias("at"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))


def repeated_units(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   least_words: int = 8) -> DataFrame:
    """One row per removed unit: ``doc_id``, ``start`` and ``end`` (characters), ``kept_doc_id`` and
    ``kept_start`` of the occurrence that stays, and the number of ``copies``.

    A unit of fewer than ``least_words`` words goes only where the words before it repeat too.
    Null and empty texts have no units.  Rows without an id rank last; of repeated rows the first stays.
    """
    return _repeats(spark, _rows(docs, doc_id, text), least_words).drop("at")


def without_repeats(spark: SparkSession, docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    least_words: int = 8) -> DataFrame:
    """``doc_id``, the remaining ``text`` and the ``removed`` spans (original offsets) of each document."""
    rows = stored(spark, _rows(docs, doc_id, text), "numbered-texts")
    removed = (_repeats(spark, rows, least_words).groupBy("at")
               .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")))
    edges = F.array_union(F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end"))), F.col("removed"))
    after = F.transform(edges, lambda x, i: F.substring(
        F.col("text"), x["end"] + 1, F.coalesce(F.get(edges, i + 1)["start"], F.length("text")) - x["end"]))
    return (rows.join(removed, "at", "left")
            .select("doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(after, "")).alias("text"),
                    F.coalesce("removed", F.array().cast("array<struct<start: int, end: int>>")).alias("removed")))
