"""From raw documents to a training mixture.

Each stage takes the documents that the one before it kept.  All but the last return the
columns they were given.  Documents need ``doc_id`` (numbers or strings), ``text``, ``lang`` and
``source``; any other columns are kept as they are.  Between stages the documents are stored, so a lost executor never
costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm import decontamination, language_id, mixing, pii, simhash
from chainlake.llm.text import free_names, stored, whole_rows
from chainlake.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents whose language is not recognised: those without letters and those the model is unsure of."""
    return docs.where(language_id.identify(F.col("text"), language_id.fit(docs))["accepted"])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return simhash.one_of_each_group(spark, docs, shingle_words=3, distance=3)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drops documents that hold a passage of a benchmark item."""
    rows = whole_rows(docs)
    found = decontamination.occurrences(spark, rows.select("key", "row.text"), read_table(spark, base, "benchmark"), doc_id="key")
    return rows.join(found.where(F.size("spans") > 0).select(F.col("doc_id").alias("key")), "key", "left_anti").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replaces personal data in the texts by its kind."""
    rows = whole_rows(docs)
    found = (pii.personal_spans(spark, rows.select("key", "row.text"), doc_id="key").where(F.size("spans") > 0).dropDuplicates(["doc_id"])
             .select(F.col("doc_id").alias("key"), "spans"))
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(pii.redacted(F.col("row.text"), F.col("spans")))
    return rows.join(found, "key", "left").select(F.col("row").withField("text", text).alias("row")).select("row.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in training order (``block``, then ``slot``), sources at tempered weights; some are read repeatedly.

    Adds ``weight``, ``repeat``, ``block`` and ``slot``, with an underscore where documents have such a column.
    """
    found, added = mixing.mixture(spark, docs, mixing.tokens_of(F.col("text"))), ["weight", "repeat", "block", "slot"]
    return found.select("row.*", *[F.col(a).alias(name) for a, name in zip(added, free_names(added, docs.columns))])


STAGES = [
    ("language id", known_language),
    ("near-duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("personal data", without_personal_data),
    ("source mixture", mixed_sources),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Applies all stages to the documents below ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, base), name.replace(" ", "-"))
    return docs
