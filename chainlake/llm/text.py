"""Column helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.session import fresh_dir


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    plain = F.octet_length(text) == F.length(text)
    return (F.when(plain, F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id's text leaves ``fold`` modulo ``folds``; a null id counts as ''."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(folds)) == fold


def text_key(doc_id: Column, text: Column) -> Column:
    """Identifies a row by its id and a hash of its text; repeated rows share a key.

    Ids may be numbers or strings.  Keys sort by number where ids are numbers, then by text;
    null ids sort last.
    """
    name = doc_id.cast("string")
    return F.struct(doc_id.isNull().alias("unnamed"), F.coalesce(name.try_cast("bigint"), F.lit(0)).alias("number"),
                    F.coalesce(name, F.lit("")).alias("id"), F.xxhash64(text).alias("text"))


def whole_rows(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``row`` (all columns as one struct) of each document, so that no name of theirs meets another."""
    return docs.select(text_key(F.col(f"`{doc_id}`"), F.col(f"`{text}`")).alias("key"), F.struct("*").alias("row"))


def free_names(names: list[str], taken: list[str]) -> list[str]:
    """``names``, each followed by as many underscores as it takes to differ from all ``taken`` ones."""
    used, found = {t.lower() for t in taken}, []
    for name in names:
        while name.lower() in used:
            name += "_"
        found.append(name)
    return found


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    The files outlive any executor, so whatever is built on them neither repeats the
    work above nor depends on how it was split into tasks.
    """
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def label_sample(rows: DataFrame, label: str, per_label: int, seed: int = 17) -> tuple[DataFrame, dict]:
    """About ``per_label`` random rows of each value of ``label``, and each value's sampled share."""
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    shares = {value: min(1.0, per_label / n) for value, n in counts.items()}
    return (rows.sampleBy(label, shares, seed) if shares else rows.limit(0)), shares
