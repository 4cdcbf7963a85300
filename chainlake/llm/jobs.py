"""Runnable jobs: each applies an operator to the tables under a folder and returns its result.

Every function takes ``(spark, base)`` where ``base`` holds the Parquet tables.  Digest
columns make results comparable without listing every span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm import (credentials, decontamination, language_id, line_dedup, mixing, pii, quality, sharding, simhash,
                           suffix_tree, top_k, whitening)
from chainlake.llm.spans import span_text
from chainlake.llm.text import in_fold
from chainlake.session import fresh_dir
from chainlake.sources.tables import read_table


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "documents")


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def top_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 5 vectors with the highest inner product for every 50th vector."""
    return top_k.top_k(read_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(spark, _documents(spark, base), shingle_words=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """The training order of documents mixed to tempered source weights: one row per reading of a document."""
    docs = _documents(spark, base).select("doc_id", "source", mixing.tokens_of(F.col("text")).alias("n_tokens"))
    return mixing.mixture(spark, docs, F.col("n_tokens")).select(
        "row.doc_id", "row.source", "n_tokens", "weight", "repeat", "block", "slot")


def credential_scan(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in every document: counts of the certain kinds and all spans."""
    found = credentials.credential_spans(spark, _documents(spark, base))
    sure = F.filter("spans", lambda s: s["kind"].isin(*credentials.CERTAIN))
    return found.select("doc_id", *[_count(F.col("spans"), k).alias(f"n_{k}") for k in credentials.CERTAIN],
                        _sha256(span_text(sure)).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """log10 probability of every document by a suffix tree and by word frequency, both learnt without fold 2 of 7."""
    docs, held = _documents(spark, base), in_fold(F.col("doc_id"), 7, 2)
    tree, counts = suffix_tree.fit(spark, docs.where(~held))
    return suffix_tree.score(spark, docs, tree, counts, ~held).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known", F.lit(tree.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every sentence that repeats an earlier one, with its place and that of the one that stays."""
    return line_dedup.repeated_units(spark, _documents(spark, base))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark items that occur in each document, and how many of its words they cover."""
    found = decontamination.occurrences(spark, _documents(spark, base), read_table(spark, base, "benchmark"))
    ids = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return (found.withColumn("n_hit", decontamination.hit_words(F.col("spans")))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    _sha256(F.array_join(ids, ",")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")))


def personal_data_scan(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document: counts of strict spans by kind and all spans."""
    found = pii.personal_spans(spark, _documents(spark, base))
    strict = F.filter("spans", lambda s: s["strict"])
    return found.select("doc_id", *[_count(strict, k).alias(f"n_{k}") for k in pii.KINDS],
                        _sha256(span_text(strict)).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document by a model that has not seen fold 0 of 5."""
    docs, held = _documents(spark, base), in_fold(F.col("doc_id"), 5, 0)
    found = language_id.identify(F.col("text"), language_id.fit(docs.where(~held)))
    return docs.select("doc_id", held.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.confidence").alias("score"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document by a model that has not seen the labels of fold 0 of 5."""
    docs, held = _documents(spark, base), in_fold(F.col("doc_id"), 5, 0)
    labels = read_table(spark, base, "labels").where(~held).select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(docs, labels)
    return (docs.select("doc_id", held.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Every vector on up to 32 whitened principal components, one row for each component."""
    vectors = read_table(spark, base, "embeddings")
    model = whitening.fit(spark, vectors)
    rows = whitening.whitened(vectors, model)
    error = whitening.identity_error(rows, len(model.variances))
    explained = F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>")
    return (rows.select(F.col("key").alias("vec_id"), F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error")))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard of 8, near equal in bytes, and its place there."""
    found = sharding.sharded(spark, _documents(spark, base), 8, fresh_dir(spark, "slot-maps"))
    return found.select(F.col("key").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "version")
