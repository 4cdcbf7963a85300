"""The corpus pipeline over tables with nulls and repeated rows."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_once(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = kept.count()
        kept = stage(spark, kept, odd).cache()
        assert kept.columns == docs.columns and 0.8 * before < kept.count() <= before, name
    assert kept.where(F.col("text").isNull()).count() == 0
    assert kept.groupBy("doc_id", "text").count().where("count > 1").count() == 0
    assert kept.where(F.col("text").rlike(r"@mail[0-9]")).count() == 0
    mixed = corpus_pipeline.mixed_sources(spark, kept, odd)
    assert mixed.select("source").distinct().count() == kept.select("source").distinct().count()


def test_empty_documents(spark, odd):
    none = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, odd).count() == 0


def test_other_columns_and_string_ids_change_nothing(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("doc_id % 3 = 0 or doc_id is null")
    names = ["rows", "weight", "Repeat", "block", "slot", "found spans", "key", "row", "spans", "doc.id", "copies"]
    other = docs.withColumns({name: F.lit(i) for i, name in enumerate(names)})
    results = []
    for name, given in (("plain", docs), ("named", other.withColumn("doc_id", F.concat(F.lit("d"), F.lpad("doc_id", 9, "0"))))):
        given.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.read.parquet(f"{odd}/benchmark.parquet").write.parquet(f"{tmp_path}/{name}/benchmark.parquet")
        results.append(corpus_pipeline.run(spark, f"{tmp_path}/{name}"))
    plain, named = results
    assert named.columns == [*other.columns, "weight_", "repeat_", "block_", "slot_"]
    texts = [sorted({(r[0] or "", r[1] or "") for r in found.select("text", "source").collect()}) for found in results]
    assert texts[0] == texts[1] and texts[0]
    assert named.select(*[F.min(f"`{n}`") for n in names]).first() == tuple(range(len(names))) == tuple(named.select(*[F.max(f"`{n}`") for n in names]).first())
