import os

from pyspark.sql import functions as F


def test_stages_filter_redact_and_pack(spark, data_root):
    import corpus_pipeline

    tables = os.path.join(data_root, "sf0.001")
    packed = corpus_pipeline.run(spark, tables)
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    ids = packed.select("doc_id").distinct()
    assert 0 < ids.count() < documents.count()
    assert ids.join(documents, "doc_id", "left_anti").count() == 0
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).where("n != end OR n > 2048").count() == 0


def test_stages_take_awkward_tables(spark, data_root, scratch):
    import corpus_pipeline

    for case, frame in (("empty", lambda d: d.limit(0)), ("odd", lambda d: d.union(d.limit(3)).withColumn("spans", F.lit(1)).withColumn("text", F.expr("IF(doc_id % 9 = 0, NULL, text)")))):
        docs = frame(spark.read.parquet(f"{data_root}/sf0.001/documents.parquet"))
        for name, stage in corpus_pipeline.STAGES:
            before = docs.columns
            stage(spark, docs, os.path.join(data_root, "sf0.001")).write.parquet(f"{scratch}/{case}-{name}")
            docs = spark.read.parquet(f"{scratch}/{case}-{name}")
            assert name == "packing" or docs.columns == before
