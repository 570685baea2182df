"""Row numbers must not depend on how Spark cuts the files."""

from pyspark.sql import functions as F

from shelfwise.llm.rows import numbered, restrict


def test_numbers_stay_when_files_are_cut_otherwise(spark, scratch):
    (spark.range(40_000).select(F.col("id").alias("doc_id"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
     .repartition(3).write.option("parquet.block.size", 200_000).parquet(f"{scratch}/documents"))
    seen, name = [], "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    try:
        for size in ("128m", "300k"):
            spark.conf.set(name, size)
            docs = spark.read.parquet(f"{scratch}/documents")
            rows = numbered(docs.where("doc_id % 2 = 0"), "doc_id").checkpoint()
            assert rows.select("row").distinct().count() == 20_000
            seen.append((docs.rdd.getNumPartitions(), rows))
        assert seen[0][0] < seen[1][0]
        assert seen[0][1].exceptAll(seen[1][1]).count() == 0
        kept = restrict(docs, seen[0][1])
        assert kept.columns == ["doc_id", "text"]
        assert kept.agg(F.count("*"), F.sum(F.col("doc_id") % 2)).first()[:] == (20_000, 0)
    finally:
        spark.conf.set(name, before)
