"""Incremental loads of a warehouse table, id ranges of a scan, and how files are dealt to tasks."""

from pyspark.sql import functions as F
from pitchline.sinks import warehouse
from pitchline.sources.tables import spread_files

ROW = "id long, name string, mean double"


def test_files_are_dealt_by_their_bytes(spark, scratch):
    rows = spark.range(10_000).withColumn("body", F.sha2(F.col("id").cast("string"), 512))
    cores = spark.sparkContext.defaultParallelism
    rows.coalesce(1).write.parquet(f"{scratch}/one")
    rows.repartition(cores).write.parquet(f"{scratch}/many")
    one, many = (spark.read.parquet(f"{scratch}/{name}") for name in ("one", "many"))
    assert spread_files(one, "id").rdd.getNumPartitions() == cores
    assert spread_files(one, "id", task_bytes=100_000).rdd.getNumPartitions() > cores
    assert spread_files(many, "id") is many
