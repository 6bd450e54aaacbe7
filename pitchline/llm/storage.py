"""Intermediate results kept as Parquet in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchline.session import run_folder

#: Spark's setting to delete a statement's shuffle files when it ends, instead of when the driver
#: happens to collect garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder under the shared checkpoint folder, and read back.

    Later steps then read files that outlive any executor instead of computing ``df`` again. What was
    shuffled for them is deleted at once.
    """
    spark = df.sparkSession
    folder = run_folder(spark, job)
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)
