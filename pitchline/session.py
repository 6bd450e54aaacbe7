"""Where jobs keep their intermediate and output folders.

Jobs that write (snapshots, quarantines, stream checkpoints, exports) place their folders under
the shared folder the cluster names in ``spark.checkpoint.dir``, so that every executor sees
them and a lost executor loses nothing. The library never invents a machine-local folder.
"""

from __future__ import annotations

import uuid

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the SparkContext)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder, and return that folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/pitchline/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where one computed result feeds several writes, or where a write replaces a folder
    the plan itself reads.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def once(spark: SparkSession, marker: str, action: Callable[[], None]) -> None:
    """Run ``action`` unless an earlier run finished it; the folder ``marker`` says so."""
    try:
        done = not spark.read.schema("id bigint").parquet(marker).isEmpty()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        done = False
    if not done:
        action()
        spark.range(1).coalesce(1).write.mode("overwrite").parquet(marker)
