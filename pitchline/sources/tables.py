"""Landed Parquet tables, one folder per dataset.

A dataset ``name`` lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.schema import PARENT_FIELDS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` hash-partitioned on ``keys``, for rows that are costly to process (JSON bodies, Avro
    values). However few files hold them, they then run as many tasks. ``keys`` identify a row
    (arrival positions), so no key is hot, and a later deduplication on them needs no further
    shuffle."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def spread_files(table: DataFrame, *keys: str, task_bytes: int = 64 * 2**20) -> DataFrame:
    """``table`` as read from files, in tasks of bounded size.

    Files are read as they are when there are enough of them for tasks of at most ``task_bytes``
    and for every core. Otherwise the rows are dealt by ``keys``, as ``spread`` does, into as many
    tasks as their bytes ask for.
    """
    size = int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    tasks = max(table.sparkSession.sparkContext.defaultParallelism, -(-size // task_bytes))
    return table if len(table.inputFiles()) >= tasks else table.repartition(tasks, *keys)


def read_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed update log ``match_updates``."""
    return read_table(spark, tables_dir, "match_updates")


def read_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state table ``matches_current``."""
    return read_table(spark, tables_dir, "matches_current")


# Parent ids are packed with the index of their field into one key, so the seven id sets form a
# single broadcast table; ids this far from zero cannot equal an INT match field anyway.
_FIELD_SLOTS = 8
_PACKABLE = 2**59


def parent_key(field_index: int, value) -> F.Column:
    """The packed key of a parent id (or a match field's value) for the field at
    ``field_index``; null when the value is null or out of the packable range."""
    v = value.cast("long")
    return F.when(v.between(-_PACKABLE, _PACKABLE), v * _FIELD_SLOTS + field_index)


class ParentKeys:
    """The distinct ids of the seven parent tables in one table of packed keys (field index, id).

    The referential check left-joins the matches to this table once per parent field. Its size
    is known to the planner from the Parquet files it scans (and, with adaptive execution, from
    the small shuffle that deduplicates it), so Spark broadcasts it when it is below
    ``spark.sql.autoBroadcastJoinThreshold`` (the parent tables are small dimensions), and all
    seven joins reuse that one broadcast without shuffling the matches; a parent table too big
    to broadcast gets a shuffle join instead. Keys are distinct, so no join adds rows.
    """

    def __init__(self, keys: DataFrame):
        self.keys = keys

    @classmethod
    def from_tables(cls, parents: dict[str, DataFrame]) -> "ParentKeys":
        """``parents`` maps a parent table name (``sports`` …) to its DataFrame."""
        parts = [
            parents[f.parent].select(parent_key(i, F.col("id")).alias("key"))
            for i, f in enumerate(PARENT_FIELDS)
        ]
        keys = parts[0]
        for p in parts[1:]:
            keys = keys.unionByName(p)
        return cls(keys.where(F.col("key").isNotNull()).distinct())

    def flag(self, df: DataFrame, field: str, flag_col: str) -> DataFrame:
        """``df`` with ``flag_col``: true when the parent table of ``field`` holds the value."""
        index = [f.name for f in PARENT_FIELDS].index(field)
        side = self.keys.select(F.col("key").alias(f"{flag_col}__key"))
        joined = df.join(side, parent_key(index, df[field]) == side[f"{flag_col}__key"], "left")
        return joined.withColumn(flag_col, F.col(f"{flag_col}__key").isNotNull()).drop(f"{flag_col}__key")

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "ParentKeys":
        """The parent tables of ``tables_dir``; only their ``id`` column is read."""
        return cls.from_tables(
            {f.parent: spark.read.schema("id bigint").parquet(table_path(tables_dir, f.parent)) for f in PARENT_FIELDS}
        )
