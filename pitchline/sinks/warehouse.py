"""Catalog tables replaced as a whole.

A load first writes the new rows to their own version folder. The table's name belongs to a view of
one such folder, and a single catalog operation points it to the next, rows and schema together. So
whenever a load fails or its process dies, the name holds either the old table or the new one.
Earlier version folders are left for the operator's retention policy.

Between full loads, a table can take the rows that changed alone. They get a folder of their own, and
the view then reads them in place of the older rows with the same ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_parquet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """All files of ``folder`` whose names end in .parquet, with the schema they carry; markers,
    checksums and other files are ignored."""
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(folder)


def replace_table(spark: SparkSession, df: DataFrame, table: str, versions_root: str) -> str:
    """Make ``table`` hold exactly ``df`` (rows and schema); returns the version folder."""
    version = f"{versions_root.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(version)
    change = "ALTER" if spark.catalog.tableExists(table) else "CREATE"
    spark.sql(f"{change} VIEW {table} AS SELECT * FROM parquet.`{version}`")
    return version


def apply_rows(spark: SparkSession, rows: DataFrame, table: str, versions_root: str) -> DataFrame:
    """Replace or add ``rows`` in ``table`` by their ids, which must be distinct; returns the stored
    rows. Only they are written, and one catalog operation makes all of them visible.

    Each call adds a join to the view's query, so the next ``replace_table`` should come after some
    tens of calls.
    """
    version = f"{versions_root.rstrip('/')}/{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(version)
    stored = spark.read.schema(rows.schema).parquet(version)
    if not stored.isEmpty():
        before = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'View Text'").first()["data_type"]
        columns = ", ".join(f"`{c}`" for c in spark.table(table).columns)
        spark.sql(
            f"ALTER VIEW {table} AS SELECT {columns} FROM ({before}) older LEFT ANTI JOIN parquet.`{version}` newer ON older.id = newer.id"
            f" UNION ALL SELECT {columns} FROM parquet.`{version}`"
        )
    return stored


def load_folder(spark: SparkSession, folder: str, table: str, versions_root: str) -> DataFrame:
    """Replace ``table`` with the union of the .parquet files in ``folder``; return the table."""
    replace_table(spark, read_parquet_folder(spark, folder), table, versions_root)
    return spark.table(table)
