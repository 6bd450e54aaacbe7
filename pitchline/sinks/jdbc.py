"""The current-state table in a relational database, upserted in set-based batches.

A batch is written in parallel by Spark's JDBC writer to a staging table named by batch id,
then one statement merges the staging table into the target: a match whose id exists has all
its other columns overwritten (nulls included), a new id is inserted, nothing is deleted.
Re-running a batch rewrites its staging table and repeats the same statement, which leaves the
target as it was after the first run. The statements are generated per dialect from the field
list, with quoted column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchline.schema import FIELDS, table_schema

# Column types of the current-state table in SQL, with the table's constraints.
_SQL_TYPES = {"int": "INT", "long": "BIGINT", "string": "TEXT", "boolean": "BOOLEAN"}


def _quote(name: str) -> str:
    return f'"{name}"'


def create_table_ddl(table: str) -> str:
    """``CREATE TABLE IF NOT EXISTS`` with the current-state table's types and constraints:
    primary key on id, required columns NOT NULL, character limits, parent foreign keys."""
    lines = []
    for f in FIELDS:
        if f.name == "id":
            sql_type = "BIGINT PRIMARY KEY"
        elif f.name == "starting_at":
            sql_type = "TIMESTAMP"
        elif f.max_chars:
            sql_type = f"VARCHAR({f.max_chars})"
        else:
            sql_type = _SQL_TYPES[f.kind]
        if f.required and f.name != "id":
            sql_type += " NOT NULL"
        lines.append(f"  {_quote(f.name)} {sql_type}")
    for f in FIELDS:
        if f.parent:
            lines.append(f"  FOREIGN KEY ({_quote(f.name)}) REFERENCES {f.parent} (id)")
    return f"CREATE TABLE IF NOT EXISTS {table} (\n" + ",\n".join(lines) + "\n)"


def upsert_statement(target: str, staging: str, dialect: str = "postgresql") -> str:
    """One statement that merges ``staging`` into ``target`` by id."""
    cols = [f.name for f in FIELDS]
    others = [c for c in cols if c != "id"]
    quoted = ", ".join(_quote(c) for c in cols)
    if dialect == "postgresql":
        updates = ", ".join(f"{_quote(c)} = EXCLUDED.{_quote(c)}" for c in others)
        return (
            f"INSERT INTO {target} ({quoted}) SELECT {quoted} FROM {staging} "
            f"ON CONFLICT ({_quote('id')}) DO UPDATE SET {updates}"
        )
    if dialect == "ansi":
        updates = ", ".join(f"{_quote(c)} = s.{_quote(c)}" for c in others)
        values = ", ".join(f"s.{_quote(c)}" for c in cols)
        return (
            f"MERGE INTO {target} t USING {staging} s ON t.{_quote('id')} = s.{_quote('id')} "
            f"WHEN MATCHED THEN UPDATE SET {updates} "
            f"WHEN NOT MATCHED THEN INSERT ({quoted}) VALUES ({values})"
        )
    raise ValueError(f"unknown dialect {dialect!r}")


def staging_table(target: str, batch_id: int) -> str:
    return f"{target}_staging_{batch_id}"


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statements: list[str]) -> None:
    """Run statements in one transaction on the database's own JDBC driver."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.execute(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def upsert(
    latest: DataFrame,
    url: str,
    target: str,
    batch_id: int,
    properties: dict[str, str] | None = None,
    dialect: str = "postgresql",
    num_partitions: int = 16,
) -> None:
    """Upsert ``latest`` (one row per id, table types) into ``target``: create the table if
    absent, write the batch to its staging table in parallel, merge it in one statement, drop
    the staging table. A failure (a database outage included) raises, so the batch is retried
    rather than lost."""
    props = dict(properties or {})
    staging = staging_table(target, batch_id)
    rows = latest.select(*[f.name for f in table_schema().fields])
    rows.repartition(num_partitions, "id").write.jdbc(url, staging, mode="overwrite", properties=props)
    _execute(spark=latest.sparkSession, url=url, properties=props, statements=[
        create_table_ddl(target),
        upsert_statement(target, staging, dialect),
        f"DROP TABLE {staging}",
    ])
