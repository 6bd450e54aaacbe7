"""Recovering updates that were rejected only because a parent row was never loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchline.operators import state
from pitchline.schema import PARENT_FIELDS, WIRE_COLUMNS

UNKNOWN = "unknown"


def only_orphaned() -> Column:
    """True for validated rows whose reasons are all missing parents (at least one)."""
    return (F.size("reasons") > 0) & F.forall("reasons", lambda r: r.startswith("orphan:"))


def missing_parents(repairable: DataFrame) -> DataFrame:
    """The distinct missing parents (``field``, ``parent_id``) that the rows refer to."""
    orphans = [F.when(F.array_contains("reasons", f"orphan:{f.name}"), F.struct(F.lit(f.name).alias("field"), F.col(f.name).cast("long").alias("parent_id"))) for f in PARENT_FIELDS]
    return repairable.select(F.explode(F.array_compact(F.array(*orphans))).alias("m")).select("m.*").distinct()


def with_placeholders(parent: DataFrame, ids: DataFrame) -> DataFrame:
    """``parent`` with one more row for each ``parent_id``: text columns say 'unknown', others are
    null. Existing rows stay as they are."""
    types = dict(parent.dtypes)
    filler = {c: F.lit(UNKNOWN if t == "string" else None).cast(t) for c, t in types.items()}
    filler["id"] = F.col("parent_id").cast(types["id"])
    return parent.unionByName(ids.select(*[filler[c].alias(c) for c in parent.columns]))


def merge_repaired(current: DataFrame, validated: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """``current`` after the latest accepted or repairable update of each match, with ``repaired``:
    whether the row comes from a repairable one."""
    updates = validated.where((F.size("reasons") == 0) | only_orphaned()).withColumn("repaired", F.size("reasons") > 0)
    return state.merge_latest(current.withColumn("repaired", F.lit(False)), updates, order, [*WIRE_COLUMNS, "repaired"])
