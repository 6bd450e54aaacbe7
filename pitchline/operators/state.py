"""Current state from an ordered log: last write wins per match id.

Both operators run as one hash-partitioned aggregation keyed by id, with ``max_by`` over the
arrival order. The aggregation is partial on the map side, so a fixture that carries a large
share of all updates is reduced to one row per input partition before the shuffle; no task ever
holds all updates of one match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.schema import WIRE_COLUMNS


def latest_by(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """Per ``key``, the row with the largest ``order`` (compared as a tuple).

    Rows with a null key are left out. Ties in ``order`` pick an arbitrary one of the tied rows,
    so callers order by a unique arrival position.
    """
    cols = list(columns or df.columns)
    ordering = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), ordering).alias("__latest"))
        .select(*[F.col("__latest")[c].alias(c) for c in cols])
    )


def latest_per_match(updates: DataFrame) -> DataFrame:
    """Per non-null id, the update with the largest ``seq``, as stored."""
    return latest_by(updates, "id", ["seq"])


def merge_latest(target: DataFrame, updates: DataFrame, order: Sequence[str], columns: Sequence[str] = WIRE_COLUMNS) -> DataFrame:
    """The target table after applying ``updates`` in ``order``: per id, the latest update
    replaces the whole row (nulls included) or adds it; ids without updates keep their row.

    ``updates`` may hold many rows per id; they are merged together with the target in a single
    keyed aggregation, so the table and the log are each shuffled once. Applying the same
    updates again gives the same table. The result's ``id`` has the target's type.
    """
    id_type = dict(target.dtypes)["id"]
    cols = list(columns)
    rank = [F.col(c) for c in order]
    base = target.select(
        *[F.col(c) for c in cols],
        F.lit(0).alias("__src"),
        *[F.lit(None).cast(dict(updates.dtypes)[c]).alias(f"__ord{i}") for i, c in enumerate(order)],
    )
    news = updates.select(
        *[F.col(c).cast(dict(target.dtypes)[c]).alias(c) for c in cols],
        F.lit(1).alias("__src"),
        *[r.alias(f"__ord{i}") for i, r in enumerate(rank)],
    )
    ordering = ["__src"] + [f"__ord{i}" for i in range(len(order))]
    merged = latest_by(base.unionByName(news), "id", ordering, cols)
    return merged.withColumn("id", F.col("id").cast(id_type))


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows of ``new`` whose id ``old`` lacks (``change`` 'added') or holds with any other value
    ('changed'). Both have distinct ids and the same columns; null equals null."""
    columns = [F.col(c) for c in new.columns]
    before = old.select(F.col("id").alias("__id"), F.struct(*columns).alias("__old"))
    both = new.join(before, F.col("id") == F.col("__id"), "left")
    change = F.when(F.col("__id").isNull(), "added").when(~F.struct(*columns).eqNullSafe(F.col("__old")), "changed")
    return both.select(*columns, change.alias("change")).where("change is not null")
