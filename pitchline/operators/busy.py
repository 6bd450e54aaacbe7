"""Matches with more updates than one task should put in order.

Steps that follow a match through the log need its updates together, in order of arrival. That is
one shuffle by match, which suits all matches but the few with very many updates (hot fixtures,
defaulted ids). Those are cut into ranges of arrivals, which a small table links again.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.session import materialize


def busy_matches(updates: DataFrame, most: int) -> DataFrame | None:
    """The ids (``id``) with more than ``most`` updates, or None if there are none."""
    counts = updates.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    busy = materialize(counts.where(F.col("n") > most).select("id"))
    return None if busy.isEmpty() else busy


def without(updates: DataFrame, busy: DataFrame) -> DataFrame:
    """The updates of all other matches. ``busy`` has at most one id for each ``most`` updates of the
    log, so it is small at any size."""
    return updates.join(F.broadcast(busy), "id", "left_anti")


def in_ranges(updates: DataFrame, busy: DataFrame, most: int) -> DataFrame:
    """The updates of ``busy`` with ``__block``, the number of their range of ``seq``. Ranges ascend,
    and each holds about ``most`` updates, however the values of ``seq`` are spaced."""
    rows = materialize(updates.join(F.broadcast(busy), "id", "left_semi"))
    parts = rows.count() // most + 1
    cuts = rows.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.25 / parts)
    # A cut at 0 does no harm, and at least one is needed.
    splits = [-float("inf"), *sorted({0.0, *cuts}), float("inf")]
    return Bucketizer(splits=splits, inputCol="seq", outputCol="__block").transform(rows)
