"""Broadcast joins with a proven size bound.

A side is broadcast only after counting, with a cap, how many rows it holds; beyond the cap the
join stays a shuffle join, which AQE may still split when keys are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.session import materialize

# Largest number of rows a side may hold to be broadcast. Rows here are a few ids or a key with
# one or two aggregates, so this stays well below executor memory.
BROADCAST_MAX_ROWS = 2_000_000


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, cut_lineage: bool = False
) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else ``df`` as is.

    With ``cut_lineage`` the side is first checkpointed, so that the count and the join read the
    same stored rows instead of computing them twice.
    """
    side = materialize(df) if cut_lineage else df
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side
