"""One row per key for logs whose repeated rows are exact copies and rare.

``dropDuplicates`` shuffles every row, whole, by its key. Here only the keys move: a partial
aggregation finds the keys that occur more than once, rows with any other key pass through a
broadcast anti-join untouched, and only the few repeated rows are shuffled to keep one copy.
When repeats turn out to be many, it falls back to ``dropDuplicates``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.joins import BROADCAST_MAX_ROWS
from pitchline.session import materialize


def drop_repeats(df: DataFrame, keys: Sequence[str], max_repeated_keys: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` with one row per value of ``keys`` (non-null keys whose repeats are copies)."""
    keys = list(keys)
    repeated = materialize(
        df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(*keys)
    )
    if repeated.limit(max_repeated_keys + 1).count() > max_repeated_keys:
        return df.dropDuplicates(keys)
    side = F.broadcast(repeated)
    singles = df.join(side, keys, "left_anti")
    copies = df.join(side, keys, "left_semi").dropDuplicates(keys)
    return singles.unionByName(copies)
