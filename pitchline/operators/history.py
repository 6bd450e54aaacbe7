"""What the update log says about the past: matches per status and day, and every version of a match.

Status history is the number of matches per status at the end of every day of the log. The naive replay (rebuild the table for every day) costs days x table. Instead the log is first
reduced to one row per (match, day), stored once; a per-match running maximum over those few rows gives the
state in force at the end of each day; each change of status becomes a +1/-1 pair; and a
per-status running sum over days turns the changes into daily counts. Every step is keyed by
match or by (status, day), and no step holds more than one match's days or one status's days.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchline.functions.status import match_status
from pitchline.operators.busy import busy_matches, in_ranges, without
from pitchline.schema import WIRE_COLUMNS
from pitchline.session import materialize

#: What tells one version of a match from the next.
_TRACKED = [c for c in WIRE_COLUMNS if c not in ("id", "starting_at_timestamp")]


def utc_day(epoch_seconds: str) -> F.Column:
    """The UTC calendar date of an epoch second, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(epoch_seconds) / 86400).cast("int"))


def daily_status_history(base: DataFrame, accepted_updates: DataFrame) -> DataFrame:
    """Rows (day, match_status, matches > 0) for every day from the first to the last day of
    ``accepted_updates``; the state at the end of day d is ``base`` overlaid, per id, by the
    accepted update with the largest ``seq`` among those of days up to d."""
    per_day = materialize(
        accepted_updates.select("id", "seq", "state_id", utc_day("starting_at_timestamp").alias("day"))
        .groupBy("id", "day")
        .agg(F.max_by("state_id", "seq").alias("state_id"), F.max("seq").alias("seq"))
    )
    bounds = per_day.agg(F.min("day"), F.max("day")).first()
    if bounds is None or bounds[0] is None:
        return base.sparkSession.createDataFrame([], "day date, match_status string, matches bigint")
    first_day, last_day = bounds

    upto = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    in_force = per_day.withColumn("__best", F.max(F.struct("seq", "state_id")).over(upto)).select(
        F.col("id").cast("long").alias("id"), "day", match_status(F.col("__best.state_id")).alias("status")
    )
    base_status = base.select(F.col("id").cast("long").alias("id"), match_status("state_id").alias("base_status"))
    by_day = Window.partitionBy("id").orderBy("day")
    changes = in_force.join(base_status, "id", "left").withColumn(
        "before", F.coalesce(F.lag("status").over(by_day), F.col("base_status"))
    )
    changes = changes.where(F.col("before").isNull() | (F.col("before") != F.col("status")))
    deltas = (
        changes.select("day", F.col("status").alias("match_status"), F.lit(1).alias("delta"))
        .unionByName(
            changes.where(F.col("before").isNotNull()).select(
                "day", F.col("before").alias("match_status"), F.lit(-1).alias("delta")
            )
        )
        .unionByName(base_status.select(F.lit(first_day).alias("day"), F.col("base_status").alias("match_status"), F.lit(1).alias("delta")))
    )
    per_status_day = deltas.groupBy("match_status", "day").agg(F.sum("delta").alias("delta"))
    by_status = Window.partitionBy("match_status").orderBy("day")
    running = per_status_day.select(
        "match_status",
        "day",
        F.sum("delta").over(by_status.rowsBetween(Window.unboundedPreceding, 0)).alias("matches"),
        F.lead("day").over(by_status).alias("next_day"),
    )
    spans = running.select(
        "match_status",
        "matches",
        F.explode(
            F.sequence(
                "day",
                F.coalesce(F.date_sub("next_day", 1), F.lit(last_day)),
            )
        ).alias("day"),
    )
    return spans.where(F.col("matches") > 0).select("day", "match_status", F.col("matches").cast("long"))


def version_history(accepted: DataFrame, block: int = 250_000, log: DataFrame | None = None) -> DataFrame:
    """Every version of every match, from accepted updates with distinct ``seq``.

    A version starts with the first update of an id and wherever a field other than ``id`` and
    ``starting_at_timestamp`` differs from the update before it. Rows: id, version (from 1),
    from_seq, to_seq (``seq`` at which the next version starts, null for the latest), updates, and
    the columns of the version's first update.

    The updates of an id are put in order by one task, in a single shuffle. Ids with more than
    ``block`` updates are cut into ranges of about that many. To find them, the updates in ``log``
    are counted if it is given: it has all accepted ones, and needs no validation. A task holds whole
    updates here, so ranges are kept short.
    """
    rows = accepted.select("seq", *WIRE_COLUMNS)
    busy = busy_matches(rows if log is None else log, block)
    if busy is None:
        return _versions(rows)
    return _versions(without(rows, busy)).unionByName(_linked_versions(in_ranges(rows, busy, block)))


def _versions(rows: DataFrame) -> DataFrame:
    """The versions of matches whose updates fit one task."""
    arrival = Window.partitionBy("id").orderBy("seq")
    # Each column is compared by itself: a struct of them would be shuffled beside them.
    changed = [~F.col(c).eqNullSafe(F.lag(c).over(arrival)) for c in _TRACKED]
    rows = rows.withColumns({
        "__at": F.row_number().over(arrival),
        "__total": F.count(F.lit(1)).over(arrival.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        "__changed": reduce(Column.__or__, changed),
    })
    starts = rows.where((F.col("__at") == 1) | F.col("__changed"))
    return starts.select(
        "id",
        F.row_number().over(arrival).cast("long").alias("version"),
        F.col("seq").alias("from_seq"),
        F.lead("seq").over(arrival).alias("to_seq"),
        (F.coalesce(F.lead("__at").over(arrival), F.col("__total") + 1) - F.col("__at")).alias("updates"),
        *[c for c in WIRE_COLUMNS if c != "id"],
    )


def _linked_versions(rows: DataFrame) -> DataFrame:
    """The versions of busy matches. Updates are compared within ranges (``__block``). A small table
    with one row per id and range links the ranges, and versions find their successor by number, so
    no task needs all updates of a match."""
    within = Window.partitionBy("id", "__block").orderBy("seq")
    rows = rows.withColumn("__state", F.struct(*_TRACKED)).withColumn("__pos", F.row_number().over(within)).withColumn(
        "__changes", ((F.col("__pos") > 1) & ~F.col("__state").eqNullSafe(F.lag("__state").over(within))).cast("long")
    )
    rows = materialize(rows.withColumn("__changed", F.sum("__changes").over(within.rowsBetween(Window.unboundedPreceding, 0))))

    by_block = Window.partitionBy("id").orderBy("__block")
    before = by_block.rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("id", "__block").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.sum("__changes").alias("__inner"),
        F.min_by("__state", "seq").alias("__first"),
        F.max_by("__state", "seq").alias("__last"),
    )
    blocks = blocks.withColumn("__opens", (~F.col("__first").eqNullSafe(F.lag("__last").over(by_block))).cast("long")).select(
        "id",
        "__block",
        "__opens",
        F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__rows_before"),
        F.coalesce(F.sum(F.col("__inner") + F.col("__opens")).over(before), F.lit(0)).alias("__versions_before"),
        F.sum("__rows").over(Window.partitionBy("id")).alias("__total"),
    )
    starts = rows.where((F.col("__pos") == 1) | (F.col("__changes") == 1)).join(blocks, ["id", "__block"])
    starts = materialize(
        starts.where((F.col("__pos") > 1) | (F.col("__opens") == 1)).select(
            (F.col("__versions_before") + F.col("__opens") + F.col("__changed")).alias("version"),
            F.col("seq").alias("from_seq"),
            (F.col("__rows_before") + F.col("__pos")).alias("__at"),
            "__total",
            *WIRE_COLUMNS,
        )
    )
    following = starts.select("id", (F.col("version") - 1).alias("version"), F.col("from_seq").alias("to_seq"), F.col("__at").alias("__next"))
    updates = F.coalesce("__next", F.col("__total") + 1) - F.col("__at")
    return starts.join(following, ["id", "version"], "left").select(
        "id", "version", "from_seq", "to_seq", updates.alias("updates"), *[c for c in WIRE_COLUMNS if c != "id"]
    )
