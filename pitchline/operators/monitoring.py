"""Data-quality and volume monitoring over the update log.

All counts are over distinct arrival positions (``seq``): the log may hold exact repeats of a
row, which share their ``seq`` and must count once. Distinct counts are planned by Spark as a
two-level aggregation keyed first by (group, seq), so a hot match or a hot missing parent id is
spread over many tasks rather than landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.schema import PARENT_FIELDS, WIRE_COLUMNS
from pitchline.session import materialize
from pitchline.sources.tables import ParentKeys
from pitchline.operators.busy import busy_matches, in_ranges, without
from pitchline.operators.dedupe import drop_repeats
from pitchline.operators.validation import validate, with_parent_flags, _orphan


def one_row_per_seq(df: DataFrame) -> DataFrame:
    """Drop exact repeats, which share their ``seq``."""
    return drop_repeats(df, ["seq"])


def updates_per_match(updates: DataFrame) -> DataFrame:
    """Per non-null id: distinct updates and the first and last ``seq``."""
    return (
        updates.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count_distinct("seq").alias("updates"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def _late_rows(rows: DataFrame, keys: list[str], carry: DataFrame | None = None) -> DataFrame:
    """Per id, the late and all distinct updates. Rows are compared within ``keys``; ``carry`` has the
    largest ingest second before them."""
    ts = "starting_at_timestamp"
    # Of rows with the same seq only the first counts, which has the oldest ingest second.
    arrival = Window.partitionBy(*keys).orderBy("seq", F.asc_nulls_last(ts))
    rows = rows.withColumns({
        "__prior": F.max(ts).over(arrival.rowsBetween(Window.unboundedPreceding, -1)),
        "__counts": ~F.col("seq").eqNullSafe(F.lag("seq").over(arrival)),
    })
    if carry is not None:
        rows = rows.join(carry, keys, "left").withColumn("__prior", F.greatest("__prior", "__carry"))
    return (
        rows.where("__counts")
        .groupBy("id")
        .agg(F.count_if(F.col("__prior") > F.col(ts)).alias("late_rows"), F.count(F.lit(1)).alias("updates"))
        .where(F.col("late_rows") > 0)
    )


def out_of_order_arrivals(updates: DataFrame, block: int = 2_000_000) -> DataFrame:
    """Matches with at least one late row: a row whose ingest second is older than that of an
    earlier arrival (smaller ``seq``) of the same id.

    The rows of an id are put in order by one task, in a single shuffle. Ids with more than ``block``
    rows are cut into ranges of about that many; the maximum of all earlier ranges is carried in
    from a small table with one row per range.
    """
    rows = updates.where(F.col("id").isNotNull()).select("id", "seq", "starting_at_timestamp")
    busy = busy_matches(rows, block)
    if busy is None:
        return _late_rows(rows, ["id"])
    ranges = in_ranges(rows, busy, block)
    per_range = ranges.groupBy("id", "__block").agg(F.max("starting_at_timestamp").alias("__max"))
    earlier = Window.partitionBy("id").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select("id", "__block", F.max("__max").over(earlier).alias("__carry"))
    return _late_rows(without(rows, busy), ["id"]).unionByName(_late_rows(ranges, ["id", "__block"], carry))


def approx_distinct_matches_per_league(updates: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null ids per non-null league, from mergeable HLL sketches.

    Small sets are kept exactly by the sketch (coupon mode), large ones estimated with a relative
    standard error of about 1.04 / sqrt(2 ** lg_config_k).
    """
    return (
        updates.where(F.col("league_id").isNotNull())
        .groupBy("league_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("id", lg_config_k)).alias("distinct_matches"))
    )


def heavy_hitter_matches(updates: DataFrame, share: float = 0.01) -> DataFrame:
    """Ids whose number of distinct updates is at least ``share`` of all distinct updates with a
    non-null id, with their counts."""
    rows = updates.where(F.col("id").isNotNull()).select("id", "seq")
    # Stored once: the total is the sum of the per-id counts, so the log is aggregated once.
    per_id = materialize(rows.groupBy("id").agg(F.count_distinct("seq").alias("updates")))
    total = per_id.agg(F.sum("updates")).first()[0] or 0
    return per_id.where(F.col("updates") >= F.lit(share * total))


def reject_reason_counts(updates: DataFrame, parents: ParentKeys) -> DataFrame:
    """Per rejection reason that occurs, the number of distinct rows carrying it."""
    reasons = validate(updates, parents).select("seq", F.explode("reasons").alias("reason"))
    return reasons.groupBy("reason").agg(F.count_distinct("seq").alias("rows"))


def orphan_counts(updates: DataFrame, parents: ParentKeys) -> DataFrame:
    """Per parent field and missing parent id, the number of distinct rows referring to it."""
    flagged = with_parent_flags(updates.select("seq", *[f.name for f in PARENT_FIELDS]), parents)
    missing = F.array_compact(
        F.array(
            *[
                F.when(_orphan(f.name), F.struct(F.lit(f.name).alias("field"), F.col(f.name).alias("missing_id")))
                for f in PARENT_FIELDS
            ]
        )
    )
    exploded = flagged.select("seq", F.explode(missing).alias("m")).select("seq", "m.field", "m.missing_id")
    return exploded.groupBy("field", "missing_id").agg(F.count_distinct("seq").alias("rows"))


def ingest_order_drift(accepted_updates: DataFrame) -> DataFrame:
    """Matches whose current state would differ if updates were ordered by their ingest second
    instead of by arrival: ``arrival_seq`` (the row arrival order picks), ``ingest_seq`` (the
    row a time ordering picks, ties to the later arrival) and the differing columns.

    Both picks come from one keyed aggregation with map-side partial aggregation, so a hot
    match costs no more than any other.
    """
    others = [c for c in WIRE_COLUMNS if c != "id"]
    row = F.struct(F.col("seq"), *[F.col(c) for c in others])
    picks = (
        accepted_updates.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max_by(row, F.col("seq")).alias("a"),
            F.max_by(row, F.struct(F.col("starting_at_timestamp"), F.col("seq"))).alias("t"),
        )
    )
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"a.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in others])
    )
    return picks.select(
        "id", F.col("a.seq").alias("arrival_seq"), F.col("t.seq").alias("ingest_seq"), differing.alias("columns")
    ).where(F.col("arrival_seq") != F.col("ingest_seq"))
