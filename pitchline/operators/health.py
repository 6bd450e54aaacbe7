"""Daily operations board over landed API responses and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.operators import feed, topic_state
from pitchline.operators.history import utc_day
from pitchline.session import materialize
from pitchline.sources.tables import ParentKeys

COUNTS = ("polls", "failed_polls", "matches", "messages", "undecodable", "rejected")


def daily_polls(polls: DataFrame) -> DataFrame:
    """Per UTC day, the responses fetched, those that failed, and the matches they delivered."""
    rows = feed.with_elements(feed.classify_responses(polls.withColumn("__second", F.unix_seconds("fetched_at"))))
    rows = rows.select(utc_day("__second").alias("day"), "outcome", feed.element_count().alias("n"))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("polls"), F.count_if(F.col("outcome") != "ok").alias("failed_polls"), F.sum("n").alias("matches")
    )


def daily_messages(topic: DataFrame, parents: ParentKeys) -> DataFrame:
    """Per UTC day, the distinct messages stamped, those that cannot be decoded or fail a rule, and
    ``delay_p95``: the smallest delay in seconds from ingest to publishing that at least 95% of the
    decodable messages do not exceed.

    Messages are first counted per day and delay, so the running count over delays sees at most one
    row per distinct second."""
    stamped = topic.withColumn("published", F.unix_seconds("timestamp"))
    checked = topic_state.checked_messages(stamped, parents, ("published",))
    broken = F.coalesce(F.get("reasons", F.lit(0)).startswith("decode:"), F.lit(False))
    delay = F.when(~broken, F.col("published") - F.col("starting_at_timestamp"))
    per_delay = (
        checked.select(utc_day("published").alias("day"), delay.alias("delay"), broken.alias("broken"), (F.size("reasons") > 0).alias("failed"))
        .groupBy("day", "delay")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if("broken").alias("undecodable"),
            F.count_if(F.col("failed") & ~F.col("broken")).alias("rejected"),
            F.count("delay").alias("timed"),
        )
    )
    day = Window.partitionBy("day")
    upto = F.sum("timed").over(day.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0))
    ranked = per_delay.withColumn("__enough", 100 * upto >= 95 * F.sum("timed").over(day))
    sums = [F.sum(c).alias(c) for c in ("messages", "undecodable", "rejected")]
    return ranked.groupBy("day").agg(*sums, F.min(F.when(F.col("__enough"), F.col("delay"))).alias("delay_p95"))


def daily_health(polls: DataFrame, topic: DataFrame, parents: ParentKeys) -> DataFrame:
    """Both boards side by side, one row per day from the first to the last with data; counts of
    days without data are zero."""
    found = materialize(daily_polls(polls).unionByName(daily_messages(topic, parents), allowMissingColumns=True))
    days = found.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(F.explode(F.sequence("first", "last")).alias("day"))
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]
    return days.join(found, "day", "left").groupBy("day").agg(*totals, F.max("delay_p95").alias("delay_p95"))
