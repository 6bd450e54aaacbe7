"""Publishing keyed messages to a topic.

With Spark's Kafka connector on the classpath, messages go to the broker through
``format("kafka")``; the broker assigns offsets. Without it, the topic is a folder of Parquet
files with the Kafka source's columns, and this module plays the broker: the partition is a hash
of the key, and the offset follows the arrival order, so all messages of a key share a partition
and a later arrival always has a larger offset.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchline.session import materialize

DEFAULT_PARTITIONS = 12

def assign_offsets(rows: DataFrame, arrival: Sequence[str], num_partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Adds ``partition`` (a hash of the message key, the text of ``id``) and ``offset`` (from 0
    without gaps in each partition, in the order of the ``arrival`` columns).

    The rows are stored in ranges of arrival. Each range numbers its own rows, from where the
    counts of the ranges before it end, so no task sees a whole topic partition. Repeated rows
    are messages of their own. Rows are best numbered before their values are encoded.
    """
    placed = rows.withColumn("partition", F.pmod(F.hash(F.col("id").cast("string")), F.lit(num_partitions)).cast("int"))
    ranged = materialize(placed.repartitionByRange(*arrival).withColumn("__range", F.spark_partition_id()))
    counts = ranged.groupBy("__range", "partition").agg(F.count("*").alias("__n"))
    before = Window.partitionBy("partition").orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__range", "partition", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    place = F.row_number().over(Window.partitionBy("__range", "partition").orderBy(*arrival))
    numbered = ranged.withColumn("__place", place).join(starts, ["__range", "partition"])
    return numbered.withColumn("offset", (F.col("__start") + F.col("__place") - 1).cast("long")).drop("__range", "__place", "__start")


def to_topic_rows(
    messages: DataFrame, topic: str, timestamp: str | None = None, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Kafka-shaped rows: key and value as bytes, topic, partition, offset, timestamp, then the
    ``extra`` columns, which name the source of each message."""
    ts = F.col(timestamp) if timestamp else F.current_timestamp()
    return messages.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        "partition",
        "offset",
        ts.alias("timestamp"),
        F.lit(0).alias("timestampType"),
        *extra,
    )


def arrival_waves(messages: DataFrame, arrival: str, rows_per_wave: int) -> list[DataFrame]:
    """``messages`` cut into consecutive arrival ranges of about ``rows_per_wave`` rows each, in
    arrival order; every row falls in exactly one wave. The cut points are approximate
    quantiles of the arrival column, so only a few numbers reach the driver."""
    total = messages.count()
    waves = max(1, math.ceil(total / rows_per_wave))
    if waves == 1:
        return [messages]
    cuts = sorted(set(messages.approxQuantile(arrival, [i / waves for i in range(1, waves)], 0.001)))
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(arrival) > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(arrival) <= F.lit(hi))
        out.append(messages.where(cond))
    return out


def publish_kafka(
    messages: DataFrame, topic: str, options: dict[str, str], arrival: Sequence[str], rows_per_wave: int = 20_000_000
) -> None:
    """Send keyed messages to Kafka so that each key's messages arrive in the order of the
    ``arrival`` columns.

    Messages go out in consecutive arrival waves of bounded size, one wave after the other, cut
    by the first of those columns. Within a wave the messages of one key are sent by one task in
    arrival order, so a key that carries a large share of all messages is split across waves
    instead of landing whole in one task. The connector assigns partitions from the key and the
    broker assigns offsets. The encoded messages are stored once and every wave reads them.
    """
    for wave in arrival_waves(materialize(messages), arrival[0], rows_per_wave):
        (
            wave.repartition("key")
            .sortWithinPartitions("key", *arrival)
            .select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .options(**options)
            .option("topic", topic)
            .save()
        )
