"""Jobs over the score topic ``score_topic`` and Avro messages of current matches.

Each job takes a SparkSession and the folder holding the landed tables, and returns the result
as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.jobs.feed import read_polls
from pitchline.operators import enrich, health, messages, topic_state, validation
from pitchline.schema import SCORE_TOPIC, WIRE_COLUMNS
from pitchline.functions.joins import bounded_broadcast
from pitchline.session import materialize, run_folder
from pitchline.sinks import files, topic as topic_sink
from pitchline.sources.tables import ParentKeys, read_current, read_table, read_updates, spread_files


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed score topic, spread over the task slots when small (decoding is per row)."""
    return spread_files(read_table(spark, tables_dir, "score_topic"), "partition", "offset")


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message decoded into typed wire columns, or the reason it cannot be."""
    return messages.decode_messages(messages.distinct_messages(read_topic(spark, tables_dir)))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages landed more than once, with the number of copies and whether they are equal.

    Positions that occur more than once are found first with a partial aggregation (a small
    table: repeats are rare). Only the rows at those positions, picked with a broadcast
    semi-join when the table is proven small, are then compared column by column, so the full
    message values are never shuffled for the whole topic.
    """
    topic = read_table(spark, tables_dir, "score_topic")
    key = ["partition", "offset"]
    repeated = materialize(
        topic.groupBy(*key).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    )
    copies = topic.join(bounded_broadcast(repeated.select(*key)), key, "left_semi")
    everything = F.struct(*[F.col(c) for c in topic.columns])
    variants = copies.groupBy(*key).agg(F.count_distinct(everything).alias("__variants"))
    return repeated.join(variants, key, "left").select(
        *key, "copies", (F.col("__variants") == 1).alias("identical")
    )


def topic_accepted_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages whose record passes every record and table rule."""
    return topic_state.accepted_messages(read_topic(spark, tables_dir), ParentKeys.load(spark, tables_dir))


def topic_latest_per_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id, the accepted message with the largest offset."""
    return topic_state.topic_latest_per_match(read_topic(spark, tables_dir), ParentKeys.load(spark, tables_dir))


def topic_state_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``matches_current`` after upserting every accepted message (lazy)."""
    accepted = topic_state.accepted_messages(read_topic(spark, tables_dir), ParentKeys.load(spark, tables_dir))
    return topic_state.apply_messages(read_current(spark, tables_dir), accepted)


def topic_enriched_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table state the topic leads to, enriched with status and league and venue figures."""
    return enrich.enrich_matches(materialize(topic_state_table(spark, tables_dir)))


def state_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches where ``matches_current`` differs from the state the topic implies."""
    latest = topic_state.topic_latest_per_match(read_topic(spark, tables_dir), ParentKeys.load(spark, tables_dir))
    return topic_state.state_drift(latest, read_current(spark, tables_dir))


def daily_health_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: failed polls, matches delivered, broken or rejected messages, and how late
    messages were published."""
    return health.daily_health(read_polls(spark, tables_dir), read_topic(spark, tables_dir), ParentKeys.load(spark, tables_dir))


def readable_relay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable messages relayed as 'Processed: ' plus the record as JSON text."""
    decoded = decode_messages(spark, tables_dir).where(F.col("error").isNull())
    return messages.tag_processed(messages.readable_json(decoded))


def encode_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current match as a keyed one-record Avro container."""
    return messages.encode_messages(read_current(spark, tables_dir))


def encode_decode_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current match encoded and decoded back: the decode error and the record."""
    encoded = encode_current(spark, tables_dir).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.col("key").cast("binary").alias("key"), "value"
    )
    return messages.decode_messages(encoded).select("error", *WIRE_COLUMNS)


def topic_keyed_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every update row with all required fields as a keyed Avro message, in arrival
    order per key; rows with a null required field are reported with their ``seq`` instead.

    The topic here is a Parquet folder in the run folder (see ``pitchline.sinks.topic``); the
    result is the published messages with the ``seq`` they came from.
    """
    folder = run_folder(spark, "topic_keyed_sink")
    checked = validation.check_required(read_updates(spark, tables_dir))
    files.write_new(checked.where(~F.col("passed")).select("seq", "missing"), f"{folder}/not_published")
    numbered = topic_sink.assign_offsets(checked.where(F.col("passed")), ["seq"])
    encoded = messages.encode_messages(numbered, carry=("seq", "partition", "offset"))
    landed = topic_sink.to_topic_rows(encoded, SCORE_TOPIC, extra=("seq",))
    files.write_new(landed, f"{folder}/{SCORE_TOPIC}")
    published_rows = spark.read.parquet(f"{folder}/{SCORE_TOPIC}")
    return published_rows.select("seq", F.col("key").cast("string").alias("key"), "partition", "offset", "value")


# DuckDB statement stating what ``duplicate_deliveries`` returns over the landed topic.
DUPLICATE_DELIVERIES_SQL = """
SELECT "partition", "offset", count(*) AS copies,
  count(DISTINCT row(key, value, topic, "partition", "offset", "timestamp", timestampType)) = 1 AS identical
FROM score_topic GROUP BY "partition", "offset" HAVING count(*) > 1"""
