"""Jobs over the landed API responses ``feed_polls``.

Each job takes a SparkSession and the folder holding the landed tables, and returns the result
as a DataFrame.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import feed, messages, reports, state, teams, validation
from pitchline.schema import SCORE_TOPIC, WIRE_COLUMNS
from pitchline.session import materialize, run_folder
from pitchline.sinks import files, topic as topic_sink
from pitchline.sources.live_feed import LiveScoresSource
from pitchline.sources.tables import ParentKeys, read_current, read_table, spread, spread_files


def read_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_files(read_table(spark, tables_dir, "feed_polls"), "poll_id")


def feed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response classified as usable ('ok') or not, before any match is parsed."""
    classified = feed.classify_responses(read_polls(spark, tables_dir))
    return classified.select("poll_id", "fetched_at", "status", "body", "outcome")


def explode_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per match element of every usable response, as compact JSON text."""
    return feed.element_json(feed.explode_elements(read_polls(spark, tables_dir)))


def normalize_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 18 top-level record fields of every element, with defaults and type faults."""
    normalized = feed.normalize(feed.explode_elements(read_polls(spark, tables_dir)))
    return normalized.drop("fetched_at", "__kickoff_text", "__kickoff_fault")


def extract_kickoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nested kickoff text of every element."""
    records = feed.match_records(feed.explode_elements(read_polls(spark, tables_dir)))
    return records.select("poll_id", "pos", "starting_at")


def stamp_ingest_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingest epoch second of every element, from its response's fetch time."""
    elements = feed.explode_elements(read_polls(spark, tables_dir))
    return elements.select("poll_id", "pos", feed.ingest_seconds().alias("starting_at_timestamp"))


def ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match elements per response; ``empty`` when none."""
    return feed.ingest_counts(read_polls(spark, tables_dir))


def feed_malformed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that yield no match, with the first cause that applies."""
    rows = feed.with_elements(feed.classify_responses(read_polls(spark, tables_dir)))
    # A null array gives no rows; a filter would make the optimizer repeat the parse inside it.
    causes = F.when(F.col("cause").isNotNull(), F.array("cause"))
    return rows.select("poll_id", "status", F.explode(causes).alias("cause"))


def feed_fault_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record field, how often elements omit it, send null, or send a wrong type."""
    return feed.fault_counts(feed.explode_elements(read_polls(spark, tables_dir)))


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wire records of every element with its type faults (lazy)."""
    return feed.match_records(feed.explode_elements(read_polls(spark, tables_dir)))


def feed_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key that a usable response of the feed or its mirror repeats within one object, and
    whether keeping the last value decides anything."""
    tables = [spread(read_table(spark, tables_dir, name), "poll_id").withColumn("source", F.lit(name)) for name in ("feed_polls", "mirror_polls")]
    return feed.repeated_keys(tables[0].unionByName(tables[1]), ("source", "poll_id"))


def _accepted_results(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Every accepted feed element: its id, position, teams and goals, and ``columns``."""
    elements = feed.with_result(feed.explode_elements(read_polls(spark, tables_dir)))
    checked = _checked(feed.match_records(elements, feed.RESULT_COLUMNS), ParentKeys.load(spark, tables_dir))
    return validation.accepted(checked).select("id", "poll_id", "pos", *columns, *feed.RESULT_COLUMNS)


def _last_results(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Each match as its last accepted element states it."""
    return state.latest_by(_accepted_results(spark, tables_dir, *columns), "id", ["poll_id", "pos"])


def league_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """League tables from the live feed: each match counts as its last accepted element states it."""
    return reports.league_standings(_last_results(spark, tables_dir, "league_id", "season_id", "state_id"))


def team_strength_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team's strength in goals, from all counted matches, and the advantage of playing at home."""
    return teams.team_strengths(_last_results(spark, tables_dir, "state_id"))


def pre_match_form(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows for outcome prediction: both teams' season form as it stood before each match."""
    return teams.pre_match_form(_last_results(spark, tables_dir, "league_id", "season_id", "state_id", "starting_at"))


def team_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The name of every team of the feed, taken from the names of its matches."""
    return teams.team_directory(_accepted_results(spark, tables_dir, "name"))


def feed_schema_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every path and type that the feed's bodies have, how often and since when, so that a changed
    API shows before records break."""
    return feed.value_inventory(read_polls(spark, tables_dir))


def _checked_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _checked(feed_records(spark, tables_dir), ParentKeys.load(spark, tables_dir))


def _checked(records: DataFrame, parents: ParentKeys) -> DataFrame:
    """Records with all their reasons: type faults first (``type:<field>``), then the record
    and table rules."""
    checked = validation.validate(records, parents)
    type_reasons = F.transform("type_faults", lambda f: F.concat(F.lit("type:"), f))
    return checked.withColumn("reasons", F.concat(type_reasons, F.col("reasons"))).drop("type_faults")


def feed_accepted_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements without type faults that pass every record and table rule, in table types."""
    return validation.accepted(_checked_records(spark, tables_dir))


def feed_to_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the accepted feed elements, in arrival order (poll_id, pos), to
    ``matches_current``; write the resulting table and a quarantine of rejected elements, and
    return the table."""
    folder = run_folder(spark, "feed_to_current_state")
    checked = materialize(_checked_records(spark, tables_dir))
    files.write_new(validation.rejected(checked).select("poll_id", "pos", "id", "reasons"), f"{folder}/quarantine")
    table = state.merge_latest(read_current(spark, tables_dir), validation.accepted(checked), ["poll_id", "pos"])
    files.write_new(table, f"{folder}/matches_current")
    return spark.read.parquet(f"{folder}/matches_current")


def publishable(records: DataFrame) -> DataFrame:
    """Adds ``reasons``: type faults and null required fields, which keep a record off the topic."""
    type_reasons = F.transform("type_faults", lambda f: F.concat(F.lit("type:"), f))
    null_reasons = F.transform(validation.missing_required(), lambda f: F.concat(F.lit("null:"), f))
    return records.withColumn("reasons", F.concat(type_reasons, null_reasons)).drop("type_faults")


def publish_feed_records(records: DataFrame, folder: str, mode: str = "errorifexists", first_offset: int = 0) -> None:
    """Publish records without type faults or null required fields to the score topic in
    ``folder`` (keyed by id, arrival order poll_id then pos) and quarantine the others with their
    reasons. The checked records are stored once and feed both writes."""
    checked = publishable(records).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _publish_checked(checked, folder, mode, first_offset)
    finally:
        checked.unpersist()


def _publish_checked(checked: DataFrame, folder: str, mode: str, first_offset: int) -> None:
    checked.where(F.size("reasons") > 0).select("poll_id", "pos", "id", "reasons").write.mode(mode).parquet(
        f"{folder}/quarantine"
    )
    numbered = topic_sink.assign_offsets(checked.where(F.size("reasons") == 0), ["poll_id", "pos"])
    numbered = numbered.withColumn("offset", F.col("offset") + first_offset)
    encoded = messages.encode_messages(numbered, carry=("poll_id", "pos", "partition", "offset"))
    landed = topic_sink.to_topic_rows(encoded, SCORE_TOPIC, extra=("poll_id", "pos"))
    landed.write.mode(mode).parquet(f"{folder}/{SCORE_TOPIC}")


def feed_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one keyed Avro message per usable, fault-free match element; the result is the
    published messages decoded back into their records."""
    folder = run_folder(spark, "feed_to_topic")
    polls = read_polls(spark, tables_dir)
    files.write_new(feed.ingest_counts(polls), f"{folder}/ingest_counts")
    publish_feed_records(feed.match_records(feed.explode_elements(polls)), folder)
    return read_published(spark, f"{folder}/{SCORE_TOPIC}")


def poll_to_topic(
    spark: SparkSession, urls: Sequence[str], send: Callable[[DataFrame], None], folder: str, first_poll_id: int = 0, timeout: float = 10.0
) -> None:
    """Poll the API once and publish its usable match elements, in one run.

    ``send`` gets the messages: ``poll_id`` and ``pos`` (their order), ``key`` and ``value``. For
    Kafka::

        send = lambda rows: topic_sink.publish_kafka(rows, SCORE_TOPIC, options, ["poll_id", "pos"])

    The responses go to ``<folder>/feed_polls`` and the elements kept off the topic, with their
    reasons, to ``<folder>/quarantine``. Nothing is asked of the API again if a later step fails:
    the landed responses can be published from their folder.
    """
    spark.dataSource.register(LiveScoresSource)
    polls = spark.read.format("live_scores").options(urls=json.dumps(list(urls)), first_poll_id=first_poll_id, timeout=timeout).load()
    files.write_new(polls, f"{folder}/feed_polls")
    landed = spark.read.parquet(f"{folder}/feed_polls")
    checked = materialize(publishable(feed.match_records(feed.explode_elements(landed))))
    files.write_new(checked.where(F.size("reasons") > 0).select("poll_id", "pos", "id", "reasons"), f"{folder}/quarantine")
    send(messages.encode_messages(checked.where(F.size("reasons") == 0), carry=("poll_id", "pos")))


def read_published(spark: SparkSession, topic_folder: str) -> DataFrame:
    """Published feed messages decoded: poll_id, pos, key and the record."""
    decoded = messages.decode_messages(spark.read.parquet(topic_folder), carry=("poll_id", "pos"))
    return decoded.select("poll_id", "pos", "key", *WIRE_COLUMNS)
