"""Streaming jobs run over the landed score topic and API responses until everything landed so
far is processed; each returns its final output, read back.

Each job takes a SparkSession and the folder holding the landed tables. Progress is kept in a
checkpoint under a fresh run folder, so the same functions in ``pitchline.streaming`` resume
where they stopped when started again with the same folders.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pitchline.jobs.publish import WAREHOUSE_TABLE
from pitchline.operators import messages
from pitchline.schema import SCORE_TOPIC, WIRE_COLUMNS
from pitchline.session import run_folder
from pitchline.sinks.match_table import MatchTable
from pitchline.sources.current_table import conform
from pitchline.sources.streams import StreamSource
from pitchline.sources.tables import ParentKeys, read_current
from pitchline.streaming import feed as feed_streams
from pitchline.streaming import live
from pitchline.streaming import topic as topic_streams


def _topic_source(spark: SparkSession, tables_dir: str) -> StreamSource:
    return StreamSource.table(spark, tables_dir, "score_topic")


def _feed_source(spark: SparkSession, tables_dir: str) -> StreamSource:
    return StreamSource.table(spark, tables_dir, "feed_polls")


def topic_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the topic from the earliest offset, as delivered."""
    folder = run_folder(spark, "topic_source")
    topic_streams.copy_topic(spark, _topic_source(spark, tables_dir), f"{folder}/out", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/out")


def topic_text_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message value as UTF-8 text, keys dropped."""
    folder = run_folder(spark, "topic_text_source")
    topic_streams.text_values(spark, _topic_source(spark, tables_dir), f"{folder}/out", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/out")


def topic_relay_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message relayed as text prefixed 'Processed: ' to the processed topic."""
    folder = run_folder(spark, "topic_relay")
    topic_streams.text_values(spark, _topic_source(spark, tables_dir), f"{folder}/out", f"{folder}/checkpoint", prefix=True)
    return spark.read.parquet(f"{folder}/out").select("partition", "offset", "value")


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be decoded or fail validation, with reasons and positions."""
    folder = run_folder(spark, "stream_quarantine")
    parents = ParentKeys.load(spark, tables_dir)
    topic_streams.quarantine_stream(spark, _topic_source(spark, tables_dir), parents, f"{folder}/out", f"{folder}/checkpoint")
    return topic_streams.read_quarantine(spark, f"{folder}/out")


def _chain(spark: SparkSession, tables_dir: str, job: str, columns: Sequence[str] | None = None):
    folder = run_folder(spark, job)
    base = read_current(spark, tables_dir)
    chain = topic_streams.snapshot_chain(
        spark, _topic_source(spark, tables_dir), ParentKeys.load(spark, tables_dir), base, f"{folder}/state", f"{folder}/checkpoint", columns
    )
    return chain, base


def stream_snapshot_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state table after the topic, kept as a chain of per-batch snapshots."""
    chain, base = _chain(spark, tables_dir, "stream_snapshot_chain")
    return topic_streams.final_table(chain, base)


def topic_to_current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the topic, quarantine bad messages and upsert accepted ones into a table that starts
    as ``matches_current``."""
    folder = run_folder(spark, "topic_to_current_state")
    table = MatchTable(spark, f"{folder}/table", ParentKeys.load(spark, tables_dir), topic_streams.TOPIC_ORDER)
    table.create(read_current(spark, tables_dir))
    topic_streams.upsert_table_stream(spark, _topic_source(spark, tables_dir), table, f"{folder}/quarantine", f"{folder}/checkpoint")
    return conform(table.read())


def live_feed_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole platform over the landed responses: publish their matches, upsert them into the
    current-state table, and load the enriched table into the warehouse."""
    folder = run_folder(spark, "live_feed_to_warehouse")
    table = MatchTable(spark, f"{folder}/matches_current", ParentKeys.load(spark, tables_dir), live.POLL_ORDER)
    table.create(read_current(spark, tables_dir))
    warehouse_table = f"{WAREHOUSE_TABLE}_{folder.rsplit('/', 1)[-1][:12]}"
    live.run_platform(spark, _feed_source(spark, tables_dir), table, folder, warehouse_table)
    return spark.table(warehouse_table)


def live_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status board after the whole topic: current matches per status."""
    chain, base = _chain(spark, tables_dir, "live_status_counts", ["id", "state_id"])
    board = chain.latest_board()
    if board is None:
        return topic_streams._status_counts(base)
    return board


def stream_ingest_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match elements per landed response, counted as responses arrive."""
    folder = run_folder(spark, "stream_ingest_counts")
    feed_streams.ingest_counts_stream(spark, _feed_source(spark, tables_dir), f"{folder}/out", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/out")


def feed_stream_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed-to-topic job over newly landed responses; the published messages decoded."""
    folder = run_folder(spark, "feed_stream_to_topic")
    feed_streams.feed_to_topic_stream(spark, _feed_source(spark, tables_dir), folder, f"{folder}/checkpoint")
    published = spark.read.parquet(f"{folder}/batches/*/{SCORE_TOPIC}")
    decoded = messages.decode_messages(published, carry=("poll_id", "pos"))
    return decoded.select("poll_id", "pos", "key", *WIRE_COLUMNS)


