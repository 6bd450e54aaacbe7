"""Continuous jobs over the score topic.

Stateless relays are plain append-mode streaming queries with a file or Kafka sink, which the
checkpoint makes exactly-once. The current-state table is kept up to date by upserts that write
only what each micro-batch changes.

Where the state after every micro-batch is wanted, it is kept as a chain of snapshots written
from ``foreachBatch``: every micro-batch merges its accepted messages into the newest complete
snapshot and writes the result to a new folder named by batch id, so a batch replayed after a
failure rewrites the same folder and a restart resumes from the last committed batch. A commit
log (one row per finished batch) says which snapshots are complete, so no file listing is
needed on object stores.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.functions.status import match_status
from pitchline.operators import messages, state, topic_state, validation
from pitchline.schema import PROCESSED_TOPIC, table_schema
from pitchline.sinks.match_table import MatchTable
from pitchline.sources.current_table import conform
from pitchline.sources.streams import StreamSource, topic_stream
from pitchline.sources.tables import ParentKeys, spread


#: Positions of messages in the topic, for tables kept up to date from it.
TOPIC_ORDER = {"offset": "bigint", "partition": "int"}


def run_available(writer, checkpoint: str, every: str | None = None) -> None:
    """Run a stream and wait for it; progress is kept in ``checkpoint``. It ends when everything
    available now is processed; with ``every`` (such as '10 seconds') it goes on, with a
    micro-batch at that interval, until it is stopped."""
    run_chain([(writer, checkpoint)], every)


def run_chain(writers: Sequence[tuple], every: str | None = None) -> None:
    """Run streams, given as (writer, checkpoint), of which each reads what the one before wrote.

    Without ``every`` they run one after the other, each until everything available is processed.
    With it they run side by side until one is stopped or fails; the others are stopped then.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        for writer, checkpoint in writers:
            queries.append(writer.option("checkpointLocation", checkpoint).trigger(**trigger).start())
            if not every:
                queries[-1].awaitTermination()
        while every and all(q.isActive for q in queries):
            queries[0].awaitTermination(1)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def copy_topic(spark: SparkSession, source: StreamSource, out: str, checkpoint: str) -> None:
    """Deliver every message, repeats included, with the broker's columns to ``out``."""
    run_available(topic_stream(spark, source).writeStream.format("parquet").option("path", out), checkpoint)


def text_values(spark: SparkSession, source: StreamSource, out: str, checkpoint: str, prefix: bool = False) -> None:
    """Message values as UTF-8 text, keys dropped; with ``prefix`` tagged 'Processed: ' and
    landed as the processed topic (value and topic columns plus the source position)."""
    text = messages.relay_text(topic_stream(spark, source))
    if prefix:
        text = messages.tag_processed(text).withColumn("topic", F.lit(PROCESSED_TOPIC))
    run_available(text.writeStream.format("parquet").option("path", out), checkpoint)


def relay_to_kafka(spark: SparkSession, source: StreamSource, kafka_options: dict[str, str], checkpoint: str) -> None:
    """The relay with a Kafka sink: unkeyed 'Processed: ' values to the processed topic."""
    text = messages.tag_processed(messages.relay_text(topic_stream(spark, source)))
    writer = text.select("value").writeStream.format("kafka").options(**kafka_options).option("topic", PROCESSED_TOPIC)
    run_available(writer, checkpoint)


def quarantine_stream(spark: SparkSession, source: StreamSource, parents: ParentKeys, out: str, checkpoint: str) -> None:
    """Divert messages that cannot be decoded or fail validation to ``out``, one folder per
    micro-batch id; a replayed batch replaces its own folder."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rejects = topic_state.message_rejects(spread(batch, "partition", "offset"), parents)
        rejects.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    run_available(topic_stream(spark, source).writeStream.foreachBatch(write_batch), checkpoint)


def latest_writer(
    messages: DataFrame,
    parents: ParentKeys,
    take: Callable[[DataFrame, int], None],
    quarantine: str,
    order: Sequence[str] = topic_state.ARRIVAL_ORDER,
):
    """A stream writer that hands each micro-batch's latest accepted message per match, with its
    position, to ``take(messages, batch_id)``, and writes the rejected ones under ``quarantine``.
    ``order`` names the columns that tell which message of a match is the latest."""
    carry = tuple(c for c in order if c not in topic_state.ARRIVAL_ORDER)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        checked = topic_state.checked_messages(spread(batch, "partition", "offset"), parents, carry).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rejects = validation.rejected(checked).select("partition", "offset", *carry, "reasons")
            rejects.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
            take(state.latest_by(validation.accepted(checked), "id", order), batch_id)
        finally:
            checked.unpersist()

    return messages.writeStream.foreachBatch(write_batch)


def upsert_stream(
    spark: SparkSession,
    source: StreamSource,
    parents: ParentKeys,
    upsert: Callable[[DataFrame, int], None],
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Upsert each micro-batch's latest accepted message per match through ``upsert(rows,
    batch_id)``, and write the rejected ones under ``quarantine``. Only the matches in the batch
    are written. For a database::

        upsert = lambda rows, batch_id: jdbc.upsert(rows, url, "soccer_matches", batch_id)

    A batch that fails is sent again with the same id, so ``upsert`` must bear repetition. The
    topic's partitions are in order by match, so a later batch holds later messages of it.
    """
    writer = latest_writer(topic_stream(spark, source), parents, lambda rows, batch_id: upsert(conform(rows), batch_id), quarantine)
    run_available(writer, checkpoint, every)


def upsert_table_stream(spark: SparkSession, source: StreamSource, table: MatchTable, quarantine: str, checkpoint: str, every: str | None = None) -> None:
    """Keep ``table`` up to date from the topic. A micro-batch rewrites only the buckets of the
    matches it has; neither a batch done twice nor an old message in a late batch changes the
    result. The table's order is that of the topic: ``TOPIC_ORDER``."""
    writer = latest_writer(topic_stream(spark, source), table.parents, lambda rows, _: table.upsert(rows), quarantine)
    run_available(writer, checkpoint, every)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """All diverted messages, one row per (partition, offset)."""
    return spark.read.parquet(out).drop("batch_id").dropDuplicates(["partition", "offset"])


class SnapshotChain:
    """Folders of a snapshot chain under ``folder``: snapshots, quarantine, status board and
    the commit log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def snapshot(self, batch_id: int) -> str:
        return f"{self.folder}/snapshots/{batch_id:012d}"

    def board(self, batch_id: int) -> str:
        return f"{self.folder}/board/{batch_id:012d}"

    @property
    def log(self) -> str:
        return f"{self.folder}/log"

    def _log(self) -> DataFrame | None:
        """The commit log, or None before the first batch has committed."""
        try:
            return self.spark.read.parquet(self.log)
        except Exception as e:  # the log does not exist before the first batch
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return None
            raise

    def latest_before(self, batch_id: int | None = None) -> int | None:
        """The newest committed batch id (below ``batch_id`` when given), or None."""
        log = self._log()
        if log is None:
            return None
        if batch_id is not None:
            log = log.where(F.col("batch_id") < batch_id)
        return log.agg(F.max("batch_id")).first()[0]

    def is_committed(self, batch_id: int) -> bool:
        log = self._log()
        return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def committed(self) -> list[int]:
        """Ids of the batches whose snapshot is complete, from the commit log."""
        log = self._log()
        return [] if log is None else sorted(r[0] for r in log.select("batch_id").distinct().collect())

    def commit(self, batch_id: int) -> None:
        self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(self.log)

    def latest(self) -> DataFrame | None:
        last = self.latest_before()
        return self.spark.read.parquet(self.snapshot(last)) if last is not None else None

    def latest_board(self) -> DataFrame | None:
        last = self.latest_before()
        return self.spark.read.parquet(self.board(last)) if last is not None else None


# Position of the message a snapshot row came from; null for rows of the base table, which any
# message replaces. Keeping it makes a repeat of an old message in a later batch harmless.
_TRACK = ("_offset", "_partition")


def _tracked_base(base: DataFrame) -> DataFrame:
    return conform(base).withColumn("_offset", F.lit(None).cast("long")).withColumn("_partition", F.lit(None).cast("int"))


def _tracked_messages(accepted: DataFrame) -> DataFrame:
    """Accepted messages in table types, with their positions."""
    return accepted.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in table_schema().fields],
        F.col("offset").alias("_offset"),
        F.col("partition").alias("_partition"),
    )


def _apply_tracked(previous: DataFrame, accepted: DataFrame) -> DataFrame:
    """``previous`` (with positions) after applying ``accepted`` messages: per id the row with
    the largest (offset, partition) wins, base rows losing to any message."""
    news = _tracked_messages(accepted).select(*previous.columns)
    return state.latest_by(previous.unionByName(news), "id", list(_TRACK))


def _status_counts(table: DataFrame) -> DataFrame:
    return table.groupBy(match_status("state_id").alias("match_status")).agg(F.count(F.lit(1)).alias("matches"))


def snapshot_chain(
    spark: SparkSession,
    source: StreamSource,
    parents: ParentKeys,
    base: DataFrame,
    folder: str,
    checkpoint: str,
    columns: Sequence[str] | None = None,
) -> SnapshotChain:
    """Keep the current-state table as a chain of snapshots, one per micro-batch, with a
    quarantine per batch and a status board (matches per status) after every batch.

    The board is updated from the batch alone: each match the batch touches leaves the count of
    its previous status and joins that of its new one. Snapshots hold all columns of the table,
    or only ``columns``, among them ``id`` and ``state_id``, which the board needs.
    """
    chain = SnapshotChain(spark, folder)
    base = _tracked_base(base)
    if columns:
        base = base.select(*columns, *_TRACK)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if chain.is_committed(batch_id):
            return
        earlier = chain.latest_before(batch_id)
        previous = spark.read.parquet(chain.snapshot(earlier)) if earlier is not None else base
        board = spark.read.parquet(chain.board(earlier)) if earlier is not None else _status_counts(base)

        messages_in_batch = spread(batch, "partition", "offset")
        checked = topic_state.checked_messages(messages_in_batch, parents).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            validation.rejected(checked).select("partition", "offset", "reasons").write.mode("overwrite").parquet(
                f"{chain.folder}/quarantine/batch_id={batch_id}"
            )
            accepted = validation.accepted(checked)
            current = _apply_tracked(previous, accepted)
            current.write.mode("overwrite").parquet(chain.snapshot(batch_id))

            touched = accepted.select(F.col("id").cast("long").alias("id")).distinct()
            written = spark.read.parquet(chain.snapshot(batch_id))
            leaving = _status_counts(previous.join(touched, "id", "left_semi")).select(
                "match_status", (-F.col("matches")).alias("matches")
            )
            joining = _status_counts(written.join(touched, "id", "left_semi"))
            new_board = (
                board.unionByName(leaving)
                .unionByName(joining)
                .groupBy("match_status")
                .agg(F.sum("matches").cast("long").alias("matches"))
                .where(F.col("matches") > 0)
            )
            new_board.write.mode("overwrite").parquet(chain.board(batch_id))
            chain.commit(batch_id)
        finally:
            checked.unpersist()

    run_available(topic_stream(spark, source).writeStream.foreachBatch(write_batch), checkpoint)
    return chain


def final_table(chain: SnapshotChain, base: DataFrame) -> DataFrame:
    """The newest complete snapshot, or the base table when no batch has run."""
    latest = chain.latest()
    return conform(latest) if latest is not None else conform(base)
