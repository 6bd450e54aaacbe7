"""Continuous jobs over newly landed API responses."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from pitchline.operators import feed
from pitchline.session import once
from pitchline.sources.streams import StreamSource, feed_stream
from pitchline.sources.tables import spread
from pitchline.streaming.topic import run_available


def ingest_counts_stream(spark: SparkSession, source: StreamSource, out: str, checkpoint: str) -> None:
    """Append the number of match elements of each response to ``out`` as responses land."""
    counts = feed.ingest_counts(feed_stream(spark, source))
    run_available(counts.writeStream.format("parquet").option("path", out), checkpoint)


# Room for the messages of one batch in a topic partition's offsets, which may have gaps.
_BATCH_OFFSETS = 2**40


def topic_writer(responses: DataFrame, folder: str, land: bool = False):
    """A stream writer that publishes the match elements of responses as keyed Avro messages, with
    the quarantine and per-response counts, in one folder per micro-batch id.

    A batch that is sent again after a failure replaces what it left unfinished, and is passed over
    if it had finished, so no message is published twice. With ``land`` a batch's responses are
    stored before anything is made of them: an API would answer differently the second time.
    """
    from pitchline.jobs.feed import publish_feed_records

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark, out, done = batch.sparkSession, f"{folder}/batches/batch_id={batch_id}", f"{folder}/done/batch_id={batch_id}"

        def publish() -> None:
            if land:
                once(spark, f"{done}/landed", lambda: batch.write.mode("overwrite").parquet(f"{out}/feed_polls"))
                responses = spark.read.schema(batch.schema).parquet(f"{out}/feed_polls")
            else:
                responses = batch
            responses = spread(responses, "poll_id").persist(StorageLevel.MEMORY_AND_DISK)
            try:
                feed.ingest_counts(responses).write.mode("overwrite").parquet(f"{out}/ingest_counts")
                publish_feed_records(feed.match_records(feed.explode_elements(responses)), out, mode="overwrite", first_offset=batch_id * _BATCH_OFFSETS)
            finally:
                responses.unpersist()

        once(spark, f"{done}/published", publish)

    return responses.writeStream.foreachBatch(write_batch)


def feed_to_topic_stream(spark: SparkSession, source: StreamSource, folder: str, checkpoint: str) -> None:
    """Publish the match elements of newly landed responses under ``folder``."""
    run_available(topic_writer(feed_stream(spark, source), folder), checkpoint)
