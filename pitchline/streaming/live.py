"""The whole platform as one continuous job: from the API's answers to the warehouse.

Two streams work in a chain. The first publishes the matches in each answer to the score topic; the
second consumes the topic, upserts accepted matches into the current-state table, and refreshes the
enriched export and the warehouse table. Each keeps its own progress, so a stop or a crash at any
point is made up for at the next start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitchline.schema import SCORE_TOPIC, TOPIC_SCHEMA
from pitchline.sinks.match_table import MatchTable
from pitchline.sources.current_table import conform
from pitchline.sources.streams import StreamSource, feed_stream
from pitchline.streaming.feed import topic_writer
from pitchline.streaming.topic import latest_writer, run_chain

#: Where a match stands in the feed: its poll, and its place in the answer. Answers may land late, so
#: this order, not that of the topic, tells which of a match's messages is the latest.
POLL_ORDER = {"poll_id": "bigint", "pos": "int"}


def run_platform(spark: SparkSession, responses: StreamSource, table: MatchTable, folder: str, warehouse_table: str, every: str | None = None) -> None:
    """Run the platform on ``responses``: ``StreamSource.api(urls)``, or landed ones.

    ``table`` is the current-state table, created beforehand, with the order ``POLL_ORDER``. Topic,
    quarantines, export and progress are kept under ``folder``; starting again with the same folder
    resumes the job. Without ``every`` it ends when all answers are processed, and refreshes the
    warehouse once. With ``every`` (such as '10 seconds') it runs until it is stopped, and refreshes
    after each batch of messages. A write that fails ends the job, and the batch is repeated at the
    next start.
    """
    from pitchline.jobs.publish import batch_refresh

    def refresh() -> None:
        batch_refresh(spark, conform(table.read()), f"{folder}/export", warehouse_table, f"{folder}/versions")

    def take(rows: DataFrame, batch_id: int) -> None:
        table.upsert(rows)
        if every:
            refresh()

    schema = T.StructType([*TOPIC_SCHEMA.fields, T.StructField("poll_id", T.LongType()), T.StructField("pos", T.IntegerType())])
    messages = StreamSource.landed(f"{folder}/feed/batches/*/{SCORE_TOPIC}").read(spark, schema)
    run_chain(
        [
            (topic_writer(feed_stream(spark, responses), f"{folder}/feed", land=bool(responses.api_options)), f"{folder}/progress/publish"),
            (latest_writer(messages, table.parents, take, f"{folder}/quarantine", list(POLL_ORDER)), f"{folder}/progress/consume"),
        ],
        every,
    )
    if not every:
        refresh()
