"""Streaming readers of the score topic and the landed API responses.

In production the topic is read with Spark's Kafka source (``subscribe``, earliest offsets);
where messages are landed as Parquet files with the Kafka source's columns, the same stream is
read from those files. Either way progress lives in the query's checkpoint, so a restart
resumes after the last committed micro-batch.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from pitchline.schema import FEED_SCHEMA, SCORE_TOPIC, TOPIC_SCHEMA
from pitchline.sources.live_feed import LiveScoresSource
from pitchline.sources.tables import table_path


@dataclass(frozen=True)
class StreamSource:
    """A stream of landed files (``folder`` filtered by ``pattern``), of a Kafka topic, or of the
    API's answers."""

    folder: str | None = None
    pattern: str = "*.parquet"
    kafka_options: dict[str, str] = field(default_factory=dict)
    max_files_per_trigger: int | None = None
    api_options: dict[str, str] = field(default_factory=dict)

    @classmethod
    def api(cls, urls: Sequence[str], interval: float = 10.0, timeout: float = 10.0) -> "StreamSource":
        """The answers of the live-scores API, asked for all ``urls`` every ``interval`` seconds."""
        return cls(api_options={"urls": json.dumps(list(urls)), "interval": str(interval), "timeout": str(timeout)})

    @classmethod
    def landed(cls, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None) -> "StreamSource":
        return cls(folder=folder, pattern=pattern, max_files_per_trigger=max_files_per_trigger)

    @classmethod
    def table(cls, spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = 1000) -> "StreamSource":
        """A landed table as a stream, stored as one file or as a folder of files. A table that
        does not exist raises, as it would when read as a whole."""
        path = table_path(tables_dir, name)
        spark.read.schema("missing string").parquet(path)
        # As a pattern, the path may name a single file, which a stream otherwise refuses.
        return cls(folder=f"{path[:-1]}[{path[-1]}]", max_files_per_trigger=max_files_per_trigger)

    @classmethod
    def kafka(cls, bootstrap_servers: str, topic: str = SCORE_TOPIC, **options: str) -> "StreamSource":
        opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic, "startingOffsets": "earliest"}
        opts.update(options)
        return cls(kafka_options=opts)

    def read(self, spark: SparkSession, schema) -> DataFrame:
        if self.api_options:
            spark.dataSource.register(LiveScoresSource)
            return spark.readStream.format("live_scores").options(**self.api_options).load()
        if self.kafka_options:
            return spark.readStream.format("kafka").options(**self.kafka_options).load()
        reader = spark.readStream.schema(schema).option("pathGlobFilter", self.pattern)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.parquet(self.folder)


def topic_stream(spark: SparkSession, source: StreamSource) -> DataFrame:
    """Messages with the Kafka source's columns: key, value, topic, partition, offset,
    timestamp, timestampType."""
    return source.read(spark, TOPIC_SCHEMA)


def feed_stream(spark: SparkSession, source: StreamSource) -> DataFrame:
    """Landed API responses: poll_id, fetched_at, status, body, error."""
    return source.read(spark, FEED_SCHEMA)
