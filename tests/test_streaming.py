"""Streams over landed files split into several micro-batches, with a stop and a restart in
the middle; the final state must equal the batch computation over all messages."""

import os
import time

import pytest
from pyspark.sql import functions as F

from pitchline.jobs import feed as feed_jobs
from pitchline.operators import topic_state
from pitchline.sources.streams import StreamSource, feed_stream
from pitchline.sources.tables import ParentKeys, read_table
from pitchline.streaming import topic as topic_streams


def _land_in_parts(spark, sf_small, folder, parts):
    """Copy the topic into ``parts`` files by offset ranges, as a broker would land them."""
    topic = read_table(spark, sf_small, "score_topic")
    bucket = F.pmod(F.hash(F.col("offset")), F.lit(parts))
    for i in range(parts):
        topic.where(bucket == i).coalesce(1).write.parquet(f"{folder}/part={i}")
    return [f"{folder}/part={i}" for i in range(parts)]


def _as_rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land(parts, inbox, i):
    for name in os.listdir(parts[i]):
        if name.endswith(".parquet"):
            os.link(os.path.join(parts[i], name), os.path.join(inbox, f"p{i}-{name}"))


def test_the_api_is_polled_as_a_stream(spark, scratch):
    # An answer made up for the test.
    os.makedirs(scratch)
    for i in range(2):
        with open(f"{scratch}/{i}.json", "w") as out:
            out.write(f'{{"data": [{{"id": {i}}}]}}')
    source = StreamSource.api([f"file:{scratch}/{i}.json" for i in range(2)], interval=1)
    for _ in range(2):
        topic_streams.run_available(feed_stream(spark, source).writeStream.format("parquet").option("path", f"{scratch}/polls"), f"{scratch}/checkpoint")
        time.sleep(1)
    polls = spark.read.parquet(f"{scratch}/polls").orderBy("poll_id").collect()
    assert [p["body"] for p in polls] == [f'{{"data": [{{"id": {i}}}]}}' for i in (0, 1)] * 2
    assert len({p["poll_id"] for p in polls}) == 4 and {p["status"] for p in polls} == {200}


def test_status_board_counts_the_final_table(spark, sf_small):
    from pitchline.jobs import streams

    expected = topic_streams._status_counts(streams.topic_to_current_state(spark, sf_small))
    assert _as_rows(streams.live_status_counts(spark, sf_small)) == _as_rows(expected)


def test_relay_keeps_every_message_once(spark, sf_small, scratch):
    source = StreamSource.table(spark, sf_small, "score_topic")
    topic_streams.text_values(spark, source, f"{scratch}/out", f"{scratch}/ck", prefix=True)
    topic_streams.text_values(spark, source, f"{scratch}/out", f"{scratch}/ck", prefix=True)
    out = spark.read.parquet(f"{scratch}/out")
    assert out.count() == read_table(spark, sf_small, "score_topic").count()
    bad = out.where(F.col("value").isNotNull() & ~F.col("value").startswith("Processed: "))
    assert bad.count() == 0


def test_invalid_utf8_becomes_replacement_characters(spark):
    from pitchline.functions.text import utf8_text

    # Ill-formed UTF-8 byte strings, made up for the test.
    samples = [b"A\xffB", b"\xe2\x82A", b"\xf0\x9f\x98", b"ok \xc3\xa9", None]
    df = spark.createDataFrame([(s,) for s in samples], "value binary")
    got = [r[0] for r in df.select(utf8_text("value")).collect()]
    assert got == [s.decode("utf-8", errors="replace") if s is not None else None for s in samples]


def test_quarantine_stream_restart_adds_no_copies(spark, sf_small, scratch):
    parts = _land_in_parts(spark, sf_small, f"{scratch}/landed", 2)
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    parents = ParentKeys.load(spark, sf_small)
    out, checkpoint = f"{scratch}/quarantine", f"{scratch}/checkpoint"
    source = StreamSource.landed(inbox, "*.parquet", max_files_per_trigger=1)

    def land(i):
        for name in os.listdir(parts[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(parts[i], name), os.path.join(inbox, f"p{i}-{name}"))

    land(0)
    topic_streams.quarantine_stream(spark, source, parents, out, checkpoint)
    land(1)
    topic_streams.quarantine_stream(spark, source, parents, out, checkpoint)
    topic_streams.quarantine_stream(spark, source, parents, out, checkpoint)
    got = topic_streams.read_quarantine(spark, out)
    expected = topic_state.message_rejects(read_table(spark, sf_small, "score_topic"), parents)
    assert _as_rows(got.select("partition", "offset", "reasons")) == _as_rows(expected)


def test_feed_stream_publishes_each_element_once(spark, sf_small, scratch):
    from pitchline.jobs import feed as feed_jobs
    from pitchline.streaming import feed as feed_streams

    polls = read_table(spark, sf_small, "feed_polls")
    bucket = F.pmod(F.col("poll_id"), F.lit(3))
    inbox = f"{scratch}/polls"
    for i in range(3):
        polls.where(bucket == i).coalesce(1).write.parquet(f"{scratch}/parts/p{i}")
    os.makedirs(inbox)
    source = StreamSource.landed(inbox, "*.parquet", max_files_per_trigger=1)
    folder, checkpoint = f"{scratch}/out", f"{scratch}/ck"
    for i in range(3):
        for name in os.listdir(f"{scratch}/parts/p{i}"):
            if name.endswith(".parquet"):
                os.link(f"{scratch}/parts/p{i}/{name}", f"{inbox}/p{i}-{name}")
        feed_streams.feed_to_topic_stream(spark, source, folder, checkpoint)
    published = spark.read.parquet(f"{folder}/batches/*/topic_livescores")
    assert published.count() == published.select("poll_id", "pos").distinct().count()
    batch = feed_jobs.feed_to_topic(spark, sf_small).select("poll_id", "pos", "key", "id", "name")
    streamed = (
        feed_jobs.read_published(spark, f"{folder}/batches/*/topic_livescores").select("poll_id", "pos", "key", "id", "name")
    )
    assert _as_rows(streamed) == _as_rows(batch)
