"""Publishing, table switches and streams on small tables made up for these tests."""

import json

import pytest
from pyspark.sql import functions as F

from pitchline.jobs import current, feed as feed_jobs, streams, topic, updates
from pitchline.operators import feed
from pitchline.plans import inspect
from pitchline.sinks import topic as topic_sink, warehouse
from pitchline.sources.tables import  read_table



def _polls(spark, bodies):
    rows = spark.createDataFrame([(i, 200, b) for i, b in enumerate(bodies)], "poll_id long, status int, body string")
    return rows.select("poll_id", F.timestamp_seconds(F.lit(1_760_000_000)).alias("fetched_at"), "status", "body", F.lit(None).cast("string").alias("error"))


def test_offsets_have_no_gaps_and_follow_arrival(spark):
    rows = [(seq, seq % 9) for seq in range(300)] + [(40, 4)] * 40 + [(41, None)]
    found = topic_sink.assign_offsets(spark.createDataFrame(rows, "seq long, id int").repartition(6), ["seq"], 4).collect()
    assert len(found) == len(rows)
    for partition in {r["partition"] for r in found}:
        own = sorted((r for r in found if r["partition"] == partition), key=lambda r: r["offset"])
        assert [r["offset"] for r in own] == list(range(len(own)))
        assert [r["seq"] for r in own] == sorted(r["seq"] for r in own)
    assert all(len({r["partition"] for r in found if r["id"] == i}) == 1 for i in range(9))


def test_large_response_is_published_whole(spark, scratch):
    match = {"id": 5, "name": "A v B", "venue_id": 1, "time": {"starting_at": {"date_time": "2025-10-01 12:00:00"}}}
    _polls(spark, [json.dumps({"data": [match] * 5000})]).write.parquet(f"{scratch}/feed_polls.parquet")
    found = feed_jobs.feed_to_topic(spark, scratch)
    assert sorted(r["pos"] for r in found.select("pos").collect()) == list(range(5000))


def test_only_a_single_object_is_a_body(spark):
    bodies = {
        '{"data": []}': "ok", ' {"a": 1, "a": 2}\n': "ok", '{"data": []} trailing': "bad_json", '{"a": 1} {"b": 2}': "bad_json",
        '{"a": 1}, {"b": 2}': "bad_json", '{"a": 1}], [{}': "bad_json", "{}, 0": "bad_json", "[]": "bad_json", "3": "bad_json", "": "bad_json", '{"data": [': "bad_json", None: "bad_json",
    }
    found = feed.classify_responses(_polls(spark, list(bodies))).orderBy("poll_id").select("outcome").collect()
    assert [r["outcome"] for r in found] == list(bodies.values())


def test_data_without_content_is_no_data(spark):
    bodies = {"{}": "no_data", '""': "no_data", "null": "no_data", "[]": "no_data", "0": "no_data", "false": "no_data", '{"a": 1}': "malformed_element", '"x"': "malformed_element", "[3]": "malformed_element", "[{}]": None}
    found = feed.with_elements(feed.classify_responses(_polls(spark, [f'{{"data": {d}}}' for d in bodies])))
    assert [r["cause"] for r in found.orderBy("poll_id").select("cause").collect()] == list(bodies.values())


def test_a_load_that_ends_anywhere_leaves_the_old_table_or_the_new(spark, scratch, monkeypatch):
    table = "switch_test_" + scratch[-8:]
    warehouse.replace_table(spark, spark.range(3), table, scratch)
    sql, writes = type(spark).sql, type(spark.range(1).write)
    replacement = spark.range(4).selectExpr("id", "'x' AS name")

    def ends(*args, **kwargs):
        raise RuntimeError("the process was killed")

    def ends_after(self, query, *args, **kwargs):
        sql(self, query, *args, **kwargs)
        ends()

    for owner, name, stop, rows in [(writes, "parquet", ends, 3), (type(spark), "sql", ends, 3), (type(spark), "sql", ends_after, 4)]:
        monkeypatch.setattr(owner, name, stop)
        with pytest.raises(RuntimeError):
            warehouse.replace_table(spark, replacement, table, scratch)
        monkeypatch.undo()
        assert spark.table(table).count() == rows
    assert spark.table(table).columns == ["id", "name"]
    spark.sql(f"DROP VIEW {table}")


def test_load_ignores_other_files(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/export")
    with open(f"{scratch}/export/MANIFEST.json", "w") as out:
        out.write("{}")
    table = "load_test_" + scratch[-8:]
    assert warehouse.load_folder(spark, f"{scratch}/export", table, f"{scratch}/versions").count() == 5
    spark.sql(f"DROP VIEW {table}")


@pytest.fixture(scope="module")
def folder_tables(spark, sf_small):
    """The landed tables with the streamed ones stored as folders of three files."""
    from pitchline.session import run_folder

    folder = run_folder(spark, "tests")
    for name in ("score_topic", "feed_polls"):
        read_table(spark, sf_small, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for name in ("matches_current", "sports", "leagues", "seasons", "stages", "rounds", "states", "venues"):
        read_table(spark, sf_small, name).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", [
    "topic_source", "topic_text_source", "topic_relay_processed", "stream_quarantine", "stream_snapshot_chain",
    "topic_to_current_state", "live_status_counts", "stream_ingest_counts", "feed_stream_to_topic",
])
def test_streams_read_folders_like_files(spark, sf_small, folder_tables, name):
    job = getattr(streams, name)
    expected = _rows(job(spark, sf_small))
    assert expected and _rows(job(spark, folder_tables)) == expected


def test_the_stream_delivers_every_message(spark, sf_small):
    assert _rows(streams.topic_source(spark, sf_small)) == _rows(read_table(spark, sf_small, "score_topic"))


def test_streaming_a_missing_table_fails(spark, scratch):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        streams.topic_source(spark, scratch)


def test_stream_and_batch_count_alike(spark, sf_small):
    assert _rows(streams.stream_ingest_counts(spark, sf_small)) == _rows(feed_jobs.ingest_counts(spark, sf_small))


def test_published_updates_are_those_with_all_fields(spark, sf_small):
    checked = updates.check_required(spark, sf_small)
    found = topic.topic_keyed_sink(spark, sf_small)
    assert _rows(found.groupBy("seq").count().select("seq")) == _rows(checked.where("passed").select("seq").distinct())
    assert found.groupBy("partition").agg((F.max("offset") + 1 == F.count("*")).alias("whole")).where("not whole").count() == 0


def test_shuffles_are_counted(spark, sf_small):
    assert inspect.shuffle_count(updates.current_matches(spark, sf_small)) > 0
    assert inspect.shuffle_count(current.match_status(spark, sf_small)) == 0
