"""The polling data source on landed response files, and the database upsert statements."""

import json
import os

from pyspark.sql import functions as F

from pitchline.jobs.feed import poll_to_topic
from pitchline.operators import feed, messages
from pitchline.sinks import jdbc
from pitchline.sources.live_feed import LiveScoresSource


def test_live_source_reads_landed_responses(spark, scratch):
    os.makedirs(scratch)
    # Made-up response bodies for the test.
    bodies = ['{"data": [{"id": 1}, {"id": 2}]}', '{"data": []}', '{"data": [{"id": 3, "time": null}]}']
    urls = []
    for i, body in enumerate(bodies):
        path = os.path.join(scratch, f"response{i}.json")
        with open(path, "w") as out:
            out.write(body)
        urls.append("file://" + path)
    urls.append("file://" + os.path.join(scratch, "missing.json"))
    spark.dataSource.register(LiveScoresSource)
    polls = spark.read.format("live_scores").option("urls", json.dumps(urls)).option("first_poll_id", "10").load()
    rows = {r["poll_id"]: r for r in polls.collect()}
    assert sorted(rows) == [10, 11, 12, 13]
    assert rows[10]["status"] == 200 and rows[10]["body"] == bodies[0]
    assert rows[13]["status"] is None and rows[13]["error"]
    counts = {r["poll_id"]: r["matches"] for r in feed.ingest_counts(polls).collect()}
    assert counts == {10: 2, 11: 0, 12: 0, 13: 0}


def test_polled_matches_are_published_in_one_run(spark, scratch):
    os.makedirs(scratch)
    match = {"id": 5, "name": "A v B", "venue_id": 1, "time": {"starting_at": {"date_time": "2025-10-01 12:00:00"}}}
    # Made-up response bodies for the test; the second match lacks its name.
    bodies = [{"data": [match, match | {"id": 6, "name": None}]}, {"data": [match | {"id": 7}]}]
    for i, body in enumerate(bodies):
        with open(f"{scratch}/response{i}.json", "w") as out:
            json.dump(body, out)
    sent = []

    def send(rows):
        # Decoding expects the position that a broker gives to a message.
        placed = rows.withColumns({"partition": F.lit(0), "offset": F.monotonically_increasing_id()})
        sent.extend(messages.decode_messages(placed, carry=("poll_id", "pos")).collect())

    urls = [f"file://{scratch}/response{i}.json" for i in range(3)]
    poll_to_topic(spark, urls, send, f"{scratch}/run", first_poll_id=10)
    assert sorted((r["poll_id"], r["pos"], r["key"], r["id"]) for r in sent) == [(10, 0, "5", 5), (11, 0, "7", 7)]
    rejected = spark.read.parquet(f"{scratch}/run/quarantine").collect()
    assert [(r["poll_id"], r["id"], r["reasons"]) for r in rejected] == [(10, 6, ["null:name"])]
    assert spark.read.parquet(f"{scratch}/run/feed_polls").count() == 3


def test_create_table_has_constraints():
    ddl = jdbc.create_table_ddl("soccer_matches")
    assert '"id" BIGINT PRIMARY KEY' in ddl
    assert '"name" VARCHAR(255) NOT NULL' in ddl and '"result_info" VARCHAR(100)' in ddl
    assert '"leg" VARCHAR(50) NOT NULL' in ddl and '"group_id" INT,' in ddl
    assert 'FOREIGN KEY ("venue_id") REFERENCES venues (id)' in ddl
    assert ddl.count("FOREIGN KEY") == 7


def test_upsert_statement_overwrites_every_other_column():
    sql = jdbc.upsert_statement("soccer_matches", "soccer_matches_staging_3")
    assert 'ON CONFLICT ("id") DO UPDATE SET' in sql
    assert sql.count("= EXCLUDED.") == 19 and "COALESCE" not in sql
    merge = jdbc.upsert_statement("t", "s", dialect="ansi")
    assert "WHEN MATCHED THEN UPDATE SET" in merge and "WHEN NOT MATCHED THEN INSERT" in merge
    assert jdbc.staging_table("t", 7) == "t_staging_7"


def test_utc_day_ignores_session_time_zone(spark):
    from pitchline.operators.history import utc_day

    df = spark.createDataFrame([(1751414399,), (1751414400,)], "starting_at_timestamp long")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        days = [str(r[0]) for r in df.select(utc_day("starting_at_timestamp")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == ["2025-07-01", "2025-07-02"]


def test_arrival_waves_cover_every_row_once_in_order(spark):
    from pitchline.sinks.topic import arrival_waves

    df = spark.range(0, 10_000).selectExpr("id AS seq", "CAST(id % 7 AS STRING) AS key")
    waves = arrival_waves(df, "seq", rows_per_wave=1_500)
    assert len(waves) >= 6
    seen = []
    last_max = -1
    for w in waves:
        rows = sorted(r["seq"] for r in w.collect())
        assert rows and rows[0] > last_max
        last_max = rows[-1]
        seen.extend(rows)
    assert seen == list(range(10_000))
