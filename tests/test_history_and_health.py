"""Versions, league tables and the daily board, against plain Python over small made-up input or the
decoded tables."""

import datetime
import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitchline.functions.repeated_keys import repeated_keys
from pitchline.jobs import feed as feed_jobs, topic as topic_jobs, updates
from pitchline.operators import feed, history
from pitchline.schema import PARENT_FIELDS
from pitchline.sources.tables import read_table


def test_versions_do_not_depend_on_block_size(spark, sf_small):
    accepted = updates.validate_updates(spark, sf_small).where("id = 9990017 or id % 50 = 0")
    whole = sorted(tuple(r) for r in history.version_history(accepted).select("id", "version", "from_seq", F.coalesce("to_seq", F.lit(-1)), "updates").collect())
    for block in (7, 400):
        cut = history.version_history(accepted, block).select("id", "version", "from_seq", F.coalesce("to_seq", F.lit(-1)), "updates")
        assert sorted(tuple(r) for r in cut.collect()) == whole
    assert whole and sum(r[4] for r in whole) == accepted.count()


def test_backfilled_parents_leave_no_orphans(spark, sf_small):
    merged = updates.backfill_missing_parents(spark, sf_small)
    folder = merged.inputFiles()[0].rsplit("/matches_current.parquet", 1)[0]
    assert merged.where("repaired").count() > 0
    for field in PARENT_FIELDS:
        old, new = read_table(spark, sf_small, field.parent), read_table(spark, folder, field.parent)
        assert new.count() == new.select("id").distinct().count()
        assert old.exceptAll(new).count() == 0
        assert merged.join(new.select(F.col("id").alias(field.name)), field.name, "left_anti").where(F.col(field.name).isNotNull()).count() == 0


def _element(home, away, goals, location="home"):
    return {
        "participants": [{"id": home, "meta": {"location": location}}, {"id": away, "meta": {"location": "away"}}],
        "scores": [{"type_id": 1525, "score": {"goals": g, "participant": p}} for p, g in goals] + [{"type_id": 1, "score": {"goals": 9, "participant": "home"}}],
    }


@pytest.mark.parametrize("element,expected", [
    (_element(1, 2, [("home", 3), ("away", 0)]), (1, 2, 3, 0)),
    (_element(1, 2, [("home", 3), ("home", 3)]), (1, 2, None, None)),
    (_element("1", 2.0, [("home", 1.5), ("away", None)]), (None, None, None, None)),
    (_element(1, 2, [("home", 1), ("away", 1)], "away"), (None, None, 1, 1)),
    ({}, (None, None, None, None)),
    ({"participants": None, "scores": "x"}, (None, None, None, None)),
])
def test_results_are_read_only_when_stated_once(spark, element, expected):
    rows = spark.createDataFrame([(json.dumps(element),)], "body string").select(F.parse_json("body").alias("__e"))
    assert tuple(feed.with_result(rows).select(*feed.RESULT_COLUMNS).first()) == expected


def test_standings_of_the_feed(spark, sf_small):
    found = feed_jobs.league_standings(spark, sf_small).collect()
    assert found and all(r["played"] == r["won"] + r["drawn"] + r["lost"] for r in found)
    assert sum(r["goals_for"] for r in found) == sum(r["goals_against"] for r in found)
    assert sum(r["won"] for r in found) == sum(r["lost"] for r in found)


def test_daily_board_matches_plain_counts(spark, sf_small):
    day = lambda second: datetime.date(1970, 1, 1) + datetime.timedelta(days=second // 86400)
    expected = defaultdict(Counter)
    counts = {r["poll_id"]: r["matches"] for r in feed_jobs.ingest_counts(spark, sf_small).collect()}
    for r in feed_jobs.feed_scan(spark, sf_small).select("poll_id", "outcome", F.unix_seconds("fetched_at").alias("s")).collect():
        expected[day(r["s"])].update(polls=1, failed_polls=int(r["outcome"] != "ok"), matches=counts[r["poll_id"]])
    stamps = {(r["partition"], r["offset"]): r["s"] for r in topic_jobs.read_topic(spark, sf_small).select("partition", "offset", F.unix_seconds("timestamp").alias("s")).collect()}
    accepted = {(r["partition"], r["offset"]) for r in topic_jobs.topic_accepted_updates(spark, sf_small).select("partition", "offset").collect()}
    delays = defaultdict(list)
    for r in topic_jobs.decode_messages(spark, sf_small).select("partition", "offset", "error", "starting_at_timestamp").collect():
        key = (r["partition"], r["offset"])
        at = day(stamps[key])
        expected[at].update(messages=1, undecodable=int(r["error"] is not None), rejected=int(r["error"] is None and key not in accepted))
        if r["error"] is None:
            delays[at].append(stamps[key] - r["starting_at_timestamp"])
    found = {r["day"]: r for r in topic_jobs.daily_health_report(spark, sf_small).collect()}
    first, last = min(expected), max(expected)
    assert sorted(found) == [first + datetime.timedelta(days=i) for i in range((last - first).days + 1)]
    for at, row in found.items():
        assert {c: row[c] for c in ("polls", "failed_polls", "matches", "messages", "undecodable", "rejected")} == {c: expected[at][c] for c in ("polls", "failed_polls", "matches", "messages", "undecodable", "rejected")}
        late = sorted(delays[at])
        assert row["delay_p95"] == (late[math.ceil(95 * len(late) / 100) - 1] if late else None)


@pytest.mark.parametrize("body,expected", [
    ('{"a": 1, "a": 1.0, "b": {"A": 1, "a": 2}}', [("/a", "a", 2, False)]),
    (r'{"id": 1, "\u0069d": "1"}', [("/id", "id", 2, True)]),
    ('{"a/b~": [{"": true, "": 1}]}', [("/a~1b~0/0/", "", 2, True)]),
    ('{"a": {"x": 1, "x": 2}, "a": {"x": 2}}', [("/a", "a", 2, False)]),
    ('{"a": 0, "a": {"y": null, "y": null, "y": null}}', [("/a", "a", 2, True), ("/a/y", "y", 3, False)]),
    ('{"a": [1, 2], "a": [2, 1]}', [("/a", "a", 2, True)]),
    ('{"a": ' + "[" * 900 + "]" * 900 + "}", []),
])
def test_repeated_keys_of_a_body(body, expected):
    assert repeated_keys(body) == expected


def test_repeated_keys_of_the_feed_and_its_mirror(spark, data_root):
    found = feed_jobs.feed_duplicate_keys(spark, f"{data_root}/sf0.1")
    assert found.columns == ["source", "poll_id", "path", "key", "occurrences", "decides"]
    rows = found.collect()
    assert {r["source"] for r in rows} == {"feed_polls", "mirror_polls"}
    assert len({(r["source"], r["poll_id"], r["path"]) for r in rows}) == len(rows)
