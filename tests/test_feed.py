"""Feed parsing checked against a brute-force reading of the landed responses with Python's
json module, plus the edge cases of the feed rules on responses built here."""

import datetime as dt
import json
import os

from pitchline.operators import feed

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def _usable_elements(status, body):
    if status != 200 or body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    data = doc.get("data")
    if data is None or data == []:
        return []
    if not isinstance(data, list):
        return None
    for e in data:
        if not isinstance(e, dict):
            return None
        if "time" in e and not isinstance(e["time"], dict):
            return None
        if "time" in e and "starting_at" in e["time"] and not isinstance(e["time"]["starting_at"], dict):
            return None
    return data


def test_counts_and_elements_match_python_json(spark, sf_small):
    polls = spark.read.parquet(os.path.join(sf_small, "feed_polls.parquet"))
    expected_counts, expected_elements = {}, {}
    for r in polls.collect():
        data = _usable_elements(r["status"], r["body"]) or []
        expected_counts[r["poll_id"]] = len(data)
        for i, e in enumerate(data):
            expected_elements[(r["poll_id"], i)] = e
    got_counts = {r["poll_id"]: r["matches"] for r in feed.ingest_counts(polls).collect()}
    assert got_counts == expected_counts
    got = {(r["poll_id"], r["pos"]): json.loads(r["element"]) for r in feed.element_json(feed.explode_elements(polls)).collect()}
    assert got == expected_elements


def _expected_field(e, name, kind, default):
    if name not in e:
        return default, False
    v = e[name]
    if v is None:
        return (False if kind == "boolean" else None), False
    if kind == "int":
        ok = isinstance(v, int) and not isinstance(v, bool) and INT_MIN <= v <= INT_MAX
    elif kind == "string":
        ok = isinstance(v, str)
    else:
        ok = isinstance(v, bool)
    return (v if ok else None), not ok


def test_normalize_matches_python_json(spark, sf_small):
    from pitchline.schema import FEED_FIELDS

    polls = spark.read.parquet(os.path.join(sf_small, "feed_polls.parquet"))
    elements = feed.explode_elements(polls)
    fetched = {r["poll_id"]: r["fetched_at"] for r in polls.collect()}
    rows = feed.match_records(elements).collect()
    raw = {(r["poll_id"], r["pos"]): json.loads(r["element"]) for r in feed.element_json(elements).collect()}
    assert len(rows) == len(raw)
    for r in rows:
        e = raw[(r["poll_id"], r["pos"])]
        faults = []
        for f in FEED_FIELDS:
            value, fault = _expected_field(e, f.name, f.kind, f.default)
            assert r[f.name] == value, (f.name, e.get(f.name))
            if fault:
                faults.append(f.name)
        kick = e.get("time", {}).get("starting_at", {}).get("date_time", "")
        if isinstance(kick, str) or kick is None:
            assert r["starting_at"] == kick
        else:
            faults.append("starting_at")
        assert r["type_faults"] == faults
        ts = fetched[r["poll_id"]]
        assert r["starting_at_timestamp"] == int(ts.replace(tzinfo=ts.tzinfo or dt.timezone.utc).timestamp() // 1)


def test_response_rules(spark):
    # Made-up responses covering the feed rules.
    bodies = {
        1: (200, '{}'),
        2: (200, '{"data": null}'),
        3: (200, '{"data": []}'),
        4: (200, '{"data": [{}]}'),
        5: (200, '{"data": [{"id": 1}, {"id": 2, "time": null}]}'),
        6: (200, '{"data": [{"id": 1, "time": {"starting_at": {"date_time": null}}}]}'),
        7: (200, '{"data": [{"id": 1, "id": 5}]}'),
        8: (500, '<html>oops</html>'),
        9: (None, None),
        10: (200, '{"data": [1, 2'),
        11: (200, '  {"data": [{"venue_id": null, "has_odds": null, "length": "90", "details": {}}]}  '),
        12: (200, '[{"id": 1}]'),
        13: (200, '{"data": [{"length": 90.5, "id": 3000000000, "starting_at_timestamp": 5}]}'),
    }
    polls = spark.createDataFrame(
        [(k, dt.datetime(2025, 7, 1, 12, 0, 0, 500000), s, b, None) for k, (s, b) in bodies.items()],
        "poll_id long, fetched_at timestamp, status int, body string, error string",
    )
    causes = {r["poll_id"]: r["cause"] for r in feed.with_elements(feed.classify_responses(polls)).collect()}
    assert causes == {1: "no_data", 2: "no_data", 3: "no_data", 4: None, 5: "malformed_element", 6: None, 7: None,
                      8: "http_error", 9: "no_response", 10: "bad_json", 11: None, 12: "bad_json", 13: None}
    records = {r["poll_id"]: r for r in feed.match_records(feed.explode_elements(polls)).collect()}
    assert records[4]["venue_id"] == 0 and records[4]["name"] == "Unknown Match" and records[4]["starting_at"] == ""
    assert records[4]["leg"] == "first" and records[4]["length"] == 90 and records[4]["has_odds"] is False
    assert records[6]["starting_at"] is None
    assert records[7]["id"] == 5
    assert records[11]["venue_id"] is None and records[11]["has_odds"] is False
    assert records[11]["type_faults"] == ["details", "length"]
    assert records[13]["type_faults"] == ["id", "length"]
    assert records[13]["starting_at_timestamp"] == 1751371200
