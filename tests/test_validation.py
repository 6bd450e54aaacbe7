"""Record and table rules on small rows built here, odd ones included."""

from pitchline.operators import enrich, state, validation
from pitchline.schema import update_schema
from pitchline.sources.tables import ParentKeys


def _row(seq, id, league_id=10, venue_id=100, state_id=1, length=90, result_info=None, name="Test Match",
         starting_at=None, leg="first"):
    return (seq, id, 1, league_id, 2023, 456, None, None, 1, state_id, venue_id, name, starting_at, result_info, leg,
            None, length, False, True, False, 1704067200)


def _parents(spark):
    def ids(values):
        return spark.createDataFrame([(v,) for v in values], "id bigint")

    return ParentKeys.from_tables({
        "sports": ids([1]), "leagues": ids([10, 20]), "seasons": ids([2023]), "stages": ids([456]),
        "rounds": ids([1]), "states": ids([1, 2, 3, 5]), "venues": ids([100, 101]),
    })


def test_golden_upsert_then_enrich(spark):
    rows = [
        _row(1, 1, 10, 100, 1, 90, "pending"),
        _row(2, 2, 10, 101, 2, 90),
        _row(3, 3, 20, 100, 5, 80),
        _row(4, 1, 10, 100, 3, 120),
        _row(5, 2, 10, None, 3, 95),
        _row(6, 4, 10, 100, 1, 90),
    ]
    updates = spark.createDataFrame(rows, update_schema())
    accepted = validation.accepted(validation.validate(updates, _parents(spark)))
    current = state.latest_per_match(accepted).drop("seq")
    out = {r["id"]: r for r in enrich.enrich_matches(current).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[1]["result_info"] is None and out[1]["match_status"] == "Completed"
    assert out[1]["avg_match_length"] == 100.0 and out[1]["total_matches"] == 3
    assert out[2]["match_status"] == "Ongoing" and out[2]["total_matches"] == 1
    assert out[3]["match_status"] == "Unknown" and out[3]["avg_match_length"] == 80.0
    assert out[4]["match_status"] == "Scheduled"


def test_kickoff_forms(spark):
    cases = {
        "2024-01-02T03:04:05+02:00": "2024-01-02 03:04:05",
        "2024-01-02 03:04": "2024-01-02 03:04:00",
        "2024-01-02": "2024-01-02 00:00:00",
        "2024-01-02T03:04:05Z": "2024-01-02 03:04:05",
        "2024-01-02 03:04:05.250": "2024-01-02 03:04:05.250000",
        "2024": None,
        "2024-02-30 00:00:00": None,
        "": None,
        " 2024-01-02": None,
        "2024-01-02 03:04:05\n": None,
        "TBD": None,
        "02/01/2024 03:04": None,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "starting_at string")
    got = {r["starting_at"]: r for r in validation.coerce_kickoff(df).collect()}
    for text, expected in cases.items():
        value = got[text]["kickoff"]
        assert (str(value) if value is not None else None) == expected, text
        assert got[text]["kickoff_ok"] == (expected is not None)
    assert got[None]["kickoff"] is None and got[None]["kickoff_ok"] is True


def test_length_limits(spark):
    decomposed = "é" * 128  # 256 code points
    rows = [
        (1, "x" * 255, None, "first"),
        (2, "x" * 256, None, "first"),
        (3, "x" * 255 + "   ", "r" * 100 + " ", "l" * 50 + "  "),
        (4, decomposed, None, "first"),
        (5, "x" * 250 + "\t" * 6, None, "first"),
    ]
    df = spark.createDataFrame(rows, "seq long, name string, result_info string, leg string")
    got = {r["seq"]: r for r in validation.check_lengths(df).collect()}
    assert got[1]["lengths_ok"] and len(got[1]["name"]) == 255
    assert got[2]["too_long"] == ["name"] and got[2]["name"] == "x" * 256
    assert got[3]["lengths_ok"] and got[3]["name"] == "x" * 255
    assert got[3]["result_info"] == "r" * 100 and got[3]["leg"] == "l" * 50
    assert got[4]["too_long"] == ["name"]
    assert got[5]["too_long"] == ["name"]


def test_reasons_in_rule_order(spark):
    rows = [_row(1, None, league_id=99, venue_id=None, starting_at="", name="y" * 300)]
    df = spark.createDataFrame(rows, update_schema())
    (r,) = validation.validate(df, _parents(spark)).collect()
    assert r["reasons"] == ["null:id", "null:venue_id", "kickoff", "length:name", "orphan:league_id"]


def test_zero_is_an_orphan_and_null_is_not(spark):
    rows = [_row(1, 1, league_id=0), _row(2, 2, league_id=None)]
    df = spark.createDataFrame(rows, update_schema())
    got = {r["seq"]: r["orphans"] for r in validation.check_references(df, _parents(spark)).collect()}
    assert got == {1: ["league_id"], 2: []}


def test_latest_wins_by_arrival_not_time(spark):
    rows = [_row(1, 7, state_id=1), _row(2, 7, state_id=2)]
    rows[1] = rows[1][:-1] + (1000,)  # later arrival, older ingest second
    df = spark.createDataFrame(rows, update_schema())
    (r,) = state.latest_per_match(df).collect()
    assert r["seq"] == 2 and r["state_id"] == 2
