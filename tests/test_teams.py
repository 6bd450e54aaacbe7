"""Ratings, form and names of teams on small rows against plain Python, and the feed's value inventory."""

import datetime
from collections import Counter

import numpy as np
import pytest

from pitchline.functions.json_paths import value_types
from pitchline.operators import feed

RESULTS = (
    "id int, league_id int, season_id int, state_id int, starting_at timestamp_ntz, "
    "home_team long, away_team long, home_goals long, away_goals long"
)


def _at(day):
    return datetime.datetime(2026, 1, day, 15)


def _results(spark, games):
    return spark.createDataFrame([(i, 1, 2, *game) for i, game in enumerate(games)], RESULTS)


GAMES = [
    (3, _at(1), 10, 20, 3, 1), (3, _at(2), 20, 30, 0, 0), (3, _at(3), 30, 10, 2, 4), (3, _at(3), 10, 20, 1, 1),
    (3, _at(4), 10, 40, 0, 2), (3, None, 40, 20, 5, 0), (1, _at(5), 20, 10, 9, 9), (3, _at(6), 50, 50, 1, 0), (3, _at(6), 50, 10, -1, 0),
]


def test_value_types_of_a_body():
    assert value_types('{"a/b": [1, 1.0, 1e2, {"~": null}], "x": 1, "x": true}') == Counter({
        ("", "object"): 1, ("/a~1b", "array"): 1, ("/a~1b/*", "integer"): 1, ("/a~1b/*", "number"): 2, ("/a~1b/*", "object"): 1,
        ("/a~1b/*/~0", "null"): 1, ("/x", "boolean"): 1,
    })
    assert value_types('{"n": ' + "9" * 5000 + "}")["/n", "integer"] == 1
    assert value_types('{"a": ' + "[" * 900 + "]" * 900 + "}").total() == 901


def test_inventory_counts_values_and_responses(spark):
    bodies = [(1, 200, '{"a": [1, 2]}'), (2, 200, '{"a": ["x", 3]}'), (3, 200, "[1]"), (4, 500, '{"a": 1}'), (5, None, None), (6, 200, "{}")]
    polls = spark.createDataFrame(bodies, "poll_id long, status int, body string")
    assert {tuple(r) for r in feed.value_inventory(polls).collect()} == {
        ("", "object", 3, 3, 1, 6), ("/a", "array", 2, 2, 1, 2), ("/a/*", "integer", 3, 2, 1, 2), ("/a/*", "string", 1, 1, 2, 2),
    }


def test_inventory_hands_over_few_bodies_at_a_time(spark, capsys):
    polls = spark.createDataFrame([(1, 200, "{}")], "poll_id long, status int, body string")
    feed.value_inventory(polls).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "Arrow" not in plan
