"""Monitoring reports against exact computations, reconciliation on frames built here, and the
failure behaviour of the batch refresh."""

import os

import pytest
from pyspark.sql import functions as F

from pitchline.jobs import updates
from pitchline.operators import monitoring, topic_state
from pitchline.schema import table_schema
from pitchline.sources.tables import read_updates


def test_sketch_distinct_counts_are_close_and_exact_when_small(spark, data_root):
    u = read_updates(spark, os.path.join(data_root, "sf0.1"))
    approx = {r["league_id"]: r["distinct_matches"] for r in monitoring.approx_distinct_matches_per_league(u).collect()}
    exact = {
        r["league_id"]: r["n"]
        for r in u.where(F.col("league_id").isNotNull()).groupBy("league_id").agg(F.count_distinct("id").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for league, n in exact.items():
        if n < 100:
            assert approx[league] == n
        else:
            assert abs(approx[league] - n) <= 0.05 * n


def test_heavy_hitters_match_exact_shares(spark, sf_small):
    u = read_updates(spark, sf_small)
    got = {r["id"]: r["updates"] for r in monitoring.heavy_hitter_matches(u).collect()}
    rows = u.where(F.col("id").isNotNull()).select("id", "seq").distinct()
    total = rows.count()
    exact = {r["id"]: r["n"] for r in rows.groupBy("id").agg(F.count("*").alias("n")).collect()}
    assert {i for i, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[i] >= 0.005 * total and abs(got[i] - exact[i]) <= 0.001 * total for i in got)


def _table_row(id, state_id=1, name="A vs B", details=None):
    return (id, 1, 10, 2023, 456, None, None, 1, state_id, 100, name, None, None, "first", details, 90, False, True,
            False, 1704067200)


def test_state_drift_kinds_and_columns(spark):
    schema = table_schema()
    table = spark.createDataFrame([_table_row(1), _table_row(2), _table_row(3, details="x")], schema)
    topic = spark.createDataFrame([_table_row(1), _table_row(3, state_id=2, name="A vs  B"), _table_row(4)], schema)
    got = {r["id"]: (r["kind"], r["columns"]) for r in topic_state.state_drift(topic, table).collect()}
    assert got == {
        2: ("not_in_topic", []),
        3: ("changed", ["state_id", "name", "details"]),
        4: ("missing_in_table", []),
    }


def test_out_of_order_blocks_give_the_same_answer(spark, sf_small):
    u = read_updates(spark, sf_small)
    one_block = sorted(tuple(r) for r in monitoring.out_of_order_arrivals(u).collect())
    many_blocks = sorted(tuple(r) for r in monitoring.out_of_order_arrivals(u, block=1).collect())
    assert one_block and many_blocks == one_block


def test_readable_relay_is_the_decoded_record_as_json(spark, sf_small):
    import json

    from pitchline.jobs import topic
    from pitchline.schema import WIRE_COLUMNS

    relayed = {(r["partition"], r["offset"]): r["value"] for r in topic.readable_relay(spark, sf_small).collect()}
    decoded = {
        (r["partition"], r["offset"]): r
        for r in topic.decode_messages(spark, sf_small).where("error IS NULL").collect()
    }
    assert relayed and set(relayed) == set(decoded)
    for key, value in relayed.items():
        assert value.startswith("Processed: ")
        record = json.loads(value[len("Processed: "):])
        assert record == {c: decoded[key][c] for c in WIRE_COLUMNS}
