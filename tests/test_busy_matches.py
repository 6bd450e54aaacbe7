"""Matches with very many updates, in a log whose arrival positions are far apart."""

import random

from pyspark.sql import functions as F

from pitchline.operators import busy, history, monitoring
from pitchline.plans.inspect import shuffle_count
from pitchline.schema import WIRE_COLUMNS

LOG = "seq long, id int, starting_at_timestamp long"


def invented_log():
    """Updates made up for the test: one busy match, gaps in ``seq``, repeated rows and nulls."""
    rng = random.Random(7)
    rows = [(rng.randrange(10**15), rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice([None, *range(40)])) for _ in range(400)]
    return [*rows, *rows[::9], (5, 9, 100), (6, 9, None)]


def plain_late_rows(log):
    late = {}
    for match in {r[1] for r in log} - {None}:
        rows = sorted({r for r in log if r[1] == match}, key=lambda r: r[0])
        found = sum(r[2] is not None and any(p[2] is not None and p[2] > r[2] for p in rows[:i]) for i, r in enumerate(rows))
        if found:
            late[match] = (found, len(rows))
    return late


def test_late_rows_of_busy_matches(spark):
    log = spark.createDataFrame(invented_log(), LOG)
    for block in (5, 60, 2_000_000):
        found = monitoring.out_of_order_arrivals(log, block).collect()
        assert {r["id"]: (r["late_rows"], r["updates"]) for r in found} == plain_late_rows(invented_log())
        assert len(found) == len(plain_late_rows(invented_log()))


def test_ranges_hold_as_many_updates_as_asked_for(spark):
    log = spark.createDataFrame([(i**5, 1, i) for i in range(1, 1001)], LOG)
    ranges = busy.in_ranges(log, busy.busy_matches(log, 100), 100).groupBy("__block").agg(F.count("seq").alias("n"), F.min("seq").alias("first"), F.max("seq").alias("last"))
    ranges = ranges.orderBy("__block").collect()
    assert 9 <= len(ranges) <= 12 and max(r["n"] for r in ranges) <= 200
    assert all(a["last"] < b["first"] for a, b in zip(ranges, ranges[1:]))


def test_late_rows_need_one_shuffle(spark):
    log = spark.createDataFrame(invented_log(), LOG)
    assert shuffle_count(monitoring.out_of_order_arrivals(log)) == 1


def accepted_updates(spark):
    """The made-up log as accepted updates: the name changes now and then, and other columns are null."""
    log = sorted({(r[0], r[1], r[2] or 0) for r in invented_log() if r[1] is not None})
    names = [random.Random(seq).choice(["a", "b", None]) for seq, _, _ in log]
    rows = spark.createDataFrame([(*r, name) for r, name in zip(log, names, strict=True)], f"{LOG}, name string")
    others = [F.lit(None).cast("int").alias(c) for c in WIRE_COLUMNS if c not in rows.columns]
    return rows.select("*", *others), [(*r, name) for r, name in zip(log, names, strict=True)]


def plain_versions(log):
    found = []
    for match in {r[1] for r in log}:
        rows = [r for r in log if r[1] == match]
        starts = [i for i, r in enumerate(rows) if i == 0 or r[3] != rows[i - 1][3]] + [len(rows)]
        for version, (i, after) in enumerate(zip(starts, starts[1:]), 1):
            found.append((match, version, rows[i][0], rows[after][0] if after < len(rows) else None, after - i, rows[i][3]))
    return found


def test_versions_of_busy_matches(spark):
    accepted, log = accepted_updates(spark)
    for block in (5, 60, 2_000_000):
        for counted in (None, accepted.unionByName(accepted)):
            found = history.version_history(accepted, block, counted).select("id", "version", "from_seq", "to_seq", "updates", "name")
            assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == sorted(plain_versions(log))


def test_versions_need_one_shuffle(spark):
    assert shuffle_count(history.version_history(accepted_updates(spark)[0])) == 1
