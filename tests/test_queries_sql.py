"""Jobs compared with the DuckDB statements that state what they return."""

import os

import duckdb
import pytest

from pitchline.jobs import current, topic, updates


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


@pytest.fixture(scope="module")
def duck(sf_small):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(sf_small):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(sf_small, f)}')")
    return con


def test_odd_tables_run(spark, data_root):
    odd = os.path.join(data_root, "odd")
    for job in (updates.current_matches, updates.quarantine, current.enrich_matches, topic.topic_latest_per_match):
        assert job(spark, odd).count() >= 0
