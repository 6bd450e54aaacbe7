"""Jobs over the current-state table ``matches_current``.

Each job takes a SparkSession and the folder holding the landed tables, and returns the result
as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchline.functions.status import match_status as status_label
from pitchline.operators import enrich, reports
from pitchline.sources.current_table import scan_ranges
from pitchline.sources.tables import read_current, read_table

# The lookup the partitioned layout serves, and the ingest window of the range lookup
# (2026-01-01 00:00:00 UTC and fourteen days later).
LOOKUP_LEAGUE_ID = 1000
LOOKUP_SEASON_ID = 23010
INGEST_FROM = 1767225600
INGEST_TO = 1768435200


def enrich_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status label, league average length and venue match count for every current match."""
    return enrich.enrich_matches(read_current(spark, tables_dir))


def match_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status label of every current match."""
    return read_current(spark, tables_dir).select("id", "state_id", status_label("state_id").alias("match_status"))


def league_avg_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.league_avg_length(read_current(spark, tables_dir))


def venue_match_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.venue_match_count(read_current(spark, tables_dir))


def join_league_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.join_league_avg(read_current(spark, tables_dir))


def join_venue_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.join_venue_count(read_current(spark, tables_dir))


def status_counts_per_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.status_counts_per_league(read_current(spark, tables_dir))


def league_season_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.league_season_summary(read_current(spark, tables_dir))


def venue_load_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.venue_load_top(read_current(spark, tables_dir), read_table(spark, tables_dir, "venues"))


def league_season_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.league_season_lookup(read_current(spark, tables_dir), LOOKUP_LEAGUE_ID, LOOKUP_SEASON_ID)


def ingest_time_range_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.ingest_time_range_lookup(read_current(spark, tables_dir), INGEST_FROM, INGEST_TO)


def venue_status_board(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current matches per venue and status, with the venue's name and city."""
    return reports.venue_status_board(read_current(spark, tables_dir), read_table(spark, tables_dir, "venues"))


def stale_live_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches stuck in play: no update for more than six hours before the newest update."""
    return reports.stale_live_matches(read_current(spark, tables_dir))


def current_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-state table in id ranges, with its declared types (``id`` BIGINT, kickoff without
    zone)."""
    return scan_ranges(read_current(spark, tables_dir))



# DuckDB statements stating what the jobs above return, over the landed tables registered as
# views under their own names. Tests compare each job with its statement.

_STATUS_SQL = "CASE state_id WHEN 1 THEN 'Scheduled' WHEN 2 THEN 'Ongoing' WHEN 3 THEN 'Completed' ELSE 'Unknown' END"

ENRICH_MATCHES_SQL = f"""
SELECT m.venue_id, m.league_id, m.id, m.sport_id, m.season_id, m.stage_id, m.group_id, m.aggregate_id, m.round_id,
  m.state_id, m.name, m.starting_at, m.result_info, m.leg, m.details, m.length, m.placeholder, m.has_odds,
  m.has_premium_odds, m.starting_at_timestamp, {_STATUS_SQL} AS match_status, l.avg_match_length, v.total_matches
FROM matches_current m
LEFT JOIN (SELECT league_id, avg(length) AS avg_match_length FROM matches_current GROUP BY league_id) l ON m.league_id = l.league_id
LEFT JOIN (SELECT venue_id, count(*) AS total_matches FROM matches_current GROUP BY venue_id) v ON m.venue_id = v.venue_id"""

MATCH_STATUS_SQL = f"SELECT id, state_id, {_STATUS_SQL} AS match_status FROM matches_current"

LEAGUE_AVG_LENGTH_SQL = "SELECT league_id, avg(length) AS avg_match_length FROM matches_current GROUP BY league_id"

VENUE_MATCH_COUNT_SQL = "SELECT venue_id, count(*) AS total_matches FROM matches_current GROUP BY venue_id"

JOIN_LEAGUE_AVG_SQL = """
SELECT m.league_id, m.id, m.sport_id, m.season_id, m.stage_id, m.group_id, m.aggregate_id, m.round_id, m.state_id,
  m.venue_id, m.name, m.starting_at, m.result_info, m.leg, m.details, m.length, m.placeholder, m.has_odds,
  m.has_premium_odds, m.starting_at_timestamp, l.avg_match_length
FROM matches_current m
LEFT JOIN (SELECT league_id, avg(length) AS avg_match_length FROM matches_current GROUP BY league_id) l ON m.league_id = l.league_id"""

JOIN_VENUE_COUNT_SQL = """
SELECT m.venue_id, m.id, m.sport_id, m.league_id, m.season_id, m.stage_id, m.group_id, m.aggregate_id, m.round_id,
  m.state_id, m.name, m.starting_at, m.result_info, m.leg, m.details, m.length, m.placeholder, m.has_odds,
  m.has_premium_odds, m.starting_at_timestamp, v.total_matches
FROM matches_current m
LEFT JOIN (SELECT venue_id, count(*) AS total_matches FROM matches_current GROUP BY venue_id) v ON m.venue_id = v.venue_id"""

STATUS_COUNTS_PER_LEAGUE_SQL = f"""
SELECT league_id, {_STATUS_SQL} AS match_status, count(*) AS matches FROM matches_current GROUP BY 1, 2"""

LEAGUE_SEASON_SUMMARY_SQL = """
SELECT league_id, season_id, count(*) AS matches, avg(length) AS avg_match_length,
  count(*) FILTER (WHERE state_id = 1) AS scheduled, count(*) FILTER (WHERE state_id = 2) AS ongoing,
  count(*) FILTER (WHERE state_id = 3) AS completed,
  count(*) FILTER (WHERE state_id IS NULL OR state_id NOT IN (1, 2, 3)) AS unknown
FROM matches_current GROUP BY league_id, season_id"""

VENUE_LOAD_TOP_SQL = """
WITH c AS (SELECT venue_id, count(*) AS total_matches FROM matches_current WHERE venue_id IS NOT NULL GROUP BY venue_id),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY total_matches DESC, venue_id ASC) AS INTEGER) AS rank FROM c)
SELECT r.rank, r.venue_id, v.name, v.city, r.total_matches FROM r LEFT JOIN venues v ON v.id = r.venue_id
WHERE r.rank <= 10"""

LEAGUE_SEASON_LOOKUP_SQL = f"""
SELECT * FROM matches_current WHERE league_id = {LOOKUP_LEAGUE_ID} AND season_id = {LOOKUP_SEASON_ID}"""

INGEST_TIME_RANGE_LOOKUP_SQL = f"""
SELECT * FROM matches_current WHERE starting_at_timestamp >= {INGEST_FROM} AND starting_at_timestamp < {INGEST_TO}"""

CURRENT_TABLE_SCAN_SQL = "SELECT * FROM matches_current"

VENUE_STATUS_BOARD_SQL = f"""
SELECT c.venue_id, v.name, v.city, c.match_status, c.matches FROM (
  SELECT venue_id, {_STATUS_SQL} AS match_status, count(*) AS matches
  FROM matches_current WHERE venue_id IS NOT NULL GROUP BY 1, 2) c
LEFT JOIN venues v ON v.id = c.venue_id"""

STALE_LIVE_MATCHES_SQL = """
SELECT id, league_id, venue_id, starting_at_timestamp,
  (SELECT max(starting_at_timestamp) FROM matches_current) - starting_at_timestamp AS silent_seconds
FROM matches_current
WHERE state_id = 2
  AND (SELECT max(starting_at_timestamp) FROM matches_current) - starting_at_timestamp > 21600"""


def match_length_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn match length from the current-state table; every match scored, held-out ones marked."""
    from pitchline.operators.model import match_length_predictions

    return match_length_predictions(read_current(spark, tables_dir))
