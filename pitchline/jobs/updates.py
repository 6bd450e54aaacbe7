"""Jobs over the typed update log ``match_updates``.

Each job takes a SparkSession and the folder holding the landed tables, and returns the result
as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchline.operators import backfill, enrich, history, monitoring, state, validation
from pitchline.schema import PARENT_FIELDS
from pitchline.session import materialize, run_folder
from pitchline.sinks import files
from pitchline.sources.tables import ParentKeys, read_current, read_table, read_updates, table_path

_WIRE_TEXT = ["name", "result_info", "leg"]


def check_required(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct row, the required fields that are null."""
    rows = monitoring.one_row_per_seq(read_updates(spark, tables_dir))
    return validation.check_required(rows).select("seq", "missing", "passed")


def coerce_kickoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct row, the kickoff text parsed into a timestamp without zone."""
    rows = monitoring.one_row_per_seq(read_updates(spark, tables_dir).select("seq", "starting_at"))
    return validation.coerce_kickoff(rows).select("seq", "starting_at", "kickoff", "kickoff_ok")


def check_lengths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct row, the character limits of name, result text and leg."""
    rows = monitoring.one_row_per_seq(read_updates(spark, tables_dir).select("seq", *_WIRE_TEXT))
    return validation.check_lengths(rows).select("seq", *_WIRE_TEXT, "too_long", "lengths_ok")


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct row, the parent ids missing from the seven parent tables."""
    rows = monitoring.one_row_per_seq(read_updates(spark, tables_dir))
    checked = validation.check_references(rows, ParentKeys.load(spark, tables_dir))
    return checked.select("seq", "orphans", "refs_ok")


def validated_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every update row with its rejection reasons, converted to table types."""
    return validation.validate(read_updates(spark, tables_dir), ParentKeys.load(spark, tables_dir))


def validated_distinct_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ``seq`` (repeats are copies, dropped before any other work), with its
    rejection reasons, converted to table types."""
    rows = monitoring.one_row_per_seq(read_updates(spark, tables_dir))
    return validation.validate(rows, ParentKeys.load(spark, tables_dir))


def validate_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct update rows that satisfy every rule, in table types."""
    return validation.accepted(validated_distinct_updates(spark, tables_dir))


def quarantine_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct update rows that fail a rule, with all their reasons (lazy)."""
    return validation.rejected(validated_distinct_updates(spark, tables_dir)).select("seq", "id", "reasons")


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every rejected update row with its reasons to a new quarantine table, and return
    that table."""
    folder = run_folder(spark, "quarantine")
    files.write_new(quarantine_rows(spark, tables_dir), folder)
    return spark.read.parquet(folder)


def current_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state from the log alone: per id, the accepted row with the largest ``seq``."""
    return state.latest_per_match(validation.accepted(validated_updates(spark, tables_dir)))


def latest_per_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per non-null id, the last arrival as stored, without validation."""
    return state.latest_per_match(read_updates(spark, tables_dir))


def updates_per_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.updates_per_match(read_updates(spark, tables_dir))


def out_of_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.out_of_order_arrivals(read_updates(spark, tables_dir))


def approx_distinct_matches_per_league(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.approx_distinct_matches_per_league(read_updates(spark, tables_dir))


def approx_heavy_hitter_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.heavy_hitter_matches(read_updates(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.reject_reason_counts(read_updates(spark, tables_dir), ParentKeys.load(spark, tables_dir))


def orphan_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.orphan_counts(read_updates(spark, tables_dir), ParentKeys.load(spark, tables_dir))


def updates_to_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid updates, each match's latest version, enriched."""
    latest = state.latest_per_match(validation.accepted(validated_updates(spark, tables_dir)))
    return enrich.enrich_matches(materialize(latest.drop("seq")))


def merge_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the latest accepted update of each match into ``matches_current`` and write the
    result as a new snapshot; rejected rows go to a quarantine folder beside it.

    The snapshot being read is never written: the new one gets its own folder.
    """
    folder = run_folder(spark, "merge_upsert")
    validated = materialize(validated_distinct_updates(spark, tables_dir))
    files.write_new(validation.rejected(validated).select("seq", "id", "reasons"), f"{folder}/quarantine")
    merged = state.merge_latest(read_current(spark, tables_dir), validation.accepted(validated), ["seq"])
    files.write_new(merged, f"{folder}/snapshot")
    return spark.read.parquet(f"{folder}/snapshot")


def ingest_order_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches whose current state depends on ordering accepted updates by arrival rather than
    by ingest second, with the columns that would differ."""
    return monitoring.ingest_order_drift(validation.accepted(validated_updates(spark, tables_dir)))


def daily_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches per status at the end of each day of the log, replayed over the base table."""
    accepted = validation.accepted(validated_updates(spark, tables_dir))
    return history.daily_status_history(read_current(spark, tables_dir), accepted)


def match_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version each match went through, with its span in the log. The match as of arrival s
    is the version with ``from_seq <= s`` and ``to_seq`` null or greater than s."""
    return history.version_history(validate_updates(spark, tables_dir), log=read_updates(spark, tables_dir))


def backfill_missing_parents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add placeholder rows for parents that were never loaded, then merge the updates rejected
    only for lack of them, together with the accepted ones, into ``matches_current``.

    A new folder gets the seven parent tables and the resulting current-state table under their own
    names, and a quarantine of the rows with other faults. Returns the current-state table with
    ``repaired``: whether a row comes from a recovered update.
    """
    folder = run_folder(spark, "backfill_missing_parents")
    validated = materialize(validated_distinct_updates(spark, tables_dir))
    missing = materialize(backfill.missing_parents(validated.where(backfill.only_orphaned())))
    for field in PARENT_FIELDS:
        ids = missing.where(F.col("field") == field.name)
        files.write_new(backfill.with_placeholders(read_table(spark, tables_dir, field.parent), ids), table_path(folder, field.parent))
    files.write_new(validation.rejected(validated).where(~backfill.only_orphaned()).select("seq", "id", "reasons"), f"{folder}/quarantine")
    files.write_new(backfill.merge_repaired(read_current(spark, tables_dir), validated), table_path(folder, "matches_current"))
    return read_current(spark, folder)


# DuckDB statements stating what the jobs above return, over the landed tables registered as
# views under their own names. Tests compare each job with its statement.

_KICKOFF_RE = (
    r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?))?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?"
)

_CHECKED_SQL = f"""
kicked AS (
  SELECT *, CASE WHEN regexp_full_match(starting_at, '{_KICKOFF_RE}') THEN TRY_CAST(
      regexp_extract(starting_at, '{_KICKOFF_RE}', 1) || ' ' ||
      CASE WHEN regexp_extract(starting_at, '{_KICKOFF_RE}', 2) = '' THEN '00:00:00'
           ELSE regexp_extract(starting_at, '{_KICKOFF_RE}', 2) END AS TIMESTAMP) END AS kickoff
  FROM match_updates),
checked AS (
  SELECT seq, id, sport_id, league_id, season_id, stage_id, group_id, aggregate_id, round_id, state_id,
    venue_id,
    CASE WHEN name IS NULL OR length(rtrim(name, ' ')) <= 255 THEN substr(name, 1, 255) ELSE name END AS name,
    kickoff AS starting_at,
    CASE WHEN result_info IS NULL OR length(rtrim(result_info, ' ')) <= 100 THEN substr(result_info, 1, 100) ELSE result_info END AS result_info,
    CASE WHEN leg IS NULL OR length(rtrim(leg, ' ')) <= 50 THEN substr(leg, 1, 50) ELSE leg END AS leg,
    details, length, placeholder, has_odds, has_premium_odds, starting_at_timestamp,
    list_filter([
      CASE WHEN id IS NULL THEN 'null:id' END,
      CASE WHEN sport_id IS NULL THEN 'null:sport_id' END,
      CASE WHEN league_id IS NULL THEN 'null:league_id' END,
      CASE WHEN season_id IS NULL THEN 'null:season_id' END,
      CASE WHEN stage_id IS NULL THEN 'null:stage_id' END,
      CASE WHEN round_id IS NULL THEN 'null:round_id' END,
      CASE WHEN state_id IS NULL THEN 'null:state_id' END,
      CASE WHEN venue_id IS NULL THEN 'null:venue_id' END,
      CASE WHEN name IS NULL THEN 'null:name' END,
      CASE WHEN leg IS NULL THEN 'null:leg' END,
      CASE WHEN length IS NULL THEN 'null:length' END,
      CASE WHEN placeholder IS NULL THEN 'null:placeholder' END,
      CASE WHEN has_odds IS NULL THEN 'null:has_odds' END,
      CASE WHEN has_premium_odds IS NULL THEN 'null:has_premium_odds' END,
      CASE WHEN starting_at_timestamp IS NULL THEN 'null:starting_at_timestamp' END,
      CASE WHEN starting_at IS NOT NULL AND kickoff IS NULL THEN 'kickoff' END,
      CASE WHEN length(rtrim(name, ' ')) > 255 THEN 'length:name' END,
      CASE WHEN length(rtrim(result_info, ' ')) > 100 THEN 'length:result_info' END,
      CASE WHEN length(rtrim(leg, ' ')) > 50 THEN 'length:leg' END,
      CASE WHEN sport_id NOT IN (SELECT id FROM sports WHERE id IS NOT NULL) THEN 'orphan:sport_id' END,
      CASE WHEN league_id NOT IN (SELECT id FROM leagues WHERE id IS NOT NULL) THEN 'orphan:league_id' END,
      CASE WHEN season_id NOT IN (SELECT id FROM seasons WHERE id IS NOT NULL) THEN 'orphan:season_id' END,
      CASE WHEN stage_id NOT IN (SELECT id FROM stages WHERE id IS NOT NULL) THEN 'orphan:stage_id' END,
      CASE WHEN round_id NOT IN (SELECT id FROM rounds WHERE id IS NOT NULL) THEN 'orphan:round_id' END,
      CASE WHEN state_id NOT IN (SELECT id FROM states WHERE id IS NOT NULL) THEN 'orphan:state_id' END,
      CASE WHEN venue_id NOT IN (SELECT id FROM venues WHERE id IS NOT NULL) THEN 'orphan:venue_id' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM kicked),
accepted AS (SELECT DISTINCT * EXCLUDE (reasons) FROM checked WHERE len(reasons) = 0),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM accepted) WHERE rn = 1)
"""

VALIDATE_UPDATES_SQL = f"WITH {_CHECKED_SQL} SELECT * FROM accepted"

QUARANTINE_SQL = f"WITH {_CHECKED_SQL} SELECT DISTINCT seq, id, reasons FROM checked WHERE len(reasons) > 0"

CURRENT_MATCHES_SQL = f"WITH {_CHECKED_SQL} SELECT * FROM latest"

REJECT_REASON_COUNTS_SQL = f"""WITH {_CHECKED_SQL}
SELECT reason, count(DISTINCT seq) AS rows FROM (SELECT seq, unnest(reasons) AS reason FROM checked) GROUP BY reason"""

CHECK_REQUIRED_SQL = f"""WITH {_CHECKED_SQL}
SELECT DISTINCT seq,
  list_filter(list_transform(reasons, lambda r: CASE WHEN starts_with(r, 'null:') THEN substr(r, 6) END), lambda x: x IS NOT NULL) AS missing,
  len(list_filter(reasons, lambda r: starts_with(r, 'null:'))) = 0 AS passed
FROM checked"""

CHECK_REFERENCES_SQL = f"""WITH {_CHECKED_SQL}
SELECT DISTINCT seq,
  list_filter(list_transform(reasons, lambda r: CASE WHEN starts_with(r, 'orphan:') THEN substr(r, 8) END), lambda x: x IS NOT NULL) AS orphans,
  len(list_filter(reasons, lambda r: starts_with(r, 'orphan:'))) = 0 AS refs_ok
FROM checked"""

COERCE_KICKOFF_SQL = f"""WITH {_CHECKED_SQL}
SELECT DISTINCT seq, starting_at, kickoff, starting_at IS NULL OR kickoff IS NOT NULL AS kickoff_ok FROM kicked"""

CHECK_LENGTHS_SQL = """
SELECT DISTINCT seq,
  CASE WHEN name IS NULL OR length(rtrim(name, ' ')) <= 255 THEN substr(name, 1, 255) ELSE name END AS name,
  CASE WHEN result_info IS NULL OR length(rtrim(result_info, ' ')) <= 100 THEN substr(result_info, 1, 100) ELSE result_info END AS result_info,
  CASE WHEN leg IS NULL OR length(rtrim(leg, ' ')) <= 50 THEN substr(leg, 1, 50) ELSE leg END AS leg,
  list_filter([CASE WHEN length(rtrim(name, ' ')) > 255 THEN 'name' END,
               CASE WHEN length(rtrim(result_info, ' ')) > 100 THEN 'result_info' END,
               CASE WHEN length(rtrim(leg, ' ')) > 50 THEN 'leg' END], lambda x: x IS NOT NULL) AS too_long,
  coalesce(length(rtrim(name, ' ')) <= 255, true) AND coalesce(length(rtrim(result_info, ' ')) <= 100, true)
    AND coalesce(length(rtrim(leg, ' ')) <= 50, true) AS lengths_ok
FROM match_updates"""

LATEST_PER_MATCH_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM match_updates WHERE id IS NOT NULL)
WHERE rn = 1"""

UPDATES_PER_MATCH_SQL = """
SELECT id, count(DISTINCT seq) AS updates, min(seq) AS first_seq, max(seq) AS last_seq
FROM match_updates WHERE id IS NOT NULL GROUP BY id"""

OUT_OF_ORDER_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT id, seq, starting_at_timestamp FROM match_updates WHERE id IS NOT NULL),
f AS (SELECT *, max(starting_at_timestamp) OVER (PARTITION BY id ORDER BY seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM d)
SELECT id, count(*) FILTER (WHERE prior > starting_at_timestamp) AS late_rows, count(*) AS updates
FROM f GROUP BY id HAVING count(*) FILTER (WHERE prior > starting_at_timestamp) > 0"""

ORPHAN_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT seq, sport_id, league_id, season_id, stage_id, round_id, state_id, venue_id FROM match_updates),
m AS (
  SELECT 'sport_id' AS field, sport_id AS missing_id, seq FROM d WHERE sport_id NOT IN (SELECT id FROM sports WHERE id IS NOT NULL)
  UNION ALL SELECT 'league_id', league_id, seq FROM d WHERE league_id NOT IN (SELECT id FROM leagues WHERE id IS NOT NULL)
  UNION ALL SELECT 'season_id', season_id, seq FROM d WHERE season_id NOT IN (SELECT id FROM seasons WHERE id IS NOT NULL)
  UNION ALL SELECT 'stage_id', stage_id, seq FROM d WHERE stage_id NOT IN (SELECT id FROM stages WHERE id IS NOT NULL)
  UNION ALL SELECT 'round_id', round_id, seq FROM d WHERE round_id NOT IN (SELECT id FROM rounds WHERE id IS NOT NULL)
  UNION ALL SELECT 'state_id', state_id, seq FROM d WHERE state_id NOT IN (SELECT id FROM states WHERE id IS NOT NULL)
  UNION ALL SELECT 'venue_id', venue_id, seq FROM d WHERE venue_id NOT IN (SELECT id FROM venues WHERE id IS NOT NULL))
SELECT field, CAST(missing_id AS INTEGER) AS missing_id, count(DISTINCT seq) AS rows FROM m GROUP BY field, missing_id"""

_STATUS_SQL = "CASE state_id WHEN 1 THEN 'Scheduled' WHEN 2 THEN 'Ongoing' WHEN 3 THEN 'Completed' ELSE 'Unknown' END"

UPDATES_TO_ENRICHED_SQL = f"""WITH {_CHECKED_SQL}
SELECT m.venue_id, m.league_id, m.id, m.sport_id, m.season_id, m.stage_id, m.group_id, m.aggregate_id, m.round_id,
  m.state_id, m.name, m.starting_at, m.result_info, m.leg, m.details, m.length, m.placeholder, m.has_odds,
  m.has_premium_odds, m.starting_at_timestamp, {_STATUS_SQL} AS match_status, l.avg_match_length, v.total_matches
FROM latest m
LEFT JOIN (SELECT league_id, avg(length) AS avg_match_length FROM latest GROUP BY league_id) l ON m.league_id = l.league_id
LEFT JOIN (SELECT venue_id, count(*) AS total_matches FROM latest GROUP BY venue_id) v ON m.venue_id = v.venue_id"""

_MERGED_SQL = f"""{_CHECKED_SQL},
merged AS (
  SELECT CAST(id AS BIGINT) AS id, sport_id, league_id, season_id, stage_id, group_id, aggregate_id, round_id,
    state_id, venue_id, name, starting_at, result_info, leg, details, length, placeholder, has_odds,
    has_premium_odds, starting_at_timestamp FROM latest
  UNION ALL
  SELECT * FROM matches_current WHERE id NOT IN (SELECT id FROM latest))
"""

MERGE_UPSERT_SQL = f"WITH {_MERGED_SQL} SELECT * FROM merged"

DAILY_STATUS_HISTORY_SQL = f"""WITH {_CHECKED_SQL},
days AS (SELECT unnest(range(min(d), max(d) + 1)) AS day FROM (
  SELECT CAST(floor(starting_at_timestamp / 86400) AS BIGINT) AS d FROM accepted)),
best AS (
  SELECT days.day, a.id, arg_max(a.state_id, a.seq) AS state_id
  FROM days JOIN accepted a ON CAST(floor(a.starting_at_timestamp / 86400) AS BIGINT) <= days.day
  GROUP BY days.day, a.id),
state AS (
  SELECT days.day, CAST(c.id AS BIGINT) AS id, c.state_id FROM days, matches_current c
  WHERE c.id NOT IN (SELECT id FROM best b WHERE b.day = days.day)
  UNION ALL SELECT day, id, state_id FROM best)
SELECT CAST(DATE '1970-01-01' + CAST(day AS INTEGER) AS DATE) AS day, {_STATUS_SQL} AS match_status, count(*) AS matches
FROM state GROUP BY 1, 2"""

INGEST_ORDER_DRIFT_SQL = f"""WITH {_CHECKED_SQL},
picks AS (
  SELECT id, max(seq) AS arrival_seq, arg_max(seq, (starting_at_timestamp, seq)) AS ingest_seq
  FROM accepted GROUP BY id)
SELECT p.id, p.arrival_seq, p.ingest_seq,
  list_filter([
    CASE WHEN a.sport_id IS DISTINCT FROM t.sport_id THEN 'sport_id' END,
    CASE WHEN a.league_id IS DISTINCT FROM t.league_id THEN 'league_id' END,
    CASE WHEN a.season_id IS DISTINCT FROM t.season_id THEN 'season_id' END,
    CASE WHEN a.stage_id IS DISTINCT FROM t.stage_id THEN 'stage_id' END,
    CASE WHEN a.group_id IS DISTINCT FROM t.group_id THEN 'group_id' END,
    CASE WHEN a.aggregate_id IS DISTINCT FROM t.aggregate_id THEN 'aggregate_id' END,
    CASE WHEN a.round_id IS DISTINCT FROM t.round_id THEN 'round_id' END,
    CASE WHEN a.state_id IS DISTINCT FROM t.state_id THEN 'state_id' END,
    CASE WHEN a.venue_id IS DISTINCT FROM t.venue_id THEN 'venue_id' END,
    CASE WHEN a.name IS DISTINCT FROM t.name THEN 'name' END,
    CASE WHEN a.starting_at IS DISTINCT FROM t.starting_at THEN 'starting_at' END,
    CASE WHEN a.result_info IS DISTINCT FROM t.result_info THEN 'result_info' END,
    CASE WHEN a.leg IS DISTINCT FROM t.leg THEN 'leg' END,
    CASE WHEN a.details IS DISTINCT FROM t.details THEN 'details' END,
    CASE WHEN a.length IS DISTINCT FROM t.length THEN 'length' END,
    CASE WHEN a.placeholder IS DISTINCT FROM t.placeholder THEN 'placeholder' END,
    CASE WHEN a.has_odds IS DISTINCT FROM t.has_odds THEN 'has_odds' END,
    CASE WHEN a.has_premium_odds IS DISTINCT FROM t.has_premium_odds THEN 'has_premium_odds' END,
    CASE WHEN a.starting_at_timestamp IS DISTINCT FROM t.starting_at_timestamp THEN 'starting_at_timestamp' END
  ], lambda x: x IS NOT NULL) AS columns
FROM picks p
JOIN (SELECT DISTINCT * FROM accepted) a ON a.seq = p.arrival_seq
JOIN (SELECT DISTINCT * FROM accepted) t ON t.seq = p.ingest_seq
WHERE p.arrival_seq <> p.ingest_seq"""

MATCH_VERSION_HISTORY_SQL = f"""WITH {_CHECKED_SQL},
flagged AS (
  SELECT *, row_number() OVER w AS pos, count(*) OVER (PARTITION BY id) AS total,
    row_number() OVER w = 1 OR state IS DISTINCT FROM lag(state) OVER w AS starts
  FROM (SELECT *, row(sport_id, league_id, season_id, stage_id, group_id, aggregate_id, round_id, state_id, venue_id,
          name, starting_at, result_info, leg, details, length, placeholder, has_odds, has_premium_odds) AS state FROM accepted)
  WINDOW w AS (PARTITION BY id ORDER BY seq))
SELECT id, row_number() OVER v AS version, seq AS from_seq, lead(seq) OVER v AS to_seq,
  coalesce(lead(pos) OVER v, total + 1) - pos AS updates, * EXCLUDE (id, seq, state, pos, total, starts)
FROM flagged WHERE starts WINDOW v AS (PARTITION BY id ORDER BY seq)"""

BACKFILL_MISSING_PARENTS_SQL = f"""WITH {_CHECKED_SQL},
usable AS (
  SELECT DISTINCT * EXCLUDE (reasons), len(reasons) > 0 AS repaired FROM checked
  WHERE len(list_filter(reasons, lambda r: NOT starts_with(r, 'orphan:'))) = 0),
winners AS (
  SELECT * EXCLUDE (seq, rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC) AS rn FROM usable) WHERE rn = 1)
SELECT * FROM winners
UNION ALL SELECT *, false FROM matches_current WHERE id NOT IN (SELECT id FROM winners)"""
