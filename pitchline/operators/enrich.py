"""Enrichment of current matches: status label, league average length, venue match count.

The two statistics are computed in a single scan with grouping sets, stored once, and joined
back as broadcast sides when their row count is proven small (they hold one row per league and
per venue). The matches themselves are never shuffled, so a league or venue that holds a large
share of all matches costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.joins import bounded_broadcast
from pitchline.functions.status import match_status
from pitchline.session import materialize


def with_status(df: DataFrame) -> DataFrame:
    """Adds ``match_status`` from ``state_id``."""
    return df.withColumn("match_status", match_status("state_id"))


def league_avg_length(df: DataFrame) -> DataFrame:
    """Unrounded mean ``length`` per ``league_id`` (a null league forms its own row)."""
    return df.groupBy("league_id").agg(F.avg("length").alias("avg_match_length"))


def venue_match_count(df: DataFrame) -> DataFrame:
    """Number of rows per ``venue_id`` (a null venue forms its own row)."""
    return df.groupBy("venue_id").agg(F.count(F.lit(1)).alias("total_matches"))


def _stats(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """League means and venue counts from one scan of ``df``, stored once."""
    both = (
        df.select("league_id", "venue_id", "length")
        .groupingSets([["league_id"], ["venue_id"]], "league_id", "venue_id")
        .agg(
            F.avg("length").alias("avg_match_length"),
            F.count(F.lit(1)).alias("total_matches"),
            F.grouping_id().alias("__set"),
        )
    )
    stored = materialize(both)
    leagues = stored.where(F.col("__set") == 1).select("league_id", "avg_match_length")
    venues = stored.where(F.col("__set") == 2).select("venue_id", "total_matches")
    return leagues, venues


def _attach(df: DataFrame, stats: DataFrame, key: str) -> DataFrame:
    """Left join by ``key`` name (the key moves to the front); a null key matches nothing."""
    return df.join(bounded_broadcast(stats.where(F.col(key).isNotNull())), key, "left")


def join_league_avg(df: DataFrame) -> DataFrame:
    """``df`` with its league's ``avg_match_length``; ``league_id`` first."""
    return _attach(df, materialize(league_avg_length(df)), "league_id")


def join_venue_count(df: DataFrame) -> DataFrame:
    """``df`` with its venue's ``total_matches``; ``venue_id`` first."""
    return _attach(df, materialize(venue_match_count(df)), "venue_id")


def enrich_matches(df: DataFrame) -> DataFrame:
    """Every row of ``df`` with ``match_status``, ``avg_match_length`` and ``total_matches``.

    Columns start ``venue_id, league_id``, then the other input columns in order, then the three
    derived ones. A null league or venue gets a null statistic. Row count is unchanged.
    """
    leagues, venues = _stats(df)
    out = _attach(with_status(df), leagues, "league_id")
    out = _attach(out, venues, "venue_id")
    rest = [c for c in df.columns if c not in ("venue_id", "league_id")]
    return out.select("venue_id", "league_id", *rest, "match_status", "avg_match_length", "total_matches")
