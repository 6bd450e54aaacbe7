"""The length model against its baseline on held-out matches, and plan properties of the
main jobs: column pruning, broadcast joins without shuffling the matches."""

from pyspark.sql import functions as F

from pitchline.jobs import current, updates
from pitchline.plans import inspect


def test_model_beats_the_mean_on_held_out_matches(spark, sf_small):
    scored = current.match_length_model(spark, sf_small)
    assert scored.count() == spark.read.parquet(f"{sf_small}/matches_current.parquet").where("length IS NOT NULL").count()
    errors = scored.where("held_out").agg(
        F.avg((F.col("predicted_length") - F.col("length")) ** 2).alias("model"),
        F.avg((F.col("baseline_length") - F.col("length")) ** 2).alias("baseline"),
        F.count(F.lit(1)).alias("rows"),
    ).first()
    assert errors["rows"] > 0
    assert errors["model"] <= errors["baseline"] * 1.001


def test_projection_reads_only_needed_columns(spark, sf_small):
    schemas = inspect.read_schemas(current.match_status(spark, sf_small))
    assert schemas and all(set(s[len("struct<"):-1].split(",")) == {"id:bigint", "state_id:int"} for s in schemas)


def test_lookup_filter_is_pushed_to_the_scan(spark, sf_small):
    filters = " ".join(inspect.pushed_filters(current.league_season_lookup(spark, sf_small)))
    assert "league_id" in filters and "season_id" in filters


def test_enrichment_does_not_shuffle_the_matches(spark, sf_small):
    tree = inspect.physical_plan(current.enrich_matches(spark, sf_small)).split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") == 2
    assert inspect.shuffle_count(current.enrich_matches(spark, sf_small)) == 0


def test_validation_joins_parents_by_broadcast(spark, sf_small):
    tree = inspect.physical_plan(updates.validate_updates(spark, sf_small)).split("\n\n")[0]
    assert tree.count("BroadcastHashJoin") >= 7
    assert "SortMergeJoin" not in tree and "ShuffledHashJoin" not in tree
