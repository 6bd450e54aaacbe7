"""A model of match length learned from the current-state table.

Features are the match's status, its odds flags and its placeholder flag. A linear
regression is fit with Spark ML, its regularization chosen on a validation split of the training
rows, so training scales with the table and the model falls back to the mean when the features
carry no signal. Every match is scored; the held-out ones, chosen by a hash of their id,
measure it against the training mean. Per-league mean lengths are deliberately not a feature: computed on
the training rows they leak the validation rows' own labels into the model choice.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchline.functions.status import match_status

HOLDOUT_BUCKETS = 5  # one bucket in five of the ids is held out
REG_PARAMS = (0.1, 10.0, 1000.0)


def held_out() -> F.Column:
    """Whether a match is held out from training, by a hash of its id so reruns agree."""
    return F.pmod(F.xxhash64("id"), F.lit(HOLDOUT_BUCKETS)) == 0


def _features(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("length").isNotNull())
        .select(
            "id",
            held_out().alias("held_out"),
            F.col("length").cast("double").alias("length"),
            match_status("state_id").alias("status"),
            F.col("has_odds").cast("double").alias("has_odds"),
            F.col("has_premium_odds").cast("double").alias("has_premium_odds"),
            F.col("placeholder").cast("double").alias("placeholder"),
        )
    )


def match_length_predictions(current: DataFrame) -> DataFrame:
    """Every match with a length, scored: its length, the model's prediction, the baseline
    prediction (the training mean) and ``held_out``, true for the matches the model never saw,
    on which it is to be judged."""
    features = _features(current)
    train = features.where(~F.col("held_out"))
    overall = train.agg(F.avg("length")).first()[0] or 0.0
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="status", outputCol="status_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["status_index"], outputCols=["status_vec"]),
            VectorAssembler(
                inputCols=["status_vec", "has_odds", "has_premium_odds", "placeholder"],
                outputCol="features",
            ),
            LinearRegression(featuresCol="features", labelCol="length"),
        ]
    )
    regression = pipeline.getStages()[-1]
    search = TrainValidationSplit(
        estimator=pipeline,
        estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, list(REG_PARAMS)).build(),
        evaluator=RegressionEvaluator(labelCol="length", metricName="rmse"),
        trainRatio=0.75,
        seed=7,
    )
    model = search.fit(train).bestModel
    scored = model.transform(features)
    return scored.select(
        "id",
        "held_out",
        "length",
        F.col("prediction").alias("predicted_length"),
        F.lit(float(overall)).alias("baseline_length"),
    )
