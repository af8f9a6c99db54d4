"""Failure propensity: the chance that a transfer fails, learned from its lane, speed and amount.

A logistic regression (Spark ML, trained with distributed tree aggregation) on
hashed corridor, payout method and speed label plus the log amount. Hashing
keeps the feature vector at a fixed size however many distinct (or junk)
labels the data holds, so neither the model nor the broadcast coefficients
grow with the data. Lanes are
then ranked by their mean predicted failure chance, which flags lanes drifting
towards failure before many failures have been observed.

Rows are split for training and evaluation by a hash of the transfer id, so the
split is the same on every run and needs no sampling.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATEGORIES = ("corridor", "payout_method", "delivery_speed_label")
HOLDOUT_BUCKETS = 5  # one bucket in five is held out for evaluation
HASHED_FEATURES = 1 << 14  # size of the hashed feature vector


def model_input(facts: DataFrame) -> DataFrame:
    """Features and label of every fact row: categories, log amount, amount flag, failed as 0/1."""
    amount = F.when(F.col("amount_is_valid"), F.log1p(F.col("amount_usd"))).otherwise(F.lit(0.0))
    bucket = F.pmod(F.xxhash64("transaction_id"), F.lit(HOLDOUT_BUCKETS))
    return facts.select(
        "transaction_id",
        *CATEGORIES,
        amount.alias("log_amount"),
        F.col("amount_is_valid").cast("double").alias("has_amount"),
        F.col("is_failed").cast("double").alias("label"),
        (bucket == 0).alias("held_out"),
    )


def failure_pipeline(reg: float = 0.01, iterations: int = 50, features: int = HASHED_FEATURES) -> Pipeline:
    """Feature hashing of the categories and the amount, then the logistic regression."""
    hasher = FeatureHasher(
        inputCols=[*CATEGORIES, "log_amount", "has_amount"],
        categoricalCols=list(CATEGORIES),
        outputCol="features",
        numFeatures=features,
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=iterations)
    return Pipeline(stages=[hasher, model])


def fit_failure_model(facts: DataFrame, model_path: str) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training rows, save the model to ``model_path`` and load it back for scoring.

    The loaded model carries no training summary (which would tie the model
    shipped to every task to the driver's session); it is also the artefact a
    scoring job would read. Returns the model and the prepared rows (all of them).
    """
    rows = model_input(facts)
    failure_pipeline().fit(rows.where(~F.col("held_out"))).write().overwrite().save(model_path)
    return PipelineModel.load(model_path), rows


def holdout_auc(model: PipelineModel, rows: DataFrame) -> float:
    """Area under the ROC curve on the held-out rows."""
    scored = model.transform(rows.where(F.col("held_out")))
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    return evaluator.evaluate(scored)


def lane_failure_propensity(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Per lane: transfers, observed failure share and mean predicted failure chance, ranked."""
    scored = model.transform(rows).withColumn("p_fail", vector_to_array(F.col("probability"))[1])
    lanes = scored.groupBy("corridor", "payout_method").agg(
        F.count(F.lit(1)).alias("transfers"),
        (F.avg("label") * F.lit(100.0)).alias("observed_failure_pct"),
        (F.avg("p_fail") * F.lit(100.0)).alias("predicted_failure_pct"),
    )
    return lanes.orderBy(F.desc("predicted_failure_pct"), "corridor", "payout_method")
