"""Learned models over user touch histories (Spark MLlib).

Features are per-user aggregates of staged touches, built with one
aggregate keyed by user; training and scoring run in MLlib, distributed over
users. Only the fitted coefficients (one per feature) reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.operators.parts import key_totals
from touchcredit.sources.schemas import ACCEPTED_CHANNELS

DEVICES: tuple[str, ...] = ("mobile", "desktop", "tablet")


def training_split(user_id: Column, percent: int = 80) -> Column:
    """Deterministic ``percent``-per-cent training flag from a hash of the user id."""
    return F.pmod(F.xxhash64(user_id), F.lit(100)) < percent


def _channel_feature(c: str) -> str:
    return f"ch_{c}"


def user_features(staged_events: DataFrame, staged_conversions: DataFrame) -> DataFrame:
    """One row per user with staged touches: label and features from pre-purchase touches.

    For buyers only touches at or before their earliest staged order are
    used; for everyone else all touches. No conversion column is a feature.
    """
    first_order = staged_conversions.groupBy("user_id").agg(F.min("conversion_timestamp").alias("_first_order"))
    touches = staged_events.join(first_order, "user_id", "left")
    before = touches.where(
        F.col("_first_order").isNull() | (F.col("event_timestamp") <= F.col("_first_order"))
    )
    day_us = 86_400.0 * 1_000_000
    aggs = [
        F.count(F.lit(1)).cast("double").alias("touches"),
        F.count_distinct("channel").cast("double").alias("distinct_channels"),
        F.count_distinct("event_date").cast("double").alias("active_days"),
        F.count_distinct("page_visited").cast("double").alias("distinct_pages"),
        (F.timestamp_diff("MICROSECOND", F.min("event_timestamp"), F.max("event_timestamp")) / day_us).alias(
            "span_days"
        ),
        F.avg(F.greatest(F.col("session_duration_seconds"), F.lit(0))).alias("avg_duration"),
    ]
    aggs += [F.count_if(F.col("channel") == c).cast("double").alias(_channel_feature(c)) for c in ACCEPTED_CHANNELS]
    aggs += [F.count_if(F.col("device") == d).cast("double").alias(f"dev_{d}") for d in DEVICES]
    features = before.groupBy("user_id").agg(*aggs)
    users = staged_events.select("user_id").distinct()
    labelled = users.join(features, "user_id", "left").join(
        first_order.select("user_id", F.lit(True).alias("_buyer")), "user_id", "left"
    )
    feature_cols = [c for c in features.columns if c != "user_id"]
    filled = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in feature_cols}
    filled.update({c: F.log1p(filled[c]) for c in ["touches", "distinct_pages", "active_days"]})
    return labelled.withColumns(filled).select(
        "user_id",
        F.col("_buyer").isNotNull().alias("label"),
        *feature_cols,
    )


def feature_columns(df: DataFrame) -> list[str]:
    """The model input columns of a feature table (everything but id, label and split)."""
    return [c for c in df.columns if c not in ("user_id", "label", "in_training")]


def fit_propensity(features: DataFrame) -> tuple[PipelineModel, DataFrame, float]:
    """Fit a logistic model on the training users; score all; held-out ROC AUC.

    Returns (model, scored users with ``user_id, label, in_training, score``, AUC).
    """
    data = features.withColumn("in_training", training_split(F.col("user_id"))).withColumn(
        "_label", F.col("label").cast("double")
    )
    assembler = VectorAssembler(inputCols=feature_columns(features), outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50, regParam=0.001, standardization=True)
    model = Pipeline(stages=[assembler, lr]).fit(data.where(F.col("in_training")))
    scored = model.transform(data).withColumn("score", vector_to_array("probability").getItem(1))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="_label", metricName="areaUnderROC")
    auc = float(evaluator.evaluate(scored.where(~F.col("in_training"))))
    return model, scored.select("user_id", "label", "in_training", "score"), auc


LEARNED_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("coefficient", T.DoubleType()),
        T.StructField("touch_weight", T.DoubleType()),
    ]
)


def learned_channel_credit(
    spark: SparkSession, staged_events: DataFrame, staged_conversions: DataFrame, sliced_journeys: DataFrame
) -> DataFrame:
    """Channel credit learned from converting and non-converting users.

    A logistic model of buying on the logarithm of per-channel touch counts, so
    that no single very active user decides it, gives each channel a coefficient; a touch of channel ``c`` then weighs ``exp(max(beta_c, 0))``
    (channels that lower the odds weigh 1, like an uninformative touch). Each
    buyer's order is split over their journey touches in proportion to those
    weights, and the splits are summed per channel.
    """
    features = user_features(staged_events, staged_conversions).select(
        "user_id", "label", *[F.log1p(_channel_feature(c)).alias(_channel_feature(c)) for c in ACCEPTED_CHANNELS]
    )
    data = features.withColumn("_label", F.col("label").cast("double"))
    assembler = VectorAssembler(inputCols=[_channel_feature(c) for c in ACCEPTED_CHANNELS], outputCol="_features")
    lr = LogisticRegression(featuresCol="_features", labelCol="_label", maxIter=50, regParam=0.01)
    model = lr.fit(assembler.transform(data))
    coefficients = [float(x) for x in model.coefficients.toArray()]
    weights = spark.createDataFrame(
        [(c, b, math.exp(max(b, 0.0))) for c, b in zip(ACCEPTED_CHANNELS, coefficients)], LEARNED_SCHEMA
    )
    touches = sliced_journeys.join(F.broadcast(weights), "channel", "left").withColumn(
        "_w", F.coalesce(F.col("touch_weight"), F.lit(1.0))
    )
    shares = key_totals(touches, "user_id", {"_total": F.sum("_w")}).withColumn(
        "_share", F.col("_w") / F.col("_total")
    )
    credit = shares.groupBy("channel").agg(
        F.sum("_share").alias("attributed_conversions_raw"),
        F.sum(F.col("_share") * F.col("order_value")).alias("attributed_revenue"),
    )
    return credit.join(F.broadcast(weights), "channel", "left").select(
        "channel",
        "coefficient",
        F.coalesce(F.col("touch_weight"), F.lit(1.0)).alias("touch_weight"),
        F.col("attributed_conversions_raw").alias("attributed_conversions"),
        "attributed_revenue",
    )
