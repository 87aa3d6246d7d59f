"""Per-order journeys, approximate counts and data-driven attribution jobs."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import analytics as AN
from touchcredit.operators import datadriven as DD
from touchcredit.operators import journeys as J
from touchcredit.operators import learning as L
from touchcredit.plans import core
from touchcredit.sources.sinks import materialize, publish_table, table_root

# Size of the distinct-count sketches (log2 of HLL buckets): about 0.4% standard
# error on large groups; small groups stay in the sketch's exact list mode.
SKETCH_LG_K = 16
# Accuracy parameter of the quantile sketch (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def distinct_estimate(col: str) -> Column:
    """Distinct count from a mergeable HyperLogLog sketch (partial sketches merge across tasks)."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)).cast("double")


def journeys_per_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """One journey per order, so repeat buyers' orders each get their own path."""
    return J.order_journeys(core.staged_events(spark, source_dir), core.staged_conversions(spark, source_dir))


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct users with a touch per day (HyperLogLog sketch)."""
    return core.staged_events(spark, source_dir).groupBy("event_date").agg(
        distinct_estimate("user_id").alias("approx_users")
    )


def approx_distinct_buyers_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buyers touched per day and channel over the journeys."""
    return core.journeys(spark, source_dir).groupBy("event_date", "channel").agg(
        distinct_estimate("user_id").alias("approx_buyers")
    )


def approx_order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of order value per first-touch channel."""
    q = F.percentile_approx("order_value", [0.25, 0.5, 0.75, 0.9], QUANTILE_ACCURACY)
    return (
        core.journeys(spark, source_dir)
        .where(F.col("touchpoint_position") == 1)
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("buyers"), q.alias("_q"))
        .select(
            "channel",
            "buyers",
            *[F.col("_q").getItem(i).alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
        )
    )


def markov_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel credit from Markov-chain removal effects over converting and other paths."""
    return DD.markov_attribution(spark, core.journeys(spark, source_dir), core.staged_events(spark, source_dir))


def shapley_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel credit as exact Shapley values over buyers' channel sets."""
    return DD.shapley_attribution(core.journeys(spark, source_dir))


def learned_channel_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel credit learned by a logistic model of buying on per-channel touch counts."""
    events, conversions = core.staged_events(spark, source_dir), core.staged_conversions(spark, source_dir)
    sliced = J.journeys_with_totals(events, conversions)
    return L.learned_channel_credit(spark, events, conversions, sliced)


def conversion_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a buying-propensity model on 80% of users and score every user.

    The fitted model is stored under ``propensity_model`` and the held-out ROC
    AUC as the table ``propensity_model_metrics`` in the shared folder.
    """
    # Fitting, scoring and the metric all read the features, one row per user.
    features = materialize(L.user_features(core.staged_events(spark, source_dir), core.staged_conversions(spark, source_dir)))
    model, scored, auc = L.fit_propensity(features)
    root = table_root(spark, source_dir)
    model_path = write_model(model, f"{root}/propensity_model")
    metrics = spark.createDataFrame([(model_path, auc)], "model_path string, held_out_auc double")
    publish_table(metrics, root, "propensity_model_metrics")
    return scored


def write_model(model, path: str) -> str:
    """Save an MLlib model as a new version folder under ``path``; return its location."""
    version = f"{path}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}"
    model.write().save(version)
    return version


def funnel_stage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users and buyers per funnel stage (from the landing path) and channel."""
    return AN.funnel_report(core.staged_events(spark, source_dir), core.staged_conversions(spark, source_dir))
