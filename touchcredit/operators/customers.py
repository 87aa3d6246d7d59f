"""What users cost, when they buy, and how well earlier users' channels predict later users' orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.money import exact_sum
from touchcredit.functions.ordering import nulls_last_key, payload
from touchcredit.functions.weights import MODELS, elapsed_days
from touchcredit.operators.analytics import TOUCH_ORDER
from touchcredit.operators.attribution import cents_name
from touchcredit.sources.sinks import materialize

_KEY = ("event_date", "channel", "campaign")


def acquisition_cost(staged_events: DataFrame, staged_spend: DataFrame, staged_conversions: DataFrame) -> DataFrame:
    """Ad cost of every user with a touch, beside their orders.

    The spend of a day, channel and campaign is split equally over its touches. As in
    the spend-efficiency report a NULL key part matches nothing.
    """
    per_user = staged_events.groupBy("user_id", *_KEY).agg(F.count(F.lit(1)).alias("n"))
    spend = staged_spend.groupBy(F.col("spend_date").alias("event_date"), "channel", "campaign").agg(exact_sum(F.col("spend_usd")).alias("_spend"))
    shares = per_user.groupBy(*_KEY).agg(F.sum("n").alias("_n")).join(spend, list(_KEY)).select(*_KEY, (F.col("_spend") / F.col("_n")).alias("_share"))
    costs = per_user.join(shares, list(_KEY), "left").groupBy("user_id").agg(
        F.sum("n").alias("touches"), F.coalesce(F.sum(F.col("n") * F.col("_share")), F.lit(0.0)).alias("ad_cost")
    )
    orders = staged_conversions.groupBy("user_id").agg(F.count(F.lit(1)).alias("orders"), exact_sum(F.col("order_value")).alias("order_value"))
    return costs.join(orders, "user_id", "left").na.fill(0, ["orders", "order_value"])


def conversion_time_curve(staged_events: DataFrame, staged_conversions: DataFrame) -> DataFrame:
    """Share of users who have bought by each day after their first touch, per channel of that touch.

    Users who have not bought count only up to the end of the data (the product-limit
    estimate), so recent users do not lower the share.
    """
    first = F.min(nulls_last_key(TOUCH_ORDER, payload=["channel"])).alias("_first")
    users = staged_events.groupBy("user_id").agg(first, F.min("event_timestamp").alias("_start"), F.max("event_timestamp").alias("_last"))
    bought = staged_conversions.groupBy("user_id").agg(F.min("conversion_timestamp").alias("_bought"))
    last_order = staged_conversions.agg(F.max("conversion_timestamp")).first()[0]
    users = materialize(users.select("user_id", payload(F.col("_first"), "channel").alias("first_channel"), "_start", "_last"))
    last_touch = users.agg(F.max("_last")).first()[0]
    end = F.lit(max((t for t in (last_order, last_touch) if t), default=None)).cast("timestamp_ntz")
    followed = users.join(bought, "user_id", "left").where("_bought IS NULL OR _bought >= _start")
    leaving = followed.groupBy("first_channel", elapsed_days(F.col("_start"), F.coalesce("_bought", end)).alias("day")).agg(
        F.count(F.lit(1)).alias("_leave"), F.count("_bought").alias("bought")
    )
    by_day = Window.partitionBy("first_channel").orderBy("day")  # one row per day
    at_risk = F.sum("_leave").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    still = F.product(1 - F.col("bought") / F.col("at_risk")).over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    curve = leaving.withColumn("at_risk", at_risk).withColumn("share_bought", 1 - still)
    return curve.where("bought > 0").select("first_channel", "day", "at_risk", "bought", "share_bought")


def model_backtest(staged_events: DataFrame, credited: DataFrame) -> DataFrame:
    """How well each model's channel values, learned from earlier users, predict what a month's new users order.

    A channel's value is the credit its touches earned per touch. NULL is a channel of its own.
    """
    touches = staged_events.groupBy("user_id", F.col("channel").alias("_channel")).agg(F.count(F.lit(1)).alias("n"), F.min("event_date").alias("_from"))
    outcome = F.sum(F.when(F.col("touchpoint_position") == 1, F.col("order_value"))).alias("_outcome")
    credit = credited.groupBy("user_id", "channel").agg(outcome, *(F.sum(cents_name(m)).alias(m) for m in MODELS))
    same = (touches["user_id"] == credit["user_id"]) & F.col("_channel").eqNullSafe(F.col("channel"))
    cohorts = touches.groupBy("user_id").agg(F.trunc(F.min("_from"), "month").alias("cohort_month"))
    users = materialize(
        touches.join(credit, same, "left").select(touches["user_id"], "_channel", "n", "_outcome", *MODELS).join(cohorts, "user_id")
    )
    earliest = users.agg(F.min("cohort_month")).first()[0]

    # A channel has a row for every month whose users touch it, so a running sum gives all values that are asked for.
    earlier = Window.partitionBy("_channel").orderBy("cohort_month").rowsBetween(Window.unboundedPreceding, -1)
    learned = users.groupBy("cohort_month", "_channel").agg(F.sum("n").alias("n"), *(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MODELS))
    value = {m: F.coalesce(F.sum(m).over(earlier) / F.sum("n").over(earlier) / 100, F.lit(0.0)).alias(f"_value_{m}") for m in MODELS}
    values = learned.select(F.col("cohort_month").alias("_month"), F.col("_channel").alias("_named"), *value.values())
    asked = (F.col("cohort_month") == F.col("_month")) & F.col("_channel").eqNullSafe(F.col("_named"))
    predicted = users.join(values, asked).groupBy("cohort_month", "user_id").agg(
        F.coalesce(F.sum("_outcome"), F.lit(0.0)).alias("_actual"), *(F.sum(F.col("n") * F.col(f"_value_{m}")).alias(m) for m in MODELS)
    )
    models = F.array(*(F.struct(F.lit(m).alias("model"), F.col(m).alias("_predicted")) for m in MODELS))
    stacked = predicted.where(F.col("cohort_month") > F.lit(earliest)).select("cohort_month", "_actual", F.inline(models))
    varies = (F.min("_actual") < F.max("_actual")) & (F.min("_predicted") < F.max("_predicted"))
    # An aggregate is computed even where ``when`` does not ask for it, and ``corr`` fails on values that are all equal.
    correlation = F.try_divide(F.covar_pop("_predicted", "_actual"), F.sqrt(F.var_pop("_predicted") * F.var_pop("_actual")))
    return stacked.groupBy("cohort_month", "model").agg(
        F.count(F.lit(1)).alias("users"),
        exact_sum(F.col("_predicted"), digits=15).alias("predicted_revenue"),
        F.sum("_actual").alias("actual_revenue"),
        F.when(varies, correlation).alias("correlation"),
    )
