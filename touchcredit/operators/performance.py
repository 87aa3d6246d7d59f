"""Return on ad spend over time and at coarser grains.

Revenue comes from per-touch credit (whole cents) and spend from staged
spend lines (exact decimal sums). Both sides are aggregated to the target
grain before they meet, so the join is between two small tables. Buyers are
recounted at each grain from the credit rows, never summed from finer
grains. Running and rolling figures are windows over one series (a channel
or a channel and campaign) of the small aggregated table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.money import from_cents, ratio_money
from touchcredit.functions.weights import MODELS


def _decimal_sum(c: str) -> Column:
    return F.sum(F.col(c).cast("decimal(38,6)"))


def _outer(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys`` with NULL equal to NULL; keys taken from whichever side exists."""
    l_, r_ = left.alias("l"), right.alias("r")
    cond = None
    for k in keys:
        part = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = part if cond is None else cond & part
    left_only = [c for c in left.columns if c not in keys]
    right_only = [c for c in right.columns if c not in keys]
    present = F.col("l._present").isNotNull()
    joined = l_.join(r_, cond, "full")
    return joined.select(
        *[F.when(present, F.col(f"l.{k}")).otherwise(F.col(f"r.{k}")).alias(k) for k in keys],
        *[F.col(f"l.{c}") for c in left_only],
        *[F.col(f"r.{c}") for c in right_only if c != "_present"],
    )


def _revenue(credited: DataFrame, by: Sequence[Column], models: Sequence[str], users: bool = True) -> DataFrame:
    aggs = [F.sum(f"_cents_{m}").alias(f"_c_{m}") for m in models]
    if users:
        aggs.append(F.count_distinct("user_id").alias("converted_users"))
    return credited.groupBy(*by).agg(*aggs, F.lit(True).alias("_present"))


def _spend(staged_spend: DataFrame, by: Sequence[Column], impressions: bool = False) -> DataFrame:
    aggs = [_decimal_sum("spend_usd").alias("_spend")]
    if impressions:
        aggs.append(F.sum("impressions").cast("bigint").alias("_imps"))
    return staged_spend.groupBy(*by).agg(*aggs)


def channel_roas_summary(credited: DataFrame, staged_spend: DataFrame) -> DataFrame:
    """Whole-period ROAS per channel under every model, buyers recounted per channel."""
    rev = _revenue(credited, [F.col("channel")], MODELS)
    spend = _spend(staged_spend, [F.col("channel")], impressions=True)
    j = _outer(rev, spend, ["channel"])
    total = F.coalesce(F.col("_spend"), F.lit(0)).cast("double")
    out = j.select(
        "channel",
        F.coalesce("converted_users", F.lit(0)).cast("bigint").alias("converted_users"),
        total.alias("total_spend"),
        F.coalesce("_imps", F.lit(0)).cast("bigint").alias("total_impressions"),
        *[from_cents(F.coalesce(f"_c_{m}", F.lit(0))).alias(f"revenue_{m}") for m in MODELS],
    )
    return out.select(
        "*",
        *[ratio_money(F.col(f"revenue_{m}"), F.col("total_spend")).alias(f"roas_{m}") for m in MODELS],
        ratio_money(F.col("total_spend"), F.col("converted_users")).alias("cpa_linear"),
    )


def campaign_monthly(credited: DataFrame, staged_spend: DataFrame) -> DataFrame:
    """Monthly linear revenue, spend and ROAS per channel and campaign."""
    month_t = F.trunc("event_date", "month").alias("month")
    month_s = F.trunc("spend_date", "month").alias("month")
    rev = _revenue(credited, [month_t, F.col("channel"), F.col("campaign")], ["linear"])
    spend = _spend(staged_spend.where(F.col("spend_date").isNotNull()), [month_s, F.col("channel"), F.col("campaign")])
    j = _outer(rev, spend, ["month", "channel", "campaign"])
    revenue = from_cents(F.coalesce("_c_linear", F.lit(0)))
    total = F.coalesce(F.col("_spend"), F.lit(0)).cast("double")
    return j.select(
        "month",
        "channel",
        "campaign",
        F.col("converted_users").cast("bigint").alias("converted_users"),
        revenue.alias("revenue_linear"),
        total.alias("total_spend"),
        ratio_money(revenue, total).alias("roas_linear"),
    )


def campaign_ranking(credited: DataFrame, staged_spend: DataFrame) -> DataFrame:
    """Campaigns ranked within their channel by whole-period linear ROAS (1, 1, 3 on ties)."""
    rev = _revenue(credited, [F.col("channel"), F.col("campaign")], ["linear"], users=False)
    spend = _spend(staged_spend, [F.col("channel"), F.col("campaign")])
    j = _outer(rev, spend, ["channel", "campaign"]).where(F.col("_spend") > 0)
    ranked = j.select(
        "channel",
        "campaign",
        from_cents(F.coalesce("_c_linear", F.lit(0))).alias("revenue_linear"),
        F.col("_spend").cast("double").alias("total_spend"),
    ).withColumn("roas_linear", ratio_money(F.col("revenue_linear"), F.col("total_spend")))
    rank = F.rank().over(Window.partitionBy("channel").orderBy(F.col("roas_linear").desc()))
    return ranked.withColumn("roas_rank", rank.cast("int"))


def weekly_roas_change(credited: DataFrame, staged_spend: DataFrame) -> DataFrame:
    """Linear ROAS per channel and week (Monday start) with the change from the week before."""
    week_t = F.trunc("event_date", "week").alias("week_start")
    week_s = F.trunc("spend_date", "week").alias("week_start")
    rev = _revenue(credited, [F.col("channel"), week_t], ["linear"], users=False)
    spend = _spend(staged_spend.where(F.col("spend_date").isNotNull()), [F.col("channel"), week_s])
    j = _outer(rev, spend, ["channel", "week_start"])
    weekly = j.select(
        "channel",
        "week_start",
        from_cents(F.coalesce("_c_linear", F.lit(0))).alias("revenue_linear"),
        F.coalesce(F.col("_spend"), F.lit(0)).cast("double").alias("total_spend"),
    ).withColumn("roas_linear", ratio_money(F.col("revenue_linear"), F.col("total_spend")))
    prev = weekly.select(
        F.col("channel").alias("_pc"),
        F.date_add("week_start", 7).alias("_pw"),
        F.col("roas_linear").alias("prev_roas_linear"),
    )
    cond = F.col("channel").eqNullSafe(F.col("_pc")) & (F.col("week_start") == F.col("_pw"))
    return weekly.join(prev, cond, "left").select(
        "channel",
        "week_start",
        "revenue_linear",
        "total_spend",
        "roas_linear",
        "prev_roas_linear",
        (F.col("roas_linear") - F.col("prev_roas_linear")).alias("roas_change"),
    )


def rolling_roas(credited: DataFrame, staged_spend: DataFrame, days: int = 7) -> DataFrame:
    """Rolling ``days``-day linear ROAS per channel, on days with revenue or spend."""
    rev = _revenue(credited, [F.col("channel"), F.col("event_date").alias("day")], ["linear"], users=False)
    spend = _spend(staged_spend.where(F.col("spend_date").isNotNull()), [F.col("channel"), F.col("spend_date").alias("day")])
    daily = _outer(rev, spend, ["channel", "day"]).select(
        "channel",
        "day",
        F.coalesce("_c_linear", F.lit(0)).alias("_c"),
        F.coalesce("_spend", F.lit(0).cast("decimal(38,6)")).alias("_s"),
    )
    day_no = F.datediff("day", F.lit("1970-01-01").cast("date"))
    frame = Window.partitionBy("channel").orderBy(day_no).rangeBetween(-(days - 1), 0)
    revenue = from_cents(F.sum("_c").over(frame))
    spend_7d = F.sum("_s").over(frame).cast("double")
    return daily.select(
        "channel",
        "day",
        revenue.alias("revenue_7d"),
        spend_7d.alias("spend_7d"),
    ).withColumn("roas_7d", ratio_money(F.col("revenue_7d"), F.col("spend_7d")))


def spend_running_total(staged_spend: DataFrame) -> DataFrame:
    """Daily and cumulative spend per channel and campaign series."""
    daily = staged_spend.where(F.col("spend_date").isNotNull()).groupBy("channel", "campaign", "spend_date").agg(
        _decimal_sum("spend_usd").alias("_d")
    )
    series = Window.partitionBy("channel", "campaign").orderBy("spend_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.select(
        "channel",
        "campaign",
        "spend_date",
        F.col("_d").cast("double").alias("daily_spend"),
        F.sum("_d").over(series).cast("double").alias("cumulative_spend"),
    )


def spend_pacing(staged_spend: DataFrame) -> DataFrame:
    """Spend of the month to date per series and day, and the month's total if it goes on like that."""
    day = F.col("spend_date")
    daily = staged_spend.where(day.isNotNull()).groupBy("channel", "campaign", "spend_date").agg(_decimal_sum("spend_usd").alias("_d"))
    month = Window.partitionBy("channel", "campaign", F.trunc("spend_date", "month")).orderBy("spend_date")
    so_far = F.sum("_d").over(month.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("double")
    return daily.select("channel", "campaign", "spend_date", so_far.alias("month_to_date_spend")).withColumn(
        "projected_month_spend", F.col("month_to_date_spend") / F.day(day) * F.day(F.last_day(day))
    )


def daily_kpis(report: DataFrame, credited: DataFrame) -> DataFrame:
    """Company-wide daily spend, impressions, revenue per model, buyers and blended ROAS."""
    per_day = report.groupBy("report_date").agg(
        _decimal_sum("total_spend").alias("_spend"),
        F.sum("total_impressions").cast("bigint").alias("total_impressions"),
        *[_decimal_sum(f"revenue_{m}").alias(f"_r_{m}") for m in MODELS],
    )
    users = credited.groupBy(F.col("event_date").alias("_d")).agg(F.count_distinct("user_id").alias("_u"))
    j = per_day.join(users, F.col("report_date").eqNullSafe(F.col("_d")), "left")
    return j.select(
        "report_date",
        F.col("_spend").cast("double").alias("total_spend"),
        "total_impressions",
        *[F.col(f"_r_{m}").cast("double").alias(f"revenue_{m}") for m in MODELS],
        F.coalesce("_u", F.lit(0)).cast("bigint").alias("converted_users"),
    ).withColumn("roas_linear", ratio_money(F.col("revenue_linear"), F.col("total_spend")))
