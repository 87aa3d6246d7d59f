"""Totals at every level a dashboard can show, and how certain a channel's total is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.money import from_cents
from touchcredit.functions.weights import MODELS
from touchcredit.operators.attribution import cents_name
from touchcredit.operators.reports import kpi_columns
from touchcredit.sources.sinks import materialize

LEVEL: tuple[str, ...] = ("period", "period_start", "detail", "channel", "campaign")


def _levels(date: str) -> Column:
    """One struct per period and detail that a row of (date, channel, campaign) belongs to."""
    starts = {"day": F.col(date), **{p: F.trunc(date, p) for p in ("week", "month")}, "all": F.lit(None).cast("date")}
    none = F.lit(None).cast("string")
    details = {"total": (none, none), "channel": (F.col("channel"), none), "campaign": (F.col("channel"), F.col("campaign"))}
    return F.array(
        *(
            F.struct(*(c.alias(name) for name, c in zip(LEVEL, (F.lit(period), start, F.lit(detail), *parts))))
            for period, start in starts.items()
            for detail, parts in details.items()
        )
    )


def _at_levels(rows: DataFrame, date: str) -> DataFrame:
    kept = [c for c in rows.columns if c not in (date, "channel", "campaign")]
    placed = rows.select(*kept, F.explode(_levels(date)).alias("_level")).select(*kept, "_level.*")
    return placed.where("period = 'all' OR period_start IS NOT NULL")


def dashboard_rollups(credited: DataFrame, staged_spend: DataFrame) -> DataFrame:
    """Buyers, revenue, spend and ratios per period (day, week, month, all) and detail (total, channel, campaign).

    Touches are first reduced to one row per buyer, day, channel and campaign. At each
    level a buyer's rows become one before buyers are counted, so the counts are exact.
    """
    cents = [cents_name(m) for m in MODELS]
    per_day = credited.groupBy("user_id", "event_date", "channel", "campaign").agg(*(F.sum(c).alias(c) for c in cents))
    per_buyer = _at_levels(per_day, "event_date").groupBy(*LEVEL, "user_id").agg(*(F.sum(c).alias(c) for c in cents))
    revenue = per_buyer.groupBy(*LEVEL).agg(F.count(F.lit(1)).alias("converted_users"), *(F.sum(c).alias(c) for c in cents))
    lines = staged_spend.groupBy("spend_date", "channel", "campaign").agg(
        F.sum(F.col("spend_usd").cast("decimal(38,6)")).alias("total_spend"), F.sum("impressions").alias("total_impressions")
    )
    names = ("converted_users", *cents, "total_spend", "total_impressions")
    both = revenue.unionByName(_at_levels(lines, "spend_date"), allowMissingColumns=True).groupBy(*LEVEL)
    totals = both.agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names)).select(
        *LEVEL,
        "converted_users",
        F.col("total_spend").cast("double").alias("total_spend"),
        "total_impressions",
        *(from_cents(F.col(cents_name(m))).alias(f"revenue_{m}") for m in MODELS),
    )
    return totals.withColumns(kpi_columns())


def revenue_uncertainty(credited: DataFrame) -> DataFrame:
    """Revenue per model and channel with its standard error over buyers.

    The error is the standard deviation of the revenue if as many buyers were drawn at
    random from these, with replacement; buyers without a touch in the channel count as
    0. Sums and sums of squares are whole numbers of cents, so nothing cancels out.
    """
    per_buyer = materialize(credited.groupBy("user_id", "channel").agg(*(F.sum(cents_name(m)).alias(m) for m in MODELS)))
    n = per_buyer.agg(F.count_distinct("user_id")).first()[0]
    models = F.array(*(F.struct(F.lit(m).alias("model"), F.col(m).cast("decimal(19,0)").alias("x")) for m in MODELS))
    sums = per_buyer.select("channel", F.inline(models)).groupBy("model", "channel").agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("x").cast("decimal(19,0)").alias("_sum"), F.sum(F.col("x") * F.col("x")).alias("_squares")
    )
    spread = F.expr(f"CAST(CAST({n} AS DECIMAL(19,0)) * _squares - _sum * _sum AS DOUBLE)") / float(max(n, 1))
    return sums.select("model", "channel", "buyers", from_cents(F.col("_sum")).alias("revenue"), (F.sqrt(spread) / 100.0).alias("standard_error"))
