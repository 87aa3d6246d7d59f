"""Jobs for planning and steering: sequences, restated months, uncertainty, dashboard totals, budgets and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.functions.text import normalized
from touchcredit.operators import customers as C
from touchcredit.operators import performance as P
from touchcredit.operators import restatement as RS
from touchcredit.operators import rollups as RU
from touchcredit.operators import sequences as SQ
from touchcredit.operators import staging as S
from touchcredit.plans import core
from touchcredit.sources.sinks import publish_table, table_root


def frequent_channel_sequences(spark: SparkSession, source_dir: str, min_percent: int = 1) -> DataFrame:
    """Sequences of two or three channels in many buyers' paths, and how much rarer they are among other users."""
    return SQ.frequent_sequences(core.touches_flagged(spark, source_dir), min_percent)


def month_close_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each month's linear revenue has moved since the month closed, per channel."""
    touches = S.require_columns(core.raw_events(spark, source_dir)).withColumn("channel", normalized("channel"))
    slim = touches.select("user_id", "event_timestamp", "loaded_at", "channel")
    return RS.month_close_restatement(slim, core.staged_conversions(spark, source_dir))


def channel_revenue_uncertainty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each channel's revenue under each model with its standard error over buyers."""
    return RU.revenue_uncertainty(core.credited(spark, source_dir))


def dashboard_rollups(spark: SparkSession, source_dir: str) -> DataFrame:
    """All totals by period, channel and campaign, stored as the table ``dashboard_rollups``."""
    totals = RU.dashboard_rollups(core.credited(spark, source_dir), core.staged_spend(spark, source_dir))
    return publish_table(totals, table_root(spark, source_dir), "dashboard_rollups")


def spend_pacing_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-to-date and projected month-end spend per channel and campaign, as of every day with spend."""
    return P.spend_pacing(core.staged_spend(spark, source_dir))


def user_acquisition_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each user cost in ad spend, buyers or not, beside what they ordered."""
    return C.acquisition_cost(core.staged_events(spark, source_dir), core.staged_spend(spark, source_dir), core.staged_conversions(spark, source_dir))


def conversion_time_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of users who have bought by each day after their first touch, per first channel."""
    return C.conversion_time_curve(core.staged_events(spark, source_dir), core.staged_conversions(spark, source_dir))


def attribution_model_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well each model's channel values predict the orders of each later month's new users."""
    return C.model_backtest(core.staged_events(spark, source_dir), core.credited(spark, source_dir))
