"""Analytics, profiling and data-quality jobs over a source location.

Each job takes a Spark session and the folder holding the raw sources and
returns a lazy DataFrame built from the staging, journey and credit plans of
:mod:`touchcredit.plans.core`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import analytics as AN
from touchcredit.operators import attribution as A
from touchcredit.operators import journeys as J
from touchcredit.operators import performance as P
from touchcredit.operators import profiling as PR
from touchcredit.operators import quality as Q
from touchcredit.operators import reports as R
from touchcredit.operators import staging as S
from touchcredit.plans import core
from touchcredit.sources.readers import read_source
from touchcredit.sources.sinks import materialize, publish_table, table_root


# ---- data quality -------------------------------------------------------


def check_not_null(spark: SparkSession, source_dir: str, column: str = "session_id") -> DataFrame:
    """Raw touch rows whose ``column`` is NULL, all raw columns unchanged."""
    return Q.not_null(core.raw_events(spark, source_dir), column)


def check_unique_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """User ids occurring in more than one staged conversion, with their row count."""
    return Q.unique(core.staged_conversions(spark, source_dir), "user_id")


def check_accepted_channels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged channel values outside the accepted list, with their row count."""
    return Q.accepted_values(core.staged_events(spark, source_dir), "channel")


def check_conversion_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged conversions whose user id never appears among staged touches."""
    child = core.staged_conversions(spark, source_dir)
    orphans = Q.relationships(child, "user_id", core.staged_events(spark, source_dir), "user_id")
    return orphans.select("user_id", "conversion_timestamp", "order_value")


def check_source_freshness(spark: SparkSession, source_dir: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Staleness of the raw touch log at ``as_of``.

    Without ``as_of`` the reference time is the newest load time in the log,
    which asks how stale the touches already were when the last rows landed.
    """
    raw = core.raw_events(spark, source_dir)
    if as_of is None:
        return Q.freshness(raw, "event_timestamp", None, "raw_events", as_of_col="loaded_at")
    return Q.freshness(raw, "event_timestamp", F.lit(str(as_of)).cast("timestamp_ntz"), "raw_events")


def run_check_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sixteen declared checks on the staged relations and both marts."""
    spend = core.staged_spend(spark, source_dir)
    revenue = materialize(core.revenue(spark, source_dir))
    relations = {
        "stg_raw_events": core.staged_events(spark, source_dir),
        "stg_conversions": core.staged_conversions(spark, source_dir),
        "stg_ad_spend": spend,
        "mart_attributed_revenue": revenue,
        "mart_roas_by_channel": R.roas_report(revenue, spend),
    }
    return Q.run_checks(relations)


# ---- raw-data profiling -------------------------------------------------


def dedupe_raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """One current row per session id, the latest load winning; stored as ``raw_events_current``."""
    current = PR.dedupe_events(core.raw_events(spark, source_dir))
    return publish_table(current, table_root(spark, source_dir), "raw_events_current")


def duplicate_session_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session ids delivered more than once, with how many versions differ beyond load time."""
    return PR.duplicate_sessions(core.raw_events(spark, source_dir))


def quarantine_invalid_touches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw touches staging rejects with the first reason; stored as ``raw_events_quarantine``."""
    rejected = S.invalid_touches(core.raw_events(spark, source_dir))
    return publish_table(rejected, table_root(spark, source_dir), "raw_events_quarantine")


def conversion_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion rows staging drops or that carry suspicious values, one row per problem."""
    return PR.conversion_anomalies(read_source(spark, "conversions", source_dir))


def spend_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend lines staging drops or that carry incomplete values, one row per problem."""
    return PR.spend_anomalies(read_source(spark, "ad_spend", source_dir))


def touch_clock_outliers(spark: SparkSession, source_dir: str, earliest: str = "2023-01-01 00:00:00") -> DataFrame:
    """Touches timed before a plausible start or after the row was loaded."""
    return PR.clock_outliers(core.raw_events(spark, source_dir), earliest)


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """How late touches arrive relative to when they happened, per event day."""
    return PR.late_arrivals(core.raw_events(spark, source_dir))


def channel_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw channel spellings with their normalized value and acceptance."""
    return PR.channel_values(core.raw_events(spark, source_dir))


def campaign_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaign names with several raw spellings normalizing to one, in touches and spend."""
    return PR.campaign_variants(core.raw_events(spark, source_dir), read_source(spark, "ad_spend", source_dir))


def campaign_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel and campaign pairs in spend but not touches, or in paid touches but not spend."""
    return AN.coverage_gaps(core.staged_events(spark, source_dir), core.staged_spend(spark, source_dir))


# ---- user and journey analytics ------------------------------------------


def user_touch_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per user: touches, first and last channel, span and orders."""
    return AN.user_touch_summary(core.staged_events(spark, source_dir), core.staged_conversions(spark, source_dir))


def channel_overlap_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many buyers' paths include each pair of channels."""
    return AN.channel_overlap(core.journeys(spark, source_dir))


def first_last_channel_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers and order value by first-touch and last-touch channel."""
    return AN.first_last_matrix(core.journeys(spark, source_dir))


def journey_length_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers by number of touches on their path to purchase."""
    return AN.journey_length_histogram(core.journeys(spark, source_dir))


def time_to_conversion_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from first touch to order, by first-touch channel."""
    return AN.time_to_conversion(core.journeys(spark, source_dir))


def top_conversion_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty most common channel sequences among buyers."""
    return AN.conversion_paths(core.journeys(spark, source_dir), 20)


def conversion_rate_by_first_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of users who buy, by the channel of their first touch."""
    return AN.conversion_rate_by_first_channel(
        core.staged_events(spark, source_dir), core.staged_conversions(spark, source_dir)
    )


def channel_assist_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each channel assists a purchase versus closes it."""
    return AN.assist_ratio(core.journeys(spark, source_dir))


def device_conversion_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users, buyers and conversion rate per device type."""
    return AN.device_conversion_rate(core.staged_events(spark, source_dir), core.staged_conversions(spark, source_dir))


def landing_page_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Touches, users and buyers per landing page, query strings stripped."""
    return AN.landing_page_conversion(core.staged_events(spark, source_dir), core.staged_conversions(spark, source_dir))


def touch_heatmap_hour_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Touch volume by weekday and hour of day."""
    return AN.hour_weekday_heatmap(core.staged_events(spark, source_dir))


def top_users_by_touches(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hundred users with most staged touches."""
    return AN.top_users(core.staged_events(spark, source_dir), 100)


def unattributed_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders that receive no credit, with the reason."""
    return AN.unattributed_conversions(core.staged_conversions(spark, source_dir), core.staged_events(spark, source_dir))


def post_conversion_touches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers' touches after their order, per channel."""
    return AN.post_conversion_touches(core.touches_flagged(spark, source_dir), core.staged_conversions(spark, source_dir))


def cohort_conversion_by_start_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion and revenue of user cohorts by the week of their first touch."""
    return AN.cohort_conversion(core.staged_events(spark, source_dir), core.journeys(spark, source_dir))


def last_non_direct_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue to the last non-direct touch of each buyer."""
    return AN.last_non_direct(core.journeys(spark, source_dir))


def attribution_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much staged order value each model credits to touches."""
    return AN.attribution_coverage(core.credited(spark, source_dir), core.staged_conversions(spark, source_dir))


def model_share_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each channel's revenue and share of the total under every model."""
    return AN.model_share(core.credited(spark, source_dir))


def revenue_without_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel and campaign pairs earning revenue on days with no spend."""
    return AN.revenue_without_spend(core.report(spark, source_dir))


def spend_without_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel and campaign pairs with spend on days that earned no revenue."""
    return AN.spend_without_revenue(core.report(spark, source_dir))


# ---- return on ad spend over time ----------------------------------------


def channel_roas_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-period ROAS per channel under each model."""
    return P.channel_roas_summary(core.credited(spark, source_dir), core.staged_spend(spark, source_dir))


def campaign_monthly_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly linear revenue, spend and ROAS per channel and campaign."""
    model = [A.standard_model("linear")]
    return P.campaign_monthly(core.credited(spark, source_dir, model), core.staged_spend(spark, source_dir))


def campaign_ranking_by_roas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns ranked within each channel by whole-period linear ROAS."""
    model = [A.standard_model("linear")]
    return P.campaign_ranking(core.credited(spark, source_dir, model), core.staged_spend(spark, source_dir))


def weekly_roas_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Week-over-week change of linear ROAS per channel."""
    model = [A.standard_model("linear")]
    return P.weekly_roas_change(core.credited(spark, source_dir, model), core.staged_spend(spark, source_dir))


def rolling_7day_roas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seven-day rolling linear ROAS per channel and day."""
    model = [A.standard_model("linear")]
    return P.rolling_roas(core.credited(spark, source_dir, model), core.staged_spend(spark, source_dir), 7)


def daily_spend_running_total(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily and cumulative spend per channel and campaign."""
    return P.spend_running_total(core.staged_spend(spark, source_dir))


def daily_kpi_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Company-wide daily spend, revenue per model, buyers and blended ROAS."""
    models = A.standard_models()
    credited = core.credited(spark, source_dir, models)
    report = R.roas_report(A.revenue_by_key(credited, models), core.staged_spend(spark, source_dir))
    return P.daily_kpis(report, credited)
