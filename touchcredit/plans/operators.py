"""Each building block of the attribution workload as a job over the source tables.

The end-to-end jobs in :mod:`touchcredit.plans.core` chain these steps; here
each step is exposed on its own, over the whole tables, so it can be run,
inspected and tested in isolation: a source scan, a CSV load, one staging
filter or projection, one window, one weight, one aggregate or ratio, one
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.functions import weights as W
from touchcredit.operators import attribution as A
from touchcredit.operators import journeys as J
from touchcredit.operators import reports as R
from touchcredit.operators import staging as S
from touchcredit.operators.parts import key_totals
from touchcredit.plans import core
from touchcredit.sources.readers import load_csv, read_source
from touchcredit.sources.sinks import publish_table as store_table
from touchcredit.sources.sinks import publish_view as expose_view
from touchcredit.sources.sinks import table_root, write_version

# ---- sources and sinks ---------------------------------------------------------


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw touch log read under its declared schema."""
    return read_source(spark, "raw_events", source_dir)


def csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend lines written as CSV and bulk-loaded back under the declared schema.

    The CSV keeps leading and trailing spaces, and NULL apart from the empty string.
    """
    spend = read_source(spark, "ad_spend", source_dir)
    version = write_version(
        spend,
        f"{table_root(spark, source_dir, 'exports')}/ad_spend_csv",
        fmt="csv",
        options={"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    )
    return load_csv(spark, "ad_spend", version)


def publish_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged touches exposed as the view ``stg_raw_events`` and read back through SQL."""
    expose_view(core.staged_events(spark, source_dir), "stg_raw_events")
    return spark.table("stg_raw_events")


def publish_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged spend lines stored as the table ``stg_ad_spend_snapshot`` and read back."""
    return store_table(core.staged_spend(spark, source_dir), table_root(spark, source_dir), "stg_ad_spend_snapshot")


# ---- staging steps ---------------------------------------------------------------


def events_valid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw touches with session, user and time present (no deduplication)."""
    return S.require_columns(core.raw_events(spark, source_dir))


def events_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid touches with channel, campaign and device trimmed and lower-cased, page trimmed."""
    return S.normalize_events(S.require_columns(core.raw_events(spark, source_dir)))


def events_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid touches with event date, hour and weekday (Sunday 1)."""
    return S.with_calendar(S.require_columns(core.raw_events(spark, source_dir)))


def conversions_valid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion rows of completed orders (flag true, time and value present)."""
    return S.completed_conversions(read_source(spark, "conversions", source_dir))


def conversions_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed orders typed, with their order date."""
    return core.staged_conversions(spark, source_dir)


def spend_positive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend lines with a positive amount."""
    return S.positive_spend(read_source(spark, "ad_spend", source_dir))


def spend_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive spend lines with channel and campaign trimmed and lower-cased."""
    return core.staged_spend(spark, source_dir).drop("cpm")


def spend_cpm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged spend lines with their per-line CPM."""
    return core.staged_spend(spark, source_dir)


# ---- journeys ---------------------------------------------------------------------


def touches_pre_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged touches paired with each conversion of their user at or after them."""
    flagged = core.touches_flagged(spark, source_dir)
    return flagged.where(F.col("is_converted_user")).drop("is_converted_user")


def touch_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each journey touch's 1-based position in its user's path."""
    return core.journeys(spark, source_dir).select("user_id", "session_id", "event_timestamp", "touchpoint_position")


def journey_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each journey touch with its path's number of touches."""
    return core.journeys(spark, source_dir).select("user_id", "touchpoint_position", "total_touchpoints")


def touch_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each journey touch with its first/last flags and type."""
    return core.journeys(spark, source_dir).select(
        "user_id", "touchpoint_position", "total_touchpoints", "is_first_touch", "is_last_touch", "touchpoint_type"
    )


# ---- weights ------------------------------------------------------------------------

_WEIGHT_KEYS = ("user_id", "touchpoint_position", "total_touchpoints")


def _sliced(spark: SparkSession, source_dir: str) -> DataFrame:
    return J.journeys_with_totals(core.staged_events(spark, source_dir), core.staged_conversions(spark, source_dir))


def _weight(spark: SparkSession, source_dir: str, model: str) -> DataFrame:
    return core.journeys(spark, source_dir).select(*_WEIGHT_KEYS, W.weight(model).alias(f"weight_{model}"))


def weight_first_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-touch weight of every journey touch."""
    return _weight(spark, source_dir, "first_touch")


def weight_last_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last-touch weight of every journey touch."""
    return _weight(spark, source_dir, "last_touch")


def weight_linear(spark: SparkSession, source_dir: str) -> DataFrame:
    """Linear weight (1 / N) of every journey touch."""
    return _weight(spark, source_dir, "linear")


def weight_time_decay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw (unnormalized) time-decay weight of every journey touch."""
    return core.journeys(spark, source_dir).select(
        *_WEIGHT_KEYS, W.time_decay_raw().alias("weight_time_decay_raw")
    )


def weight_u_shaped(spark: SparkSession, source_dir: str) -> DataFrame:
    """U-shaped weight of every journey touch."""
    return _weight(spark, source_dir, "u_shaped")


def weights_normalized(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time-decay weight divided by its journey's total (0 unless the total is positive)."""
    sliced = key_totals(_sliced(spark, source_dir), "user_id", {"_total": F.sum(W.time_decay_raw())})
    return sliced.select(
        *_WEIGHT_KEYS, A.normalized_weight(W.time_decay_raw(), F.col("_total")).alias("weight_time_decay")
    )


def weights_all_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """All five models' weights side by side, time decay normalized, in one projection."""
    sliced = key_totals(_sliced(spark, source_dir), "user_id", {"_total": F.sum(W.time_decay_raw())})
    cols = {m: W.weight(m) for m in W.MODELS}
    cols["time_decay"] = A.normalized_weight(W.time_decay_raw(), F.col("_total"))
    return sliced.select(*_WEIGHT_KEYS, *[c.alias(f"weight_{m}") for m, c in cols.items()])


# ---- aggregates, joins and ratios ---------------------------------------------------


def converted_users_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers touching each (touch date, channel, campaign)."""
    return core.journeys(spark, source_dir).groupBy("event_date", "channel", "campaign").agg(
        F.count_distinct("user_id").alias("converted_users")
    )


def revenue_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue mart re-summed at its own grain (buyer counts stay exact at this grain)."""
    return R.rollup_revenue(core.revenue(spark, source_dir), ["event_date", "channel", "campaign"])


def spend_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged spend and impressions summed per date, channel and campaign."""
    return R.rollup_spend(core.staged_spend(spark, source_dir))


def revenue_spend_joined(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and spend totals joined on date, channel and campaign, gaps filled with 0."""
    return R.join_spend(core.revenue(spark, source_dir), R.rollup_spend(core.staged_spend(spark, source_dir)))


def _report_columns(spark: SparkSession, source_dir: str, cols: list[str]) -> DataFrame:
    return core.report(spark, source_dir).select("report_date", "channel", "campaign", *cols)


def roas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return on ad spend per key under every model."""
    return _report_columns(spark, source_dir, ["total_spend"] + [f"roas_{m}" for m in W.MODELS])


def report_cpm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per thousand impressions per key (a ratio of totals)."""
    return _report_columns(spark, source_dir, ["total_spend", "total_impressions", "cpm"])


def cpa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per distinct buyer per key."""
    return _report_columns(spark, source_dir, ["total_spend", "converted_users", "cpa_linear"])
