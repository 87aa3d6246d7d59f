"""Profiling and cleaning of the raw sources before staging.

These jobs look at the raw rows as they land: repeated deliveries of a
session, rows staging rejects, suspicious values, clock errors and arrival
lag. Every grouping here is an ordinary aggregate with a map-side partial
step, so a value repeated in a large share of rows (a placeholder id, a
copied line) costs one partial row per task, never one task for all of it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.ordering import nulls_last_key
from touchcredit.functions.text import normalized
from touchcredit.sources.schemas import ACCEPTED_CHANNELS, RAW_EVENTS

RAW_EVENT_COLUMNS: tuple[str, ...] = tuple(f.name for f in RAW_EVENTS.fields)

# Tie-break order among deliveries of one session that share a load time.
DELIVERY_TIEBREAK: tuple[str, ...] = (
    "user_id",
    "event_timestamp",
    "channel",
    "campaign",
    "device",
    "page_visited",
    "session_duration_seconds",
)


def _load_micros(col: str = "loaded_at") -> Column:
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, F.col(col))


def latest_delivery_key() -> Column:
    """Sort key whose minimum is a session's current row: latest load, then tie-break order."""
    key = nulls_last_key(["_neg_load", *DELIVERY_TIEBREAK], payload=RAW_EVENT_COLUMNS)
    return key


def earliest_delivery_key() -> Column:
    """Sort key whose minimum is a session's first-loaded row, then tie-break order."""
    return nulls_last_key(["_load", *DELIVERY_TIEBREAK], payload=RAW_EVENT_COLUMNS)


def pick_per_session(raw_events: DataFrame, latest: bool = True, within: Sequence[str] = ()) -> DataFrame:
    """One row per non-NULL session id: the latest (or earliest) delivery.

    The choice is a ``min`` over a struct sort key, an ordinary aggregate, so it
    does not depend on row order or partitioning. ``within`` names columns that are equal
    for all rows of a session and stay in the result.
    """
    prepared = raw_events.where(F.col("session_id").isNotNull()).withColumns(
        {"_neg_load": -_load_micros(), "_load": _load_micros()}
    )
    key = latest_delivery_key() if latest else earliest_delivery_key()
    picked = prepared.groupBy(*within, "session_id").agg(F.min(key).alias("_pick"))
    return picked.select(*within, *[F.col("_pick").getField(f"_p_{c}").alias(c) for c in RAW_EVENT_COLUMNS])


def dedupe_events(raw_events: DataFrame) -> DataFrame:
    """The current row of every session id, the latest load winning."""
    return pick_per_session(raw_events, latest=True)


def duplicate_sessions(raw_events: DataFrame) -> DataFrame:
    """Session ids delivered more than once, with how many versions differ beyond load time."""
    version = F.struct(*[F.col(c) for c in DELIVERY_TIEBREAK])
    return (
        raw_events.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(version).alias("n_versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("n_rows") > 1)
    )


def _explode_reasons(df: DataFrame, reasons: list[Column], columns: list[str]) -> DataFrame:
    arr = F.filter(F.array(*reasons), lambda r: r.isNotNull())
    return df.select(*columns, F.explode(arr).alias("reason"))


def conversion_anomalies(conversions: DataFrame) -> DataFrame:
    """One row per (conversion row, problem) for rows staging drops or that look wrong."""
    converted = F.coalesce(F.col("converted"), F.lit(False))
    repeats = (
        conversions.where(converted & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_converted_rows"))
    )
    flagged = conversions.join(repeats, "user_id", "left")
    reasons = [
        F.when(converted & F.col("conversion_timestamp").isNull(), F.lit("missing_timestamp")),
        F.when(converted & F.col("order_value").isNull(), F.lit("missing_value")),
        F.when(converted & (F.col("order_value") <= 0), F.lit("non_positive_value")),
        F.when(~converted & F.col("order_value").isNotNull(), F.lit("value_without_conversion")),
        F.when(F.col("user_id").isNull(), F.lit("missing_user_id")),
        F.when(F.col("user_id") != normalized(F.col("user_id")), F.lit("padded_or_upper_user_id")),
        F.when(converted & (F.col("_converted_rows") > 1), F.lit("repeated_user_id")),
    ]
    return _explode_reasons(flagged, reasons, ["user_id", "converted", "conversion_timestamp", "order_value"])


SPEND_COLUMNS: tuple[str, ...] = ("spend_date", "channel", "campaign", "spend_usd", "impressions")


def spend_anomalies(ad_spend: DataFrame) -> DataFrame:
    """One row per (spend line, problem) for lines staging drops or that are incomplete."""
    copies = ad_spend.groupBy(*SPEND_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    a, c = ad_spend.alias("a"), copies.alias("c")
    cond = None
    for col in SPEND_COLUMNS:
        part = F.col(f"a.{col}").eqNullSafe(F.col(f"c.{col}"))
        cond = part if cond is None else cond & part
    flagged = a.join(c, cond, "inner").select("a.*", "c._copies")
    reasons = [
        F.when(F.col("spend_usd").isNull(), F.lit("missing_spend")),
        F.when(F.col("spend_usd") <= 0, F.lit("non_positive_spend")),
        F.when(F.col("spend_date").isNull(), F.lit("missing_date")),
        F.when(F.col("campaign").isNull(), F.lit("missing_campaign")),
        F.when(F.col("impressions").isNull(), F.lit("missing_impressions")),
        F.when((F.col("impressions") == 0) & (F.col("spend_usd") > 0), F.lit("zero_impressions")),
        F.when(F.col("_copies") > 1, F.lit("repeated_line")),
    ]
    return _explode_reasons(flagged, reasons, list(SPEND_COLUMNS))


def clock_outliers(raw_events: DataFrame, earliest: str = "2023-01-01 00:00:00") -> DataFrame:
    """Touches timed before ``earliest`` ('too_early') or after their load ('after_load')."""
    ts = F.col("event_timestamp")
    reason = (
        F.when(ts < F.lit(earliest).cast("timestamp_ntz"), F.lit("too_early"))
        .when(ts > F.col("loaded_at"), F.lit("after_load"))
    )
    return (
        raw_events.where(ts.isNotNull())
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("session_id", "user_id", "event_timestamp", "loaded_at", "reason")
    )


def late_arrivals(raw_events: DataFrame) -> DataFrame:
    """Arrival lag per event day: within an hour, within a day, later, and the largest lag."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("event_timestamp"), F.col("loaded_at"))
    hour_us, day_us = 3_600 * 1_000_000, 86_400 * 1_000_000
    return (
        raw_events.where(F.col("event_timestamp").isNotNull())
        .withColumn("_lag", lag_us)
        .groupBy(F.to_date("event_timestamp").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("_lag") <= hour_us).alias("within_hour"),
            F.count_if((F.col("_lag") > hour_us) & (F.col("_lag") <= day_us)).alias("within_day"),
            F.count_if(F.col("_lag") > day_us).alias("after_day"),
            (F.max("_lag").cast("double") / float(hour_us)).alias("max_lag_hours"),
        )
    )


def channel_values(raw_events: DataFrame) -> DataFrame:
    """Every raw channel spelling with its row count, normalized value and acceptance."""
    norm = normalized(F.col("channel"))
    return (
        raw_events.groupBy("channel")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "channel",
            "n_rows",
            norm.alias("normalized"),
            F.when(norm.isNull(), F.lit(None).cast("boolean"))
            .otherwise(norm.isin(list(ACCEPTED_CHANNELS)))
            .alias("accepted"),
        )
    )


def campaign_variants(raw_events: DataFrame, ad_spend: DataFrame) -> DataFrame:
    """Campaigns written in several raw spellings that normalize to one, per source."""

    def per_source(df: DataFrame, source: str) -> DataFrame:
        spellings = df.where(F.col("campaign").isNotNull()).groupBy("campaign").agg(F.count(F.lit(1)).alias("_n"))
        return (
            spellings.groupBy(normalized(F.col("campaign")).alias("normalized"))
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_n").cast("bigint").alias("n_rows"))
            .where(F.col("spellings") >= 2)
            .select(F.lit(source).alias("source"), "normalized", "spellings", "n_rows")
        )

    return per_source(raw_events, "touches").unionByName(per_source(ad_spend, "spend"))
