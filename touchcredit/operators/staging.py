"""Staging: clean the raw sources into the relations every model reads.

Filters run on raw columns before any projection, so Catalyst pushes them
into the Parquet scan. Nothing here shuffles; each function is a narrow
projection and filter that runs inside one whole-stage-codegen span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.money import cents_sql
from touchcredit.functions.text import normalized, space_trim

EVENT_KEYS: tuple[str, ...] = ("session_id", "user_id", "event_timestamp")

STAGED_EVENT_COLUMNS: tuple[str, ...] = (
    "session_id",
    "user_id",
    "event_timestamp",
    "channel",
    "campaign",
    "device",
    "page_visited",
    "session_duration_seconds",
    "event_date",
    "event_hour",
    "event_dow",
)


def require_columns(df: DataFrame, cols: Sequence[str] = EVENT_KEYS) -> DataFrame:
    """Keep rows where every column in ``cols`` is non-NULL; no deduplication."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def normalize_events(df: DataFrame) -> DataFrame:
    """Trim and lower-case channel, campaign and device; only trim the page.

    Ids, the timestamp and the duration are left untouched.
    """
    return df.withColumns(
        {
            "channel": normalized(F.col("channel")),
            "campaign": normalized(F.col("campaign")),
            "device": normalized(F.col("device")),
            "page_visited": space_trim(F.col("page_visited")),
        }
    )


def with_calendar(df: DataFrame, ts: str = "event_timestamp") -> DataFrame:
    """Add ``event_date``, ``event_hour`` (0-23) and ``event_dow`` (Sunday 1 .. Saturday 7)."""
    return df.withColumns(
        {
            "event_date": F.to_date(F.col(ts)),
            "event_hour": F.hour(F.col(ts)).cast("int"),
            "event_dow": F.dayofweek(F.col(ts)).cast("int"),
        }
    )


def stage_events(raw_events: DataFrame) -> DataFrame:
    """Staged touches: valid rows, normalized text and calendar fields.

    Rows missing a session, user or time are dropped; repeated rows are kept.
    """
    return (
        require_columns(raw_events, EVENT_KEYS)
        .transform(normalize_events)
        .transform(with_calendar)
        .select(*STAGED_EVENT_COLUMNS)
    )


def invalid_touches(raw_events: DataFrame) -> DataFrame:
    """The raw touches staging rejects, each with the first reason it fails.

    Together with :func:`stage_events` this partitions the raw rows exactly.
    """
    reason = (
        F.when(F.col("session_id").isNull(), F.lit("missing_session_id"))
        .when(F.col("user_id").isNull(), F.lit("missing_user_id"))
        .when(F.col("event_timestamp").isNull(), F.lit("missing_event_timestamp"))
    )
    return raw_events.withColumn("reason", reason).where(F.col("reason").isNotNull())


def completed_conversions(df: DataFrame) -> DataFrame:
    """Orders that completed: converted is true and time and value are present.

    A NULL flag counts as not converted. Zero and negative values are kept.
    """
    return df.where(
        F.col("converted")
        & F.col("conversion_timestamp").isNotNull()
        & F.col("order_value").isNotNull()
    )


def stage_conversions(conversions: DataFrame) -> DataFrame:
    """Staged conversions, typed, with the order date; user ids are not normalized."""
    return completed_conversions(conversions).select(
        "user_id",
        "conversion_timestamp",
        F.to_date("conversion_timestamp").alias("conversion_date"),
        "order_value",
    )


def positive_spend(df: DataFrame) -> DataFrame:
    """Keep spend lines with a positive amount (NULL, free and credited lines drop)."""
    return df.where(F.col("spend_usd") > 0)


def stage_ad_spend(ad_spend: DataFrame) -> DataFrame:
    """Staged spend lines: positive spend, normalized keys and a per-line CPM."""
    return positive_spend(ad_spend).select(
        "spend_date",
        normalized(F.col("channel")).alias("channel"),
        normalized(F.col("campaign")).alias("campaign"),
        "spend_usd",
        "impressions",
        F.expr(
            "CASE WHEN impressions > 0 THEN "
            f"CAST({cents_sql('spend_usd / CAST(impressions AS DOUBLE) * 1000.0D')} AS DOUBLE) / 100.0D END"
        ).alias("cpm"),
    )
