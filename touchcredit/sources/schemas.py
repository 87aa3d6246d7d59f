"""Declared schemas of the four raw sources and shared constants.

Sources are always read under these schemas, never inferred, so a file with
a drifted layout fails at the scan instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The seven accepted marketing channels, as staged (trimmed, lower case).
ACCEPTED_CHANNELS: tuple[str, ...] = (
    "paid_search",
    "organic_search",
    "email",
    "social_media",
    "direct",
    "referral",
    "paid_social",
)

# Grain of the revenue and spend-efficiency reports.
REPORT_GRAIN: tuple[str, ...] = ("event_date", "channel", "campaign")

# Placeholder user id the touch log uses for untracked visitors.
PLACEHOLDER_USER_ID = "000000000000"

RAW_EVENTS = StructType(
    [
        StructField("session_id", StringType()),
        StructField("user_id", StringType()),
        StructField("event_timestamp", TimestampNTZType()),
        StructField("channel", StringType()),
        StructField("campaign", StringType()),
        StructField("device", StringType()),
        StructField("page_visited", StringType()),
        StructField("session_duration_seconds", LongType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

CONVERSIONS = StructType(
    [
        StructField("user_id", StringType()),
        StructField("converted", BooleanType()),
        StructField("conversion_timestamp", TimestampNTZType()),
        StructField("order_value", DoubleType()),
    ]
)

AD_SPEND = StructType(
    [
        StructField("spend_date", DateType()),
        StructField("channel", StringType()),
        StructField("campaign", StringType()),
        StructField("spend_usd", DoubleType()),
        StructField("impressions", LongType()),
    ]
)

RAW_EVENT_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# The eight columns of a touch export file, in header order.
EXPORT_COLUMNS: tuple[str, ...] = (
    "session_id",
    "user_id",
    "event_timestamp",
    "channel",
    "campaign",
    "device",
    "page_visited",
    "session_duration_seconds",
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "raw_events": RAW_EVENTS,
    "conversions": CONVERSIONS,
    "ad_spend": AD_SPEND,
    "raw_event_lines": RAW_EVENT_LINES,
}
