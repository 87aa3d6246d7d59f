"""Journeys: each buyer's ordered touches up to and including the order time.

The pre-conversion match is a left or inner equi-join on the user with the
range condition ``event_timestamp <= conversion_timestamp`` as a residual.
There is no lookback limit, so it is a one-sided range join, not an as-of
join; a user's touches meet the orders in several tasks. Positions and
totals are computed over parts of equal size (:mod:`touchcredit.operators.parts`),
counted after the match, so users with many touches, bursts or orders all spread.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.operators.parts import join_in_slices, next_within_key, rank_within_key
from touchcredit.sources.buckets import PIECE

# Order of a user's touches when numbering positions, ascending with NULLs last.
JOURNEY_ORDER: tuple[str, ...] = (
    "event_timestamp",
    "session_id",
    "channel",
    "campaign",
    "conversion_timestamp",
    "order_value",
    "device",
    "page_visited",
    "session_duration_seconds",
)

JOURNEY_COLUMNS: tuple[str, ...] = (
    "session_id",
    "user_id",
    "event_timestamp",
    "event_date",
    "channel",
    "campaign",
    "device",
    "page_visited",
    "session_duration_seconds",
    "conversion_timestamp",
    "conversion_date",
    "order_value",
    "touchpoint_position",
    "total_touchpoints",
    "is_first_touch",
    "is_last_touch",
    "touchpoint_type",
)

#: What a touch and its order say about a journey row; the other columns follow from all rows of the user.
MATCHED_COLUMNS: tuple[str, ...] = JOURNEY_COLUMNS[:12]

FLAGGED_COLUMNS: tuple[str, ...] = (
    "session_id",
    "user_id",
    "event_timestamp",
    "channel",
    "campaign",
    "conversion_timestamp",
    "order_value",
    "is_converted_user",
)


def _match(
    staged_events: DataFrame, staged_conversions: DataFrame, how: str, lookback_days: float | None = None
) -> DataFrame:
    orders = staged_conversions.select("user_id", "conversion_timestamp", "conversion_date", "order_value")
    cond = F.col("t.event_timestamp") <= F.col("o.conversion_timestamp")
    if lookback_days is not None:
        window_start = F.col("o.conversion_timestamp") - F.make_dt_interval(
            secs=F.lit(float(lookback_days) * 86_400.0)
        )
        cond = cond & (F.col("t.event_timestamp") >= window_start)
    joined = join_in_slices(staged_events, orders, "user_id", ["session_id", "event_timestamp"], cond, how)
    return joined.select(
        *[F.col(f"t.{c}") for c in staged_events.columns],
        F.col("o.conversion_timestamp"),
        F.col("o.conversion_date"),
        F.col("o.order_value"),
        F.col("o.user_id").isNotNull().alias("is_converted_user"),
    )


def match_conversions(
    staged_events: DataFrame, staged_conversions: DataFrame
) -> DataFrame:
    """Every staged touch, paired with each conversion of its user it precedes.

    A touch with no such conversion appears once with NULL order columns and
    ``is_converted_user`` false (non-buyers, and buyers' touches after the
    order). The true rows are exactly the journey rows.
    """
    return _match(staged_events, staged_conversions, "left").select(*FLAGGED_COLUMNS)


def with_roles(journeys: DataFrame) -> DataFrame:
    """Add first/last flags and the touch type ('first', 'last' or 'middle')."""
    p, n = F.col("touchpoint_position"), F.col("total_touchpoints")
    return journeys.withColumns(
        {
            "is_first_touch": p == 1,
            "is_last_touch": p == n,
            "touchpoint_type": F.when(p == 1, F.lit("first")).when(p == n, F.lit("last")).otherwise(F.lit("middle")),
        }
    )


def matched_touches(staged_events: DataFrame, staged_conversions: DataFrame, lookback_days: float | None = None) -> DataFrame:
    """Every pair of a touch and an order of its user at or after it: journey rows without their positions."""
    return _match(staged_events, staged_conversions, "inner", lookback_days).select(*MATCHED_COLUMNS)


def numbered_journeys(matched: DataFrame, sums: Mapping[str, Column] | None = None, for_buckets: bool = False) -> DataFrame:
    """Journey rows of whole users from their matched touches, plus one per-user total per entry of ``sums``.

    With ``for_buckets`` the rows come dealt for ``write_buckets`` by user.
    """
    ranked = rank_within_key(matched, "user_id", JOURNEY_ORDER, "touchpoint_position", "total_touchpoints", sums, for_buckets)
    return with_roles(ranked).select(*JOURNEY_COLUMNS, *(sums or {}), *([PIECE] if for_buckets else []))


def journeys_with_totals(
    staged_events: DataFrame,
    staged_conversions: DataFrame,
    lookback_days: float | None = None,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Journey rows plus optional per-user totals.

    ``sums`` maps output names to aggregate expressions evaluated over each
    user's journey rows (for example the time-decay normalizer), attached to
    every row without a second pass over the touches.
    """
    return numbered_journeys(matched_touches(staged_events, staged_conversions, lookback_days), sums)


def build_journeys(
    staged_events: DataFrame,
    staged_conversions: DataFrame,
    lookback_days: float | None = None,
) -> DataFrame:
    """The 17-column journey table: one row per (touch, conversion) pair of a buyer.

    Positions run from 1 in ``JOURNEY_ORDER``; a user with two staged
    conversions has both sets of rows numbered together. Buyers with no touch
    at or before their order have no rows.
    """
    return journeys_with_totals(staged_events, staged_conversions, lookback_days).select(*JOURNEY_COLUMNS)


ORDER_JOURNEY_COLUMNS: tuple[str, ...] = (
    "user_id",
    "order_seq",
    "touchpoint_position",
    "session_id",
    "event_timestamp",
    "channel",
    "campaign",
    "conversion_timestamp",
    "order_value",
    "total_touchpoints",
)


def order_journeys(
    staged_events: DataFrame, staged_conversions: DataFrame
) -> DataFrame:
    """One journey per order instead of per user.

    A user's distinct orders are ranked by time, then value (``order_seq``).
    A touch belongs to the first order at or after it; touches after the last
    order belong to none. Touches and orders are merged in time order, so each
    touch finds its order without being compared with the others. Positions are
    numbered per (user, order) in the journey order.
    """
    distinct_orders = staged_conversions.select("user_id", "conversion_timestamp", "order_value").distinct()
    numbered = rank_within_key(
        distinct_orders, "user_id", ("conversion_timestamp", "order_value"), "order_seq", "_orders"
    ).select("user_id", F.col("conversion_timestamp").alias("_at"), F.struct("order_seq", "conversion_timestamp", "order_value").alias("_order"))
    # At the same time touches come before orders, and orders in their sequence.
    merged = staged_events.withColumn("_at", F.col("event_timestamp")).unionByName(numbered, allowMissingColumns=True)
    sequence = merged.withColumn("_seq", F.coalesce("_order.order_seq", F.lit(0)))
    placed = next_within_key(sequence, "user_id", ("_at", "_seq", "session_id"), F.col("_order"), "_order")
    matched = placed.where("_seq = 0 AND _order IS NOT NULL").select(*staged_events.columns, "_order.*")
    ranked = rank_within_key(
        matched, ["user_id", "order_seq"], JOURNEY_ORDER, "touchpoint_position", "total_touchpoints"
    )
    return ranked.select(*ORDER_JOURNEY_COLUMNS)
