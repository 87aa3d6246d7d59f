"""Visits: a user's touches cut wherever the gap between touches is too long.

Sessionizing needs each touch's predecessor in time, which is a per-user
window. Touches are dealt into parts of equal size (see
:mod:`touchcredit.operators.parts`); the predecessor of a part's first touch
is the user's latest touch in the part before, found from a small per-part
table, and visit numbers are a part's offset plus a running count inside it.
Only users in several parts have offsets, at most two rows per part.
Visits are then ordinary aggregates, so a very long visit costs one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.ordering import nulls_last_key, payload
from touchcredit.operators.parts import PART, in_parts

VISIT_ORDER: tuple[str, ...] = ("event_timestamp", "session_id", "channel")


def visits(touches: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """One row per visit: ``user_id, visit_start, visit_end, touches, first_channel``.

    A new visit starts at a user's first touch and wherever the time since the
    previous touch exceeds ``gap_minutes`` (exactly the gap stays in the visit).
    """
    gap_us = int(gap_minutes * 60 * 1_000_000)
    rows = touches.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()).select("user_id", *VISIT_ORDER)
    # The filter holds for all rows. Stated here, both uses of the rows read one shuffle.
    sliced = in_parts(rows, "user_id", VISIT_ORDER).where(F.col("user_id").isNotNull() & F.col(PART).isNotNull())
    in_slice = Window.partitionBy("user_id", PART).orderBy(*[F.col(c).asc_nulls_last() for c in VISIT_ORDER])
    prev = F.lag("event_timestamp").over(in_slice)
    gap = F.timestamp_diff("MICROSECOND", prev, F.col("event_timestamp"))
    flagged = sliced.withColumns({"_inner_break": prev.isNotNull() & (gap > gap_us), "_first": prev.isNull()})
    per_slice = flagged.groupBy("user_id", PART).agg(
        F.min("event_timestamp").alias("_min"),
        F.max("event_timestamp").alias("_max"),
        F.count_if("_inner_break").alias("_inner"),
    )
    by_user = Window.partitionBy("user_id").orderBy(PART)
    prev_max = F.lag("_max").over(by_user)
    first_new = prev_max.isNull() | (F.timestamp_diff("MICROSECOND", prev_max, F.col("_min")) > gap_us)
    slices = per_slice.withColumn("_first_new", first_new).withColumn(
        "_breaks", F.col("_inner") + F.col("_first_new").cast("bigint")
    )
    slices = slices.withColumn(
        "_offset",
        F.coalesce(F.sum("_breaks").over(by_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("_parts", F.count(F.lit(1)).over(Window.partitionBy("user_id")))
    spanning = slices.where("_parts > 1").select("user_id", PART, "_first_new", "_offset")
    numbered = flagged.join(F.broadcast(spanning), ["user_id", PART], "left").withColumns(
        {
            "_new": F.when(F.col("_first"), F.coalesce("_first_new", F.lit(True))).otherwise(F.col("_inner_break")),
            "_offset": F.coalesce("_offset", F.lit(0)),
        }
    )
    # Of repeated rows, the one that starts the visit counts first.
    repeats_last = Window.partitionBy("user_id", PART).orderBy(*[F.col(c).asc_nulls_last() for c in VISIT_ORDER], F.desc("_new"))
    running = repeats_last.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = numbered.withColumn("_visit", F.col("_offset") + F.sum(F.col("_new").cast("bigint")).over(running))
    key = nulls_last_key(VISIT_ORDER, payload=["channel"])
    in_parts_of_visits = numbered.groupBy("user_id", PART, "_visit").agg(
        F.min("event_timestamp").alias("_start"),
        F.max("event_timestamp").alias("_end"),
        F.count(F.lit(1)).alias("_touches"),
        payload(F.min(key), "channel").alias("_channel"),
    )
    # Parts follow each other in time, so a visit's first touch is in its first part.
    return in_parts_of_visits.groupBy("user_id", "_visit").agg(
        F.min("_start").alias("visit_start"),
        F.max("_end").alias("visit_end"),
        F.sum("_touches").alias("touches"),
        F.min_by("_channel", PART).alias("first_channel"),
    ).drop("_visit")
