"""Data checks fail on dirty input and pass on clean input."""

import datetime as dt

from pyspark.sql import functions as F

from touchcredit.operators import attribution as A
from touchcredit.operators import quality as Q
from touchcredit.operators import reports as R
from touchcredit.operators import staging as S
from tests.golden import sources


def _relations(events, conversions, spend):
    revenue = A.attributed_revenue(events, conversions)
    return {
        "stg_raw_events": events,
        "stg_conversions": conversions,
        "stg_ad_spend": spend,
        "mart_attributed_revenue": revenue,
        "mart_roas_by_channel": R.roas_report(revenue, spend),
    }


def test_suite_passes_on_clean_case(spark):
    raw, conv, spend = sources(spark)
    result = Q.run_checks(_relations(S.stage_events(raw), S.stage_conversions(conv), S.stage_ad_spend(spend)))
    rows = result.collect()
    assert len(rows) == 16
    assert all(r["status"] == "pass" for r in rows), [tuple(r) for r in rows if r["status"] != "pass"]


def test_suite_reports_dirty_rows(spark):
    raw, conv, spend = sources(spark)
    # Made-up dirty rows: an unknown channel, a NULL channel, a repeated buyer and a buyer with no touches.
    raw = raw.withColumn(
        "channel",
        F.when(F.col("session_id") == "s12", F.lit("podcast"))
        .when(F.col("session_id") == "s13", F.lit(None))
        .otherwise(F.col("channel")),
    )
    extra = spark.createDataFrame(
        [("u3", True, dt.datetime(2024, 1, 8, 12), 5.0), ("u9", True, dt.datetime(2024, 1, 9), 9.0)], conv.schema
    )
    events, conversions = S.stage_events(raw), S.stage_conversions(conv.unionByName(extra))
    result = {(r[0], r[1], r[2]): r[3] for r in Q.run_checks(_relations(events, conversions, S.stage_ad_spend(spend))).collect()}
    assert result[("stg_raw_events", "channel", "not_null")] == 1
    assert result[("stg_raw_events", "channel", "accepted_values")] == 1
    assert result[("stg_conversions", "user_id", "unique")] == 1
    assert result[("stg_conversions", "user_id", "relationships")] == 1
    assert [r["user_id"] for r in Q.unique(conversions, "user_id").collect()] == ["u3"]
    orphans = Q.relationships(conversions, "user_id", events, "user_id").collect()
    assert [r["user_id"] for r in orphans] == ["u9"]


def test_freshness_boundaries(spark):
    raw, _, _ = sources(spark)
    newest = dt.datetime(2024, 1, 16, 10)
    expect = [
        (newest + dt.timedelta(hours=24), "pass"),
        (newest + dt.timedelta(hours=48), "warn"),
        (newest + dt.timedelta(hours=48, seconds=1), "error"),
    ]
    for as_of, status in expect:
        row = Q.freshness(raw, "event_timestamp", F.lit(as_of.isoformat(sep=" ")), "raw_events").first()
        assert row["newest_event"] == newest and row["status"] == status
    empty = Q.freshness(raw.limit(0), "event_timestamp", F.lit("2024-01-01 00:00:00"), "raw_events").first()
    assert empty["status"] == "error"


def test_blank_campaign_is_not_null(spark):
    raw, _, _ = sources(spark)
    raw = raw.withColumn("campaign", F.when(F.col("session_id") == "s08", F.lit("  ")).otherwise(F.col("campaign")))
    staged = S.stage_events(raw).where("session_id = 's08'").first()
    assert staged["campaign"] == ""
