"""Stored revenue follows orders that change without any new touch."""

import datetime as dt

from pyspark.sql import functions as F

from touchcredit.operators import attribution as A
from touchcredit.operators import journeys as J
from touchcredit.operators import reports as R
from touchcredit.operators import staging as S
from touchcredit.plans import core
from touchcredit.plans.incremental import _buyers, _with_first_rows, changed_rows, incremental_mart_refresh, refresh_affected
from touchcredit.sources.buckets import PIECE, read_buckets
from touchcredit.sources.schemas import SOURCE_SCHEMAS
from touchcredit.streaming.jobs import stream_attributed_revenue

# Made-up touches, orders and spend.
DAY = dt.datetime(2024, 1, 5, 12)
TOUCHES = [(f"s{i}", f"u{i % 3}", DAY + dt.timedelta(hours=i), "email", "spring", "mobile", "/", 5, DAY + dt.timedelta(days=2)) for i in range(9)]
SPEND = [(DAY.date(), "email", "spring", 12.5, 100)]


def _store(spark, folder, orders):
    for name, rows in (("raw_events", TOUCHES), ("ad_spend", SPEND), ("conversions", orders)):
        if name == "conversions" or not (folder / f"{name}.parquet").exists():
            spark.createDataFrame(rows, SOURCE_SCHEMAS[name]).write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_changed_orders_reach_stored_revenue_and_report(spark, tmp_path):
    later = DAY + dt.timedelta(days=3)
    for orders in ([("u0", True, later, 90.0)], [("u1", True, later, 30.0), ("u2", True, later, 60.0)]):
        _store(spark, tmp_path, orders)
        assert _rows(stream_attributed_revenue(spark, str(tmp_path))) == _rows(core.revenue(spark, str(tmp_path)))
        assert _rows(incremental_mart_refresh(spark, str(tmp_path), runs=1)) == _rows(core.report(spark, str(tmp_path)))


def test_old_touches_are_read_again_only_for_changed_orders(spark, tmp_path):
    """The second run gets no old touches and takes them from the stored journeys; in the third, one user's order has changed."""
    log = S.stage_events(spark.createDataFrame(TOUCHES, SOURCE_SCHEMAS["raw_events"]))
    early = log.where("session_id < 's5'")
    later = DAY + dt.timedelta(days=3)
    orders, changed = (
        S.stage_conversions(spark.createDataFrame([("u0", True, later, 90.0), ("u1", True, at, 30.0)], SOURCE_SCHEMAS["conversions"]))
        for at in (later, DAY + dt.timedelta(hours=5))
    )
    spend = S.stage_ad_spend(spark.createDataFrame(SPEND, SOURCE_SCHEMAS["ad_spend"]))
    late, none = log.where("session_id >= 's5'"), log.limit(0)
    runs = [(early, early, orders, early), (none, late, orders, log), (log.where("user_id = 'u1'"), none, changed, log)]
    tag = None
    for number, (readable, new, known_orders, everything) in enumerate(runs):
        refresh_affected(spark, str(tmp_path), readable, new, known_orders, spend, tag, tag := f"r{number}")
        stored = read_buckets(spark, f"{tmp_path}/credited_journeys", tag).select(*J.JOURNEY_COLUMNS)
        assert _rows(stored) == _rows(J.build_journeys(everything, known_orders))
        right = A.attributed_revenue(everything, known_orders)
        revenue = read_buckets(spark, f"{tmp_path}/revenue", tag)
        assert _rows(revenue) == _rows(right)
        assert _rows(read_buckets(spark, f"{tmp_path}/report", tag)) == _rows(R.roas_report(right, spend))


def test_changed_rows_count_copies(spark):
    before, after = (spark.createDataFrame(rows, "u string, v double") for rows in ([("a", 1.0), ("a", 1.0), ("b", None)], [("b", None), ("a", 1.0), ("c", 2.0)]))
    assert _rows(changed_rows(after, before)) == [("a", 1.0), ("c", 2.0)]


def test_buyers_at_a_key_are_counted_once(spark):
    """Made-up journey rows; the rows of user "many" lie in two pieces, and those of "few" in one."""
    rows = [(0, "many", 1, 4, "a"), (0, "many", 2, 4, "b"), (64, "many", 3, 4, "b"), (64, "many", 4, 4, "b"), (0, "few", 1, 2, "b"), (0, "few", 2, 2, "b")]
    journeys = spark.createDataFrame(rows, f"{PIECE} int, user_id string, touchpoint_position bigint, total_touchpoints bigint, channel string")
    marked = _with_first_rows(journeys.withColumns({"event_date": F.lit(DAY.date()), "campaign": F.lit(None).cast("string")}))
    assert _rows(marked.groupBy("channel").agg(_buyers())) == [("a", 1), ("b", 2)]
    assert {r[0] for r in marked.where("user_id = 'few'").select("_first_at_key").collect()} == {0, 1}
