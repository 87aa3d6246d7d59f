"""Stored tables in buckets: what a run rewrites, runs that stop, and streams over several loads."""

import datetime as dt

import pytest

from touchcredit.operators import profiling as PR
from touchcredit.operators import staging as S
from touchcredit.operators.sessions import visits
from touchcredit.plans.incremental import upsert_sessions
from touchcredit.sources import buckets as B
from touchcredit.sources.schemas import SOURCE_SCHEMAS
from touchcredit.streaming import jobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(1000).selectExpr("id", "id * 2 AS value")
    B.write_buckets(rows, path, ["id"], B.buckets_of(rows, ["id"]), None, "r1")
    return path


def _files(spark, path, tag):
    return {file.split("t/", 1)[1] for file in B.read_buckets(spark, path, tag).inputFiles()}


def test_small_change_leaves_other_buckets_files(spark, table):
    changed = B.buckets_of(spark.range(7, 8), ["id"])
    kept = B.read_buckets(spark, table, "r1", changed)
    B.write_buckets(kept.where("id != 7"), table, ["id"], changed, "r1", "r2")
    assert len(changed) == 1
    assert B.read_buckets(spark, table, "r2").count() == 999
    before, after = _files(spark, table, "r1"), _files(spark, table, "r2")
    assert len(before & after) == len(before) - 1
    assert B.read_buckets(spark, table, "r1").count() == 1000  # earlier results stay readable
    assert len(B.remove_replaced_buckets(spark, 0)) == 1
    assert B.read_buckets(spark, table, "r2").count() == 999


def test_empty_table_keeps_its_schema(spark, table):
    B.write_buckets(spark.range(0).selectExpr("id", "id AS value"), table, ["id"], range(B.BUCKETS), "r1", "r2")
    assert B.read_buckets(spark, table, "r2").columns == ["id", "value"]
    assert B.read_buckets(spark, table, "r2").count() == 0
    assert B.read_buckets(spark, table, "r3") is None


# Made-up touches: two sessions delivered again later, one of them with another user.
T0 = dt.datetime(2024, 3, 1, 10)
LOADS = [
    [("s1", "a", 0, "email"), ("s2", "a", 5, "direct"), ("s3", "b", 90, "email"), (None, "b", 95, "email")],
    [("s2", "b", 7, "direct"), ("s4", "c", 10, None), ("s5", "b", 100, "email")],
    [("s1", "a", 50, "email"), ("s6", "a", 51, "referral")],
]


def _load(spark, folder, number):
    rows = [
        (session, user, T0 + dt.timedelta(minutes=minute), channel, None, "mobile", "/", 5, T0 + dt.timedelta(hours=3 + number))
        for session, user, minute, channel in LOADS[number]
    ]
    spark.createDataFrame(rows, SOURCE_SCHEMAS["raw_events"]).coalesce(1).write.mode("append").parquet(str(folder / "raw_events.parquet"))


def test_streams_over_several_loads_and_a_stopped_batch(spark, tmp_path, monkeypatch):
    source = str(tmp_path)
    for number in range(len(LOADS)):
        _load(spark, tmp_path, number)
        if number == 1:  # the second load stops between its two writes and is then run again
            write = jobs.write_buckets

            def stop_before_commit(rows, path, *rest):
                if path.endswith("/current"):
                    raise OSError("stopped")
                write(rows, path, *rest)

            with monkeypatch.context() as patch:
                patch.setattr(jobs, "write_buckets", stop_before_commit)
                with pytest.raises(Exception, match="stopped"):
                    jobs.stream_user_visits(spark, source)
        raw = spark.read.schema(SOURCE_SCHEMAS["raw_events"]).parquet(f"{source}/raw_events.parquet")
        current = S.stage_events(PR.dedupe_events(raw.where("session_id IS NOT NULL")))
        assert _rows(jobs.stream_user_visits(spark, source)) == _rows(visits(current))
        assert _rows(jobs.stream_touch_ingest(spark, source)) == _rows(current)
        first = jobs._counted(PR.pick_per_session(raw, latest=False))
        counts = first.groupBy("window_start", "channel").agg({"*": "count", "user_id": "approx_count_distinct"})
        hourly = jobs.stream_hourly_channel_counts(spark, source)
        assert _rows(hourly.select("window_start", "channel", "touches")) == _rows(counts.select("window_start", "channel", "count(1)"))


def test_closed_hours_leave_the_state(spark, tmp_path):
    """Batches in load order, with repeats of sessions from hours that closed days ago, late rows and ties at a batch's edge."""
    base, kind = str(tmp_path / "state"), SOURCE_SCHEMAS["raw_events"]

    def row(session, user, hour, lag, channel="email"):
        at = T0 + dt.timedelta(hours=hour, minutes=7)
        return session, user, at, channel, None, "mobile", "/", 5, at + dt.timedelta(hours=lag)

    late = row("late", "a", 1, 49)
    tied = [row("tied", "b", 40, 1, channel) for channel in ("referral", "direct")]
    batches = [
        [row("s1", "a", 0, 1), row("s2", "b", 0, 2), row("s3", None, 1, 1), tied[0]],
        [tied[1], late, row("s1", "c", 45, 8), row("s4", "a", 53, 1)],
        [row("s2", "c", 100, 1), row("s5", "c", 101, 1), row("late", "a", 101, 1), row(None, "c", 101, 1)],
    ]
    for number, rows in enumerate(batches):
        for _ in range(2):  # a batch that is delivered again changes nothing
            jobs.hourly_batch(spark, base, spark.createDataFrame(rows, kind), number)
        everything = spark.createDataFrame([r for batch in batches[: number + 1] for r in batch], kind)
        right = jobs._counted(PR.pick_per_session(everything, latest=False)).groupBy("window_start", "channel").count()
        counts = jobs._committed(spark, base, "counts", "counts", jobs.HOURLY_SCHEMA)
        assert _rows(counts.select("window_start", "channel", "touches")) == _rows(right)
    tag = jobs.committed_tag(spark, f"{base}/counts")
    assert {r["session_id"] for r in jobs.at_tag(spark, f"{base}/open", tag).collect()} == {"s5"}
    seen = jobs.read_buckets(spark, f"{base}/seen", tag)
    assert seen.columns == ["session_id"] and {r[0] for r in seen.collect()} == {"s1", "s2", "s3", "s4", "late", "tied"}


def test_merging_sessions_moves_each_row_once(spark, tmp_path):
    """Rows dealt for writing are neither moved again to find a session's current row nor to write it."""
    _load(spark, tmp_path, 0)
    raw = spark.read.schema(SOURCE_SCHEMAS["raw_events"]).parquet(f"{tmp_path}/raw_events.parquet")
    merged = upsert_sessions(raw.where("session_id = 's1'"), raw)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    B.write_buckets(merged, f"{tmp_path}/t", ["session_id"], range(B.BUCKETS), None, "r1")
    stored = B.read_buckets(spark, f"{tmp_path}/t", "r1")
    assert _rows(stored) == _rows(PR.dedupe_events(raw))
    only = B.buckets_of(stored.where("session_id = 's1'"), ["session_id"])
    assert "s1" in {r["session_id"] for r in B.read_buckets(spark, f"{tmp_path}/t", "r1", only).collect()}
