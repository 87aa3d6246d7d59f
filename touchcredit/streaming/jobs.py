"""Structured Streaming jobs over the touch log.

The touch log is read as a file stream. Each micro-batch is applied to
stored tables with ``foreachBatch`` using the same DataFrame operators as the
batch jobs, and every table a batch writes is tagged with the batch id. The
last table a batch writes is its commit; before doing any work a batch checks
whether its id is already committed, so a batch replayed after a restart
changes nothing, and a batch that stopped part way is redone from the state
of the previous committed batch. Stream progress itself is checkpointed in
the shared folder, so a restarted query neither loses nor repeats input
files.

Why not built-in streaming state: the touch log's time columns are
wall-clock (``timestamp_ntz``), exact distinct counts and row numbering are
not available in streaming aggregations, and a late touch changes every
credit of its user's path. Keeping state as tables and recomputing only the
affected sessions, users, windows or keys gives exact results at any batch
size.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.functions.text import normalized
from touchcredit.operators import profiling as PR
from touchcredit.operators import staging as S
from touchcredit.operators.sessions import visits
from touchcredit.plans import core
from touchcredit.plans.incremental import at_tag, changed_rows, committed_tag, refresh_affected, upsert_sessions
from touchcredit.sources.buckets import all_but, buckets_of, read_buckets, store_rows, write_buckets
from touchcredit.sources.readers import source_path
from touchcredit.sources.schemas import RAW_EVENTS, SOURCE_SCHEMAS
from touchcredit.sources.sinks import child_folders, materialize, path_exists, table_root, write_version

VISIT_SCHEMA = "user_id string, visit_start timestamp_ntz, visit_end timestamp_ntz, touches bigint, first_channel string"
HOURLY_SCHEMA = "window_start timestamp_ntz, channel string, touches bigint, users bigint"


def stream_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """A file stream over source ``name`` under its declared schema.

    The source may be a folder of files or a single file; new files appearing
    under the folder are picked up as they land.
    """
    path = source_path(location, name)
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now with ``handler`` per micro-batch, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _tag(batch_id: int) -> str:
    return f"b{batch_id:012d}"


def _with_other_buckets(spark: SparkSession, path: str, tag: str | None, changed: list[int], rows: DataFrame) -> DataFrame:
    """``rows``, the new contents of the changed buckets, with the rest of the table."""
    others = read_buckets(spark, path, tag, all_but(changed))
    return rows if others is None else rows.unionByName(others)


def _stream_base(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{table_root(spark, source_dir)}/streams/{name}"


# ---- touch ingest and visits -------------------------------------------------


def staged_current(current: DataFrame) -> DataFrame:
    """Staged view of session-current raw rows: the filter and normalization of staging."""
    return S.stage_events(current)


def ingest_batch(spark: SparkSession, base: str, batch: DataFrame, batch_id: int) -> None:
    """Upsert one micro-batch into the session-current table and restate affected users' visits."""
    tag = _tag(batch_id)
    committed = committed_tag(spark, f"{base}/current")
    if committed is not None and committed >= tag:
        return
    batch = batch.where(F.col("session_id").isNotNull())
    sessions = buckets_of(batch, ["session_id"])
    current = read_buckets(spark, f"{base}/current", committed, sessions)
    merged = store_rows(upsert_sessions(current, batch), f"{base}/current", ["session_id"])
    users = batch.select("user_id")
    if current is not None:
        replaced = current.join(batch.select("session_id").distinct(), "session_id", "left_semi")
        users = users.unionByName(replaced.select("user_id"))
    affected = users.where(F.col("user_id").isNotNull()).distinct()
    changed = buckets_of(affected, ["user_id"])
    old_visits = read_buckets(spark, f"{base}/visits", committed, changed)
    staged = staged_current(_with_other_buckets(spark, f"{base}/current", committed, sessions, merged.read()))
    fresh = visits(staged if current is None else staged.join(affected, "user_id", "left_semi"))
    all_visits = old_visits.join(affected, "user_id", "left_anti").unionByName(fresh) if old_visits is not None else fresh
    write_buckets(all_visits, f"{base}/visits", ["user_id"], changed, committed, tag)
    write_buckets(merged, f"{base}/current", ["session_id"], sessions, committed, tag)


def run_ingest(spark: SparkSession, source_dir: str) -> str:
    """Run the ingest stream over everything available; return its state folder."""
    base = _stream_base(spark, source_dir, "ingest")
    run_to_end(
        stream_source(spark, "raw_events", source_dir),
        lambda df, bid: ingest_batch(df.sparkSession, base, df, bid),
        f"{base}/_checkpoint",
    )
    return base


def _committed(spark: SparkSession, base: str, table: str, commit: str, schema) -> DataFrame:
    tag = committed_tag(spark, f"{base}/{commit}")
    found = read_buckets(spark, f"{base}/{table}", tag)
    if found is None:
        return spark.createDataFrame([], schema)
    return found


def stream_touch_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the touch log as it streams in, one current row per session id."""
    base = run_ingest(spark, source_dir)
    return staged_current(_committed(spark, base, "current", "current", RAW_EVENTS))


def stream_user_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits (gaps over 30 minutes) of the streamed, session-current touches."""
    base = run_ingest(spark, source_dir)
    return _committed(spark, base, "visits", "current", VISIT_SCHEMA)


# ---- hourly channel counts ---------------------------------------------------

MAX_LATENESS_HOURS = 48


def _hour(time: Column) -> Column:
    """The wall-clock hour of a time, whatever the session's time zone."""
    return F.make_timestamp_ntz(F.year(time), F.month(time), F.day(time), F.hour(time), F.lit(0), F.lit(0))


def _counted(first_rows: DataFrame) -> DataFrame:
    """First deliveries that count: staged-valid and loaded within the lateness bound."""
    lag = F.timestamp_diff("MICROSECOND", F.col("event_timestamp"), F.col("loaded_at"))
    return (
        S.require_columns(first_rows)
        .where(lag <= MAX_LATENESS_HOURS * 3_600 * 1_000_000)
        .select(
            _hour(F.col("event_timestamp")).alias("window_start"),
            normalized(F.col("channel")).alias("channel"),
            "user_id",
        )
    )


def _closed(latest: Column) -> Column:
    """Whether a first delivery can neither change nor be joined by others of its hour that count.

    Rows arrive in the order of ``loaded_at``, so all that follow were loaded at ``latest`` or after.
    """
    hour_ends = F.timestamp_add("HOUR", F.lit(1 + MAX_LATENESS_HOURS), _hour(F.col("event_timestamp")))
    return (F.col("loaded_at") < latest) & F.coalesce(hour_ends <= latest, F.lit(True))


def hourly_batch(spark: SparkSession, base: str, batch: DataFrame, batch_id: int) -> None:
    """Count one micro-batch's first deliveries and restate the open hours.

    ``open`` holds the first deliveries of hours that can still change. An hour closes
    ``MAX_LATENESS_HOURS`` after it ends: its counts stay as they are, and of its
    deliveries only the session ids are kept, in ``seen``, to know repeats by.
    """
    tag = _tag(batch_id)
    committed = committed_tag(spark, f"{base}/counts")
    if committed is not None and committed >= tag:
        return
    batch = batch.where(F.col("session_id").isNotNull())
    seen = read_buckets(spark, f"{base}/seen", committed, buckets_of(batch, ["session_id"]))
    new = batch if seen is None else batch.join(seen, "session_id", "left_anti").select(batch.columns)
    before = at_tag(spark, f"{base}/open", committed)
    first = materialize(PR.pick_per_session(new if before is None else before.unionByName(new), latest=False))
    closed = _closed(F.lit(first.agg(F.max("loaded_at")).first()[0]).cast("timestamp_ntz"))

    fresh = _counted(first).groupBy("window_start", "channel").agg(
        F.count(F.lit(1)).alias("touches"), F.count_distinct("user_id").alias("users")
    )
    windows = fresh.select("window_start", "channel")
    if before is not None:
        windows = windows.union(_counted(before).select("window_start", "channel")).distinct()
    changed = buckets_of(windows, ["window_start", "channel"])
    counts = read_buckets(spark, f"{base}/counts", committed, changed)
    if counts is not None:
        same = F.col("c.window_start").eqNullSafe(F.col("w.window_start")) & F.col("c.channel").eqNullSafe(F.col("w.channel"))
        fresh = counts.alias("c").join(windows.alias("w"), same, "left_anti").unionByName(fresh)

    done = first.where(closed).select("session_id")
    added = buckets_of(done, ["session_id"])
    known = read_buckets(spark, f"{base}/seen", committed, added)
    write_buckets(done if known is None else known.unionByName(done), f"{base}/seen", ["session_id"], added, committed, tag)
    write_version(first.where(~closed), f"{base}/open", tag=tag)
    write_buckets(fresh, f"{base}/counts", ["window_start", "channel"], changed, committed, tag)


def stream_hourly_channel_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly touch and user counts per channel from the stream, ignoring rows over 48 hours late."""
    base = _stream_base(spark, source_dir, "hourly")
    run_to_end(
        stream_source(spark, "raw_events", source_dir),
        lambda df, bid: hourly_batch(df.sparkSession, base, df, bid),
        f"{base}/_checkpoint",
    )
    return _committed(spark, base, "counts", "counts", HOURLY_SCHEMA)


# ---- attributed revenue --------------------------------------------------------


def _batch_folders(spark: SparkSession, base: str) -> dict[str, str]:
    """One complete touches folder per batch tag (folders are ``<tag>-<attempt id>``)."""
    found: dict[str, str] = {}
    for name in child_folders(spark, f"{base}/touches"):
        if path_exists(spark, f"{base}/touches/{name}/_SUCCESS"):
            found.setdefault(name.split("-", 1)[0], f"{base}/touches/{name}")
    return found


def revenue_batch(spark: SparkSession, source_dir: str, base: str, batch: DataFrame, batch_id: int) -> None:
    """Append a micro-batch's staged touches and restate revenue of the keys its users touch."""
    tag = _tag(batch_id)
    committed = committed_tag(spark, f"{base}/revenue")
    if committed is not None and committed >= tag:
        return
    staged = S.stage_events(batch)
    if tag not in _batch_folders(spark, base):
        staged.write.mode("errorifexists").parquet(f"{base}/touches/{tag}-{uuid.uuid4().hex[:8]}")
    _restate(spark, source_dir, base, staged, committed, tag)


def apply_changed_orders(spark: SparkSession, source_dir: str, base: str) -> None:
    """Restate revenue for orders that changed since the last batch; no new touch is needed for that."""
    committed = committed_tag(spark, f"{base}/revenue")
    seen = at_tag(spark, f"{base}/conversions_seen", committed)
    if seen is not None and not changed_rows(core.staged_conversions(spark, source_dir), seen).isEmpty():
        none = S.stage_events(core.raw_events(spark, source_dir)).limit(0)
        _restate(spark, source_dir, base, none, committed, f"{committed.split('r')[0]}r{time.time_ns()}")


def _restate(spark: SparkSession, source_dir: str, base: str, new_touches: DataFrame, committed: str | None, tag: str) -> None:
    folders = [f for t, f in sorted(_batch_folders(spark, base).items()) if t <= tag]
    refresh_affected(
        spark,
        base,
        events_so_far=spark.read.schema(new_touches.schema).parquet(*folders),
        new_touches=new_touches,
        conversions=core.staged_conversions(spark, source_dir),
        spend=core.staged_spend(spark, source_dir),
        old_tag=committed,
        new_tag=tag,
        with_report=False,
    )


def stream_attributed_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue mart kept current as touches stream in, restating affected keys."""
    base = _stream_base(spark, source_dir, "revenue")
    run_to_end(
        stream_source(spark, "raw_events", source_dir),
        lambda df, bid: revenue_batch(df.sparkSession, source_dir, base, df, bid),
        f"{base}/_checkpoint",
    )
    apply_changed_orders(spark, source_dir, base)
    stored = read_buckets(spark, f"{base}/revenue", committed_tag(spark, f"{base}/revenue"))
    return core.revenue(spark, source_dir) if stored is None else stored
