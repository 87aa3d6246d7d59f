"""Incremental maintenance of the touch table, the journeys and the marts.

Each run reads the raw touches loaded after the stored high-water mark, up
to a cut-off, and updates stored tables. The high-water mark is written in
the name of the table version it produced, so it is committed together with
the data: a run that stops part way leaves the previous version (and mark)
in place and the next run redoes the work. Runs are idempotent: repeating a
run with the same cut-off reads nothing new and changes nothing.

Only what changed is recomputed: users with a
new touch or a changed conversion (all of their journey, since one late
touch shifts every position and weight in the path); report keys those
users touch or touched, plus keys of new spend lines. Stored tables are cut
into hash buckets, and only buckets with affected keys are written anew.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.operators import attribution as A
from touchcredit.operators import journeys as J
from touchcredit.operators import profiling as PR
from touchcredit.operators import reports as R
from touchcredit.operators import staging as S
from touchcredit.plans import core
from touchcredit.sources.buckets import BUCKETS, PIECE, buckets_of, deal_rows, in_place, read_buckets, write_buckets
from touchcredit.sources.sinks import latest_version, materialize, table_root, version_tag, version_with_tag, write_version

_EPOCH = dt.datetime(1970, 1, 1)


def _mark_to_tag(mark: dt.datetime) -> str:
    return f"hwm{int((mark - _EPOCH).total_seconds() * 1_000_000)}"


def _tag_to_mark(tag: str | None) -> dt.datetime | None:
    if not tag or not tag.startswith("hwm"):
        return None
    return _EPOCH + dt.timedelta(microseconds=int(tag[3:].split("r")[0]))


def _ntz(mark: dt.datetime) -> Column:
    return F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz")


def new_rows(raw_events: DataFrame, mark: dt.datetime | None, cutoff: dt.datetime) -> DataFrame:
    """Raw touches loaded after ``mark`` and at or before ``cutoff``."""
    cond = F.col("loaded_at") <= _ntz(cutoff)
    if mark is not None:
        cond = cond & (F.col("loaded_at") > _ntz(mark))
    return raw_events.where(cond)


def load_cutoffs(raw_events: DataFrame, runs: int) -> list[dt.datetime]:
    """``runs`` cut-offs spreading the load times evenly, the last one the newest load."""
    bounds = raw_events.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return []
    step = (hi - lo) / runs
    return [lo + step * (i + 1) for i in range(runs - 1)] + [hi]


# ---- touch table merged by session ------------------------------------------


def upsert_sessions(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge new raw rows into a table keyed by session id; the latest load wins.

    A session's stored row and its new rows compete under the usual order; a stored row
    without new ones stays as it is. The rows come dealt for ``write_buckets``, so that
    each is moved only once.
    """
    incoming = incoming.where(F.col("session_id").isNotNull())
    rows = incoming if current is None else current.unionByName(incoming)
    return PR.pick_per_session(deal_rows(rows, ["session_id"]), within=[PIECE])


def merge_events_run(spark: SparkSession, raw_events: DataFrame, target: str, cutoff: dt.datetime) -> bool:
    """One run of the session merge up to ``cutoff``; True when a new version was written."""
    old_tag = committed_tag(spark, target)
    mark = _tag_to_mark(old_tag)
    if mark is not None and cutoff <= mark:
        return False
    batch = new_rows(raw_events, mark, cutoff).where(F.col("session_id").isNotNull())
    changed = buckets_of(batch, ["session_id"])
    merged = upsert_sessions(read_buckets(spark, target, old_tag, changed), batch)
    write_buckets(merged, target, ["session_id"], changed, old_tag, _mark_to_tag(cutoff))
    return True


def incremental_event_merge(spark: SparkSession, source_dir: str, runs: int = 4) -> DataFrame:
    """Merge the touch log into a session-keyed table over successive load cut-offs."""
    raw = core.raw_events(spark, source_dir)
    target = f"{table_root(spark, source_dir)}/raw_events_merged"
    for cutoff in load_cutoffs(raw, runs):
        merge_events_run(spark, raw, target, cutoff)
    table = read_buckets(spark, target, committed_tag(spark, target))
    return table if table is not None else PR.dedupe_events(raw.limit(0))


# ---- journeys and marts refreshed for affected users and keys ---------------

_KEYS = ("event_date", "channel", "campaign")
_REPORT_KEYS = ("report_date", "channel", "campaign")
_JOURNEYS = "credited_journeys"
#: 1 on a user's first journey row at a report key, 0 on the others; NULL if the user's rows were not all in one task.
_FIRST = "_first_at_key"
#: Tag of the run that last rebuilt a stored journey row.
_RUN = "_run"
#: Files per bucket from which on a run writes the bucket's unchanged rows into fewer.
_MOST_FILES = 32


def changed_rows(current: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Distinct rows that one snapshot holds more often than the other."""
    if previous is None:
        return current.distinct()
    both = current.withColumn("_n", F.lit(1)).unionByName(previous.withColumn("_n", F.lit(-1)))
    return both.groupBy(*current.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0").drop("_n")


def _key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(right[k])
        cond = part if cond is None else cond & part
    return left.join(right, cond, how)


def at_tag(spark: SparkSession, path: str, tag: str | None) -> DataFrame | None:
    """The version of a stored table that a run or batch wrote, under the schema it was written with."""
    version = version_with_tag(spark, path, tag) if tag else None
    return spark.read.parquet(version) if version else None


def committed_tag(spark: SparkSession, commit_table: str) -> str | None:
    """Tag of the newest complete version of a run's commit table."""
    version = latest_version(spark, commit_table)
    return version_tag(version) if version else None


def _with_first_rows(journeys: DataFrame) -> DataFrame:
    """Mark each user's first row at every key, so that buyers are counted without moving rows.

    The rows are dealt for ``write_buckets`` and stay where they are. A user with very many
    rows lies in several pieces; those rows are left to an ordinary distinct count.
    """
    all_here = F.count(F.lit(1)).over(Window.partitionBy(PIECE, "user_id")) == F.col("total_touchpoints")
    at_key = Window.partitionBy(PIECE, "user_id", *_KEYS).orderBy("touchpoint_position")
    return journeys.withColumn(_FIRST, F.when(all_here, (F.row_number().over(at_key) == 1).cast("int")))


def _buyers() -> Column:
    """Number of distinct users of rows marked by ``_with_first_rows``."""
    return F.coalesce(F.sum(_FIRST), F.lit(0)) + F.count_distinct(F.when(F.col(_FIRST).isNull(), F.col("user_id")))


def _rebuilt(matched: DataFrame, new_tag: str) -> DataFrame:
    """Journey rows as they are stored, from all matched touches of their users."""
    return _with_first_rows(A.credited_matches(matched, A.standard_models(), for_buckets=True)).withColumn(_RUN, F.lit(new_tag))


def _refresh_journeys(
    spark: SparkSession,
    path: str,
    events_so_far: DataFrame,
    new_touches: DataFrame,
    conversions: DataFrame,
    old_conversions: DataFrame | None,
    old_tag: str | None,
    new_tag: str,
) -> DataFrame:
    """Rebuild the stored journeys of affected users; the report keys that these users touch or touched.

    Old touches keep their orders unless these changed. So the stored rows of an affected
    user are only numbered again together with those of new touches, and the log is read
    for users with changed orders alone.
    """
    if old_tag is None:
        rebuilt = _rebuilt(J.matched_touches(events_so_far, conversions), new_tag)
        write_buckets(rebuilt, path, ["user_id"], range(BUCKETS), None, new_tag)
        return read_buckets(spark, path, new_tag).select(*_KEYS)

    reordered = materialize(changed_rows(conversions, old_conversions).select("user_id").where("user_id IS NOT NULL").distinct())
    # Users without orders have no journeys.
    buyers = new_touches.select("user_id").distinct().join(conversions, "user_id", "left_semi")
    affected = materialize(buyers.unionByName(reordered).distinct())
    changed = buckets_of(affected, ["user_id"])
    stored = read_buckets(spark, path, old_tag, changed)
    touches, known = new_touches, stored.join(affected, "user_id", "left_semi")
    orders_changed = not reordered.isEmpty()
    if orders_changed:
        known = known.join(reordered, "user_id", "left_anti")
        again = events_so_far.join(reordered, "user_id", "left_semi")
        touches = touches.join(reordered, "user_id", "left_anti").unionByName(again)
    matched = known.select(*J.MATCHED_COLUMNS).unionByName(J.matched_touches(touches, conversions))
    rebuilt = _rebuilt(matched, new_tag)

    # Other users' rows lie in their buckets already. They move only to put many small files together.
    place = deal_rows if len(stored.inputFiles()) > _MOST_FILES * len(changed) else in_place
    others = place(stored.join(affected, "user_id", "left_anti"), ["user_id"])
    write_buckets(others.unionByName(rebuilt), path, ["user_id"], changed, old_tag, new_tag)
    keys = read_buckets(spark, path, new_tag, changed).where(F.col(_RUN) == new_tag).select(*_KEYS)
    return keys.unionByName(stored.join(reordered, "user_id", "left_semi").select(*_KEYS)) if orders_changed else keys


def refresh_affected(
    spark: SparkSession,
    base: str,
    events_so_far: DataFrame,
    new_touches: DataFrame,
    conversions: DataFrame,
    spend: DataFrame,
    old_tag: str | None,
    new_tag: str,
    with_report: bool = True,
) -> None:
    """Rebuild stored journeys, revenue (and report) for users and keys affected by new touches.

    Tables live under ``base`` as ``credited_journeys``, ``revenue``, ``report``,
    ``conversions_seen`` and ``spend_seen``; every one is read at ``old_tag``
    (the last committed run) and written at ``new_tag``. The last table
    written (the report, or the revenue without a report) is the commit.
    Journeys are stored with their credit, so revenue is summed from the rows at
    affected keys alone.
    """
    journeys = f"{base}/{_JOURNEYS}"
    if old_tag and version_with_tag(spark, journeys, old_tag) is None:
        old_tag = None  # tables without stored credit are built anew
    old_conversions = at_tag(spark, f"{base}/conversions_seen", old_tag)
    old_spend = at_tag(spark, f"{base}/spend_seen", old_tag)
    keys = _refresh_journeys(spark, journeys, events_so_far, new_touches, conversions, old_conversions, old_tag, new_tag)
    if with_report:
        spend_keys = changed_rows(spend, old_spend).select(F.col("spend_date").alias("event_date"), "channel", "campaign")
        keys = keys.unionByName(spend_keys)
    keys = materialize(keys.distinct())
    changed = buckets_of(keys, _KEYS)

    credited = _key_match(read_buckets(spark, journeys, new_tag), keys, _KEYS, "left_semi")
    fresh_revenue = A.revenue_by_key(credited, A.standard_models(), users=_buyers())
    old_revenue = read_buckets(spark, f"{base}/revenue", old_tag, changed)
    revenue = (
        _key_match(old_revenue, keys, _KEYS, "left_anti").unionByName(fresh_revenue)
        if old_revenue is not None
        else fresh_revenue
    )
    write_version(conversions, f"{base}/conversions_seen", tag=new_tag)
    write_buckets(revenue, f"{base}/revenue", _KEYS, changed, old_tag, new_tag)
    if not with_report:
        return
    revenue = read_buckets(spark, f"{base}/revenue", new_tag, changed)

    report_keys = keys.select(F.col("event_date").alias("report_date"), "channel", "campaign")
    dated_spend = spend.withColumnRenamed("spend_date", "report_date")
    spend_at_keys = _key_match(dated_spend, report_keys, _REPORT_KEYS, "left_semi").withColumnRenamed(
        "report_date", "spend_date"
    )
    revenue_at_keys = _key_match(revenue, keys, _KEYS, "left_semi")
    fresh_report = R.with_kpis(R.join_spend(revenue_at_keys, R.rollup_spend(spend_at_keys)))
    old_report = read_buckets(spark, f"{base}/report", old_tag, changed)
    report = (
        _key_match(old_report, report_keys, _REPORT_KEYS, "left_anti").unionByName(fresh_report)
        if old_report is not None
        else fresh_report
    )
    write_version(spend, f"{base}/spend_seen", tag=new_tag)
    write_buckets(report, f"{base}/report", _REPORT_KEYS, changed, old_tag, new_tag)


def _base(spark: SparkSession, source_dir: str) -> str:
    return f"{table_root(spark, source_dir)}/incremental"


def refresh_run(spark: SparkSession, source_dir: str, cutoff: dt.datetime) -> bool:
    """Bring the stored journeys, revenue and report up to load time ``cutoff``.

    The report version is the commit of a run: a run that stops before it
    leaves newer journey or revenue versions that the next run ignores, since
    every table is read at the last committed mark.
    """
    base = _base(spark, source_dir)
    old_tag = committed_tag(spark, f"{base}/report")
    mark = _tag_to_mark(old_tag)
    if mark is not None and cutoff < mark:
        return False
    # Without newer touches the run still applies changed orders and spend.
    raw = core.raw_events(spark, source_dir)
    refresh_affected(
        spark,
        base,
        events_so_far=S.stage_events(raw.where(F.col("loaded_at") <= _ntz(cutoff))),
        new_touches=S.stage_events(new_rows(raw, mark, cutoff)),
        conversions=core.staged_conversions(spark, source_dir),
        spend=core.staged_spend(spark, source_dir),
        old_tag=old_tag,
        new_tag=f"{_mark_to_tag(cutoff)}r{time.time_ns()}",
    )
    return True


def _committed_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    base = _base(spark, source_dir)
    return read_buckets(spark, f"{base}/{name}", committed_tag(spark, f"{base}/report"))


def incremental_journey_refresh(spark: SparkSession, source_dir: str, runs: int = 4) -> DataFrame:
    """Keep the stored journey table current, rebuilding only affected users per run."""
    raw = core.raw_events(spark, source_dir)
    for cutoff in load_cutoffs(raw, runs):
        refresh_run(spark, source_dir, cutoff)
    stored = _committed_table(spark, source_dir, _JOURNEYS)
    return core.journeys(spark, source_dir) if stored is None else stored.select(*J.JOURNEY_COLUMNS)


def incremental_mart_refresh(spark: SparkSession, source_dir: str, runs: int = 4) -> DataFrame:
    """Keep the stored spend-efficiency report current, recomputing only affected keys per run."""
    raw = core.raw_events(spark, source_dir)
    for cutoff in load_cutoffs(raw, runs):
        refresh_run(spark, source_dir, cutoff)
    stored = _committed_table(spark, source_dir, "report")
    return core.report(spark, source_dir) if stored is None else R.sort_report(stored.select(*R.REPORT_COLUMNS))
