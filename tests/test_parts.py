"""Positions and totals over parts of equal size, with users and times that are far from even."""

import time

from pyspark.sql import Window
from pyspark.sql import functions as F

from touchcredit.operators import journeys as J
from touchcredit.operators import parts
from touchcredit.operators.parts import PART, in_parts, next_within_key, rank_within_key
from touchcredit.operators.sessions import visits
from touchcredit.plans import core

ORDER = ("t", "s")


def uneven(spark):
    """One user with a burst in a single second, one with touches over a year, and many small ones."""
    burst = spark.range(20_000).select(F.lit("burst").alias("u"), F.lit(5).alias("t"), "id")
    steady = spark.range(20_000).select(F.lit("steady").alias("u"), (F.col("id") % 365).cast("int").alias("t"), "id")
    small = spark.range(3_000).select((F.col("id") % 900).cast("string").alias("u"), F.lit(1).alias("t"), "id")
    return burst.union(steady).union(small).withColumn("s", F.sha1(F.col("id").cast("string"))).withColumn("v", F.col("id") % 7)


def test_parts_are_even(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)  # the rows are too few to fill parts
    try:
        rows = in_parts(uneven(spark).repartition(5), "u", ORDER)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in rows.groupBy(PART).count().collect()]
    assert max(sizes) <= 0.4 * sum(sizes)


def test_parts_stay_small_where_tasks_are_large(spark, monkeypatch):
    monkeypatch.setattr(parts, "PART_SIZE", "64k", raising=False)
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64m",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        assert in_parts(uneven(spark), "u", ORDER).select(PART).distinct().count() > 4
        assert {name: spark.conf.get(name) for name in settings} == settings
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_positions_equal_a_window_per_user(spark):
    ranked = rank_within_key(uneven(spark), "u", ORDER, "p", "n", {"total": F.sum("v")})
    by_user = Window.partitionBy("u")
    plain = uneven(spark).withColumns(
        {"p": F.row_number().over(by_user.orderBy(*ORDER)), "n": F.count("*").over(by_user), "total": F.sum("v").over(by_user)}
    )
    columns = ["u", "id", "p", "n", "total"]
    assert ranked.select(columns).exceptAll(plain.select(columns)).count() == 0
    assert ranked.count() == plain.count()


def test_only_large_keys_are_dealt_over_slices(spark, monkeypatch):
    monkeypatch.setattr(parts, "LARGE_KEY", 10_000)
    touches, orders = uneven(spark), uneven(spark).select("u").distinct()
    joined = parts.join_in_slices(touches, orders, "u", ["s"]).select("t.*")
    assert joined.count() == touches.count()
    slices = {r["u"]: r["n"] for r in joined.groupBy("u").agg(F.count_distinct("_slice").alias("n")).collect()}
    assert slices.pop("burst") == slices.pop("steady") == parts.SLICES
    assert set(slices.values()) == {1}


def test_a_user_with_many_orders(spark):
    """Made-up touches of one user, each matched with every later order."""
    time = F.timestamp_add("MINUTE", F.col("id").cast("int"), F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    empty = {c: F.lit(None).cast("string") for c in ("channel", "campaign", "device", "page_visited")}
    events = spark.range(300).select(
        F.col("id").cast("string").alias("session_id"), F.lit("u").alias("user_id"), time.alias("event_timestamp"), F.to_date(time).alias("event_date")
    ).withColumns({**empty, "session_duration_seconds": F.lit(1).cast("bigint")})
    orders = spark.range(300).select(
        F.lit("u").alias("user_id"), time.alias("conversion_timestamp"), F.to_date(time).alias("conversion_date"), F.lit(1.0).alias("order_value")
    )
    rows = J.build_journeys(events, orders)
    assert rows.agg(F.count("*"), F.max("touchpoint_position"), F.count_distinct("touchpoint_position")).first() == (45_150,) * 3
    own = J.order_journeys(events, orders)
    assert own.agg(F.count("*"), F.max("touchpoint_position")).first() == (300, 1)


def test_visits_of_repeated_rows(spark):
    """Every touch occurs three times; each hour is a visit of its own, however equal rows are sorted."""
    rows = [(f"u{i % 50}", f"{i // 50:03}", i // 50) for i in range(2_000)] * 3
    time = F.timestamp_add("HOUR", F.col("h"), F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    touches = spark.createDataFrame(rows, "user_id string, session_id string, h int").repartition(7)
    touches = touches.select("user_id", "session_id", time.alias("event_timestamp"), F.lit("email").alias("channel"))
    for _ in range(3):
        assert visits(touches).agg(F.count("*"), F.min("touches"), F.max("touches")).first() == (2_000, 3, 3)


def test_visits_do_not_depend_on_the_parts(spark, sf_small):
    touches = core.staged_events(spark, sf_small)
    many = sorted(map(tuple, visits(touches).collect()), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        assert sorted(map(tuple, visits(touches).collect()), key=repr) == many
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)


def test_next_value_lies_in_any_later_part(spark):
    """A value at every thousandth time and one at the very end are found from all rows before them."""
    value = F.when((F.col("t") % 1_000 == 0) | (F.col("t") == 9_999), F.col("t"))
    rows = spark.range(20_000).select((F.col("id") % 2).alias("u"), F.floor(F.col("id") / 2).cast("int").alias("t"))
    rows = rows.where("u = 0 OR t < 5000 OR t = 9999")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        found = next_within_key(rows, "u", ("t",), value, "next").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == 15_001
    for u, t, following in found:
        ahead = -(-t // 1_000) * 1_000
        assert following == (9_999 if ahead > (9_000 if u == 0 else 4_000) else ahead)


def test_next_value_within_a_user_of_many_rows(spark):
    """Only the last of 250,000 rows has a value; a search from each row to the end would take minutes."""
    rows = spark.range(250_000).select(F.lit("u").alias("u"), F.col("id").alias("t"))
    began = time.monotonic()
    found = next_within_key(rows, "u", ("t",), F.when(F.col("t") == 249_999, F.col("t")), "next")
    assert found.agg(F.count("next"), F.min("next")).first() == (250_000, 249_999)
    assert time.monotonic() - began < 60
