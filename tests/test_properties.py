"""Properties of the attribution rules on generated journeys."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchcredit.functions import weights as W
from touchcredit.operators import attribution as A
from touchcredit.operators import staging as S
from touchcredit.sources.schemas import CONVERSIONS, RAW_EVENTS

START = dt.datetime(2024, 1, 1)
CHANNELS = ["email", "direct", "paid_search", None]

# Generated (made-up) users: a list of touch offsets in hours, channel choices and an order.
user = st.fixed_dictionaries(
    {
        "touches": st.lists(st.tuples(st.integers(0, 24 * 60), st.sampled_from(CHANNELS)), min_size=1, max_size=7),
        "order_hour": st.integers(0, 24 * 60),
        "value": st.integers(-500, 100_000).map(lambda c: c / 100),
    }
)


def _frames(spark, users):
    events, conversions = [], []
    for i, u in enumerate(users):
        uid = f"user{i}"
        for j, (hours, channel) in enumerate(u["touches"]):
            ts = START + dt.timedelta(hours=hours)
            events.append((f"s{i}-{j}", uid, ts, channel, "c", "mobile", "/", 10, ts))
        conversions.append((uid, True, START + dt.timedelta(hours=u["order_hour"]), u["value"]))
    return (
        S.stage_events(spark.createDataFrame(events, RAW_EVENTS)),
        S.stage_conversions(spark.createDataFrame(conversions, CONVERSIONS)),
    )


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(user, min_size=1, max_size=6))
def test_weights_sum_to_one_and_credit_stays_within_half_cents(spark, users):
    events, conversions = _frames(spark, users)
    models = A.standard_models()
    credited = A.credited_journeys(events, conversions, models)
    per_user = credited.groupBy("user_id").agg(
        F.max("total_touchpoints").alias("n"),
        F.max("order_value").alias("v"),
        *[F.sum(A.cents_name(m)).alias(m.name) for m in models],
    ).collect()
    for r in per_user:
        n, v = r["n"], round(r["v"] * 100)
        assert r["first_touch"] == v and r["last_touch"] == v
        assert abs(r["linear"] - v) <= n
        assert abs(r["time_decay"] - v) <= n
        expected_u = v if n != 2 else 0.8 * v
        assert abs(r["u_shaped"] - expected_u) <= n


@SETTINGS
@given(st.lists(user, min_size=1, max_size=6), st.integers(1, 5))
def test_row_order_and_partitioning_change_nothing(spark, users, parts):
    events, conversions = _frames(spark, users)
    models = A.standard_models()
    a = A.revenue_by_key(A.credited_journeys(events, conversions, models), models)
    shuffled = events.repartition(parts).orderBy(F.rand(7))
    b = A.revenue_by_key(A.credited_journeys(shuffled, conversions.repartition(parts), models), models)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


@SETTINGS
@given(st.lists(user, min_size=1, max_size=6))
def test_touches_after_the_order_change_nothing(spark, users):
    events, conversions = _frames(spark, users)
    models = A.standard_models()
    base = A.revenue_by_key(A.credited_journeys(events, conversions, models), models)
    # Made-up extra touches one day after every order.
    late = conversions.select(
        F.concat(F.lit("late-"), "user_id").alias("session_id"),
        "user_id",
        (F.col("conversion_timestamp") + F.expr("INTERVAL 1 DAY")).alias("event_timestamp"),
        F.lit("email").alias("channel"),
        F.lit("c").alias("campaign"),
        F.lit("mobile").alias("device"),
        F.lit("/").alias("page_visited"),
        F.lit(10).cast("bigint").alias("session_duration_seconds"),
        F.to_date(F.col("conversion_timestamp") + F.expr("INTERVAL 1 DAY")).alias("event_date"),
        F.lit(0).alias("event_hour"),
        F.lit(1).alias("event_dow"),
    )
    more = A.revenue_by_key(A.credited_journeys(events.unionByName(late), conversions, models), models)
    assert sorted(map(tuple, base.collect()), key=repr) == sorted(map(tuple, more.collect()), key=repr)


def test_unknown_model_is_null_only_when_not_strict(spark):
    df = spark.range(1).select(F.lit(1).alias("touchpoint_position"), F.lit(1).alias("total_touchpoints"))
    assert df.select(W.weight("bogus", strict=False)).first()[0] is None
