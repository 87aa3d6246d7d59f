"""Marketing analytics over staged touches, journeys and credit.

Per-user facts (first channel, path length, buyer flag) are computed with
ordinary aggregates keyed by user, whose map-side partial step makes a user
with millions of touches cost one partial row per task. Windows only run
over small aggregated tables (per channel, per day, per campaign series).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.money import exact_sum, from_cents, safe_ratio
from touchcredit.functions.ordering import nulls_last_key, payload
from touchcredit.functions.text import normalized, strip_query
from touchcredit.functions.weights import MODELS
from touchcredit.sources.sinks import materialize

TOUCH_ORDER: tuple[str, ...] = ("event_timestamp", "session_id", "channel", "campaign")


def buyers(staged_conversions: DataFrame) -> DataFrame:
    """Distinct user ids with at least one staged conversion, flagged ``_buyer``."""
    return staged_conversions.select("user_id").distinct().withColumn("_buyer", F.lit(True))


def user_touch_summary(staged_events: DataFrame, staged_conversions: DataFrame) -> DataFrame:
    """One profile row per user with staged touches: counts, first/last channel, span, orders."""
    key = nulls_last_key(TOUCH_ORDER, payload=["channel"])
    touches = staged_events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("touches"),
        F.count_distinct("channel").alias("distinct_channels"),
        F.min("event_timestamp").alias("first_touch_at"),
        F.max("event_timestamp").alias("last_touch_at"),
        F.min(key).alias("_first"),
        F.max(key).alias("_last"),
    )
    orders = staged_conversions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum(F.col("order_value")).alias("order_value")
    )
    return touches.join(orders, "user_id", "left").select(
        "user_id",
        "touches",
        "distinct_channels",
        "first_touch_at",
        "last_touch_at",
        payload(F.col("_first"), "channel").alias("first_channel"),
        payload(F.col("_last"), "channel").alias("last_channel"),
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        "order_value",
    )


def _buyer_facts(journeys: DataFrame) -> DataFrame:
    """Per buyer: path length, first and last channel and the position-1 order value."""
    p, n = F.col("touchpoint_position"), F.col("total_touchpoints")
    first = F.when(p == 1, F.struct(F.col("channel").alias("c"), F.col("order_value").alias("v")))
    last = F.when(p == n, F.struct(F.col("channel").alias("c")))
    return journeys.groupBy("user_id").agg(
        F.max(n).alias("total_touchpoints"),
        F.max(first).alias("_first"),
        F.max(last).alias("_last"),
    ).select(
        "user_id",
        "total_touchpoints",
        F.col("_first.c").alias("first_channel"),
        F.col("_last.c").alias("last_channel"),
        F.col("_first.v").alias("order_value"),
    )


def channel_overlap(journeys: DataFrame) -> DataFrame:
    """Buyers whose path contains both channels of each pair (a <= b, binary order).

    Each buyer's channel set is collected with a map-side combined
    ``collect_set``, so its size is bounded by the number of distinct channel
    values, and the pairs are formed inside the row from that set.
    """
    sets = journeys.where(F.col("channel").isNotNull()).groupBy("user_id").agg(
        F.array_sort(F.collect_set("channel")).alias("_set")
    )
    pairs = F.flatten(
        F.transform(
            "_set",
            lambda a, i: F.transform(F.slice("_set", i + 1, F.size("_set")), lambda b: F.struct(a.alias("a"), b.alias("b"))),
        )
    )
    return (
        sets.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a").alias("channel_a"), F.col("p.b").alias("channel_b"))
        .agg(F.count(F.lit(1)).alias("buyers"))
    )


def first_last_matrix(journeys: DataFrame) -> DataFrame:
    """Buyers and order value by (first-touch channel, last-touch channel)."""
    return (
        _buyer_facts(journeys)
        .groupBy("first_channel", "last_channel")
        .agg(F.count(F.lit(1)).alias("buyers"), exact_sum(F.col("order_value")).alias("order_value"))
    )


def journey_length_histogram(journeys: DataFrame) -> DataFrame:
    """Buyers and their order value by number of touches on the path."""
    return (
        _buyer_facts(journeys)
        .groupBy("total_touchpoints")
        .agg(F.count(F.lit(1)).alias("buyers"), exact_sum(F.col("order_value")).alias("order_value"))
    )


def time_to_conversion(journeys: DataFrame) -> DataFrame:
    """Days from first touch to order, by first-touch channel (exact micro-second sums)."""
    us = F.timestamp_diff("MICROSECOND", F.col("event_timestamp"), F.col("conversion_timestamp"))
    day_us = 86_400.0 * 1_000_000
    return (
        journeys.where(F.col("touchpoint_position") == 1)
        .withColumn("_us", us)
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("_us").alias("_sum"),
            F.min("_us").alias("_min"),
            F.max("_us").alias("_max"),
        )
        .select(
            "channel",
            "buyers",
            (F.col("_sum").cast("double") / F.col("buyers").cast("double") / day_us).alias("avg_days"),
            (F.col("_min").cast("double") / day_us).alias("min_days"),
            (F.col("_max").cast("double") / day_us).alias("max_days"),
        )
    )


def conversion_paths(journeys: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most common channel sequences among buyers.

    Paths are counted by their length and two fingerprints over (position,
    channel), so a long path is never held in one row to be counted. Only paths
    with enough buyers to be listed are written out, from one buyer each. Ties in
    buyers are broken by the path in binary order.
    """
    label = F.coalesce(F.col("channel"), F.lit("(none)"))
    per_user = journeys.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.bit_xor(F.xxhash64("touchpoint_position", label)).alias("_a"),
        F.bit_xor(F.xxhash64(label, F.lit("path"), "touchpoint_position")).alias("_b"),
        F.max(F.when(F.col("touchpoint_position") == 1, F.col("order_value"))).alias("order_value"),
    )
    counted = materialize(
        per_user.groupBy("_n", "_a", "_b").agg(
            F.count(F.lit(1)).alias("buyers"),
            exact_sum(F.col("order_value")).alias("order_value"),
            F.min("user_id").alias("user_id"),
        )
    )
    enough = counted.orderBy(F.col("buyers").desc()).limit(top).agg(F.min("buyers")).first()[0] or 0
    likely = counted.where(F.col("buyers") >= enough).select("user_id", "buyers", F.col("order_value").alias("_value"))
    steps = F.array_sort(F.collect_list(F.struct("touchpoint_position", label.alias("c"))))
    written = (
        journeys.join(likely, "user_id")
        .groupBy("user_id", "buyers", "_value")
        .agg(F.array_join(F.transform(steps, lambda s: s.getField("c")), " > ").alias("path"))
    )
    ranked = written.orderBy(F.col("buyers").desc(), F.col("path").asc()).limit(top)
    rank = F.row_number().over(Window.orderBy(F.col("buyers").desc(), F.col("path").asc()))
    return ranked.select(rank.cast("int").alias("path_rank"), "path", "buyers", F.col("_value").alias("order_value"))


def _first_touch_per_user(staged_events: DataFrame) -> DataFrame:
    key = nulls_last_key(TOUCH_ORDER, payload=["channel"])
    return staged_events.groupBy("user_id").agg(F.min(key).alias("_k")).select(
        "user_id", payload(F.col("_k"), "channel").alias("first_channel")
    )


def conversion_rate_by_first_channel(staged_events: DataFrame, staged_conversions: DataFrame) -> DataFrame:
    """Users, buyers and conversion rate by the channel of each user's first touch."""
    users = _first_touch_per_user(staged_events).join(buyers(staged_conversions), "user_id", "left")
    return users.groupBy("first_channel").agg(
        F.count(F.lit(1)).alias("users"), F.count("_buyer").alias("buyers")
    ).withColumn("conversion_rate", safe_ratio(F.col("buyers"), F.col("users")))


def assist_ratio(journeys: DataFrame) -> DataFrame:
    """How often each channel closes a purchase versus assists it."""
    p, n = F.col("touchpoint_position"), F.col("total_touchpoints")
    return (
        journeys.groupBy("channel")
        .agg(
            F.count_distinct(F.when(p == n, F.col("user_id"))).alias("closing_buyers"),
            F.count_distinct(F.when(p < n, F.col("user_id"))).alias("assisting_buyers"),
        )
        .withColumn("assist_ratio", safe_ratio(F.col("assisting_buyers"), F.col("closing_buyers")))
    )


def _rate_by(staged_events: DataFrame, staged_conversions: DataFrame, by: Column, name: str) -> DataFrame:
    users = staged_events.select(by.alias(name), "user_id").distinct()
    return (
        users.join(buyers(staged_conversions), "user_id", "left")
        .groupBy(name)
        .agg(F.count(F.lit(1)).alias("users"), F.count("_buyer").alias("buyers"))
        .withColumn("conversion_rate", safe_ratio(F.col("buyers"), F.col("users")))
    )


def device_conversion_rate(staged_events: DataFrame, staged_conversions: DataFrame) -> DataFrame:
    """Users, buyers and conversion rate per device; a user on two devices counts under both."""
    return _rate_by(staged_events, staged_conversions, F.col("device"), "device")


def landing_page_conversion(staged_events: DataFrame, staged_conversions: DataFrame) -> DataFrame:
    """Touches, users, buyers and conversion rate per landing page, query strings stripped."""
    page = normalized(strip_query(F.col("page_visited")))
    per_user = staged_events.groupBy(page.alias("page"), "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_user.join(buyers(staged_conversions), "user_id", "left")
        .groupBy("page")
        .agg(
            F.sum("_n").cast("bigint").alias("touches"),
            F.count(F.lit(1)).alias("users"),
            F.count("_buyer").alias("buyers"),
        )
        .withColumn("conversion_rate", safe_ratio(F.col("buyers"), F.col("users")))
    )


def hour_weekday_heatmap(staged_events: DataFrame) -> DataFrame:
    """Touch volume and distinct users by weekday (Sunday 1) and hour of day."""
    return staged_events.groupBy("event_dow", "event_hour").agg(
        F.count(F.lit(1)).alias("touches"), F.count_distinct("user_id").alias("users")
    )


def top_users(staged_events: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` users by staged touches (ties by user id), with their share of all touches."""
    per_user = staged_events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("touches"),
        F.count_distinct("session_id").alias("distinct_sessions"),
        F.min("event_timestamp").alias("first_touch_at"),
        F.max("event_timestamp").alias("last_touch_at"),
    )
    leaders = per_user.orderBy(F.col("touches").desc(), F.col("user_id").asc()).limit(top)
    total = staged_events.agg(F.count(F.lit(1)).alias("_all")).withColumn("_one", F.lit(1))
    rank = F.row_number().over(Window.orderBy(F.col("touches").desc(), F.col("user_id").asc()))
    return (
        leaders.withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .select(
            rank.cast("int").alias("user_rank"),
            "user_id",
            "touches",
            "distinct_sessions",
            (F.col("touches").cast("double") / F.col("_all").cast("double")).alias("share"),
            "first_touch_at",
            "last_touch_at",
        )
    )


def unattributed_conversions(staged_conversions: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Staged orders with no touch of their user at or before the order time, and why."""
    earliest = staged_events.groupBy("user_id").agg(F.min("event_timestamp").alias("_first_touch"))
    return (
        staged_conversions.join(earliest, "user_id", "left")
        .where(F.col("_first_touch").isNull() | (F.col("_first_touch") > F.col("conversion_timestamp")))
        .select(
            "user_id",
            "conversion_timestamp",
            "order_value",
            F.when(F.col("_first_touch").isNull(), F.lit("no_touches")).otherwise(F.lit("touches_after_order")).alias("reason"),
        )
    )


def post_conversion_touches(flagged: DataFrame, staged_conversions: DataFrame) -> DataFrame:
    """Buyers' touches after their order (excluded from attribution), per channel."""
    return (
        flagged.where(~F.col("is_converted_user"))
        .join(buyers(staged_conversions), "user_id", "inner")
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("touches"), F.count_distinct("user_id").alias("buyers"))
    )


def cohort_conversion(staged_events: DataFrame, journeys: DataFrame) -> DataFrame:
    """Users, buyers, revenue and conversion rate by the week of each user's first touch."""
    cohorts = staged_events.groupBy("user_id").agg(
        F.trunc(F.min("event_date"), "week").alias("week_start")
    )
    facts = _buyer_facts(journeys).select("user_id", F.lit(True).alias("_buyer"), "order_value")
    return (
        cohorts.join(facts, "user_id", "left")
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count("_buyer").alias("buyers"),
            exact_sum(F.col("order_value")).alias("revenue"),
        )
        .withColumn("conversion_rate", safe_ratio(F.col("buyers"), F.col("users")))
    )


def last_non_direct(journeys: DataFrame) -> DataFrame:
    """Revenue to each buyer's last non-direct touch (or last touch if all are direct)."""
    row = F.struct(
        F.col("touchpoint_position").alias("p"),
        F.col("event_date").alias("d"),
        F.col("channel").alias("c"),
        F.col("campaign").alias("k"),
        F.col("order_value").alias("v"),
    )
    not_direct = ~F.coalesce(F.col("channel") == "direct", F.lit(False))
    chosen = journeys.groupBy("user_id").agg(
        F.max(F.when(not_direct, row)).alias("_nd"), F.max(row).alias("_last")
    ).select("user_id", F.coalesce("_nd", "_last").alias("_r"))
    return chosen.groupBy(
        F.col("_r.d").alias("event_date"), F.col("_r.c").alias("channel"), F.col("_r.k").alias("campaign")
    ).agg(F.count(F.lit(1)).alias("buyers"), exact_sum(F.col("_r.v")).alias("revenue"))


def attribution_coverage(credited: DataFrame, staged_conversions: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Share of staged order value each model credits to touches."""
    credit = credited.agg(*[F.sum(f"_cents_{m}").alias(m) for m in models])
    staged = staged_conversions.agg(exact_sum(F.col("order_value")).alias("staged_order_value"))
    stacked = F.explode(
        F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("c")) for m in models])
    )
    per_model = credit.select(stacked.alias("x")).select(
        "x.model", from_cents(F.coalesce(F.col("x.c"), F.lit(0))).alias("credited_revenue")
    )
    return (
        per_model.withColumn("_one", F.lit(1))
        .join(F.broadcast(staged.withColumn("_one", F.lit(1))), "_one")
        .select(
            "model",
            "credited_revenue",
            "staged_order_value",
            F.when(F.col("staged_order_value") != 0, F.col("credited_revenue") / F.col("staged_order_value")).alias(
                "coverage"
            ),
        )
    )


def model_share(credited: DataFrame, models: Sequence[str] = MODELS) -> DataFrame:
    """Each channel's revenue and share of the total under every model.

    The per-channel table is tiny (one row per channel value), so the grand
    totals are an unpartitioned window over it.
    """
    per_channel = credited.groupBy("channel").agg(*[F.sum(f"_cents_{m}").alias(m) for m in models])
    stacked = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("c")) for m in models]))
    long = per_channel.select("channel", stacked.alias("x")).select("channel", "x.model", F.col("x.c").alias("_c"))
    total = F.sum("_c").over(Window.partitionBy("model"))
    return long.select(
        "channel",
        "model",
        from_cents(F.col("_c")).alias("revenue"),
        F.when(total != 0, F.col("_c").cast("double") / total.cast("double")).alias("share"),
    )


def revenue_without_spend(report: DataFrame) -> DataFrame:
    """Channel and campaign pairs earning revenue on days with no spend."""
    return (
        report.where((F.col("total_spend") == 0) & F.col("converted_users").isNotNull())
        .groupBy("channel", "campaign")
        .agg(
            F.count(F.lit(1)).alias("days"),
            exact_sum(F.col("revenue_linear")).alias("revenue_linear"),
            exact_sum(F.col("revenue_last_touch")).alias("revenue_last_touch"),
        )
    )


def spend_without_revenue(report: DataFrame) -> DataFrame:
    """Channel and campaign pairs with spend on days that earned no revenue."""
    return (
        report.where(F.col("converted_users").isNull())
        .groupBy("channel", "campaign")
        .agg(
            F.count(F.lit(1)).alias("days"),
            exact_sum(F.col("total_spend")).alias("total_spend"),
            F.sum("total_impressions").cast("bigint").alias("total_impressions"),
        )
    )


def coverage_gaps(staged_events: DataFrame, staged_spend: DataFrame) -> DataFrame:
    """(channel, campaign) pairs in spend but not touches, or in paid touches but not spend."""
    touches = staged_events.groupBy("channel", "campaign").agg(F.count(F.lit(1)).alias("touch_rows"))
    spend = staged_spend.groupBy("channel", "campaign").agg(exact_sum(F.col("spend_usd")).alias("spend_usd"))
    paid = staged_spend.select(F.col("channel").alias("_paid")).distinct().withColumn("_is_paid", F.lit(True))
    t, s = touches.alias("t"), spend.alias("s")
    cond = F.col("t.channel").eqNullSafe(F.col("s.channel")) & F.col("t.campaign").eqNullSafe(F.col("s.campaign"))
    in_t = F.col("t.touch_rows").isNotNull()
    both = t.join(s, cond, "full").select(
        F.when(in_t, F.col("t.channel")).otherwise(F.col("s.channel")).alias("channel"),
        F.when(in_t, F.col("t.campaign")).otherwise(F.col("s.campaign")).alias("campaign"),
        in_t.alias("in_touches"),
        F.col("s.spend_usd").isNotNull().alias("in_spend"),
        F.coalesce("t.touch_rows", F.lit(0)).cast("bigint").alias("touch_rows"),
        F.coalesce("s.spend_usd", F.lit(0.0)).alias("spend_usd"),
    )
    gaps = both.where(F.col("in_touches") != F.col("in_spend"))
    with_paid = gaps.join(paid, F.col("channel").eqNullSafe(F.col("_paid")), "left")
    return with_paid.where(F.col("in_spend") | F.col("_is_paid").isNotNull()).select(
        "channel", "campaign", "in_touches", "in_spend", "touch_rows", "spend_usd"
    )


# Funnel stages by the first segment of a landing path.
FUNNEL_STAGES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("purchase", ("order", "orders", "checkout", "thank-you")),
    ("intent", ("basket", "cart", "register", "signup")),
    ("consideration", ("shop", "plans", "pricing", "product", "products", "help")),
)
FUNNEL_ORDER: tuple[str, ...] = ("awareness", "consideration", "intent", "purchase")


def funnel_stage(page: Column) -> Column:
    """Funnel stage of a landing path (query string ignored); 'awareness' for other paths."""
    path = normalized(strip_query(page))
    segment = F.split_part(path, F.lit("/"), F.lit(2))
    stage = F.when(path.isNull(), F.lit(None).cast("string"))
    for name, segments in FUNNEL_STAGES:
        stage = stage.when(path.startswith("/") & segment.isin(*segments), F.lit(name))
    return stage.otherwise(F.lit("awareness"))


def funnel_report(staged_events: DataFrame, staged_conversions: DataFrame) -> DataFrame:
    """Users and buyers per funnel stage reached and channel of the touch that reached it."""
    reached = staged_events.select(funnel_stage(F.col("page_visited")).alias("stage"), "channel", "user_id").distinct()
    stage_rank = F.array_position(F.array(*[F.lit(s) for s in FUNNEL_ORDER]), F.col("stage")).cast("int")
    return (
        reached.join(buyers(staged_conversions), "user_id", "left")
        .groupBy("stage", "channel")
        .agg(F.count(F.lit(1)).alias("users"), F.count("_buyer").alias("buyers"))
        .select(
            "stage",
            stage_rank.alias("stage_order"),
            "channel",
            "users",
            "buyers",
            safe_ratio(F.col("buyers"), F.col("users")).alias("conversion_rate"),
        )
    )
