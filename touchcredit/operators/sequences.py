"""Channel sequences that many buyers' paths contain, found level by level.

A path contains a sequence when its channels occur in that order, with or without
other touches between. Only the earliest match counts: a path contains (a, b) when
its last b comes after its first a, and (a, b, c) when its last c comes after the
first b that follows its first a. So no step needs a whole path in one row, however
long it is, and longer sequences are tried only where all their parts are frequent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.money import safe_ratio
from touchcredit.operators.parts import rank_within_key
from touchcredit.sources.sinks import materialize

#: A user's touches are matched with the user's first channels in slices of this many.
SLICE_ROWS = 1_000_000

_CHANNELS = ("first_channel", "second_channel", "third_channel")


def _supported(found: DataFrame, channels: tuple[str, ...], buyers: int, min_percent: int) -> DataFrame:
    """Sequences with the users whose path contains them, if ``min_percent`` of all buyers are among those."""
    is_buyer = F.col("buyer").cast("bigint")
    counted = found.groupBy(*channels).agg(F.sum(is_buyer).alias("buyers"), F.sum(1 - is_buyer).alias("other_users"))
    return counted.where((F.col("buyers") > 0) & (F.col("buyers") * 100 >= buyers * min_percent))


def frequent_sequences(flagged: DataFrame, min_percent: int = 1) -> DataFrame:
    """Sequences of two or three channels in the paths of at least ``min_percent`` percent of all buyers.

    ``flagged`` is the result of ``match_conversions``. A buyer's path holds the touches
    before their orders, another user's path all touches. Touches without a channel
    are left out. ``lift`` compares the share of buyers with that of other users.
    """
    columns = ("user_id", "event_timestamp", "session_id", "channel", "is_converted_user")
    ranked = rank_within_key(flagged.select(*columns), "user_id", columns[1:4], "position", "length")
    # A buyer's touches after the last order come last, so they change no earlier position.
    touches = materialize(ranked.select("user_id", "channel", "is_converted_user", "position", "length"))
    ends = materialize(
        touches.groupBy("user_id", "channel", "is_converted_user").agg(
            F.min("position").alias("first"), F.max("position").alias("last"), F.max("length").alias("length")
        )
    )
    users = ends.groupBy("user_id").agg(F.bool_or("is_converted_user").alias("buyer"))
    buyers, others = users.agg(F.count_if("buyer"), F.count_if(~F.col("buyer"))).first()
    own = ends.join(users, "user_id").where("is_converted_user = buyer AND channel IS NOT NULL")
    frequent = _supported(own, ("channel",), buyers, min_percent).select("channel")
    own = own.join(frequent, "channel", "left_semi")
    # At most one entry per frequent channel, and only so many channels can each reach their share of buyers.
    paths = materialize(
        own.groupBy("user_id", "buyer").agg(
            F.collect_list(F.struct("channel", "first", "last")).alias("ends"), F.max("length").alias("length")
        )
    )

    two = paths.select("buyer", "ends", F.explode("ends").alias("a")).select("buyer", "a", F.explode("ends").alias("b"))
    in_order = two.where("a.first < b.last").select("buyer", F.col("a.channel").alias(_CHANNELS[0]), F.col("b.channel").alias(_CHANNELS[1]))
    pairs = materialize(_supported(in_order, _CHANNELS[:2], buyers, min_percent))

    later, outer = (
        pairs.select(F.col(_CHANNELS[0]).alias(a), F.col(_CHANNELS[1]).alias("third_channel"))
        for a in ("second_channel", "first_channel")
    )
    sliced = paths.withColumn("slice", F.explode(F.sequence(F.lit(0), F.expr(f"(length - 1) div {SLICE_ROWS}"))))
    placed = touches.where("channel IS NOT NULL").withColumn("slice", F.expr(f"(position - 1) div {SLICE_ROWS}")).drop("length")
    after = (
        placed.join(sliced, ["user_id", "slice"])
        .where("is_converted_user = buyer")
        .select("user_id", "position", F.col("channel").alias("second_channel"), F.explode("ends").alias("a"))
        .where("a.first < position")
        .select("user_id", F.col("a.channel").alias("first_channel"), "second_channel", "position")
        .join(pairs.select(*_CHANNELS[:2]), list(_CHANNELS[:2]), "left_semi")
        .groupBy("user_id", *_CHANNELS[:2])
        .agg(F.min("position").alias("second"))
    )
    three = (
        after.join(paths.select("user_id", "buyer", "ends"), "user_id")
        .select("buyer", *_CHANNELS[:2], "second", F.explode("ends").alias("c"))
        .where("c.last > second")
        .select("buyer", *_CHANNELS[:2], F.col("c.channel").alias("third_channel"))
        .join(later, ["second_channel", "third_channel"], "left_semi")
        .join(outer, ["first_channel", "third_channel"], "left_semi")
    )
    both = pairs.unionByName(_supported(three, _CHANNELS, buyers, min_percent), allowMissingColumns=True)
    lift = safe_ratio(F.col("buyers") / F.lit(float(buyers)), F.col("other_users") / F.lit(float(max(others, 1))))
    return both.select(*_CHANNELS, "buyers", "other_users", lift.alias("lift"))
