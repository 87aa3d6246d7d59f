"""Data-driven attribution: Markov removal effects, Shapley values, learned credit.

The heavy work (building paths, counting transitions, coalitions and
features over every user) runs as Spark aggregates. What reaches the driver
is bounded by the number of channel values, not by the data: the transition
matrix between channel states, or the per-channel coefficients of a model.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.functions.money import exact_sum
from touchcredit.operators.parts import rank_within_key

#: States that are not channels start with a character that no channel holds.
START, CONVERSION, NULL_STATE, NO_CHANNEL = "\0start", "\0conversion", "\0null", "(none)"


def _state() -> F.Column:
    return F.coalesce(F.col("channel"), F.lit(NO_CHANNEL))


def _user_paths(journeys: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Every user's ordered states: ``user_id``, ``p`` (1-based position), ``n`` (path length), ``state`` and ``end``.

    Buyers' paths are their journeys and end in a conversion; everyone else's
    hold all their touches and end without one.
    """
    others = rank_within_key(
        staged_events.join(journeys.select("user_id").distinct(), "user_id", "left_anti"),
        "user_id",
        ("event_timestamp", "session_id", "channel", "campaign"),
        "p",
        "n",
    )
    converting = journeys.withColumnsRenamed({"touchpoint_position": "p", "total_touchpoints": "n"})
    return converting.select("user_id", "p", "n", _state().alias("state"), F.lit(CONVERSION).alias("end")).unionByName(
        others.select("user_id", "p", "n", _state().alias("state"), F.lit(NULL_STATE).alias("end"))
    )


def transition_counts(journeys: DataFrame, staged_events: DataFrame) -> DataFrame:
    """Counts of every (src, dst) state transition over all user paths.

    Step i of a path leads from its touch i to touch i + 1, so each touch is the
    target of one step and the source of the next. Grouping by (user, step)
    brings the two together without a join, and a very long path spreads over
    many tasks.
    """
    nothing = F.lit(None).cast("string")
    arrives = F.struct((F.col("p") - 1).alias("step"), F.when(F.col("p") == 1, START).alias("src"), F.col("state").alias("dst"))
    leaves = F.struct(F.col("p").alias("step"), F.col("state").alias("src"), F.when(F.col("p") == F.col("n"), F.col("end")).otherwise(nothing).alias("dst"))
    halves = _user_paths(journeys, staged_events).select("user_id", F.inline(F.array(arrives, leaves)))
    steps = halves.groupBy("user_id", "step").agg(F.max("src").alias("src"), F.max("dst").alias("dst"))
    return steps.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(counts: dict[tuple[str, str], int]) -> dict[str, float]:
    """For each channel state the share of conversions lost when every step into it ends the path.

    With N the expected visits between states (one matrix inverse) and x the
    chance of converting from a state, the chance of ever reaching c from the
    start is N[start, c] / N[c, c], and exactly those paths lose x[c].
    """
    states = sorted({state for step in counts for state in step} - {CONVERSION, NULL_STATE})
    channels = [state for state in states if state != START]
    if START not in states:
        return dict.fromkeys(channels, 0.0)
    index = {state: i for i, state in enumerate(states)}
    steps, converts = np.zeros((len(states), len(states))), np.zeros(len(states))
    for (src, dst), n in counts.items():
        if dst in index:
            steps[index[src], index[dst]] = n
        elif dst == CONVERSION:
            converts[index[src]] = n
    leaving = np.zeros(len(states))
    for (src, _), n in counts.items():
        leaving[index[src]] += n
    visits = np.linalg.inv(np.eye(len(states)) - steps / leaving[:, None])
    chance = visits @ (converts / leaving)
    start = index[START]
    if chance[start] <= 0:
        return dict.fromkeys(channels, 0.0)
    lost = visits[start] / np.diag(visits) * chance / chance[start]
    return {channel: float(lost[index[channel]]) for channel in channels}


MARKOV_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType()),
        T.StructField("removal_effect", T.DoubleType()),
        T.StructField("attributed_conversions", T.DoubleType()),
        T.StructField("attributed_revenue", T.DoubleType()),
    ]
)


def markov_attribution(
    spark: SparkSession, journeys: DataFrame, staged_events: DataFrame
) -> DataFrame:
    """Channel credit from removal effects of a first-order Markov chain over user paths.

    Only the transition counts (at most (channels + 2)^2 rows) and two scalars
    reach the driver.
    """
    counts = {(r["src"], r["dst"]): r["n"] for r in transition_counts(journeys, staged_events).collect()}
    totals = journeys.where(F.col("touchpoint_position") == 1).agg(
        F.count(F.lit(1)).alias("buyers"), exact_sum(F.col("order_value")).alias("revenue")
    ).first()
    buyers, revenue = float(totals["buyers"] or 0), float(totals["revenue"] or 0.0)
    effects = removal_effects(counts)
    total_effect = sum(effects.values())
    rows = [
        (
            c,
            effects[c],
            buyers * effects[c] / total_effect if total_effect > 0 else 0.0,
            revenue * effects[c] / total_effect if total_effect > 0 else 0.0,
        )
        for c in effects
    ]
    return spark.createDataFrame(rows, MARKOV_SCHEMA)


def shapley_attribution(journeys: DataFrame) -> DataFrame:
    """Exact Shapley values of the coalition game over buyers' channel sets.

    ``v(S)`` counts buyers whose set ``T`` is contained in ``S``. That game is
    a sum of unanimity games, one per buyer, and the Shapley value of a
    unanimity game on ``T`` gives ``1 / |T|`` to each member of ``T``. So each
    buyer splits one conversion (and their order value) equally over their
    distinct channels, which is exact and needs no enumeration of coalitions.
    Per-channel totals are accumulated in increasing set size so the floating
    point result does not depend on partitioning.
    """
    sets = (
        journeys.groupBy("user_id")
        .agg(
            F.collect_set("channel").alias("_set"),
            F.max(F.when(F.col("touchpoint_position") == 1, F.col("order_value"))).alias("_v"),
        )
        .where(F.size("_set") > 0)
        .select(F.explode("_set").alias("channel"), F.size("_set").alias("k"), "_v")
    )
    per_size = sets.groupBy("channel", "k").agg(
        F.count(F.lit(1)).alias("_buyers"), F.sum(F.col("_v").cast("decimal(38,6)")).alias("_value")
    )
    running = Window.partitionBy("channel").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = Window.partitionBy("channel").orderBy(F.col("k").desc())
    return (
        per_size.select(
            "channel",
            "k",
            F.sum(F.col("_buyers").cast("double") / F.col("k").cast("double")).over(running).alias("shapley_conversions"),
            F.sum(F.col("_value").cast("double") / F.col("k").cast("double")).over(running).alias("shapley_revenue"),
        )
        .withColumn("_last", F.row_number().over(last))
        .where(F.col("_last") == 1)
        .select("channel", "shapley_conversions", "shapley_revenue")
    )
