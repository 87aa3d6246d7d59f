"""Approximate and data-driven jobs checked against exact or brute-force versions."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchcredit.operators import datadriven as DD
from touchcredit.plans import core, models


def test_approx_daily_users_within_five_percent(spark, sf_mid):
    approx = {r[0]: r[1] for r in models.approx_daily_active_users(spark, sf_mid).collect()}
    exact = {
        r[0]: r[1]
        for r in core.staged_events(spark, sf_mid).groupBy("event_date").agg(F.count_distinct("user_id")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_buyers_within_five_percent(spark, sf_mid):
    key = ("event_date", "channel")
    approx = {(r[0], r[1]): r[2] for r in models.approx_distinct_buyers_by_channel(spark, sf_mid).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in core.journeys(spark, sf_mid).groupBy(*key).agg(F.count_distinct("user_id")).collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_order_value_percentiles_rank_bound(spark, sf_mid):
    firsts = core.journeys(spark, sf_mid).where("touchpoint_position = 1").select("channel", "order_value").collect()
    groups = {}
    for r in firsts:
        groups.setdefault(r[0], []).append(r[1])
    for row in models.approx_order_value_percentiles(spark, sf_mid).collect():
        values = sorted(groups[row["channel"]])
        n = len(values)
        assert row["buyers"] == n
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def _brute_shapley(sets):
    channels = sorted(set().union(*sets))
    n = len(channels)
    v = lambda s: sum(1 for t in sets if t <= s)
    out = {}
    for c in channels:
        others = [x for x in channels if x != c]
        total = 0.0
        for k in range(len(others) + 1):
            for combo in itertools.combinations(others, k):
                s = set(combo)
                weight = math.factorial(len(s)) * math.factorial(n - len(s) - 1) / math.factorial(n)
                total += weight * (v(s | {c}) - v(s))
        out[c] = total
    return out


def test_shapley_matches_subset_enumeration(spark):
    # Made-up journeys: user, position, channel, order value.
    rows = [
        ("a", 1, "email", 10.0), ("a", 2, "direct", 10.0),
        ("b", 1, "email", 20.0),
        ("c", 1, "social", 5.0), ("c", 2, None, 5.0), ("c", 3, "email", 5.0), ("c", 4, "direct", 5.0),
        ("d", 1, None, 7.0),
        ("e", 1, "direct", 3.0), ("e", 2, "direct", 3.0),
    ]
    journeys = spark.createDataFrame(rows, "user_id string, touchpoint_position bigint, channel string, order_value double")
    got = {r[0]: r[1] for r in DD.shapley_attribution(journeys).collect()}
    sets = [{"email", "direct"}, {"email"}, {"social", "email", "direct"}, {"direct"}]
    want = _brute_shapley(sets)
    assert got.keys() == want.keys()
    assert all(math.isclose(got[c], want[c]) for c in want)
    assert math.isclose(sum(got.values()), 4.0)


def test_markov_removal_effects_match_direct_solution():
    # Made-up transition counts between channel states.
    counts = {
        (DD.START, "email"): 3, (DD.START, "social"): 2,
        ("email", DD.CONVERSION): 2, ("email", DD.NULL_STATE): 1, ("email", "social"): 1,
        ("social", "email"): 1, ("social", DD.NULL_STATE): 2,
    }
    # Direct solution: x_e = 2/4 + 1/4 x_s ; x_s = 1/3 x_e ; P = 3/5 x_e + 2/5 x_s
    x_e = 0.5 / (1 - 1 / 12)
    base = 0.6 * x_e + 0.4 * x_e / 3
    effects = DD.removal_effects(counts)
    assert effects.keys() == {"email", "social"}
    assert math.isclose(effects["email"], 1.0)  # nobody converts without email
    assert math.isclose(effects["social"], 1 - 0.6 * 0.5 / base)
    assert DD.removal_effects({}) == {}
    assert DD.removal_effects({(DD.START, "email"): 1, ("email", DD.NULL_STATE): 1}) == {"email": 0.0}


def test_transitions_follow_each_path_in_order(spark):
    # Made-up touches; one channel is spelled like the word null.
    journeys = spark.createDataFrame(
        [("a", 1, 3, "email"), ("a", 2, 3, "email"), ("a", 3, 3, "null"), ("b", 1, 1, None)],
        "user_id string, touchpoint_position bigint, total_touchpoints bigint, channel string",
    )
    touches = spark.createDataFrame(
        [("c", 2, "s2", "null", None), ("c", 1, "s1", "email", None), ("a", 9, "s3", "direct", None)],
        "user_id string, event_timestamp bigint, session_id string, channel string, campaign string",
    )
    got = {(r["src"], r["dst"]): r["n"] for r in DD.transition_counts(journeys, touches).collect()}
    assert got == {
        (DD.START, "email"): 2, ("email", "email"): 1, ("email", "null"): 2, ("null", DD.CONVERSION): 1,
        (DD.START, DD.NO_CHANNEL): 1, (DD.NO_CHANNEL, DD.CONVERSION): 1, ("null", DD.NULL_STATE): 1,
    }


def test_markov_job_credits_all_buyers(spark, sf_mid):
    rows = models.markov_channel_attribution(spark, sf_mid).collect()
    buyers = core.journeys(spark, sf_mid).select("user_id").distinct().count()
    assert math.isclose(sum(r["attributed_conversions"] for r in rows), buyers)
    assert all(0.0 <= r["removal_effect"] <= 1.0 + 1e-9 for r in rows)


def test_propensity_model_held_out_auc(spark, data_root):
    import os

    scored = models.conversion_propensity_model(spark, os.path.join(data_root, "sf0.1"))
    rows = scored.where(~F.col("in_training")).select("label", "score").collect()
    assert scored.count() == scored.select("user_id").distinct().count()
    positives = [r["score"] for r in rows if r["label"]]
    negatives = [r["score"] for r in rows if not r["label"]]
    assert len(positives) >= 200
    ranks = np.argsort(np.argsort(np.array(positives + negatives))) + 1
    auc = (ranks[: len(positives)].sum() - len(positives) * (len(positives) + 1) / 2) / (len(positives) * len(negatives))
    assert auc >= 0.62


def test_learned_credit_splits_each_buyer_once(spark, sf_mid):
    rows = models.learned_channel_attribution(spark, sf_mid).collect()
    buyers = core.journeys(spark, sf_mid).select("user_id").distinct().count()
    assert math.isclose(sum(r["attributed_conversions"] for r in rows), buyers, rel_tol=1e-9)
    assert all(r["touch_weight"] >= 1.0 for r in rows)
