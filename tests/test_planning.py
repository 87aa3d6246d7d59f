"""Planning jobs on made-up users, compared with versions that try everything."""

import datetime as dt
import math
import random
from itertools import product

from touchcredit.functions.weights import MODELS
from touchcredit.operators import journeys as J
from touchcredit.operators import customers, restatement, rollups, sequences
from touchcredit.operators.attribution import cents_name

START = dt.datetime(2024, 1, 1)
TOUCHES = "user_id string, session_id string, event_timestamp timestamp_ntz, loaded_at timestamp_ntz, channel string, campaign string"


def contains(path: list[str], sequence: tuple[str, ...]) -> bool:
    rest = iter(path)
    return all(channel in rest for channel in sequence)


def test_sequences_of_all_lengths(spark, monkeypatch):
    monkeypatch.setattr(sequences, "SLICE_ROWS", 7)
    draw = random.Random(2)
    channels = ["a", "b", "c", "d", None]
    paths = {f"u{i}": [draw.choice(channels) for _ in range(draw.randint(1, 6))] for i in range(60)}
    paths["long"] = [draw.choice("ab") for _ in range(1_500)] + ["d"]
    paths["silent"] = [None, None]
    buyers = {u for i, u in enumerate(paths) if i % 3 == 0 or u in ("long", "silent")}
    rows, orders = [], []
    for user, path in paths.items():
        times = [START + dt.timedelta(minutes=i) for i in range(len(path))]
        rows += [(user, f"{i:05}", t, c, None) for i, (t, c) in enumerate(zip(times, path))]
        if user in buyers:
            orders.append((user, times[-1], times[-1].date(), 5.0))
            rows += [(user, "later", times[-1] + dt.timedelta(days=1), "b", None)] * 2
    touches = spark.createDataFrame(rows, "user_id string, session_id string, event_timestamp timestamp_ntz, channel string, campaign string")
    staged = spark.createDataFrame(orders, "user_id string, conversion_timestamp timestamp_ntz, conversion_date date, order_value double")
    right = {}
    for length in (2, 3):
        for sequence in product("abcd", repeat=length):
            found = {u for u, path in paths.items() if contains(path, sequence)}
            n, m = len(found & buyers), len(found - buyers)
            if n and n * 100 >= len(buyers) * 5:
                lift = (n / len(buyers)) / (m / (len(paths) - len(buyers))) if m else None
                right[(*sequence, None)[:3]] = (n, m, lift and round(lift, 9))
    result = sequences.frequent_sequences(J.match_conversions(touches, staged), min_percent=5)
    assert {tuple(r)[:3]: (r[3], r[4], r[5] and round(r[5], 9)) for r in result.collect()} == right and len(right) > 10


def cents(x: float) -> int:
    return int(math.copysign(math.floor(abs(x) * 100 + 0.5 + 1e-6), x))


def linear(touches: list[tuple], orders: list[tuple]) -> dict:
    """Linear revenue in cents per (month, channel), credited touch by touch."""
    pairs = [(t, o) for t in touches for o in orders if t[0] == o[0] and t[2] <= o[1]]
    total = {}
    for t, o in pairs:
        length = sum(p[0][0] == t[0] for p in pairs)
        key = (t[2].date().replace(day=1), t[4])
        total[key] = total.get(key, 0) + cents(o[2] / length)
    return total


def test_months_as_known_at_their_close(spark):
    draw = random.Random(3)
    touches, orders = [], []
    for u in range(25):
        for i in range(draw.randint(1, 5)):
            at = START + dt.timedelta(hours=draw.randint(0, 24 * 120))
            touches.append((f"u{u % 20}", f"s{u}-{i}", at, at + dt.timedelta(hours=draw.choice([1, 2, 24 * 20, 24 * 50])), draw.choice(["a", "b", None]), None))
        orders.append((f"u{u % 20}", START + dt.timedelta(hours=draw.randint(0, 24 * 130)), draw.choice([10.0, 9.99, -5.0, 0.0])))
    now, right = linear(touches, orders), {}
    for (month, channel), revenue in now.items():
        close = dt.datetime(month.year, month.month + 1, 1)
        then = linear([t for t in touches if t[3] < close], [o for o in orders if o[1] < close]).get((month, channel), 0)
        right[month, channel] = (then / 100, revenue / 100)
    staged = spark.createDataFrame(orders, "user_id string, conversion_timestamp timestamp_ntz, order_value double")
    result = restatement.month_close_restatement(spark.createDataFrame(touches, TOUCHES), staged).collect()
    assert {(r["month"], r["channel"]): (r["revenue_at_close"], r["revenue_now"]) for r in result} == right
    assert any(then != revenue for then, revenue in right.values())


def test_error_of_large_and_equal_revenues(spark):
    """With revenues near a billion that differ by cents, squares must not swallow the difference."""
    large = [("u1", "a", 10**11), ("u2", "a", 10**11 + 3), ("u2", "a", 1), ("u3", "b", 500), ("u4", None, 0)]
    rows = [(u, c, *[x] * 5) for u, c, x in large]
    table = spark.createDataFrame(rows, "user_id string, channel string, " + ", ".join(f"{cents_name(m)} bigint" for m in MODELS))
    found = {(r["model"], r["channel"]): tuple(r)[2:] for r in rollups.revenue_uncertainty(table).collect()}
    assert len(found) == 15
    for channel, revenues in (("a", [10**11, 10**11 + 4, 0, 0]), ("b", [500, 0, 0, 0]), (None, [0] * 4)):
        mean = sum(revenues) / 4
        error = math.sqrt(sum((x - mean) ** 2 for x in revenues)) / 100
        for model in MODELS:
            buyers, revenue, standard_error = found[model, channel]
            assert revenue == sum(revenues) / 100 and math.isclose(standard_error, error, rel_tol=1e-12)
    alike = table.where("channel = 'a'")
    assert {round(r["standard_error"], 9) for r in rollups.revenue_uncertainty(alike).collect()} == {round(math.sqrt(8) / 100, 9)}


def test_backtest_of_a_month_without_orders(spark):
    """Equal outcomes have no correlation, and a thousand predictions of 0.10 make 100, not 99.9999999999986."""
    touches = [("first", "a", START.date())] + [(f"u{i}", "a", dt.date(2024, 2, 1)) for i in range(1_000)]
    staged = spark.createDataFrame(touches, "user_id string, channel string, event_date date")
    names = ", ".join(f"{cents_name(m)} bigint" for m in MODELS)
    credited = spark.createDataFrame([("first", "a", 1, 0.1, *[10] * 5)], f"user_id string, channel string, touchpoint_position bigint, order_value double, {names}")
    found = customers.model_backtest(staged, credited).collect()
    assert [tuple(r)[2:] for r in found] == [(1_000, 100.0, 0.0, None)] * 5
