"""Linear revenue as it was known at different times, in one plan.

Linear credit depends only on the order's value and the number of touches on its user's
path. So it is enough to count, for each user, the touches known at each time. The
touches themselves are first reduced to counts per user, key and order value, which also
spreads users with very many touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions.money import cents_sql, from_cents
from touchcredit.operators.parts import join_in_slices


def _matches(touches: DataFrame, orders: DataFrame) -> DataFrame:
    """Each touch with every order of its user at or after it."""
    own = orders.select("user_id", "conversion_timestamp", "order_value")
    matched = join_in_slices(touches, own, "user_id", ["event_timestamp"], F.expr("t.event_timestamp <= o.conversion_timestamp"))
    return matched.select(*[F.col(f"t.{c}") for c in touches.columns], "conversion_timestamp", "order_value")


def _month(time: Column) -> Column:
    return F.trunc(time.cast("date"), "month")


def linear_cents(path_length: str) -> str:
    """SQL of the whole cents that ``n`` touches get together when each has an equal share of ``order_value``."""
    return f"n * {cents_sql(f'order_value * (1.0D / {path_length})')}"


def month_close_restatement(touches: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per month and channel when the month closed, and now.

    ``touches`` are valid ones with ``loaded_at`` and a normalized channel, ``orders``
    the staged conversions. At its close a month knows the touches loaded and the orders
    placed before the next month began.
    """
    known = F.greatest("loaded_at", "conversion_timestamp")
    cells = (
        _matches(touches, orders)
        .select("user_id", _month(F.col("event_timestamp")).alias("month"), "channel", "order_value", _month(known).alias("known"))
        .groupBy("user_id", "month", "channel", "order_value", "known")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    own = Window.partitionBy("user_id")  # one row per user and month
    lengths = (
        cells.groupBy("user_id", "known")
        .agg(F.sum("n").alias("_added"))
        .select("user_id", "known", F.sum("_added").over(own.orderBy("known")).alias("_then"), F.sum("_added").over(own).alias("_now"))
    )
    # A touch counts at its month's close if it and its order were known within that month.
    at_close = F.expr(f"IF(known = month, {linear_cents('_then')}, 0)")
    total = cells.join(lengths, ["user_id", "known"]).groupBy("month", "channel").agg(
        from_cents(F.sum(at_close)).alias("revenue_at_close"), from_cents(F.sum(F.expr(linear_cents("_now")))).alias("revenue_now")
    )
    return total.withColumn("restated", F.col("revenue_now") - F.col("revenue_at_close"))


def restated_by_new_touches(touches: DataFrame, orders: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Buyers and linear revenue per key without and with the touches marked ``is_new``; 0 where a key was absent."""
    cells = _matches(touches, orders).groupBy("user_id", *by, "order_value", "is_new").agg(F.count(F.lit(1)).alias("n"))
    lengths = cells.groupBy("user_id").agg(F.sum(F.expr("IF(is_new, 0, n)")).alias("_before"), F.sum("n").alias("_after"))
    before = F.expr(f"IF(is_new, 0, {linear_cents('greatest(_before, 1)')})")
    per_user = cells.join(lengths, "user_id").groupBy(*by, "user_id").agg(
        F.bool_or(~F.col("is_new")).cast("bigint").alias("_old"),
        F.sum(before).alias("_before"),
        F.sum(F.expr(linear_cents("_after"))).alias("_after"),
    )
    return per_user.groupBy(*by).agg(
        F.sum("_old").alias("converted_users_before"),
        F.count(F.lit(1)).alias("converted_users_after"),
        from_cents(F.sum("_before")).alias("revenue_linear_before"),
        from_cents(F.sum("_after")).alias("revenue_linear_after"),
    )
