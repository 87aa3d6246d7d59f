"""Attribution weights as Spark ``Column`` expressions.

Each model maps a journey touch to the share of its order value it earns,
from the touch's 1-based position ``p`` in the journey, the journey length
``N`` and, for time decay, the age of the touch at the order time. The
builders read the journey columns ``touchpoint_position``,
``total_touchpoints``, ``event_timestamp`` and ``conversion_timestamp`` and
evaluate entirely in the JVM, so all five models are computed side by side in
one projection over the journeys.

Only time decay needs a per-journey normalization (its raw weights do not sum
to 1); that step is a journey-level aggregate applied by the caller, see
:mod:`touchcredit.operators.attribution`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five built-in attribution models, in report column order.
MODELS: tuple[str, ...] = ("first_touch", "last_touch", "linear", "time_decay", "u_shaped")


def _p() -> Column:
    return F.col("touchpoint_position")


def _n() -> Column:
    return F.col("total_touchpoints")


_MICROS_PER_DAY = 86_400 * 1_000_000


def first_touch() -> Column:
    """All of the order to the first touch."""
    return F.when(_p() == 1, F.lit(1.0)).otherwise(F.lit(0.0))


def last_touch() -> Column:
    """All of the order to the last touch; direct traffic is not skipped."""
    return F.when(_p() == _n(), F.lit(1.0)).otherwise(F.lit(0.0))


def linear() -> Column:
    """An equal share ``1 / N`` to every touch."""
    return F.lit(1.0) / _n().cast("double")


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded down."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(float(_MICROS_PER_DAY))).cast("bigint")


def calendar_days(start_date: Column, end_date: Column) -> Column:
    """Calendar days between two dates (23:00 to 01:00 the next day is 1)."""
    return F.datediff(end_date, start_date).cast("bigint")


def time_decay_raw(half_life_days: float = 7.0, day_count: str = "elapsed") -> Column:
    """Unnormalized time-decay weight ``2 ** (-d / half_life_days)``.

    ``d`` is the touch's age at the order time: whole elapsed 24-hour periods
    by default, or calendar days between the touch date and the order date
    with ``day_count="calendar"``.
    """
    if day_count == "elapsed":
        d = elapsed_days(F.col("event_timestamp"), F.col("conversion_timestamp"))
    elif day_count == "calendar":
        d = calendar_days(F.to_date("event_timestamp"), F.to_date("conversion_timestamp"))
    else:
        raise ValueError(f"unknown day_count {day_count!r}; use 'elapsed' or 'calendar'")
    return F.pow(F.lit(2.0), -d.cast("double") / F.lit(float(half_life_days)))


def u_shaped(first: float = 0.4, last: float = 0.4, middle: float = 0.2, conserve: bool = False) -> Column:
    """Position-based weight: heavy ends, the rest spread over the middle.

    A lone touch gets 1. Otherwise the first and last touch get ``first`` and
    ``last`` and the touches between share ``middle``. With two touches there
    is no middle, so by default the pair keeps only ``first + last`` (0.8) of
    the order; ``conserve=True`` splits it evenly instead.
    """
    p, n = _p(), _n()
    w = F.when(n == 1, F.lit(1.0))
    if conserve:
        w = w.when(n == 2, F.lit(0.5))
    return (
        w.when(p == 1, F.lit(float(first)))
        .when(p == n, F.lit(float(last)))
        .otherwise(F.lit(float(middle)) / F.greatest(n - 2, F.lit(1)).cast("double"))
    )


WEIGHT_BUILDERS: dict[str, Callable[[], Column]] = {
    "first_touch": first_touch,
    "last_touch": last_touch,
    "linear": linear,
    "time_decay": time_decay_raw,
    "u_shaped": u_shaped,
}


def check_models(models: tuple[str, ...] | list[str], strict: bool = True) -> list[str]:
    """Validate model names; unknown names raise unless ``strict`` is False."""
    models = list(models)
    unknown = [m for m in models if m not in WEIGHT_BUILDERS]
    if unknown and strict:
        raise ValueError(f"unknown attribution model(s) {unknown!r}; expected one of {list(MODELS)}")
    return models


def weight(model: str, strict: bool = True) -> Column:
    """The raw weight column of one model by name (NULL for unknown names if not strict)."""
    check_models([model], strict)
    builder = WEIGHT_BUILDERS.get(model)
    return builder() if builder else F.lit(None).cast("double")
