"""Attribution: per-touch credit and revenue by touch date, channel and campaign.

Every model's weight is a column expression over the journey row; all the
requested models are evaluated side by side in one projection, so the
journeys are read once whatever the number of models. Credit is the order
value times the weight, rounded to cents per touch (so 10.00 over three
touches totals 9.99), and kept as whole cents until the final sum.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.functions import weights as W
from touchcredit.functions.money import cents_expr, from_cents
from touchcredit.operators.journeys import matched_touches, numbered_journeys
from touchcredit.operators.parts import key_totals
from touchcredit.sources.schemas import REPORT_GRAIN


@dataclass(frozen=True)
class Model:
    """An attribution model: a raw weight and whether it is normalized per journey."""

    name: str
    raw: Callable[[], Column] = field(compare=False)
    normalize: bool = False


def standard_model(
    name: str,
    half_life_days: float = 7.0,
    day_count: str = "elapsed",
    conserve: bool = False,
) -> Model:
    """One of the five built-in models by name; unknown names raise ``ValueError``."""
    W.check_models([name])
    if name == "time_decay":
        return Model(name, lambda: W.time_decay_raw(half_life_days, day_count), normalize=True)
    if name == "u_shaped":
        return Model(name, lambda: W.u_shaped(conserve=conserve))
    return Model(name, W.WEIGHT_BUILDERS[name])


def standard_models(names: Sequence[str] = W.MODELS, **options) -> list[Model]:
    """Several built-in models, in the given order."""
    return [standard_model(n, **options) for n in names]


def _total_name(model: Model) -> str:
    return f"_weight_total_{model.name}"


def cents_name(model: Model | str) -> str:
    """Name of the internal whole-cents credit column of a model."""
    return f"_cents_{model.name if isinstance(model, Model) else model}"


def normalized_weight(raw: Column, total: Column) -> Column:
    """Raw weight over its journey total; 0 unless the total is positive."""
    return F.when(total > 0, raw / total).otherwise(F.lit(0.0))


def credited_journeys(
    staged_events: DataFrame,
    staged_conversions: DataFrame,
    models: Sequence[Model],
    lookback_days: float | None = None,
) -> DataFrame:
    """Journey rows with one whole-cents credit column per model.

    Journey-level normalizers (time decay) are computed as per-user totals
    during the journey build.
    """
    return credited_matches(matched_touches(staged_events, staged_conversions, lookback_days), models)


def credited_matches(matched: DataFrame, models: Sequence[Model], for_buckets: bool = False) -> DataFrame:
    """Journey rows with credit from all matched touches of their users; see ``numbered_journeys`` for ``for_buckets``."""
    sums = {_total_name(m): F.sum(m.raw()) for m in models if m.normalize}
    return _with_credit(numbered_journeys(matched, sums, for_buckets), models, list(sums))


def _with_credit(journeys: DataFrame, models: Sequence[Model], totals: Sequence[str]) -> DataFrame:
    """Add one whole-cents credit column per model: ``cents(order_value * weight)``."""
    weights = {
        f"_w_{m.name}": normalized_weight(m.raw(), F.col(_total_name(m))) if m.normalize else m.raw() for m in models
    }
    credit = {cents_name(m): cents_expr(f"order_value * _w_{m.name}") for m in models}
    return journeys.withColumns(weights).withColumns(credit).drop(*weights, *totals)


TOUCH_CREDIT_COLUMNS: tuple[str, ...] = (
    "user_id",
    "touchpoint_position",
    "session_id",
    "total_touchpoints",
    "event_date",
    "channel",
    "campaign",
    "order_value",
)


def touch_credit(credited: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Public per-touch credit: the journey identity columns and ``credit_<model>`` doubles."""
    return credited.select(
        *TOUCH_CREDIT_COLUMNS,
        *[from_cents(F.col(cents_name(m))).alias(f"credit_{m.name}") for m in models],
    )


def revenue_by_key(
    credited: DataFrame,
    models: Sequence[Model],
    by: Sequence[str] = REPORT_GRAIN,
    revenue_names: Sequence[str] | None = None,
    users_name: str = "converted_users",
    users: Column | None = None,
) -> DataFrame:
    """Sum each model's credit by ``by`` and count distinct buyers touching the key.

    A NULL key part forms its own group and the empty string is a separate
    value. The buyer count is exact and not additive across keys. ``users`` is another
    aggregate that gives it, for rows that are marked for that.
    """
    names = list(revenue_names or [f"revenue_{m.name}" for m in models])
    aggs = [(F.count_distinct("user_id") if users is None else users).alias(users_name)]
    aggs += [from_cents(F.sum(cents_name(m))).alias(n) for m, n in zip(models, names)]
    return credited.groupBy(*by).agg(*aggs)


def attributed_revenue(
    staged_events: DataFrame,
    staged_conversions: DataFrame,
    models: Sequence[Model] | None = None,
) -> DataFrame:
    """The revenue mart: buyers and revenue per model by touch date, channel and campaign."""
    models = list(models or standard_models())
    credited = credited_journeys(staged_events, staged_conversions, models)
    return revenue_by_key(credited, models)


def credited_from_journeys(journeys: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Whole-cents credit per model over an already built (for example stored) journey table.

    Per-user normalizers are summed per user and joined back.
    """
    sums = {_total_name(m): F.sum(m.raw()) for m in models if m.normalize}
    if sums:
        journeys = key_totals(journeys, "user_id", sums)
    return _with_credit(journeys, models, list(sums))
