"""Cent rounding and guarded ratios shared by every money column.

Amounts are doubles. Rounding a double to two places with the engine's own
``round`` is engine-specific on half-cent ties, so every money column goes
through :func:`cents`, which rounds half away from zero with a tolerance of
1e-6 of a cent: a value within that distance of a half counts as a half.
Credit and revenue are summed as whole cents (``BIGINT``) and turned into a
double once, so totals do not depend on how rows are split over partitions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tolerance, in cents, under which a value counts as an exact half.
HALF_CENT_TOLERANCE = 1e-6


def _finite(x: Column) -> Column:
    """Fail the task on NaN or infinity rather than let them turn into cents."""
    bad = F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    return F.when(bad, F.raise_error(F.lit("non-finite amount"))).otherwise(x)


def cents(x: Column) -> Column:
    """Round ``x`` (a money amount in dollars) to whole cents as ``BIGINT``."""
    x = _finite(x.cast("double"))
    magnitude = F.floor(F.abs(x) * 100.0 + 0.5 + HALF_CENT_TOLERANCE)
    return F.when(x < 0, -magnitude).otherwise(magnitude).cast("bigint")


def from_cents(c: Column) -> Column:
    """Whole cents back to a dollar double."""
    return c.cast("double") / 100.0


def money(x: Column) -> Column:
    """Round ``x`` to cents, halves away from zero, as a double."""
    return from_cents(cents(x))


def exact_sum(x: Column, digits: int = 6) -> Column:
    """Order-independent sum of a double money column.

    The values are summed as decimals with ``digits`` places and converted to a double once.
    """
    return F.sum(x.cast(f"decimal(38,{digits})")).cast("double")


def ratio_money(numerator: Column, denominator: Column) -> Column:
    """``money(numerator / denominator)`` when the denominator is positive, else NULL."""
    return F.when(denominator > 0, money(numerator.cast("double") / denominator.cast("double")))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Plain ``numerator / denominator`` as a double, NULL when the denominator is 0 or NULL."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


# The same rounding written as SQL text over an input expression. Plans with
# many money columns are built much faster from one parsed expression than
# from dozens of chained column calls.
_CENTS_SQL = (
    "CAST(CASE WHEN isnan({x}) OR abs({x}) = double('Infinity') THEN raise_error('non-finite amount') "
    "WHEN {x} < 0 THEN -floor(abs({x}) * 100.0D + 0.5D + 1.0E-6D) "
    "ELSE floor(abs({x}) * 100.0D + 0.5D + 1.0E-6D) END AS BIGINT)"
)


def cents_sql(x_sql: str) -> str:
    """SQL text of :func:`cents` applied to the SQL expression ``x_sql``."""
    x = f"CAST(({x_sql}) AS DOUBLE)"
    return _CENTS_SQL.format(x=x)


def cents_expr(x_sql: str) -> Column:
    """:func:`cents` of a SQL expression, as one parsed column expression."""
    return F.expr(cents_sql(x_sql))


def money_expr(x_sql: str) -> Column:
    """:func:`money` of a SQL expression, as one parsed column expression."""
    return F.expr(f"CAST({cents_sql(x_sql)} AS DOUBLE) / 100.0D")


def ratio_money_expr(numerator_sql: str, denominator_sql: str) -> Column:
    """:func:`ratio_money` over SQL expressions, as one parsed column expression."""
    num, den = f"CAST(({numerator_sql}) AS DOUBLE)", f"CAST(({denominator_sql}) AS DOUBLE)"
    return F.expr(f"CASE WHEN ({denominator_sql}) > 0 THEN CAST({cents_sql(f'{num} / {den}')} AS DOUBLE) / 100.0D END")
