"""Data-quality checks as distributed queries.

Each check returns its violations as a DataFrame (so a failing check can be
inspected row by row), and :func:`run_checks` evaluates a whole suite with
one aggregate pass per relation for the NULL and accepted-value checks plus
one small aggregate per other check, returning only summary rows.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.sources.schemas import ACCEPTED_CHANNELS


def not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL (an empty or blank string is not NULL)."""
    return df.where(F.col(col).isNull())


def unique(df: DataFrame, col: str, count_name: str = "n_rows") -> DataFrame:
    """Each non-NULL value of ``col`` occurring in more than one row, with its row count."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def accepted_values(
    df: DataFrame, col: str, values: Sequence[str] = ACCEPTED_CHANNELS, count_name: str = "n_rows"
) -> DataFrame:
    """Each non-NULL value of ``col`` outside ``values``, with its row count (exact comparison)."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` equals no ``field`` value of the parent.

    The parent keys are reduced to distinct values first (a partial aggregate,
    so a key repeated millions of times costs one row per task), then the
    child is anti-joined against them.
    """
    keys = parent.where(F.col(field).isNotNull()).select(F.col(field).alias("_parent_key")).distinct()
    return child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_parent_key"), "left_anti")


def freshness(
    df: DataFrame,
    col: str,
    as_of: Column | None,
    source_name: str,
    warn_hours: float = 24.0,
    error_hours: float = 48.0,
    as_of_col: str | None = None,
) -> DataFrame:
    """Age of the newest ``col`` value against ``as_of``: 'pass', 'warn' or 'error'.

    ``as_of`` is a fixed time; alternatively ``as_of_col`` takes the newest
    value of another column (such as the load time) as the reference. Exactly
    ``warn_hours`` is still 'pass' and exactly ``error_hours`` is still 'warn';
    an empty source is 'error'.
    """
    aggs = [F.max(col).alias("newest_event")]
    if as_of_col is not None:
        aggs.append(F.max(as_of_col).alias("_reference"))
        as_of = F.col("_reference")
    newest = df.agg(*aggs)
    age = F.timestamp_diff("SECOND", F.col("newest_event"), F.col("as_of"))
    exact_age = F.timestamp_diff("MICROSECOND", F.col("newest_event"), F.col("as_of")) / 1_000_000
    status = (
        F.when(F.col("newest_event").isNull(), F.lit("error"))
        .when(exact_age > error_hours * 3600, F.lit("error"))
        .when(exact_age > warn_hours * 3600, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return (
        newest.withColumn("as_of", as_of.cast("timestamp_ntz"))
        .withColumn("age_seconds", age.cast("bigint"))
        .select(
            F.lit(source_name).alias("source_name"),
            "newest_event",
            "as_of",
            "age_seconds",
            status.alias("status"),
        )
    )


@dataclass(frozen=True)
class Check:
    """One declared check on a relation's column."""

    relation: str
    column: str
    kind: str  # not_null, unique, accepted_values or relationships
    values: tuple[str, ...] = ()
    parent: str = ""
    parent_field: str = ""


# The sixteen checks declared on the staged relations and the marts.
DEFAULT_CHECKS: tuple[Check, ...] = (
    Check("stg_raw_events", "session_id", "not_null"),
    Check("stg_raw_events", "user_id", "not_null"),
    Check("stg_raw_events", "channel", "not_null"),
    Check("stg_raw_events", "channel", "accepted_values", values=ACCEPTED_CHANNELS),
    Check("stg_raw_events", "event_timestamp", "not_null"),
    Check("stg_conversions", "user_id", "not_null"),
    Check("stg_conversions", "user_id", "unique"),
    Check("stg_conversions", "order_value", "not_null"),
    Check("stg_conversions", "user_id", "relationships", parent="stg_raw_events", parent_field="user_id"),
    Check("stg_ad_spend", "spend_date", "not_null"),
    Check("stg_ad_spend", "channel", "not_null"),
    Check("stg_ad_spend", "spend_usd", "not_null"),
    Check("mart_attributed_revenue", "event_date", "not_null"),
    Check("mart_attributed_revenue", "channel", "not_null"),
    Check("mart_roas_by_channel", "report_date", "not_null"),
    Check("mart_roas_by_channel", "channel", "not_null"),
)


def _summary(check: Check, failures: Column) -> list[Column]:
    return [
        F.lit(check.relation).alias("relation_name"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check_name"),
        failures.cast("bigint").alias("failures"),
    ]


def run_checks(relations: dict[str, DataFrame], checks: Sequence[Check] = DEFAULT_CHECKS) -> DataFrame:
    """Evaluate ``checks`` and return ``(relation_name, column_name, check_name, failures, status)``.

    ``failures`` counts NULL rows for not_null, distinct repeated values for
    unique, distinct values outside the list for accepted_values and orphan
    child rows for relationships; ``status`` is 'pass' when there are none.
    The not_null and accepted_values checks of one relation share a single
    aggregate pass over it; unique and relationships checks each add one
    aggregate or anti join. Only one summary row per check is produced.
    """
    parts: list[DataFrame] = []
    per_relation: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in ("not_null", "accepted_values"):
            per_relation.setdefault(c.relation, []).append(c)
    for rel, group in per_relation.items():
        aggs = []
        for i, c in enumerate(group):
            col = F.col(c.column)
            if c.kind == "not_null":
                aggs.append(F.count_if(col.isNull()).alias(f"_f{i}"))
            else:
                outside = col.isNotNull() & ~col.isin(list(c.values))
                aggs.append(F.count_distinct(F.when(outside, col)).alias(f"_f{i}"))
        counts = relations[rel].agg(*aggs)
        # One row per check out of the single aggregate row, so the relation is read once.
        rows = F.explode(F.array(*[F.struct(*_summary(c, F.col(f"_f{i}"))) for i, c in enumerate(group)]))
        parts.append(counts.select(rows.alias("_r")).select("_r.*"))
    for c in checks:
        if c.kind in ("not_null", "accepted_values"):
            continue
        df = relations[c.relation]
        if c.kind == "unique":
            violations = unique(df, c.column)
        elif c.kind == "relationships":
            violations = relationships(df, c.column, relations[c.parent], c.parent_field)
        else:
            raise ValueError(f"unknown check kind {c.kind!r}")
        parts.append(violations.agg(F.count(F.lit(1)).alias("_n")).select(*_summary(c, F.col("_n"))))
    result = functools.reduce(DataFrame.unionByName, parts)
    return result.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")))
