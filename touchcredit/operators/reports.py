"""Spend-efficiency report: attributed revenue against ad spend.

Spend is summed to the report grain before the join, so repeated spend lines
can never multiply revenue rows. Both sides of the full outer join are
already aggregated to (date, channel, campaign), which is small next to the
touch log, and Catalyst plans it as a sort-merge join on those keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.money import cents_sql, exact_sum, money, ratio_money, ratio_money_expr
from touchcredit.functions.ordering import asc_nulls_last
from touchcredit.functions.weights import MODELS

REPORT_KEYS: tuple[str, ...] = ("report_date", "channel", "campaign")

REPORT_COLUMNS: tuple[str, ...] = (
    "report_date",
    "channel",
    "campaign",
    "converted_users",
    "total_spend",
    "total_impressions",
    *[f"revenue_{m}" for m in MODELS],
    *[f"roas_{m}" for m in MODELS],
    "cpm",
    "cpa_linear",
)


def rollup_spend(staged_spend: DataFrame, by: Sequence[str] = ("spend_date", "channel", "campaign")) -> DataFrame:
    """Total spend (exact decimal sum) and impressions (NULLs ignored) per key."""
    return staged_spend.groupBy(*by).agg(
        exact_sum(F.col("spend_usd")).alias("total_spend"),
        F.sum("impressions").cast("bigint").alias("total_impressions"),
    )


def rollup_revenue(revenue: DataFrame, by: Sequence[str]) -> DataFrame:
    """Re-sum a revenue table to a coarser grain.

    Buyer counts are summed, which is only right when ``by`` is the table's own
    grain; for a coarser grain recount buyers from the per-touch credit.
    """
    rev_cols = [c for c in revenue.columns if c.startswith("revenue_")]
    return revenue.groupBy(*by).agg(
        F.sum("converted_users").cast("bigint").alias("converted_users"),
        *[F.sum(c).alias(c) for c in rev_cols],
    )


def _key_match(left: str, right: str, null_safe: bool) -> Column:
    lcol, rcol = F.col(f"r.{left}"), F.col(f"s.{right}")
    return lcol.eqNullSafe(rcol) if null_safe else lcol == rcol


def join_spend(revenue: DataFrame, spend_totals: DataFrame, null_safe: bool = False) -> DataFrame:
    """Full outer join of revenue and spend totals on date, channel and campaign.

    Keys come from whichever side exists; missing spend, impressions and
    revenue become 0 while ``converted_users`` stays NULL on spend-only rows.
    With plain equality a NULL key part never matches, so such a key can
    appear twice; ``null_safe=True`` matches NULL with NULL.
    """
    r, s = revenue.alias("r"), spend_totals.alias("s")
    cond = (
        _key_match("event_date", "spend_date", null_safe)
        & _key_match("channel", "channel", null_safe)
        & _key_match("campaign", "campaign", null_safe)
    )
    rev_cols = [f"revenue_{m}" for m in MODELS]
    return r.join(s, cond, "full").select(
        F.coalesce(F.col("r.event_date"), F.col("s.spend_date")).alias("report_date"),
        F.coalesce(F.col("r.channel"), F.col("s.channel")).alias("channel"),
        F.coalesce(F.col("r.campaign"), F.col("s.campaign")).alias("campaign"),
        F.col("r.converted_users").cast("bigint").alias("converted_users"),
        F.coalesce(F.col("s.total_spend"), F.lit(0.0)).alias("total_spend"),
        F.coalesce(F.col("s.total_impressions"), F.lit(0).cast("bigint")).alias("total_impressions"),
        *[F.coalesce(F.col(f"r.{c}"), F.lit(0.0)).alias(c) for c in rev_cols],
    )


def roas(revenue: Column, spend: Column) -> Column:
    """Return on ad spend to the cent; NULL without spend, 0 with spend but no revenue."""
    return ratio_money(revenue, spend)


def report_cpm(spend: Column, impressions: Column) -> Column:
    """Total spend per thousand total impressions; NULL without impressions."""
    return F.when(impressions > 0, money(spend / impressions.cast("double") * 1000.0))


def cpa(spend: Column, users: Column) -> Column:
    """Spend per distinct buyer touching the key, reported as ``cpa_linear``.

    Despite the name no linear weight is applied: a buyer counts in full at
    every key they touched. NULL when there are no buyers.
    """
    return ratio_money(spend, users)


def kpi_columns() -> dict[str, Column]:
    """ROAS per model, CPM and CPA over the columns of a joined revenue and spend table.

    Same rules as :func:`roas`, :func:`report_cpm` and :func:`cpa`, written as
    parsed expressions.
    """
    kpis = {f"roas_{m}": ratio_money_expr(f"revenue_{m}", "total_spend") for m in MODELS}
    kpis["cpm"] = F.expr(
        "CASE WHEN total_impressions > 0 THEN "
        f"CAST({cents_sql('total_spend / CAST(total_impressions AS DOUBLE) * 1000.0D')} AS DOUBLE) / 100.0D END"
    )
    kpis["cpa_linear"] = ratio_money_expr("total_spend", "converted_users")
    return kpis


def with_kpis(joined: DataFrame) -> DataFrame:
    """Add ROAS per model, CPM and CPA to a joined revenue and spend table."""
    return joined.withColumns(kpi_columns()).select(*REPORT_COLUMNS)


def sort_report(df: DataFrame, keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Order by the report keys ascending, NULLs last."""
    return df.orderBy(*asc_nulls_last(keys))


def roas_report(revenue: DataFrame, staged_spend: DataFrame, null_safe: bool = False) -> DataFrame:
    """The 18-column spend-efficiency report, sorted by date, channel and campaign.

    The revenue mart is already at the report grain, so it joins directly; the
    spend lines are summed to that grain first.
    """
    joined = join_spend(revenue, rollup_spend(staged_spend), null_safe)
    return sort_report(with_kpis(joined))
