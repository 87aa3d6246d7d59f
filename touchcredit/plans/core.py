"""The attribution workload as runnable jobs over a source location.

Each job takes a Spark session and the folder holding the raw sources
(``raw_events``, ``conversions``, ``ad_spend`` as Parquet) and returns a
DataFrame. Staging jobs publish session views; the journey table and the two
marts are also stored as versioned tables in the session's shared folder
(``spark.checkpoint.dir``) and returned as read back, so a rerun replaces
them as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.functions.ordering import asc_nulls_last
from touchcredit.functions.weights import time_decay_raw
from touchcredit.operators import attribution as A
from touchcredit.operators import journeys as J
from touchcredit.operators import reports as R
from touchcredit.operators import staging as S
from touchcredit.sources.readers import read_source
from touchcredit.sources.schemas import REPORT_GRAIN
from touchcredit.sources.sinks import publish_table, publish_view, table_root


def raw_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw touch log under its declared schema."""
    return read_source(spark, "raw_events", source_dir)


def staged_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged touches as a lazy plan (no view published)."""
    return S.stage_events(raw_events(spark, source_dir))


def staged_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged conversions as a lazy plan (no view published)."""
    return S.stage_conversions(read_source(spark, "conversions", source_dir))


def staged_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged spend lines as a lazy plan (no view published)."""
    return S.stage_ad_spend(read_source(spark, "ad_spend", source_dir))


def stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged touches, published as the view ``stg_raw_events``."""
    return publish_view(staged_events(spark, source_dir), "stg_raw_events")


def stage_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged conversions, published as the view ``stg_conversions``."""
    return publish_view(staged_conversions(spark, source_dir), "stg_conversions")


def stage_ad_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged spend lines, published as the view ``stg_ad_spend``."""
    return publish_view(staged_spend(spark, source_dir), "stg_ad_spend")


def journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Journey rows as a lazy plan (not stored)."""
    return J.build_journeys(staged_events(spark, source_dir), staged_conversions(spark, source_dir))


def credited(
    spark: SparkSession,
    source_dir: str,
    models: list[A.Model] | None = None,
    lookback_days: float | None = None,
) -> DataFrame:
    """Journey rows with whole-cent credit per model, as a lazy plan."""
    return A.credited_journeys(
        staged_events(spark, source_dir),
        staged_conversions(spark, source_dir),
        models or A.standard_models(),
        lookback_days,
    )


def revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The revenue mart as a lazy plan (not stored, not sorted)."""
    models = A.standard_models()
    return A.revenue_by_key(credited(spark, source_dir, models), models)


def report(spark: SparkSession, source_dir: str, null_safe: bool = False) -> DataFrame:
    """The spend-efficiency report as a lazy, sorted plan (not stored)."""
    return R.roas_report(revenue(spark, source_dir), staged_spend(spark, source_dir), null_safe)


def build_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the journey table and store it as ``int_user_touchpoints``."""
    root = table_root(spark, source_dir)
    return publish_table(journeys(spark, source_dir), root, "int_user_touchpoints")


def touch_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every journey touch with its credit under the five models."""
    models = A.standard_models()
    return A.touch_credit(credited(spark, source_dir, models), models)


def touches_flagged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every staged touch marked with whether it precedes a conversion of its user."""
    return J.match_conversions(staged_events(spark, source_dir), staged_conversions(spark, source_dir))


def build_attributed_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the revenue mart and store it as ``mart_attributed_revenue``; rows sorted."""
    root = table_root(spark, source_dir)
    stored = publish_table(revenue(spark, source_dir), root, "mart_attributed_revenue")
    return stored.orderBy(*asc_nulls_last(REPORT_GRAIN))


def build_roas_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the spend-efficiency report and store it as ``mart_roas_by_channel``; rows sorted."""
    root = table_root(spark, source_dir)
    stored = publish_table(report(spark, source_dir), root, "mart_roas_by_channel")
    return R.sort_report(stored)


def roas_report_null_safe(spark: SparkSession, source_dir: str) -> DataFrame:
    """The spend-efficiency report with NULL key parts matching each other in the join."""
    return report(spark, source_dir, null_safe=True)


def _single_model_revenue(spark: SparkSession, source_dir: str, model: A.Model) -> DataFrame:
    return A.revenue_by_key(credited(spark, source_dir, [model]), [model])


def u_shaped_conserved(spark: SparkSession, source_dir: str) -> DataFrame:
    """U-shaped revenue where two-touch paths keep the whole order (0.5 each)."""
    return _single_model_revenue(spark, source_dir, A.standard_model("u_shaped", conserve=True))


def time_decay_calendar_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time-decay revenue counting calendar days from touch date to order date."""
    return _single_model_revenue(spark, source_dir, A.standard_model("time_decay", day_count="calendar"))


def revenue_for_model(spark: SparkSession, source_dir: str, model: str = "linear") -> DataFrame:
    """Revenue by date, channel and campaign for one model chosen by name.

    An unknown name raises ``ValueError`` naming it; it never yields NULL revenue.
    """
    chosen = A.standard_model(model)
    return A.revenue_by_key(credited(spark, source_dir, [chosen]), [chosen], revenue_names=["revenue"])


def linear_revenue_with_lookback(spark: SparkSession, source_dir: str, lookback_days: float = 30.0) -> DataFrame:
    """Linear revenue counting only touches within ``lookback_days`` before the order."""
    model = A.standard_model("linear")
    return A.revenue_by_key(credited(spark, source_dir, [model], lookback_days=lookback_days), [model])


def half_life_sensitivity(spark: SparkSession, source_dir: str, half_lives=(1, 3, 7, 14, 30)) -> DataFrame:
    """Time-decay revenue per channel for several half-lives, in one pass over the journeys."""
    models = [
        A.Model(f"time_decay_h{h}", (lambda h=h: time_decay_raw(float(h))), normalize=True) for h in half_lives
    ]
    per_channel = credited(spark, source_dir, models).groupBy("channel").agg(
        *[F.sum(A.cents_name(m)).alias(f"h{h}") for m, h in zip(models, half_lives)]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(int(h)).alias("half_life_days"), F.col(f"h{h}").alias("c")) for h in half_lives])
    )
    return per_channel.select("channel", stacked.alias("x")).select(
        F.col("x.half_life_days").cast("int").alias("half_life_days"),
        "channel",
        (F.col("x.c").cast("double") / 100.0).alias("revenue"),
    )
