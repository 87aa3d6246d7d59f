"""Jobs that change what is stored: loading source files, adding landed exports, erasing users."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.operators import attribution as A
from touchcredit.operators import journeys as J
from touchcredit.operators import reports as R
from touchcredit.operators import restatement as RS
from touchcredit.operators import staging as S
from touchcredit.plans import core
from touchcredit.plans.publish import loaded_touches
from touchcredit.sources.readers import read_csv_files, read_source
from touchcredit.sources.schemas import REPORT_GRAIN, SOURCE_SCHEMAS
from touchcredit.sources.sinks import (
    child_folders,
    intermediate_results_in,
    latest_version,
    publish_table,
    remove_earlier_versions,
    table_root,
)


def _file_schema(source: str) -> T.StructType:
    """Columns of a source's CSV file: all but the load time, which the loader adds."""
    return T.StructType([field for field in SOURCE_SCHEMAS[source] if field.name != "loaded_at"])


def load_source_files(spark: SparkSession, files: Mapping[str, str], root: str) -> dict[str, DataFrame]:
    """Load the CSV files of each source in ``files`` into a table of its name under ``root``.

    Each table replaces its earlier contents once all of it is written, so a load that
    stops at a bad value leaves the table as it was, and a rerun doubles nothing.
    """
    return {name: publish_table(read_csv_files(spark, _file_schema(name), path), root, name) for name, path in files.items()}


def backfill_landed_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the touches of landed export files to the touch log, rebuild attribution, and compare revenue without and with them.

    The log is the delivered touches and the loaded batches; each file is loaded once, and
    its invalid lines are set aside with a reason. Both sides of the comparison come from
    the log itself, so a run after a stopped one gives the same rows.
    """
    delivered, added = core.raw_events(spark, source_dir), loaded_touches(spark, source_dir)
    orders, root = core.staged_conversions(spark, source_dir), table_root(spark, source_dir)
    log = delivered.unionByName(added)
    journeys = publish_table(J.build_journeys(S.stage_events(log), orders), root, "int_user_touchpoints")
    models = A.standard_models()
    publish_table(A.revenue_by_key(A.credited_from_journeys(journeys, models), models), root, "mart_attributed_revenue")
    marked = [S.stage_events(rows).withColumn("is_new", F.lit(new)) for rows, new in ((delivered, False), (added, True))]
    return RS.restated_by_new_touches(marked[0].unionByName(marked[1]), orders, REPORT_GRAIN)


# ---- erasing users ---------------------------------------------------------------

_WITH_USERS = ("raw_events", "conversions", "int_user_touchpoints")


def refunded_users(conversions: DataFrame) -> DataFrame:
    """Ids of the users with a negative order value, whatever else their rows say."""
    return conversions.where("order_value < 0 AND user_id IS NOT NULL").select("user_id").distinct()


def erase_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase the refunded users from the raw tables and everything built from them; rows per relation before and after.

    The job keeps copies of all five relations in a folder of its own. Erased users are
    filtered out before anything is written there, and their own rows are counted
    without storing them, so a stopped run leaves none of them behind either. Older
    versions that this process wrote are deleted. If an earlier process left some that
    hold users erased since, the job fails and names them, as it deletes no folders of others.
    """
    root = table_root(spark, source_dir, "erasure")
    events, conversions = core.raw_events(spark, source_dir), read_source(spark, "conversions", source_dir)
    return erase(spark, root, refunded_users(conversions), events, conversions, read_source(spark, "ad_spend", source_dir))


def erase(
    spark: SparkSession, root: str, users: DataFrame, events: DataFrame, conversions: DataFrame, ad_spend: DataFrame
) -> DataFrame:
    """Store all relations under ``root`` without ``users`` (user_id); rows of each before and after."""
    spend, models = S.stage_ad_spend(ad_spend), A.standard_models()
    with intermediate_results_in(spark, f"{root}/intermediate"):
        kept = {
            name: publish_table(rows.join(F.broadcast(users), "user_id", "left_anti").select(rows.columns), root, name)
            for name, rows in (("raw_events", events), ("conversions", conversions))
        }
        staged = S.stage_events(kept["raw_events"]), S.stage_conversions(kept["conversions"])
        journeys = publish_table(J.build_journeys(*staged), root, "int_user_touchpoints")
        revenue = publish_table(A.revenue_by_key(A.credited_from_journeys(journeys, models), models), root, "mart_attributed_revenue")
        report = publish_table(R.roas_report(revenue, spend), root, "mart_roas_by_channel")
        stored = {**kept, "int_user_touchpoints": journeys, "mart_attributed_revenue": revenue, "mart_roas_by_channel": report}
        after = {name: table.count() for name, table in stored.items()}
        before = _sizes(events, conversions, spend, users, after["int_user_touchpoints"], revenue)
    for name in stored:
        remove_earlier_versions(spark, f"{root}/{name}")
    if left := folders_with(spark, root, users):
        raise RuntimeError(f"earlier runs left folders with erased users, delete them: {', '.join(left)}")
    rows = [(name, before[name], after[name]) for name in stored]
    return spark.createDataFrame(rows, "relation_name string, rows_before bigint, rows_after bigint")


def _sizes(
    events: DataFrame, conversions: DataFrame, staged_spend: DataFrame, users: DataFrame, journeys_left: int, revenue_left: DataFrame
) -> dict[str, int]:
    """Rows of every relation before ``users`` were erased.

    Other users' journeys are the same before and after, so only the rows of ``users``
    are matched with orders again, and none of them are stored.
    """
    of_users = [rows.join(F.broadcast(users), "user_id", "left_semi") for rows in (events, conversions)]
    matched = J.match_conversions(S.stage_events(of_users[0]), S.stage_conversions(of_users[1])).where("is_converted_user")
    erased = matched.select(F.to_date("event_timestamp").alias("event_date"), "channel", "campaign", F.lit(1).alias("n"))
    left = revenue_left.select(*REPORT_GRAIN, F.lit(0).alias("n"))
    keys = left.unionByName(erased).groupBy(*REPORT_GRAIN).agg(F.sum("n").alias("n"))
    spent = staged_spend.select("spend_date", "channel", "campaign").distinct()
    same = [keys[a] == spent[b] for a, b in (("event_date", "spend_date"), ("channel", "channel"), ("campaign", "campaign"))]
    touches, revenue, report = keys.join(spent, same, "full").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.count(F.lit(1))).first()
    return {
        "raw_events": events.count(),
        "conversions": conversions.count(),
        "int_user_touchpoints": journeys_left + touches,
        "mart_attributed_revenue": revenue,
        "mart_roas_by_channel": report,
    }


def folders_with(spark: SparkSession, root: str, users: DataFrame) -> list[str]:
    """Folders under ``root``, of complete or stopped runs, that hold rows of ``users``."""
    tables = [f"{root}/{name}" for name in _WITH_USERS]
    current = {latest_version(spark, table) for table in tables}
    runs = [f"{root}/intermediate/{run}" for run in child_folders(spark, f"{root}/intermediate")]
    folders = [f"{parent}/{name}" for parent in (*tables, *runs) for name in child_folders(spark, parent)]
    others = [folder for folder in folders if folder not in current]
    return [f for f in others if not spark.read.schema("user_id string").parquet(f).join(users, "user_id", "left_semi").isEmpty()]
