"""Jobs that store results: the full refresh, the CSV export and the export-file loader.

Everything lands under the session's shared folder (``spark.checkpoint.dir``)
in a subfolder per source location, as versioned tables (see
:mod:`touchcredit.sources.sinks`) or, for the loader, as committed batches.
"""

from __future__ import annotations

import functools
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.operators import attribution as A
from touchcredit.operators import loading as LD
from touchcredit.operators import reports as R
from touchcredit.operators.journeys import build_journeys
from touchcredit.plans import core
from touchcredit.sources.csv_lines import format_line
from touchcredit.sources.readers import read_source
from touchcredit.sources.schemas import EXPORT_COLUMNS, RAW_EVENTS
from touchcredit.sources.sinks import (
    child_folders,
    materialize,
    path_exists,
    publish_table,
    publish_view,
    read_table,
    table_root,
    write_version,
)


def refresh_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild and publish all six relations in dependency order; one row count each.

    Staging is published as three session views. The journey table is stored
    first; the revenue mart is computed from the stored journeys and stored;
    the report is computed from the stored revenue and the staged spend and
    stored. Each table write replaces its previous contents as a whole, so a
    rerun, or a run after one that stopped part way, gives the same tables.
    """
    root = table_root(spark, source_dir)
    events = publish_view(core.staged_events(spark, source_dir), "stg_raw_events")
    conversions = publish_view(core.staged_conversions(spark, source_dir), "stg_conversions")
    spend = publish_view(core.staged_spend(spark, source_dir), "stg_ad_spend")
    journeys = publish_table(build_journeys(events, conversions), root, "int_user_touchpoints")
    models = A.standard_models()
    revenue = publish_table(
        A.revenue_by_key(A.credited_from_journeys(journeys, models), models), root, "mart_attributed_revenue"
    )
    report = publish_table(R.roas_report(revenue, spend), root, "mart_roas_by_channel")
    relations = [
        ("stg_raw_events", "view", events),
        ("stg_conversions", "view", conversions),
        ("stg_ad_spend", "view", spend),
        ("int_user_touchpoints", "table", journeys),
        ("mart_attributed_revenue", "table", revenue),
        ("mart_roas_by_channel", "table", report),
    ]
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("relation_name"), F.lit(kind).alias("materialization"), "row_count"
        )
        for name, kind, df in relations
    ]
    return functools.reduce(DataFrame.unionByName, counts)


# ---- CSV export of the spend-efficiency report -----------------------------

_MONTH, _FILE = "report_month", "file"
#: A month of more rows is written as several files, each by its own task.
ROWS_PER_FILE = 1_000_000


def write_report_csv(report: DataFrame, export_path: str, rows_per_file: int = ROWS_PER_FILE) -> str:
    """Write the report as CSV text, one folder per month of ``report_date``.

    Every file starts with the header line. Rows with a NULL date go to their
    own folder. Returns the version folder written.
    """
    month = F.coalesce(F.date_format(F.trunc("report_date", "month"), "yyyy-MM"), F.lit("none"))
    body = report.select(month.alias(_MONTH), format_line([F.col(c) for c in report.columns]).alias("value"))
    months = body.groupBy(_MONTH).agg(F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    headers = months.select(
        _MONTH,
        F.explode(F.sequence(F.lit(0), F.col("_files") - 1)).alias(_FILE),
        F.lit(0).alias("_order"),
        F.lit(",".join(report.columns)).alias("value"),
    )
    dealt = body.join(months, _MONTH).select(
        _MONTH, F.pmod(F.xxhash64("value"), F.col("_files")).alias(_FILE), F.lit(1).alias("_order"), "value"
    )
    lines = (
        dealt.unionByName(headers)
        .repartition(_MONTH, _FILE)
        .sortWithinPartitions(_MONTH, _FILE, "_order")
        .select(_MONTH, _FILE, "value")
    )
    return write_version(lines, export_path, partition_by=[_MONTH, _FILE], fmt="text")


def read_report_csv(spark: SparkSession, version: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its schema; quoted empty fields are empty strings, line breaks in fields stay."""
    never = "\0"  # with a NULL text that cannot occur, only unquoted empty fields are NULL
    reader = spark.read.schema(schema).options(header=True, multiLine=True, lineSep="\n", quote='"', escape='"', nullValue=never)
    return reader.csv(version).select(schema.names)


def export_report_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the spend-efficiency report as CSV per report month and return it read back."""
    report = materialize(core.report(spark, source_dir).select(*R.REPORT_COLUMNS))
    path = f"{table_root(spark, source_dir, 'exports')}/roas_report_csv"
    version = write_report_csv(report, path)
    back = read_report_csv(spark, version, report.schema)
    written, read = report.count(), back.count()
    if written != read:
        raise RuntimeError(f"export at {version} holds {read} rows, expected {written}")
    return back


# ---- loading landed export files -------------------------------------------

_FILES_SCHEMA = T.StructType([T.StructField("file_name", T.StringType())])
_LOADED_SCHEMA = T.StructType(
    [*RAW_EVENTS.fields[:8], T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
)


def _committed_batches(spark: SparkSession, loads: str) -> list[str]:
    return [
        f"{loads}/{name}"
        for name in child_folders(spark, loads)
        if name.startswith("batch-") and path_exists(spark, f"{loads}/{name}/files/_SUCCESS")
    ]


def load_export_lines(spark: SparkSession, lines: DataFrame, loads: str) -> DataFrame:
    """Load export files not loaded before as one committed batch; return all loaded rows.

    A batch folder holds the parsed rows, the quarantined lines and, written
    last, the list of files it covers. Only batches whose file list is
    complete count as loaded, so a run that stops part way is redone in full
    by the next run, and a file already in a committed batch is never loaded
    again.
    """
    committed = _committed_batches(spark, loads)
    if committed:
        done = spark.read.schema(_FILES_SCHEMA).parquet(*[f"{b}/files" for b in committed])
        lines = lines.join(done, "file_name", "left_anti")
    files = lines.select("file_name").distinct()
    if files.limit(1).count() > 0:
        batch = f"{loads}/batch-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        parsed = LD.parse_export_lines(lines)
        LD.valid_rows(parsed).write.mode("errorifexists").parquet(f"{batch}/rows")
        LD.invalid_lines(parsed).write.mode("errorifexists").parquet(f"{batch}/quarantine")
        files.write.mode("errorifexists").parquet(f"{batch}/files")
        committed.append(batch)
    if not committed:
        return spark.createDataFrame([], _LOADED_SCHEMA)
    return spark.read.schema(_LOADED_SCHEMA).parquet(*[f"{b}/rows" for b in committed])


def load_event_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse landed CSV touch exports into typed raw touch rows, each file loaded once."""
    lines = read_source(spark, "raw_event_lines", source_dir)
    loads = f"{table_root(spark, source_dir)}/raw_event_loads"
    return load_export_lines(spark, lines, loads).select(*EXPORT_COLUMNS, "file_name", "line_no")


def loaded_touches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Touches of all landed export files as rows of the touch log, after loading files not loaded before.

    ``loaded_at`` is the time at which a file's batch was started.
    """
    load_event_csv(spark, source_dir)
    committed = _committed_batches(spark, f"{table_root(spark, source_dir)}/raw_event_loads")
    if not committed:
        return spark.createDataFrame([], RAW_EVENTS)
    batch = F.regexp_extract("_metadata.file_path", r"/batch-(\d+)\d{9}-", 1).cast("bigint")
    started = F.timestamp_seconds(batch).cast("timestamp_ntz")
    rows = spark.read.schema(_LOADED_SCHEMA).parquet(*[f"{b}/rows" for b in committed])
    return rows.select(*EXPORT_COLUMNS, started.alias("loaded_at"))


def quarantined_export_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of landed export files that failed validation, with the reason, after loading files not loaded before."""
    load_event_csv(spark, source_dir)
    committed = _committed_batches(spark, f"{table_root(spark, source_dir)}/raw_event_loads")
    schema = "file_name string, line_no bigint, line string, reason string"
    return spark.read.schema(schema).parquet(*[f"{b}/quarantine" for b in committed]) if committed else spark.createDataFrame([], schema)


def stored_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the newest complete version of a stored table by name."""
    return read_table(spark, f"{table_root(spark, source_dir)}/{name}")
