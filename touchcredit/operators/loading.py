"""Parsing landed CSV touch exports into typed touch rows.

Each landed file arrives as rows of ``(file_name, line_no, line)``. A file
landed twice under one name is one file, so lines are first made unique by
``(file_name, line_no)``; the header (line 1) and blank lines are skipped.
Every other line is validated and split with the CSV expressions of
:mod:`touchcredit.sources.csv_lines`, all inside the JVM and in parallel
over lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.sources.csv_lines import raw_fields, unquote
from touchcredit.sources.schemas import EXPORT_COLUMNS

TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
INTEGER_TEXT = r"^-?[0-9]+$"

LOADED_COLUMNS: tuple[str, ...] = (*EXPORT_COLUMNS, "file_name", "line_no")
QUARANTINE_COLUMNS: tuple[str, ...] = ("file_name", "line_no", "line", "reason")


def _field(fields: Column, i: int) -> Column:
    """Field ``i`` (0-based) as text; an empty field, quoted or not, is NULL."""
    value = unquote(F.get(fields, i))
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Body lines of export files with typed fields and, for invalid lines, a reason.

    Output columns: the eight touch columns, ``file_name``, ``line_no``,
    ``line`` and ``reason`` (NULL for a valid line).
    """
    body = (
        lines.dropDuplicates(["file_name", "line_no"])
        .where((F.col("line_no") != 1) & (F.btrim(F.col("line"), F.lit(" ")) != ""))
        .withColumn("_fields", raw_fields(F.col("line")))
    )
    text = {name: _field(F.col("_fields"), i) for i, name in enumerate(EXPORT_COLUMNS)}
    ts_text, duration_text = text["event_timestamp"], text["session_duration_seconds"]
    ts = F.when(ts_text.rlike(TIMESTAMP_TEXT), ts_text.try_cast("timestamp_ntz"))
    duration = F.when(duration_text.rlike(INTEGER_TEXT), duration_text.try_cast("bigint"))
    reason = (
        F.when(F.size("_fields") != len(EXPORT_COLUMNS), F.lit("field_count"))
        .when(ts_text.isNotNull() & ts.isNull(), F.lit("bad_timestamp"))
        .when(duration_text.isNotNull() & duration.isNull(), F.lit("bad_duration"))
    )
    typed = {**text, "event_timestamp": ts, "session_duration_seconds": duration}
    return body.select(
        *[typed[c].alias(c) for c in EXPORT_COLUMNS], "file_name", "line_no", "line", reason.alias("reason")
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed touch rows of the valid lines."""
    return parsed.where(F.col("reason").isNull()).select(*LOADED_COLUMNS)


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Invalid lines with file name, line number, text and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)
