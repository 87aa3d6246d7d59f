"""Reading the raw sources under their declared schemas.

A *source location* is a folder holding one Parquet dataset per source,
named ``<source>.parquet`` (a file or a folder of part files). Every read
names its schema explicitly, so column pruning and filter pushdown reach the
Parquet scan and nothing is ever inferred.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.sources.schemas import SOURCE_SCHEMAS


def source_path(location: str, name: str) -> str:
    """Path of source ``name`` under a source location."""
    return os.path.join(location, f"{name}.parquet")


def read_source(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read one declared source (``raw_events``, ``conversions``, ``ad_spend``, ``raw_event_lines``)."""
    try:
        schema = SOURCE_SCHEMAS[name]
    except KeyError:
        raise ValueError(f"unknown source {name!r}; expected one of {sorted(SOURCE_SCHEMAS)}") from None
    return spark.read.schema(schema).parquet(source_path(location, name))


_CSV = {"header": True, "quote": '"', "escape": '"', "multiLine": True, "nullValue": "\0"}


def read_csv_files(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """CSV files with exactly the columns of ``schema``, in its order and types.

    Every file starts with a header line, which must name the columns. Fields may be
    wrapped in double quotes, with inner quotes doubled, and then hold commas and line
    breaks. An unquoted empty field is NULL and ``""`` the empty string. A value that does
    not fit its type, or a line with another number of fields, fails the read. As text may
    hold line breaks, one task reads a whole file: deliver a large table as many files.
    """
    return (
        spark.read.schema(schema)
        .options(**_CSV, enforceSchema=False, mode="FAILFAST", timestampNTZFormat="yyyy-MM-dd HH:mm:ss", dateFormat="yyyy-MM-dd")
        .csv(path)
    )


def load_csv(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Bulk-load CSV files into a typed source (see :func:`read_csv_files`).

    The header of the first file says which columns the files hold, and all others must
    agree with it. A missing column is NULL, a missing ``loaded_at`` the time of this call.
    """
    full = SOURCE_SCHEMAS[name]
    held = spark.read.options(**_CSV).csv(path).columns
    loaded = read_csv_files(spark, T.StructType([full[column] for column in held]), path)
    now = F.lit(datetime.now(timezone.utc).replace(tzinfo=None).isoformat(sep=" "))
    missing = {f.name: (now if f.name == "loaded_at" else F.lit(None)).cast(f.dataType) for f in full if f.name not in held}
    return loaded.withColumns(missing).select(full.names) if missing else loaded
