"""Stored tables cut into hash buckets, so that a run rewrites only the buckets it changes.

The rows of a bucket lie in a folder of their own. A version of the table is a
single row with the schema and the folder of every bucket. It is written last, so
a run that stops before it leaves the table as it was, and buckets without
changes keep their files from version to version.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.sources.sinks import child_folders, delete_folder, latest_version, version_with_tag, write_version

BUCKETS = 64
#: Column of rows dealt by ``deal_rows``: parts of buckets, so that a large bucket is written by several tasks.
PIECE = "_piece"
_PIECES = 8
_BUCKET = "_bucket"
_VERSION = "schema string, folders map<int, string>"
#: Bucket folders written by this process: their table and when they were finished (epoch seconds).
_WRITTEN: dict[str, tuple[str, float]] = {}


def _bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


@dataclass(frozen=True)
class StoredRows:
    """Rows that are stored in their buckets' folders but belong to no version of the table yet."""

    spark: SparkSession
    schema: T.StructType
    folders: dict[int, str]

    def read(self) -> DataFrame:
        return _read_folders(self.spark, self.schema, list(self.folders.values()))


def in_place(rows: DataFrame, keys: Sequence[str], part: str | None = None) -> DataFrame:
    """Add ``PIECE``, so that ``rows`` are written from where they are: for rows that lie together by bucket.

    With ``part``, a column of numbers, rows that are equal in ``keys`` but not in their
    part may belong to different pieces of their bucket.
    """
    if part is None:
        return rows.withColumn(PIECE, F.pmod(F.xxhash64(*keys), F.lit(BUCKETS * _PIECES)).cast("int"))
    return rows.withColumn(PIECE, _bucket(keys) + F.pmod(F.col(part), F.lit(_PIECES)) * BUCKETS)


def deal_rows(rows: DataFrame, keys: Sequence[str], part: str | None = None) -> DataFrame:
    """``rows`` moved to where they will be written from; adds ``PIECE`` (see ``in_place``).

    Grouping by ``PIECE``, ``keys`` (and ``part``) then moves no row again, and neither does writing.
    """
    return in_place(rows, keys, part).repartition(PIECE)


def buckets_of(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """The buckets that hold the keys of ``rows``, at most ``BUCKETS`` numbers."""
    return sorted(row[0] for row in rows.select(_bucket(keys)).distinct().collect())


def all_but(buckets: Collection[int]) -> list[int]:
    """The other buckets."""
    return [b for b in range(BUCKETS) if b not in buckets]


def _contents(spark: SparkSession, version: str | None) -> Row | None:
    return spark.read.schema(_VERSION).parquet(version).first() if version else None


def read_buckets(spark: SparkSession, table_path: str, tag: str | None, only: Collection[int] | None = None) -> DataFrame | None:
    """The table as the run ``tag`` left it, or some of its buckets; None when there is no such version."""
    found = _contents(spark, version_with_tag(spark, table_path, tag) if tag else None)
    if found is None:
        return None
    schema = T.StructType.fromJson(json.loads(found["schema"]))
    folders = [folder for bucket, folder in sorted(found["folders"].items()) if only is None or bucket in only]
    return _read_folders(spark, schema, folders)


def _read_folders(spark: SparkSession, schema: T.StructType, folders: list[str]) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def store_rows(rows: DataFrame, table_path: str, keys: Sequence[str]) -> StoredRows:
    """Store ``rows`` for a later ``write_buckets``, which makes them part of the table."""
    data = f"{table_path}/b{uuid.uuid4().hex}"
    if PIECE in rows.columns:
        placed = rows.withColumn(_BUCKET, F.col(PIECE) % BUCKETS).drop(PIECE)
    else:
        placed = rows.withColumn(_BUCKET, _bucket(keys)).hint("rebalance", _BUCKET)
    placed.write.mode("errorifexists").option("compression", "zstd").partitionBy(_BUCKET).parquet(data)
    folders = {int(name.split("=")[1]): f"{data}/{name}" for name in child_folders(rows.sparkSession, data)}
    _WRITTEN.update({folder: (table_path, time.time()) for folder in folders.values()})
    return StoredRows(rows.sparkSession, rows.drop(PIECE).schema, folders)


def write_buckets(
    rows: DataFrame | StoredRows, table_path: str, keys: Sequence[str], changed: Collection[int], old_tag: str | None, tag: str
) -> None:
    """Make ``rows`` the contents of the ``changed`` buckets; the others stay as the run ``old_tag`` left them.

    All keys of ``rows`` must belong to the changed buckets.
    """
    stored = rows if isinstance(rows, StoredRows) else store_rows(rows, table_path, keys)
    spark = stored.spark
    old = _contents(spark, version_with_tag(spark, table_path, old_tag) if old_tag else None)
    folders = {bucket: folder for bucket, folder in (old["folders"] if old else {}).items() if bucket not in changed}
    folders.update(stored.folders)
    write_version(spark.createDataFrame([(stored.schema.json(), folders)], _VERSION).coalesce(1), table_path, tag=tag)


def remove_replaced_buckets(spark: SparkSession, min_age_seconds: float) -> list[str]:
    """Delete bucket folders that this process wrote, that are older than the age given and not in their table's newest version.

    Call it after a complete run. The run after a stopped one starts from the
    last complete versions, whose folders would be gone. Returns what was deleted.
    """
    removed = []
    for folder, (table_path, made) in list(_WRITTEN.items()):
        if time.time() - made < min_age_seconds:
            continue
        newest = _contents(spark, latest_version(spark, table_path))
        if newest is not None and folder not in newest["folders"].values():
            delete_folder(spark, folder)
            del _WRITTEN[folder]
            removed.append(folder)
    return removed
