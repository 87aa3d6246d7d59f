"""Publishing results: session views and versioned Parquet tables.

A published table lives under ``<root>/<name>/`` as a series of version
folders ``v<epoch-ns>-<id>``. Each write goes to a fresh version folder, and
Spark's committer marks it complete with ``_SUCCESS`` only after every task
has committed. Readers take the newest complete version, so a write that
stops part way is never seen, and a rerun replaces the contents as a whole
instead of appending. Writing never deletes: a result read before a rerun can
still be read after it. ``remove_superseded`` is the separate clean-up step.

Shared folders come from the session: ``spark.checkpoint.dir`` names the
cluster-wide folder for checkpoints and intermediate tables.
"""

from __future__ import annotations

import hashlib
import re
import time
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_SUCCESS = "_SUCCESS"
#: Folders written by this process and when each was finished (epoch seconds).
_MADE_HERE: dict[str, float] = {}
#: Where intermediate results go instead of the shared folder's common area.
_INTERMEDIATE: ContextVar[str | None] = ContextVar("intermediate", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    The context's checkpoint folder counts when the setting is absent. A local
    session without either falls back to its SQL warehouse folder; on a cluster
    that folder may be each machine's own disk, so a missing setting is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not re.match(r"local($|\[)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_root(spark: SparkSession, source_location: str, area: str = "tables") -> str:
    """Folder for tables derived from one source location, inside the shared folder."""
    digest = hashlib.sha1(source_location.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/touchcredit/{area}/{digest}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (none if it does not exist), sorted."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster file system."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only folders that this process wrote."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def latest_version(spark: SparkSession, table_path: str) -> str | None:
    """Newest complete version folder of a published table, or None."""
    for name in reversed(child_folders(spark, table_path)):
        if name.startswith("v") and path_exists(spark, f"{table_path}/{name}/{_SUCCESS}"):
            return f"{table_path}/{name}"
    return None


def remove_superseded(spark: SparkSession, min_age_seconds: float) -> list[str]:
    """Delete folders that this process wrote, that are older than the age given and no longer current.

    A table version is current while no later complete version exists; an
    intermediate result (``materialize``) is superseded as soon as it is old
    enough. Returns what was deleted. Folders of other processes are left alone.
    """
    removed = []
    for path, made in list(_MADE_HERE.items()):
        if time.time() - made < min_age_seconds:
            continue
        if latest_version(spark, path.rsplit("/", 1)[0]) != path:
            delete_folder(spark, path)
            del _MADE_HERE[path]
            removed.append(path)
    return removed


def version_tag(version: str) -> str | None:
    """The tag a version folder was written with (text after the second '-'), if any."""
    parts = version.rstrip("/").rsplit("/", 1)[-1].split("-", 2)
    return parts[2] if len(parts) == 3 else None


def write_version(
    df: DataFrame,
    table_path: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    tag: str | None = None,
) -> str:
    """Write ``df`` as a new complete version of the table at ``table_path``.

    ``tag`` (no '/' or '-') is stored in the version folder name and so is
    committed together with the data, for example an input high-water mark.
    """
    suffix = f"-{tag}" if tag else ""
    version = f"{table_path}/v{time.time_ns()}-{uuid.uuid4().hex[:8]}{suffix}"
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(version)
    _MADE_HERE[version] = time.time()
    return version


def version_with_tag(spark: SparkSession, table_path: str, tag: str) -> str | None:
    """Newest complete version of a table written with ``tag``, or None."""
    for name in reversed(child_folders(spark, table_path)):
        if name.startswith("v") and name.endswith(f"-{tag}") and path_exists(spark, f"{table_path}/{name}/{_SUCCESS}"):
            return f"{table_path}/{name}"
    return None


def read_table(spark: SparkSession, table_path: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """Read the newest complete version of a published table."""
    version = latest_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no complete version of a table at {table_path}")
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(version)


def publish_table(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as table ``name`` under ``root``, replacing its contents; return it read back."""
    table_path = f"{root}/{name}"
    write_version(df, table_path, partition_by)
    return read_table(df.sparkSession, table_path, schema=df.schema)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df


@contextmanager
def intermediate_results_in(spark: SparkSession, folder: str) -> Iterator[None]:
    """Keep what ``materialize`` stores inside the block under ``folder`` and delete it at the end of the block."""
    made = f"{folder}/{uuid.uuid4().hex}"
    outer = _INTERMEDIATE.set(made)
    try:
        yield
    finally:
        _INTERMEDIATE.reset(outer)
        delete_folder(spark, made)
        for path in [path for path in _MADE_HERE if path.startswith(f"{made}/")]:
            del _MADE_HERE[path]


def remove_earlier_versions(spark: SparkSession, table_path: str) -> None:
    """Delete the versions of a table that this process wrote before its newest one."""
    for path in [path for path in _MADE_HERE if path.rsplit("/", 1)[0] == table_path]:
        if path != latest_version(spark, table_path):
            delete_folder(spark, path)
            del _MADE_HERE[path]


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder and return it read back.

    Used for small intermediate results that several later steps read, so the
    plan behind them runs once and the lineage is cut. Writing Parquet runs
    the plan a single time (an eager RDD checkpoint would run it twice).
    """
    spark = df.sparkSession
    path = f"{_INTERMEDIATE.get() or f'{shared_dir(spark)}/touchcredit/materialized'}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    _MADE_HERE[path] = time.time()
    return spark.read.schema(df.schema).parquet(path)
