"""Per-key positions and totals over parts of equal size.

One user id (a placeholder for untracked visitors, or a bot) can hold a large
share of all touches. A window per user would send all of that user's rows to one
task. Instead all rows are range-partitioned by the key and their full order, so
every part has about the same number of rows however they are spread over keys and
times, and are stored with their part's number. Windows run per key and part. A key
that spans several parts gets its offsets and totals from a table of one row per
part; as parts are consecutive, that table has at most two rows per part, which
makes it safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit.functions.ordering import asc_nulls_last
from touchcredit.sources.buckets import PIECE, deal_rows
from touchcredit.sources.sinks import materialize

PART = "_part"
#: Most that a part takes in a shuffle.
PART_SIZE = "8m"
_ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
#: A key with more rows than this meets the rows of a much smaller table in several tasks.
LARGE_KEY = 1_000_000
#: In how many.
SLICES = 64
_SLICE = "_slice"


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def in_parts(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """``df`` stored in parts of similar size, each a range of (key, order); adds the part's number ``_part``.

    Rows that are equal in the key and all of ``order`` stay in one part.
    """
    ranged = df.repartitionByRange(*_keys(key), *asc_nulls_last(order))
    with _small_partitions(df.sparkSession):
        return materialize(ranged.withColumn(PART, F.spark_partition_id()))


@contextmanager
def _small_partitions(spark: SparkSession) -> Iterator[None]:
    """Inside the block, adaptive execution joins partitions only up to ``PART_SIZE``.

    Rows of one key compress well. A part of the usual size may hold millions of them, and
    a window takes them all into one task's memory.
    """
    usual = spark.conf.get(_ADVISORY_SIZE, None)
    spark.conf.set(_ADVISORY_SIZE, PART_SIZE)
    try:
        yield
    finally:
        spark.conf.unset(_ADVISORY_SIZE) if usual is None else spark.conf.set(_ADVISORY_SIZE, usual)


def rank_within_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str],
    position_name: str,
    count_name: str,
    sums: Mapping[str, Column] | None = None,
    for_buckets: bool = False,
) -> DataFrame:
    """Number each key's rows from 1 in ``order`` (ascending, NULLs last).

    Adds ``position_name``, ``count_name`` (the key's row count) and one key-wide
    total per entry of ``sums``. With ``for_buckets`` the rows come dealt for
    ``write_buckets`` by the key, so that writing them moves none again.
    """
    keys, sums = _keys(key), dict(sums or {})
    rows = in_parts(df, keys, order)

    names = {count_name: F.count(F.lit(1)), **sums}
    by_key = Window.partitionBy(*keys)
    before = by_key.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    spanning = (
        rows.groupBy(*keys, PART)
        .agg(*(total.alias(f"_in_{name}") for name, total in names.items()))
        .withColumns(
            {
                "_parts": F.count(F.lit(1)).over(by_key),
                "_before": F.sum(f"_in_{count_name}").over(before),
                **{f"_all_{name}": F.sum(f"_in_{name}").over(by_key) for name in names},
            }
        )
        .where("_parts > 1")
        .select(*keys, PART, "_before", *(f"_all_{name}" for name in names))
    )

    in_part = Window.partitionBy(*([PIECE] if for_buckets else []), *keys, PART)
    local = (deal_rows(rows, keys, PART) if for_buckets else rows).withColumns(
        {
            **{name: total.over(in_part) for name, total in names.items()},
            position_name: F.row_number().over(in_part.orderBy(*asc_nulls_last(order))),
        }
    )
    return (
        local.join(F.broadcast(spanning), [*keys, PART], "left")
        .withColumns(
            {
                position_name: (F.col(position_name) + F.coalesce("_before", F.lit(0))).cast("bigint"),
                **{name: F.coalesce(f"_all_{name}", name) for name in names},
            }
        )
        .drop("_before", PART, *(f"_all_{name}" for name in names))
    )


def join_in_slices(many: DataFrame, few: DataFrame, key: str, spread_by: Sequence[str], condition: Column | None = None, how: str = "inner") -> DataFrame:
    """Join ``many`` (alias ``t``) with the much smaller ``few`` (alias ``o``) on ``key``, a large key's rows dealt over several tasks.

    The rows of ``many`` with a large key go to slices by a hash of ``spread_by``, and those
    of ``few`` are repeated for every slice, so each pair still meets exactly once. All other
    rows are in slice 0. Select columns of both sides by name, as the result also has the
    slices' numbers.
    """
    large = many.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > LARGE_KEY).agg(F.collect_list(key)).scalar()
    is_large = F.array_contains(large, F.col(key))
    slice_of = F.when(is_large, F.pmod(F.xxhash64(*spread_by), F.lit(SLICES)).cast("int")).otherwise(F.lit(0))
    last = F.when(is_large, F.lit(SLICES - 1)).otherwise(F.lit(0))
    t = many.withColumn(_SLICE, slice_of).alias("t")
    o = few.withColumn(_SLICE, F.explode(F.sequence(F.lit(0), last))).alias("o")
    same = (F.col(f"t.{key}") == F.col(f"o.{key}")) & (F.col(f"t.{_SLICE}") == F.col(f"o.{_SLICE}"))
    return t.join(o, same if condition is None else same & condition, how)


def key_totals(df: DataFrame, key: str, sums: Mapping[str, Column]) -> DataFrame:
    """Attach key-wide totals of ``sums`` to every row: sums with a partial step per task, joined back."""
    totals = df.groupBy(key).agg(*(total.alias(name) for name, total in sums.items()))
    return df.join(totals, key)


def next_within_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add ``name``, the first non-NULL ``value`` at or after each row of its key in ``order``.

    Rows of a key that lies in several parts look into the later parts only through
    one value per part.
    """
    keys = _keys(key)
    rows = in_parts(df.withColumn(name, value), keys, order)
    per_part = rows.groupBy(*keys, PART).agg(F.min_by(name, F.when(F.col(name).isNotNull(), F.struct(*order))).alias("_first"))
    # Windows go backwards in time: a frame that grows row by row costs one step a row, one that shrinks is read anew for each.
    later = Window.partitionBy(*keys).orderBy(F.desc(PART)).rowsBetween(Window.unboundedPreceding, -1)
    spanning = per_part.select(*keys, PART, F.last("_first", ignorenulls=True).over(later).alias("_later")).where("_later IS NOT NULL")
    backwards = [F.col(c).desc_nulls_first() for c in order]
    onward = Window.partitionBy(*keys, PART).orderBy(*backwards).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn(name, F.last(name, ignorenulls=True).over(onward))
    return local.join(F.broadcast(spanning), [*keys, PART], "left").withColumn(name, F.coalesce(name, "_later")).drop("_later", PART)
