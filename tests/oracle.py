"""Compare a Spark result with the same query run by DuckDB over the same files."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

SOURCES = ("raw_events", "conversions", "ad_spend", "raw_event_lines")


def duckdb_result(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SOURCES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, date_cols: set[int] = frozenset()) -> list[tuple]:
    out = [
        tuple(_as_date(_norm(v)) if i in date_cols else _norm(v) for i, v in enumerate(r))
        for r in df.itertuples(index=False, name=None)
    ]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def _as_date(v):
    return None if v is None else str(v)[:10]


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, type(b)):
        return str(a)[:10] == str(b)[:10]
    return a == b


def assert_same(spark_df, sql: str, source_dir: str) -> None:
    left = spark_df.toPandas()
    right = duckdb_result(sql, source_dir)
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    dates = {i for i, f in enumerate(spark_df.schema.fields) if f.dataType.typeName() == "date"}
    lrows, rrows = rows(left, dates), rows(right, dates)
    assert len(lrows) == len(rrows), (len(lrows), len(rrows))
    bad = [(a, b) for a, b in zip(lrows, rrows) if not all(_close(x, y) for x, y in zip(a, b))]
    assert not bad, bad[:5]
