"""Sort keys with NULLs last, usable inside aggregates.

``min(struct(...))`` picks the first row of a group in a chosen order as an
ordinary aggregate, so it runs with a map-side partial aggregate and never
needs all of a group's rows in one task. Spark orders NULL struct fields
first; pairing every field with its ``isNull`` flag puts NULLs last instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(cols: Sequence[str], payload: Sequence[str] = ()) -> Column:
    """A struct that sorts ascending by ``cols`` with NULLs last, carrying ``payload``."""
    fields: list[Column] = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_k{i}"))
    for c in payload:
        fields.append(F.col(c).alias(f"_p_{c}"))
    return F.struct(*fields)


def payload(key: Column, name: str) -> Column:
    """Read a payload field back out of a :func:`nulls_last_key` struct."""
    return key.getField(f"_p_{name}")


def asc_nulls_last(cols: Sequence[str]) -> list[Column]:
    """Column sort orders for ``orderBy`` / window specs: ascending, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in cols]
