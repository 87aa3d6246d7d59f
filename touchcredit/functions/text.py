"""Text normalization used by staging.

Only the plain space U+0020 is trimmed. Tabs and non-breaking spaces are
data, not padding, and survive; they make a value differ from its canonical
spelling and are reported by the data checks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_trim(c: Column) -> Column:
    """Strip leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.btrim(c, F.lit(" "))


def normalized(c: Column) -> Column:
    """Trim plain spaces and lower-case; an all-space value becomes ''."""
    return F.lower(space_trim(c))


def strip_query(page: Column) -> Column:
    """Landing path without its query string: everything from the first '?' is removed."""
    return F.substring_index(page, "?", 1)
