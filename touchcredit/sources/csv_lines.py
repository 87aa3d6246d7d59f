"""CSV fields to and from text lines, as Spark column expressions.

Touch exports land as text lines, and the dashboard export must control
quoting field by field, so both directions are written with built-in string
functions that run inside the JVM. A field is quoted if double quotes wrap it
whole, with doubled quotes inside; any other quote is ordinary text. A quoted
empty field stays distinguishable from an unquoted one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# A field with the comma after it; lines are given one more comma at their end.
_FIELD_WITH_SEPARATOR = rf"({_QUOTED}|[^,]*+),"


def raw_fields(line: Column) -> Column:
    """The line's fields as written, quotes included (array of strings)."""
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_WITH_SEPARATOR), 1)


def is_quoted(field: Column) -> Column:
    """True for a field wrapped in double quotes."""
    return field.rlike(rf"\A{_QUOTED}\z")


def unquote(field: Column) -> Column:
    """Field text: outer quotes removed and doubled quotes undone; unquoted text as is."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(is_quoted(field), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def quote_when_needed(value: Column) -> Column:
    """CSV text of a string value: NULL as an empty field, the empty string as "",
    and quotes around values holding commas, quotes or edge spaces."""
    needs = (value == "") | value.rlike(r'[,"\r\n]') | value.startswith(" ") | value.endswith(" ")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.isNull(), F.lit("")).when(needs, quoted).otherwise(value)


def format_line(values: Sequence[Column]) -> Column:
    """One CSV line from column values (cast to text in their ISO form)."""
    return F.concat_ws(",", *[quote_when_needed(v.cast("string")) for v in values])
