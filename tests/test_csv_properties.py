"""Formatting CSV fields and parsing them back is an exact round trip."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchcredit.sources.csv_lines import format_line, raw_fields, unquote

# Made-up field values: any text of commas, quotes, spaces, letters and other characters, or NULL.
value = st.one_of(st.none(), st.text(alphabet=st.sampled_from(list(' ,"ab\tçx1')), max_size=8))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(value, value, value), min_size=1, max_size=20))
def test_format_then_parse_gives_the_values_back(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    lines = df.select(format_line([F.col("a"), F.col("b"), F.col("c")]).alias("line"))
    fields = raw_fields(F.col("line"))
    back = lines.select(
        F.size(fields).alias("n"),
        *[
            F.when(F.get(fields, i) == "", F.lit(None).cast("string")).otherwise(unquote(F.get(fields, i))).alias(n)
            for i, n in enumerate("abc")
        ],
    ).collect()
    assert all(r["n"] == 3 for r in back)
    got = sorted(((r["a"], r["b"], r["c"]) for r in back), key=repr)
    assert got == sorted(rows, key=repr)
