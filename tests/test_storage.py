"""Stored tables, exports and loads: round trips, reruns and restarts."""

import datetime as dt
import tempfile

from touchcredit.operators import loading as LD
from touchcredit.plans import publish
from touchcredit.sources.csv_lines import format_line
from touchcredit.sources.readers import load_csv
from touchcredit.sources.sinks import latest_version, publish_table, read_table, remove_superseded, write_version


def test_csv_export_round_trip_keeps_spaces_quotes_and_empty_strings(spark):
    # Made-up report rows with awkward text values.
    rows = [
        (dt.date(2024, 1, 1), " padded ", 'say "hi", ok', 1, 2.5),
        (dt.date(2024, 2, 3), "", None, None, None),
        (None, "plain", "a,b", 3, 1e-7),
        (dt.date(2024, 2, 4), "two\nlines", "and\r\nmore", 4, 0.5),
        (dt.date(2024, 2, 5), None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "report_date date, channel string, campaign string, converted_users bigint, total_spend double")
    path = tempfile.mkdtemp(prefix="export-")
    version = publish.write_report_csv(df, f"{path}/report", rows_per_file=1)
    back = publish.read_report_csv(spark, version, df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    months = {r[0] for r in spark.read.text(version).select("report_month").distinct().collect()}
    assert months == {"2024-01", "2024-02", "none"}
    lines = [r[0] for r in spark.read.text(version).collect()]
    assert '2024-01-01," padded ","say ""hi"", ok",1,2.5' in lines
    assert '2024-02-03,"",,,' in lines


def test_export_lines_parse_quotes_and_reject_bad_lines(spark):
    # Made-up export lines.
    lines = [
        ("f1", 1, "session_id,user_id,event_timestamp,channel,campaign,device,page_visited,session_duration_seconds"),
        ("f1", 2, 's1,u1,2024-01-02 03:04:05," Email ","spring, ""big"" sale",mobile,/home,30'),
        ("f1", 3, 's2,u1,2024-02-30 03:04:05,email,x,mobile,/home,30'),
        ("f1", 4, 's3,u1,2024-01-02 03:04:05,email,x,mobile,/home,3.5'),
        ("f1", 5, 's4,u1,2024-01-02 03:04:05,email,x'),
        ("f1", 6, "   "),
        ("f1", 7, 's5,,,"",x,mobile,/home,-12'),
        ("f1", 7, 's5,,,"",x,mobile,/home,-12'),
        ("f1", 8, 's6,u"1,2024-01-02 03:04:05,email,x,mobile,/home,1'),
        ("f1", 9, '"s7,u1,2024-01-02 03:04:05,"em"ail,"x"y",mobile,"/home,1'),
        ("f1", 10, 's8,u1,2024-01-02 03:04:05,email,"a,b",mobile,"/x""",1,'),
        ("f1", 11, f's9,u1,2024-01-02 03:04:05,email,"{"a," * 20_000}""",mobile,/home,9223372036854775808'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    parsed = LD.parse_export_lines(df)
    valid = {r["line_no"]: r for r in LD.valid_rows(parsed).collect()}
    assert sorted(valid) == [2, 7, 8, 9] and valid[8]["user_id"] == 'u"1'
    assert [valid[9][c] for c in ("session_id", "channel", "campaign", "page_visited")] == ['"s7', '"em"ail', '"x"y"', '"/home']
    assert valid[2]["channel"] == " Email " and valid[2]["campaign"] == 'spring, "big" sale'
    assert valid[2]["event_timestamp"] == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert valid[7]["user_id"] is None and valid[7]["channel"] is None and valid[7]["session_duration_seconds"] == -12
    reasons = {r["line_no"]: r["reason"] for r in LD.invalid_lines(parsed).collect()}
    assert reasons == {3: "bad_timestamp", 4: "bad_duration", 5: "field_count", 10: "field_count", 11: "bad_duration"}


def test_loader_loads_each_file_once(spark, sf_small):
    first = publish.load_event_csv(spark, sf_small)
    rows = sorted(map(tuple, first.collect()))
    again = sorted(map(tuple, publish.load_event_csv(spark, sf_small).collect()))
    assert rows == again
    assert first.count() == first.select("file_name", "line_no").distinct().count()


def test_refresh_twice_gives_same_tables(spark, sf_small):
    one = sorted(map(tuple, publish.refresh_all(spark, sf_small).collect()))
    two = sorted(map(tuple, publish.refresh_all(spark, sf_small).collect()))
    assert one == two and len(one) == 6


def test_published_table_replaces_contents(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    publish_table(spark.range(5), root, "t")
    assert publish_table(spark.range(3), root, "t").count() == 3
    assert read_table(spark, f"{root}/t").count() == 3


def test_incomplete_version_is_never_read(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    write_version(spark.range(4), f"{root}/t")
    # A version folder without its completion marker, as left by a stopped write.
    spark.range(9).write.parquet(f"{root}/t/v9999999999999-deadbeef")
    import os

    os.remove(f"{root}/t/v9999999999999-deadbeef/_SUCCESS")
    assert not latest_version(spark, f"{root}/t").endswith("deadbeef")
    assert read_table(spark, f"{root}/t").count() == 4


def test_csv_source_load(spark):
    path = tempfile.mkdtemp(prefix="csv-")
    with open(f"{path}/spend.csv", "w") as fh:
        fh.write('spend_date,channel,campaign,spend_usd,impressions\n2024-01-01,email,"a, b",1.5,10\n2024-01-02,email,,2,\n')
    rows = load_csv(spark, "ad_spend", f"{path}/spend.csv").collect()
    assert rows[0]["campaign"] == "a, b" and rows[1]["campaign"] is None and rows[1]["impressions"] is None


def test_format_line_quotes_only_when_needed(spark):
    df = spark.createDataFrame([("a", " b", "", None, 'q"')], "a string, b string, c string, d string, e string")
    line = df.select(format_line([df[c] for c in df.columns])).first()[0]
    assert line == 'a," b","",,"q"""'


def test_csv_of_touches_without_load_time(spark, tmp_path):
    """The exported touch files have no loaded_at column."""
    header = "session_id,user_id,event_timestamp,channel,campaign,device,page_visited,session_duration_seconds"
    (tmp_path / "touches.csv").write_text(f'{header}\ns1,u1,2024-01-02 03:04:05,email,"a ""b"", c",mobile,/x,12\ns2,u2,2024-01-02 03:04:06,direct,,,,\n')
    first, second = load_csv(spark, "raw_events", str(tmp_path / "touches.csv")).orderBy("session_id").collect()
    assert first["campaign"] == 'a "b", c' and first["session_duration_seconds"] == 12
    assert second["campaign"] is None and second["loaded_at"] is not None


def test_a_result_can_be_read_after_a_rerun(spark, tmp_path):
    first = publish_table(spark.range(3).toDF("id"), str(tmp_path), "t")
    second = publish_table(spark.range(5).toDF("id"), str(tmp_path), "t")
    assert (first.count(), second.count()) == (3, 5)
    assert remove_superseded(spark, 3600) == []
    assert any("/t/v" in path for path in remove_superseded(spark, 0))
    assert second.count() == 5
