"""CSV files with awkward text, wrong headers and values that do not fit."""

import datetime as dt

import pytest

from touchcredit.plans.upkeep import load_source_files
from touchcredit.sources.readers import load_csv
from touchcredit.sources.sinks import read_table

HEADER = "spend_date,channel,campaign,spend_usd,impressions\n"


def test_text_comes_back_exactly(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes((HEADER + '2024-01-01," e ","two\nlines, ""quoted""",1.5,10\n,,"",,\n,"","a\rb\r\nc",-0.1,\n').encode())
    (tmp_path / "b.csv").write_bytes((HEADER + "2024-02-29,é,漢,1e-7,-3\n2024-02-29,é,漢,1e-7,-3\n").encode())
    rows = [tuple(r) for r in load_csv(spark, "ad_spend", str(tmp_path)).collect()]
    twice = (dt.date(2024, 2, 29), "é", "漢", 1e-7, -3)
    right = [(dt.date(2024, 1, 1), " e ", 'two\nlines, "quoted"', 1.5, 10), (None, None, "", None, None), (None, "", "a\rb\r\nc", -0.1, None), twice, twice]
    assert sorted(rows, key=repr) == sorted(right, key=repr)


def test_every_header_is_checked(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "2024-01-01,email,x,1,1\n")
    (tmp_path / "b.csv").write_text("spend_date,campaign,channel,spend_usd,impressions\n2024-01-01,x,email,1,1\n")
    with pytest.raises(Exception, match="(?i)header"):
        load_csv(spark, "ad_spend", str(tmp_path)).collect()


@pytest.mark.parametrize("line", ["2024-01-01,email,x,one,1", "2024-02-30,email,x,1,1", "2024-01-01,email,x,1,1.5", "2024-01-01,email,x,1", "2024-01-01,e,x,1,1,1"])
def test_a_bad_line_stops_the_load_and_keeps_the_table(spark, tmp_path, line):
    good, bad, root = tmp_path / "good.csv", tmp_path / "bad.csv", str(tmp_path / "tables")
    good.write_text(HEADER + "2024-01-01,email,x,1,1\n" * 2)
    bad.write_text(HEADER + "2024-01-01,email,x,1,1\n" + line + "\n")
    for _ in range(2):
        assert load_source_files(spark, {"ad_spend": str(good)}, root)["ad_spend"].count() == 2
    with pytest.raises(Exception):
        load_source_files(spark, {"ad_spend": str(bad)}, root)
    assert read_table(spark, f"{root}/ad_spend").count() == 2
