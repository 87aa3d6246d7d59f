"""The command-line runner lists jobs, prints results and stores them."""

import tempfile

import pytest

from touchcredit.__main__ import jobs, main, parameter
from touchcredit.sources.sinks import read_table


def test_lists_jobs(capsys):
    main(["list"])
    names = capsys.readouterr().out.split()
    assert "build_roas_report" in names and "stream_touch_ingest" in names
    assert set(names) == set(jobs())


def test_runs_and_stores_a_job(spark, sf_small):
    out = tempfile.mkdtemp(prefix="cli-")
    main(["stage_ad_spend", sf_small, "--out", f"{out}/spend"])
    assert read_table(spark, f"{out}/spend").count() > 0


def test_passes_parameters_to_the_job(spark, sf_small, capsys):
    main(["revenue_for_model", sf_small, "--set", "model=last_touch", "--show", "1"])
    assert "revenue" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["revenue_for_model", sf_small, "--set", "modle=last_touch"])
    assert parameter("lookback_days=14") == ("lookback_days", 14) and parameter("as_of=2024-04-01") == ("as_of", "2024-04-01")
