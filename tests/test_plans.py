"""Physical plans stay in the JVM, push filters into the scan and avoid cartesian products."""

import pytest

from touchcredit.plans import core, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [core.report, core.touch_credit, core.touches_flagged, reports.run_check_suite, reports.top_conversion_paths],
)
def test_no_python_or_cartesian_nodes(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_staging_filters_reach_the_scan(spark, sf_small):
    plan = core.staged_events(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(session_id), IsNotNull(user_id), IsNotNull(event_timestamp)]" in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    df = core.staged_events(spark, sf_small).groupBy("channel").count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "page_visited" not in plan.split("ReadSchema:")[1].split("\n")[0] if "ReadSchema:" in plan else True
    assert "loaded_at" not in plan


def test_windows_are_partitioned(spark, sf_small):
    plan = _plan(core.journeys(spark, sf_small))
    assert "Window" in plan
    assert "windowspecdefinition(user_id" in plan
