"""The attribution rules on a small hand-made case with worked outputs."""

import datetime as dt

import pytest

from touchcredit.operators import attribution as A
from touchcredit.operators import reports as R
from touchcredit.operators import staging as S
from tests.golden import sources

D = dt.date


@pytest.fixture(scope="module")
def staged(spark):
    events, conversions, spend = sources(spark)
    return S.stage_events(events), S.stage_conversions(conversions), S.stage_ad_spend(spend)


def test_staging_counts(staged):
    events, conversions, spend = staged
    assert (events.count(), conversions.count(), spend.count()) == (14, 5, 6)


def test_credit_per_touch(staged):
    events, conversions, _ = staged
    models = A.standard_models()
    credit = A.touch_credit(A.credited_journeys(events, conversions, models), models)
    got = {
        r["session_id"]: (
            r["touchpoint_position"],
            r["total_touchpoints"],
            r["credit_first_touch"],
            r["credit_last_touch"],
            r["credit_linear"],
            r["credit_time_decay"],
            r["credit_u_shaped"],
        )
        for r in credit.collect()
    }
    assert got == {
        "s01": (1, 4, 100.0, 0.0, 25.0, 9.09, 40.0),
        "s02": (2, 4, 0.0, 0.0, 25.0, 18.18, 10.0),
        "s03": (3, 4, 0.0, 0.0, 25.0, 36.36, 10.0),
        "s04": (4, 4, 0.0, 100.0, 25.0, 36.36, 40.0),
        "s06": (1, 2, 50.0, 0.0, 25.0, 25.0, 20.0),
        "s07": (2, 2, 0.0, 50.0, 25.0, 25.0, 20.0),
        "s08": (1, 1, 30.0, 30.0, 30.0, 30.0, 30.0),
        "s09": (1, 3, 10.0, 0.0, 3.33, 3.33, 4.0),
        "s10": (2, 3, 0.0, 0.0, 3.33, 3.33, 2.0),
        "s11": (3, 3, 0.0, 10.0, 3.33, 3.33, 4.0),
    }


def test_attributed_revenue(staged):
    events, conversions, _ = staged
    rows = {
        (r[0], r[1], r[2]): tuple(r[3:])
        for r in A.attributed_revenue(events, conversions).collect()
    }
    assert rows == {
        (D(2024, 1, 1), "paid_search", "spring"): (2, 150.0, 0.0, 50.0, 34.09, 60.0),
        (D(2024, 1, 2), "referral", None): (1, 0.0, 50.0, 25.0, 25.0, 20.0),
        (D(2024, 1, 3), "organic_search", None): (1, 0.0, 0.0, 3.33, 3.33, 2.0),
        (D(2024, 1, 3), "paid_social", "video"): (1, 10.0, 10.0, 6.66, 6.66, 8.0),
        (D(2024, 1, 8), "email", "welcome"): (2, 30.0, 30.0, 55.0, 48.18, 40.0),
        (D(2024, 1, 15), "direct", None): (1, 0.0, 0.0, 25.0, 36.36, 10.0),
        (D(2024, 1, 15), "email", "welcome"): (1, 0.0, 100.0, 25.0, 36.36, 40.0),
    }


def test_roas_report(staged):
    events, conversions, spend = staged
    report = R.roas_report(A.attributed_revenue(events, conversions), spend)
    cols = ["report_date", "channel", "campaign", "converted_users", "total_spend", "total_impressions",
            "roas_first_touch", "roas_last_touch", "roas_linear", "roas_time_decay", "roas_u_shaped", "cpm", "cpa_linear"]
    got = [tuple(r) for r in report.select(*cols).collect()]
    assert got == [
        (D(2024, 1, 1), "paid_search", "spring", 2, 60.0, 3000, 2.5, 0.0, 0.83, 0.57, 1.0, 20.0, 30.0),
        (D(2024, 1, 2), "referral", None, 1, 0.0, 0, None, None, None, None, None, None, 0.0),
        (D(2024, 1, 2), "referral", None, None, 5.0, 100, 0.0, 0.0, 0.0, 0.0, 0.0, 50.0, None),
        (D(2024, 1, 3), "organic_search", None, 1, 0.0, 0, None, None, None, None, None, None, 0.0),
        (D(2024, 1, 3), "paid_social", "video", 1, 4.0, 800, 2.5, 2.5, 1.67, 1.67, 2.0, 5.0, 4.0),
        (D(2024, 1, 8), "email", "welcome", 2, 10.0, 0, 3.0, 3.0, 5.5, 4.82, 4.0, None, 5.0),
        (D(2024, 1, 15), "direct", None, 1, 0.0, 0, None, None, None, None, None, None, 0.0),
        (D(2024, 1, 15), "email", "welcome", 1, 0.0, 0, None, None, None, None, None, None, 0.0),
        (D(2024, 1, 20), "email", "welcome", None, 25.0, 500, 0.0, 0.0, 0.0, 0.0, 0.0, 50.0, None),
    ]


def test_variations(staged):
    events, conversions, spend = staged
    conserved = A.standard_model("u_shaped", conserve=True)
    credit = A.touch_credit(A.credited_journeys(events, conversions, [conserved]), [conserved])
    assert sorted(r["credit_u_shaped"] for r in credit.where("user_id = 'u2'").collect()) == [25.0, 25.0]
    calendar = A.standard_model("time_decay", day_count="calendar")
    credit = A.touch_credit(A.credited_journeys(events, conversions, [calendar]), [calendar])
    assert sorted(r["credit_time_decay"] for r in credit.where("user_id = 'u2'").collect()) == [23.76, 26.24]
    merged = R.roas_report(A.attributed_revenue(events, conversions), spend, null_safe=True)
    referral = merged.where("channel = 'referral'").collect()
    assert len(referral) == 1 and referral[0]["roas_linear"] == 5.0


def test_unknown_model_name_raises():
    with pytest.raises(ValueError, match="bogus"):
        A.standard_model("bogus")


def test_revenue_for_unknown_model_fails_naming_it(spark, sf_small):
    from touchcredit.plans import core

    with pytest.raises(ValueError, match="bogus"):
        core.revenue_for_model(spark, sf_small, "bogus")
    assert core.revenue_for_model(spark, sf_small, "u_shaped").columns[-1] == "revenue"
