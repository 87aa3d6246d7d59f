"""Reference SQL for the jobs, used to test them against an independent engine.

Each ``sql/<job>.sql`` states what one job returns in plain SQL over the raw
sources, read as tables named ``raw_events``, ``conversions``, ``ad_spend``
and ``raw_event_lines``. The text follows the same rounding rule as the jobs
(half away from zero, to the cent) so results can be compared exactly. ``{job}``
in a text stands for the SQL of that other job.
"""

from __future__ import annotations

import re
from importlib import resources

#: Jobs known under a second name, which share their SQL.
SAME_AS = {
    "attributed_revenue": "build_attributed_revenue",
    "check_accepted_values": "check_accepted_channels",
    "check_freshness": "check_source_freshness",
    "check_relationships": "check_conversion_relationships",
    "check_suite": "run_check_suite",
    "check_unique": "check_unique_conversions",
    "journeys": "build_journeys",
    "roas_report": "build_roas_report",
}


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files("touchcredit.plans").joinpath("sql")
    return sorted([*SAME_AS, *(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))])


def load(name: str) -> str:
    """The reference SQL text of job ``name``."""
    text = resources.files("touchcredit.plans").joinpath("sql", f"{SAME_AS.get(name, name)}.sql").read_text()
    return re.sub(r"\{([a-z_]+)\}", lambda job: load(job[1]), text)
