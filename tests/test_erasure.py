"""Erased users leave no trace in the job's folder, also after a stopped run."""

import os

import pyarrow.parquet as pq
import pytest

from touchcredit.operators import journeys as J
from touchcredit.plans import core, upkeep
from touchcredit.sources.readers import read_source


def stored_users(root: str) -> set:
    """Every user id in any file under ``root``, hidden and unfinished ones included."""
    found = set()
    for folder, _, names in os.walk(root):
        for name in names:
            if name.endswith(".parquet") and os.path.getsize(f"{folder}/{name}"):
                table = pq.read_table(f"{folder}/{name}")
                if "user_id" in table.column_names:
                    found |= set(table.column("user_id").to_pylist())
    return found


def test_erase_stop_and_repeat(spark, sf_small, tmp_path, monkeypatch):
    root, sources = str(tmp_path), [read_source(spark, name, sf_small) for name in ("raw_events", "conversions", "ad_spend")]
    gone = upkeep.refunded_users(sources[1])
    ids = {r[0] for r in gone.collect()}
    everyone = {r[0] for r in sources[0].select("user_id").union(sources[1].select("user_id")).collect()}
    assert ids and ids & everyone

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(J, "build_journeys", stop)
        with pytest.raises(KeyboardInterrupt):
            upkeep.erase(spark, root, gone, *sources)
    assert stored_users(root) == everyone - ids
    first = upkeep.erase(spark, root, gone, *sources).collect()
    assert upkeep.erase(spark, root, gone, *sources).collect() == first
    assert stored_users(root) == everyone - ids
    assert {r["relation_name"]: r["rows_before"] for r in first}["int_user_touchpoints"] == core.journeys(spark, sf_small).count()
    assert all(len(os.listdir(f"{root}/{r['relation_name']}")) == 1 for r in first)

    # A run of another process left a version, and one of its users asks to be erased.
    sources[0].limit(0).union(sources[0].where("user_id IS NOT NULL").limit(1)).write.parquet(f"{root}/raw_events/v1-left")
    asked = spark.read.parquet(f"{root}/raw_events/v1-left").select("user_id")
    with pytest.raises(RuntimeError, match="v1-left"):
        upkeep.erase(spark, root, asked, *sources)


def test_only_erased_users_are_matched_again(spark, sf_small, tmp_path, monkeypatch):
    sources = [read_source(spark, name, sf_small) for name in ("raw_events", "conversions", "ad_spend")]
    gone, matched, match = upkeep.refunded_users(sources[1]), [], J.match_conversions

    def watch(touches, orders):
        matched.append(touches)
        return match(touches, orders)

    monkeypatch.setattr(J, "match_conversions", watch)
    sizes = {r["relation_name"]: r["rows_before"] for r in upkeep.erase(spark, str(tmp_path), gone, *sources).collect()}
    assert [touches.join(gone, "user_id", "left_anti").count() for touches in matched] == [0]
    assert sizes["mart_attributed_revenue"] == core.revenue(spark, sf_small).count()
    assert sizes["mart_roas_by_channel"] == core.report(spark, sf_small).count()
