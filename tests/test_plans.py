"""Physical plans: scans, exchanges, pushdown and the absence of Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

from dimweave.plans import activity, actors, box_scores, hits, matches
from dimweave.sources.tables import read_in_stored_order
from dimweave.streaming import jobs as stream_jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.M))


def test_snapshot_scans_once_and_shuffles_once(spark, sf001):
    plan = _plan(actors.actors_snapshot(actors._films(spark, sf001), 2000))
    assert _nodes(plan, "Scan parquet") == 1
    assert _nodes(plan, "Exchange") == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_daily_metrics_push_the_date_range_to_the_scan(spark, sf001):
    plan = _plan(activity.host_daily_metrics_job(spark, sf001))
    assert "GreaterThanOrEqual(event_time,2023-01-01)" in plan and "LessThan(event_time,2023-03-01)" in plan
    assert "ReadSchema: struct<user_id:bigint,host:string,event_time:string>" in plan


def test_dedupe_combines_before_the_shuffle(spark, sf001):
    plan = _plan(box_scores.dedupe_all(read_in_stored_order(spark, sf001, "game_details")))
    assert _nodes(plan, "Exchange") == 1
    assert "partial_min" in plan
    assert _nodes(plan, "Window") == 0


def test_no_python_evaluation_in_jobs(spark, sf001):
    frames = [
        actors.actor_quality_by_year_job(spark, sf001),
        activity.web_events_quality_report_job(spark, sf001),
        activity.host_monthly_visitors_approx_job(spark, sf001),
        hits.sessionize_hits_batch_job(spark, sf001),
        stream_jobs.late_hits_dropped_job(spark, sf001),
        matches.match_star_join_job(spark, sf001),
    ]
    for df in frames:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_lookups_are_broadcast(spark, sf001):
    plan = _plan(matches.match_star_join_job(spark, sf001))
    assert _nodes(plan, "BroadcastHashJoin") >= 2
