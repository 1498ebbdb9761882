"""The physical plans keep the shape that scales."""

from shoplytics.plans import actions as batch
from shoplytics.plans import clicks


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_session_ranking_limits_before_shuffle(spark, sf0001):
    plan = _plan(batch.top_sessions(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-06-01)" in plan


def test_no_python_in_any_job(spark, sf0001):
    jobs = [batch.top_categories, batch.page_conversion, batch.page_dwell, clicks.top_ads_json,
            clicks.click_trend, clicks.gate_click_counters, clicks.admitted_clicks]
    for job in jobs:
        plan = _plan(job(spark, sf0001))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, job.__name__


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(batch.page_views(spark, sf0001))
    assert "ReadSchema: struct<date:string,page_id:bigint>" in plan
