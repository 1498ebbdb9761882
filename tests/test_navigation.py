import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplytics.operators import navigation as nav
from shoplytics.operators.sequence import with_next
from shoplytics.sources.actions import actions_in_range
from tests.fixtures_actions import action_rows
from tests.helpers import bag, raw_actions, rows_of


@pytest.fixture(scope="module")
def actions(spark):
    return actions_in_range(raw_actions(spark, action_rows()), "2019-07-14", "2019-07-14")


def test_transitions_in_time_then_page_order(actions):
    got = rows_of(nav.page_transitions(actions).select("session_id", "from_page", "to_page"))
    assert got == bag([("s1", 1, 2), ("s1", 2, 3), ("s1", 3, 4), ("s2", 1, 9), ("s2", 9, 2),
                       ("s3", 1, 1), ("s3", 1, 2)])


def test_conversion(actions):
    got = rows_of(nav.page_conversion(actions, [1, 2, 3, 5]))
    assert got == bag([(1, 2, 2, 4, 0.5), (2, 3, 1, 3, 1 / 3)])


def test_conversion_edge_funnels(actions):
    assert nav.page_conversion(actions, [1]).count() == 0
    assert nav.page_conversion(actions, [1, 2, 1, 2]).where("from_page = 1").count() == 1
    with pytest.raises(ValueError):
        nav.page_conversion(actions, "1,2")
    with pytest.raises(ValueError):
        nav.page_conversion(actions, [1, "2"])


def test_dwell(actions):
    assert rows_of(nav.page_dwell(actions)) == bag([(1, 2500), (2, 7000), (3, 8000), (9, 3000)])
    dwell = nav.action_dwell(actions)
    assert dwell.where("dwell_ms < 0").count() == 0
    assert dwell.count() == 7


def test_unreadable_times_are_skipped(spark):
    rows = [
        dict(date="2019-07-14", session_id="s", page_id=1, action_time="2019-07-14 10:00:00"),
        dict(date="2019-07-14", session_id="s", page_id=2, action_time="bad"),
        dict(date="2019-07-14", session_id="s", page_id=3, action_time="2019-07-14 10:00:02"),
    ]
    acts = actions_in_range(raw_actions(spark, rows))
    assert rows_of(nav.page_transitions(acts).select("from_page", "to_page")) == bag([(1, 3)])
    assert rows_of(nav.page_views(acts)) == bag([(1, 1), (2, 1), (3, 1)])


@pytest.mark.parametrize("chunk_seconds", [1, 7, 1000])
def test_with_next_matches_window_lead_on_a_hot_group(spark, chunk_seconds):
    rnd = random.Random(chunk_seconds)
    t0 = dt.datetime(2026, 6, 1)
    rows = []
    for g in ["hot"] * 600 + [f"g{i}" for i in range(60)]:
        rows.append((g, t0 + dt.timedelta(seconds=rnd.randrange(400)), rnd.randrange(5)))
    df = spark.createDataFrame(rows, "g string, t timestamp, p long")
    chunk = F.floor(F.unix_seconds("t") / chunk_seconds)
    got = with_next(df, "g", ["t", "p"], ["t", "p"], chunk=chunk)
    w = Window.partitionBy("g").orderBy("t", "p")
    want = df.select("*", F.lead("t").over(w).alias("next_t"), F.lead("p").over(w).alias("next_p"))
    assert rows_of(got) == rows_of(want)


def test_a_sequence_column_orders_actions_of_one_second(spark):
    t = dt.datetime(2026, 6, 1)
    rows = [("s", t, 9, 1), ("s", t, 4, 2), ("s", t, 7, 3), ("s", t + dt.timedelta(seconds=2), 1, 1)]
    acts = spark.createDataFrame(rows, "session_id string, action_time timestamp, page_id long, seq int")
    pairs = nav.page_transitions(acts, seq_col="seq").select("from_page", "to_page")
    assert rows_of(pairs) == bag([(9, 4), (4, 7), (7, 1)])
    assert rows_of(nav.page_conversion(acts, [9, 4, 7], "seq")) == bag([(9, 4, 1, 1, 1.0), (4, 7, 1, 1, 1.0)])
    assert rows_of(nav.page_dwell(acts, "seq")) == bag([(9, 0), (4, 0), (7, 2000)])


def test_many_repeats_of_one_action(spark):
    acts = spark.range(2500).selectExpr("'s' as session_id", "timestamp'2026-06-01 00:00:00' as action_time", "5L as page_id")
    assert rows_of(nav.page_transitions(acts).groupBy("from_page", "to_page").count()) == bag([(5, 5, 2499)])


def test_navigation_reads_the_actions_once(spark, scratch):
    rows = [(f"s{i % 3}", dt.datetime(2026, 6, 1, 0, i), i % 4) for i in range(50)]
    spark.createDataFrame(rows, "session_id string, action_time timestamp, page_id long").write.parquet(f"{scratch}/actions")
    acts = spark.read.parquet(f"{scratch}/actions")
    for job in (nav.page_conversion(acts, [1, 2, 3]), nav.page_dwell(acts), nav.page_transitions(acts)):
        plan = job._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1
