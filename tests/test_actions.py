import datetime as dt

import pytest

from shoplytics.sources.actions import (
    actions_in_range,
    filter_dates,
    normalize_actions,
    unparseable_actions,
)
from tests.helpers import raw_actions


def test_types_every_column(spark):
    raw = raw_actions(
        spark,
        [
            dict(date="2019-07-14", session_id="s1", action_time="2019-07-14 10:00:00",
                 search_keyword="  Lamp ", click_category_id=5, click_product_id=9,
                 order_category_ids=None),
            dict(date="2019-07-14", session_id="s1", action_time="2019-7-14 10:0:0",
                 search_keyword=" \t", order_category_ids="2,2, 5,", order_product_ids=" "),
            dict(date="2019-07-14", session_id="s2", action_time="2019-07-14 10:00:00.5",
                 pay_category_ids=",", click_category_id=None),
            dict(date="2019-7-14", session_id="s3", action_time="2019-07-14 10:00:00"),
        ],
    )
    rows = normalize_actions(raw).collect()
    assert len(rows) == 3  # the row whose day is not yyyy-MM-dd is dropped
    first = next(r for r in rows if r.click_product_id == 9)
    second = next(r for r in rows if r.order_category_ids is not None)
    third = next(r for r in rows if r.session_id == "s2")
    assert first.date == dt.date(2019, 7, 14)
    assert first.action_time == dt.datetime(2019, 7, 14, 10, 0, 0)
    assert first.search_keyword == "  Lamp "
    assert (first.click_category_id, first.click_product_id) == (5, 9)
    assert second.action_time is None and second.search_keyword is None
    assert second.click_category_id is None
    assert second.order_category_ids == ["2", "2", " 5"]
    assert second.order_product_ids is None
    assert third.action_time is None
    assert third.pay_category_ids == []  # "," is not blank but has no tokens


@pytest.mark.parametrize(
    "text", ["2019-02-30 10:00:00", "2019-07-14T10:00:00", "2019/07/14 10:00:00",
             " 2019-07-14 10:00:00", "", None, "2019-07-14 24:00:00"]
)
def test_unreadable_times(spark, text):
    raw = raw_actions(spark, [dict(date="2019-07-14", session_id="s", action_time=text)])
    assert normalize_actions(raw).first().action_time is None
    assert unparseable_actions(raw).count() == 1


def test_date_range_is_inclusive_and_open_ended(spark):
    raw = raw_actions(
        spark,
        [dict(date=d, session_id="s") for d in ["2019-07-13", "2019-07-14", "2019-07-15", "2019-07-16"]],
    )
    days = lambda df: sorted(r.date.day for r in df.collect())
    assert days(actions_in_range(raw, "2019-07-14", "2019-07-15")) == [14, 15]
    assert days(actions_in_range(raw, None, "2019-07-14")) == [13, 14]
    assert days(actions_in_range(raw, dt.date(2019, 7, 15), "")) == [15, 16]


@pytest.mark.parametrize("bad", ["2019-7-1", "yesterday", 20190714, dt.datetime(2019, 7, 14)])
def test_bad_bounds_are_rejected(spark, bad):
    raw = raw_actions(spark, [dict(date="2019-07-14", session_id="s")])
    with pytest.raises(ValueError):
        filter_dates(raw, bad, None)


def test_range_reaches_the_scan(spark, sf0001):
    from shoplytics.sources.actions import read_actions

    df = actions_in_range(read_actions(spark, sf0001), "2026-06-01", "2026-06-07").select("page_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2026-06-01)" in plan
    assert "ReadSchema: struct<date:string,page_id:bigint>" in plan or "date:string,page_id" in plan
