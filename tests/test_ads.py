import datetime as dt
import json

import pytest

from shoplytics.operators import ads
from shoplytics.sources.clicks import parse_clicks
from tests.fixtures_clicks import arrivals, values
from tests.helpers import bag, messages, rows_of

D14, D15 = dt.date(2019, 7, 14), dt.date(2019, 7, 15)


@pytest.fixture(scope="module")
def clicks(spark):
    return parse_clicks(messages(spark, values(), arrivals=arrivals()))


def test_ban_rule(clicks):
    assert rows_of(ads.click_blacklist(clicks, threshold=3)) == bag([("7",)])
    assert rows_of(ads.ban_triggers(clicks, threshold=3)) == bag([(D14, "1", "7", 4)])
    assert ads.click_blacklist(clicks, threshold=5).count() == 0


def test_city_counts(clicks):
    assert rows_of(ads.city_ad_counts(clicks)) == bag([
        (D14, "north", "a", "1", 3), (D14, "north", "a", "2", 1), (D14, "north", "a", "3", 1),
        (D14, "north", "b", "1", 1), (D14, "north", "b", "2", 1), (D14, "north", "b", "4", 1),
        (D15, "south", "c", "2", 1),
    ])


def test_top_ads_and_json(clicks):
    ranked = ads.top_ads(clicks, 3)
    got = {(r.date, r.area): r.ads_json for r in ads.top_ads_json(ranked).collect()}
    assert got[(D14, "north")] == '{"1":4,"2":2,"3":1}'
    assert json.loads(got[(D15, "south")]) == {"2": 1}
    assert sorted(r.rank for r in ranked.where("area = 'north'").collect()) == [1, 2, 3]


def test_trend_window(clicks):
    rows = ads.click_trend(clicks).where("window_end = timestamp'2019-07-14 10:00:30'").collect()
    got = {r.bucket_start.second: r.click_count for r in rows}
    assert got == {0: 4, 10: 3, 20: 1}
    # each bucket sits in six windows with the same count
    per_bucket = {}
    for r in ads.click_trend(clicks).collect():
        per_bucket.setdefault(r.bucket_start, set()).add((r.window_end, r.click_count))
    assert all(len(v) == 6 for v in per_bucket.values())


def test_trend_matches_brute_force(clicks):
    pts = [(r.ts, ) for r in clicks.collect()]
    want = {}
    for (ts,) in pts:
        ms = int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        b = ms - ms % 10_000
        for s in range(b - 70_000, b + 1, 10_000):
            if s % 20_000 == 0 and s <= b and b + 10_000 <= s + 60_000:
                want[(s + 60_000, b)] = want.get((s + 60_000, b), 0) + 1
    got = {}
    for r in ads.click_trend(clicks, 60, 20, 10).collect():
        end = int(r.window_end.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        start = int(r.bucket_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        got[(end, start)] = r.click_count
    assert got == want


def test_trend_rejects_unaligned_buckets(clicks):
    with pytest.raises(ValueError):
        ads.click_trend(clicks, 60, 15, 10)


def test_drop_blacklisted_is_exact_text(spark, clicks):
    bans = spark.createDataFrame([(" 7",), ("u8",), ("8",)], "userid string")
    assert {r.userid for r in ads.drop_blacklisted(clicks, bans).collect()} == {"7"}
