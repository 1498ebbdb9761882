import datetime as dt

import pytest

from shoplytics.sources.clicks import click_rejects, parse_clicks
from tests.helpers import messages


def test_parse_and_reject_reasons(spark):
    # Made-up messages covering the accepted and rejected shapes.
    lines = [
        "1563098401000 north a 7 1",
        "1563098401000 north a 7",
        "x1563098401000 north a 7 1",
        "",
        None,
        "9223372036854775807 north a 7 1",
        "1563098401000 north a 7 1 extra",
        "1563098401000 华北 北京 7 1",
        "1563098401 north a 7 1\r",
        "1563098401000  north a 7",
        "99999999999999999999 north a 7 1",
        "-5 north a 7 1",
    ]
    msgs = messages(spark, lines)
    ok = {r.kafka_offset: r for r in parse_clicks(msgs).collect()}
    bad = {r.kafka_offset: r.reason for r in click_rejects(msgs).collect()}
    assert sorted(ok) == [0, 6, 7, 8, 9, 11]
    assert bad == {1: "fields", 2: "time", 3: "fields", 4: "null", 5: "time", 10: "time"}
    assert ok[0].ts == dt.datetime(2019, 7, 14, 10, 0, 1)
    assert (ok[7].area, ok[7].city) == ("华北", "北京")
    assert ok[8].ts.year == 1970 and ok[8].adid == "1\r"
    assert (ok[9].area, ok[9].city, ok[9].userid, ok[9].adid) == ("", "north", "a", "7")
    assert ok[11].ts == dt.datetime(1969, 12, 31, 23, 59, 59, 995000)


def test_strict_mode_fails(spark):
    msgs = messages(spark, ["1563098401000 north a 7 1", "broken"])
    with pytest.raises(Exception, match="unparseable click message"):
        parse_clicks(msgs, strict=True).collect()
