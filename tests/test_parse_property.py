"""The click parser agrees with a plain statement of the message rules on
random messages, including odd ones (made-up input)."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplytics.sources.clicks import click_rejects, parse_clicks
from tests.helpers import messages

LO, HI = -62_135_596_800_000, 253_402_300_799_999


def expected(value):
    if value is None:
        return "null"
    fields = value.split(" ")
    if len(fields) < 5:
        return "fields"
    if not re.fullmatch(r"-?[0-9]+", fields[0]) or not LO <= int(fields[0]) <= HI:
        return "time"
    return None


field = st.sampled_from(["", "north", "Nord", "ÿ", "a_b", "x-y", "7", "1\r", "Kárlo"])
first = st.one_of(
    st.integers(min_value=-10**20, max_value=10**20).map(str),
    st.sampled_from(["", "x12", "12x", "-", "+5", "0015", "9223372036854775807", "253402300800000"]),
)
message = st.one_of(
    st.none(),
    st.builds(lambda f, rest, sep: sep.join([f, *rest]), first, st.lists(field, max_size=7),
              st.sampled_from([" ", "  "])),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(message, min_size=1, max_size=60))
def test_parser_matches_the_rules(spark, values):
    msgs = messages(spark, values)
    got_bad = {r.kafka_offset: r.reason for r in click_rejects(msgs).collect()}
    got_ok = {r.kafka_offset: r for r in parse_clicks(msgs).collect()}
    for i, v in enumerate(values):
        reason = expected(v)
        if reason:
            assert got_bad.get(i) == reason and i not in got_ok, v
        else:
            row = got_ok[i]
            fields = v.split(" ")
            ms = int(fields[0])
            assert i not in got_bad
            assert (row.area, row.city, row.userid, row.adid) == tuple(fields[1:5])
            want = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)
            assert row.ts == want
