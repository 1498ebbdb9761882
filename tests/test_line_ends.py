"""Values that end in a line break are not in their exact format."""

import pytest
from pyspark.sql import functions as F

from shoplytics.functions import parse_exact_timestamp
from shoplytics.sources.actions import parse_day
from shoplytics.sources.clicks import click_rejects, parse_clicks
from tests.helpers import messages


@pytest.mark.parametrize("end", ["\n", "\r", "\r\n", "\u0085", " "])
def test_line_ends_are_rejected(spark, end):
    row = spark.createDataFrame([("2026-06-01", "2026-06-01 10:00:00")], "day string, time string")
    good = row.select(parse_day(F.col("day")), parse_exact_timestamp(F.col("time"))).first()
    bad = row.select(parse_day(F.concat("day", F.lit(end))), parse_exact_timestamp(F.concat("time", F.lit(end)))).first()
    assert None not in good and tuple(bad) == (None, None)
    clicks = messages(spark, [f"1780272000000{end} north a 7 1", "1780272000000 north a 7 1"])
    assert parse_clicks(clicks).count() == 1
    assert [r.reason for r in click_rejects(clicks).collect()] == ["time"]
