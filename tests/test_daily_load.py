import os

from pyspark.sql import functions as F

from shoplytics.functions.time import parse_timestamp
from shoplytics.sinks.daily import create_clean_table, load_logged_date
from tests.helpers import raw_actions, rows_of


def test_times_in_other_spellings(spark):
    good = ["2026-06-01 10:00:05", "2026/6/1 10:0:5", "2026-06-01T10:00:05.999", "2026/06-1 10:00:5.0"]
    bad = ["2026-02-30 10:00:05", "26-06-01 10:00:05", "2026-06-01 24:00:00", "2026-06-01 10:00", "2026-06-01  10:00:05",
           "2026-06-01 10:00:05Z", "2026-06-01 10:00:60", " 2026-06-01 10:00:05", "2026-06-01 10:00:05.", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select(F.date_format(parse_timestamp(F.col("t")), "yyyy-MM-dd HH:mm:ss"))
    assert [t for (t,) in rows.collect()] == ["2026-06-01 10:00:05"] * len(good) + [None] * len(bad)


def test_loads_merge_into_the_days_of_the_actions(spark, scratch):
    """Made-up log: one action logged under two dates, a late one, and one without a readable time."""
    log = raw_actions(spark, [
        {"date": "2026-06-01", "session_id": "a", "action_time": "2026-06-01 10:00:00"},
        {"date": "2026-06-01", "session_id": "b", "action_time": "2026-06-02 00:00:01"},
        {"date": "2026-06-01", "session_id": "c", "action_time": "soon"},
        {"date": "2026-06-02", "session_id": "b", "action_time": "2026/6/2 0:0:1.5", "search_keyword": " "},
        {"date": "2026-06-02", "session_id": "d", "action_time": "2026-06-02 09:00:00"},
        {"date": "someday", "session_id": "e", "action_time": "2026-06-03 09:00:00"},
    ])
    table = "clean_" + os.path.basename(scratch).replace("-", "_")
    create_clean_table(spark, table, scratch)
    files = lambda: {f: f.split("date=")[1][:10] for f in spark.table(table).inputFiles()}
    state = lambda: sorted((str(r.date), r.session_id) for r in spark.table(table).collect())

    load_logged_date(log, "2026-06-01", table, scratch)
    before = files()
    assert state() == [("2026-06-01", "a"), ("2026-06-02", "b")]
    load_logged_date(log, "2026-06-02", table, scratch)
    assert {f for f, day in before.items() if day == "2026-06-01"} <= set(files()), "other days keep their files"
    assert set(before) < set(files()), "stored rows are not written again"
    load_logged_date(log, "someday", table, scratch)
    whole = rows_of(spark.table(table))
    assert state() == [("2026-06-01", "a"), ("2026-06-02", "b"), ("2026-06-02", "d"), ("2026-06-03", "e")]
    for date in ("2026-06-02", "2026-06-01"):
        load_logged_date(log, date, table, scratch)
    assert rows_of(spark.table(table)) == whole
    quarantined = spark.read.schema(log.schema).parquet(f"{scratch}/quarantine")
    assert rows_of(quarantined.drop("logged")) == rows_of(log.where("session_id = 'c'"))
