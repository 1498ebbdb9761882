import datetime as dt
import functools
import os
import threading
import time

import pytest

from shoplytics.__main__ import main
from shoplytics.schemas import CLICK_MESSAGE
from shoplytics.session import RECOMMENDED
from tests.helpers import FileStore, replay_store


@pytest.fixture(autouse=True)
def restore_settings(spark):
    """The command line applies its session settings; put the test session back after."""
    before = {k: spark.conf.get(k, None) for k in RECOMMENDED}
    yield
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_report_writes_its_result(spark, sf0001, scratch):
    out = os.path.join(scratch, "conversion")
    main(["report", "page_conversion", "--data", sf0001, "--funnel", "1,2,3", "--show", "0",
          "--output", out])
    rows = spark.read.parquet(out).collect()
    assert {(r.from_page, r.to_page) for r in rows} <= {(1, 2), (2, 3)}
    assert all(0 < r.rate <= 1 for r in rows)


def test_report_with_task_id_to_jdbc(spark, sf0001):
    url = "jdbc:derby:memory:cli;create=true"
    main(["report", "top_categories", "--data", sf0001, "--show", "0", "--jdbc-url", url,
          "--jdbc-table", "category_top10", "--task-id", "run-1"])
    back = spark.read.jdbc(url, "category_top10", properties={})
    assert {r.taskId for r in back.collect()} == {"run-1"}
    assert back.count() <= 10


def test_session_report_appends_its_own_columns(spark, sf0001):
    url = "jdbc:derby:memory:sessions;create=true"
    main(["report", "top_sessions", "--data", sf0001, "--show", "0", "--jdbc-url", url, "--task-id", "run-2"])
    back = spark.read.jdbc(url, "category_top10_session_count", properties={})
    assert [c.lower() for c in back.columns] == ["taskid", "categoryid", "sessionid", "clickcount"]
    assert back.count() > 0


def test_stream_job_keeps_rejects(spark, scratch):
    # The replay folder holds one made-up good message and one broken one.
    data = os.path.join(scratch, "data")
    rows = [("1563098401000 north a 7 1", 0, 0, dt.datetime(2019, 7, 14, 10)),
            ("broken", 0, 1, dt.datetime(2019, 7, 14, 10))]
    spark.createDataFrame(rows, CLICK_MESSAGE).write.parquet(os.path.join(data, "ads_log.parquet"))
    state_dir = os.path.join(scratch, "state")
    rejects = os.path.join(state_dir, "rejects")
    worker = threading.Thread(
        target=main, args=(["stream", "city_ad_counts", "--data", data, "--state", state_dir],),
        daemon=True,
    )
    worker.start()
    deadline = time.time() + 120
    while time.time() < deadline:
        if os.path.isdir(rejects) and any(n.endswith(".parquet") for n in os.listdir(rejects)):
            break
        time.sleep(1)
    got = [r.reason for r in spark.read.parquet(rejects).collect()]
    for q in spark.streams.active:
        q.stop()
    assert got == ["fields"]


def test_streams_write_to_the_serving_store(spark, scratch, monkeypatch):
    """Clients come from a function named on the command line; this one logs to files."""
    rows = [("1563098401000 north a 7 1", 0, i, dt.datetime(2019, 7, 14, 10)) for i in range(3)]
    spark.createDataFrame(rows, CLICK_MESSAGE).write.parquet(os.path.join(scratch, "data", "ads_log.parquet"))
    log = os.path.join(scratch, "log")
    os.mkdir(log)
    monkeypatch.setattr("tests.helpers.make_client", functools.partial(FileStore, log), raising=False)
    worker = threading.Thread(
        target=main, args=(["stream", "gate", "--data", os.path.join(scratch, "data"), "--state", f"{scratch}/state",
                            "--threshold", "3", "--store", "tests.helpers:make_client"],), daemon=True)
    spark.createDataFrame([("9",)], "userid string").write.parquet(os.path.join(scratch, "data", "ad_blacklist.parquet"))
    worker.start()
    deadline = time.time() + 120
    while time.time() < deadline and "blacklist" not in replay_store(log):
        time.sleep(1)
    for q in spark.streams.active:
        q.stop()
    assert replay_store(log) == {"blacklist": {"7"}, "date:ads:user:click": {"2019-07-14_1_7": 3}}


def test_publish_reports_unreadable_times(spark, sf0001, scratch, capsys):
    main(["report", "publish_actions", "--data", sf0001, "--table", "published_cli",
          "--output", os.path.join(scratch, "published")])
    out = capsys.readouterr().out
    rows = spark.table("published_cli")
    unreadable = rows.where("action_time is null").count()
    assert f"published published_cli: {rows.count()} rows, {unreadable} with an unreadable action_time" in out
