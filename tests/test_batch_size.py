import datetime as dt
import re

from shoplytics.sources.clicks import parse_clicks_with_arrival, read_blacklist
from shoplytics.streaming import gate
from shoplytics.streaming.sources import replay_click_table


def test_gate_tasks_follow_the_size_of_the_micro_batch(spark, scratch, sf0001):
    """The stream starts with two shuffle partitions, and its micro-batches may use many more."""
    seen = []

    def bans(session):
        seen.append(session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "2"))
        return read_blacklist(session, sf0001)

    clicks = parse_clicks_with_arrival(replay_click_table(spark, sf0001))
    query = gate.start_click_gate(clicks, gate.GateTables(f"{scratch}/gate"), f"{scratch}/checkpoint", extra_bans=bans, trigger={"availableNow": True}, partitions=2)
    query.awaitTermination()
    assert query.exception() is None and seen and min(map(int, seen)) > 100
    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", None) is None


def test_a_micro_batch_writes_only_the_counters_it_changes(spark, scratch):
    at, tables = dt.datetime(2026, 6, 1, 12), gate.GateTables(f"{scratch}/gate")
    for batch_id, ads in enumerate((["1", "2"], ["1"])):
        rows = [(at, "7", ad, at + dt.timedelta(minutes=batch_id)) for ad in ads]
        clicks = spark.createDataFrame(rows, "ts timestamp, userid string, adid string, arrival_ts timestamp")
        gate.gate_batch(clicks, batch_id, tables, threshold=100, batch_ms=5000)
    assert [(r.adid, r.click_count) for r in tables.counters.batch(spark, 1).collect()] == [("1", 2)]
    assert {(r.adid, r.click_count) for r in gate.counter_totals(spark, tables).collect()} == {("1", 2), ("2", 1)}


def test_joins_with_small_tables_of_a_stream_do_not_shuffle(spark, scratch):
    """Otherwise all clicks are shuffled to be joined with a few bans."""
    bans = gate.GateTables(f"{scratch}/gate").bans
    users = spark.range(9).selectExpr("cast(id as string) as userid")
    for batch_id in range(2):
        plan = users.join(bans.read(spark), "userid", "left")._jdf.queryExecution().toString()
        assert "SortMergeJoin" not in plan
        bans.write(spark.createDataFrame([], gate.BANS), batch_id)


def test_serving_does_not_gather_a_day_in_one_task(spark, scratch, monkeypatch):
    served = []
    monkeypatch.setattr(gate.kv, "write_hash", lambda records, client: served.append(records._jdf.queryExecution().toString()))
    monkeypatch.setattr(gate.kv, "write_set", lambda records, client: None)
    at = dt.datetime(2026, 6, 1, 12)
    clicks = spark.createDataFrame([(at, "7", "1", at)], "ts timestamp, userid string, adid string, arrival_ts timestamp")
    gate.gate_batch(clicks, 0, gate.GateTables(f"{scratch}/gate"), threshold=100, batch_ms=5000, client_factory=dict)
    assert served and not re.search(r"SortMergeJoin \[date#\d+\], ", served[0])
