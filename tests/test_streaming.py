"""Streams over replayed files give the same state as the batch jobs, and a
restart from the checkpoint neither loses nor repeats a micro-batch."""

import datetime as dt
import os

from shoplytics.operators import ads
from shoplytics.operators.gate import run_gate
from shoplytics.schemas import CLICK_MESSAGE
from shoplytics.sources.clicks import parse_clicks, parse_clicks_with_arrival
from shoplytics.streaming import gate as sgate
from shoplytics.streaming import jobs, state
from tests.fixtures_clicks import CLICK_LINES, arrivals
from tests.helpers import messages, rows_of

ONCE = {"availableNow": True}


def write_feed_file(spark, folder, batch):
    """One replay file holding the fixture messages of ``batch``."""
    arr = arrivals()
    rows = [(v, 0, i, arr[i]) for i, (b, v) in enumerate(CLICK_LINES) if b == batch]
    spark.createDataFrame(rows, CLICK_MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def replay(spark, folder):
    return spark.readStream.schema(CLICK_MESSAGE).option("maxFilesPerTrigger", 1).parquet(folder)


def all_messages(spark):
    arr = arrivals()
    return spark.createDataFrame([(v, 0, i, arr[i]) for i, (_, v) in enumerate(CLICK_LINES)], CLICK_MESSAGE)


def test_blacklist_and_counts_equal_batch_across_restart(spark, scratch):
    feed = os.path.join(scratch, "feed")
    for b in (0, 1):
        write_feed_file(spark, feed, b)
    bans, counts, ranked, trend = (os.path.join(scratch, n) for n in ("bans", "counts", "ranked", "trend"))
    spark.createDataFrame([], "userid string").write.parquet(f"{bans}/batch_id=-1")

    def run_all():
        clicks = parse_clicks(replay(spark, feed))
        qs = [
            jobs.start_click_blacklist(clicks, bans, f"{scratch}/cp1", threshold=3, trigger=ONCE),
            jobs.start_city_ad_counts(clicks, counts, f"{scratch}/cp2", trigger=ONCE),
            jobs.start_top_ads(clicks, ranked, f"{scratch}/cp3", n=3, trigger=ONCE),
            jobs.start_click_trend(clicks, trend, f"{scratch}/cp4", trigger=ONCE),
        ]
        for q in qs:
            q.awaitTermination()
            assert q.exception() is None

    run_all()
    write_feed_file(spark, feed, 2)  # arrives while the jobs are stopped
    run_all()

    clicks = parse_clicks(all_messages(spark))
    assert rows_of(spark.read.parquet(bans).select("userid").distinct()) == rows_of(
        ads.click_blacklist(clicks, 3)
    )
    got_counts = state.latest(spark.read.parquet(counts), ["date", "area", "city", "adid"], ["click_count"])
    assert rows_of(got_counts) == rows_of(ads.city_ad_counts(clicks))
    last = spark.read.parquet(ranked).agg({"batch_id": "max"}).first()[0]
    final = spark.read.parquet(ranked).where(f"batch_id = {last}").drop("batch_id")
    assert rows_of(final) == rows_of(ads.top_ads(clicks, 3))
    got_trend = state.latest(spark.read.parquet(trend), ["window_end", "bucket_start"], ["click_count"])
    assert rows_of(got_trend) == rows_of(ads.click_trend(clicks))


def test_stream_gate_equals_closed_form_and_survives_replay(spark, scratch):
    feed = os.path.join(scratch, "feed")
    tables = sgate.GateTables(os.path.join(scratch, "gate"))
    stored = spark.createDataFrame([("9",)], "userid string")
    stored_path = os.path.join(scratch, "stored_bans")
    stored.write.parquet(stored_path)

    def run():
        clicks = parse_clicks_with_arrival(replay(spark, feed))
        q = sgate.start_click_gate(
            clicks, tables, f"{scratch}/cp", threshold=3,
            extra_bans=lambda s: s.read.parquet(stored_path), trigger=ONCE,
        )
        q.awaitTermination()
        assert q.exception() is None

    write_feed_file(spark, feed, 0)
    run()
    write_feed_file(spark, feed, 1)
    write_feed_file(spark, feed, 2)
    run()
    # Replaying the last micro-batch rewrites its own partitions only.
    batch2 = parse_clicks_with_arrival(spark.read.parquet(feed)).where("kafka_offset >= 6")
    sgate.gate_batch(batch2, 2, tables, 3, 5000, extra_bans=lambda s: s.read.parquet(stored_path))

    want = run_gate(parse_clicks_with_arrival(all_messages(spark)), stored, threshold=3)
    assert rows_of(sgate.counter_totals(spark, tables)) == rows_of(want.counters)
    got_bans = {r.userid: r.banned_from for r in sgate.current_bans(spark, tables).collect()}
    assert got_bans == {"7": dt.datetime(2019, 7, 14, 10, 0, 10)}


def test_watermarked_jobs_run(spark, scratch):
    feed = os.path.join(scratch, "feed")
    for b in (0, 1, 2):
        write_feed_file(spark, feed, b)
    clicks = parse_clicks_with_arrival(replay(spark, feed))
    bans, counts, ranked, trend = (os.path.join(scratch, n) for n in ("bans", "counts", "ranked", "trend"))
    qs = [
        jobs.start_click_blacklist(clicks, bans, f"{scratch}/c1", 3, watermark="1 hour", trigger=ONCE),
        jobs.start_city_ad_counts(clicks, counts, f"{scratch}/c2", watermark="1 hour", trigger=ONCE),
        jobs.start_top_ads(clicks, ranked, f"{scratch}/c3", 3, watermark="1 hour",
                           counts_table=f"{scratch}/rc", trigger=ONCE),
        jobs.start_click_trend(clicks, trend, f"{scratch}/c4", watermark="0 seconds", trigger=ONCE),
    ]
    for q in qs:
        q.awaitTermination()
        assert q.exception() is None
    # No click in the feed is later than the watermark allows, so nothing is lost.
    batch = parse_clicks(all_messages(spark))
    assert {r.userid for r in spark.read.parquet(bans).collect()} == {"7"}
    got_counts = state.latest(spark.read.parquet(counts), ["date", "area", "city", "adid"], ["click_count"])
    assert rows_of(got_counts) == rows_of(ads.city_ad_counts(batch))
    ranked_rows = spark.read.parquet(ranked)
    last = ranked_rows.groupBy("date", "area").agg({"batch_id": "max"}).withColumnRenamed("max(batch_id)", "batch_id")
    final = ranked_rows.join(last, ["date", "area", "batch_id"]).select("date", "area", "adid", "click_count", "rank")
    assert rows_of(final) == rows_of(ads.top_ads(batch, 3))
    got_trend = state.latest(spark.read.parquet(trend), ["window_end", "bucket_start"], ["click_count"])
    assert rows_of(got_trend) == rows_of(ads.click_trend(batch))


def test_reject_quarantine_keeps_every_bad_message(spark, scratch):
    feed = os.path.join(scratch, "feed")
    # Made-up broken messages next to a good one.
    rows = [("1563098401000 north a 7 1", 0, 0, dt.datetime(2019, 7, 14, 10)),
            ("x1 north a 7 1", 0, 1, dt.datetime(2019, 7, 14, 10)),
            (None, 0, 2, dt.datetime(2019, 7, 14, 10)),
            ("1 2 3", 0, 3, dt.datetime(2019, 7, 14, 10))]
    spark.createDataFrame(rows, CLICK_MESSAGE).coalesce(1).write.parquet(feed)
    out = os.path.join(scratch, "rejects")
    q = jobs.start_reject_quarantine(replay(spark, feed), out, f"{scratch}/cp", trigger=ONCE)
    q.awaitTermination()
    got = {r.kafka_offset: r.reason for r in spark.read.parquet(out).collect()}
    assert got == {1: "time", 2: "null", 3: "fields"}


def test_watermark_closes_old_days(spark, scratch):
    feed = os.path.join(scratch, "feed")
    t = dt.datetime(2019, 7, 17)
    files = [
        ["1563098401000 north a 1 1", "1563098402000 north a 1 1"],  # 2019-07-14
        ["1563271200000 north a 2 1"],  # 2019-07-16 10:00, moves the watermark past the 14th
        ["1563271201000 north a 2 1"],  # the 14th is evicted in this batch
        ["1563098403000 north a 1 1"],  # a very late click for the 14th, now ignored
    ]
    seen = set()
    for i, lines in enumerate(files):
        rows = [(v, 0, 10 * i + j, t) for j, v in enumerate(lines)]
        spark.createDataFrame(rows, CLICK_MESSAGE).coalesce(1).write.mode("append").parquet(feed)
        # The replay takes files in modification-time order: make it the write order.
        for name in set(os.listdir(feed)) - seen:
            seen.add(name)
            os.utime(os.path.join(feed, name), (1_000_000 + 100 * i, 1_000_000 + 100 * i))

    def final(watermark, name):
        table = os.path.join(scratch, name)
        q = jobs.start_city_ad_counts(parse_clicks_with_arrival(replay(spark, feed)), table, f"{scratch}/cp-{name}",
                                      watermark=watermark, trigger=ONCE)
        q.awaitTermination()
        got = state.latest(spark.read.parquet(table), ["date", "area", "city", "adid"], ["click_count"])
        return {r.date.day: r.click_count for r in got.collect()}, q.lastProgress

    kept, _ = final(None, "open")
    closed, progress = final("1 hour", "closed")
    assert kept == {14: 3, 16: 2}
    assert closed == {14: 2, 16: 2}
    op = progress["stateOperators"][0]
    assert op["numRowsTotal"] == 1 and op["numRowsDroppedByWatermark"] == 1


def test_a_click_dated_in_the_future_closes_nothing(spark, scratch):
    feed = os.path.join(scratch, "feed")
    t = dt.datetime(2019, 7, 14, 10, 0, 30)
    # One click from a broken clock, dated in the year 9999, then normal ones.
    times = [253402300799000, 1563098401000, 1563098402000, 1563098403000]
    for i, ms in enumerate(times):
        rows = [(f"{ms} north a 1 1", 0, i, t)]
        before = set(os.listdir(feed)) if i else set()
        spark.createDataFrame(rows, CLICK_MESSAGE).coalesce(1).write.mode("append").parquet(feed)
        for name in set(os.listdir(feed)) - before:
            os.utime(os.path.join(feed, name), (1_000_000 + 100 * i, 1_000_000 + 100 * i))
    clicks = parse_clicks_with_arrival(replay(spark, feed))
    counts, trend = os.path.join(scratch, "counts"), os.path.join(scratch, "trend")
    for q in (
        jobs.start_city_ad_counts(clicks, counts, f"{scratch}/c1", watermark="1 minute", trigger=ONCE),
        jobs.start_click_trend(clicks, trend, f"{scratch}/c2", watermark="1 minute", trigger=ONCE),
    ):
        q.awaitTermination()
        assert q.exception() is None
    got = state.latest(spark.read.parquet(counts), ["date", "area", "city", "adid"], ["click_count"])
    assert {r.date.year: r.click_count for r in got.collect()} == {9999: 1, 2019: 3}
    got = state.latest(spark.read.parquet(trend), ["window_end", "bucket_start"], ["click_count"])
    batch = parse_clicks(spark.read.schema(CLICK_MESSAGE).parquet(feed)).where("year(ts) = 2019")
    assert rows_of(got.where("year(window_end) = 2019")) == rows_of(ads.click_trend(batch))


def test_rocksdb_state_store_keeps_the_same_counts(spark, scratch):
    feed = os.path.join(scratch, "feed")
    for b in (0, 1, 2):
        write_feed_file(spark, feed, b)
    key = "spark.sql.streaming.stateStore.providerClass"
    old = spark.conf.get(key, None)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        table = os.path.join(scratch, "counts")
        q = jobs.start_city_ad_counts(parse_clicks(replay(spark, feed)), table, f"{scratch}/cp", trigger=ONCE)
        q.awaitTermination()
        assert q.exception() is None
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)
    got = state.latest(spark.read.parquet(table), ["date", "area", "city", "adid"], ["click_count"])
    assert rows_of(got) == rows_of(ads.city_ad_counts(parse_clicks(all_messages(spark))))


def test_gate_micro_batches_that_split_a_slot_and_outside_bans(spark, scratch):
    msgs = parse_clicks_with_arrival(all_messages(spark))
    tables = sgate.GateTables(os.path.join(scratch, "gate"))
    outside = os.path.join(scratch, "outside_bans")
    spark.createDataFrame([("9",)], "userid string").write.parquet(outside)

    def extra(s):
        return s.read.parquet(outside)

    # Micro-batch 0 ends inside arrival slot 1, right after user 7's crossing click.
    sgate.gate_batch(msgs.where("kafka_offset <= 3"), 0, tables, 3, 5000, extra_bans=extra)
    assert rows_of(sgate.counter_totals(spark, tables)) == rows_of(
        run_gate(msgs.where("kafka_offset <= 3"), spark.read.parquet(outside), threshold=3).counters
    )
    # Someone else bans user 8 before the next micro-batch.
    spark.createDataFrame([("8",)], "userid string").write.mode("append").parquet(outside)
    sgate.gate_batch(msgs.where("kafka_offset > 3"), 1, tables, 3, 5000, extra_bans=extra)

    d14 = dt.date(2019, 7, 14)
    got = {(r.date, r.adid, r.userid): r.click_count for r in sgate.counter_totals(spark, tables).collect()}
    # User 7's second click of slot 1 still counts (its ban starts after slot 1);
    # user 8 keeps only the click admitted before the outside ban.
    assert got == {(d14, "1", "7"): 4, (d14, "2", "8"): 1}
    bans = {r.userid: r.banned_from for r in sgate.current_bans(spark, tables).collect()}
    assert bans == {"7": dt.datetime(2019, 7, 14, 10, 0, 10)}


def test_served_values_are_absolute_after_a_restart(spark, scratch):
    import functools

    from tests.helpers import FileStore, replay_store

    store = os.path.join(scratch, "store")
    os.makedirs(store)
    factory = functools.partial(FileStore, store)
    feed = os.path.join(scratch, "feed")
    for b in (0, 1):
        write_feed_file(spark, feed, b)

    def run():
        clicks = parse_clicks(replay(spark, feed))
        qs = [
            jobs.start_city_ad_counter_hash(clicks, f"{scratch}/cp1", factory, trigger=ONCE),
            jobs.start_click_blacklist(clicks, f"{scratch}/bans", f"{scratch}/cp2", threshold=3,
                                       client_factory=factory, trigger=ONCE),
            jobs.start_top_ads(clicks, f"{scratch}/ranked", f"{scratch}/cp3", client_factory=factory,
                               trigger=ONCE),
        ]
        for q in qs:
            q.awaitTermination()
            assert q.exception() is None

    run()
    write_feed_file(spark, feed, 2)
    run()
    served = replay_store(store)
    batch = parse_clicks(all_messages(spark))
    want = {f"{r.date}_{r.area}_{r.city}_{r.adid}": r.click_count for r in ads.city_ad_counts(batch).collect()}
    assert served["date:area:city:ads"] == want
    assert served["blacklist"] == {"7"}
    assert served["top3_ads_per_day:2019-07-14"]["north"] == '{"1":4,"2":2,"3":1}'
    assert served["top3_ads_per_day:2019-07-15"] == {"south": '{"2":1}'}


def test_gate_is_exact_for_any_order_of_micro_batches(spark, scratch):
    t0 = dt.datetime(2019, 7, 14, 10, 0, 0)

    def click(partition, offset, slot, user="5", ad="1"):
        at = t0 + dt.timedelta(seconds=5 * slot, milliseconds=100 * offset)
        ms = int(at.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        return (f"{ms} north a {user} {ad}", partition, offset, at)

    # Partition 1 is two hours behind: its early clicks move user 5's ban from slot
    # 1441 back to slot 1, which takes back the later clicks, on another ad too.
    parts = [
        [click(0, 0, 0), click(0, 1, 1440), click(0, 2, 1440, ad="2")],
        [click(0, 3, 1441), click(0, 4, 1442), click(0, 5, 1442, user="6")],
        [click(1, 0, 1), click(1, 1, 1), click(1, 2, 2)],
        [click(1, 3, 1443, user="6")],
    ]
    nobody = spark.createDataFrame([], "userid string")
    everything = parse_clicks_with_arrival(spark.createDataFrame(sum(parts, []), CLICK_MESSAGE))
    want = rows_of(run_gate(everything, nobody, threshold=3).counters)
    d14 = dt.date(2019, 7, 14)
    assert want == {(d14, "1", "5", 3): 1, (d14, "1", "6", 2): 1}

    for name, order in [("late", [0, 1, 2, 3]), ("mixed", [3, 1, 2, 0])]:
        # A fold after every second micro-batch, and a restart (new table objects) in the middle.
        for batch_id, i in enumerate(order):
            if batch_id in (0, 2):
                tables = sgate.GateTables(os.path.join(scratch, name), fold_every=2)
            part = parse_clicks_with_arrival(spark.createDataFrame(parts[i], CLICK_MESSAGE))
            sgate.gate_batch(part, batch_id, tables, 3, 5000)
        assert rows_of(sgate.counter_totals(spark, tables)) == want, name
        bans = {r.userid: r.banned_from for r in sgate.current_bans(spark, tables).collect()}
        assert bans == {"5": dt.datetime(2019, 7, 14, 10, 0, 10)}, name


def test_outside_ban_with_a_start_blocks_later_slots_only(spark, scratch):
    msgs = parse_clicks_with_arrival(all_messages(spark))
    tables = sgate.GateTables(os.path.join(scratch, "gate"))

    def outside(s):
        return s.createDataFrame([("8", dt.datetime(2019, 7, 14, 10, 0, 5))], "userid string, banned_from timestamp")

    sgate.gate_batch(msgs, 0, tables, 100, 5000, extra_bans=outside)
    got = {(r.adid, r.click_count) for r in sgate.counter_totals(spark, tables).where("userid = '8'").collect()}
    assert got == {("2", 1)}


def test_folded_tables_stay_small_and_keep_their_rows(spark, scratch):
    schema = state.StructType([state.StructField("k", state.LongType()), state.StructField("v", state.LongType())])
    table = state.BatchTable(os.path.join(scratch, "t"), schema, lambda d: state.latest(d, ["k"], ["v"]), fold_every=3)
    for b in range(14):
        table.fold(spark, b - 1)
        table.write(spark.createDataFrame([(b % 2, b), (100 + b, b)], schema).coalesce(1), b)
        assert len([n for n in os.listdir(table.path) if n.startswith("batch_id=")]) <= 7
    got = {r.k: r.v for r in state.latest(table.read(spark), ["k"], ["v"]).collect()}
    assert got == {0: 12, 1: 13} | {100 + b: b for b in range(14)}


def test_gate_recovers_from_a_failure_after_its_writes(spark, scratch):
    feed = os.path.join(scratch, "feed")
    for b in (0, 1, 2):
        write_feed_file(spark, feed, b)
    tables = sgate.GateTables(os.path.join(scratch, "gate"))
    checkpoint = f"{scratch}/cp"

    def crash_after_batch_1(df, batch_id):
        sgate.gate_batch(df, batch_id, tables, 3, 5000)
        if batch_id == 1:
            raise RuntimeError("injected failure after the writes of batch 1")

    clicks = parse_clicks_with_arrival(replay(spark, feed))
    q = (clicks.writeStream.foreachBatch(crash_after_batch_1)
         .option("checkpointLocation", checkpoint).trigger(**ONCE).start())
    try:
        q.awaitTermination()
    except Exception:
        pass
    assert q.exception() is not None

    # The restarted query replays batch 1, which was not committed, then goes on.
    q = sgate.start_click_gate(parse_clicks_with_arrival(replay(spark, feed)), tables, checkpoint,
                               threshold=3, trigger=ONCE)
    q.awaitTermination()
    assert q.exception() is None
    want = run_gate(parse_clicks_with_arrival(all_messages(spark)),
                    spark.createDataFrame([], "userid string"), threshold=3)
    assert rows_of(sgate.counter_totals(spark, tables)) == rows_of(want.counters)


def test_stream_partitions_reach_the_checkpoint_and_the_session_is_restored(spark, scratch):
    feed = os.path.join(scratch, "feed")
    write_feed_file(spark, feed, 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    q = jobs.start_city_ad_counts(parse_clicks(replay(spark, feed)), f"{scratch}/counts", f"{scratch}/cp",
                                  trigger=ONCE, partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    q.awaitTermination()
    with open(f"{scratch}/cp/offsets/0") as f:
        assert '"spark.sql.shuffle.partitions":"3"' in f.read()
    assert sorted(n for n in os.listdir(f"{scratch}/cp/state/0") if n.isdigit()) == ["0", "1", "2"]


def test_counter_hash_merges_fields_that_collide(spark, scratch):
    import functools

    from tests.helpers import FileStore, replay_store

    store = os.path.join(scratch, "store")
    os.makedirs(store)
    feed = os.path.join(scratch, "feed")
    t = dt.datetime(2019, 7, 14, 10)
    # Area "a_b" with city "c", and area "a" with city "b_c", render the same field.
    batches = [["1563098401000 a_b c 7 1"], ["1563098402000 a b_c 8 1", "1563098403000 a b_c 8 1"]]
    seen = set()
    for i, lines in enumerate(batches):
        rows = [(v, 0, 10 * i + j, t) for j, v in enumerate(lines)]
        spark.createDataFrame(rows, CLICK_MESSAGE).coalesce(1).write.mode("append").parquet(feed)
        for name in set(os.listdir(feed)) - seen:
            seen.add(name)
            os.utime(os.path.join(feed, name), (1_000_000 + 100 * i, 1_000_000 + 100 * i))
    q = jobs.start_city_ad_counter_hash(parse_clicks(replay(spark, feed)), f"{scratch}/cp",
                                        functools.partial(FileStore, store), trigger=ONCE)
    q.awaitTermination()
    assert replay_store(store)["date:area:city:ads"] == {"2019-07-14_a_b_c_1": 3}


def test_gate_counter_hash_merges_fields_that_collide(spark, scratch):
    import functools

    from tests.helpers import FileStore, replay_store

    store = os.path.join(scratch, "store")
    os.makedirs(store)
    tables = sgate.GateTables(os.path.join(scratch, "gate"))
    t0 = dt.datetime(2019, 7, 14, 10)
    # Ad "1_2" by user "3", and ad "1" by user "2_3", render the same field.
    first = [("1563098401000 north a 3 1_2", 0, 0, t0)]
    second = [("1563098402000 north a 2_3 1", 0, 1, t0 + dt.timedelta(seconds=5)),
              ("1563098403000 north a 2_3 1", 0, 2, t0 + dt.timedelta(seconds=5))]
    factory = functools.partial(FileStore, store)
    for batch_id, rows in enumerate([first, second]):
        part = parse_clicks_with_arrival(spark.createDataFrame(rows, CLICK_MESSAGE))
        sgate.gate_batch(part, batch_id, tables, 100, 5000, client_factory=factory)
    assert replay_store(store)["date:ads:user:click"] == {"2019-07-14_1_2_3": 3}


def test_the_live_chart_prints_whole_windows(spark, scratch, capsys):
    """The second batch changes one bucket; the printed window also has the one from before."""
    table = f"{scratch}/chart"
    for minute, clicks in ((0, [5, 15]), (1, [16])):
        rows = [(f"{1563098400000 + s * 1000} north a 7 1", 0, s, dt.datetime(2019, 7, 14, 10, minute)) for s in clicks]
        spark.createDataFrame(rows, CLICK_MESSAGE).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
        query = jobs.start_click_trend(parse_clicks(replay(spark, f"{scratch}/feed")), table, f"{scratch}/cp", print_windows=1, trigger=ONCE)
        query.awaitTermination()
        assert query.exception() is None
    shown = [[x.strip() for x in line.split("|")[1:-1]] for line in capsys.readouterr().out.splitlines() if line.startswith("|2019")]
    window = lambda n: [["2019-07-14 10:00:20", "2019-07-14 10:00:00", "1"], ["2019-07-14 10:00:20", "2019-07-14 10:00:10", n]]
    assert shown == window("1") + window("2")


def test_the_gate_opens_no_file_of_days_without_new_clicks(spark, scratch):
    """Files of past days are overwritten with made-up garbage; later days go on, folds included."""
    tables = sgate.GateTables(f"{scratch}/gate", fold_every=2)

    def deliver(batch_id, day, user, clicks):
        at = dt.datetime(2026, 6, day, 12, batch_id)
        lines = [f"{int((at - dt.datetime(1970, 1, 1)).total_seconds()) * 1000} north a {user} 1"] * clicks
        rows = parse_clicks_with_arrival(messages(spark, lines, arrivals=[at + dt.timedelta(seconds=5 * i) for i in range(clicks)]))
        sgate.gate_batch(rows, batch_id, tables, 3, 5000)

    deliver(0, 1, 7, 2)
    deliver(1, 1, 7, 2)
    deliver(2, 1, 8, 1)
    deliver(3, 2, 8, 1)
    deliver(4, 2, 8, 1)  # folds the batches before it
    old = [os.path.join(folder, name) for folder, _, names in os.walk(f"{scratch}/gate") for name in names
           if "date=2026-06-01" in folder and name.endswith(".parquet")]
    kept = {name: open(name, "rb").read() for name in old}
    assert old
    for name in old:
        with open(name, "wb") as f:
            f.write(b"not parquet")
    for batch_id in (5, 6, 7, 8):
        deliver(batch_id, 3, 9, batch_id - 4)
    for name, content in kept.items():
        if os.path.exists(name):
            with open(name, "wb") as f:
                f.write(content)
    spark.catalog.clearCache()
    got = {(str(r.date), r.userid): r.click_count for r in sgate.counter_totals(spark, tables).collect()}
    assert got == {("2026-06-01", "7"): 3, ("2026-06-01", "8"): 1, ("2026-06-02", "8"): 2, ("2026-06-03", "9"): 3}
