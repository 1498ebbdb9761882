import datetime as dt
import random

import duckdb
import pytest

from shoplytics.plans import sql_equivalents as sql
from shoplytics.plans import streams
from shoplytics.streaming import bursts
from tests.helpers import bag, rows_of

T0 = dt.datetime(2026, 6, 1, 23, 0)


def plain(clicks, pause, threshold):
    """Runs of each user's clicks on each ad, one click after the other."""
    found, runs = [], {}
    for user, ad, ts in sorted(clicks):
        run = runs.setdefault((user, ad), [])
        if run and (ts - run[-1]).total_seconds() > pause:
            found.append((user, ad, run[0], run[-1], len(run)))
            run.clear()
        run.append(ts)
    found += [(*key, run[0], run[-1], len(run)) for key, run in runs.items()]
    return bag([f for f in found if f[4] >= threshold])


@pytest.mark.parametrize("seed, files", [(1, 1), (2, 5)])
def test_any_arrival_order_and_batching_gives_the_same_bursts(spark, scratch, seed, files):
    """Late clicks join bursts over midnight; the stream stops in the middle and goes on."""
    rng = random.Random(seed)
    clicks = [(f"u{rng.randrange(3)}", f"{rng.randrange(2)}", T0 + dt.timedelta(seconds=rng.randrange(9000))) for _ in range(300)]
    clicks += [("u0", "0", T0 + dt.timedelta(seconds=600 * i)) for i in range(20)]
    rng.shuffle(clicks)
    schema = "userid string, adid string, ts timestamp"
    table = bursts.burst_table(f"{scratch}/bursts", fold_every=2)

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/clicks")
        query = bursts.start_click_bursts(stream, table, f"{scratch}/checkpoint", 120, 5, {"availableNow": True}, partitions=2)
        query.awaitTermination()
        assert query.exception() is None

    for i in range(files):
        spark.createDataFrame(clicks[i::files], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/clicks")
        if i == files // 2:
            run()
    run()
    assert rows_of(bursts.current_bursts(spark, table)) == plain(clicks, 120, 5)


def test_bursts_of_the_stored_topic_match_sql(spark, sf001):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW ads_log AS SELECT * FROM '{sf001}/ads_log.parquet'")
    con.sql("SET TimeZone='UTC'")
    assert rows_of(streams.click_bursts(spark, sf001)) == bag(con.sql(sql.CLICK_BURSTS).fetchall())


def test_clicks_are_stored_by_slot_without_python(spark, capfd):
    """However many clicks a user sends, each time slot of the length of the pause is one row."""
    clicks = spark.range(10_000).selectExpr("'u' userid", "'a' adid", "timestamp_millis(id * 100) ts")
    slots = bursts.click_slots(clicks, 600_000, 100)
    assert rows_of(slots.select("first", "last", "n")) == bag([(0, 599_900, 6000), (600_000, 999_900, 4000)])
    slots.explain()
    assert "Python" not in (plan := capfd.readouterr().out) and "Pandas" not in plan and "HashAggregate" in plan
