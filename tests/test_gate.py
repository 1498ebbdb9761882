import collections
import datetime as dt
import random

from shoplytics.operators.gate import gate_bans, run_gate
from shoplytics.sources.clicks import parse_clicks_with_arrival
from tests.fixtures_clicks import arrivals, values
from tests.helpers import bag, messages, rows_of

D14, D15 = dt.date(2019, 7, 14), dt.date(2019, 7, 15)


def simulate(clicks, bans, threshold):
    """The gate run batch by batch, as the definition states it."""
    banned = set(bans)
    counts = collections.Counter()
    admitted = []
    new_bans = {}
    for b in sorted({c["batch"] for c in clicks}):
        for c in [c for c in clicks if c["batch"] == b]:
            if c["userid"] in banned:
                continue
            admitted.append(c["id"])
            counts[(c["date"], c["adid"], c["userid"])] += 1
        for (d, a, u), n in counts.items():
            if n >= threshold and u not in banned:
                banned.add(u)
                new_bans[u] = b
    return counts, admitted, new_bans


def test_hand_case(spark):
    clicks = parse_clicks_with_arrival(messages(spark, values(), arrivals=arrivals()))
    bans = spark.createDataFrame([("9",)], "userid string")
    res = run_gate(clicks, bans, threshold=3)
    assert rows_of(res.counters) == bag([
        (D14, "1", "7", 4), (D14, "2", "8", 1), (D14, "3", "8", 1), (D14, "4", "8", 1), (D15, "2", "8", 1)
    ])
    got = {r.userid: r.banned_from for r in gate_bans(bans, res).collect()}
    assert got == {"9": None, "7": dt.datetime(2019, 7, 14, 10, 0, 10)}


def test_matches_batch_by_batch_simulation(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2026, 6, 1, 23, 59, 0)
    lines, arr, recs = [], [], []
    for i in range(900):
        user = rnd.choice(["1", "2", "3", "4", "5", "6"])
        ad = rnd.choice(["1", "2"]) if user in "12" else rnd.choice(["1", "2", "3", "4"])
        arrival = t0 + dt.timedelta(milliseconds=rnd.randrange(120_000))
        ev = arrival - dt.timedelta(milliseconds=rnd.randrange(3_000))
        ms = int(ev.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        lines.append(f"{ms} north a {user} {ad}")
        arr.append(arrival)
        recs.append(dict(id=i, userid=user, adid=ad, date=ev.date(),
                         batch=int(arrival.replace(tzinfo=dt.timezone.utc).timestamp() * 1000) // 5000))
    clicks = parse_clicks_with_arrival(messages(spark, lines, arrivals=arr))
    bans = spark.createDataFrame([("6",), (" 5",)], "userid string")
    for threshold in (5, 20, 60):
        counts, admitted, new_bans = simulate(recs, {"6", " 5"}, threshold)
        res = run_gate(clicks, bans, threshold=threshold)
        assert {(r.date, r.adid, r.userid): r.click_count for r in res.counters.collect()} == dict(counts)
        assert sorted(r.kafka_offset for r in res.admitted.collect()) == sorted(admitted)
        assert {r.userid: r.batch for r in res.new_bans.collect()} == new_bans
