"""Streams of clicks to bill and of unpaid orders, against plain loops over shuffled input."""

import collections
import datetime as dt
import random

import pytest

from shoplytics.streaming import billing, reminders
from tests.helpers import bag, rows_of

ONCE = {"availableNow": True}
T0 = dt.datetime(2026, 6, 1, 23, 30)


def in_pieces(spark, folder, rows, schema, pieces, run):
    """Stream ``rows`` file by file; stop halfway and start again."""
    for i in range(pieces):
        spark.createDataFrame(rows[i::pieces], schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        if i in (pieces // 2, pieces - 1):
            query = run(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/in"))
            query.awaitTermination()
            assert query.exception() is None


@pytest.mark.parametrize("seed, pieces", [(1, 1), (2, 5)])
def test_resent_clicks_are_billed_once_and_bans_take_back(spark, scratch, seed, pieces):
    rng = random.Random(seed)
    clicks = [(T0 + dt.timedelta(minutes=rng.randrange(60)), f"u{rng.randrange(6)}", f"{rng.randrange(3)}") for _ in range(400)]
    clicks += [(T0, "", ""), (T0, "", "")]
    table = billing.billing_table(f"{scratch}/totals", fold_every=2)
    start = lambda stream: billing.start_click_billing(stream, table, f"{scratch}/checkpoint", ONCE, partitions=2)
    in_pieces(spark, scratch, clicks, "ts timestamp, userid string, adid string", pieces, start)

    threshold = 15
    per_day = collections.Counter((t.date(), user, ad) for t, user, ad in clicks)
    banned = {"u5"} | {user for (_, user, _), n in per_day.items() if n >= threshold}
    assert 1 < len(banned) < 7
    want = collections.defaultdict(lambda: [0, 0])
    for t, _, ad in clicks:
        want[t.date(), ad][0] += 1
    for t, user, ad in set(clicks):
        want[t.date(), ad][1] += user not in banned
    stored = spark.createDataFrame([("u5",)], "userid string")
    found = billing.current_bill(spark, table, stored, threshold)
    assert rows_of(found) == bag((*key, *counts) for key, counts in want.items())


@pytest.mark.parametrize("seed, pieces", [(3, 1), (4, 5)])
def test_orders_are_unpaid_until_a_payment_in_time(spark, scratch, seed, pieces):
    rng = random.Random(seed)
    products = lambda: rng.choice([["1"], ["1", " 1"], ["2", "3"], [" "], ["4\t", "1"]])
    actions = []
    for _ in range(300):
        # Whole multiples of ten minutes hit the exact ends of the time to pay.
        at = T0 + dt.timedelta(seconds=rng.choice([600 * rng.randrange(12), rng.randrange(7200)]))
        order, pay = (products(), None) if rng.random() < 0.6 else (None, products())
        actions.append((rng.randrange(4), at, None, order, order, pay, pay))
    actions += [(1, None, None, ["9"], ["9"], None, None), (1, T0, 7, ["9"], ["9"], None, None)]
    schema = (
        "user_id long, action_time timestamp, click_category_id long, order_category_ids array<string>, "
        "order_product_ids array<string>, pay_category_ids array<string>, pay_product_ids array<string>"
    )
    table = reminders.unpaid_table(f"{scratch}/unpaid", fold_every=2)
    start = lambda stream: reminders.start_unpaid_orders(stream, table, f"{scratch}/checkpoint", 1800, ONCE, partitions=2)
    in_pieces(spark, scratch, actions, schema, pieces, start)

    named = lambda column: {(a[0], p.strip(), a[1]) for a in actions if a[1] and not a[2] for p in a[column] or [] if p.strip()}
    paid = named(6)
    late = lambda user, product, at: not any(
        (u, p) == (user, product) and at <= t <= at + dt.timedelta(minutes=30) for u, p, t in paid
    )
    want = bag(order for order in named(4) if late(*order))
    assert 0 < len(want) < len(named(4))
    assert rows_of(reminders.current_unpaid(spark, table)) == want
