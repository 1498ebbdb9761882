import pytest

from shoplytics.operators import categories as cat
from shoplytics.sources.actions import actions_in_range
from tests.fixtures_actions import action_rows
from tests.helpers import bag, raw_actions, rows_of


@pytest.fixture(scope="module")
def actions(spark):
    return actions_in_range(raw_actions(spark, action_rows()), "2019-07-14", "2019-07-14")


def test_kinds_click_before_order_before_pay(actions):
    got = {r.kind: r.actions for r in cat.action_kind_counts(actions).collect()}
    assert got == {"click": 5, "order": 2, "pay": 2, "none": 1}


def test_events_expand_lists_with_repeats(actions):
    got = rows_of(cat.category_events(actions))
    assert got == bag([("1", "click")] * 3 + [("2", "click")] * 2 + [("1", "order"), ("2", "order"),
                      ("2", "order"), ("2", "order"), ("1", "pay"), ("2", "pay"), ("4", "pay")])


def test_top_categories_counts_payments(actions):
    assert rows_of(cat.top_categories(actions)) == bag(
        [("1", 3, 1, 1), ("2", 2, 3, 1), ("4", 0, 0, 1)]
    )


def test_top_categories_without_payments(actions):
    assert rows_of(cat.top_categories(actions, count_payments=False)) == bag(
        [("1", 3, 1, 0), ("2", 2, 3, 0)]
    )


def test_ranking_order_and_text_ties(spark):
    # Two categories with equal counts: "10" sorts before "9" as text.
    rows = [dict(date="2019-07-14", session_id="s", click_category_id=c) for c in (9, 10, 3, 3)]
    acts = actions_in_range(raw_actions(spark, rows))
    got = [r.category_id for r in cat.top_categories(acts, n=2).collect()]
    assert got == ["3", "10"]


def test_category_counts_law(actions):
    counts = {r.category_id: (r.click_count, r.order_count, r.pay_count)
              for r in cat.category_counts(actions).collect()}
    long = {}
    for r in cat.category_kind_counts(actions).collect():
        long.setdefault(r.category_id, {})[r.kind] = r.n
    for cid, (c, o, p) in counts.items():
        assert (long[cid].get("click", 0), long[cid].get("order", 0), long[cid].get("pay", 0)) == (c, o, p)


def test_top_sessions(actions):
    assert rows_of(cat.top_sessions(actions)) == bag(
        [("1", "s1", 2), ("1", "s2", 1), ("2", "s2", 1), ("2", "s3", 1)]
    )


def test_top_sessions_cut_per_category(spark):
    rows = [dict(date="2019-07-14", session_id=f"s{i:02d}", click_category_id=7)
            for i in range(12) for _ in range(i + 1)]
    acts = actions_in_range(raw_actions(spark, rows))
    got = cat.top_sessions(acts, n_sessions=3).collect()
    assert sorted((r.session_id, r.click_count) for r in got) == [("s09", 10), ("s10", 11), ("s11", 12)]
