"""A small hand-checked action table (rows made up for the tests).

Sessions s1 to s3 fall on 2019-07-14; s4 lies outside the date range.  In s3
two actions share a second, so the page id decides their order.
"""

ACTION_ROWS = [
    dict(session_id="s1", page_id=1, action_time="2019-07-14 10:00:00", click_category_id=1),
    dict(session_id="s1", page_id=2, action_time="2019-07-14 10:00:05", click_category_id=1),
    dict(session_id="s1", page_id=3, action_time="2019-07-14 10:00:12", order_category_ids="1,2"),
    dict(session_id="s1", page_id=4, action_time="2019-07-14 10:00:20", pay_category_ids="1,2"),
    dict(session_id="s2", page_id=1, action_time="2019-07-14 11:00:00", click_category_id=2),
    dict(session_id="s2", page_id=9, action_time="2019-07-14 11:00:01"),
    dict(session_id="s2", page_id=2, action_time="2019-07-14 11:00:04", click_category_id=1),
    dict(session_id="s3", page_id=1, action_time="2019-07-14 12:00:00", click_category_id=2,
         order_category_ids="3"),
    dict(session_id="s3", page_id=2, action_time="2019-07-14 12:00:04", order_category_ids="2,2,"),
    dict(session_id="s3", page_id=1, action_time="2019-07-14 12:00:04", order_category_ids=" ",
         pay_category_ids="4"),
    dict(session_id="s4", page_id=1, action_time="2019-07-15 00:00:00", click_category_id=3,
         date="2019-07-15"),
]


def action_rows():
    return [dict(dict(date="2019-07-14"), **r) for r in ACTION_ROWS]
