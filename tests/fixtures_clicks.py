"""A small hand-checked click feed (messages made up for the tests).

Three 5-second arrival batches starting 2019-07-14 10:00:00 UTC; with a ban
threshold of 3, user 7 reaches it on ad 1 in batch 1.
"""

import datetime as dt

T0 = dt.datetime(2019, 7, 14, 10, 0, 0)

# (batch, message value)
CLICK_LINES = [
    (0, "1563098401000 north a 7 1"),
    (0, "1563098402000 north a 7 1"),
    (0, "1563098409999 north b 8 2"),
    (1, "1563098410000 north a 7 1"),
    (1, "1563098411000 north b 7 1"),
    (1, "1563098412000 north a 8 3"),
    (2, "1563098421000 north a 7 2"),
    (2, "1563098403000 north b 8 4"),
    (2, "1563148800000 south c 8 2"),
]


def arrivals():
    """Arrival time of each message: inside its batch's 5-second slot."""
    return [T0 + dt.timedelta(seconds=5 * b, milliseconds=100 * i) for i, (b, _) in enumerate(CLICK_LINES)]


def values():
    return [v for _, v in CLICK_LINES]
