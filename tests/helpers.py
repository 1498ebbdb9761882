import collections
import datetime as dt
import json
import os
import time
import uuid

from pyspark.sql import DataFrame

from shoplytics.schemas import CLICK_MESSAGE, RAW_ACTION


def bag(rows) -> collections.Counter:
    """Rows as a multiset of plain tuples."""
    return collections.Counter(tuple(_plain(v) for v in r) for r in rows)


def _plain(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v


def rows_of(df: DataFrame) -> collections.Counter:
    return bag(df.collect())


def raw_actions(spark, rows):
    """Stored-action rows given as dicts of the columns that matter."""
    full = []
    for r in rows:
        base = {f: None for f in RAW_ACTION.fieldNames()}
        base.update(user_id=1, page_id=1, city_id=1, click_category_id=-1, click_product_id=-1)
        base.update(r)
        full.append(tuple(base[f] for f in RAW_ACTION.fieldNames()))
    return spark.createDataFrame(full, RAW_ACTION)


def messages(spark, lines, start_offset=0, arrivals=None):
    """Topic messages for the given values, one partition, in offset order."""
    rows = []
    for i, v in enumerate(lines):
        arrival = arrivals[i] if arrivals else dt.datetime(2019, 7, 14, 10, 0, 0) + dt.timedelta(seconds=i)
        rows.append((v, 0, start_offset + i, arrival))
    return spark.createDataFrame(rows, CLICK_MESSAGE)


class FileStore:
    """A stand-in for a key-value client, made for the tests.

    Tasks run in worker processes, so each pipeline appends its commands to a
    log file under ``folder``; :func:`replay_store` rebuilds the store state.
    """

    def __init__(self, folder):
        self.folder = folder

    def pipeline(self):
        return _Pipe(self.folder)


class _Pipe:
    def __init__(self, folder):
        self.folder = folder
        self.ops = []

    def sadd(self, key, member):
        self.ops.append(["sadd", key, member])

    def hset(self, key, field, value):
        self.ops.append(["hset", key, field, value])

    def hdel(self, key, field):
        self.ops.append(["hdel", key, field])

    def execute(self):
        # Names start with the write time, so a replay applies writes in order.
        name = f"{time.time_ns():020d}-{uuid.uuid4().hex}.log"
        with open(os.path.join(self.folder, name), "w") as f:
            json.dump(self.ops, f)


def replay_store(folder):
    store = {}
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name)) as f:
            for op in json.load(f):
                if op[0] == "sadd":
                    store.setdefault(op[1], set()).add(op[2])
                elif op[0] == "hdel":
                    store.get(op[1], {}).pop(op[2], None)
                else:
                    store.setdefault(op[1], {})[op[2]] = op[3]
    return store
