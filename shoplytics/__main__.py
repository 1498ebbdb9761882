"""Run a report or a stream job from the command line.

    python -m shoplytics report top_categories --data /data/shop --start 2026-06-01 --end 2026-06-07
    python -m shoplytics report page_conversion --data /data/shop --funnel 1,2,3,4,5,6,7
    python -m shoplytics report publish_actions --data /data/shop --table shop.user_visit_action
    python -m shoplytics report top_categories --data /data/shop --jdbc-url jdbc:... --jdbc-table category_top10
    python -m shoplytics report daily_action_load --data /data/shop --table shop.actions --output /data/clean
    python -m shoplytics stream city_ad_counts --kafka broker:9092 --state /shared/shop/city_counts
    python -m shoplytics stream serving_store --kafka broker:9092 --state /shared/shop/serving --store my_shop.stores:make_client
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import datetime as dt
import sys
from collections.abc import Callable
from functools import partial
from importlib import import_module
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoplytics.plans import actions, clicks
from shoplytics.plans.params import REPORT
from shoplytics.schemas import RAW_ACTION
from shoplytics.session import build_session
from shoplytics.sinks.console import print_report
from shoplytics.sinks.folderstore import FolderStore
from shoplytics.sinks.jdbc import with_task_id, write_jdbc
from shoplytics.sources.actions import normalize_actions

REPORTS = {
    "top_categories": (actions.top_categories, ["-click_count", "-order_count", "-pay_count", "category_id"]),
    "top_categories_as_written": (actions.top_categories_as_written, ["-click_count", "-order_count", "category_id"]),
    "top_sessions": (actions.top_sessions, ["category_id", "-click_count", "session_id"]),
    "top_sessions_as_written": (actions.top_sessions_as_written, ["category_id", "-click_count", "session_id"]),
    "page_conversion": (actions.page_conversion, ["from_page", "to_page"]),
    "page_dwell": (actions.page_dwell, ["page_id"]),
    "page_views": (actions.page_views, ["page_id"]),
    "action_kind_counts": (actions.action_kind_counts, ["date", "kind"]),
    "click_blacklist": (clicks.click_blacklist, ["userid"]),
    "blacklist_members": (clicks.blacklist_members, ["userid"]),
    "top_ads_json": (clicks.top_ads_json, ["date", "area"]),
    "gate_click_bans": (clicks.gate_click_bans, ["userid"]),
}

# Reports whose database rows have columns and a table name of their own.
RECORDS = {
    "top_sessions": (actions.category_top10_session_records, "category_top10_session_count"),
}

_TAKES_PARAMS = {name for name, (job, _) in REPORTS.items() if "p" in inspect.signature(job).parameters}


def _params(ns: argparse.Namespace):
    p = REPORT
    changes = {}
    if ns.start is not None:
        changes["start"] = dt.date.fromisoformat(ns.start) if ns.start else None
    if ns.end is not None:
        changes["end"] = dt.date.fromisoformat(ns.end) if ns.end else None
    if ns.funnel:
        changes["funnel"] = tuple(int(x) for x in ns.funnel.split(","))
    if ns.threshold:
        changes["ban_threshold"] = ns.threshold
    if ns.task_id:
        changes["task_id"] = ns.task_id
    return dataclasses.replace(p, **changes)


def _publish(spark: SparkSession, ns: argparse.Namespace) -> None:
    table = ns.table or "user_visit_action_typed"
    published = actions.publish_actions(spark, ns.data, table, location=ns.output)
    counts = published.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("action_time").isNull()).alias("unreadable_action_time"),
    ).first()
    print(f"published {table}: {counts.rows} rows, {counts.unreadable_action_time} with an unreadable action_time")


def _load(spark: SparkSession, ns: argparse.Namespace) -> None:
    if not ns.table or not ns.output:
        raise SystemExit("daily_action_load needs --table and --output, the folder of its files")
    loaded = actions.daily_action_load(spark, ns.data, ns.table, ns.output)
    print(f"{ns.table}: {loaded.count()} actions")


def _report(spark: SparkSession, ns: argparse.Namespace) -> None:
    if ns.job == "publish_actions":
        _publish(spark, ns)
        return
    if ns.job == "daily_action_load":
        _load(spark, ns)
        return
    job, order = REPORTS[ns.job]
    df = job(spark, ns.data, _params(ns)) if ns.job in _TAKES_PARAMS else job(spark, ns.data)
    if ns.jdbc_url:
        records, table = RECORDS.get(ns.job, (None, ns.job))
        rows = records(spark, ns.data, _params(ns)) if records else with_task_id(df, ns.task_id)
        write_jdbc(rows, ns.jdbc_url, ns.jdbc_table or table,
                   {"user": ns.jdbc_user or "", "password": ns.jdbc_password or ""})
    if ns.output:
        df.write.mode("overwrite").parquet(ns.output)
    if ns.show != 0:
        print_report(df, order, ns.show)


def _client_factory(name: str) -> Callable[[], Any]:
    """The function ``module:function`` that returns a client of the serving store.

    Every executor calls it, so the module must be importable there.  ``folder:/path`` is a
    store of files in a shared folder.
    """
    module, _, function = name.partition(":")
    if module == "folder":
        return partial(FolderStore, function)
    return getattr(import_module(module), function)


def _stream(spark: SparkSession, ns: argparse.Namespace) -> None:
    from shoplytics.sources.clicks import parse_clicks_with_arrival, read_blacklist
    from shoplytics.streaming import gate as sgate
    from shoplytics.streaming import billing, bursts, jobs, reminders, serving
    from shoplytics.streaming.sources import read_click_topic, replay_click_table, replay_table

    if ns.job == "unpaid_orders":
        stored = normalize_actions(replay_table(spark, ns.data, "user_visit_action", RAW_ACTION))
        table = reminders.unpaid_table(f"{ns.state}/unpaid")
        reminders.start_unpaid_orders(stored, table, f"{ns.state}/checkpoint", partitions=ns.partitions).awaitTermination()
        return
    messages = (
        read_click_topic(spark, ns.kafka, ns.topic) if ns.kafka else replay_click_table(spark, ns.data)
    )
    clicks = parse_clicks_with_arrival(messages)
    store = _client_factory(ns.store) if ns.store else None
    root = ns.state.rstrip("/")
    cp = f"{root}/checkpoint"
    if ns.job == "click_blacklist":
        q = jobs.start_click_blacklist(clicks, f"{root}/bans", cp, ns.threshold or 100,
                                       ns.watermark, client_factory=store, partitions=ns.partitions)
    elif ns.job == "city_ad_counts":
        if store:
            jobs.start_city_ad_counter_hash(clicks, f"{root}/checkpoint_store", store, partitions=ns.partitions)
        q = jobs.start_city_ad_counts(clicks, f"{root}/counts", cp, ns.watermark,
                                      partitions=ns.partitions)
    elif ns.job == "top_ads":
        q = jobs.start_top_ads(clicks, f"{root}/ranked", cp, 3, ns.watermark,
                               counts_table=f"{root}/counts", client_factory=store, partitions=ns.partitions)
    elif ns.job == "click_trend":
        q = jobs.start_click_trend(clicks, f"{root}/windows", cp, 60, 10, 10,
                                   ns.watermark, print_windows=1 if ns.show is None else ns.show, partitions=ns.partitions)
    elif ns.job == "gate":
        extra = (lambda s: read_blacklist(s, ns.data)) if ns.data else None
        q = sgate.start_click_gate(clicks, sgate.GateTables(f"{root}/tables"),
                                   cp, ns.threshold or 100, extra_bans=extra, client_factory=store,
                                   partitions=ns.partitions)
    elif ns.job == "click_bursts":
        q = bursts.start_click_bursts(clicks, bursts.burst_table(f"{root}/bursts"), cp,
                                      threshold=ns.threshold or 100, partitions=ns.partitions)
    elif ns.job == "billable_clicks":
        q = billing.start_click_billing(clicks, billing.billing_table(f"{root}/totals"), cp, partitions=ns.partitions)
    elif ns.job == "serving_store":
        if not store:
            raise SystemExit("serving_store needs --store")
        q = serving.start_serving_store(clicks, root, store, ns.threshold or 100, partitions=ns.partitions)[0]
    else:
        raise SystemExit(f"unknown stream job {ns.job}")
    # Unparseable messages go to a quarantine table beside the job's state.
    jobs.start_reject_quarantine(messages, f"{root}/rejects", f"{root}/checkpoint_rejects")
    # A stream that fails ends the program with its error; the others go on until then.
    spark.streams.awaitAnyTermination() if ns.job == "serving_store" else q.awaitTermination()


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="shoplytics")
    ap.add_argument("kind", choices=["report", "stream"])
    ap.add_argument("job")
    ap.add_argument("--data", help="folder holding the stored tables")
    ap.add_argument("--start")
    ap.add_argument("--end")
    ap.add_argument("--funnel", help="comma list of page ids")
    ap.add_argument("--threshold", type=int)
    ap.add_argument("--task-id")
    ap.add_argument("--show", type=int, help="rows to print; all by default, 0 prints nothing")
    ap.add_argument("--output", help="write the result as Parquet here")
    ap.add_argument("--table", help="publish_actions: catalog table name")
    ap.add_argument("--jdbc-url")
    ap.add_argument("--jdbc-table")
    ap.add_argument("--jdbc-user")
    ap.add_argument("--jdbc-password")
    ap.add_argument("--kafka", help="bootstrap servers of the click topic")
    ap.add_argument("--topic", default="ads_log")
    ap.add_argument("--state", help="shared folder for stream state and checkpoints")
    ap.add_argument("--store", help="stream: module:function that returns a client of the serving store, or folder:/path")
    ap.add_argument("--watermark", help="how late a click may be, e.g. '1 hour'")
    ap.add_argument("--partitions", type=int,
                    help="stream: shuffle partitions of its state, fixed on first start")
    ns = ap.parse_args(argv)
    spark = build_session(f"shoplytics-{ns.job}")
    if ns.kind == "report":
        if ns.job not in (*REPORTS, "publish_actions", "daily_action_load"):
            raise SystemExit(f"unknown report {ns.job}; one of {', '.join(sorted(REPORTS))}")
        _report(spark, ns)
    else:
        _stream(spark, ns)


if __name__ == "__main__":
    main(sys.argv[1:])
