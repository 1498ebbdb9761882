"""Appending report rows to a relational database over JDBC."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_task_id() -> str:
    """A fresh id for one run of a report."""
    return str(uuid.uuid4())


def with_task_id(df: DataFrame, task_id: str | None = None, column: str = "taskId") -> DataFrame:
    """Stamp every row of one run with the same task id (a new one if None).

    The id is a literal chosen on the driver, not ``uuid()``, which would
    differ per row.
    """
    return df.select(F.lit(task_id or new_task_id()).alias(column), *df.columns)


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    """Append ``df`` to ``table``; each task inserts its rows in JDBC batches."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url=url, table=table, mode="append", properties=props)
