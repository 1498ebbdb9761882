"""Durable tables written one partition per micro-batch.

A micro-batch ``b`` overwrites partition ``batch_id=b`` of each table it
writes.  A batch replayed after a failure rewrites the same partition, so no
write is doubled, and readers of batch ``b`` only look at partitions before it.
Values are absolute (totals, rankings), so a key's state is its row in the
latest partition that holds it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import cache, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``, which a cluster points at
    shared storage.  A local session without it gets a temporary folder; a
    cluster session without it is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.conf.get("spark.master").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for streaming state")
        base = _local_folder()
    return f"{base.rstrip('/')}/shoplytics/{job}-{uuid.uuid4().hex[:12]}"


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="shoplytics-")


def start_with_partitions(writer, spark: SparkSession, partitions: int | None, **start_args):
    """Start a stream whose state and micro-batch jobs use ``partitions`` shuffle partitions.

    A query records its state partition count in its checkpoint when its
    first micro-batch is planned, and keeps it on every restart.  The session
    setting is therefore held until the first micro-batch has run (or the
    query has stopped) and restored afterwards; queries started meanwhile in
    the same session would see it too.
    """
    key = "spark.sql.shuffle.partitions"
    if not partitions:
        return writer.start(**start_args)
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        query = writer.start(**start_args)
        while query.isActive and query.lastProgress is None:
            query.awaitTermination(0.2)
        return query
    finally:
        spark.conf.set(key, before)


def fit_partitions(spark: SparkSession, most: int = 512) -> None:
    """Let the jobs of a micro-batch have shuffle partitions by the size of their data.

    ``spark`` is the session of the micro-batch, a copy of its own for each stream.  A stream
    plans its shuffles with one fixed number, so the memory of a task would grow with the batch.
    """
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(most))
    # Counted clicks take many times their shuffled size when a task sorts and sums them.
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8m")
    # The same holds for stored counts, which a task sums as it reads them.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16m")


def write_batch(df: DataFrame, path: str, batch_id: int, split_by: str | None = None) -> None:
    """Write ``df`` as partition ``batch_id`` of the table, replacing it."""
    writer = df.write.mode("overwrite")
    (writer.partitionBy(split_by) if split_by else writer).parquet(f"{path}/{BATCH}={batch_id}")


class BatchTable:
    """A table of one partition per micro-batch whose old partitions are folded.

    After every ``fold_every`` micro-batches, ``merge`` combines the rows of all
    finished ones into a single fold, so a read opens one fold and at most
    that many partitions, however long the stream runs.  ``merge`` takes rows
    with their ``batch_id`` and returns the table's own columns.

    With ``split_by``, a column of few values such as the day, each value has files
    of its own, and a fold only merges the values that its micro-batches wrote;
    the others stay in the fold that has them.  A reader who names ``parts`` opens
    no file of other values.

    Partitions and folds that this run wrote are removed one fold after they were
    merged, which leaves readers time to finish; those of earlier runs stay unread.
    """

    def __init__(
        self,
        path: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
        fold_every: int = 100,
        split_by: str | None = None,
    ) -> None:
        self.path = path
        self.schema = schema
        self.merge = merge
        self.fold_every = fold_every
        self.split_by = split_by
        self._written: dict[str, int] = {}  # folder made by this run: its newest batch
        self._merged: list[str] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write partition ``batch_id``; a repeated micro-batch replaces its own."""
        write_batch(df, self.path, batch_id, self.split_by)
        self._written[f"{self.path}/{BATCH}={batch_id}"] = batch_id

    def batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that micro-batch ``batch_id`` wrote."""
        return spark.read.schema(self.schema).parquet(f"{self.path}/{BATCH}={batch_id}")

    def read(
        self, spark: SparkSession, before: int | None = None, parts: Iterable[object] | None = None
    ) -> DataFrame:
        """Rows with their ``batch_id``, from batches before ``before`` (all if None).

        ``parts`` are the values of ``split_by`` to read, all if None.
        """
        parts = None if parts is None else {str(p) for p in parts}
        folds, recent = self._parts(spark, before)
        fields = [*self.schema.fields, _BATCH_FIELD]
        tables = []
        folded = self._folders(spark, folds, parts)
        for folders, key, root in ((folded, "upto", f"{self.path}/_folds"), (recent, BATCH, self.path)):
            if folders:
                schema = StructType([*self.schema.fields, StructField(key, LongType())])
                paths = folders if key == "upto" else [f"{root}/{BATCH}={n}" for n in folders]
                found = spark.read.schema(schema).option("basePath", root).parquet(*paths)
                if parts is not None:
                    found = found.where(F.col(self.split_by).cast("string").isin(sorted(parts)))
                tables.append(found.withColumnRenamed(key, BATCH).select(*[f.name for f in fields]))
        if not tables:
            # Of a frame made from a list, Spark doesn't know the size, and would shuffle what it is joined with.
            return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
        return reduce(DataFrame.unionByName, tables)

    def fold(self, spark: SparkSession, upto: int) -> None:
        """Merge the batches up to ``upto``, all finished, once enough have gathered."""
        folds, recent = self._parts(spark, upto + 1)
        if len(recent) < self.fold_every:
            return
        parts = None
        if self.split_by:
            parts = {p for n in recent for p in _values(spark, f"{self.path}/{BATCH}={n}", self.split_by)}
        replaced = [*self._folders(spark, folds, parts), *[f"{self.path}/{BATCH}={n}" for n in recent]]
        target = f"{self.path}/_folds/upto={upto}"
        writer = self.merge(self.read(spark, upto + 1, parts)).write.mode("overwrite")
        (writer.partitionBy(self.split_by) if self.split_by else writer).parquet(target)
        for old in self._merged:
            hadoop_path, files = _path(spark, old)
            files.delete(hadoop_path, True)
        self._merged = [made for made in replaced if self._written.pop(made, None) is not None]
        for made in self._folders(spark, [upto], parts):
            self._written[made] = upto

    def _folders(self, spark: SparkSession, folds: list[int], parts: set[str] | None) -> list[str]:
        """The folders that hold the folded rows: for each value of ``split_by``, that of its newest fold."""
        if not self.split_by:
            return [f"{self.path}/_folds/upto={n}" for n in folds[-1:]]
        newest = {}
        for n in folds:
            for value in _values(spark, f"{self.path}/_folds/upto={n}", self.split_by):
                newest[value] = f"{self.path}/_folds/upto={n}/{self.split_by}={value}"
        return [folder for value, folder in sorted(newest.items()) if parts is None or value in parts]

    def _parts(self, spark: SparkSession, before: int | None) -> tuple[list[int], list[int]]:
        """The complete folds, oldest first, and the batches after the newest."""
        folds = [
            n
            for n in _numbers(spark, f"{self.path}/_folds", "upto")
            if (before is None or n < before) and _exists(spark, f"{self.path}/_folds/upto={n}/_SUCCESS")
        ]
        recent = [
            n for n in _numbers(spark, self.path, BATCH) if (before is None or n < before) and n > max(folds, default=n - 1)
        ]
        return sorted(folds), sorted(recent)


def start_table(
    changes: DataFrame,
    table: BatchTable,
    checkpoint: str,
    trigger: dict[str, Any] | None = None,
    partitions: int | None = None,
) -> StreamingQuery:
    """Write the keys that each micro-batch changes, with their new values, to ``table``."""

    def process(df: DataFrame, batch_id: int) -> None:
        table.fold(df.sparkSession, batch_id - 1)
        table.write(df, batch_id)

    writer = (
        changes.writeStream.outputMode("update")
        .foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "5 seconds"}))
    )
    return start_with_partitions(writer, changes.sparkSession, partitions)


_BATCH_FIELD = StructField(BATCH, LongType())


def _path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hadoop_path, files = _path(spark, path)
    return files.exists(hadoop_path)


def _numbers(spark: SparkSession, folder: str, key: str) -> list[int]:
    return [int(value) for value in _values(spark, folder, key)]


def _values(spark: SparkSession, folder: str, key: str) -> list[str]:
    """The values v of the folders ``key=v`` inside ``folder``."""
    hadoop_path, files = _path(spark, folder)
    if not files.exists(hadoop_path):
        return []
    names = [entry.getPath().getName() for entry in files.listStatus(hadoop_path)]
    return [name.partition("=")[2] for name in names if name.startswith(f"{key}=")]


def newest_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of each group of ``keys`` from the latest batch that wrote the group."""
    newest = F.max(BATCH).over(Window.partitionBy(*keys))
    return rows.withColumn("__newest", newest).where(F.col(BATCH) == F.col("__newest")).drop("__newest", BATCH)


def latest(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    """Each key's values from the latest batch that wrote it."""
    # One aggregate per value, as Spark sorts all rows to aggregate a struct.
    return df.groupBy(*keys).agg(*[F.max_by(v, BATCH).alias(v) for v in values])
