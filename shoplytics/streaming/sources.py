"""Streaming sources: the ad-click topic and replays of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplytics.schemas import CLICK_MESSAGE
from shoplytics.sources.tables import table_path


def read_click_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = "ads_log",
    starting_offsets: str = "latest",
    **options: str,
) -> DataFrame:
    """Subscribe to the ad-click Kafka topic as a stream of messages.

    Offsets live in each query's checkpoint, so a restarted query resumes
    where it stopped; ``starting_offsets`` only applies to a new query.
    Needs the Spark Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .options(**options)
        .load()
    )
    return raw.select(
        F.col("value").cast("string").alias("value"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_ts"),
    )


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a stored table (Parquet files) as a stream of its rows.

    New files dropped into a table folder are picked up as later batches.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A single-file table: stream its folder, filtered to that file.
    folder, _, leaf = path.rpartition("/")
    return reader.option("pathGlobFilter", leaf).parquet(folder or ".")


def replay_click_table(
    spark: SparkSession,
    data_dir: str,
    name: str = "ads_log",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Replay a stored copy of the topic as a message stream."""
    return replay_table(spark, data_dir, name, CLICK_MESSAGE, max_files_per_trigger)
