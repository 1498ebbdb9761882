"""Raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``: the documents that the stage before it
kept, and the folder with the other stored tables.  Its result is written and
read again before the next stage, so a lost executor costs one stage at most.
All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import decontaminate, lines, packing, simhash, toxicity
from shoplytics.llm.queries import fold


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely ordinary than toxic."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold() != 0)
    return toxicity.score(docs, toxicity.train(docs, labels)).where("score < 0.5").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that repeat an earlier run of 20 words or more."""
    return _with_length(lines.drop_repeated_lines(docs, min_words=20).select("row.*"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near copies.

    Rows without a doc_id cannot be told apart by it, so all of them are kept.
    """
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
    first = groups.where("doc_id = component_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").select(docs.columns)
    return kept.union(docs.where("doc_id is null"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages of ten words or more that stand in benchmark items."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _with_length(decontaminate.remove(docs, items, span_words=10), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of up to 4,096 words."""
    return packing.pack(docs, capacity=4096)


def _with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The documents' columns, with the length of the changed text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each result is kept under ``spark.checkpoint.dir``."""
    shared = f"{spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{shared}/{name}")
        docs = spark.read.parquet(f"{shared}/{name}")
    return docs
