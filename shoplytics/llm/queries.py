"""Jobs over the stored document tables: each reads its tables and applies one operator."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import alignment, decontaminate, lines, neighbours, packing, pii, quality, secrets, simhash, substrings, toxicity, whitening


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, in 16 hexadecimal digits, and its group of near copies."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words or more that occur earlier."""
    return substrings.remove_repeats(_table(spark, folder, "documents"), window=20)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many of each document's words stand in passages of ten words from benchmark items."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.contamination(docs, _table(spark, folder, "benchmark"), span_words=10)
    return found.select(
        "row.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def fold(column: str = "doc_id", folds: int = 5) -> Column:
    """Which of five folds a document belongs to."""
    return F.crc32(F.col(column).cast("string")) % folds


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, learned from the folds other than 0."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    found = toxicity.score(docs, toxicity.train(docs, labels.where(fold() != 0))).select("row.doc_id", "score")
    return found.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that repeat an earlier run of 20 words or more."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs, min_words=20).select("row.*", "n_lines", "n_removed")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of up to 4,096 words, near copies apart."""
    docs = _table(spark, folder, "documents")
    groups = simhash.near_duplicates(docs, shingle_words=3, max_distance=2)
    return packing.pack(docs, capacity=4096, cluster="component_id", clusters=groups)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measures, and whether it passes the limits of its language and source."""
    return quality.assess(_table(spark, folder, "documents"))


def _span_columns(findings: str, kinds: list[str], base: str = "true") -> list[Column]:
    """Counts per kind and digests of an array of (start, kind, end), ordered by start."""
    names = F.array(*map(F.lit, kinds))
    text = lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])
    of_base = F.expr(f"filter({findings}, x -> {base})")
    count = lambda i: F.size(F.filter(of_base, lambda x: x["kind"] == i)).cast("long")
    return [
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(kinds)),
        F.sha2(F.array_join(F.transform(of_base, text), ","), 256).alias("base_sha256"),
        F.array_join(F.transform(findings, text), ",").alias("spans"),
    ]


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by fixed patterns and a tagger trained on a sample."""
    docs = _table(spark, folder, "documents")
    return pii.find(docs, pii.train(docs)).select("doc_id", *_span_columns("findings", list(pii.KINDS), base="x.base"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, from a ledger that this run starts."""
    ledger = f"{spark.conf.get('spark.checkpoint.dir')}/secrets-{uuid.uuid4().hex}"
    found = secrets.scan(_table(spark, folder, "documents"), ledger)
    return found.select("doc_id", *_span_columns("findings", [r[0] for r in secrets.RULES]))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's 32 strongest whitened components, one row per component."""
    vectors = _table(spark, folder, "embeddings")
    model = whitening.fit(vectors, components=32, steps=64, offset=1_000_000)
    if model is None:
        return spark.createDataFrame([], WHITENED)
    shares = F.lit((model.variances / model.total).tolist() if model.total else []).cast("array<double>")
    error = whitening.identity_error(vectors, model)
    return whitening.whiten(vectors, model).select(
        "vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation"
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings to every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer cut each document, and how common its pairs of ids are.

    ``tokenizers`` is the folder of their files, by default the one that TOKENIZER_DIR names.
    """
    files = Path(tokenizers or os.environ["TOKENIZER_DIR"])
    byte_bpe, piece_bpe = (files / "byte_bpe_50k.json").read_bytes(), (files / "piece_bpe_32k.model").read_bytes()
    found, _ = alignment.align(_table(spark, folder, "documents"), byte_bpe, piece_bpe)
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
