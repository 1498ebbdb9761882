"""Secrets in every version of every file, scanning each content only once.

Contents are addressed by their SHA-256.  A ledger table keeps the findings of
each (content, rule version) pair that was ever scanned.  A run scans only the
pairs the ledger lacks, appends them, and joins the findings back to every path
that holds the content.  Copies and unchanged files cost no scan, and a new
rule version scans everything once more without losing the old findings.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.text import pieces

#: Kind, pattern, group whose length counts, and its least length.  A shorter match is dropped whole.
RULES = (
    ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RULE_VERSION = "1"
FINDINGS = "array<struct<start:int,kind:int,end:int>>"
LEDGER = f"blob string, rules string, findings {FINDINGS}"
#: Tasks that the copies of one text with findings are dealt to.
PARTS = 16


def find(text: str | None, rules=RULES) -> list[tuple[int, int, int]]:
    """(start, rule number, end) of every finding, in code points, by start."""
    return sorted(
        (m.start(), number, m.end())
        for number, (_, pattern, group, least) in enumerate(rules)
        for m in re.finditer(pattern, text or "")
        if m.end(group) - m.start(group) >= least
    )


def _scan(blobs: DataFrame, rules, version: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
        for batch in pieces(batches, "text"):
            found = [[dict(zip(("start", "kind", "end"), f)) for f in find(t, rules)] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["blob"], pa.array([version] * batch.num_rows), pa.array(found, kind)], ["blob", "rules", "findings"]
            )

    return blobs.select("blob", "text").mapInArrow(run, LEDGER)


def scan(docs: DataFrame, ledger: str, rules=RULES, version: str = RULE_VERSION) -> DataFrame:
    """(doc_id, blob, findings) of every document, each a path with its content.

    ``ledger`` is the ledger's folder, on storage that all executors share; it is
    made when missing.  ``docs`` needs doc_id and text; a null text counts as empty.
    """
    spark = docs.sparkSession
    blobs = docs.select("doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("blob"))
    first = blobs.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    try:
        known = spark.read.schema(LEDGER).parquet(ledger).where(F.col("rules") == version)
        first = first.join(known.select("blob"), "blob", "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    # Joins on a struct deal rows by all of its fields, so the copies of one text do not meet in one task.
    path = F.struct("doc_id", "blob")
    chosen = blobs.join(first.select(path.alias("first")), path == F.col("first"), "left_semi")
    _scan(chosen, rules, version).write.mode("append").parquet(ledger)

    known = spark.read.schema(LEDGER).parquet(ledger).where((F.col("rules") == version) & (F.size("findings") > 0))
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part")
    found = known.dropDuplicates(["blob"]).select("blob", "findings", parts).select(F.struct("blob", "part").alias("of"), "findings")
    part = F.pmod(F.hash("doc_id"), F.lit(PARTS)).alias("part")
    return blobs.join(found, F.struct("blob", part) == F.col("of"), "left").select(
        "doc_id", "blob", F.coalesce("findings", F.expr(f"cast(array() as {FINDINGS})")).alias("findings")
    )
