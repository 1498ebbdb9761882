"""Repeated runs of lines, found by winnowing.

A window is a stretch of consecutive lines that just reaches ``min_words``
words, counted forward from its first line or back from its last, so every line
of a long enough run is in a window that lies inside the run.  A window's fingerprint is the smallest line hash in it, so every repeated run
of that many words shares a fingerprint with its earlier copy.  Fingerprints
that stand in one window only are dropped; the others are joined by the
content of their whole window, and every window that also starts earlier is
deleted.  Neighbouring deleted windows join up, which extends each match in
both directions to the whole repeated run.

A window's earliest copy is found with a minimum that Spark combines before
the shuffle, so a passage in a third of all documents costs one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.text import mix, pieces, utf8, with_row, with_text, word_hashes, words

_STEP = np.uint64(0xD6E8FEB86659FD93)


def windows(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """(doc_id, version, first, last, print, body) of every window of lines; ``version`` is a hash of the text.

    Lines are numbered over all \\n-separated lines; those without a word take no
    part.  Spacing within a line does not matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = utf8(batch["text"])
            starts, ends, first = words(data, offsets)
            hashes = word_hashes(data, starts, ends)
            before = np.concatenate(([0], np.cumsum(data == 10)))
            line = before[starts]
            doc = np.repeat(np.arange(batch.num_rows), np.diff(first))
            new = np.flatnonzero(np.concatenate(([True], (line[1:] != line[:-1]) | (doc[1:] != doc[:-1])))) if len(line) else np.zeros(0, int)
            size = np.diff(np.concatenate((new, [len(line)])))
            place = (np.arange(len(line)) - np.repeat(new, size)).astype(np.uint64)
            content = mix(np.add.reduceat(mix(hashes + place * _STEP), new)) if len(new) else hashes
            total, owner = np.concatenate(([0], np.cumsum(size))), doc[new]
            stop = np.searchsorted(total, total[:-1] + min_words)
            full = np.flatnonzero(stop <= np.searchsorted(owner, owner, side="right"))
            back = np.searchsorted(total, total[1:] - min_words, side="right") - 1
            # Most windows are the shortest in both directions, and are listed once.
            tail = np.flatnonzero(back >= np.searchsorted(owner, owner))
            tail = tail[stop[back[tail]] <= tail]
            begin, end = np.concatenate((full, back[tail])), np.concatenate((stop[full], tail + 1))
            least, body = content[begin].copy(), mix(content[begin])
            for step in range(1, int((end - begin).max(initial=0))):
                more = np.flatnonzero(begin + step < end)
                here = content[begin[more] + step]
                least[more] = np.minimum(least[more], here)
                body[more] = mix(body[more] * _STEP + here)
            number = line[new] - before[offsets[owner]]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array(owner[begin])),
                    batch["version"].take(pa.array(owner[begin])),
                    pa.array(number[begin].astype(np.int32)),
                    pa.array(number[end - 1].astype(np.int32)),
                    pa.array(least.view(np.int64)),
                    pa.array(body.view(np.int64)),
                ],
                ["doc_id", "version", "first", "last", "print", "body"],
            )

    schema = "doc_id long, version long, first int, last int, print long, body long"
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text").mapInArrow(run, schema)


def repeated_lines(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """(doc_id, version, runs): the lines of each document that repeat an earlier run.

    ``runs`` is an array of (first, last) line numbers, from 0.  Earlier means a
    smaller doc_id, or a smaller line number in the same document.  Documents
    without such lines are absent, and so are rows without a doc_id.  Rows that share
    a doc_id are told apart by ``version``, a hash of the text, and go in its order;
    rows equal in both are one document.
    """
    found = windows(docs.where("doc_id is not null"), min_words).checkpoint()
    shared = found.groupBy("print").count().where("count > 1").select("print")
    candidates = found.join(shared, "print", "left_semi").select("doc_id", "version", "first", "last", "body")
    place = F.struct("doc_id", "version", "first")
    origin = candidates.groupBy("body").agg(F.min(place).alias("origin"), F.count("*").alias("copies")).where("copies > 1")
    later = candidates.join(origin.select("body", "origin"), "body").where(place > F.col("origin"))
    return later.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def drop_repeated_lines(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """The documents without lines that repeat an earlier run of ``min_words`` words or more.

    Returns (row, n_lines, n_removed): each document with all its columns and the
    shorter text, and its numbers of lines.  A document that was all repeats keeps
    its row with an empty text; null texts stay null.
    """
    runs = repeated_lines(docs, min_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "row"):
            texts, removed, counts = [], [], []
            for text, spans in zip(batch["row"].field("text").to_pylist(), batch["runs"].to_pylist()):
                lines = text.split("\n") if text is not None else []
                gone = {i for s in spans or () for i in range(s["first"], s["last"] + 1)}
                texts.append("\n".join(x for i, x in enumerate(lines) if i not in gone) if gone else text)
                removed.append(len(gone))
                counts.append(len(lines))
            yield pa.RecordBatch.from_arrays(
                [with_text(batch["row"], texts), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                ["row", "n_lines", "n_removed"],
            )

    rows = docs.select(F.struct("*").alias("row"))
    same = (rows["row.doc_id"] == runs["doc_id"]) & (F.xxhash64(rows["row.text"]) == runs["version"])
    whole = rows.join(runs, same, "left").select("row", "runs")
    return whole.mapInArrow(run, with_row(docs, "n_lines long, n_removed long"))
