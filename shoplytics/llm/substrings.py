"""Repeated passages across documents, found from fixed-block anchors.

A passage of ``window`` words always contains a whole aligned block of half that
length, wherever it starts.  Each document's non-overlapping blocks are the
index; every rolling window of a block's length, at every word, is a probe.
A block that is also found elsewhere is an anchor, and only the passages around
anchors can repeat.  Their full windows are then compared, and neighbouring
repeated windows join up to maximal exact repeats.

Both comparisons are questions from documents to the whole corpus.  Sending one
row per word would cost many times the text, so documents are dealt into
groups of a few megabytes, and each group asks about all its distinct hashes
at once: one row per hash range with packed hashes out, one with a bit for each
hash back.  A passage in a third of all documents is one hash per group.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.text import utf8, window_hashes, word_hashes, words

#: Text per group of documents, and hashes per hash range, on average.
GROUP_BYTES = 4 << 20
RANGE_HASHES = 4_000_000

#: Stands for a missing doc_id.
_NO_ID = -(2**63)

_ASK = "range long, round int, asker long, keys binary, marks binary"
_ANSWER = "group long, round int, range long, bits binary"


class Group:
    """The words of a group's documents, in order of doc_id, and the hashes it asks about."""

    def __init__(self, table: pa.Table, window: int, ranges: int):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.ids = table["doc_id"].to_numpy()
        self.data, self.offsets = utf8(table["text"].combine_chunks() if isinstance(table["text"], pa.ChunkedArray) else table["text"])
        self.starts, self.ends, self.first = words(self.data, self.offsets)
        self.hashes = word_hashes(self.data, self.starts, self.ends)
        self.window, self.block, self.ranges = window, (window + 1) // 2, ranges
        self.doc = np.repeat(np.arange(len(self.ids)), np.diff(self.first))

    def _whole(self, length: int) -> np.ndarray:
        """The words at which ``length`` words of the same document start."""
        at = np.arange(max(len(self.doc) - length + 1, 0))
        return at[self.doc[at] == self.doc[at + length - 1]] if len(at) else at

    def probes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start words of all rolling blocks; their distinct hashes, the one each has, and marks.

        Mark 1: one of them is an aligned block.  Mark 2: there are several here.
        """
        at = self._whole(self.block)
        keys, which, counts = np.unique(window_hashes(self.hashes, self.block)[at], return_inverse=True, return_counts=True)
        marks = (2 * (counts > 1)).astype(np.uint8)
        marks[which[(at - self.first[self.doc[at]]) % self.block == 0]] |= 1
        return at, keys, which, marks

    def passages(self, anchored: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The same for full windows that contain an anchor; here marks are the first document with each."""
        at = self._whole(self.window)
        total = np.concatenate(([0], np.cumsum(anchored)))
        at = at[total[at + self.window - self.block + 1] > total[at]]
        keys, first, which = np.unique(window_hashes(self.hashes, self.window)[at], return_index=True, return_inverse=True)
        return at, keys, which, self.ids[self.doc[at[first]]]

    def anchors(self, answers: dict[int, np.ndarray]) -> np.ndarray:
        """For every word, whether an anchor starts there."""
        at, keys, which, _ = self.probes()
        out = np.zeros(len(self.doc), bool)
        out[at] = self.read(keys, answers)[which]
        return out

    def cuts(self, keys: np.ndarray) -> np.ndarray:
        """Where each hash range starts among sorted hashes."""
        edges = [np.uint64((r << 64) // self.ranges) for r in range(self.ranges)]
        return np.append(np.searchsorted(keys, np.array(edges, np.uint64)), len(keys))

    def ask(self, number: int, group: int, keys: np.ndarray, marks: np.ndarray, kind: type) -> pa.Table:
        cuts = self.cuts(keys)
        used = np.flatnonzero(np.diff(cuts))
        return pa.table(
            {
                "range": pa.array(used, pa.int64()),
                "round": pa.array(np.full(len(used), number, np.int32)),
                "asker": pa.array(np.full(len(used), group, np.int64)),
                "keys": pa.array([keys[cuts[r] : cuts[r + 1]].astype(kind).tobytes() for r in used], pa.binary()),
                "marks": pa.array([marks[cuts[r] : cuts[r + 1]].tobytes() for r in used], pa.binary()),
            }
        )

    def read(self, keys: np.ndarray, answers: dict[int, np.ndarray]) -> np.ndarray:
        """The bit of each hash."""
        cuts = self.cuts(keys)
        parts = [np.unpackbits(np.frombuffer(answers[r], np.uint8), count=cuts[r + 1] - cuts[r]) for r in np.flatnonzero(np.diff(cuts))]
        return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)


def _answers(table: pa.Table, number: int) -> dict[int, bytes]:
    rows = table.filter(pa.compute.equal(table["round"], number))
    return dict(zip(rows["range"].to_pylist(), rows["bits"].to_pylist()))


def _reply(table: pa.Table) -> pa.Table:
    """For one hash range and round, a bit for every hash that each group asked about.

    Round 0: is it an aligned block somewhere, and in several places?
    Round 1: is it in a document before the asking group's first one with it?
    """
    number, keys = table["round"][0].as_py(), [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    kind = np.int64 if number else np.uint8
    marks = np.concatenate([np.frombuffer(m, kind) for m in table["marks"].to_pylist()])
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    if number:
        least = np.full(which.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, which, marks)
        bits = least[which] < marks
    else:
        several = np.bincount(which, 1 + (marks >> 1)) > 1
        bits = (several & (np.bincount(which, marks & 1) > 0))[which]
    ends = np.cumsum([len(k) for k in keys])
    return pa.table(
        {
            "group": table["asker"],
            "round": table["round"],
            "range": table["range"],
            "bits": pa.array([np.packbits(bits[e - len(k) : e]).tobytes() for k, e in zip(keys, ends)], pa.binary()),
        }
    )


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """The documents without passages that occur earlier.

    A word goes when it is in a window of ``window`` words that also starts earlier:
    in a document with a smaller doc_id, or before in the same one.  Windows are
    judged on the whole input.  Returns (doc_id, n_words, n_removed, spans,
    kept_sha256): the removed spans as (first, last) word numbers, and the digest
    of the kept words joined by single spaces.  Null texts have no words.  Rows without
    a doc_id come before all others, and rows that share one go by their texts; other
    columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, ranges = size // GROUP_BYTES + 1, size // (6 * RANGE_HASHES) + 1
    dealt = docs.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups))).repartition("group")

    def probe(key: tuple, table: pa.Table) -> pa.Table:
        group = Group(table, window, ranges)
        _, keys, _, marks = group.probes()
        return group.ask(0, key[0].as_py(), keys, marks, np.uint64)

    def extend(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        group = Group(table, window, ranges)
        _, keys, _, marks = group.passages(group.anchors(_answers(answers, 0)))
        return group.ask(1, key[0].as_py(), keys, marks, np.uint64)

    def finish(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        group = Group(table, window, ranges)
        at, keys, which, _ = group.passages(group.anchors(_answers(answers, 0)))
        # Within the group documents are in order, so all but a hash's first window repeat it.
        repeated = np.ones(len(at), bool)
        repeated[np.unique(which, return_index=True)[1]] = False
        repeated |= group.read(keys, _answers(answers, 1))[which]
        change = np.zeros(len(group.doc) + 1, np.int64)
        np.add.at(change, at[repeated], 1)
        np.add.at(change, at[repeated] + window, -1)
        gone = np.cumsum(change[:-1]) > 0
        digests, spans, data = [], [], group.data.tobytes()
        for doc, (a, b) in enumerate(zip(group.first[:-1], group.first[1:])):
            all_words = data[group.offsets[doc] : group.offsets[doc + 1]].split()
            edges = np.flatnonzero(np.diff(np.concatenate(([0], gone[a:b].view(np.int8), [0])))).tolist()
            spans.append([{"first": x, "last": y - 1} for x, y in zip(edges[::2], edges[1::2])])
            for x, y in zip(edges[-2::-2], edges[::-2]):
                del all_words[x:y]
            digests.append(hashlib.sha256(b" ".join(all_words)).hexdigest())
        total = np.concatenate(([0], np.cumsum(gone)))
        return pa.table(
            {
                "doc_id": pa.array(group.ids),
                "n_words": pa.array(np.diff(group.first)),
                "n_removed": pa.array(total[group.first[1:]] - total[group.first[:-1]]),
                "spans": pa.array(spans, pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
                "kept_sha256": pa.array(digests),
            }
        )

    texts = dealt.groupBy("group")
    anchors = texts.applyInArrow(probe, _ASK).groupBy("range", "round").applyInArrow(_reply, _ANSWER)
    repeats = texts.cogroup(anchors.groupBy("group")).applyInArrow(extend, _ASK).groupBy("range", "round").applyInArrow(_reply, _ANSWER)
    result = "doc_id long, n_words long, n_removed long, spans array<struct<first:int,last:int>>, kept_sha256 string"
    found = texts.cogroup(anchors.union(repeats).groupBy("group")).applyInArrow(finish, result)
    return found.withColumn("doc_id", F.nullif("doc_id", F.lit(_NO_ID)))
