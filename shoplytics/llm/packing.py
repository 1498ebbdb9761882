"""Training sequences filled with documents by constrained best fit.

Documents are cut into pieces of at most ``capacity`` words, each followed by an
end mark, and the pieces are put into sequences, longest first.  A piece goes
where the least room is left after it, unless a document of the same
near-duplicate cluster, or ``per_source`` pieces of the same source, are there
already; then the search moves to the next roomier sequence.  Each open sequence
carries its sources and clusters as bitmaps, so one test settles a conflict.

Documents are dealt to packing groups by a hash of doc_id, so sources are
spread evenly however common one is.  Groups hold a bounded number of
documents and are packed independently; each wastes at most a few sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.text import pieces, utf8, word_hashes, words

#: Documents per packing group, on average.
GROUP = 5_000


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int, per_source: int) -> list[int]:
    """The sequence number of each piece; pieces must come longest first.

    ``sources`` and ``clusters`` are small numbers, used as bit positions.
    """
    open_bins: list[tuple[int, int]] = []  # (room, sequence), by room
    held_sources: list[list[int]] = []  # one bitmap for each piece of a source that fits
    held_clusters: list[int] = []
    out = []
    for size, source, cluster in zip(sizes, sources, clusters):
        source, cluster = 1 << source, 1 << cluster
        at = bisect_left(open_bins, (size, -1))
        while at < len(open_bins):
            room, number = open_bins[at]
            if not held_clusters[number] & cluster:
                level = next((i for i, held in enumerate(held_sources[number]) if not held & source), None)
                if level is not None:
                    break
            at += 1
        if at == len(open_bins):
            room, number, level = capacity, len(held_clusters), 0
            held_sources.append([0] * per_source)
            held_clusters.append(0)
        else:
            del open_bins[at]
        held_sources[number][level] |= source
        held_clusters[number] |= cluster
        if room > size:
            insort(open_bins, (room - size, number))
        out.append(number)
    return out


def _sizes(docs: DataFrame) -> DataFrame:
    """(doc_id, source, cluster, n_words): the cluster is a hash of the text's words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            data, offsets = utf8(batch["text"])
            starts, ends, first = words(data, offsets)
            hashes = np.concatenate((word_hashes(data, starts, ends), [np.uint64(0)]))
            place = (np.arange(len(hashes)) - np.repeat(first, np.diff(np.append(first, len(hashes)))) if len(starts) else np.zeros(1, np.int64)).astype(np.uint64)
            total = np.concatenate(([np.uint64(0)], np.cumsum(hashes * (2 * place + np.uint64(1)), dtype=np.uint64)))
            cluster = total[first[1:]] - total[first[:-1]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["source"], pa.array(cluster.view(np.int64)), pa.array(np.diff(first))],
                ["doc_id", "source", "cluster", "n_words"],
            )

    kept = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), "text")
    return kept.mapInArrow(run, "doc_id long, source string, cluster long, n_words long")


def pack(docs: DataFrame, capacity: int = 4096, per_source: int = 4, cluster: str | None = None, clusters: DataFrame | None = None) -> DataFrame:
    """Sequences of at most ``capacity`` words, end marks included.

    ``docs`` needs doc_id, source and text.  ``cluster`` names a column of type
    long with each document's near-duplicate group.  It is a column of ``docs``, or
    of ``clusters``, a table with doc_id that spares joining the texts.  Without a
    group, or without a doc_id, documents with the same words form a cluster.  Returns one row per sequence: (pack_group,
    pack, n_tokens, pieces), where each piece is (doc_id, start, n_words) with
    the number of its first word.  Every word of every document is in exactly
    one piece; a document without words is a piece of no words, so that no row is
    lost.  A null source is a source of its own.
    """
    sized = _sizes(docs)
    if cluster:
        named = (docs if clusters is None else clusters).where("doc_id is not null")
        given = named.groupBy(F.col("doc_id").cast("long").alias("of")).agg(F.min(F.col(cluster).cast("long")).alias("given"))
        sized = sized.join(given, F.col("doc_id") == F.col("of"), "left").select("doc_id", "source", F.coalesce("given", "cluster").alias("cluster"), "n_words")
    sized = sized.checkpoint()
    groups = sized.count() // GROUP + 1

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        length = table["n_words"].to_numpy()
        room = capacity - 1
        count = np.maximum(1, -(-length // room))
        doc = np.repeat(np.arange(len(length)), count)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * room
        size = np.minimum(length[doc] - start, room)
        ids = table["doc_id"].fill_null(-1).to_numpy()
        order = np.lexsort((start, ids[doc], -size))
        codes = [
            np.unique(table["source"].fill_null("\0").to_numpy().astype(str), return_inverse=True)[1],
            np.unique(table["cluster"].to_numpy(), return_inverse=True)[1],
        ]
        # Pieces of one long document share its cluster and so never share a sequence.
        chosen = np.array(best_fit((size[order] + 1).tolist(), *(c[doc[order]].tolist() for c in codes), capacity, per_source), np.int64)
        by = np.argsort(chosen, kind="stable")
        order, chosen = order[by], chosen[by]
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        items = pa.StructArray.from_arrays(
            [table["doc_id"].combine_chunks().take(pa.array(doc[order])), pa.array(start[order]), pa.array(size[order])], ["doc_id", "start", "n_words"]
        )
        return pa.table(
            {
                "pack_group": pa.array(np.full(len(first), table["pack_group"][0].as_py(), np.int64)),
                "pack": pa.array(chosen[first]),
                "n_tokens": pa.array(np.add.reduceat(size[order] + 1, first)),
                "pieces": pa.ListArray.from_arrays(pa.array(np.append(first, len(order)).astype(np.int32)), items),
            }
        )

    dealt = sized.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(groups)))
    schema = "pack_group long, pack long, n_tokens long, pieces array<struct<doc_id:long,start:long,n_words:long>>"
    return dealt.groupBy("pack_group").applyInArrow(run, schema)
