"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

A document's fingerprint holds one bit per position of its shingles' 64-bit
hashes: 1 where most shingles have a 1.  Documents link when their
fingerprints differ in at most ``max_distance`` bits, and linked documents
form one group.

Finding the links.  The 64 bits are cut into parts, with correlated bits kept
together so that the parts are as independent as the data allow.  If two
fingerprints differ in at most ``d`` bits and each of ``m`` parts has a
threshold, with the thresholds adding up to ``d - m + 1``, then at least one
part differs by no more than its threshold.  Each fingerprint chooses its own
thresholds by dynamic programming on the number of candidates that each would
bring, estimated from histograms; -1 skips a part.  It then looks up the
values within each threshold and the candidates are verified bit by bit.

A large group of near copies fills a few buckets with fingerprints that all
link to each other.  Buckets above ``bucket_limit`` are therefore not paired:
each fingerprint there is filed under itself and its 64 neighbours at one bit.
Two fingerprints at two bits or fewer share such a point, all that share one
are within two bits of each other, and no point holds more than 65 of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shoplytics.llm.graph import components
from shoplytics.llm.text import pieces

SEED = 42
#: Shingles hashed at a time, which bounds the memory of a very long document.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit fingerprint of a text; 0 when it has no words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    ends = ends[size - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        shingles = map(joined.__getitem__, map(slice, starts[at : at + BLOCK], ends[at : at + BLOCK]))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = np.array([fingerprint(t, shingle_words) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _bits(batch: pa.RecordBatch) -> np.ndarray:
    values = batch["fingerprint"].to_numpy().astype("<i8")
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _bit_groups(prints: DataFrame, parts: int) -> list[np.ndarray]:
    """Bits dealt into parts of about equal size, each around its most correlated bits."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((65, 64))
        for batch in batches:
            bits = _bits(batch).astype(np.float32)
            total[:64] += bits.T @ bits
            total[64] += len(bits)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(65 * 64)), pa.array(total.ravel())], ["cell", "n"])

    rows = prints.mapInArrow(products, "cell long, n double").groupBy("cell").agg(F.sum("n")).collect()
    total = np.zeros(65 * 64)
    for cell, n in rows:
        total[cell] = n
    total = total.reshape(65, 64)
    mean = total[:64] / max(total[64, 0], 1)
    p = np.diag(mean)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    close = np.abs((mean - np.outer(p, p)) / np.outer(spread, spread))
    free, groups = list(range(64)), []
    for k in range(parts, 0, -1):
        size = -(-len(free) // k)
        group = [max(free, key=lambda b: close[b, free].sum())]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: close[b, group].sum()))
            free.remove(group[-1])
        groups.append(np.array(sorted(group)))
    return groups


def _block_histograms(prints: DataFrame, groups: list[np.ndarray]) -> list[list[tuple[np.ndarray, np.ndarray]]]:
    """For each part, its blocks of up to 8 bits with the count of every block value."""
    blocks = [[g[i : i + 8] for i in range(0, len(g), 8)] for g in groups]
    flat = [b for part in blocks for b in part]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(flat), 256), np.int64)
        for batch in batches:
            bits = _bits(batch)
            for i, b in enumerate(flat):
                total[i] += np.bincount(bits[:, b] @ (1 << np.arange(len(b))), minlength=256)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "n"])

    total = np.zeros(len(flat) * 256)
    for cell, n in prints.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        total[cell] = n
    counts = iter(total.reshape(-1, 256))
    return [[(b, next(counts)) for b in part] for part in blocks]


def allocate(costs: np.ndarray, total: int) -> np.ndarray:
    """Thresholds of least summed cost per row, from -1 up, that add up to ``total``.

    ``costs[row, part, t + 1]`` is the cost of threshold ``t`` in a part.
    """
    rows, parts, levels = costs.shape
    goal = total + parts
    best = np.full((rows, goal + 1), np.inf)
    best[:, 0] = 0
    picks = []
    for part in range(parts):
        options = np.full((levels, rows, goal + 1), np.inf)
        for t in range(min(levels, goal + 1)):
            options[t, :, t:] = best[:, : goal + 1 - t] + costs[:, part, t, None]
        picks.append(options.argmin(axis=0))
        best = options.min(axis=0)
    left, out = np.full(rows, goal), np.zeros((rows, parts), np.int64)
    for part in range(parts - 1, -1, -1):
        out[:, part] = picks[part][np.arange(rows), left]
        left = left - out[:, part]
    return out - 1


def _lookups(prints: DataFrame, groups: list[np.ndarray], blocks: list, max_distance: int) -> DataFrame:
    """(part, value, fingerprint, rep) for every bucket that a fingerprint must look into."""
    masks = [int(sum(1 << int(b) for b in g)) for g in groups]
    ones = np.array([bin(i).count("1") for i in range(256)])
    away = ones[np.arange(256)[:, None] ^ np.arange(256)]
    near = [[(b, np.stack([(away == d) @ n for d in range(max_distance + 1)], 1), n.sum()) for b, n in part] for part in blocks]
    flips = []
    for g in groups:
        by_distance = [[0]]
        for _ in range(max_distance):
            by_distance.append(sorted({f ^ (1 << int(b)) for f in by_distance[-1] for b in g} - {f for x in by_distance for f in x}))
        flips.append([np.array(f, np.uint64) for f in by_distance])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _bits(batch)
            costs = np.zeros((len(bits), len(groups), max_distance + 2))
            for i, part in enumerate(near):
                share = np.zeros((len(bits), max_distance + 1))
                share[:, 0] = 1
                for b, counts, n in part:
                    here = counts[bits[:, b] @ (1 << np.arange(len(b)))] / max(n, 1)
                    share = np.stack([sum(share[:, j] * here[:, d - j] for j in range(d + 1)) for d in range(max_distance + 1)], 1)
                size = np.cumsum([len(f) for f in flips[i]])
                costs[:, i, 1:] = np.cumsum(share, axis=1) * part[0][2] + size
            chosen = allocate(costs, max_distance - len(groups) + 1)
            values, reps = batch["fingerprint"].to_numpy().view(np.uint64), batch["rep"].to_numpy()
            for i, mask in enumerate(masks):
                for d in range(max_distance + 1):
                    rows = np.flatnonzero(chosen[:, i] >= d)
                    for flip in flips[i][d] if len(rows) else ():
                        keys = (values[rows] & np.uint64(mask)) ^ flip
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), i, np.int32)), pa.array(keys.view(np.int64)), pa.array(values[rows].view(np.int64)), pa.array(reps[rows])],
                            ["part", "value", "fingerprint", "rep"],
                        )

    return prints.mapInArrow(run, "part int, value long, fingerprint long, rep long")


def links(prints: DataFrame, max_distance: int = 2, bucket_limit: int = 64) -> DataFrame:
    """Links (u, v) that join all distinct fingerprints within ``max_distance`` bits.

    ``prints`` holds (fingerprint, rep), each fingerprint once.  Every pair within
    the distance is connected, though not always by a link of its own.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance is 0, 1 or 2")
    total = prints.count()
    # Two wide parts need more lookups, and pay off once three narrow ones bring more candidates.
    parts = min(max_distance + 1, 3 if 3 * total / 2**21 < 34 else 2)
    groups = _bit_groups(prints, parts)
    lookups = _lookups(prints, groups, _block_histograms(prints, groups), max_distance)
    masks = F.array(*(F.lit(int(np.uint64(sum(1 << int(b) for b in g)).astype(np.int64))) for g in groups))
    index = prints.select(F.posexplode(masks).alias("part", "mask"), "fingerprint", "rep").select(
        "part", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("value"), "fingerprint", "rep"
    )
    crowded = index.groupBy("part", "value").count().where(F.col("count") > bucket_limit).select("part", "value").checkpoint()
    others = index.select("part", "value", F.col("fingerprint").alias("other"), F.col("rep").alias("other_rep"))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    pairs = (
        lookups.join(crowded, ["part", "value"], "left_anti")
        .join(others, ["part", "value"])
        .where((F.col("fingerprint") != F.col("other")) & (apart <= max_distance))
        .select(F.col("rep").alias("u"), F.col("other_rep").alias("v"))
    )
    dense = lookups.union(index).join(crowded, ["part", "value"], "left_semi").select("fingerprint", "rep").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.expr(f"shiftleft(1L, {i})") for i in range(64 if max_distance else 0)))
    around = dense.select(F.explode(flips).alias("flip"), "fingerprint", "rep").select(
        F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"), "rep"
    )
    if max_distance < 2:
        # Two neighbours of a point may be two bits apart, so only the point's own fingerprint links to them.
        centres = dense.select(F.col("fingerprint").alias("point"), F.col("rep").alias("v"))
        return pairs.union(around.join(centres, "point").select(F.col("rep").alias("u"), "v")).where("u <> v")
    shared = around.groupBy("point").agg(F.collect_list("rep").alias("reps")).where(F.size("reps") > 1)
    return pairs.union(shared.select(F.explode("reps").alias("u"), F.array_min("reps").alias("v"))).where("u <> v")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest doc_id that can be reached over links, the
    document itself included.  ``docs`` needs doc_id and text; other columns are
    ignored.  A null or blank text has fingerprint 0 and links like any other.
    Rows without a doc_id are returned, and join a group without naming it.
    """
    found = fingerprints(docs, shingle_words).checkpoint()
    prints = found.groupBy("fingerprint").agg(F.min("doc_id").alias("rep")).where("rep is not null").checkpoint()
    groups = components(links(prints, max_distance))
    named = prints.join(groups, prints.rep == groups.node, "left").select("fingerprint", F.coalesce("component", "rep").alias("component_id"))
    return found.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
