"""Which tokens of one tokenizer stand for which of another, over a whole corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, a
group of tokens ends, and every token of the one links to every token of the other
in its group.

Documents are worked on in blocks of one task.  A block keeps, for each pair of ids,
a compressed bitmap of the documents that hold it linked: the documents' numbers, or
one bit per document when that is shorter.  Further bitmaps hold the bits of how many
more links a document has of the pair.  Only these postings are shuffled: merged over
all blocks, their bits give the number of documents and of links of every pair, and
these scores return to the blocks, where they are added up for each document.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.text import pieces

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Postings number a block's documents in 16 bits.
BLOCK_DOCS = 1 << 16
BLOCK_BYTES = 4 << 20

_DOC = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
_ROW = f"block long, a int, b int, plane int, dense boolean, n int, docs binary, at int, {_DOC}"
_TYPES = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}
_ARROW = pa.schema([(name, _TYPES[kind]) for name, kind in map(str.split, _ROW.split(", "))])


class Tokenizer(NamedTuple):
    """Ids of a text, and the bytes that each id stands for."""

    encode: Callable[[str], list[int]]
    pieces: list[bytes]


@lru_cache(maxsize=2)
def byte_level(file: bytes) -> Tokenizer:
    """The byte-level BPE tokenizer of a JSON file, given its content, cutting a text after a leading space.

    Special tokens in a text are plain text.
    """
    model = json.loads(file)["model"]
    # A byte is written as the character of its number, or from 256 on if that cannot be seen.
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(seen)))}
    ranks = {bytes(byte[c] for c in entry): i for entry, i in model["vocab"].items() if all(c in byte for c in entry)}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("ids must follow the order of the merges")
    special = {t["id"] for t in json.loads(file)["added_tokens"]}
    ranks = {entry: i for entry, i in ranks.items() if i not in special}
    encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    table = [b""] * (max(ranks.values()) + 1)
    for entry, i in ranks.items():
        table[i] = entry
    return Tokenizer(lambda text: encoding.encode_ordinary(" " + text), table)


@lru_cache(maxsize=2)
def sentence_pieces(file: bytes) -> Tokenizer:
    """The tokenizer of a SentencePiece model, given its content, which adds a leading space itself."""
    model = sentencepiece.SentencePieceProcessor(model_proto=file)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    table = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
    return Tokenizer(model.encode, table)


class Tokens:
    """All tokens of a block's documents by one tokenizer, one after the other."""

    def __init__(self, ids: list[np.ndarray], table: list[bytes]):
        self.counts = np.array([len(i) for i in ids], np.int64)
        self.ids = np.concatenate(ids).astype(np.int64)
        self.ends = np.cumsum(np.array([len(p) for p in table])[self.ids])
        self.doc = np.repeat(np.arange(len(ids)), self.counts)

    def group(self, other: np.ndarray) -> None:
        """Number the groups, which end where a token of the other tokenizer ends too."""
        last = np.zeros(int(other[-1]) + 1 if len(other) else 0, bool)
        last[other] = True
        self.last = last[self.ends]
        self.groups = np.cumsum(self.last) - self.last
        self.sizes = np.bincount(self.groups)
        self.starts = np.cumsum(self.sizes) - self.sizes


@lru_cache(maxsize=1)
def _written_ids(first: int, second: int) -> list[bytes]:
    """Every id with the character after it: one that goes on with its group's tokens, or one that ends them."""
    return [b"%d%c" % (i, end) for n, ends in ((first, b",|"), (second, b",;")) for i in range(n) for end in ends]


def _written(a: Tokens, b: Tokens, ids_a: int, ids_b: int) -> list[str]:
    """Digest of each document's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    table, before = _written_ids(ids_a, ids_b), np.cumsum(b.sizes) - b.sizes
    words = np.empty(len(a.ids) + len(b.ids), np.int64)
    words[np.arange(len(a.ids)) + before[a.groups]] = 2 * a.ids + a.last
    words[np.arange(len(b.ids)) + np.cumsum(a.sizes)[b.groups]] = 2 * (ids_a + b.ids) + b.last
    out, ends = [], np.cumsum(a.counts + b.counts)
    for start, end in zip(ends - a.counts - b.counts, ends):
        text = b"".join(map(table.__getitem__, words[start:end].tolist()))[:-1]
        out.append(hashlib.sha256(text).hexdigest() if text else "")
    return out


def _linked(a: Tokens, b: Tokens, docs: int, ids_b: int) -> tuple[np.ndarray, np.ndarray]:
    """Each linked pair of ids with its document, as (a * ids_b + b) * docs + document, and its number of links."""
    links = a.sizes * b.sizes
    # A few large groups of repeated tokens would have very many links: count their tokens first.
    large = links > 8 * (a.sizes + b.sizes)
    few = np.flatnonzero(~large[a.groups])
    each = b.sizes[a.groups[few]]
    place = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each) + np.repeat(b.starts[a.groups[few]], each)
    keys, counts = np.unique((np.repeat(a.ids[few], each) * ids_b + b.ids[place]) * docs + b.doc[place], return_counts=True)
    more = [(keys, counts)]
    for g in np.flatnonzero(large):
        (x, n), (y, m) = (np.unique(t.ids[t.starts[g] : t.starts[g] + t.sizes[g]], return_counts=True) for t in (a, b))
        more.append((((x[:, None] * ids_b + y) * docs + a.doc[a.starts[g]]).ravel(), np.outer(n, m).ravel()))
    if len(more) > 1:
        keys, place = np.unique(np.concatenate([k for k, _ in more]), return_inverse=True)
        counts = np.zeros(len(keys), np.int64)
        np.add.at(counts, place, np.concatenate([c for _, c in more]))
    return keys, counts


def _postings(keys: np.ndarray, counts: np.ndarray, docs: int, ids_b: int) -> Iterator[dict[str, pa.Array]]:
    """Bitmaps of the documents of every pair: plane 0 has those that hold it, plane i + 1 bit i of their further links."""
    further = counts - 1
    planes = [keys, *(keys[further >> bit & 1 == 1] for bit in range(int(further.max(initial=0)).bit_length()))]
    for plane, held in enumerate(planes):
        pair, doc = held // docs, (held % docs).astype("<u2")
        starts = np.flatnonzero(np.diff(pair, prepend=-1))
        ends = np.append(starts[1:], len(pair))[: len(starts)]
        dense = 16 * (ends - starts) > docs
        bits = [np.packbits(np.bincount(doc[s:e], minlength=docs).astype(bool)).tobytes() for s, e in zip(starts[dense], ends[dense])]
        offsets = np.concatenate(([0], np.cumsum((ends - starts)[~dense]) * 2)).astype(np.int32)
        data = doc[np.repeat(~dense, ends - starts)].tobytes()
        numbers = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        for kind, bitmaps in ((False, numbers), (True, pa.array(bits, pa.binary()))):
            at = starts[dense == kind]
            yield {
                "a": pa.array((pair[at] // ids_b).astype(np.int32)),
                "b": pa.array((pair[at] % ids_b).astype(np.int32)),
                "plane": pa.array(np.full(len(at), plane, np.int32)),
                "dense": pa.array(np.full(len(at), kind)),
                "n": pa.array((ends - starts)[dense == kind].astype(np.int32)),
                "docs": bitmaps,
            }


def _cut(text: str | None, first: Tokenizer, second: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The text's ids by both tokenizers; none if one of them does not keep every byte."""
    none = np.zeros(0, np.int32)
    if not text:
        return none, none
    whole, ids = f" {text}".encode(), [t.encode(text) for t in (first, second)]
    kept = all(b"".join(map(t.pieces.__getitem__, i)) == whole for t, i in zip((first, second), ids))
    return (np.array(ids[0], np.int32), np.array(ids[1], np.int32)) if kept else (none, none)


def _index(docs: DataFrame, byte_bpe: bytes, piece_bpe: bytes) -> DataFrame:
    """A row for each document, and one for each bitmap of the blocks' postings, by block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level(byte_bpe), sentence_pieces(piece_bpe)
        ids_b, block = len(second.pieces), TaskContext.get().partitionId() << 32
        small = (b.slice(i, BLOCK_DOCS) for b in batches for i in range(0, b.num_rows, BLOCK_DOCS))
        for batch in pieces(small, "text", BLOCK_BYTES):
            docs = batch.num_rows
            cut = [_cut(text.as_py(), first, second) for text in batch["text"]]
            a, b = Tokens([x for x, _ in cut], first.pieces), Tokens([x for _, x in cut], second.pieces)
            del cut
            ends = a.ends
            a.group(b.ends)
            b.group(ends)
            keys, counts = _linked(a, b, docs, ids_b)
            links = np.zeros(docs, np.int64)
            np.add.at(links, keys % docs, counts)
            found = {
                "at": pa.array(np.arange(docs, dtype=np.int32)),
                "doc_id": batch["doc_id"],
                "n_a": pa.array(a.counts),
                "n_b": pa.array(b.counts),
                "n_groups": pa.array(np.bincount(a.doc[a.last], minlength=docs)),
                "n_links": pa.array(links),
                "groups_sha256": pa.array(_written(a, b, len(first.pieces), ids_b)),
            }
            for columns in (found, *_postings(keys, counts, docs, ids_b)):
                rows = len(next(iter(columns.values())))
                columns["block"] = pa.array(np.full(rows, block))
                yield pa.RecordBatch.from_arrays([columns[f.name] if f.name in columns else pa.nulls(rows, f.type) for f in _ARROW], schema=_ARROW)
            block += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _ROW)


def _scored(docs: pa.Table, postings: pa.Table) -> pa.Table:
    """Each document of one block with what its links' pairs scored."""
    order = np.argsort(docs["at"].to_numpy())
    best, total = np.zeros((2, len(order)), np.int64)
    weight = np.where(postings["plane"].to_numpy() > 0, 1 << np.maximum(postings["plane"].to_numpy() - 1, 0).astype(np.int64), 1)
    count, top, n = weight * postings["count"].to_numpy(), weight * postings["top"].to_numpy(), postings["n"].to_numpy()
    dense = postings["dense"].to_numpy().astype(bool)
    for row in np.flatnonzero(dense):
        held = np.unpackbits(np.frombuffer(postings["docs"][row].as_py(), np.uint8), count=len(order)).astype(bool)
        best[held] += top[row]
        total[held] += count[row]
    at = np.frombuffer(b"".join(postings["docs"].filter(pa.array(~dense)).to_pylist()), "<u2")
    np.add.at(best, at, np.repeat(top[~dense], n[~dense]))
    np.add.at(total, at, np.repeat(count[~dense], n[~dense]))
    found = docs.take(pa.array(order)).drop_columns(["block", "at"])
    return found.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))


def align(docs: DataFrame, byte_bpe: bytes, piece_bpe: bytes) -> tuple[DataFrame, DataFrame]:
    """How two tokenizers cut each document, and how their ids correspond over all documents.

    ``byte_bpe`` and ``piece_bpe`` are the contents of a byte-level BPE file (ids a) and of
    a SentencePiece model (ids b).  The first result has one row per document: doc_id, its
    tokens n_a and n_b, n_groups, n_links, the digest of the groups, n_best (links to the id
    that most documents link with the same a, ties included) and count_sum (the number of
    documents that link the same pair, added up over links).  The second has one row per
    linked pair: a, b, n_docs and n_links.

    Null and empty texts, and those of which a tokenizer changes a byte, have no tokens:
    all zeros and an empty digest.  Repeated and null doc_ids count as documents of their
    own; other columns are ignored.
    """
    index = _index(docs, byte_bpe, piece_bpe).checkpoint()
    postings = index.where("a is not null").select("block", "a", "b", "plane", "dense", "n", "docs")
    links = F.when(F.col("plane") == 0, F.col("n")).otherwise(F.expr("shiftleft(cast(n as long), plane - 1)"))
    pairs = postings.groupBy("a", "b").agg(F.sum(F.when(F.col("plane") == 0, F.col("n"))).alias("n_docs"), F.sum(links).alias("n_links"))
    most = pairs.groupBy("a").agg(F.max("n_docs").alias("most"))
    scores = pairs.join(most, "a").select("a", "b", F.col("n_docs").alias("count"), (F.col("n_docs") == F.col("most")).cast("long").alias("top"))
    scored = postings.join(scores, ["a", "b"]).drop("a", "b").withColumnRenamed("block", "holder")
    found = index.where("a is null").select("block", "at", *_ARROW.names[8:])
    return found.groupBy("block").cogroup(scored.groupBy("holder")).applyInArrow(_scored, f"{_DOC}, n_best long, count_sum long"), pairs
