"""Benchmark passages in training text, found with a suffix automaton.

The normalised words of all test items form one generalised suffix automaton.
Each document's words run through it once; after every word the automaton
gives the length of the longest passage ending there that also stands in an
item.  Where that length reaches ``span_words``, the passage is contaminated.
An item with fewer words counts when it occurs whole.

Most words of a document do not occur in any item, so the automaton only sees
runs of known words that are long enough to matter.  Items are taken in
blocks of bounded size, each with an automaton of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.text import pieces, utf8, with_row, with_text, word_hashes, words

#: ASCII bytes other than digits and letters separate words; all other characters belong to them.
OUTSIDE = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
#: Item words per automaton: about 100 MB of task memory.
BLOCK_WORDS = 200_000


class Automaton:
    """Suffix automaton over several word sequences.

    ``length`` is a state's longest passage, ``link`` the state of its longest
    suffix that occurs in more places, ``items`` the items in which it occurs,
    kept for passages of ``least`` words or more.
    """

    def __init__(self, sequences: list[list[int]], least: int):
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        ends: list[set[int]] = [set()]
        for item, sequence in enumerate(sequences):
            last = 0
            for word in sequence:
                last = self._extend(last, word, ends)
                ends[last].add(item)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[state]] >= least:
                ends[self.link[state]] |= ends[state]
        self.items = [tuple(e) for e in ends]

    def _copy(self, state: int, length: int, ends: list[set[int]]) -> int:
        self.next.append(dict(self.next[state]))
        self.length.append(length)
        self.link.append(self.link[state])
        ends.append(set())
        self.link[state] = len(self.next) - 1
        return len(self.next) - 1

    def _redirect(self, state: int, word: int, old: int, new: int) -> None:
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = new
            state = self.link[state]

    def _extend(self, last: int, word: int, ends: list[set[int]]) -> int:
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            split = self._copy(known, self.length[last] + 1, ends)
            self._redirect(last, word, known, split)
            return split
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        ends.append(set())
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            if self.length[target] != self.length[state] + 1:
                split = self._copy(target, self.length[state] + 1, ends)
                self._redirect(state, word, target, split)
                target = split
            self.link[new] = target
        return new

    def matches(self, sequence: list[int]) -> Iterator[tuple[int, int, int]]:
        """(position, length, state) of the longest known passage that ends at each word."""
        state = size = 0
        for at, word in enumerate(sequence):
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                size += 1
            yield at, size, state


def text_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of each normalised word, and each document's first word."""
    data = LOWER[data]
    starts, ends, first = words(data, offsets, OUTSIDE)
    return word_hashes(data, starts, ends), starts, ends, first


class Matcher:
    """The contaminated words of documents, for one block of items."""

    def __init__(self, ids: list, texts: list[str], span_words: int):
        hashes, _, _, first = text_words(*utf8(pa.array(texts, pa.string())))
        self.known = np.unique(hashes)
        codes = np.searchsorted(self.known, hashes).tolist()
        sequences = [codes[a:b] for a, b in zip(first[:-1], first[1:])]
        self.ids, self.span = ids, span_words
        self.automaton = Automaton(sequences, span_words)
        short = {}
        for item, sequence in enumerate(sequences):
            if 0 < len(sequence) < span_words:
                short.setdefault(tuple(sequence), set()).add(item)
        self.short, self.sizes = short, sorted({len(s) for s in short})
        self.least = min([span_words, *self.sizes])

    def spans(self, hashes: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int, set[int]]]:
        """(document, first word, last word + 1, items) of every contaminated passage."""
        if not len(self.known) or not len(hashes):
            return
        codes = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        inside = self.known[codes] == hashes
        edge = np.concatenate(([True], ~inside[1:] | ~inside[:-1], [True]))
        edge[first[:-1][first[:-1] < len(hashes)]] = True
        cuts = np.flatnonzero(edge)
        runs = np.flatnonzero((np.diff(cuts) >= self.least) & inside[cuts[:-1]])
        docs = np.searchsorted(first, cuts[runs], side="right") - 1
        for doc, a, b in zip(docs.tolist(), cuts[runs].tolist(), cuts[runs + 1].tolist()):
            yield from ((doc, a + x, a + y, items) for x, y, items in self._run(codes[a:b].tolist()))

    def _run(self, sequence: list[int]) -> Iterator[tuple[int, int, set[int]]]:
        automaton = self.automaton
        for at, size, state in automaton.matches(sequence):
            if size >= self.span:
                while automaton.length[automaton.link[state]] >= self.span:
                    yield at + 1 - size, at + 1, set(automaton.items[state])
                    state = automaton.link[state]
                    size = automaton.length[state]
                yield at + 1 - size, at + 1, set(automaton.items[state])
            for n in self.sizes:
                if n <= at + 1 and (items := self.short.get(tuple(sequence[at + 1 - n : at + 1]))):
                    yield at + 1 - n, at + 1, items


@lru_cache(maxsize=1)
def _matcher(block: Broadcast, span_words: int) -> Matcher:
    ids, texts = block.value
    return Matcher(ids, texts, span_words)


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """The items in blocks of at most BLOCK_WORDS bytes of words, one block in memory at a time."""
    ids, texts, size = [], [], 0
    for item, text in items.where("text is not null").select("item_id", "text").toLocalIterator():
        if ids and size + len(text) // 2 > BLOCK_WORDS:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text) // 2
    yield ids, texts


def contamination(docs: DataFrame, items: DataFrame, span_words: int = 10) -> DataFrame:
    """Contaminated words of every document.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are
    ignored in ``items``.  Returns (row, n_words, n_hit, items, spans): the document
    with all its columns, the number of words, of contaminated words, the distinct
    ids of the items found, sorted as text, and the contaminated spans as (start,
    end) in characters.  Null or blank texts have no words, and null or blank items
    occur nowhere.
    """
    spark = docs.sparkSession
    blocks = [spark.sparkContext.broadcast(b) for b in _blocks(items)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "row"):
            data, offsets = utf8(batch["row"].field("text"))
            hashes, starts, ends, first = text_words(data, offsets)
            change = np.zeros(len(hashes) + 1, np.int64)
            found: list[set[str]] = [set() for _ in range(batch.num_rows)]
            for block in blocks:
                matcher = _matcher(block, span_words)
                for doc, a, b, numbers in matcher.spans(hashes, first):
                    change[a] += 1
                    change[b] -= 1
                    found[doc].update(str(matcher.ids[i]) for i in numbers)
            hit = np.cumsum(change[:-1]) > 0
            total = np.concatenate(([0], np.cumsum(hit)))
            spans = [[] for _ in found]
            for doc in np.flatnonzero(total[first[1:]] > total[first[:-1]]):
                a, b = first[doc], first[doc + 1]
                step = np.flatnonzero(np.diff(np.concatenate(([0], hit[a:b].view(np.int8), [0]))))
                text = data[offsets[doc] : offsets[doc + 1]]
                chars = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))
                spans[doc] = [
                    {"start": int(chars[starts[a + x] - offsets[doc]]), "end": int(chars[ends[a + y - 1] - offsets[doc]])}
                    for x, y in zip(step[::2], step[1::2])
                ]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"],
                    pa.array(np.diff(first)),
                    pa.array(total[first[1:]] - total[first[:-1]]),
                    pa.array([sorted(f) for f in found], pa.list_(pa.string())),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                ],
                ["row", "n_words", "n_hit", "items", "spans"],
            )

    columns = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"
    return docs.select(F.struct("*").alias("row")).mapInArrow(run, with_row(docs, columns))


def remove(docs: DataFrame, items: DataFrame, span_words: int = 10) -> DataFrame:
    """The documents, with all their columns, without the contaminated passages."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "row"):
            texts = batch["row"].field("text").to_pylist()
            for i, spans in enumerate(batch["spans"].to_pylist()):
                edges = [0, *(e for s in spans for e in (s["start"], s["end"])), None]
                if spans:
                    texts[i] = "".join(texts[i][a:b] for a, b in zip(edges[::2], edges[1::2]))
            yield pa.RecordBatch.from_arrays([with_text(batch["row"], texts)], ["row"])

    found = contamination(docs, items, span_words).select("row", "spans")
    return found.mapInArrow(run, with_row(docs)).select("row.*")
