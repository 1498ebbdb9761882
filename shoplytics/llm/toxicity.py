"""Toxic text, told by which of two dictionaries compresses it better.

Two zstandard dictionaries are trained on labelled texts.  Both hold the
frequent words of all texts; one also holds the word beginnings that mark toxic
texts, the other those that mark ordinary ones.  Word beginnings weigh by how
often they occur, so one that ordinary texts use now and then still marks the
toxic texts that are full of it.  A text is cut into windows of a few words, and
each window is compressed with both.  The numbers of windows that come out
shorter with the toxic dictionary, by several margins, and their shares of the
text are calibrated into a probability by logistic regression on labelled texts
that the dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.text import pieces, with_row

WINDOW_WORDS = 8
#: Bytes that a window must save to count, for each feature.
MARGINS = (1, 2, 3)
SETTINGS = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_GREEDY, min_match=5, window_log=17, hash_log=14, chain_log=14, search_log=4, target_length=16,
    write_content_size=False, write_checksum=False, write_dict_id=False,
)


@dataclass(frozen=True)
class Model:
    """Dictionary contents, and the weights of the constant, the margins' counts and shares, and the length."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.toxic, self.ordinary):
            dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(compression_params=SETTINGS)
            out.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=SETTINGS))
        return out


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def _fragments(text: str) -> Counter[bytes]:
    """How often whole words and word beginnings occur, with the spaces around them."""
    return Counter(f for w in _words(text) for f in (*(b" " + w[:n] for n in range(4, min(len(w), 7) + 1)), b" " + w + b" "))


def _markers(
    own: list[Counter[bytes]], others: list[Counter[bytes]], share: float = 0.05, odds: int = 20, text_odds: int = 4, cover: int = 8
) -> list[bytes]:
    """Fragments that occur ``odds`` times as often in one kind of text as in the other.

    They must also be in ``text_odds`` times as large a share of the texts, so
    that a single text full of one word does not make it a marker.
    Greedy cover: always take the fragment found in most texts, until each text
    holds ``cover`` of them or the next one is in under ``share`` of the texts.
    """
    mine, theirs = Counter(f for s in own for f in s), Counter(f for s in others for f in s)
    least = share * len(own)
    good = {f for f, n in mine.items() if n >= least and n * len(others) > text_odds * (theirs[f] + 1) * len(own)}
    often, elsewhere = (Counter({f: sum(s[f] for s in texts) for f in good}) for texts in (own, others))
    good = {f for f in good if often[f] * len(others) > odds * (elsewhere[f] + 1) * len(own)}
    texts, found = [[cover, good & s.keys()] for s in own], []
    while True:
        counts = Counter(f for left, s in texts if left for f in s)
        best = max(counts.items(), key=lambda x: (x[1], len(x[0]), x[0]), default=(b"", 0))
        if best[1] < max(least, 1):
            return found
        found.append(best[0])
        for text in texts:
            if best[0] in text[1]:
                text[0] -= 1
                text[1] = {f for f in text[1] if not f.startswith(best[0]) and not best[0].startswith(f)}


def _features(text: str | None, toxic: zstandard.ZstdCompressor, ordinary: zstandard.ZstdCompressor) -> list[float]:
    words = _words(text)
    saved = Counter()
    for at in range(0, len(words), WINDOW_WORDS):
        window = b" " + b" ".join(words[at : at + WINDOW_WORDS]) + b" "
        saved[len(ordinary.compress(window)) - len(toxic.compress(window))] += 1
    counts = [sum(n for by, n in saved.items() if by >= margin) for margin in MARGINS]
    return [1.0, *np.log1p(counts), *(10 * n / max(len(words), 20) for n in counts), np.log1p(len(words))]


def _regression(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> np.ndarray:
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (y - p) - ridge * weights)
    return weights


def fit(toxic: list[str], ordinary: list[str]) -> Model:
    """A model from texts of both kinds; two thirds make the dictionaries, the rest calibrate.

    With fewer than three texts of a kind, every text gets the same probability.
    """
    if min(len(toxic), len(ordinary)) < 3:
        odds = (len(toxic) + 0.5) / (len(ordinary) + 1.0)
        return Model(b"-" * 8, b"-" * 8, (float(np.log(odds)), *(0.0 for _ in 2 * MARGINS), 0.0))
    seen = [[t for i, t in enumerate(texts) if i % 3] for texts in (toxic, ordinary)]
    bad, good = ([_fragments(t) for t in texts] for texts in seen)
    marks = [_markers(bad, good), _markers(good, bad)]
    common = Counter(w for texts in seen for t in texts for w in set(_words(t))).most_common(1500)
    shared = b" ".join(w for w, _ in reversed(common))
    for mark in marks[0] + marks[1]:
        shared = shared.replace(mark, b" ")
    model = Model(b"".join(marks[0]) + b" " + shared, b"".join(marks[1]) + b" " + shared, ())
    pair = model.compressors()
    x = np.array([_features(t, *pair) for texts in (toxic, ordinary) for t in texts[::3]])
    y = np.repeat([1.0, 0.0], [len(toxic[::3]), len(ordinary[::3])])
    return replace(model, weights=tuple(_regression(x, y).tolist()))


def train(docs: DataFrame, labels: DataFrame, most_toxic: int = 1000, most_ordinary: int = 3000) -> Model:
    """Fit on a bounded sample of labelled documents, picked by a hash of doc_id.

    ``labels`` needs doc_id and toxic (0 or 1; other rows are left out).
    """
    texts = []
    for kind, most in ((1, most_toxic), (0, most_ordinary)):
        ids = labels.where(F.col("toxic") == kind).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").where("text is not null")
        texts.append([t for _, t in sorted(map(tuple, rows.collect()))])
    return fit(*texts)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """(row, score): each document with all its columns, and the probability that it is toxic.

    A null text counts as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, weights = model.compressors(), np.array(model.weights)
        for batch in pieces(batches, "row"):
            x = np.array([_features(t, *pair) for t in batch["row"].field("text").to_pylist()])
            found = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(found)], ["row", "score"])

    return docs.select(F.struct("*").alias("row")).mapInArrow(run, with_row(docs, "score double"))
