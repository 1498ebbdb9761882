"""Personal data found by fixed patterns and by a trained character tagger.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their usual forms.  The tagger, a bidirectional LSTM over characters
with a conditional random field (CRF) on top, is trained on labelled spans and
adds what the patterns miss, such as other separators.

Every span of these kinds holds a digit or an @ sign, so the tagger reads the
text around those only, in overlapping windows of fixed length.  Where windows
overlap, each character takes its scores from the window in which it stands
furthest from an edge, and one CRF path is decoded over the whole stretch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.text import pieces

KINDS = ("email", "ip", "card", "phone")
#: Outside, then the first and the following characters of each kind.
TAGS = 1 + 2 * len(KINDS)
WINDOW, OVERLAP, MARGIN = 96, 32, 24
_HIDDEN = 16

_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_CUE = re.compile(r"[0-9@]")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def patterns(text: str | None) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the fixed patterns, by start; leftmost, none overlapping within a kind."""
    text, found, free = text or "", [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, 0, domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0]) if len(m[0]) <= 40 else ""
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def stretches(text: str) -> list[tuple[int, int]]:
    """The parts of a text within MARGIN characters of a digit or an @ sign."""
    out: list[list[int]] = []
    for m in _CUE.finditer(text):
        if out and m.start() - MARGIN <= out[-1][1]:
            out[-1][1] = m.end() + MARGIN
        else:
            out.append([max(0, m.start() - MARGIN), m.end() + MARGIN])
    return [(a, min(b, len(text))) for a, b in out]


def _codes(text: str) -> np.ndarray:
    """ASCII characters by number; all others share one."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.minimum(points, 127).astype(np.int64)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Weights of both LSTM directions, the output layer and the CRF transitions."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.p = {
            **{f"x{d}": draw(128, 4 * _HIDDEN, scale=0.3) for d in "fb"},
            **{f"h{d}": draw(_HIDDEN, 4 * _HIDDEN, scale=0.2) for d in "fb"},
            "out": draw(2 * _HIDDEN, TAGS, scale=0.2),
            "bias": np.zeros(TAGS, np.float32),
            "move": np.zeros((TAGS, TAGS), np.float32),
        }

    def _lstm(self, codes: np.ndarray, direction: str) -> tuple[np.ndarray, list]:
        """Hidden states (time, row, unit), and what the gradient needs."""
        n, steps = codes.shape
        h = c = np.zeros((n, _HIDDEN), np.float32)
        states, memory = np.zeros((steps, n, _HIDDEN), np.float32), []
        for t in range(steps) if direction == "f" else range(steps - 1, -1, -1):
            z = self.p[f"x{direction}"][codes[:, t]] + h @ self.p[f"h{direction}"]
            gates = 1 / (1 + np.exp(-z[:, : 3 * _HIDDEN]))
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * _HIDDEN :])
            before, last = c, h
            c = f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            states[t] = h
            memory.append((t, i, f, o, g, before, squashed, last))
        return states, memory

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Tag scores (row, time, tag) of equally long windows."""
        both = np.concatenate([self._lstm(codes, d)[0] for d in "fb"], axis=2)
        return (both @ self.p["out"] + self.p["bias"]).transpose(1, 0, 2)

    def gradient(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean negative log-likelihood of the tag sequences."""
        (hf, mf), (hb, mb) = self._lstm(codes, "f"), self._lstm(codes, "b")
        both = np.concatenate([hf, hb], axis=2)
        score, move = both @ self.p["out"] + self.p["bias"], self.p["move"]
        steps, n, _ = score.shape
        ahead, back = np.zeros_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, steps):
            ahead[t] = score[t] + _logsumexp(ahead[t - 1][:, :, None] + move, 1)
        for t in range(steps - 2, -1, -1):
            back[t] = _logsumexp(move + (score[t + 1] + back[t + 1])[:, None, :], 2)
        total = _logsumexp(ahead[-1], 1)
        rows, d_score = np.arange(n), np.exp(ahead + back - total[:, None])
        d_move = np.zeros_like(move)
        for t in range(steps):
            d_score[t, rows, tags[:, t]] -= 1
            if t:
                pair = ahead[t - 1][:, :, None] + move + (score[t] + back[t])[:, None, :] - total[:, None, None]
                d_move += np.exp(pair).sum(axis=0)
                np.subtract.at(d_move, (tags[:, t - 1], tags[:, t]), 1)
        out = {"out": np.einsum("tnh,tnk->hk", both, d_score), "bias": d_score.sum(axis=(0, 1)), "move": d_move}
        d_both = d_score @ self.p["out"].T
        for d, memory, part in (("f", mf, d_both[..., :_HIDDEN]), ("b", mb, d_both[..., _HIDDEN:])):
            dx, dh = np.zeros_like(self.p[f"x{d}"]), np.zeros_like(self.p[f"h{d}"])
            next_h = next_c = np.zeros((n, _HIDDEN), np.float32)
            for t, i, f, o, g, before, squashed, last in reversed(memory):
                h = part[t] + next_h
                c = next_c + h * o * (1 - squashed**2)
                z = np.concatenate([c * g * i * (1 - i), c * before * f * (1 - f), h * squashed * o * (1 - o), c * i * (1 - g**2)], axis=1)
                np.add.at(dx, codes[:, t], z)
                dh += last.T @ z
                next_h, next_c = z @ self.p[f"h{d}"].T, c * f
            out |= {f"x{d}": dx, f"h{d}": dh}
        return {k: v / n for k, v in out.items()}

    def fit(self, codes: np.ndarray, tags: np.ndarray, epochs: int = 12, rows: int = 64, rate: float = 0.01) -> Tagger:
        """Adam over shuffled batches of windows."""
        rng, step = np.random.default_rng(0), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for _ in range(epochs):
            order = rng.permutation(len(codes))
            for at in range(0, len(order), rows):
                step += 1
                for k, g in self.gradient(codes[order[at : at + rows]], tags[order[at : at + rows]]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    self.p[k] = (self.p[k] - rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return self

    def decode(self, score: np.ndarray) -> list[tuple[int, int, int]]:
        """(start, kind, end) on the best path through the scores (time, tag) of a stretch."""
        best, back = score[0], []
        for row in score[1:]:
            options = best[:, None] + self.p["move"]
            back.append(options.argmax(axis=0))
            best = options.max(axis=0) + row
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        path.reverse()
        spans: list[list[int]] = []
        for at, tag in enumerate(path):
            if tag % 2 == 1:
                spans.append([at, tag // 2, at + 1])
            elif tag and spans and spans[-1][2] == at and spans[-1][1] == tag // 2 - 1:
                spans[-1][2] = at + 1
        return [tuple(s) for s in spans]

    def find(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """The spans of each text."""
        where = [(i, a, b) for i, text in enumerate(texts) for a, b in stretches(text)]
        windows, codes = [], []
        for number, (i, a, b) in enumerate(where):
            points = np.append(_codes(texts[i][a:b]), np.zeros(WINDOW, np.int64))
            for at in range(0, max(b - a - OVERLAP, 1), WINDOW - OVERLAP):
                windows.append((number, at))
                codes.append(points[at : at + WINDOW])
        out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        merged: np.ndarray | None = None
        for first in range(0, len(codes), 1024):
            scores = self.scores(np.array(codes[first : first + 1024]))
            for (number, at), score in zip(windows[first : first + 1024], scores):
                i, a, b = where[number]
                if at == 0:
                    merged = np.empty((b - a, TAGS), np.float32)
                skip = OVERLAP // 2 if at else 0
                part = score[skip : b - a - at]
                merged[at + skip : at + skip + len(part)] = part
                if at + WINDOW >= b - a:
                    out[i] += [(a + x, kind, a + y) for x, kind, y in self.decode(merged)]
        return out


def examples(texts: list[str], spans: list[list[tuple[int, int, int]]]) -> tuple[np.ndarray, np.ndarray]:
    """Training windows around digits and @ signs, with the tag of every character."""
    codes, tags = [], []
    for text, labelled in zip(texts, spans):
        points = np.append(_codes(text), np.zeros(WINDOW, np.int64))
        marks = np.zeros(len(points), np.int64)
        for start, kind, end in labelled:
            marks[start:end] = 2 * kind + 2
            marks[start] = 2 * kind + 1
        for a, b in stretches(text):
            for at in range(a, b, WINDOW - OVERLAP):
                codes.append(points[at : at + WINDOW])
                tags.append(marks[at : at + WINDOW])
    return np.array(codes).reshape(-1, WINDOW), np.array(tags).reshape(-1, WINDOW)


#: Ways to write the same datum that the fixed patterns do not know: (what to replace, by what).
_OTHER_FORMS = (
    ((r"@", " @ "), (r"@", "@ ")),
    ((r"\.", "-"), (r"\.", " . ")),
    ((r"[ -]?([0-9]{4})(?=[0-9])", r"\1."), (r"[ -]?([0-9]{4})(?=[0-9])", r"\1/")),
    ((r"^\+", ""), (r"^\+[0-9]{1,2}[ .-]?", ""), (r"^\+", "00")),
)


def rewritten(text: str, spans: list[tuple[int, int, int]], choice: int) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with every span in another form, and where the spans are then.

    A span that overlaps one before it is left as it is and not listed.
    """
    parts, moved, size, done = [], [], 0, 0
    for start, kind, end in spans:
        if start < done:
            continue
        datum = text[start:end]
        if kind == 2:
            datum = re.sub("[ -]", "", datum)
        new = re.sub(*_OTHER_FORMS[kind][choice % len(_OTHER_FORMS[kind])], datum)
        parts += [text[done:start], new]
        size += start - done
        moved.append((size, kind, size + len(new)))
        size, done = size + len(new), end
    return "".join([*parts, text[done:]]), moved


def _sample(docs: DataFrame, holds: Column, most: int) -> list[str]:
    """Short stretches of up to ``most`` documents, at most four for each on average, picked by hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [t[x : x + 4 * WINDOW] for t in batch["text"].to_pylist() for a, b in stretches(t) for x in range(a, b, 4 * WINDOW)]
            yield pa.RecordBatch.from_arrays([pa.array(near, pa.string())], ["near"])

    order = F.xxhash64("doc_id"), F.xxhash64("text")
    chosen = docs.where(holds).select(*(h.alias(f"h{i}") for i, h in enumerate(order))).orderBy("h0", "h1").limit(most).distinct()
    hashed = docs.where(holds).select("text", *(h.alias(f"h{i}") for i, h in enumerate(order)))
    near = hashed.join(F.broadcast(chosen), ["h0", "h1"]).select("text").mapInArrow(cut, "near string")
    return [t for (t,) in near.orderBy(F.xxhash64("near"), "near").limit(4 * most).collect()]


def train(docs: DataFrame, most: int = 400) -> Tagger:
    """A tagger from up to ``most`` documents with pattern matches and as many others with digits.

    Of each kind, at most ``4 * most`` stretches of text around digits and @ signs are
    used.  The patterns label the spans.  Every text is also shown with the same data in
    forms that the patterns miss, so the tagger learns the data and not the patterns.
    """
    holds = F.col("text").rlike(r"@[A-Za-z0-9-]+\.|[0-9]\.[0-9]+\.[0-9]|[0-9]{12}|\+[0-9]")
    near = _sample(docs, holds, most)
    labelled = [(t, patterns(t)) for t in near]
    if not any(spans for _, spans in labelled):
        return Tagger()
    labelled += [rewritten(t, spans, i) for i, (t, spans) in enumerate(labelled) if spans]
    labelled += [(t, []) for t in _sample(docs, ~holds & F.col("text").rlike("[0-9]{2}"), most)]
    return Tagger().fit(*examples([t for t, _ in labelled], [spans for _, spans in labelled]))


def _plausible(text: str, kind: int, start: int, end: int) -> bool:
    """Whether a tagged span holds what every span of its kind holds."""
    found = text[start:end]
    numbers = re.findall("[0-9]+", found)
    digits = "".join(numbers)
    if kind == 0:
        return "@" in found[1:-1] and "." in found
    if kind == 1:
        return len(numbers) == 4 and all(len(n) <= 3 and int(n) <= 255 for n in numbers)
    return 12 <= len(digits) <= 19 and _luhn(digits) if kind == 2 else 9 <= len(digits) <= 15


def find(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """(doc_id, findings): spans (start, kind, end, base) by start, in code points.

    ``base`` marks the fixed patterns' spans, which always stay; the tagger's are
    added where they touch none of them.  A null text counts as empty.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts, found = [t or "" for t in batch["text"].to_pylist()], []
            for text, tagged in zip(texts, tagger.find(texts)):
                base = patterns(text)
                taken = sorted((a, b) for a, _, b in base)
                spans = [(*s, True) for s in base]
                at = 0
                for a, k, b in tagged:
                    while at < len(taken) and taken[at][1] <= a:
                        at += 1
                    if (at == len(taken) or taken[at][0] >= b) and _plausible(text, k, a, b):
                        spans.append((a, k, b, False))
                found.append([dict(zip(("start", "kind", "end", "base"), s)) for s in sorted(spans)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "findings"])

    schema = "doc_id long, findings array<struct<start:int,kind:int,end:int,base:boolean>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
