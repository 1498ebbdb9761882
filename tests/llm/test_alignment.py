"""Token alignment against a plain version that compares every token of a group."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from shoplytics.llm import alignment, queries


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return folder / "byte_bpe_50k.json", folder / "piece_bpe_32k.model"


def plain(texts, files):
    """(n_a, n_b, n_groups, n_links, n_best, count_sum, digest) of each text."""
    first = Tokenizer.from_file(str(files[0]))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=str(files[1]))
    entries = {i: entry for entry, i in first.get_vocab().items()}
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def piece(i):
        name = second.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if second.is_byte(i) else name.replace("▁", " ").encode()

    found = []
    for text in texts:
        a = [(i, bytes(byte[c] for c in entries[i])) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, piece(i)) for i in second.encode(text)] if text else []
        whole = f" {text}".encode()
        if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        groups, done = [], [0, 0]
        left, right = [], []
        a, b = a[::-1], b[::-1]
        while a or b:
            side, tokens, n = (0, a, left) if done[0] <= done[1] else (1, b, right)
            i, x = tokens.pop()
            n.append(i)
            done[side] += len(x)
            if done[0] == done[1]:
                groups.append((left, right))
                left, right = [], []
        found.append(groups)
    links = [Counter((x, y) for g in groups for x in g[0] for y in g[1]) for groups in found]
    docs = Counter(pair for doc in links for pair in doc)
    most = defaultdict(int)
    for (x, _), n in docs.items():
        most[x] = max(most[x], n)
    out = []
    for groups, doc in zip(found, links):
        written = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        out.append(
            (
                sum(len(x) for x, _ in groups),
                sum(len(y) for _, y in groups),
                len(groups),
                sum(doc.values()),
                sum(n for pair, n in doc.items() if docs[pair] == most[pair[0]]),
                sum(n * docs[pair] for pair, n in doc.items()),
                hashlib.sha256(written.encode()).hexdigest() if groups else "",
            )
        )
    return out


COLUMNS = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]


def test_documents_match_a_plain_version(spark, files):
    """Odd texts, repeated documents and long runs of one letter, dealt over several tasks."""
    rng = random.Random(2)
    words = "the of naïve Straße unbelievable tokenization x1 2024 , . ！ 你好 don't \n\t <|endoftext|> <s> ▁".split(" ")
    texts = [None, "", " ", "\n\n a", "▁x", "a" * 5000, "😀👩\u200d👧", "\x00\x01", "the " * 3000]
    texts += [" ".join(rng.choices(words[: rng.randint(3, len(words))], k=rng.randint(1, 80))) for _ in range(60)]
    texts += texts[-5:]
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_a string").repartition(3)
    found, pairs = alignment.align(docs, files[0].read_bytes(), files[1].read_bytes())
    got = {r.doc_id or 0: tuple(r[c] for c in COLUMNS) for r in found.collect()}
    want = plain(texts, files)
    assert got == dict(enumerate(want))
    assert sum(r.n_links for r in pairs.collect()) == sum(w[3] for w in want)


def test_empty_table(spark, files):
    found, pairs = alignment.align(spark.createDataFrame([], "doc_id long, text string"), *(f.read_bytes() for f in files))
    assert found.collect() == [] and pairs.collect() == []


def test_result_of_the_stored_table(spark, sf0001, files):
    table = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    found = {r.doc_id: tuple(r[c] for c in COLUMNS) for r in queries.token_alignment(spark, sf0001).collect()}
    assert found == dict(zip(table, plain(table.values(), files)))
