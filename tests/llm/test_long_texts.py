"""Texts longer than a task reads at once, against plain versions of the rules on the whole text.

The texts are made up: random syllables with passages that recur every few hundred words,
so some of them lie across the borders between parts.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagewise.llm import decontaminate, language, packing, simhash, substrings, words

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(5)
    vocabulary = [a + b + c for a in ("ka", "lo", "é", "Mi", "tu") for b in ("", "n", "rs", "ß", "x9") for c in ("o", "a", "em")]

    def passage(n: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "\n", "  ", ", "]) for _ in range(n))

    shared = [passage(rng.randint(15, 60)) for _ in range(40)]
    long = "".join(passage(rng.randint(1, 90)) + rng.choice(shared) for _ in range(7000))
    assert len(long.encode()) > 2.2 * words.RUN_BYTES
    return [passage(50), shared[3] + passage(9), "", long, passage(5) + shared[7], long[: len(long) // 2], "x" * (words.RUN_BYTES + 9) + " y"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)


def test_parts_overlap_by_whole_words(texts):
    parts = [p for p in words.text_stretches(pa.array(texts), 3, words.IS_SPACE) if p.row == 3]
    cut = [SPACED.findall(p.data.tobytes().decode()) for p in parts]
    assert len(parts) > 2 and [p.last for p in parts] == [False] * (len(parts) - 1) + [True]
    assert cut[0] + [w for part in cut[1:] for w in part[3:]] == SPACED.findall(texts[3])
    assert all(one[-3:] == two[:3] for one, two in zip(cut, cut[1:]))


def test_repeats_in_long_texts(docs, texts):
    first, all_words = {}, [SPACED.findall(t) for t in texts]
    for i, own in enumerate(all_words):
        for at in range(len(own) - 19):
            first.setdefault(hash(tuple(own[at : at + 20])), (i, at))
    for r in substrings.remove_repeats(docs).collect():
        own, change = all_words[r.doc_id], np.zeros(len(all_words[r.doc_id]) + 1, dtype=int)
        for at in range(len(own) - 19):
            if first[hash(tuple(own[at : at + 20]))] != (r.doc_id, at):
                change[at] += 1
                change[at + 20] -= 1
        removed = np.cumsum(change[:-1]) > 0
        assert (r.n_words, r.n_removed) == (len(own), removed.sum())
        assert SPACED.findall(r.kept_text) == [w for w, gone in zip(own, removed) if not gone]


def test_benchmark_in_long_texts(spark, docs, texts):
    own = PLAIN.findall(texts[3].lower())
    items = {f"i{at}": own[at : at + 30] for at in range(50, len(own) - 30, 997)} | {"short": own[7:9], "other": ["nowhere"] * 20}
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id string, text string")
    windows = {}
    for item, item_words in items.items():
        size = min(13, len(item_words))
        for at in range(len(item_words) - size + 1):
            windows.setdefault(tuple(item_words[at : at + size]), set()).add(item)
    for r in decontaminate.benchmark_hits(docs, benchmark).collect():
        own, hit, found = PLAIN.findall(texts[r.doc_id].lower()), set(), set()
        for size in (2, 13):
            for at in range(len(own) - size + 1):
                if items_here := windows.get(tuple(own[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= items_here
        assert (r.n_words, r.n_hit, r.item_ids) == (len(own), len(hit), sorted(found))


def test_fingerprint_of_long_texts(docs, texts):
    for r in simhash.fingerprints(docs).collect():
        own = SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
        grams = [" ".join(own[at : at + 4]) for at in range(max(len(own) - 3, min(len(own), 1)))]
        hashes = np.array([xxhash.xxh64_intdigest(g, seed=42) for g in grams], dtype=np.uint64)
        bits = [2 * int(((hashes >> np.uint64(b)) & np.uint64(1)).sum()) > len(hashes) for b in range(64)]
        assert r.fingerprint % 2**64 == sum(1 << b for b in range(64) if bits[b])


def test_pieces_of_long_texts(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, found = Tokenizer.from_file(path), {}
    for r in packing.token_pieces(docs.where("doc_id < 6"), path, 2048).collect():
        found.setdefault(r.doc_id, []).append((r.start, r.length, r.ids_crc32))
    for doc_id, text in enumerate(texts[:6]):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], dtype="<u4")
        parts = [(at, ids[at : at + 2048]) for at in range(0, len(ids), 2048)]
        assert sorted(found[doc_id]) == [(at, len(part), packing.zlib.crc32(part.tobytes())) for at, part in parts]


def test_grams_of_long_texts(texts, monkeypatch):
    column = pa.array(texts[:6])
    in_parts = {first + i: row for first, rows in language.gram_presence(column) for i, row in enumerate(rows)}
    monkeypatch.setattr(language, "RUN_BYTES", 1 << 24)
    for first, rows in language.gram_presence(column):
        for i, row in enumerate(rows):
            assert (in_parts[first + i] == row).all()


def test_every_text_is_judged_once(docs, texts):
    model = language.fit(docs.select("text", F.when(F.col("doc_id") < 3, "aa").otherwise("bb").alias("lang")))
    assert sorted(r.doc_id for r in language.predict(docs, model).collect()) == list(range(len(texts)))
