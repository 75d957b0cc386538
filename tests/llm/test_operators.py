"""The corpus operators against plain versions of their rules, on small made-up texts.

The texts are invented for these tests: null, empty and blank ones, repeated rows,
copies with small changes, and words of several scripts.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagewise.llm import decontaminate, language, packing, revisions, sharding, simhash, substrings, token_counts
from pagewise.llm import url_filter, warc

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "  \n", "a", "it's we're O'NEIL'S", "x<|endoftext|>y </s>", "é É ÀÇ ñ12 3.5e7 ..”. ..", "你好,世界!!ok",
       "a ▁b ▁▁ c", "  two  spaces ", "tab\tand\r\nbreak\x85end"]


def texts() -> list[str | None]:
    rng = random.Random(3)
    words = ["".join(rng.choice(["th", "er", "on", "é", "an", "st"]) for _ in range(rng.randint(1, 4))) for _ in range(60)]

    def passage(n: int) -> str:
        return "".join(rng.choice(words) + rng.choice([" ", " ", " ", ". ", "\n"]) for _ in range(n))

    shared = passage(40)
    made = [passage(rng.randint(1, 120)) for _ in range(40)]
    made += [made[3], made[3], made[5] + " more", shared + made[7], made[8] + shared + made[9], "la " * 90, "la " * 30]
    return ODD + made + [passage(6000)]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns that carry names the operators use themselves.
    made = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    return made.withColumn("n_words", F.lit("clash")).withColumn("length", F.lit(None).cast("int"))


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_packing(docs, rows, none):
    path = tokenizer("word_bpe_49k.json")
    got = packing.pack_documents(docs, path, 64).collect()
    library, pieces = Tokenizer.from_file(path), {(r.doc_id, r.piece): r for r in got}
    wanted = 0
    for doc_id, text in rows:
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        for piece, start in enumerate(range(0, len(ids), 64)):
            part, r = ids[start : start + 64], pieces[doc_id, piece]
            assert (r.start, r.length, r.ids_crc32) == (start, len(part), zlib.crc32(part.tobytes()))
            wanted += 1
    assert len(got) == wanted
    filled = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert packing.pack_documents(none, path, 64).count() == 0


def test_best_two_fit_exchanges_the_smallest_piece():
    # 6 + 3 leaves a gap of one; 6 + 2 + 2 leaves none.
    plan = packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10)
    assert plan[0] == (1, [6, 2, 2])
    assert sum(times * pattern.count(3) for times, pattern in plan) == 1


def test_transducer_merges_like_its_ranks():
    rng = random.Random(5)
    for _ in range(60):
        # Made-up vocabularies over three letters, some with equal ranks and with pieces that no merge reaches.
        pieces = {"".join(rng.choice("abc") for _ in range(rng.randint(2, 5))) for _ in range(12)}
        ranks = {**dict.fromkeys("abc", 99), **{piece: rng.randint(0, 8) for piece in sorted(pieces)}}
        transducer = token_counts.MergeTransducer(ranks)
        for _ in range(60):
            text = "".join(rng.choice("aabbccé") for _ in range(rng.randint(0, 25)))
            parts = list(text)
            while merges := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
                at = min(merges)[1]
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            assert transducer.count(text) == sum(len(p.encode()) if p == "é" else 1 for p in parts), (text, ranks)


@pytest.mark.parametrize("chunk", [50, 1 << 16])
def test_token_counts(docs, rows, none, chunk, monkeypatch):
    path = tokenizer("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    wanted = [len(ids) for ids in library.encode([text or "" for _, text in rows])]
    monkeypatch.setattr(token_counts, "CHUNK_BYTES", chunk)
    transducer = token_counts.CountingTransducer(path)
    short = [text if len(text or "") < 5000 else None for _, text in rows]
    assert transducer.count(pa.array(short, pa.string())).tolist() == [
        n if len(text or "") < 5000 else 0 for n, (_, text) in zip(wanted, rows)]
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts.token_counts(docs, path, 100).collect()}
    assert got == {i: (len((t or "").encode()), n, n > 100) for n, (i, t) in zip(wanted, rows)}
    assert token_counts.token_counts(none, path).count() == 0


def test_archives(spark, none):
    # Made-up pages: repeated payloads, a null page and a null URL.
    made = [(5, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (9, "http://d", ""), (4, "http://e", "x\r\n\r\ny")]
    pages = spark.createDataFrame(made, "page_id long, url string, html string").repartition(3)
    got = {int(r.page_id): r for r in warc.read_records(warc.archive_pages(pages)).collect()}
    for page_id, _, html in made:
        payload, r = (html or "").encode(), got[page_id]
        first = min(i for i, _, other in made if (other or "") == (html or ""))
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if first == page_id else ("revisit", str(first)))
        assert r.html == ((html or "") if first == page_id else None)
    assert warc.read_records(warc.archive_pages(pages.limit(0))).count() == 0


def test_repeated_passages(docs, rows, none):
    first, words = {}, {i: SPACED.findall(text or "") for i, text in rows}
    for i in sorted(words):
        for at in range(len(words[i]) - 19):
            first.setdefault(tuple(words[i][at : at + 20]), (i, at))
    removed = {i: {at + k for at in range(len(w) - 19) if first[tuple(w[at : at + 20])] != (i, at) for k in range(20)}
               for i, w in words.items()}
    got = {r.doc_id: r for r in substrings.remove_repeats(docs).collect()}
    assert sum(map(len, removed.values())) > 200
    for i, w in words.items():
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(removed[i]))
        assert SPACED.findall(got[i].kept_text) == [x for k, x in enumerate(w) if k not in removed[i]]
    assert substrings.remove_repeats(none).count() == 0


def test_shards(docs, rows, none):
    got = sharding.shard_documents(docs, shards=5).collect()
    sizes, slots, shard_of = [0] * 5, [[] for _ in range(5)], {}
    for r in got:
        text = (rows[r.doc_id][1] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 8, zlib.crc32(text))
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        assert shard_of.setdefault(text, r.shard) == r.shard
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots)
    assert max(sizes) - min(sizes) <= 2 * max(r.size for r in got)
    assert sharding.shard_documents(none).count() == 0


def test_shards_hold_the_documents(spark, docs, tmp_path):
    out = str(tmp_path / "shards")
    got = sharding.shard_documents(docs, shards=5, out=out).collect()
    assert sorted((r.document for r in got), key=str) == sorted(docs.collect(), key=str)
    for shard in {r.shard for r in got}:
        files = spark.read.parquet(f"{out}/shard={shard}").collect()
        placed = [(r.slot, r.document) for r in got if r.shard == shard]
        assert sorted(((r.slot, r.document) for r in files), key=str) == sorted(placed, key=str)


def test_a_group_larger_than_a_shard_is_cut(spark):
    copies = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    counts = [r["count"] for r in sharding.shard_documents(copies, shards=3).groupBy("shard").count().collect()]
    assert sorted(counts) == [100, 100, 100]


def test_languages(spark, data_root, docs, none):
    known = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(known.where(~held_out).select("text", "lang"))
    judged = language.predict(known.where(held_out), model).join(known, "doc_id")
    assert judged.where("lang = lang_pred").count() >= 0.97 * judged.count()
    got = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert [got[i].lang_pred for i in range(3)] == ["und"] * 3 and got[3].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in got.values()) and language.predict(none, model).count() == 0
    unlearned = language.fit(known.limit(0).select("text", "lang"))
    assert {r.lang_pred for r in language.predict(docs, unlearned).collect()} == {"und"}


def test_copies_do_not_crowd_out_training_texts(spark):
    copies = spark.range(20_000).select(F.lit("the same text").alias("text"), F.lit("en").alias("lang"))
    others = spark.range(400).select(F.concat(F.lit("text "), F.col("id")).alias("text"), F.lit("en").alias("lang"))
    sample = language.training_sample(copies.unionByName(others), 300)
    assert sample.count() == sample.distinct().count() == 300


def fingerprint(text: str | None) -> int:
    words = SPACED.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def grouped(values: dict[int, int]) -> dict[int, int]:
    """The smallest key that links of at most four bits lead to, by comparing all pairs."""
    group = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i in values:
            low = min(group[j] for j in values if (values[i] ^ values[j]).bit_count() <= 4)
            changed |= low != group[i]
            group[i] = low
    return group


@pytest.mark.parametrize("bucket", [3, 4096])
def test_near_duplicates(spark, docs, rows, none, bucket, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", bucket)
    values = {i: fingerprint(text) for i, text in rows}
    got = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == values
    assert {r.doc_id: r.component_id for r in got} == grouped(values)
    assert simhash.near_duplicates(none).count() == 0


def test_all_pairs_within_four_bits_share_a_key():
    rng = np.random.default_rng(2)
    one = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    two = one.copy()
    for i in range(len(two)):
        for bit in rng.choice(64, 4, replace=False):
            two[i] ^= np.uint64(1 << int(bit))
    which, key = simhash.keys(np.concatenate([one, two]))
    has = set(zip(which.tolist(), key.tolist()))
    met = {w - 3000 for w, k in has if w >= 3000 and (w - 3000, k) in has}
    assert len(met) == 3000


@pytest.mark.parametrize("portion", [200, 16 << 20])
def test_benchmark_passages(spark, docs, rows, none, portion, monkeypatch):
    monkeypatch.setattr(decontaminate, "PORTION_BYTES", portion)
    long = [text for _, text in rows if text and len(text) > 300]
    items = [(1, long[0][20:200].upper()), (2, long[1][:90]), (3, None), (4, "!!"), (5, "IT'S"), (10, long[0][40:260])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def words(text):
        return split.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = [(i, w[at : at + 13]) for i, t in items if (w := words(t)) for at in range(max(len(w) - 12, 1))]
    got = {r.doc_id: r for r in decontaminate.benchmark_hits(docs, benchmark).collect()}
    for i, text in rows:
        own, hit, found = words(text), set(), set()
        for item, window in windows:
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit.update(range(at, at + len(window)))
                    found.add(str(item))
        r = got[i]
        assert (r.n_words, r.n_hit, r.item_ids) == (len(own), len(hit), sorted(found))
        assert r.contaminated == (bool(hit) and 20 * len(hit) >= len(own))
    assert decontaminate.benchmark_hits(none, benchmark).count() == 0


def test_urls(spark):
    # Made-up URLs; "casino" hosts under "win" are labelled bad.
    labelled = [(f"http://casino{i % 3}.example.org/win/{i}", True) for i in range(30)]
    labelled += [(f"http://news{i % 5}.example.org/day/{i}", False) for i in range(70)]
    mined = url_filter.mine_rules(spark.createDataFrame(labelled, "url string, bad boolean"), 20, 0.9)
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")]
    cases = {
        "HTTP://A.Example.COM/en/1?q": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://b.com": ("b.com", "", None, "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://other.net/win/7#x": ("other.net", "/win/7", None, "block"),
        "https://other.net/day/7": ("other.net", "/day/7", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    got = url_filter.judge_urls(pages, rules, mined).orderBy("page_id").collect()
    assert [tuple(r)[1:] for r in got] == list(cases.values())
    assert url_filter.judge_urls(pages.limit(0), rules, mined).count() == 0


def test_a_bad_host_is_found_among_many_urls(spark):
    # Made-up URLs: one host has 20 and all are bad, another has 19.
    bad = [(f"http://{host}.org/{i}", True) for host, n in (("twenty", 20), ("fewer", 19)) for i in range(n)]
    good = spark.range(30_000).select(F.format_string("http://news%s.org/%s", F.col("id") % 50, "id"), F.lit(False))
    mined = url_filter.mine_rules(spark.createDataFrame(bad, "url string, bad boolean").union(good))
    pages = spark.createDataFrame([(1, "http://twenty.org/x"), (2, "http://fewer.org/x"), (3, "http://news1.org/x")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.judge_urls(pages, [], mined).collect()} == {1: "block", 2: "allow", 3: "allow"}


def plain_rules(labelled, wanted: int, confidence: float) -> list[set[str]]:
    """Single tokens first, then every combination that the bad URLs left share, without those that hold others."""
    def share(rule):
        own = [bad for tokens, bad in labelled if rule <= tokens]
        return sum(own) / len(own) if sum(own) >= wanted else 0

    single = [{t} for t in set().union(*(tokens for tokens, _ in labelled)) if share({t}) >= confidence]
    left = {frozenset(tokens) for tokens, bad in labelled if bad and not any(r <= tokens for r in single)}
    shared = set(left)
    for one in left:
        shared |= {one & other for other in shared}
    return single + [set(r) for r in shared if r and share(r) >= confidence]


def test_url_templates_give_few_rules(spark):
    """Made-up spam: templates of 40 words, of which one has words that good URLs have too."""
    own, common = [f"own{i}" for i in range(40)], [f"common{i}" for i in range(40)]
    urls = [(f"http://a{i}.net/{'-'.join(own)}/{i}", True) for i in range(20)]
    urls += [(f"http://b{i}.net/{'-'.join(common)}/{i}", True) for i in range(25)]
    urls += [(f"http://c{i}.net/{'-'.join(common[i % 40 :][:9])}/{i}", False) for i in range(400)]
    mined = url_filter.mine_rules(spark.createDataFrame(urls, "url string, bad boolean"), 20, 0.9).collect()
    assert len(mined) <= 42
    labelled = [(set(r.tokens), r.bad) for r in spark.createDataFrame(urls, "url string, bad boolean").select(
        url_filter.url_tokens(F.col("url")).alias("tokens"), "bad").collect()]
    plain = plain_rules(labelled, 20, 0.9)
    asked = urls + [("http://new.net/own3", None), ("http://new.net/" + "-".join(common), None), ("http://new.net/common3", None)]
    pages = spark.createDataFrame([(i, url) for i, (url, _) in enumerate(asked)], "page_id long, url string")
    tokens = {r.page_id: set(r.tokens) for r in pages.select("page_id", url_filter.url_tokens(F.col("url")).alias("tokens")).collect()}
    for r in url_filter.judge_urls(pages, [], spark.createDataFrame(mined)).collect():
        assert r.verdict == ("block" if any(rule <= tokens[r.page_id] for rule in plain) else "allow")


def test_versions(spark, rows):
    def paragraphs(text):
        return {p for p in re.split(r"\n+|(?<=[.!?]) +", text or "") if p}

    def likeness(one, two):
        return len(one & two) / len(one | two) if one | two else 1.0

    made = [(i, text, (text or "")[: len(text or "") // 2] + " and more", rows[i - 1][1]) for i, text in rows]
    docs = spark.createDataFrame(made, "doc_id long, text string, edited string, other string").repartition(3)
    got = {r.doc_id: r for r in revisions.compare_versions(docs, ["edited", "other"]).collect()}
    assert len(got) == len(rows)
    for i, text, edited, other in made:
        assert got[i].near_edited == pytest.approx(likeness(paragraphs(text), paragraphs(edited)))
        assert got[i].near_other == pytest.approx(likeness(paragraphs(text), paragraphs(other)))
        assert (got[i].fingerprint == got[i].fingerprint_other) == (paragraphs(text) == paragraphs(other))
    assert revisions.compare_versions(docs.limit(0), ["edited"]).count() == 0


def test_versions_name_the_paragraphs_that_differ(spark):
    def digests(*paragraphs):
        return sorted(xxhash.xxh64_intdigest(p, seed=42) - (1 << 64) * (xxhash.xxh64_intdigest(p, seed=42) >> 63) for p in paragraphs)

    texts = [(1, "one\ntwo\nthree", "two\nfour"), (2, "two\nfour", "two\nfour")]
    compared = revisions.compare_versions(spark.createDataFrame(texts, "doc_id long, text string, new string"), ["new"])
    got = {r.doc_id: r for r in compared.collect()}
    assert (sorted(got[1].removed_new), sorted(got[1].added_new)) == (digests("one", "three"), digests("four"))
    assert (got[2].removed_new, got[2].added_new) == ([], [])
