"""The corpus pipeline stage by stage, on small made-up documents in two languages."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ENGLISH = "the of and with house window river they would through which morning".split()
GERMAN = "der und nicht eine Häuser Fenster über durch welche würde Morgen schön".split()
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_removed string"


def prose(words: list[str], size: int, seed: int) -> str:
    """Words in random order, numbered now and then so that no two texts are alike."""
    rng = random.Random(seed)
    return " ".join(rng.choice(words) + (str(rng.randint(0, 999)) if i % 3 == 0 else "") for i in range(size))


PASSAGE, QUESTION = prose(ENGLISH, 60, 900), prose(ENGLISH, 40, 901)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = {i: (prose(ENGLISH if i % 2 else GERMAN, 150, i), "en" if i % 2 else "de") for i in range(40)}
    texts |= {
        50: (None, "en"), 51: ("", None), 52: ("12 + 34 = 46 !!", "en"),
        53: (texts[3][0], "en"), 54: (texts[5][0] + " more", None),
        60: (prose(ENGLISH, 90, 60) + " " + PASSAGE, "en"), 61: (PASSAGE + " " + prose(ENGLISH, 90, 61), "en"),
        70: (prose(ENGLISH, 90, 70) + " " + QUESTION, "en"),
    }
    rows = [(i, text, lang, None, len(text or ""), "clash") for i, (text, lang) in texts.items()]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("q1", QUESTION), ("q2", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_removes_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, {r.doc_id: r for r in docs.collect()}
    gone = {"language": {50, 51, 52}, "near_duplicates": {53, 54}, "repeated_passages": set(), "benchmark_copies": {70}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        now = {r.doc_id: r for r in docs.collect()}
        assert docs.columns == columns and set(left) - set(now) == gone[name]
        if name == "repeated_passages":
            assert now[60].text == left[60].text
            assert PASSAGE not in now[61].text and left[61].text.endswith(now[61].text)
            assert now[61].n_chars == len(now[61].text)
        left = now
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == set(left)


def test_documents_without_languages_stay_if_they_have_letters(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_language(spark, unlabelled, folder)
    assert {r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()} == {50, 51, 52}


def test_one_row_of_near_duplicates_stays_whatever_their_ids(spark, folder):
    one, two, three = (prose(ENGLISH, 150, seed) for seed in (1, 2, 3))
    # Made up: id 1 repeats with equal and with different texts, and some rows have no id.
    rows = [(1, one), (1, one), (1, two), (2, one), (None, two), (None, three), (None, three)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, folder).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, one), (1, two), (None, three)])


def test_no_documents(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, folder).count() == 0
