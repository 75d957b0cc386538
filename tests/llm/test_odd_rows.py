"""Rows that tables shouldn't have: null ids, null texts, repeated rows and columns named like results."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pagewise.llm import decontaminate, language, packing, revisions, sharding, simhash, substrings, token_counts, warc
from pagewise.operators.components import connected_components

WORDS = " ".join(f"word{i} of the text" for i in range(12))
# Made up: ids 1 and 2 repeat, once with equal and once with different texts; two rows have no id.
ROWS = [(1, WORDS), (1, WORDS), (2, "short text"), (2, "another " + WORDS), (None, WORDS), (None, None), (3, None), (4, "")]
IDS = Counter(doc_id for doc_id, _ in ROWS)


@pytest.fixture(scope="module")
def docs(spark):
    made = spark.createDataFrame(ROWS, "doc_id long, text string").repartition(3)
    for name in ("length", "shard", "row", "fingerprint", "component_id", "owned", "range"):
        made = made.withColumn(name, F.lit("clash"))
    return made


def ids_of(result) -> Counter:
    return Counter(r.doc_id for r in result.collect())


def test_every_row_gets_a_result(docs):
    folder = os.environ["TOKENIZER_DIR"]
    model = language.fit(docs.select("text", F.lit("en").alias("lang")))
    assert ids_of(packing.pack_documents(docs, f"{folder}/word_bpe_49k.json")) == IDS
    assert ids_of(token_counts.token_counts(docs, f"{folder}/piece_bpe_32k.model")) == IDS
    assert ids_of(sharding.shard_documents(docs, shards=3)) == IDS
    assert ids_of(language.predict(docs, model)) == IDS
    assert ids_of(simhash.near_duplicates(docs)) == IDS


def test_rows_that_share_an_id_keep_their_passages(docs):
    kept = substrings.remove_repeats(docs).collect()
    assert Counter(r.doc_id for r in kept) == IDS
    # Document 2 repeats the text of document 1; rows without an id are left alone.
    assert {(r.doc_id, r.n_removed) for r in kept} == {(1, 0), (2, 0), (2, 48), (None, 0), (3, 0), (4, 0)}


@pytest.mark.parametrize("portion", [100, 16 << 20])
def test_benchmark_hits_of_rows_that_share_an_id(spark, docs, portion, monkeypatch):
    monkeypatch.setattr(decontaminate, "PORTION_BYTES", portion)
    items = [(1, WORDS[:100]), (1, WORDS[:100]), (2, WORDS[100:180]), (None, WORDS[:90]), (3, None)]
    hits = decontaminate.benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert Counter(r.doc_id for r in hits) == IDS
    assert sorted(r.n_words for r in hits if r.doc_id == 2) == [2, 49]
    assert [r.contaminated for r in hits if r.doc_id == 1] == [True, True]


def test_versions_are_compared_for_every_row(docs):
    compared = revisions.compare_versions(docs.withColumn("other", F.lit(None).cast("string")), ["other"])
    assert ids_of(compared) == IDS and compared.where("row <> 'clash'").count() == 0


def test_archived_pages_without_ids_or_with_repeated_ones(spark):
    made = [(1, "http://a", "same"), (1, "http://a", "same"), (None, None, "same"), (None, "http://b", None), (2, "http://c", "same")]
    pages = spark.createDataFrame(made, "page_id long, url string, html string").withColumn("archive", F.lit("clash"))
    got = Counter((r.page_id, r.record_type, r.refers_to) for r in warc.read_records(warc.archive_pages(pages)).collect())
    assert got == {("1", "response", None): 2, (None, "revisit", "1"): 1, (None, "response", None): 1, ("2", "revisit", "1"): 1}


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_copies_without_any_id_are_a_group_too(spark):
    docs = spark.createDataFrame([(None, WORDS), (None, WORDS), (5, "short text")], "doc_id long, text string")
    assert Counter((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()) == {(None, None): 2, (5, 5): 1}
