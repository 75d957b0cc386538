"""The operators of this package applied to a folder of tables.

Each function takes (spark, folder) and reads `<folder>/<table>.parquet`.
Tokenizer files are read from the folder that the environment variable
TOKENIZER_DIR names; every executor needs them under the same path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm import decontaminate, language, neighbours, packing, sharding, simhash, substrings
from pagewise.llm import token_counts, url_filter, warc
from pagewise.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Curated URL rules: host with its subdomains, start of the path, verdict.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document goes when all are packed into sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 4096 tokens."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), 4096)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives written from the pages hold when read back, without the pages themselves."""
    pages = read_table(spark, folder, "pages")
    id_type = pages.schema["page_id"].dataType
    records = warc.read_records(warc.archive_pages(pages))
    return records.select(F.col("page_id").cast(id_type), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(id_type))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document as repeats of 20 words or more, and a digest of what is kept."""
    kept = substrings.remove_repeats(read_table(spark, folder, "documents"))
    words = F.trim(F.regexp_replace("kept_text", r"[\x09-\x0D ]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of 24 and the place in it of every document, with shards of nearly equal bytes."""
    return sharding.shard_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out third."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(docs.where(~held_out).select("text", "lang"))
    return language.predict(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are benchmark passages, and of which items."""
    hits = decontaminate.benchmark_hits(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return hits.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                       F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page: the curated rule's, or else that of rules mined from labels.

    A label counts for the page whose id equals the labelled document's.
    """
    pages = read_table(spark, folder, "pages")
    labels = read_table(spark, folder, "labels")
    bad = (F.coalesce("toxic", F.lit(0)) == 1) | (F.coalesce("quality", F.lit(1)) == 0)
    labelled = pages.join(labels, pages["page_id"] == labels["doc_id"]).select("url", bad.alias("bad"))
    return url_filter.judge_urls(pages, URL_RULES, url_filter.mine_rules(labelled))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors, by inner product, of every vector whose id is divisible by 20."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)
