"""From raw documents to packed training sequences, one stage at a time.

Each stage takes (spark, docs, folder) and returns a table; `run` writes it and hands
it to the next.  All but the last return the columns of the documents they were given.

Rows are judged each on its own, so ids may repeat or be missing.  Extra columns are carried
along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewise.llm import decontaminate, language, packing, simhash, substrings
from pagewise.llm.queries import SEQUENCE_TOKENS, tokenizer_file
from pagewise.llm.storage import stored
from pagewise.sources.tables import read_table

#: A language with a smaller share of the scores is taken as a guess.
LEAST_SCORE = 0.35


def numbered(docs: DataFrame) -> DataFrame:
    """`docs` as a column doc beside a number for each row, written first, which fixes the numbers."""
    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of numbered `rows` but for the numbers in `rejected`, which are written first, so Spark
    knows their size and broadcasts them only if they are few."""
    return rows.join(stored(rejected, "rejected"), "row", "left_anti").select("doc.*")


def keep_known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without a letter and those whose language can only be guessed.

    If no document with text has a `lang`, no language can be learned, and only texts that are null or
    have no letter are dropped.
    """
    model = language.fit(docs.select("text", "lang"))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The documents go through the judgement as they are, so nothing is written or joined.
    judged = language.predict(docs.select(F.struct("*").alias("doc"), "text"), model, id_column="doc")
    guessed = (F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < LEAST_SCORE)
    return judged.where(~guessed).select("doc_id.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of near duplicates: one with the smallest id, or any if none has an id."""
    rows = numbered(docs)
    place = F.struct(F.col("doc.doc_id").isNull().alias("nameless"), F.col("doc.doc_id").alias("doc_id"), "row")
    found = simhash.near_duplicates(rows.select(place.alias("place"), "doc.text"), id_column="place")
    return without(rows, found.where("doc_id.row <> component_id.row").select("doc_id.row"))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document has; drops documents of which nothing is left."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    kept = substrings.remove_repeats(docs, carried=others).where("n_words = 0 OR n_removed < n_words")
    columns = {"doc_id": F.col("doc_id"), "text": F.col("kept_text"), **{c: F.col("carried")[c] for c in others}}
    if "n_chars" in others:
        columns["n_chars"] = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
    return kept.select(*[columns[c].alias(c) for c in docs.columns])


def remove_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents of which benchmark passages are a twentieth or more."""
    rows = numbered(docs)
    hits = decontaminate.benchmark_hits(rows.select("row", "doc.text"), read_table(spark, folder, "benchmark"), id_column="row")
    return without(rows, hits.where("contaminated").select(F.col("doc_id").alias("row")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("benchmark_copies", remove_benchmark_copies),
    ("packing", pack_sequences),
]


def _through(spark: SparkSession, folder: str, stages) -> DataFrame:
    """The documents of `folder` after the given stages, each written as Parquet and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in stages:
        docs = stored(stage(spark, docs, folder), name)
    return docs


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`."""
    return _through(spark, folder, STAGES)


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each source and language before packing, to set sampling weights: source, lang,
    documents, tokens (ends included) and share, the part of all tokens."""
    docs = _through(spark, folder, STAGES[:-1]).select(F.struct("source", "lang").alias("origin"), "text")
    pieces = packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json"), SEQUENCE_TOKENS, id_column="origin")
    counts = stored(pieces.groupBy(F.col("doc_id").alias("origin")).agg(
        F.count_if(F.col("piece") == 0).alias("documents"), F.sum("length").alias("tokens")), "mixture")
    total = counts.agg(F.sum("tokens")).first()[0] or 1
    return counts.select("origin.source", "origin.lang", "documents", "tokens", (F.col("tokens") / total).alias("share"))
