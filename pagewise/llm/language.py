"""Language identification with a string kernel.

Two texts are as similar as the n-grams of one to `LONGEST` letters that both hold
("blended spectrum", presence rather than counts), divided by the geometric mean of
what each holds.  A few texts of each language serve as landmarks: a text is
described by its similarity to each (Nyström approximation), and ridge regression
on these descriptions, one target per language against the rest, gives the scores.
Everything after the n-grams of a text is a product of matrices over a batch.

N-grams are taken from whole texts, in lower case, with every run of other characters
than letters as one gap, and are hashed to `GRAMS` places.

The model is fitted on a bounded sample: up to `per_language` labelled texts of each
language, chosen by a hash of their text.  Their n-grams are found by Spark tasks,
which send back one bit per place.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagewise.llm.words import IS_SPACE, mix, text_stretches

LONGEST = 3
GRAMS = 1 << 14
BATCH_TEXTS = 64
RUN_BYTES = 1 << 17
#: Prediction for texts without a letter.
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point: its lower-case letter, or 0 if it isn't a letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if unicodedata.category(char)[0] == "L":
            table[code] = ord(char.lower()[0])
    return table


def gram_presence(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, texts x GRAMS matrix of 0 and 1) for runs of texts; a long text has those of all its parts."""
    letters, parts = _letters(), None
    for stretch in text_stretches(texts, LONGEST, IS_SPACE, RUN_BYTES):
        first, data, bounds = stretch.row, stretch.data, stretch.bounds
        character = (data & 0xC0) != 0x80
        codes = letters[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)]
        at = np.append(0, np.cumsum(character))[bounds]
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(at))
        follows = np.append(False, row[1:] == row[:-1])[: len(row)]
        keep = (codes > 0) | ~follows | np.append(True, codes[:-1] > 0)[: len(codes)]
        codes, row = codes[keep].astype(np.uint64), row[keep]
        places = []
        grams = codes
        for size in range(1, LONGEST + 1):
            if size > 1:
                grams = grams[:-1] * np.uint64(0x110001) + codes[size - 1 :]
            own = row[: len(grams)]
            whole = own == row[size - 1 :] if len(grams) else np.zeros(0, dtype=bool)
            if size == 1:
                whole = whole & (codes > 0)
            place = mix(grams[whole] + np.uint64(size << 60)) & np.uint64(GRAMS - 1)
            places.append(own[whole] * GRAMS + place.astype(np.int64))
        places = np.concatenate(places)
        for begin in range(0, len(bounds) - 1, BATCH_TEXTS):
            count = min(BATCH_TEXTS, len(bounds) - 1 - begin)
            present = np.zeros(count * GRAMS, dtype=np.float32)
            chosen = places if len(bounds) - 1 <= BATCH_TEXTS else places[
                (places >= begin * GRAMS) & (places < (begin + count) * GRAMS)]
            present[chosen - begin * GRAMS] = 1
            if stretch.goes_on:
                np.maximum(present, parts, out=present)
            if stretch.last:
                yield first + begin, present.reshape(count, GRAMS)
            else:
                parts = present


def has_letter(present: np.ndarray, texts: pa.Array, first: int) -> np.ndarray:
    """Whether each text has a letter; only texts with hardly any n-grams need a look."""
    known = present.sum(axis=1) > 1
    for row in np.flatnonzero(~known):
        known[row] = any(unicodedata.category(c)[0] == "L" for c in texts[first + int(row)].as_py() or "")
    return known


@dataclass
class LanguageModel:
    """Landmarks and the weight of each for each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def similarities(self, present: np.ndarray) -> np.ndarray:
        size = np.sqrt(np.maximum(present.sum(axis=1), 1))
        own = np.sqrt(np.maximum(self.landmarks.sum(axis=1), 1))
        return (present @ self.landmarks.T) / size[:, None] / own[None, :]

    def scores(self, present: np.ndarray) -> np.ndarray:
        return self.similarities(present) @ self.weights[:-1] + self.weights[-1]


def training_sample(docs: DataFrame, per_language: int) -> DataFrame:
    """At most `per_language` texts of each language, by the smallest hashes.

    A first cut by hash leaves about twice as many distinct texts as are wanted, so the
    ranking never holds all texts of a common language.  Copies count once.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    labelled = labelled.select("lang", "text", F.xxhash64("text", "lang").alias("order"))
    counts = labelled.groupBy("lang").agg(F.approx_count_distinct("order").alias("n"))
    chance = (F.col("order").cast("double") / 2.0**64 + 0.5) * F.col("n")
    ranked = Window.partitionBy("lang").orderBy("order", "text")
    return (labelled.join(F.broadcast(counts), "lang").where(chance <= 2 * per_language + 20)
            .dropDuplicates(["lang", "order"])
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= per_language)
            .select("lang", "text"))


def fit(docs: DataFrame, per_language: int = 300, landmarks: int = 48, ridge: float = 1e-3) -> LanguageModel:
    """A model of the languages in `docs` (text, lang); `landmarks` texts per language."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, present in gram_presence(batch.column(1)):
                packed = np.packbits(present.astype(bool), axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(packed)), pa.array([p.tobytes() for p in packed])], ["lang", "bits"])

    rows = sorted(tuple(r) for r in training_sample(docs, per_language).mapInArrow(bits, "lang string, bits binary").collect())
    rows = [(lang, bytes(packed)) for lang, packed in rows]
    languages = sorted({lang for lang, _ in rows})
    if not rows:
        return LanguageModel([], np.zeros((0, GRAMS), np.float32), np.zeros((1, 0), np.float32))
    label = np.array([languages.index(lang) for lang, _ in rows])
    present = np.unpackbits(np.frombuffer(b"".join(p for _, p in rows), dtype=np.uint8).reshape(len(rows), -1), axis=1)
    present = present.astype(np.float32)
    chosen = np.concatenate([np.flatnonzero(label == k)[:landmarks] for k in range(len(languages))])
    model = LanguageModel(languages, present[chosen], np.zeros((len(chosen) + 1, len(languages)), np.float32))

    # Ridge regression in the landmarks' feature space; languages weigh the same.
    seen = np.hstack([model.similarities(present), np.ones((len(rows), 1))]).astype(np.float64)
    target = np.where(label[:, None] == np.arange(len(languages)), 1.0, -1.0)
    weight = (len(rows) / len(languages) / np.bincount(label, minlength=len(languages)))[label][:, None]
    penalty = np.zeros((seen.shape[1], seen.shape[1]))
    penalty[:-1, :-1] = ridge * len(rows) * (model.similarities(model.landmarks) + 1e-6 * np.eye(len(chosen)))
    model.weights = np.linalg.solve(seen.T @ (weight * seen) + penalty + 1e-9 * np.eye(len(penalty)),
                                    seen.T @ (weight * target)).astype(np.float32)
    return model


def predict(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id, lang_pred and score, the share of the winner among the scores (0 to 1).

    Texts that are null or have no letter are `und` with score 0.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    shared = rows.sparkSession.sparkContext.broadcast(model)
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, present in gram_presence(batch.column(1)):
                best, share = np.full(len(present), len(names) - 1), np.zeros(len(present))
                known = has_letter(present, batch.column(1), first) & (len(names) > 1)
                if known.any():
                    scores = shared.value.scores(present[known])
                    odds = np.exp(4 * (scores - scores.max(axis=1, keepdims=True)))
                    best[known], share[known] = scores.argmax(axis=1), 1 / odds.sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(present)), pa.array(names[best], pa.string()),
                     pa.array(share, pa.float64())], ["doc_id", "lang_pred", "score"])

    return rows.mapInArrow(judge, f"doc_id {id_type}, lang_pred string, score double")
