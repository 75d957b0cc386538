"""Removing passages that repeat across and within documents.

A window is a run of `length` words.  A window whose words also start earlier, in
a smaller doc_id or further up in the same document, is a repeat, and every word
that a repeat covers is removed.  Two passes find the repeats:

1. Each task counts its windows in a count-min sketch.  A window is counted by its
   anchor, the half-length word run in it with the smallest hash: equal windows have
   equal anchors at equal places, so an anchor occurs at least as often as any window
   that has it, and there are a sixth as many anchors as windows.  The merged sketch
   never underestimates, so no repeat is lost.
2. Only windows whose anchor is estimated to occur twice are grouped, by a 128-bit
   hash of their words, to find the document that holds each first.

The merged sketch has one bit per cell ("at least twice") and a fixed largest size,
`SKETCH_BITS`.  On corpora with more anchors than cells it lets more windows through
to the second pass; the result is the same.

Null and empty texts have no words.  Documents with fewer words than a window lose
nothing.  Rows that share a doc_id count as one document seen twice: neither is
earlier than the other.  Rows without a doc_id are kept whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.words import IS_SPACE, mix, text_stretches, window_hashes, word_hashes, word_spans

SKETCH_BITS = 30
BLOCK_BITS = 17
ROWS = 2
#: Anchors that a task holds before it hands its sketch on.
HELD_ANCHORS = 4_000_000
POSITION = np.uint64((1 << 28) - 1)


class Windows:
    """The windows of a run of texts: first word, row, hashes and anchor of each."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, length: int):
        self.word_starts, self.word_ends, self.first_word = word_spans(data, bounds, IS_SPACE)
        words = word_hashes(data, self.word_starts, self.word_ends, seed=1)
        per_row = np.diff(self.first_word)
        row_of_word = np.repeat(np.arange(len(per_row)), per_row)
        count = max(len(words) - length + 1, 0)
        self.start = np.flatnonzero(row_of_word[:count] == row_of_word[length - 1 :]) if count else np.zeros(0, int)
        self.row = row_of_word[self.start]
        self._words, self._length = words, length

        half = max(length // 2, 1)
        grams = window_hashes(words, half, seed=2)
        ranked = (grams & ~POSITION) | np.arange(len(grams), dtype=np.uint64)
        width = length - half + 1
        smallest, size = ranked, 1
        while 2 * size <= width:
            smallest = np.minimum(smallest[:-size], smallest[size:])
            size *= 2
        smallest = np.minimum(smallest[:count], smallest[width - size : width - size + count])
        place = (smallest[self.start] & POSITION).astype(np.int64)
        fresh = np.append(True, place[1:] != place[:-1])[: len(place)]
        self.anchors = grams[place[fresh]]
        self.anchor_of = np.cumsum(fresh) - 1

    def hashes(self, chosen: np.ndarray, seed: int) -> np.ndarray:
        return window_hashes(self._words, self._length, seed)[self.start[chosen]]


def cells(anchors: np.ndarray, bits: int) -> np.ndarray:
    """The cell of each anchor in each row of a sketch of 2**bits cells, one row after the other."""
    width = np.uint64(1 << (bits - 1))
    second = mix(anchors + np.uint64(0x9E3779B97F4A7C15))
    return np.stack([anchors & (width - np.uint64(1)), (second & (width - np.uint64(1))) + width])


def partition_sketches(docs: DataFrame, length: int, bits: int) -> DataFrame:
    """Each task's counts as (block, cells): the cells hit in a block of the sketch, with repetition."""

    def blocks(anchors: list[np.ndarray]) -> pa.RecordBatch:
        hit = np.sort(cells(np.concatenate(anchors), bits).ravel())
        third = np.append(np.array([False, False]), hit[2:] == hit[:-2])[: len(hit)]
        hit = hit[~third]  # more than two are as good as two
        block = (hit >> np.uint64(BLOCK_BITS)).astype(np.int64)
        cuts = np.flatnonzero(np.append(True, block[1:] != block[:-1])) if len(hit) else np.zeros(0, int)
        inner = (hit & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.uint32)
        ends = np.append(cuts[1:], len(hit))
        return pa.RecordBatch.from_arrays(
            [pa.array(block[cuts], pa.int64()),
             pa.array([_packed(inner[a:b]) for a, b in zip(cuts, ends)], pa.binary())], ["block", "cells"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in text_stretches(batch.column(0), length - 1, IS_SPACE):
                held.append(Windows(part.data, part.bounds, length).anchors)
                size += len(held[-1])
                if size > HELD_ANCHORS:
                    yield blocks(held)
                    held, size = [], 0
        if size:
            yield blocks(held)

    return docs.select("text").mapInArrow(sketch, "block long, cells binary")


def _packed(sorted_cells: np.ndarray) -> bytes:
    """Sorted cells in two bytes each, after the number of them in the lower half of the block."""
    low = (sorted_cells & 0xFFFF).astype(np.uint16)
    return np.uint32(np.searchsorted(sorted_cells, 1 << 16)).tobytes() + low.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    inner = np.frombuffer(packed, dtype=np.uint16, offset=4).astype(np.int64)
    inner[int(np.frombuffer(packed, dtype=np.uint32, count=1)[0]) :] += 1 << 16
    return inner


def merged_sketch(sketches: DataFrame, bits: int) -> np.ndarray:
    """One bit per cell of the sum of all sketches: set if the count is two or more."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, None

        def done() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([current], pa.int64()), pa.array([np.packbits(counts > 1, bitorder="little").tobytes()])],
                ["block", "twice"])

        for batch in batches:
            for block, packed in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if block != current:
                    if current is not None:
                        yield done()
                    current, counts = block, np.zeros(1 << BLOCK_BITS, dtype=np.uint8)
                more = np.bincount(_unpacked(packed), minlength=1 << BLOCK_BITS)
                counts = np.minimum(counts + more, 2).astype(np.uint8)
        if current is not None:
            yield done()

    merged = sketches.repartition("block").sortWithinPartitions("block").mapInArrow(merge, "block long, twice binary")
    twice = np.zeros(1 << (bits - 3), dtype=np.uint8)
    size = 1 << (BLOCK_BITS - 3)
    for row in merged.toLocalIterator():
        twice[row["block"] * size : (row["block"] + 1) * size] = np.frombuffer(row["twice"], dtype=np.uint8)
    return twice


def maybe_repeated(windows: Windows, twice: np.ndarray, bits: int) -> np.ndarray:
    """Indices of the windows whose anchor is estimated to occur at least twice."""
    at = cells(windows.anchors, bits)
    hit = (twice[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1
    return np.flatnonzero(hit.all(axis=0)[windows.anchor_of]) if len(windows.anchors) else np.zeros(0, int)


def first_in_row(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """True at the first window of each hash within each row; windows come in order."""
    order = np.lexsort((hashes, rows))
    same = np.append(False, (hashes[order][1:] == hashes[order][:-1]) & (rows[order][1:] == rows[order][:-1]))
    first = np.ones(len(rows), dtype=bool)
    first[order] = ~same[: len(rows)]
    return first


@dataclass
class Before:
    """What the earlier parts of a long text leave to the next one."""

    n_words: int = 0
    n_removed: int = 0
    texts: list[str] = field(default_factory=list)
    #: Whether each word that the next part begins with is removed.
    removed: np.ndarray | None = None
    #: Windows that the document holds first and that are still to come.
    owned: np.ndarray | None = None

    def add(self, n_words: int, n_removed: int, text: str) -> None:
        self.n_words += int(n_words)
        self.n_removed += int(n_removed)
        self.texts.append(text)


def remove_repeats(docs: DataFrame, length: int = 20, id_column: str = "doc_id", text_column: str = "text",
                   carried: Sequence[str] = ()) -> DataFrame:
    """Per document: doc_id, n_words, n_removed and kept_text, then `carried`, a struct of the columns named.

    `kept_text` has the kept words with the white space that followed each, or the
    text as it was if nothing is removed.
    """
    spark = docs.sparkSession
    extra = [F.struct(*carried).alias("carried")] if carried else []
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), *extra)
    docs = rows.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # About one anchor in 30 bytes of text; eight cells for each keep chance hits rare.
    bits = min(max((size // 4).bit_length(), 20), SKETCH_BITS)
    twice = spark.sparkContext.broadcast(merged_sketch(partition_sketches(docs, length, bits), bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_stretches(batch.column(1), length - 1, IS_SPACE):
                first, windows = part.row, Windows(part.data, part.bounds, length)
                chosen = maybe_repeated(windows, twice.value, bits)
                one = windows.hashes(chosen, seed=3)
                new = first_in_row(windows.row[chosen], one)
                chosen, one = chosen[new], one[new]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + windows.row[chosen])), pa.array(one.view(np.int64)),
                     pa.array(windows.hashes(chosen, seed=4).view(np.int64))], ["doc_id", "one", "two"])

    owners = (docs.where(F.col("doc_id").isNotNull()).mapInArrow(candidates, f"doc_id {id_type}, one long, two long")
              .groupBy("one", "two").agg(F.min("doc_id").alias("doc_id")))
    owned = owners.groupBy("doc_id").agg(F.collect_list("one").alias("owned"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            for part in text_stretches(batch.column(1), length - 1, IS_SPACE):
                first, data, bounds = part.row, part.data, part.bounds
                windows = Windows(data, bounds, length)
                chosen = maybe_repeated(windows, twice.value, bits)
                rows = windows.row[chosen]
                hashes = windows.hashes(chosen, seed=3)
                kept = first_in_row(rows, hashes)
                lists = batch.column("owned").slice(first, len(bounds) - 1)
                mine = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                per_row = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                if part.goes_on:
                    mine, per_row = before.owned, np.array([len(before.owned)])
                mine_rows = np.repeat(np.arange(len(per_row), dtype=np.uint64), per_row)
                tag = np.uint64(0x9E3779B97F4A7C15)
                kept &= np.isin(mix(hashes ^ (rows.astype(np.uint64) * tag)), mix(mine ^ (mine_rows * tag)))
                no_id = batch.column(0).slice(first, len(bounds) - 1).is_null().to_numpy(zero_copy_only=False)
                repeats = windows.start[chosen[~kept & ~no_id[rows]]]
                change = np.zeros(len(windows.word_starts) + 1, dtype=np.int64)
                np.add.at(change, repeats, 1)
                np.add.at(change, repeats + length, -1)
                removed = np.cumsum(change[:-1]) > 0
                if part.goes_on:
                    removed[: length - 1] |= before.removed
                if not part.last:
                    # The last words are judged with the next part, which begins with them.
                    ready = len(removed) - (length - 1)
                    end = int(windows.word_starts[ready]) if length > 1 else len(data)
                    text = _without(data[:end], np.array([0, end]), windows.word_starts[:ready], np.array([0, ready]), removed[:ready])
                    before = before if part.goes_on else Before()
                    before.add(ready, int(removed[:ready].sum()), text[0].as_py())
                    before.removed, before.owned = removed[ready:], mine[~np.isin(mine, hashes[kept])]
                    continue
                total = np.append(0, np.cumsum(removed))[windows.first_word]
                n_words, n_removed = np.diff(windows.first_word), np.diff(total)
                text = _without(data, bounds, windows.word_starts, windows.first_word, removed)
                if part.goes_on:
                    before.add(n_words[0], n_removed[0], text[0].as_py())
                    n_words, n_removed, text = [before.n_words], [before.n_removed], pa.array(["".join(before.texts)])
                passed = [batch.column("carried").slice(first, len(bounds) - 1)] if carried else []
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1), pa.array(n_words, pa.int64()),
                     pa.array(n_removed, pa.int64()), text, *passed], names)

    schema = f"doc_id {id_type}, n_words long, n_removed long, kept_text string"
    if carried:
        schema += f", carried {rows.schema['carried'].dataType.simpleString()}"
    names = ["doc_id", "n_words", "n_removed", "kept_text", *["carried"] * bool(carried)]
    return rows.join(owned.hint("shuffle_hash"), "doc_id", "left").mapInArrow(cut, schema)


def _without(data: np.ndarray, bounds: np.ndarray, word_starts: np.ndarray, first_word: np.ndarray,
             removed: np.ndarray) -> pa.Array:
    """The texts without the removed words and the white space behind each."""
    row_end = np.repeat(bounds[1:], np.diff(first_word))
    until = np.minimum(np.append(word_starts[1:], len(data)), row_end)
    change = np.zeros(len(data) + 1, dtype=np.int32)
    np.add.at(change, word_starts[removed], 1)
    np.add.at(change, until[removed], -1)
    keep = np.cumsum(change[:-1]) == 0
    offsets = np.append(0, np.cumsum(keep))[bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(data[keep]))
