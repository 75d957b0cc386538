"""Finding benchmark passages in documents with Wu-Manber multi-pattern search.

A pattern is a window of `length` consecutive words of a benchmark item; an item of
fewer words is one pattern.  The search reads a text by blocks of two words.  A shift
table says how far the search may jump after a block: a block that is in no pattern
skips nearly a whole window.  Where a pattern may end, the hash of its last block
selects the patterns to try, the hash of the first block thins them out, and a direct
comparison of the words confirms an occurrence.  The tables are sorted arrays over the
benchmark's own bytes, so they take a few times its size.

Many stretches of text are searched at the same time, one numpy lane each, so the
jumps of the algorithm become a few dozen vector steps for megabytes of text.

The benchmark is read in portions of about `PORTION_BYTES`, each sent to all tasks
and searched for in a pass of its own, so its size isn't bounded.  Long texts are searched
in parts that overlap by a window.

A null or empty text has no words; an item without words has no pattern.  Items that
share an item_id count as one.  Rows that repeat a doc_id are searched each on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.storage import stored
from pagewise.llm.words import LOWER_ASCII, byte_set, mix, text_runs, text_stretches, word_hashes, word_spans

PORTION_BYTES = 8 << 20
LANE_WORDS = 256
SHIFT_BITS = 18
#: Everything of ASCII but digits and lower-case letters; texts are lower-cased first.
SEPARATORS = byte_set([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
#: The same for texts as they are.
RAW_SEPARATORS = SEPARATORS[LOWER_ASCII]


def text_words(data: np.ndarray, bounds: np.ndarray):
    """Lower-cased bytes, word starts, word ends, hashes, and each row's first word."""
    data = LOWER_ASCII[data]
    starts, ends, first_word = word_spans(data, bounds, SEPARATORS)
    return data, starts, ends, word_hashes(data, starts, ends, seed=5), first_word


def blocks(words: np.ndarray) -> np.ndarray:
    """Entry i is the hash of words i - 1 and i; entry 0 stands for nothing."""
    joined = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    return np.append(np.zeros(min(len(words), 1), dtype=np.uint64), joined)


@dataclass
class Words:
    """Lower-cased bytes with the start, end and hash of each word, and the first word of each text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first_word: np.ndarray

    def bytes_of(self, words: np.ndarray) -> np.ndarray:
        """The bytes of the given words, one behind the other."""
        sizes = self.ends[words] - self.starts[words]
        return self.data[np.repeat(self.starts[words] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def same_words(one: Words, at: np.ndarray, two: Words, other: np.ndarray, length: int) -> np.ndarray:
    """Whether the `length` words of `one` from each of `at` are those of `two` from `other`, byte by byte."""
    equal = np.ones(len(at), dtype=bool)
    for k in range(length):
        left = np.flatnonzero(equal)
        a, b = at[left] + k, other[left] + k
        sizes = one.ends[a] - one.starts[a]
        fits = sizes == two.ends[b] - two.starts[b]
        equal[left[~fits]] = False
        left, a, b, sizes = left[fits], a[fits], b[fits], sizes[fits]
        differs = np.append(0, np.cumsum(one.bytes_of(a) != two.bytes_of(b)))
        ends = np.cumsum(sizes)
        equal[left] = differs[ends] == differs[ends - sizes]
    return equal


class PatternTable:
    """Wu-Manber tables for the patterns of one length, as sorted arrays.

    `keys` are the patterns' bucket hashes in order, `first` their first words in the
    benchmark, and `items[members[i]:members[i + 1]]` the items that hold pattern i.
    """

    def __init__(self, length: int, words: Words, first: np.ndarray, items: np.ndarray):
        self.length, self.block = length, min(2, length)
        own = self.symbols(words.hashes)
        self.shift = np.full(1 << SHIFT_BITS, length - self.block + 1, dtype=np.uint8)
        for at in range(self.block - 1, length):  # later blocks allow shorter jumps and overwrite longer ones
            self.shift[own[first + at] >> np.uint64(64 - SHIFT_BITS)] = min(length - 1 - at, 255)
        keys = self.buckets(own, first + length - 1)
        order = np.argsort(keys, kind="stable")
        keys, first, items = keys[order], first[order], items[order]
        again = np.append(False, keys[1:] == keys[:-1])
        repeated = np.flatnonzero(again)
        again[repeated] = same_words(words, first[repeated], words, first[repeated - 1], length)
        new = np.flatnonzero(~again)
        self.keys, self.first = keys[new], first[new].astype(np.int32)
        self.members, self.items = np.append(new, len(items)).astype(np.int32), items.astype(np.int32)

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        return blocks(hashes) if self.block == 2 else hashes

    def buckets(self, symbols: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The bucket of the windows that end at `last`: their last block, thinned out by the first."""
        return symbols[last] ^ mix(symbols[last - self.length + self.block])

    def occurrences(self, text: Words, benchmark: Words) -> tuple[np.ndarray, np.ndarray]:
        """(first word in the text, pattern) of all patterns found."""
        symbols = self.symbols(text.hashes)
        at = np.arange(self.length - 1, len(symbols), LANE_WORDS)
        until = np.minimum(at + LANE_WORDS, len(symbols))
        found = [np.zeros(0, dtype=np.int64)]
        while len(at):
            step = self.shift[(symbols[at] >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)]
            found.append(at[step == 0])
            at = at + np.maximum(step, 1)
            going = at < until
            at, until = at[going], until[going]
        last = np.concatenate(found)
        begin = last - self.length + 1
        inside = begin >= text.first_word[np.searchsorted(text.first_word, last, side="right") - 1]
        begin, bucket = begin[inside], self.buckets(symbols, last[inside])
        low, high = (np.searchsorted(self.keys, bucket, side=side) for side in ("left", "right"))
        times = high - low
        begin = np.repeat(begin, times)
        pattern = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        equal = same_words(text, begin, benchmark, self.first[pattern].astype(np.int64), self.length)
        return begin[equal], pattern[equal]


def compile_patterns(texts: pa.Array, items: np.ndarray, length: int) -> tuple[Words, list[PatternTable]]:
    """The words of a benchmark's texts, and a table for each pattern length; `items` numbers the texts' items."""
    parts, size, count, firsts = [], 0, 0, [np.zeros(1, dtype=np.int64)]
    for _, data, bounds in text_runs(texts):
        data, starts, ends, hashes, first_word = text_words(data, bounds)
        parts.append((data, starts + size, ends + size, hashes))
        firsts.append(first_word[1:] + count)
        size, count = size + len(data), count + len(starts)
    if not count:
        return None, []
    words = Words(*map(np.concatenate, zip(*parts)), np.concatenate(firsts))
    per_text = np.diff(words.first_word)
    lengths, tables = np.minimum(per_text, length), []
    for own in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == own)
        windows = per_text[rows] - own + 1
        first = np.repeat(words.first_word[rows] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        tables.append(PatternTable(own, words, first, np.repeat(items[rows], windows)))
    words.hashes = None  # only the tables need them
    return words, tables


def _occurrences(docs: DataFrame, items: DataFrame, length: int) -> DataFrame:
    """Per document: doc_id, n_words, the places of its hit words and the items found."""
    benchmark = items.toArrow()
    # Items that share an id are one.
    named = benchmark.column("item_id").combine_chunks().dictionary_encode(null_encoding="encode")
    shared = docs.sparkSession.sparkContext.broadcast(
        (named.dictionary, *compile_patterns(benchmark.column("text"), named.indices.to_numpy(), length)))
    id_type, item_type = (field.dataType.simpleString() for field in (docs.schema["doc_id"], items.schema["item_id"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, words, tables = shared.value
        for batch in batches:
            before, kept = 0, []
            for part in text_stretches(batch.column(1), length - 1, RAW_SEPARATORS):
                text = Words(*text_words(part.data, part.bounds))
                rows, total = len(part.bounds) - 1, np.diff(text.first_word)
                # Words that the part before had too are counted there.
                offset = before - (length - 1) * part.goes_on - text.first_word[:-1]
                hits, items = [np.zeros((0, 2), dtype=np.int64)], [np.zeros((0, 2), dtype=np.int64)]
                if part.goes_on:
                    hits, items, total = [*hits, kept[0]], [*items, kept[1]], total + before - (length - 1)
                for table in tables:
                    begin, pattern = table.occurrences(text, words)
                    row = np.searchsorted(text.first_word, begin, side="right") - 1
                    place = (begin + offset[row])[:, None] + np.arange(table.length)
                    hits.append(np.column_stack([np.repeat(row, table.length), place.ravel()]))
                    found = np.unique(np.column_stack([row, pattern]), axis=0)
                    many = table.members[found[:, 1] + 1] - table.members[found[:, 1]]
                    member = np.repeat(table.members[found[:, 1]] - np.cumsum(many) + many, many) + np.arange(many.sum())
                    items.append(np.column_stack([np.repeat(found[:, 0], many), table.items[member]]))
                hits, items = (np.unique(np.concatenate(pairs), axis=0) for pairs in (hits, items))
                if not part.last:
                    before, kept = int(total[0]), [hits, items]
                    continue
                before, kept = 0, []
                hit_bounds, item_bounds = (np.searchsorted(pairs[:, 0], np.arange(rows + 1)).astype(np.int32) for pairs in (hits, items))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.row, rows), pa.array(total),
                     pa.ListArray.from_arrays(pa.array(hit_bounds), pa.array(hits[:, 1].astype(np.int32))),
                     pa.ListArray.from_arrays(pa.array(item_bounds), names.take(pa.array(items[:, 1])))],
                    ["doc_id", "n_words", "hit_words", "item_ids"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, n_words long, hit_words array<int>, item_ids array<{item_type}>")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, length: int = 13, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Per document: doc_id, n_words, n_hit, item_ids and contaminated.

    `item_ids` are the items with a pattern in the document, sorted as strings.  A
    document is contaminated if patterns cover a twentieth of its words or more.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    items = benchmark.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    portions = -(-size // PORTION_BYTES) or 1
    if portions == 1:
        hits = _occurrences(docs, items, length)
    else:
        # Rows are numbered, so those that share a doc_id stay apart when the passes are put together.
        numbered = F.struct("doc_id", F.monotonically_increasing_id().alias("row"))
        docs = stored(docs.select(numbered.alias("doc_id"), "text"), "numbered-documents")
        portion = F.pmod(F.xxhash64("item_id", "text"), F.lit(portions))
        passes = [stored(_occurrences(docs, items.where(portion == i), length).where(F.lit(i == 0) | (F.size("hit_words") > 0)),
                         "benchmark-pass") for i in range(portions)]
        hits = reduce(DataFrame.union, passes).groupBy("doc_id").agg(
            F.max("n_words").alias("n_words"),
            F.array_distinct(F.flatten(F.collect_list("hit_words"))).alias("hit_words"),
            F.array_distinct(F.flatten(F.collect_list("item_ids"))).alias("item_ids")).withColumn("doc_id", F.col("doc_id.doc_id"))
    hits = hits.withColumn("n_hit", F.size("hit_words").cast("long"))
    return hits.select(
        "doc_id", "n_words", "n_hit",
        F.array_sort(F.transform("item_ids", lambda item: item.cast("string"))).alias("item_ids"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
