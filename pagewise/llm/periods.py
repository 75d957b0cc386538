"""Finding passages that repeat themselves over and over, and cutting them to one round.

A run is a stretch of consecutive words with smallest period p (words p apart are
equal) that holds three periods and `LEAST_WORDS` words or more, and that no
neighbouring word extends.  All runs of a text are found, those inside others included:

- Periods up to `SCANNED` are found by comparing the text with itself at each lag.
- Longer ones are found by minimizers, one scale of periods after another.  The grams of
  a scale are as long as its longest period, so inside a run a gram recurs at the period
  and nowhere between.  The smallest gram of a window recurs with the window: a run of
  three periods holds a minimizer and its next equal at the distance of the period.
  Such pairs are the seeds that are extended word by word.

Words are compared as numbers that stand for their exact bytes.  Texts of a batch lie one
behind the other with a number of its own after each, so no run crosses a text's end.

Null, empty and blank texts have no words and no runs.  Rows are judged each on its own,
so repeated or missing ids change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.words import IS_SPACE, mix, text_runs, window_hashes, word_spans

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Longest period that is found by comparing at each lag.
SCANNED = 16
POSITION = np.uint64((1 << 28) - 1)


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The same number for equal words, counted from 0."""
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int64)
    words = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[~IS_SPACE[data]])])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def is_repetition(root: np.ndarray) -> bool:
    """Whether a sequence is a shorter one repeated."""
    size, left, factor = len(root), len(root), 2
    while left > 1:
        if factor * factor > left:
            factor = left
        if left % factor == 0:
            shorter = size // factor
            if (root[shorter:] == root[:-shorter]).all():
                return True
            while left % factor == 0:
                left //= factor
        factor += 1
    return False


def least_length(period: int) -> int:
    return max(LEAST_WORDS, LEAST_PERIODS * period)


def scan_lag(words: np.ndarray, lag: int) -> list[tuple[int, int, int]]:
    """(start, length, lag) of all stretches that equal themselves `lag` words on."""
    wanted = least_length(lag) - lag
    if len(words) < wanted + lag:
        return []
    same, size = words[lag:] == words[:-lag], 1
    while 2 * size <= wanted:
        same = same[:-size] & same[size:]
        size *= 2
    rest = wanted - size
    hits = np.flatnonzero(same[: len(same) - rest] & same[rest:])
    if not len(hits):
        return []
    breaks = np.flatnonzero(np.diff(hits) > 1)
    first, last = hits[np.append(0, breaks + 1)], hits[np.append(breaks, len(hits) - 1)]
    return [(a, b - a + wanted + lag, lag) for a, b in zip(first.tolist(), last.tolist())]


def matching(one: np.ndarray, two: np.ndarray) -> int:
    """How many of the first entries are equal."""
    size = min(len(one), len(two))
    one, two, at, step = one[:size], two[:size], 0, 64
    while at < size:
        different = one[at : at + step] != two[at : at + step]
        if different.any():
            return at + int(np.argmax(different))
        at, step = at + step, 2 * step
    return size


def minimizers(grams: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest gram of each `window` neighbouring ones; of equal ones, the first."""
    ranked = (grams & ~POSITION) | np.arange(len(grams), dtype=np.uint64)
    size = 1
    while 2 * size <= window:
        ranked = np.minimum(ranked[:-size], ranked[size:])
        size *= 2
    rest = window - size
    place = (np.minimum(ranked[: len(ranked) - rest], ranked[rest:]) & POSITION).astype(np.int64)
    return place[np.append(True, place[1:] != place[:-1])] if len(place) else place


def scan_scale(words: np.ndarray, low: int, high: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of stretches with a period over `low` and up to `high`."""
    window = 2 * (low + 1) - high + 1  # with a gram, two of the shortest periods
    if len(words) < 3 * (low + 1):
        return []
    grams = window_hashes(mix(words.astype(np.uint64)), high, seed=6)
    if len(grams) < window:
        return []
    place = minimizers(grams, window)
    order = np.argsort(grams[place], kind="stable")
    one, two = place[order[:-1]], place[order[1:]]
    seeds = (grams[one] == grams[two]) & (two - one > low) & (two - one <= high)
    one, lag = one[seeds], (two - one)[seeds]
    order = np.lexsort((one, lag))
    found, last_lag, until = [], 0, 0
    for at, own in zip(one[order].tolist(), lag[order].tolist()):
        if own == last_lag and at < until:
            continue  # in the stretch just found
        start = at - matching(words[:at][::-1], words[own : at + own][::-1])
        until, last_lag = at + matching(words[at:], words[at + own :]), own
        if until + own - start >= least_length(own):
            found.append((start, until + own - start, own))
    return found


def runs_of_texts(words: np.ndarray, first_word: np.ndarray) -> np.ndarray:
    """All runs as (text, start, period, length), in this order; `first_word` bounds the texts' words."""
    sizes = np.diff(first_word)
    text = np.arange(len(sizes))
    # The number after each text occurs nowhere else.
    words = np.insert(words, first_word[1:], -1 - text)
    bounds = first_word + np.arange(len(first_word))
    found = []

    def keep(stretches: list[tuple[int, int, int]]) -> None:
        for start, length, period in stretches:
            if not is_repetition(words[start : start + period]):
                own = int(np.searchsorted(bounds, start, side="right")) - 1
                found.append((int(text[own]), start - int(bounds[own]), period, length))

    def drop_shorter_than(least: int) -> None:
        nonlocal words, text, bounds, sizes
        long = sizes >= least
        if not long.all():
            words = words[np.repeat(long, sizes + 1)]
            text, sizes = text[long], sizes[long]
            bounds = np.append(0, np.cumsum(sizes + 1))

    for lag in range(1, SCANNED + 1):
        drop_shorter_than(least_length(lag))
        keep(scan_lag(words, lag))
    low = SCANNED
    while True:
        drop_shorter_than(least_length(low + 1))
        if not len(words):
            break
        high = low + low // 2
        keep(scan_scale(words, low, high))
        low = high
    return np.array(sorted(found), dtype=np.int64).reshape(-1, 4)


def _collapsed(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, first_word: np.ndarray,
               dropped: np.ndarray) -> pa.Array:
    """The words that stay, joined by one space each."""
    starts, ends = starts[~dropped], ends[~dropped]
    heads = np.append(0, np.cumsum(~dropped))[first_word]
    data = data.copy()
    inner = np.ones(len(starts), dtype=bool)
    inner[heads[:-1][heads[:-1] < len(starts)]] = False
    begin = starts - inner  # with the white space before all but a text's first word
    data[begin[inner]] = 0x20
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[begin] += 1
    change[ends[ends < len(data)]] -= 1
    keep = np.cumsum(change[:-1], dtype=np.int8) > 0
    offsets = np.append(0, np.cumsum(keep))[bounds].astype(np.int64)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(data[keep])).cast(pa.string())


def find_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id, n_words, runs and collapsed_text.

    `runs` has the start, length and period of each run in words, by start and period.  In
    `collapsed_text` every run is cut to its first period, and words are joined by one space.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_runs(batch.column(1)):
                starts, ends, first_word = word_spans(data, bounds, IS_SPACE)
                runs = runs_of_texts(word_numbers(data, starts, ends), first_word)
                text, start, period, length = runs.T
                change = np.zeros(len(starts) + 1, dtype=np.int64)
                np.add.at(change, first_word[text] + start + period, 1)
                np.add.at(change, first_word[text] + start + length, -1)
                dropped = np.cumsum(change[:-1]) > 0
                structs = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)],
                                                     fields=list(run_type))
                offsets = np.searchsorted(text, np.arange(len(bounds))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1), pa.array(np.diff(first_word)),
                     pa.ListArray.from_arrays(pa.array(offsets), structs),
                     _collapsed(data, bounds, starts, ends, first_word, dropped)],
                    ["doc_id", "n_words", "runs", "collapsed_text"])

    return rows.mapInArrow(search, f"doc_id {id_type}, n_words long, "
                                   "runs array<struct<start:long,length:long,period:long>>, collapsed_text string")
