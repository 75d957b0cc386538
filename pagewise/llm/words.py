"""Finding and hashing the words of many texts at once.

Texts arrive in Spark tasks as Arrow string columns.  These helpers work on the
bytes of a run of texts with numpy, so the cost is a few vector operations per
byte instead of a Python object per word.  Runs are cut at `RUN_BYTES`, which
bounds the memory of a task whatever the batch size and the length of a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

RUN_BYTES = (1 << 18) - 1

SPACE_BYTES = (*range(0x09, 0x0E), 0x20)


def byte_set(values) -> np.ndarray:
    """A 256-entry table that is true at the given byte values."""
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    return table


IS_SPACE = byte_set(SPACE_BYTES)

# Adds 0x20 to A-Z and leaves every other byte alone.
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[0x41:0x5B] += 0x20


def text_runs(column: pa.Array, run_bytes: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row bounds) for runs of rows of about `run_bytes`, or `RUN_BYTES`.

    A null text counts as empty.  A text longer than a run is a run of its own.
    """
    run_bytes = run_bytes or RUN_BYTES
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer or b"", dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + run_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


@dataclass
class Stretch:
    """A run of whole texts, or a part of a single long one."""

    #: The first text's row in the column.
    row: int
    data: np.ndarray
    bounds: np.ndarray
    #: Whether this part continues a text, and whether it ends it.
    goes_on: bool = False
    last: bool = True

    @property
    def partial(self) -> bool:
        return self.goes_on or not self.last


def text_stretches(column: pa.Array, overlap: int, separators: np.ndarray, run_bytes: int | None = None) -> Iterator[Stretch]:
    """Runs of texts as in `text_runs`, but with long texts cut into parts of about that size.

    Parts end between words, and each begins with the last `overlap` words of the one before.
    So every run of overlap + 1 words lies whole in exactly one part.
    """
    run_bytes = run_bytes or RUN_BYTES
    for row, data, bounds in text_runs(column, run_bytes):
        begin, size = 0, run_bytes
        while begin + size < len(data) and len(bounds) == 2:
            gap = separators[data[begin : begin + size]]
            starts = np.flatnonzero(~gap & np.append(True, gap[:-1]))
            if len(starts) < 2 * overlap + 2:
                size *= 2  # very long words
                continue
            yield Stretch(row, data[begin : begin + starts[-1]], np.array([0, starts[-1]]), begin > 0, False)
            begin, size = begin + int(starts[-1 - overlap]), run_bytes
        yield Stretch(row, data[begin:], bounds if not begin else np.array([0, len(data) - begin]), begin > 0)


def word_spans(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray):
    """Start and end of every maximal run of non-separator bytes, and each row's first word.

    Words never reach over a row's end.  `first[i]:first[i + 1]` are the words of row i.
    """
    inside = ~separators[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] = inside[heads]
    tails = bounds[1:][bounds[1:] > 0] - 1
    finishes[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all bits depend on all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=4)
def _powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random byte values, and the powers of a random odd base and of its inverse."""
    rng = np.random.default_rng(seed)
    byte_values = rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    base = int(rng.integers(1, 2**62)) * 8 + 5
    up, down = np.ones(size + 1, dtype=np.uint64), np.ones(size + 1, dtype=np.uint64)
    up[1:], down[1:] = np.uint64(base % 2**64), np.uint64(pow(base, -1, 2**64))
    return byte_values, np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from prefix sums of a rolling polynomial."""
    size = 1 << max(RUN_BYTES.bit_length(), int(len(data)).bit_length())
    byte_values, up, down = _powers(seed, size)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(byte_values[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: np.ndarray, length: int, seed: int) -> np.ndarray:
    """A 64-bit hash of every run of `length` consecutive word hashes.

    Blocks of 2k words join two blocks of k words, so the cost grows with the
    logarithm of `length`.  The two largest blocks that cover a window overlap.
    """
    count = max(len(words) - length + 1, 0)
    base = int(np.random.default_rng(seed).integers(1, 2**62)) * 8 + 3
    block, size = words, 1
    while 2 * size <= length:
        block = block[:-size] * np.uint64(pow(base, size, 2**64)) + block[size:]
        size *= 2
    rest = length - size
    return mix(block[:count] * np.uint64(pow(base, length, 2**64)) + block[rest : rest + count])
