"""Packing tokenised documents into sequences of a fixed length.

Every text becomes token ids and an end marker.  Texts longer than a sequence
are cut into full sequences and a remainder; nothing else is cut.  The pieces
are then packed by best-two-fit: a sequence is filled greedily with the largest
pieces that fit, and its smallest piece is exchanged for two unpacked pieces
when these fill the widened gap more tightly.

Only the length of a piece matters to the packing, and there are at most
`capacity` lengths.  So the plan is made on the number of pieces of each length,
a table of fixed size however many documents there are, as patterns ("so many
sequences hold pieces of these lengths").  Spark then numbers the pieces of
each length and looks up the place of each number in the plan.

Null and empty texts give one piece that holds the end marker alone.  Rows that
repeat a document are packed as documents of their own.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.numbering import number_within
from pagewise.llm.segment_ids import SegmentTokenizer
from pagewise.llm.storage import stored
from pagewise.llm.words import IS_SPACE, text_stretches

#: Long runs let more words share a look-up.
RUN_BYTES = 1 << 19
#: Where the pieces of a length go; see `plan_places`.
PLACES = pa.schema({"length": pa.int64(), "first": pa.int64(), "last": pa.int64(), "sequence": pa.int64(),
                    "per_sequence": pa.int32(), "offsets": pa.list_(pa.int64())})


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of every text: doc_id, piece, start, length and the CRC-32 of its ids.

    `tokenizer_path` is a file that the tokenizers library reads.  Ids are
    summed as little-endian unsigned 32-bit numbers.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start long, length long, ids_crc32 long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, parts = SegmentTokenizer(tokenizer_path), []
        for batch in batches:
            for stretch in text_stretches(batch.column(1), 0, IS_SPACE, RUN_BYTES):
                if not stretch.last:
                    parts += tokenizer.encode_run(stretch.data, stretch.bounds)
                    continue
                first = stretch.row
                row, piece, start, length, crc = [], [], [], [], []
                for i, ids in enumerate(tokenizer.encode_run(stretch.data, stretch.bounds)):
                    ids = np.concatenate([*parts, ids, np.array([end_id], dtype=np.uint32)])
                    parts = []
                    for k, at in enumerate(range(0, len(ids), capacity)):
                        part = ids[at : at + capacity]
                        row.append(first + i)
                        piece.append(k)
                        start.append(at)
                        length.append(len(part))
                        crc.append(zlib.crc32(part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return rows.mapInArrow(cut, schema)


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Patterns (number of sequences, piece lengths in each) that use up `counts`.

    A pattern is built once from the lengths still available and used for as
    many sequences as the counts allow, so the work grows with the number of
    distinct lengths, not of pieces.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    lengths = sorted(left)
    plan = []

    def take(length: int) -> None:
        left[length] -= 1
        if not left[length]:
            lengths.remove(length)

    def put_back(length: int) -> None:
        if not left[length]:
            insort(lengths, length)
        left[length] += 1

    def fitting(room: int) -> int | None:
        at = bisect_right(lengths, room)
        return lengths[at - 1] if at else None

    while lengths:
        pattern = [lengths[-1]]
        take(pattern[0])
        room = capacity - pattern[0]
        while (length := fitting(room)) is not None:
            pattern.append(length)
            take(length)
            room -= length
        if room and len(pattern) > 1:
            smallest = pattern[-1]
            pair = _tightest_pair(left, lengths, room + smallest)
            if pair and sum(pair) > smallest:
                pattern[-1:] = pair
                for length in pair:
                    take(length)
                put_back(smallest)
        used = {length: pattern.count(length) for length in pattern}
        more = min(left[length] // n for length, n in used.items())
        for length, n in used.items():
            if more:
                left[length] -= more * n
                if not left[length]:
                    lengths.remove(length)
        plan.append((more + 1, pattern))
    return plan


def _tightest_pair(left: dict[int, int], lengths: list[int], room: int) -> list[int] | None:
    """The two available lengths with the largest sum of at most `room`, larger first."""
    low, high, best = 0, bisect_right(lengths, room) - 1, None
    while low <= high:
        total = lengths[low] + lengths[high]
        if total > room or (low == high and left[lengths[low]] < 2):
            high -= 1
            continue
        if best is None or total > sum(best):
            best = [lengths[high], lengths[low]]
            if total == room:
                break
        low += 1
    return best


def plan_places(plan: list[tuple[int, list[int]]]) -> list[tuple[int, int, int, int, int, list[int]]]:
    """For each pattern and length: the numbers of pieces it takes, and where they go.

    Rows are (length, first number, last number, first sequence, pieces of that
    length in a sequence, their offsets).
    """
    numbered: dict[int, int] = {}
    places, sequence = [], 0
    for times, pattern in plan:
        offsets: dict[int, list[int]] = {}
        at = 0
        for length in pattern:
            offsets.setdefault(length, []).append(at)
            at += length
        for length, own in offsets.items():
            begin = numbered.get(length, 0)
            numbered[length] = begin + times * len(own)
            places.append((length, begin, numbered[length] - 1, sequence, len(own), own))
        sequence += times
    return places


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` with the sequence and the offset that each is packed at.

    `pieces` has a `length` of 1 to `capacity` and is read twice: pass a stored table.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = plan_places(best_two_fit(counts, capacity))
    # An Arrow table reaches Spark without Python workers, which a list of rows would need.
    places = spark.createDataFrame(pa.Table.from_pylist([dict(zip(PLACES.names, place)) for place in plan], PLACES))
    # One row per pattern and length, a few times `capacity` at most.
    numbered = number_within(pieces, "length", ["doc_id", "piece"], "number")
    ahead = F.col("number") - F.col("first")
    return (numbered.join(F.broadcast(places), "length")
            .where(F.col("number").between(F.col("first"), F.col("last")))
            .withColumn("sequence_id", F.col("sequence") + F.floor(ahead / F.col("per_sequence")))
            .withColumn("offset", F.element_at("offsets", (ahead % F.col("per_sequence") + 1).cast("int")))
            .select(*pieces.columns, "sequence_id", "offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every piece of every document with its place: doc_id, piece, start, length,
    ids_crc32, sequence_id and offset."""
    return pack(stored(token_pieces(docs, tokenizer_path, capacity, end_id), "pieces"), capacity)
