"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy hashing.

A fingerprint has 64 bits; a bit is set if it is set in over half the hashes of the
text's shingles.  Two fingerprints are linked if few bits differ.  To find links
without comparing all pairs, a fingerprint is cut into three segments, each padded
to the 23 bits of the perfect binary Golay code.  Every 23-bit word lies within
three bits of exactly one codeword, so words that differ in one bit can be brought
together under the index of a codeword: one side is decoded as it is, the other
also with each of its bits flipped.

With at most four differing bits, either a segment is equal, or two segments differ
in one bit each.  Equal segments are a key of their own; for each pair of segments
the two codeword indices together are the other.  Every candidate is verified on its
differing bits.  Equal fingerprints are joined into one before any pair is formed.

Texts with fewer words than a shingle have their whole word sequence as the only
shingle.  Null, empty and blank texts have fingerprint zero and link like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.storage import stored
from pagewise.llm.words import IS_SPACE, LOWER_ASCII, text_stretches, word_spans
from pagewise.operators.components import connected_components

#: First bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_DIFFERING_BITS = 4
#: Generator polynomial of the (23, 12) Golay code.
GOLAY_GENERATOR = 0xC75
#: Fingerprints with one key that a task compares at a time.
BUCKET = 4096
#: Buckets up to this size are compared all at once, pair by pair.
SMALL_BUCKET = 16
#: Fingerprints that more than one in so many documents has are joined by broadcast; there are fewer of them than this.
MOST_CROWDED = 1000


def simhashes(texts: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text of an Arrow column, as unsigned 64-bit numbers."""
    hash_of = partial(xxhash.xxh64_intdigest, seed=42)
    result = np.zeros(len(texts), dtype=np.uint64)
    ones, total = np.zeros(64, dtype=np.int64), 0
    for stretch in text_stretches(texts, shingle - 1, IS_SPACE):
        first, bounds, data = stretch.row, stretch.bounds, LOWER_ASCII[stretch.data]
        starts, ends, first_word = word_spans(data, bounds, IS_SPACE)
        if not len(starts):
            continue
        # The words of a row, joined by one space each.
        kept = ~IS_SPACE[data]
        gaps = starts[starts > 0] - 1
        data[gaps[~kept[gaps]]] = 0x20
        kept[gaps] = True
        place = np.cumsum(kept) - 1
        starts, ends, joined = place[starts], place[ends - 1] + 1, data[kept].tobytes()

        words = np.diff(first_word)
        shingles = np.where(words > shingle, words - shingle + 1, np.minimum(words, 1))
        at = np.cumsum(shingles) - shingles
        begin = np.arange(shingles.sum()) - np.repeat(at - first_word[:-1], shingles)
        until = begin + np.repeat(np.minimum(words, shingle), shingles) - 1
        hashes = np.array([hash_of(joined[a:b]) for a, b in zip(starts[begin].tolist(), ends[until].tolist())],
                          dtype=np.uint64)
        if stretch.partial:  # the parts of a long text are summed
            ones, total = ones + _bit_counts(hashes), total + len(hashes)
            if stretch.last:
                result[first] = _majority(ones, total)
                ones, total = np.zeros(64, dtype=np.int64), 0
            continue
        rows = np.flatnonzero(shingles)
        result[first + rows] = [
            _majority(_bit_counts(hashes[a : a + n]), n) for a, n in zip(at[rows].tolist(), shingles[rows].tolist())]
    return result


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.sum(axis=0, dtype=np.int64)


def _majority(ones: np.ndarray, total: int) -> int:
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id and its fingerprint as a signed long."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(simhashes(batch.column(1), shingle).view(np.int64))], ["doc_id", "fingerprint"])

    return rows.mapInArrow(hashed, f"doc_id {id_type}, fingerprint long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit words by the generator polynomial."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GOLAY_GENERATOR << (bit - 11))
    return words


@lru_cache(maxsize=1)
def _errors() -> np.ndarray:
    """The pattern of at most three wrong bits for each remainder."""
    single = np.append(0, 1 << np.arange(23))
    patterns = np.unique(single[:, None, None] ^ single[None, :, None] ^ single[None, None, :])
    errors = np.zeros(1 << 11, dtype=np.int64)
    errors[_remainder(patterns)] = patterns
    return errors


def codeword_index(words: np.ndarray) -> np.ndarray:
    """The 12-bit index of the codeword within three bits of each 23-bit word."""
    return (words ^ _errors()[_remainder(words)]) >> 11


def keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(which value, key) for all keys of the fingerprints `values`."""
    parts = [((values >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    everyone = np.arange(len(values))
    found, plain, near = [], [], []
    for kind, ((_, width), part) in enumerate(zip(SEGMENTS, parts)):
        found.append((everyone, part | kind << 32))
        plain.append(codeword_index(part))
        flips = np.append(0, 1 << np.arange(width))
        around = codeword_index((part[:, None] ^ flips[None, :]).ravel())
        near.append(np.unique(np.repeat(everyone, len(flips)) << 12 | around))
    for kind, (a, b) in enumerate(((0, 1), (0, 2), (1, 2)), start=len(SEGMENTS)):
        # Of two fingerprints one bit apart in both segments, one meets the other's plain
        # index in segment a with a flipped bit, and is met in segment b the same way.
        who = near[a] >> 12
        found.append((who, (near[a] & 0xFFF) << 12 | plain[b][who] | kind << 32))
        who = near[b] >> 12
        found.append((who, plain[a][who] << 12 | (near[b] & 0xFFF) | kind << 32))
    return np.concatenate([w for w, _ in found]), np.concatenate([k for _, k in found])


def keyed(values: DataFrame) -> DataFrame:
    """A row (key, fingerprint) for every key of every fingerprint."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0)
            which, key = keys(own.to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(key), own.take(pa.array(which))], ["key", "fingerprint"])

    return values.select("fingerprint").mapInArrow(explode, "key long, fingerprint long")


def spanning_links(values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all `values` which differ in `most` bits or fewer, one less than there are values at most."""
    one, two, left = [], [], np.unique(values)
    while len(left):
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            group = reached.pop()
            for value in group:
                near = np.bitwise_count(left ^ value) <= most
                if near.any():
                    one.append(np.full(int(near.sum()), value))
                    two.append(left[near])
                    reached.append(left[near])
                    left = left[~near]
    none = np.zeros(0, dtype=np.uint64)
    return np.concatenate([none, *one]), np.concatenate([none, *two])


def linked_in_buckets(groups: np.ndarray, values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links within each run of equal `groups`: all of them in small runs, spanning ones in large runs."""
    cuts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    sizes = np.diff(np.append(cuts, len(groups)))
    size_of = np.repeat(sizes, sizes)
    one, two = [], []
    rows = np.flatnonzero((size_of > 1) & (size_of <= SMALL_BUCKET))
    for step in range(1, SMALL_BUCKET):
        rows = rows[rows + step < len(groups)]
        rows = rows[groups[rows + step] == groups[rows]]
        if not len(rows):
            break
        near = rows[np.bitwise_count(values[rows] ^ values[rows + step]) <= most]
        one.append(values[near])
        two.append(values[near + step])
    for at in np.flatnonzero(sizes > SMALL_BUCKET):
        links = spanning_links(values[cuts[at] : cuts[at] + sizes[at]], most)
        one.append(links[0])
        two.append(links[1])
    none = np.zeros(0, dtype=np.uint64)
    return np.concatenate([none, *one]), np.concatenate([none, *two])


def links(values: DataFrame, most: int = MOST_DIFFERING_BITS) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints at most `most` bits apart.

    `values` is read twice: pass a stored table.  Buckets of over `BUCKET` fingerprints
    are cut into parts, and each pair of parts is a bucket of its own.
    """
    if most > MOST_DIFFERING_BITS:
        raise ValueError(f"the keys bring together fingerprints {MOST_DIFFERING_BITS} bits apart, not {most}")
    rows = keyed(values)
    crowded = (rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUCKET)
               .select("key", F.ceil(F.col("n") / BUCKET).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.least(other, own) * F.col("parts") + F.greatest(other, own))
    dealt = (rows.join(crowded, "key", "left")
             .select("key", "fingerprint", F.explode(F.when(F.col("parts") > 1, pairs).otherwise(F.array(F.lit(0)))).alias("pair"))
             .repartition("key", "pair").sortWithinPartitions("key", "pair"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def found(table: pa.Table) -> pa.RecordBatch:
            key, pair = table.column(0).to_numpy(), table.column(2).to_numpy()
            groups = np.cumsum(np.append(True, (key[1:] != key[:-1]) | (pair[1:] != pair[:-1])))
            one, two = linked_in_buckets(groups, table.column(1).to_numpy().view(np.uint64), most)
            both = np.unique(np.stack([np.minimum(one, two), np.maximum(one, two)]), axis=1).view(np.int64)
            both = both[:, both[0] != both[1]]
            return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], ["src", "dst"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]).combine_chunks() if held is not None else table
            key, pair = table.column(0).to_numpy(), table.column(2).to_numpy()
            last = int(np.argmax((key == key[-1]) & (pair == pair[-1])))  # the last bucket may go on
            if last:
                yield found(table.slice(0, last))
            held = table.slice(last)
        if held is not None:
            yield found(held)

    return dealt.mapInArrow(link, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, most: int = MOST_DIFFERING_BITS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id, fingerprint (a signed long) and component_id.

    The component is named by the smallest doc_id that links lead to, the document
    itself included.
    """
    own = stored(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    classes = stored(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")),
                     "fingerprint-classes")
    groups = connected_components(links(classes, most)).select(F.col("node").alias("fingerprint"), "component")
    merged = classes.join(groups, "fingerprint")
    names = merged.groupBy("component").agg(F.min("first_id").alias("component_id"))
    renamed = merged.join(names, "component").select("fingerprint", "component_id")
    named = stored(classes.join(renamed, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"), "n"), "fingerprint-groups")

    # Fingerprints that many documents share would bring them all to one task; these few are sent to the documents instead.
    crowd = max((classes.agg(F.sum("n")).first()[0] or 0) // MOST_CROWDED, 1)
    crowded, others = (named.where(F.col("n") > crowd).drop("n"), named.where(F.col("n") <= crowd).drop("n"))
    rows = own.join(F.broadcast(crowded.withColumn("crowded", F.lit(True))), "fingerprint", "left")
    alone = rows.where("crowded IS NULL").select("doc_id", "fingerprint").join(others, "fingerprint")
    return rows.where("crowded").drop("crowded").unionByName(alone).select("doc_id", "fingerprint", "component_id")
