"""Dealing documents into shards of nearly equal size by histogram sort.

Documents are sorted by a hash of their text, then of their id, and cut at
splitters.  The splitters are found before any text moves: each round counts the
exact bytes below evenly spaced probes of the key, and looks closer only between
the probes around a splitter that is still off by more than the tolerance.  Then
the documents are exchanged once and written, a folder of files for each shard.

Equal texts have equal hashes, so they share a shard unless their group alone is
too large for the tolerance; only then is it cut, by id.

The size of a document is the number of bytes of its text plus a fixed overhead.
A null text counts as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.numbering import number_within
from pagewise.llm.storage import stored
from pagewise.session import scratch_folder

KEY_BITS = 60
PROBE_BITS = 10


def _hash(column: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 64 - KEY_BITS)


def _size(text: Column, overhead: int) -> Column:
    return (F.octet_length(text) + overhead).cast("long")


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """The smallest (text_key, id_key) of shards 1 to `shards` - 1.

    `keys` has text_key, id_key and size, and is read once per round.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    wanted = {s: total * s / shards for s in range(1, shards)}
    settled: dict[int, tuple[int, int]] = {}
    # Open splitters, by the stretch of keys they lie in: (text_key, id_key) and the bytes before it.
    stretches = {(0, 0): (0, list(wanted))}
    for column, fixed in (("text_key", False), ("id_key", True)):
        for shift in range(KEY_BITS - PROBE_BITS, -1, -PROBE_BITS):
            if not stretches:
                return [settled[s] for s in range(1, shards)]
            probe = F.shiftright(column, shift)
            where = [F.shiftright(column, shift + PROBE_BITS) == k[fixed] >> shift + PROBE_BITS for k in stretches]
            if fixed:
                where = [w & (F.col("text_key") == k[0]) for w, k in zip(where, stretches)]
            near = where[0]
            for other in where[1:]:
                near = near | other
            groups = ["text_key", probe.alias("probe")] if fixed else [probe.alias("probe")]
            # At most 2**PROBE_BITS rows for each open splitter.
            counted = keys.where(near).groupBy(*groups).agg(F.sum("size").alias("size")).collect()
            refined = {}
            for start, (before, open_splitters) in stretches.items():
                prefix = start[fixed] >> shift + PROBE_BITS
                own = sorted((r["probe"], r["size"]) for r in counted
                             if r["probe"] >> PROBE_BITS == prefix and (not fixed or r["text_key"] == start[0]))
                for s in open_splitters:
                    below = before
                    for value, size in own:
                        if below + size >= wanted[s]:
                            break
                        below += size
                    here = (start[0], value << shift) if fixed else (value << shift, 0)
                    after = (start[0], value + 1 << shift) if fixed else (value + 1 << shift, 0)
                    nearest = min((abs(below - wanted[s]), here), (abs(below + size - wanted[s]), after))
                    if nearest[0] <= tolerance * total / shards or (fixed and shift == 0):
                        settled[s] = nearest[1]
                    else:
                        refined.setdefault(here, (below, []))[1].append(s)
            stretches = refined
    return [settled[s] for s in range(1, shards)]


def shard_documents(docs: DataFrame, shards: int = 24, overhead: int = 8, tolerance: float = 0.01,
                    id_column: str = "doc_id", text_column: str = "text", out: str | None = None) -> DataFrame:
    """Writes the documents into shards and returns them as read back from there.

    The files are under `<out>/shard=<number>`; `out` must be new and is a scratch folder by default.
    Per document: doc_id, size, text_crc32, shard, slot, its place in the shard from 0 without gaps,
    and document, the whole row.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.col(id_column).alias("doc_id"), F.crc32(text).alias("text_crc32"), _size(text, overhead).alias("size"),
                        _hash(text).alias("text_key"), _hash(F.col(id_column)).alias("id_key"), F.struct("*").alias("document"))
    keys = stored(keyed.select("text_key", "id_key", "size"), "shard-keys")
    shard = F.lit(0)
    if not keys.isEmpty():
        for text_key, id_key in find_splitters(keys, shards, tolerance):
            behind = (F.col("text_key") > text_key) | ((F.col("text_key") == text_key) & (F.col("id_key") >= id_key))
            shard = shard + behind.cast("int")
    placed = keyed.select("doc_id", "text_crc32", shard.alias("shard"), "document")
    numbered = number_within(placed, "shard", ["doc_id", "text_crc32"], "slot").select("document", "slot", "shard")
    out = out or scratch_folder(docs.sparkSession, "shards")
    numbered.write.partitionBy("shard").parquet(out)
    rows = docs.sparkSession.read.schema(numbered.schema).parquet(out)
    text = F.coalesce(F.col("document")[text_column], F.lit(""))
    return rows.select(
        F.col("document")[id_column].alias("doc_id"), _size(text, overhead).alias("size"),
        F.crc32(text).alias("text_crc32"), "shard", "slot", "document")
