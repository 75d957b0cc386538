"""Approximate nearest neighbours by inner product, with balanced posting lists.

Lists are learned from a bounded sample by k-means with a surcharge on full lists, so that
dense regions get more lists instead of longer ones.  Every vector goes to its nearest list,
and one near a border also to the lists behind it.  A query reads the lists whose centres are
at most `QUERY_REACH` times as far as the nearest.  Centres are found by walking a graph that
links each to its neighbours and a few distant ones; it is small enough for every task.

Nearness by inner product becomes nearness by distance with one more component, which fills
each vector up to the largest norm and is zero for queries.

A list is searched in cells: parts of its vectors against blocks of its queries.  Their numbers
are estimated from the sample, so a list with a third of all vectors is searched by many tasks.
Within a cell, scores are matrix products; those returned are summed per pair in double precision.

Vectors that are null, zero, of another length than most, or hold null or non-finite components
take no part, nor do rows without an id.  Rows that share an id count as one, with the best score
of any of them.  Fewer candidates than wanted are all returned; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors that a list has on average, until there are `MOST_LISTS`, which bound the index's size.
LIST_ROWS = 100
MOST_LISTS = 4096
#: Vectors per list in the sample that lists are learned from.
SAMPLED = 16
#: Lists that hold a vector at most, and how much farther than the nearest they may be.
COPIES = 4
BORDER_REACH = 1.2
#: Lists that a query walks past, reads at least, and how much farther than the nearest they may be.
WALKED = 128
LEAST_READ = 12
QUERY_REACH = 1.22
#: Vectors and queries of a cell, roughly.
CELL_ROWS = 8192
#: Links of a centre: neighbours, then distant ones.
NEAR_LINKS, FAR_LINKS = 16, 4
STEP_ROWS = 512


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Arrow lists of one length as rows of doubles."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def filled(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Candidates with the component that brings them to the largest norm."""
    rest = np.sqrt(np.maximum(norm**2 - (vectors**2).sum(axis=1), 0))
    return np.column_stack([vectors, rest]).astype(np.float32)


def scaled(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Queries brought to the largest norm, which doesn't change the order of their neighbours."""
    sizes = np.sqrt((vectors**2).sum(axis=1, keepdims=True))
    return np.column_stack([vectors / sizes * norm, np.zeros(len(vectors))]).astype(np.float32)


def balanced_centres(sample: np.ndarray, lists: int, norm: float, rng: np.random.Generator, turns: int = 10) -> np.ndarray:
    """k-means whose full lists seem farther with every turn."""
    centres = sample[rng.choice(len(sample), lists, replace=False)]
    surcharge = np.zeros(lists, dtype=np.float32)
    for _ in range(turns):
        offset = (centres**2).sum(axis=1) + surcharge
        own = np.concatenate([np.argmin(offset - 2 * part @ centres.T, axis=1)
                              for part in np.array_split(sample, -(-len(sample) // 4096))])
        order, sizes = np.argsort(own, kind="stable"), np.bincount(own, minlength=lists)
        used = np.flatnonzero(sizes)
        sums = np.add.reduceat(sample[order], (np.cumsum(sizes) - sizes)[used], axis=0)
        centres = centres.copy()
        # On the sphere of the vectors, so that a dense list isn't farther than a wide one.
        centres[used] = sums * (norm / np.sqrt((sums**2).sum(axis=1, keepdims=True)).clip(1e-30))
        spread = ((sample - centres[own]) ** 2).sum(axis=1).mean()
        surcharge += np.float32(0.05 * spread) * (sizes * lists / len(sample) - 1).clip(-1, 4).astype(np.float32)
    return np.unique(centres, axis=0)


class PostingLists:
    """The centres, the graph that links them, and how each list is cut into cells."""

    def __init__(self, sample: np.ndarray, rows: int, queries: int, norm: float, seed: int = 11):
        rng = np.random.default_rng(seed)
        points = filled(sample, norm)
        lists = min(max(rows // LIST_ROWS, 1), MOST_LISTS, len(points))
        self.norm, self.centres = norm, balanced_centres(points, lists, np.float32(norm), rng)
        count = len(self.centres)
        near, sizes = min(NEAR_LINKS, count - 1), (self.centres**2).sum(axis=1)
        self.links = np.zeros((count, near + FAR_LINKS), dtype=np.int32)
        for at in range(0, count, STEP_ROWS):
            part = np.arange(at, min(at + STEP_ROWS, count))
            distance = sizes - 2 * self.centres[part] @ self.centres.T
            distance[part - at, part] = np.inf
            self.links[part, :near] = np.argsort(distance, axis=1)[:, :near]
        self.links[:, near:] = rng.integers(0, count, (count, FAR_LINKS))
        self.entries = np.arange(0, count, -(-count // 64))

        tried = sample[rng.permutation(len(sample))[:2048]]
        held, read = (np.bincount(self.lists_of(tried, ask)[1], minlength=count) / len(tried) for ask in (False, True))
        self.parts = np.ceil(held * rows / CELL_ROWS).clip(1).astype(np.int64)
        self.blocks = np.ceil(read * queries / CELL_ROWS).clip(1).astype(np.int64)

    def walk(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centres found for each point and their distances, nearest first."""
        width, openings = min(width, len(self.centres)), max(width // 16, 4)
        every = np.arange(len(points))[:, None]
        seen = np.zeros((len(points), len(self.centres)), dtype=bool)
        ids = np.zeros((len(points), 0), dtype=np.int64)
        distance, opened = np.zeros(ids.shape, dtype=np.float32), np.zeros(ids.shape, dtype=bool)
        fresh = np.broadcast_to(self.entries, (len(points), len(self.entries)))
        while True:
            fresh = np.sort(fresh, axis=1)
            known = seen[every, fresh]
            known[:, 1:] |= fresh[:, 1:] == fresh[:, :-1]
            seen[every, fresh] = True
            away = ((self.centres[fresh] - points[:, None, :]) ** 2).sum(axis=2)
            ids = np.concatenate([ids, fresh], axis=1)
            distance = np.concatenate([distance, np.where(known, np.float32(np.inf), away)], axis=1)
            opened = np.concatenate([opened, known], axis=1)
            best = np.argsort(distance, axis=1, kind="stable")[:, :width]
            ids, distance, opened = ids[every, best], distance[every, best], opened[every, best]
            if opened.all():
                return ids, np.sqrt(distance)
            pick = np.argsort(opened, axis=1, kind="stable")[:, :openings]
            opened[every, pick] = True
            fresh = self.links[ids[every, pick]].reshape(len(points), -1)

    def lists_of(self, vectors: np.ndarray, ask: bool) -> tuple[np.ndarray, np.ndarray]:
        """(vector, list) for the lists that hold each vector, or that it reads as a query."""
        which, lists = [], []
        for at in range(0, len(vectors), STEP_ROWS):
            part = vectors[at : at + STEP_ROWS]
            if ask:
                ids, distance = self.walk(scaled(part, self.norm), WALKED)
                chosen = distance <= QUERY_REACH * distance[:, :1]
                chosen[:, :LEAST_READ] = np.isfinite(distance[:, :LEAST_READ])
            else:
                ids, distance = self.walk(filled(part, self.norm), 4 * COPIES)
                chosen = distance <= BORDER_REACH * distance[:, :1]
                chosen[:, COPIES:] = False
                chosen[:, 0] = True
            row, column = np.nonzero(chosen)
            which.append(row + at)
            lists.append(ids[row, column])
        none = np.zeros(0, dtype=np.int64)
        return np.concatenate([none, *which]), np.concatenate([none, *lists])

    def cells_of(self, vectors: np.ndarray, deal: np.ndarray, ask: bool) -> tuple[np.ndarray, ...]:
        """(vector, list, part, block): a vector is in one part for all blocks, a query in one block for all parts."""
        which, lists = self.lists_of(vectors, ask)
        own, others = (self.blocks, self.parts) if ask else (self.parts, self.blocks)
        times = others[lists]
        other = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        which, lists = np.repeat(which, times), np.repeat(lists, times)
        mine = deal[which] % own[lists]
        return (which, lists, other, mine) if ask else (which, lists, mine, other)


def best_of_cell(ids: np.ndarray, vectors: np.ndarray, asking: np.ndarray, queries: np.ndarray, wanted: int):
    """(query, vector id, score) of the `wanted` best of a cell for each query, its own row left out."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    # Equal vectors have equal scores: they are compared once, and the smallest ids stand for the rest.
    _, first, group = np.unique(vectors.view(f"V{vectors.shape[1] * 8}").ravel(), return_index=True, return_inverse=True)
    members, sizes = np.argsort(group, kind="stable"), np.bincount(group)
    begin, sizes = np.cumsum(sizes) - sizes, np.minimum(sizes, wanted + 1)
    distinct = vectors[first]
    found = []
    for at in range(0, len(queries), STEP_ROWS):
        part, names = queries[at : at + STEP_ROWS], asking[at : at + STEP_ROWS]
        scores = part @ distinct.T
        most = min(wanted + 1, len(distinct))
        # All that tie with the last place stay, whatever the rounding of the product.
        least = np.partition(scores, len(distinct) - most, axis=1)[:, len(distinct) - most] - 1e-12 * np.abs(scores).max(axis=1)
        who, best = np.nonzero(scores >= least[:, None])
        exact = (part[who] * distinct[best]).sum(axis=1)
        times = sizes[best]
        place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        row = members[np.repeat(begin[best], times) + place]
        who, exact, named = np.repeat(who, times), np.repeat(exact, times), ids[row]
        other = named != names[who]
        who, exact, named = who[other], exact[other], named[other]
        order = np.lexsort((named, -exact, who))
        who, exact, named = who[order], exact[order], named[order]
        rank = np.arange(len(who)) - np.searchsorted(who, who)
        found.append((names[who[rank < wanted]], named[rank < wanted], exact[rank < wanted]))
    return tuple(np.concatenate(columns) for columns in zip(*found))


def nearest_neighbours(vectors: DataFrame, is_query: Column, wanted: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """Per query its `wanted` nearest other rows: query_id, rank from 1, vec_id and score (the inner product).

    `is_query` is a condition on the columns of `vectors`.  Ids must be whole numbers.  The nearest
    come first, ties by the smaller id.
    """
    spark = vectors.sparkSession
    part = F.col(vector_column)
    sound = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(part, lambda x: x != 0)
    rows = vectors.where(F.col(id_column).isNotNull() & part.isNotNull() & sound).select(
        F.col(id_column).cast("long").alias("id"), part.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries"), F.max(norm).alias("norm"))
    common = lengths.orderBy(F.desc("rows"), "length").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == common["length"])

    size = SAMPLED * min(max(common["rows"] // LIST_ROWS, 64), MOST_LISTS)
    share = min(1.2 * size / common["rows"], 1.0)
    drawn = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).select("vector").limit(size)
    lists = PostingLists(matrix(drawn.toArrow().column(0)), common["rows"], common["queries"], common["norm"])
    shared = spark.sparkContext.broadcast(lists)

    def dealt(ask: bool):
        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, STEP_ROWS):
                    piece = batch.slice(at, STEP_ROWS)
                    which, *cell = shared.value.cells_of(
                        matrix(piece.column(1)), piece.column(2).to_numpy(), ask)
                    taken = piece.take(pa.array(which))
                    yield pa.RecordBatch.from_arrays([*map(pa.array, cell), taken.column(0), taken.column(1)],
                                                     ["list", "part", "block", "id", "vector"])

        chosen = rows.where("asks") if ask else rows
        kind = rows.schema["vector"].dataType.simpleString()
        return chosen.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(1 << 30)).alias("deal")).mapInArrow(
            deal, f"list long, part long, block long, id long, vector {kind}").groupBy("list", "part", "block")

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        if not held.num_rows or not asked.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        found = best_of_cell(held["id"].to_numpy(), matrix(held["vector"]), asked["id"].to_numpy(), matrix(asked["vector"]), wanted)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found)))

    found = dealt(False).cogroup(dealt(True)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted).select(
        "query_id", "rank", "vec_id", "score")
