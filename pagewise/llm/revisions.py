"""Comparing versions of documents by invertible Bloom lookup sketches.

A text is the set of its paragraphs: lines, cut further at the ends of sentences.
A sketch hashes each paragraph's digest into one cell in each of three zones; a cell
holds a count, the XOR of its digests and the XOR of their checksums.  Subtracting
two sketches leaves the paragraphs that only one version has.  Peeling recovers
them: a cell with a single digest gives it away, the digest is taken out of its
other two cells, and so on.  If cells remain, the pair is tried again with a larger
sketch.

Cells are rows (pair, cell), so a sketch is as large as its texts need and is built,
subtracted and peeled by grouped aggregates.  All rows of a document stay in one
task, and no step after the first moves them.

The fingerprint of a text is its sketch with a single cell: the count, the XOR of
the digests and that of the checksums.  The likeness of two texts is the number of
paragraphs they share over the number that either has; two empty texts are alike.
Null texts count as empty.  Rows are compared each on its own, so ids may repeat or be missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagewise.llm.storage import stored

PARAGRAPH_END = r"\n+|(?<=[.!?]) +"
ZONES = 3
#: Times that each zone is peeled before the rest goes to a larger sketch.
SWEEPS = 3


def digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs."""
    paragraphs = F.filter(F.split(text, PARAGRAPH_END), lambda p: p != "")
    return F.array_distinct(F.transform(paragraphs, lambda p: F.xxhash64(p)))


def checksum(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit("checksum"))


def fingerprint(own: Column) -> Column:
    """The single-cell sketch of an array of digests in hexadecimal."""
    def xor(values: Column) -> Column:
        return F.lpad(F.lower(F.hex(F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b)))), 16, "0")

    return F.concat(F.lpad(F.lower(F.hex(F.size(own).cast("long"))), 8, "0"), xor(own), xor(F.transform(own, checksum)))


def differences(pairs: DataFrame, growth: int) -> DataFrame:
    """Per row of `pairs` (row, pair, one, two): the digests that only one side has, and their number.

    `one` and `two` are arrays of digests; `growth` widens the sketch.  Returns only_one, only_two and
    differing, which is null if cells remain.
    """
    size = F.size("one") + F.size("two")
    zone = (F.greatest(size, F.lit(12)) * growth * 0.7).cast("int")
    signed = F.concat(F.transform("one", lambda d: F.struct(F.lit(1).alias("sign"), d.alias("digest"))),
                      F.transform("two", lambda d: F.struct(F.lit(-1).alias("sign"), d.alias("digest"))))

    def cell(digest: Column, number: int) -> Column:
        return F.pmod(F.xxhash64(digest, F.lit(growth * ZONES + number)), F.col("zone")) * ZONES + number

    def entries(sign: Column, digest: Column, zones) -> list[Column]:
        return [F.struct(cell(digest, z).alias("cell"), sign.cast("long").alias("n"), digest.alias("digest"),
                         checksum(digest).alias("check"), F.lit(False).alias("found")) for z in zones]

    def grouped(rows: DataFrame) -> DataFrame:
        """Cells with what was put into them; recovered digests are rows of their own."""
        return (rows.groupBy("row", "pair", "zone", "cell", "found")
                .agg(F.sum("n").alias("n"), F.bit_xor("digest").alias("digest"), F.bit_xor("check").alias("check"))
                .where("n <> 0 OR digest <> 0 OR check <> 0"))

    rows = (pairs.repartition("row").select("row", "pair", zone.alias("zone"), F.explode(signed).alias("s"))
            .select("row", "pair", "zone", F.inline(F.array(*entries(F.col("s.sign"), F.col("s.digest"), range(ZONES))))))
    rows = grouped(rows)
    for turn in range(SWEEPS * ZONES):
        here = turn % ZONES
        single = (~F.col("found") & (F.pmod("cell", F.lit(ZONES)) == here) & (F.abs("n") == 1)
                  & (F.col("check") == checksum(F.col("digest"))))
        # The digest leaves its other two cells and is kept as found, with its sign, under a cell of its own name.
        taken = F.array(*entries(-F.col("n"), F.col("digest"), [z for z in range(ZONES) if z != here]),
                        F.struct(F.col("digest").alias("cell"), F.col("n").alias("n"),
                                 F.lit(0).cast("long").alias("digest"), F.lit(0).cast("long").alias("check"),
                                 F.lit(True).alias("found")))
        as_is = F.array(F.struct("cell", "n", "digest", "check", "found"))
        rows = grouped(rows.select("row", "pair", "zone", F.inline(F.when(single, taken).otherwise(as_is))))
    left = F.count_if(~F.col("found"))
    return rows.groupBy("row", "pair").agg(
        F.collect_list(F.when(F.col("found") & (F.col("n") > 0), F.col("cell"))).alias("only_one"),
        F.collect_list(F.when(F.col("found") & (F.col("n") < 0), F.col("cell"))).alias("only_two"),
        F.when(left == 0, F.sum(F.when(F.col("found"), F.abs("n")))).alias("differing"))


def compare_versions(docs: DataFrame, versions: Sequence[str], text_column: str = "text") -> DataFrame:
    """Each text against other versions of it, which `docs` has in the columns `versions`.

    Returns the other columns of `docs` and fingerprint, then for each version v: fingerprint_v,
    near_v (the likeness), and the digests of the paragraphs that only one side has: removed_v
    are only in the text, added_v only in the version.
    """
    others = [c for c in docs.columns if c not in (text_column, *versions)]
    texts = F.struct(*[digests(F.coalesce(version, F.lit(""))).alias(f"v{i}") for i, version in enumerate(versions)])
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.struct(*others).alias("others"),
        digests(F.coalesce(text_column, F.lit(""))).alias("own"), texts.alias("versions")), "versions")

    pairs = rows.select("row", F.inline(F.array(*[
        F.struct(F.lit(i).alias("pair"), F.col("own").alias("one"), F.col(f"versions.v{i}").alias("two"))
        for i in range(len(versions))])))
    growth, solved, left = 1, None, pairs
    while True:
        tried = stored(differences(left, growth), "differences")
        done = tried.where("differing IS NOT NULL")
        solved = done if solved is None else solved.unionByName(done)
        failed = tried.where("differing IS NULL").select("row", "pair")
        if failed.isEmpty():
            break
        left, growth = pairs.join(failed, ["row", "pair"], "left_semi"), growth * 2

    found = solved.groupBy("row").agg(*[
        F.max(F.when(F.col("pair") == i, F.struct("differing", "only_one", "only_two"))).alias(f"found{i}")
        for i in range(len(versions))])
    none, results = F.array().cast("array<long>"), []
    for i, version in enumerate(versions):
        both, apart = F.size("own") + F.size(f"versions.v{i}"), F.coalesce(f"found{i}.differing", F.lit(0))
        results += [
            fingerprint(F.col(f"versions.v{i}")).alias(f"fingerprint_{version}"),
            F.when(both == 0, 1.0).otherwise((both - apart) / (both + apart)).alias(f"near_{version}"),
            F.coalesce(f"found{i}.only_one", none).alias(f"removed_{version}"),
            F.coalesce(f"found{i}.only_two", none).alias(f"added_{version}")]
    return rows.join(found, "row", "left").select(
        *[F.col("others")[c].alias(c) for c in others], fingerprint(F.col("own")).alias("fingerprint"), *results)
