"""Models learned from the app viewer: who closes a brochure properly, and which
brochures an install may like next."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagewise.schemas import ENTER_VIEW, EXIT_VIEW, PAGE_TURN
from pagewise.session import checkpoint_root

BEHAVIOUR = ["enters", "turns", "pages", "furthest", "seconds", "pace"]


def reading_behaviour(viewings: DataFrame, events: DataFrame) -> DataFrame:
    """Per viewing: `exited`, and enters, turns, distinct pages, furthest page, seconds read and
    seconds a turn, on a log scale.  Only enters and page turns go into these."""
    is_turn, read = F.col("event") == PAGE_TURN, F.col("event").isin(ENTER_VIEW, PAGE_TURN)
    # Events shrink to a row per page, so that distinct pages need no second pass.
    per_page = events.where(read | (F.col("event") == EXIT_VIEW)).groupBy("viewing_id", "event", "page").agg(
        F.count(F.lit(1)).alias("n"), F.min("event_time").alias("first"), F.max("event_time").alias("last")
    )
    seconds = (F.unix_micros(F.max(F.when(read, F.col("last")))) - F.unix_micros(F.min(F.when(read, F.col("first"))))) / 1e6
    found = per_page.groupBy("viewing_id").agg(
        F.max(F.col("event") == EXIT_VIEW).alias("exited"),
        F.sum(F.when(F.col("event") == ENTER_VIEW, F.col("n"))).alias("enters"),
        F.sum(F.when(is_turn, F.col("n"))).alias("turns"),
        F.count(F.when(is_turn, F.col("page"))).alias("pages"),
        F.max(F.when(is_turn, F.col("page"))).alias("furthest"),
        seconds.alias("seconds"),
    )
    pace = F.col("seconds") / F.greatest(F.col("turns"), F.lit(1))
    logged = [F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.lit(0)).cast("double")).alias(c) for c in BEHAVIOUR]
    return (
        viewings.select("viewing_id")
        .join(found.withColumn("pace", pace), "viewing_id", "left")
        .select("viewing_id", F.coalesce("exited", F.lit(False)).alias("exited"), *logged)
    )


def exit_propensity_by_behaviour(viewings: DataFrame, events: DataFrame) -> DataFrame:
    """Per viewing: exited, held_out and exit_probability, learned from the viewings not held out.

    A fifth of the viewings, by a hash of their id, is held out.  Without a viewing to
    learn from, the chance is a half.
    """
    checkpoint_root(viewings.sparkSession)
    held_out = F.pmod(F.xxhash64("viewing_id"), F.lit(5)) == 0
    behaviour = reading_behaviour(viewings, events).withColumn("held_out", held_out)
    behaviour = behaviour.withColumn("label", F.col("exited").cast("double")).checkpoint()  # read by each step of the fit
    columns = ["viewing_id", "exited", "held_out"]
    learned = behaviour.where("NOT held_out")
    if learned.isEmpty():
        return behaviour.select(*columns, F.lit(0.5).alias("exit_probability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=BEHAVIOUR, outputCol="features"), LogisticRegression(maxIter=50, regParam=0.001)
    ]).fit(learned)
    return model.transform(behaviour).select(*columns, vector_to_array("probability")[1].alias("exit_probability"))


def brochure_tastes(opened: DataFrame, tastes: int, seed: int = 7) -> DataFrame:
    """Brochures grouped by who opens them: brochure_id, opens and taste, the number of its group.

    `opened` has distinct pairs of install_id and brochure_id.  Matrix factorisation places
    brochures with the same readers close together, and k-means cuts the space into groups.
    """
    counted = opened.groupBy("brochure_id").agg(F.count(F.lit(1)).alias("opens"))
    # The factorisation takes 32-bit ids.  Ids that share one only share their taste.
    def short(column: str):
        return F.pmod(F.xxhash64(column), F.lit(2**31 - 1)).cast("int")

    ratings = opened.select(short("install_id").alias("user"), short("brochure_id").alias("item"), F.lit(1.0).alias("rating"))
    factors = ALS(rank=10, maxIter=10, regParam=0.05, implicitPrefs=True, alpha=10.0, seed=seed).fit(ratings).itemFactors
    length = F.aggregate("features", F.lit(0.0), lambda a, x: a + x * x)
    places = factors.where(length > 0).select(F.col("id").alias("item"), array_to_vector("features").alias("features")).checkpoint()
    groups = KMeans(k=tastes, distanceMeasure="cosine", predictionCol="taste", seed=seed, maxIter=30).fit(places)
    named = groups.transform(places).select("item", "taste")
    return (
        counted.withColumn("item", short("brochure_id"))
        .join(named, "item", "left")
        .select("brochure_id", "opens", F.coalesce("taste", F.lit(0)).alias("taste"))
    )


def placed(rows: DataFrame, group: str, *order: Column | str) -> DataFrame:
    """`rows` with their place in their group, from 1 in the given order.

    Rows are sorted by ranges, and each range starts where the one before ended, so no task sees a whole group.
    """
    at = (
        rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
        .withColumn("at", F.monotonically_increasing_id()).withColumn("range", F.shiftright("at", 33)).checkpoint()
    )
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = at.groupBy(group, "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("rows")).select(
        group, "range", "first", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    place = (F.col("start") + F.col("at") - F.col("first") + 1).cast("int")
    return at.join(starts, [group, "range"]).withColumn("place", place).drop("at", "range", "first", "start")


def brochure_recommendations(
    viewings: DataFrame, cutoff: str, n: int = 10, tastes: int = 12, prior: float = 2.0
) -> DataFrame:
    """Per install, the `n` best brochures that it hasn't opened before `cutoff` (UTC): rank, brochure_id and score.

    The score estimates the chance that a brochure is opened next: the share of its
    taste in what the install opened, times its share in what all installs opened of
    that taste.  `prior` openings with the tastes of all installs are added, so
    every brochure has a chance.

    Within a taste all installs share one order.  So the first `n` places after those an
    install has opened, in each of its tastes and over all, hold its best brochures,
    and the work grows with what was opened, not with installs times brochures.
    """
    checkpoint_root(viewings.sparkSession)
    before = F.col("opened_at") < F.to_timestamp(F.lit(cutoff + " +0000"), "yyyy-MM-dd HH:mm:ss Z")
    opened = viewings.where(F.col("brochure_id").isNotNull() & before).select("install_id", "brochure_id").distinct().checkpoint()
    if opened.isEmpty():
        return opened.select("install_id", F.lit(0).alias("rank"), "brochure_id", F.lit(0.0).alias("score"))
    brochures = brochure_tastes(opened, tastes).checkpoint()

    # One list per taste, and list -1 with all brochures.
    everything = brochures.agg(F.sum("opens")).first()[0]
    listed = brochures.withColumn("list", F.explode(F.array(F.col("taste"), F.lit(-1))))
    opens_of_list = listed.groupBy("list").agg(F.sum("opens").alias("list_opens"))
    lists = placed(listed, "list", F.desc("opens"), "brochure_id").join(F.broadcast(opens_of_list), "list").select(
        "list", "brochure_id", (F.col("opens") / everything).alias("popularity"),
        F.when(F.col("list") >= 0, F.col("opens") / F.col("list_opens")).otherwise(0.0).alias("share"), "place",
    )
    interests = (
        opened.join(brochures, "brochure_id")
        .select("install_id", F.explode(F.array(F.col("taste"), F.lit(-1))).alias("list"))
        .groupBy("install_id", "list").agg(F.count(F.lit(1)).alias("own"))
    )
    # List -1 counts all that an install opened.
    total = F.max("own").over(Window.partitionBy("install_id"))
    places = F.explode(F.sequence(F.lit(1), (F.col("own") + n).cast("int")))
    candidates = (
        interests.withColumn("total", total).withColumn("place", places).join(lists, ["list", "place"])
        .groupBy("install_id", "brochure_id")
        .agg(((F.max(F.col("own") * F.col("share")) + prior * F.max("popularity")) / (F.max("total") + prior)).alias("score"))
        .join(opened, ["install_id", "brochure_id"], "left_anti")
    )
    best = F.row_number().over(Window.partitionBy("install_id").orderBy(F.desc("score"), "brochure_id"))
    return candidates.withColumn("rank", best).where(F.col("rank") <= n).select("install_id", "rank", "brochure_id", "score")
