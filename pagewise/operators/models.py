"""Learned and rule-based reader models on Spark MLlib: exit propensity,
reading-behaviour segments, automated-session flags and a views forecast.

Features are built with DataFrame aggregates (one row per click, user or
session, each an ordinary skew-tolerant aggregate); models are MLlib
estimators, which fit with distributed aggregation rather than in the
Spark driver process.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.functions.columns import utc_hour_of_day, utc_time, utc_weekday
from pagewise.operators.brochures import brochure_daily_engagement
from pagewise.operators.catalogue import latest_records
from pagewise.operators.clicks import user_activity_span
from pagewise.operators.events import UUID
from pagewise.operators.quality import dedup_clicks
from pagewise.operators.summaries import user_engagement
from pagewise.session import checkpoint_root

CATEGORICAL = ["visit_origin_type", "traffic_source_type", "page_type", "agent_family"]
NUMERIC = ["hour", "weekday", "has_device_location", "no_profile_f", "restricted_ip_f", "is_web"]
# User agents of in-store displays, crawlers and headless browsers.
AUTOMATED_AGENT = r"(?i)(bot|crawl|spider|headless|kiosk|in-store)"


def _agent_family() -> F.Column:
    ua = F.coalesce(F.col("user_agent"), F.lit(""))
    return (
        F.when(ua.rlike(AUTOMATED_AGENT), "automated")
        .when(ua.rlike("(?i)android"), "android")
        .when(ua.rlike("(?i)darwin|cfnetwork|iphone|ipad"), "ios")
        .when(ua.rlike("(?i)mozilla"), "browser")
        .otherwise("other")
    )


def click_features(clicks: DataFrame, exits: DataFrame) -> DataFrame:
    """One row per click id: its attributes as model inputs, `exited` (an
    exit was logged for its uuid) and a stable 80/20 split flag."""
    t = utc_time()
    exited = exits.where(F.col(UUID).isNotNull()).select(UUID).distinct().withColumn("exited", F.lit(1.0))
    base = dedup_clicks(clicks).select(
        "brochure_click_id",
        UUID,
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in CATEGORICAL[:3]],
        _agent_family().alias("agent_family"),
        F.coalesce(utc_hour_of_day(t), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(utc_weekday(t), F.lit(0)).cast("double").alias("weekday"),
        F.col("location_device_lat").isNotNull().cast("double").alias("has_device_location"),
        F.coalesce(F.col("no_profile").cast("double"), F.lit(0.0)).alias("no_profile_f"),
        F.coalesce(F.col("restricted_ip").cast("double"), F.lit(0.0)).alias("restricted_ip_f"),
        F.col("visit_id").isNotNull().cast("double").alias("is_web"),
        (F.pmod(F.xxhash64("brochure_click_id"), F.lit(10)) < 8).alias("in_training"),
    )
    return base.join(exited, UUID, "left").withColumn("exited", F.coalesce("exited", F.lit(0.0)))


AUC_BINS = 10_000


def score_auc(scored: DataFrame, label: str, score: str, bins: int = AUC_BINS) -> float:
    """Area under the ROC curve of probabilities `score` for a 0/1 `label`.

    Scores are counted per class in `bins` equal-width bins by one aggregate;
    only those at most `bins` rows reach the Spark driver, where the rank-sum
    statistic is taken (scores sharing a bin count as ties).
    """
    hist = (
        scored.select(F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).alias("b"), F.col(label).alias("y"))
        .groupBy("b")
        .agg(F.sum("y").alias("pos"), F.sum(1 - F.col("y")).alias("neg"))
        .collect()
    )
    pos_total = sum(r.pos for r in hist)
    neg_total = sum(r.neg for r in hist)
    if pos_total == 0 or neg_total == 0:
        return float("nan")
    above = 0.0
    wins = 0.0
    for r in sorted(hist, key=lambda r: r.b, reverse=True):
        wins += r.neg * (above + r.pos / 2.0)
        above += r.pos
    return wins / (pos_total * neg_total)


def _exit_pipeline() -> Pipeline:
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL])
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="exited", maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def exit_propensity_model(clicks: DataFrame, exits: DataFrame) -> tuple[DataFrame, float]:
    """Fit a logistic model of `exited` on the training clicks and score every
    click.  Returns the scores (brochure_click_id, brochure_click_uuid,
    exited, exit_probability, in_training) and the area under the ROC curve
    on the held-out clicks."""
    checkpoint_root(clicks.sparkSession)
    feats = click_features(clicks, exits).checkpoint()  # read once by each step of the fit
    fitted = _exit_pipeline().fit(feats.where(F.col("in_training")))
    scored = fitted.transform(feats).withColumn("exit_probability", vector_to_array("probability")[1])
    auc = score_auc(scored.where(~F.col("in_training")), "exited", "exit_probability")
    out = scored.select(
        "brochure_click_id", UUID, F.col("exited").cast("boolean").alias("exited"), "exit_probability", "in_training"
    )
    return out, auc


def user_features(clicks: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Per non-null user: weighted totals, clicks and active days."""
    summary = user_engagement(clicks, logs).where(F.col("user_ident").isNotNull())
    span = user_activity_span(clicks).select("user_ident", "clicks", "days")
    return summary.join(span, "user_ident", "left").select(
        "user_ident",
        "total_views",
        "total_enters",
        "total_exits",
        F.coalesce("clicks", F.lit(0)).alias("clicks"),
        F.coalesce("days", F.lit(0)).alias("days"),
    )


def reader_segments(clicks: DataFrame, logs: Mapping[str, DataFrame], k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster users by reading behaviour: k-means on standardised
    log-scaled totals, clicks and active days.  Columns: user_ident,
    segment and the features used."""
    cols = ["total_views", "total_enters", "total_exits", "clicks", "days"]
    feats = user_features(clicks, logs)
    checkpoint_root(clicks.sparkSession)
    logged = feats.select("*", *[F.log1p(F.col(c).cast("double")).alias(f"l_{c}") for c in cols]).checkpoint()
    assembler = VectorAssembler(inputCols=[f"l_{c}" for c in cols], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=40)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(logged)
    return model.transform(logged).select("user_ident", F.col("segment").cast("int"), *cols)


def session_pace(clicks: DataFrame, turns: DataFrame) -> DataFrame:
    """Per click session with page turns: turns, distinct pages, span in
    seconds, turns per minute and the click's user agent."""
    t = utc_time()
    per_uuid = (
        turns.where(F.col(UUID).isNotNull())
        .groupBy(UUID)
        .agg(
            F.count(F.lit(1)).alias("turns"),
            F.countDistinct("page").alias("pages"),
            ((F.unix_micros(F.max(t)) - F.unix_micros(F.min(t))) / F.lit(1_000_000.0)).alias("span_seconds"),
        )
    )
    agents = clicks.where(F.col(UUID).isNotNull()).groupBy(UUID).agg(F.min("user_agent").alias("user_agent"))
    pace = F.col("turns") / F.greatest(F.col("span_seconds") / 60.0, F.lit(1.0))
    return per_uuid.join(agents, UUID, "inner").withColumn("turns_per_minute", pace)


def bot_session_detection(
    clicks: DataFrame,
    turns: DataFrame,
    max_turns_per_minute: float = 30.0,
    max_span_hours: float = 8.0,
    max_turns: int = 1000,
) -> DataFrame:
    """Flag click sessions whose pace, length or device look automated.

    Reasons: `agent` (a display, crawler or headless user agent), `pace`
    (more than `max_turns_per_minute` over at least ten turns), `length`
    (open longer than `max_span_hours`) and `volume` (more than `max_turns`
    turns).  One row per session with turns; `automated` when any reason
    applies.
    """
    s = session_pace(clicks, turns)
    reasons = F.array_compact(
        F.array(
            F.when(F.coalesce(F.col("user_agent"), F.lit("")).rlike(AUTOMATED_AGENT), F.lit("agent")),
            F.when((F.col("turns") >= 10) & (F.col("turns_per_minute") > max_turns_per_minute), F.lit("pace")),
            F.when(F.col("span_seconds") > max_span_hours * 3600, F.lit("length")),
            F.when(F.col("turns") > max_turns, F.lit("volume")),
        )
    )
    return s.select(
        UUID, "turns", "pages", "span_seconds", "turns_per_minute", "user_agent",
        (F.size(reasons) > 0).alias("automated"), reasons.alias("reasons"),
    )


def daily_views_series(clicks: DataFrame, turns: DataFrame, brochures: DataFrame) -> DataFrame:
    """Daily weighted views of each promoted brochure (promotion set on its
    latest catalogue record), with a day index from the first click day."""
    latest = latest_records(brochures, ("id", "promotion"))
    live = F.col("operation").isNull() | (F.col("operation") != "D")
    promoted = latest.where(F.coalesce(F.col("promotion"), F.lit(False)) & live).select(
        F.col("id").alias("brochure_id")
    )
    daily = brochure_daily_engagement(clicks, turns).where(F.col("click_day").isNotNull())
    return daily.join(promoted, "brochure_id", "inner").select("brochure_id", "click_day", "views")


def daily_views_forecast(
    clicks: DataFrame, turns: DataFrame, brochures: DataFrame, horizon: int = 7, until=None
) -> DataFrame:
    """Forecast each promoted brochure's daily views for the `horizon` days
    after its history (or after `until`, using only days up to it).

    A level forecast: the mean of the brochure's daily views, with the 10th
    and 90th percentile of those days as a band.  On held-out weeks of these
    tables it beat a least-squares trend, a damped trend and exponentially
    weighted levels; promotions run for days, not months, so there is too
    little history for a trend.  Plain aggregates per brochure.  Columns:
    brochure_id, forecast_day, views_forecast, views_low, views_high.
    """
    series = daily_views_series(clicks, turns, brochures)
    if until is not None:
        series = series.where(F.col("click_day") <= F.lit(until).cast("date"))
    level = series.groupBy("brochure_id").agg(
        F.avg("views").alias("views_forecast"),
        F.percentile_approx("views", [0.1, 0.9], 10_000).alias("band"),
        F.max("click_day").alias("last_day"),
    )
    return level.select(
        "brochure_id",
        F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon))).alias("forecast_day"),
        F.col("views_forecast").cast("double").alias("views_forecast"),
        F.col("band")[0].cast("double").alias("views_low"),
        F.col("band")[1].cast("double").alias("views_high"),
    )
