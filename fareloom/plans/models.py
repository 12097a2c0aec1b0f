"""Graph, learning and forecasting jobs over the valid current trips."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.functions.months import pickup_date, pickup_month
from fareloom.functions.predicates import duration_minutes, is_finite
from fareloom.operators.enrich import bounded_broadcast, materialize
from fareloom.operators.graph import pagerank
from fareloom.plans.common import valid_current


# --------------------------------------------------------------------------- zone importance

def zone_flow_rank(spark: SparkSession, tables_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of zones in the graph of valid trips, edges weighted by trip counts.

    The trip rows are reduced to one row per zone pair by a partial
    aggregate before any iteration, so the iterations run over at most
    zones x zones edges regardless of how many trips there are.
    """
    v = valid_current(spark, tables_dir).where(
        F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
    edges = v.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")) \
        .agg(F.count(F.lit(1)).alias("w"))
    ranks = pagerank(edges, damping=damping)
    return ranks.select(F.col("node").cast("int").alias("zone_id"), "rank")


# --------------------------------------------------------------------------- tip model

TIP_FEATURES = ["fare", "distance", "minutes", "hour", "weekday", "pu", "do"]


def _tip_frame(v: DataFrame) -> DataFrame:
    def signed_log(x):
        """Tames extreme values without a ceiling, so no two trips become equal."""
        return F.when(is_finite(x), F.signum(x) * F.log1p(F.abs(x))).otherwise(F.lit(0.0))

    return v.select(
        "delivery_id", "tpep_pickup_datetime", "tip_amount",
        pickup_month().alias("pickup_month"),
        signed_log(F.col("fare_amount")).alias("fare"),
        signed_log(F.col("trip_distance")).alias("distance"),
        signed_log(duration_minutes()).alias("minutes"),
        F.hour("tpep_pickup_datetime").cast("double").alias("hour"),
        F.dayofweek("tpep_pickup_datetime").cast("double").alias("weekday"),
        F.coalesce(F.col("PULocationID"), F.lit(0)).cast("double").alias("pu"),
        F.coalesce(F.col("DOLocationID"), F.lit(0)).cast("double").alias("do"),
    )


def tip_model_stages():
    """Linear regression on the logs of fare, distance and duration plus one-hot hour, weekday and zones."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    onehot = OneHotEncoder(inputCols=["hour", "weekday", "pu", "do"],
                           outputCols=["hour_v", "weekday_v", "pu_v", "do_v"], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=["fare", "distance", "minutes", "hour_v", "weekday_v",
                                          "pu_v", "do_v"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="tip_amount", predictionCol="predicted_tip",
                          regParam=0.01, elasticNetParam=0.0, maxIter=50)
    return Pipeline(stages=[onehot, assemble, lr])


def tip_amount_model(spark: SparkSession, tables_dir: str, split_month: str = "2026-04-01") -> DataFrame:
    """Train on credit-card trips picked up before ``split_month``; score the later months.

    Non-finite or extreme inputs are clipped or zeroed rather than dropped,
    so every scored trip gets a prediction.  Training is distributed MLlib
    (one pass per optimiser iteration over the cached training rows).
    """
    v = valid_current(spark, tables_dir).where((F.col("payment_type") == 1) & is_finite("tip_amount"))
    frame = _tip_frame(v)
    split = F.lit(dt.date.fromisoformat(split_month))
    train = frame.where(F.col("pickup_month") < split).cache()
    model = tip_model_stages().fit(train)
    scored = model.transform(frame.where(F.col("pickup_month") >= split))
    train.unpersist()
    return scored.select("delivery_id", "tpep_pickup_datetime", "tip_amount", "predicted_tip")


# --------------------------------------------------------------------------- demand forecast

def zone_demand_forecast(spark: SparkSession, tables_dir: str, history_days: int = 28,
                         weekday_weight: float = 0.6) -> DataFrame:
    """Next-day hourly pickups per zone: a blend of same-weekday and recent hourly means.

    The forecast day is the day after the last file month ends.  Over the
    ``history_days`` before it, each (zone, hour) gets the mean pickups on
    the same weekday and the mean over all days; the forecast blends them.
    Means divide by the number of days, so days without pickups count as 0
    without building a zone x day x hour grid.
    """
    v = valid_current(spark, tables_dir)
    last_month = v.agg(F.max("partition_date")).first()[0]
    if last_month is None:
        return spark.createDataFrame([], "pu_location_id int, forecast_date date, hour int, "
                                         "forecast_trips double, weekday_mean double, recent_mean double")
    y, m = last_month.year + (last_month.month == 12), last_month.month % 12 + 1
    target = dt.date(y, m, 1)
    start = target - dt.timedelta(days=history_days)
    weeks = history_days // 7
    hist = v.where((pickup_date() >= F.lit(start)) & (pickup_date() < F.lit(target)))
    hourly = hist.groupBy(F.col("PULocationID").alias("pu_location_id"),
                          F.hour("tpep_pickup_datetime").alias("hour"),
                          (F.dayofweek("tpep_pickup_datetime") == F.lit(target.isoweekday() % 7 + 1))
                          .alias("same_weekday")).agg(F.count(F.lit(1)).alias("n"))
    per = hourly.groupBy("pu_location_id", "hour").agg(
        (F.sum(F.when(F.col("same_weekday"), F.col("n")).otherwise(0)) / F.lit(float(max(weeks, 1))))
        .alias("weekday_mean"),
        (F.sum("n") / F.lit(float(history_days))).alias("recent_mean"))
    return per.select(
        "pu_location_id", F.lit(target).alias("forecast_date"), F.col("hour").cast("int").alias("hour"),
        (F.lit(weekday_weight) * F.col("weekday_mean") + F.lit(1 - weekday_weight) * F.col("recent_mean"))
        .alias("forecast_trips"),
        "weekday_mean", "recent_mean")


# --------------------------------------------------------------------------- anomaly scores

def _bucket(c: F.Column) -> F.Column:
    """Logarithmic bucket: 0 for values below 1, then one bucket per doubling."""
    return F.when(is_finite(c) & (c >= 1), F.floor(F.log2(c)).cast("int") + 1).otherwise(F.lit(0))


def fare_anomaly_scores(spark: SparkSession, tables_dir: str, prior_trips: int = 30,
                        threshold: float = 5.0) -> DataFrame:
    """Robust score of each valid trip's total against trips like it.

    Trips are grouped by pickup zone, distance bucket and duration bucket;
    each group's median and interquartile range of ``total_amount`` come
    from mergeable quantile sketches (partial aggregation, so a hot zone is
    summarised before the shuffle).  They are blended with those of the zone-free
    (distance, duration) group, which counts as ``prior_trips`` trips, so a
    small group leans on it and a large one hardly does.  The score is
    ``|total - median| / max(IQR / 1.349, 1)``; trips above ``threshold`` are
    flagged.  Every valid trip with a finite total gets a row.
    """
    v = valid_current(spark, tables_dir).where(is_finite("total_amount"))
    t = v.select(
        "delivery_id", "tpep_pickup_datetime", F.col("PULocationID").alias("pu_location_id"),
        F.col("DOLocationID").alias("do_location_id"), "trip_distance", "total_amount",
        duration_minutes().alias("duration_minutes"),
    ).withColumns({"db": _bucket(F.col("trip_distance")), "mb": _bucket(F.col("duration_minutes"))})
    q = F.percentile_approx("total_amount", [0.25, 0.5, 0.75], 1000)
    zone = t.groupBy("pu_location_id", "db", "mb").agg(q.alias("zq"), F.count(F.lit(1)).alias("zn"))
    wide = t.groupBy("db", "mb").agg(q.alias("gq"))
    zone_b = bounded_broadcast(materialize(zone), 2_000_000)
    wide_b = bounded_broadcast(materialize(wide), 10_000)
    j = t.join(zone_b, ["pu_location_id", "db", "mb"], "left").join(wide_b, ["db", "mb"], "left")
    own = F.coalesce(F.col("zn") / (F.col("zn") + prior_trips), F.lit(0.0))
    low, med, high = (own * F.coalesce(F.col("zq")[i], F.lit(0.0)) + (1 - own) * F.col("gq")[i] for i in range(3))
    spread = F.greatest((high - low) / F.lit(1.349), F.lit(1.0))
    score = F.abs(F.col("total_amount") - med) / spread
    return j.select(
        "delivery_id", "tpep_pickup_datetime", "pu_location_id", "do_location_id", "trip_distance",
        "duration_minutes", "total_amount", med.alias("expected_total"), score.alias("score"),
        (score > threshold).alias("is_anomaly"))


