"""Models over silver trips: fare regression, tip prediction, demand forecast, fare anomalies.

Training data is prepared with DataFrame expressions; fitting uses Spark ML
or closed-form solutions over aggregated sums, so no trip rows leave the
executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import functions as tf
from ..session import shared_root


def _duration() -> Column:
    return tf.duration_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime"))


def _finite(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.isnan(F.col(c))


def fare_linear_model(silver: DataFrame) -> DataFrame:
    """Least-squares fit fare = intercept + per_mile * miles + per_minute * minutes.

    One aggregation gives all means, variances and covariances. The normal
    equations are solved from them in closed form, and so is R². Without two
    independent inputs the coefficients are NULL.
    """
    rows = silver.where(_finite("fare_amount") & _finite("trip_distance")).select(
        F.col("fare_amount").alias("y"),
        F.col("trip_distance").alias("x1"),
        (_duration() / 60.0).alias("x2"),
    )
    s = rows.agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("y").alias("my"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        F.var_pop("x1").alias("s11"), F.var_pop("x2").alias("s22"), F.var_pop("y").alias("syy"),
        F.covar_pop("x1", "x2").alias("s12"), F.covar_pop("x1", "y").alias("s1y"), F.covar_pop("x2", "y").alias("s2y"),
    )
    fit = s.withColumn("det", F.expr("nullif(s11 * s22 - s12 * s12, 0D)")).withColumns({
        "per_mile": F.expr("(s22 * s1y - s12 * s2y) / det"),
        "per_minute": F.expr("(s11 * s2y - s12 * s1y) / det"),
    })
    return fit.select(
        "n_rows", F.expr("my - per_mile * m1 - per_minute * m2").alias("intercept"), "per_mile", "per_minute",
        F.expr("(per_mile * s1y + per_minute * s2y) / nullif(syy, 0D)").alias("r_squared"),
    )


def _holdout(trip_id: Column, test_percent: int) -> Column:
    """A stable split: the same trip is always in the same part."""
    return F.pmod(F.xxhash64(trip_id), F.lit(100)) < test_percent


def tip_features(silver: DataFrame) -> DataFrame:
    """Card trips with a known, non-negative tip and fare, with model features.

    Miles and minutes enter by their logarithm, which tames meter errors
    without cutting any value off.
    """
    card = silver.where(
        (F.col("payment_type") == "Credit card")
        & _finite("tip_amount") & (F.col("tip_amount") >= 0)
        & _finite("fare_amount") & (F.col("fare_amount") > 0)
        & _finite("trip_distance")
    )
    return card.select(
        "trip_id",
        F.col("tip_amount").alias("label"),
        F.coalesce(F.col("pickup_location_id"), F.lit(-1)).cast("string").alias("pickup_zone"),
        F.coalesce(F.col("dropoff_location_id"), F.lit(-1)).cast("string").alias("dropoff_zone"),
        F.hour("pickup_datetime").cast("double").alias("hour"),
        F.dayofweek(F.to_date("pickup_datetime")).cast("double").alias("day_of_week"),
        F.log1p("trip_distance").alias("distance"),
        "fare_amount",
        F.log1p(_duration() / 60.0).alias("minutes"),
    )


def tip_amount_model(silver: DataFrame, test_percent: int = 20):
    """Fit a tip model on card trips and score the held-out ones.

    Features: pickup and dropoff zone (one-hot), hour, day of week, distance,
    fare and minutes; a regularised linear regression from Spark ML. Returns
    the fitted pipeline and the scored held-out trips (trip_id, tip_amount,
    predicted_tip).
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    # Every fitting stage reads the features again, so they are stored once.
    shared_root(silver.sparkSession)
    data = tip_features(silver).withColumn("held_out", _holdout(F.col("trip_id"), test_percent)).checkpoint()
    train = data.where(~F.col("held_out"))
    test = data.where(F.col("held_out"))
    stages = [
        StringIndexer(inputCols=["pickup_zone", "dropoff_zone"], outputCols=["pu_ix", "do_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["pu_ix", "do_ix", "hour", "day_of_week"],
                      outputCols=["pu_vec", "do_vec", "hour_vec", "dow_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["pu_vec", "do_vec", "hour_vec", "dow_vec", "distance", "fare_amount", "minutes"],
                        outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test).select(
        "trip_id", F.col("label").alias("tip_amount"), F.col("prediction").alias("predicted_tip")
    )
    return model, scored


def _hours(silver: DataFrame) -> DataFrame:
    """Pickups per zone, NULL included, and pickup hour.

    ``real`` tells whether any of them can be real: a trip is never picked up after it was delivered.
    """
    pickup = F.col("pickup_datetime").cast("timestamp")
    return silver.groupBy(F.col("pickup_location_id").alias("location_id"), F.date_trunc("hour", pickup).alias("hour")).agg(
        F.count(F.lit(1)).alias("pickups"), F.max(pickup <= F.col("ingestion_ts")).alias("real")
    )


def _last_real(hours: DataFrame):
    return hours.where("real").agg(F.max("hour")).first()[0]


def hourly_pickups_by_zone(silver: DataFrame) -> DataFrame:
    """Pickups per zone and pickup hour (only hours with pickups)."""
    return _hours(silver.where(F.col("pickup_location_id").isNotNull())).drop("real")


def history_end(silver: DataFrame):
    """The last pickup hour that can be real: a trip is never picked up after it was delivered."""
    return _last_real(_hours(silver))


def zone_demand_forecast(silver: DataFrame, as_of=None, half_life_weeks: float = 4, horizon_hours: int = 168) -> DataFrame:
    """Expected pickups per zone for each hour of the ``horizon_hours`` after ``as_of``.

    A multiplicative seasonal model fitted on the whole history, in which a
    pickup counts half for every ``half_life_weeks`` of its age: a zone's mean
    hourly rate times the city-wide weekly shape (pickups per day
    of week and hour relative to the average hour, pooled over all zones).
    Pooling the shape keeps the estimate steady for quiet zones, where
    per-zone hourly averages would be mostly noise. Forecast hours are
    generated per zone with ``sequence``/``explode`` and matched to the shape
    by an equi-join on (day of week, hour); the shape has 168 rows.
    """
    shared_root(silver.sparkSession)
    hours = _hours(silver).checkpoint()  # the trips are read once
    if as_of is None:
        as_of = _last_real(hours)
    end = F.lit(as_of).cast("timestamp")
    hourly = hours.where(F.col("location_id").isNotNull() & (F.col("hour") <= end))
    keep = 0.5 ** (1 / (half_life_weeks * 168))  # weight that is left after an hour
    age = (F.unix_timestamp(end) - F.unix_timestamp("hour")) / 3600
    weighed = hourly.withColumn("pickups", F.col("pickups") * F.pow(F.lit(keep), age)).withColumn("age", age)
    per_zone = weighed.groupBy("location_id").agg(F.sum("pickups").alias("pickups"), F.max("age").alias("oldest"))
    # Weights of all hours since the first pickup anywhere; the window runs over one row per zone.
    hours_weight = (1 - F.pow(F.lit(keep), F.max("oldest").over(Window.partitionBy()) + 1)) / (1 - keep)
    rates = per_zone.select("location_id", (F.col("pickups") / hours_weight).alias("rate"))
    by_slot = weighed.groupBy(F.dayofweek("hour").alias("dow"), F.hour("hour").alias("hod")).agg(
        F.sum("pickups").alias("slot_pickups")
    )
    mean_slot = F.sum("slot_pickups").over(Window.partitionBy()) / 168.0
    shape = by_slot.select("dow", "hod", (F.col("slot_pickups") / mean_slot).alias("shape"))
    ahead = F.sequence(
        end + F.make_dt_interval(hours=F.lit(1)),
        end + F.make_dt_interval(hours=F.lit(horizon_hours)),
        F.make_dt_interval(hours=F.lit(1)),
    )
    future = rates.select("location_id", "rate", F.explode(ahead).alias("forecast_hour")).select(
        "location_id", "rate", "forecast_hour",
        F.dayofweek("forecast_hour").alias("dow"), F.hour("forecast_hour").alias("hod"),
    )
    return future.join(F.broadcast(shape), ["dow", "hod"], "left").select(
        "location_id",
        F.col("forecast_hour").cast("timestamp_ntz").alias("forecast_hour"),
        (F.col("rate") * F.coalesce(F.col("shape"), F.lit(0.0))).alias("expected_pickups"),
    )


def fare_anomalies(silver: DataFrame, threshold: float = 6.0, half_trips: int = 20) -> DataFrame:
    """Trips whose fare is far from the typical fare of their route and time band.

    Typical fare: exact median per (pickup zone, dropoff zone, time band);
    spread: the median absolute deviation, scaled to a standard deviation.
    Both are blended with those of the pickup zone and time band, by a route's
    number of trips: a route of ``half_trips`` trips counts half. A trip is flagged when its robust score exceeds
    ``threshold``. Medians keep a value-to-count map per group, so a busy
    route costs memory for its distinct fares, not its trips.
    """
    band = (
        F.when(F.hour("pickup_datetime") < 6, "night")
        .when(F.hour("pickup_datetime") < 10, "morning")
        .when(F.hour("pickup_datetime") < 16, "midday")
        .when(F.hour("pickup_datetime") < 20, "evening")
        .otherwise("late")
    )
    trips = silver.where(_finite("fare_amount")).select(
        "trip_id", "pickup_location_id", "dropoff_location_id", band.alias("time_band"), "fare_amount",
        # Missing zones form their own group (-1), so joins on the keys never lose a trip.
        F.coalesce("pickup_location_id", F.lit(-1)).alias("pu_key"),
        F.coalesce("dropoff_location_id", F.lit(-1)).alias("do_key"),
    )
    route = ["pu_key", "do_key", "time_band"]
    area = ["pu_key", "time_band"]

    def robust(keys, prefix):
        med = trips.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"{prefix}_n"), F.percentile("fare_amount", 0.5).alias(f"{prefix}_median")
        )
        dev = trips.join(med, keys, "left").groupBy(*keys).agg(
            F.percentile(F.abs(F.col("fare_amount") - F.col(f"{prefix}_median")), 0.5).alias(f"{prefix}_mad")
        )
        return med.join(dev, keys)

    scored = trips.join(robust(route, "route"), route, "left").join(robust(area, "area"), area, "left")
    weight = F.col("route_n") / (F.col("route_n") + half_trips)
    typical = weight * F.col("route_median") + (1 - weight) * F.col("area_median")
    mad = weight * F.col("route_mad") + (1 - weight) * F.col("area_mad")
    scale = 1.4826 * mad + F.lit(0.5)
    score = (F.col("fare_amount") - typical) / scale
    return (
        scored.select(
            "trip_id", "pickup_location_id", "dropoff_location_id", "time_band", "fare_amount",
            typical.alias("typical_fare"), (1.4826 * mad).alias("fare_spread"),
            weight.alias("route_weight"),
            score.alias("score"),
        )
        .where(F.abs(F.col("score")) > threshold)
        .withColumn("direction", F.when(F.col("score") > 0, "high").otherwise("low"))
    )


