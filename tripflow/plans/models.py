"""Fitted models of the trips: fare against distance, tips, durations, demand."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.columns import file_month, seconds_between, year_month
from tripflow.operators.lookup import attach_zone
from tripflow.operators.regression import grouped_line_fit
from tripflow.session import new_work_dir
from tripflow.sinks.tables import write_parquet
from tripflow.sources.tables import trips as read_trips
from tripflow.sources.tables import zones as read_zones


def fare_distance_fit(trips: DataFrame) -> DataFrame:
    """Least-squares fare = intercept + slope * distance per rate code (NULL its own group)."""
    return grouped_line_fit(trips, ["RatecodeID"], "trip_distance", "fare_amount")


FARE_DISTANCE_FIT_SQL = """
SELECT RatecodeID, count(*) AS n_rows,
       regr_slope(fare_amount, trip_distance) AS slope,
       regr_intercept(fare_amount, trip_distance) AS intercept,
       CASE WHEN var_pop(fare_amount) > 0 THEN regr_r2(fare_amount, trip_distance) END AS r2
FROM trip_records WHERE trip_distance IS NOT NULL AND fare_amount IS NOT NULL
GROUP BY 1
"""


def fare_distance_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fare_distance_fit(read_trips(spark, tables_dir))


def _holdout_month(df: DataFrame) -> str:
    """The latest file month: models train on earlier months and are scored on it."""
    return df.agg(F.max("file_month")).first()[0]


def _signed_log(c: F.Column) -> F.Column:
    return F.signum(c) * F.log1p(F.abs(c))


# ------------------------------------------------------- tip propensity
def tip_features(trips: DataFrame) -> DataFrame:
    """Card trips with the label (tip > 0) and model inputs: zones, time, distance, fare."""
    card = trips.where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull())
    return card.select(
        file_month("source_file").alias("file_month"),
        F.col("PULocationID").cast("double").alias("pu"),
        F.col("DOLocationID").cast("double").alias("do"),
        F.hour("tpep_pickup_datetime").cast("double").alias("hour"),
        F.weekday("tpep_pickup_datetime").cast("double").alias("dow"),
        _signed_log(F.coalesce("trip_distance", F.lit(0.0))).alias("log_distance"),
        _signed_log(F.coalesce("fare_amount", F.lit(0.0))).alias("log_fare"),
        F.col("fare_amount").isNull().cast("double").alias("fare_missing"),
        (F.col("tip_amount") > 0).cast("double").alias("label"))


def tip_propensity_model(trips: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Logistic regression for 'card trip gets a tip', scored on the latest month.

    Zones, hour and weekday are one-hot encoded (sparse vectors), distance and
    fare enter on a log scale.  Training is distributed L-BFGS over the
    partitions.  Returns one row per split with rows, tip rate, area under
    the ROC curve and accuracy at 0.5.
    """
    data = tip_features(trips)
    test_month = _holdout_month(data)
    train, test = data.where(F.col("file_month") < test_month), data.where(F.col("file_month") == test_month)
    pipeline = Pipeline(stages=[
        OneHotEncoder(inputCols=["pu", "do", "hour", "dow"],
                      outputCols=["pu_v", "do_v", "hour_v", "dow_v"], handleInvalid="keep"),
        VectorAssembler(inputCols=["pu_v", "do_v", "hour_v", "dow_v", "log_distance", "log_fare",
                                   "fare_missing"], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                           maxIter=50),
    ])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    rows = []
    for split, df in (("train", train), ("test", test)):
        scored = model.transform(df)
        stats = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("rate"),
                           F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")
                           ).first()
        rows.append((split, test_month, stats["n"], stats["rate"], auc.evaluate(scored), stats["acc"]))
    return trips.sparkSession.createDataFrame(
        rows, "split string, test_month string, n_rows bigint, tip_rate double, auc double, "
              "accuracy double")


def tip_propensity_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tip_propensity_model(read_trips(spark, tables_dir))


# --------------------------------------------------------- trip duration
MAX_MODEL_DURATION_S = 4 * 3600


def duration_features(trips: DataFrame) -> DataFrame:
    """Trips with a plausible duration (0 < d <= 4 h) and a recorded distance."""
    d = seconds_between("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return trips.select(
        file_month("source_file").alias("file_month"), "PULocationID", "DOLocationID",
        F.hour("tpep_pickup_datetime").cast("double").alias("hour"),
        F.weekday("tpep_pickup_datetime").cast("double").alias("dow"),
        F.col("trip_distance").alias("distance"), d.cast("double").alias("label"),
    ).where((F.col("label") > 0) & (F.col("label") <= MAX_MODEL_DURATION_S)
            & (F.col("distance") >= 0) & (F.col("distance") < 500))


def _zone_pace(train: DataFrame, col: str, name: str) -> DataFrame:
    """Seconds per mile and mean duration of training trips by zone (a small aggregate)."""
    return train.groupBy(F.col(col).alias(col)).agg(
        (F.sum("label") / F.greatest(F.sum("distance"), F.lit(0.1))).alias(f"{name}_pace"),
        F.avg("label").alias(f"{name}_mean"))


def regression_scores(scored: DataFrame, split: Column) -> dict[str, Row]:
    """Rows, squared and absolute error, and the label's mean and variance of each split, in one pass."""
    error = F.col("label") - F.col("prediction")
    return {r.split: r for r in scored.groupBy(split.alias("split")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(error * error).alias("mse"), F.avg(F.abs(error)).alias("mae"),
        F.avg("label").alias("mean"), F.var_pop("label").alias("variance")).collect()}


def trip_duration_model(trips: DataFrame, zones: DataFrame, num_trees: int = 30,
                        max_depth: int = 8) -> DataFrame:
    """Random-forest regression of trip duration, scored on the latest month.

    Zone effects enter as each pickup and dropoff zone's pace and mean
    duration over the training months (small aggregates that adaptive
    execution broadcasts back), plus the pickup borough; trees are grown in parallel over
    the partitions.  Returns RMSE, MAE and R2 per split next to a baseline
    that predicts the training mean.
    """
    data = duration_features(trips)
    test_month = _holdout_month(data)
    train = data.where(F.col("file_month") < test_month)
    pu = _zone_pace(train, "PULocationID", "pu")
    do = _zone_pace(train, "DOLocationID", "do")
    boroughs = attach_zone(data.select("PULocationID").distinct(), zones, "PULocationID",
                           [("Borough", "pu_borough")])
    feats = (data.join(pu, "PULocationID", "left")
             .join(do, "DOLocationID", "left")
             .join(boroughs, "PULocationID", "left")
             .na.fill(0.0, ["pu_pace", "pu_mean", "do_pace", "do_mean"]))
    # Indexing, training and scoring read the inputs many times.
    kept = new_work_dir(trips.sparkSession, "trip-durations") + "/inputs"
    write_parquet(feats, kept)
    feats = trips.sparkSession.read.parquet(kept)
    feats = StringIndexer(inputCol="pu_borough", outputCol="borough_code",
                          handleInvalid="keep").fit(feats).transform(feats)
    feats = VectorAssembler(inputCols=["distance", "hour", "dow", "pu_pace", "pu_mean",
                                       "do_pace", "do_mean", "borough_code"],
                            outputCol="features").transform(feats)
    model = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=num_trees,
                                  maxDepth=max_depth, seed=7).fit(feats.where(F.col("file_month") < test_month))
    scores = regression_scores(model.transform(feats), F.when(F.col("file_month") < test_month, "train").otherwise("test"))
    rows = []
    for split in ("train", "test"):
        s = scores[split]
        r2 = 1 - s.mse / s.variance if s.variance else (-math.inf if s.mse else math.nan)
        baseline = math.sqrt(s.variance + (s.mean - scores["train"].mean) ** 2)
        rows.append((split, test_month, s.n, math.sqrt(s.mse), s.mae, r2, baseline))
    return trips.sparkSession.createDataFrame(
        rows, "split string, test_month string, n_rows bigint, rmse_s double, mae_s double, "
              "r2 double, baseline_rmse_s double")


def trip_duration_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trip_duration_model(read_trips(spark, tables_dir), read_zones(spark, tables_dir))


# ------------------------------------------------------- demand forecast
def _weekday_hours(months: DataFrame) -> DataFrame:
    """For each YYYY-MM month: how many times each weekday occurs in it."""
    start = F.to_date(F.concat("file_month", F.lit("-01")))
    days = months.select("file_month", F.explode(F.sequence(
        start, F.date_sub(F.add_months(start, 1), 1))).alias("d"))
    return days.groupBy("file_month", (F.weekday("d") + 1).cast("bigint").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("n_days"))


def hourly_rates(trips: DataFrame) -> DataFrame:
    """Mean pickups per (zone, weekday, hour) slot in each file month.

    Only pickups inside their file's month count; a slot's mean divides by
    how often its weekday occurs in the month.
    """
    fm = file_month("source_file")
    inside = trips.where(year_month("tpep_pickup_datetime") == fm)
    counts = inside.groupBy(
        fm.alias("file_month"), "PULocationID",
        (F.weekday("tpep_pickup_datetime") + 1).cast("bigint").alias("day_of_week"),
        F.hour("tpep_pickup_datetime").cast("bigint").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n"))
    days = _weekday_hours(counts.select("file_month").distinct())
    return counts.join(days, ["file_month", "day_of_week"]).select(
        "file_month", "PULocationID", "day_of_week", "hour", (F.col("n") / F.col("n_days")).alias("rate"))


def demand_forecast(trips: DataFrame, through_month: str | None = None,
                    months_back: int = 3, decay: float = 0.5) -> DataFrame:
    """Expected pickups per zone, weekday and hour for the month after ``through_month``.

    The forecast is an exponentially weighted mean (weights 1, decay,
    decay^2, ...) of the slot's hourly rate over the last ``months_back``
    file months up to ``through_month`` (default: the latest); a slot
    without pickups in a month counts as 0 for it.  ``expected_month``
    scales the hourly rate by how often the weekday occurs in the target
    month.
    """
    # The rates (bounded by zones x weekday-hours x months) are read twice:
    # materialise them once.
    rates = hourly_rates(trips).checkpoint(eager=True)
    last = through_month or rates.agg(F.max("file_month")).first()[0]
    y, m = int(last[:4]), int(last[5:7])
    target = f"{y + (m == 12):04d}-{(m % 12) + 1:02d}"
    window = []
    yy, mm = y, m
    for _ in range(months_back):
        window.append(f"{yy:04d}-{mm:02d}")
        yy, mm = (yy - 1, 12) if mm == 1 else (yy, mm - 1)
    weights = {k: decay ** i for i, k in enumerate(window)}
    recent = rates.where(F.col("file_month").isin(window))
    present = [r[0] for r in recent.select("file_month").distinct().collect()]
    total_w = sum(weights[k] for k in present) or 1.0
    w = F.create_map(*[x for k in present for x in (F.lit(k), F.lit(weights[k]))])
    slots = recent.groupBy("PULocationID", "day_of_week", "hour").agg(
        (F.sum(F.col("rate") * w[F.col("file_month")]) / F.lit(total_w)).alias("expected_hourly"))
    days = _weekday_hours(trips.sparkSession.createDataFrame([(target,)], "file_month string"))
    # days holds at most seven rows (one per weekday of the target month).
    return slots.join(F.broadcast(days.select("day_of_week", "n_days")), "day_of_week").select(
        F.lit(target).alias("forecast_month"), "PULocationID", "day_of_week", "hour",
        "expected_hourly", (F.col("expected_hourly") * F.col("n_days")).alias("expected_month"))


def demand_forecast_by_zone_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand_forecast(read_trips(spark, tables_dir))
