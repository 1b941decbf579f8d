"""Learned models over the layers: purpose prediction, sensor profiles, forecasts, anomaly scores.

Training and scoring are Spark jobs: Spark ML estimators that aggregate in a
distributed pass (naive Bayes, k-means), or per-key statistics computed with
built-in aggregates and mergeable sketches and joined back with a
size-checked broadcast. Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, IndexToString, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.rides import parse_distance, parse_ride_time, ride_day
from tierflow.functions.text import category_class, normalize_label, normalize_place
from tierflow.functions.timeparts import utc_hour_start
from tierflow.operators.joins import join_per_key
from tierflow.operators.sensors import TEMPERATURE_RANGE
from tierflow.workspace import checkpoint_root

# ------------------------------------------------------------ ride purposes


def purpose_features(bronze: DataFrame) -> DataFrame:
    """Ride features for purpose prediction, one row per bronze row.

    Category class, start hour and ISO weekday, a distance band (log2
    buckets) and the normalized start and end places, all as categorical
    values; ``purpose`` is the normalized declared purpose (NULL if none).
    """
    start = parse_ride_time(F.col("DATA_INICIO"))
    distance = parse_distance(F.col("DISTANCIA"))
    band = F.when(distance.isNull() | F.isnan(distance), F.lit("none")).when(distance <= 0, F.lit("zero")).otherwise(
        F.floor(F.log2(distance + 1)).cast("string")
    )
    return bronze.select(
        "DATA_INICIO",
        "CATEGORIA",
        "LOCAL_INICIO",
        "LOCAL_FIM",
        distance.alias("DISTANCIA"),
        "PROPOSITO",
        ride_day(start).alias("DT_REFE"),
        category_class(F.col("CATEGORIA")).alias("f_category"),
        F.coalesce(F.hour(start).cast("string"), F.lit("none")).alias("f_hour"),
        F.coalesce((F.weekday(start) + 1).cast("string"), F.lit("none")).alias("f_weekday"),
        band.alias("f_distance"),
        F.coalesce(normalize_place(F.col("LOCAL_INICIO")), F.lit("none")).alias("f_start"),
        F.coalesce(normalize_place(F.col("LOCAL_FIM")), F.lit("none")).alias("f_end"),
        normalize_label(F.col("PROPOSITO")).alias("purpose"),
    )


_PURPOSE_INPUTS = ["f_category", "f_hour", "f_weekday", "f_distance", "f_start", "f_end"]


def declares_purpose(purpose: Column) -> Column:
    """Whether a normalized purpose is one: numbers come from files whose columns are swapped."""
    return purpose.rlike(r"\p{L}") & (purpose != "n/a")


def train_purpose_model(
    features: DataFrame,
    hash_features: int = 1 << 14,
    smoothing: float = 1.0,
):
    """Fit a multinomial naive Bayes model on rides with a declared purpose.

    Categorical inputs are hashed into one sparse count vector, so the model
    size does not grow with the number of places. Every declared purpose
    is a class of its own. Returns the fitted (features -> prediction)
    pipeline and the purpose labels by index.
    """
    labelled = features.where(declares_purpose(F.col("purpose")))
    indexer = StringIndexer(inputCol="purpose", outputCol="label").fit(labelled)
    hasher = FeatureHasher(inputCols=_PURPOSE_INPUTS, outputCol="features", numFeatures=hash_features)
    bayes = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial")
    model = Pipeline(stages=[hasher, bayes]).fit(indexer.transform(labelled))
    return model, indexer.labels


def predict_purposes(model, labels: list[str], features: DataFrame) -> DataFrame:
    """Predicted purpose and its probability for every row given."""
    scored = model.transform(features)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_purpose", labels=labels)
    return to_label.transform(scored).withColumn(
        "confidence", F.array_max(vector_to_array(F.col("probability")))
    )


def purpose_predictions(bronze: DataFrame) -> DataFrame:
    """Predict a purpose for rides that declare none, learned from those that do."""
    checkpoint_root(bronze.sparkSession)
    # The estimators pass over the features several times; a checkpoint
    # computes them once and keeps them on shared storage.
    features = purpose_features(bronze).checkpoint()
    model, labels = train_purpose_model(features)
    unlabelled = features.where(F.col("purpose").isNull())
    scored = predict_purposes(model, labels, unlabelled)
    return scored.select(
        "DT_REFE", "CATEGORIA", "LOCAL_INICIO", "LOCAL_FIM", "DISTANCIA", "predicted_purpose", "confidence"
    )


# Rides that start on every fifth day of a month are held out of the fit.
HELD_OUT_DAY = 5


def purpose_accuracy(bronze: DataFrame) -> DataFrame:
    """Per category class, how often the purpose model is right on rides it has not seen.

    ``majority_accuracy`` is what naming the category's most frequent training
    purpose would reach. Without any training ride both are 0.
    """
    checkpoint_root(bronze.sparkSession)
    labelled = purpose_features(bronze).where(declares_purpose(F.col("purpose"))).checkpoint()
    held_out = F.coalesce(F.substring("DT_REFE", -2, 2).cast("int") % HELD_OUT_DAY == 0, F.lit(False))
    training, test = labelled.where(~held_out), labelled.where(held_out)
    if training.isEmpty():
        scored = test.withColumn("predicted_purpose", F.lit(None).cast("string"))
    else:
        scored = predict_purposes(*train_purpose_model(training), test)
    counts = training.groupBy("f_category", "purpose").agg(F.count(F.lit(1)).alias("n"))
    frequent = counts.groupBy("f_category").agg(F.min(F.struct(-F.col("n"), "purpose"))["purpose"].alias("majority"))
    right = scored.join(F.broadcast(frequent), "f_category", "left").groupBy(F.col("f_category").alias("category")).agg(
        F.count(F.lit(1)).alias("test_rides"),
        F.count_if(F.col("predicted_purpose") == F.col("purpose")).alias("correct"),
        F.count_if(F.col("majority") == F.col("purpose")).alias("majority_correct"),
    )
    return right.select(
        "category",
        "test_rides",
        "correct",
        (F.col("correct") / F.col("test_rides")).alias("accuracy"),
        (F.col("majority_correct") / F.col("test_rides")).alias("majority_accuracy"),
    )


# ----------------------------------------------------------- sensor profiles


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def sensor_profiles(typed_rows: DataFrame) -> DataFrame:
    """Per sensor: readings and mean and spread of in-range temperature and humidity."""
    in_range = (
        _finite(F.col("temperature")) & F.col("temperature").between(10.0, 40.0)
        & _finite(F.col("humidity")) & F.col("humidity").between(20.0, 95.0)
    )
    return (
        typed_rows.where(F.col("sensor_id").isNotNull() & in_range)
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.avg("temperature").alias("mean_temperature"),
            F.avg("humidity").alias("mean_humidity"),
            F.coalesce(F.stddev_pop("temperature"), F.lit(0.0)).alias("temperature_stddev"),
            F.coalesce(F.stddev_pop("humidity"), F.lit(0.0)).alias("humidity_stddev"),
        )
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group sensors with similar operating conditions (k-means on scaled profiles)."""
    cols = ["mean_temperature", "mean_humidity", "temperature_stddev", "humidity_stddev"]
    assembler = VectorAssembler(inputCols=cols, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="profile", k=k, seed=seed)
    checkpoint_root(profiles.sparkSession)
    # k-means iterates over the profiles; compute them once.
    profiles = profiles.checkpoint()
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    return model.transform(profiles).select("sensor_id", "readings", *cols, F.col("profile").cast("int"))


# ---------------------------------------------------------------- forecasts


def hourly_temperature(typed_rows: DataFrame) -> DataFrame:
    """Mean temperature per sensor and UTC hour of reading time, without fault values beyond the normal range."""
    return (
        typed_rows.where(F.col("sensor_id").isNotNull() & F.col("event_time").isNotNull() & F.col("temperature").between(*TEMPERATURE_RANGE))
        .groupBy("sensor_id", utc_hour_start(F.col("event_time")).alias("hour_start"))
        .agg(F.avg("temperature").alias("temperature"), F.count(F.lit(1)).alias("readings"))
    )


def hourly_trends(typed_rows: DataFrame, history_hours: int = 24) -> DataFrame:
    """Per sensor and hour with readings: the trend of the hours up to it, and the hour that came next.

    ``slope_per_hour`` is the trend of the ``hours_used`` hourly means
    of the last ``history_hours``; ``line`` is their least-squares line one hour
    later, or the mean of a single hour. ``next_temperature`` is NULL at a sensor's
    last hour. ``place`` counts a sensor's hours from its latest, ``hours`` all.
    """
    hourly = hourly_temperature(typed_rows).withColumn("h", (F.unix_seconds("hour_start") / 3600).cast("long"))
    # The windows see one row per sensor and hour (the hourly means), so even
    # the busiest sensor contributes only as many rows as it has hours.
    sensor = Window.partitionBy("sensor_id")
    recent = sensor.orderBy("h").rangeBetween(1 - history_hours, 0)
    slope = F.regr_slope("temperature", "h").over(recent)
    trends = hourly.select(
        "sensor_id",
        "hour_start",
        "temperature",
        F.count(F.lit(1)).over(recent).alias("hours_used"),
        slope.alias("slope_per_hour"),
        (F.avg("temperature").over(recent) + F.coalesce(slope * (F.col("h") + 1 - F.avg("h").over(recent)), F.lit(0.0))).alias("line"),
        F.lead("temperature").over(sensor.orderBy("h")).alias("next_temperature"),
        F.row_number().over(sensor.orderBy(F.desc("h"))).alias("place"),
        F.count(F.lit(1)).over(sensor).alias("hours"),
    )
    # The weight of the trend is fitted in one pass, forecasts are made in another.
    checkpoint_root(trends.sparkSession)
    return trends.checkpoint()


def trend_weight(trends: DataFrame) -> float:
    """How far the next hour moves from the last one to its line, by least squares over all sensors.

    It is 1 where temperatures keep to their lines and 0 where lines say
    nothing that the last hour does not. Hours without a next one do not count;
    without any others lines are taken as they are.
    """
    known = trends.where(F.col("next_temperature").isNotNull())
    expected = F.col("line") - F.col("temperature")
    moved = F.col("next_temperature") - F.col("temperature")
    row = known.agg(F.sum(expected * moved).alias("moved"), F.sum(expected * expected).alias("expected")).first()
    return row.moved / row.expected if row.expected else 1.0


def _next_hour(weight: float) -> Column:
    return F.col("temperature") + weight * (F.col("line") - F.col("temperature"))


def temperature_forecast(typed_rows: DataFrame, history_hours: int = 24) -> DataFrame:
    """Next-hour temperature per sensor from its last hour and the trend of the hours before.

    Readings are first reduced to hourly means. A line through the hours within
    ``history_hours`` of the sensor's latest one is extended by an hour, and the
    forecast lies between the latest hour and that line, where next hours have
    been before (``trend_weight``). With a single hour the forecast is its mean.
    """
    trends = hourly_trends(typed_rows, history_hours)
    return trends.where("place = 1").select(
        "sensor_id",
        F.col("hour_start").alias("last_hour"),
        (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
        _next_hour(trend_weight(trends)).alias("forecast_temperature"),
        "hours_used",
        "slope_per_hour",
    )


def forecast_backtest(typed_rows: DataFrame, history_hours: int = 24, share: int = 5) -> DataFrame:
    """How far ``temperature_forecast`` would have missed each sensor's latest hours.

    One hour in ``share``, the latest of each sensor, is held out: the weight of
    trends is fitted without these hours. Each is forecast from the hours before
    it, and ``naive_abs_error`` takes the previous hour's value for a forecast.
    Sensors with fewer than ``share`` hours are left out.
    """
    trends = hourly_trends(typed_rows, history_hours)
    # A row forecasts the hour after its own, whose place is one less.
    tested = F.col("place") - 1 <= F.floor(F.col("hours") / share)
    missed = F.abs(_next_hour(trend_weight(trends.where(~tested))) - F.col("next_temperature"))
    return (
        trends.where(tested & F.col("next_temperature").isNotNull() & (F.col("hours") >= share))
        .groupBy("sensor_id")
        .agg(
            F.count(F.lit(1)).alias("test_hours"),
            F.avg(missed).alias("mean_abs_error"),
            F.avg(F.abs(F.col("temperature") - F.col("next_temperature"))).alias("naive_abs_error"),
        )
    )


# ----------------------------------------------------------------- anomalies

# Scale of the median absolute deviation that matches a normal standard deviation.
_MAD_TO_SIGMA = 1.4826


def anomaly_scores(typed_rows: DataFrame, threshold: float = 3.5, accuracy: int = 1_000) -> DataFrame:
    """Robust per-sensor anomaly score for every reading.

    The model of normal behaviour is, per sensor, the median and the median
    absolute deviation (MAD) of temperature and humidity, estimated with
    mergeable quantile sketches and no labels. A reading's score is its
    largest robust z-score ``|x - median| / (1.4826 * MAD)`` over the two
    measurements, or over the one that is a finite number; scores above
    ``threshold`` are flagged.
    """
    finite = {name: F.when(_finite(F.col(name)), F.col(name)) for name in ("temperature", "humidity")}
    usable = F.col("sensor_id").isNotNull() & F.coalesce(*finite.values()).isNotNull()
    rows = typed_rows.where(usable).select("sensor_id", "event_time", "partition", "offset", *finite)
    # Three passes follow (medians, deviations, scores); checkpoint the six
    # narrow columns once instead of parsing the payloads three times.
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    medians = rows.groupBy("sensor_id").agg(
        F.percentile_approx(finite["temperature"], 0.5, accuracy).alias("_t_med"),
        F.percentile_approx(finite["humidity"], 0.5, accuracy).alias("_h_med"),
    )
    centred = join_per_key(rows, medians, ["sensor_id"]).withColumn(
        "_t_dev", F.abs(finite["temperature"] - F.col("_t_med"))
    ).withColumn("_h_dev", F.abs(finite["humidity"] - F.col("_h_med")))
    spread = centred.groupBy("sensor_id").agg(
        F.percentile_approx("_t_dev", 0.5, accuracy).alias("_t_mad"),
        F.percentile_approx("_h_dev", 0.5, accuracy).alias("_h_mad"),
    )
    scored = join_per_key(centred, spread, ["sensor_id"])

    def robust_z(dev: str, mad: str) -> Column:
        return F.when(F.col(mad) > 0, F.col(dev) / (F.lit(_MAD_TO_SIGMA) * F.col(mad))).otherwise(
            F.when(F.col(dev) > 0, F.lit(float("inf"))).when(F.col(dev) == 0, F.lit(0.0))
        )

    score = F.greatest(robust_z("_t_dev", "_t_mad"), robust_z("_h_dev", "_h_mad"))
    return scored.select(
        "sensor_id", "event_time", "partition", "offset", "temperature", "humidity",
        score.alias("score"), (score > threshold).alias("is_anomaly"),
    )
