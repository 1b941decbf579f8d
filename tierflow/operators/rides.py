"""Ride transforms: bronze to silver, validation, daily gold and ride reports.

Every function maps DataFrames to DataFrames with built-in expressions, so
the same code serves batch reads and streaming reads. Aggregations group on
low-cardinality keys (days, categories, places) and rely on Spark's partial
(map-side) aggregation, so a hot key such as one busy pick-up point is
pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierflow.functions.rides import (
    RIDE_COLUMNS,
    minutes_between,
    parse_distance,
    parse_ride_time,
    ride_day,
)
from tierflow.functions.text import category_class, normalize_label, normalize_place
from tierflow.operators.graph import connected_components

GOLD_COLUMNS = (
    "DT_REFE",
    "QT_CORR",
    "QT_CORR_NEG",
    "QT_CORR_PESS",
    "VL_MAX_DIST",
    "VL_MIN_DIST",
    "VL_AVG_DIST",
    "QT_CORR_REUNI",
    "QT_CORR_NAO_REUNI",
)

# Normalized labels the gold metrics count.
BUSINESS = "negocio"
PERSONAL = "pessoal"
MEETING = "reuniao"


# --------------------------------------------------------------------- silver


def bronze_to_silver(bronze: DataFrame) -> DataFrame:
    """Type bronze rides; no row is dropped.

    Start and end become ``yyyy-MM-dd`` day text (time of day dropped), the
    distance becomes a double, the other columns pass through unchanged.
    """
    return bronze.select(
        ride_day(parse_ride_time(F.col("DATA_INICIO"))).alias("DATA_INICIO"),
        ride_day(parse_ride_time(F.col("DATA_FIM"))).alias("DATA_FIM"),
        parse_distance(F.col("DISTANCIA")).alias("DISTANCIA"),
        "CATEGORIA",
        "LOCAL_INICIO",
        "LOCAL_FIM",
        "PROPOSITO",
    )


def _rule(name: str, fails: Column) -> Column:
    return F.when(F.coalesce(fails, F.lit(False)), F.lit(name))


def validate_rides(bronze: DataFrame) -> DataFrame:
    """Silver columns plus ``failed_rules``, checked on the bronze text.

    Rules, in order: 'start_time' (start does not parse), 'end_time' (end
    does not parse), 'end_before_start' (both parse and end < start) and
    'distance' (NULL, NaN, infinite or negative). An empty list means the row
    is accepted.
    """
    start = parse_ride_time(F.col("DATA_INICIO"))
    end = parse_ride_time(F.col("DATA_FIM"))
    distance = parse_distance(F.col("DISTANCIA"))
    bad_distance = (
        distance.isNull() | F.isnan(distance) | (F.abs(distance) == float("inf")) | (distance < 0)
    )
    rules = F.array_compact(
        F.array(
            _rule("start_time", start.isNull()),
            _rule("end_time", end.isNull()),
            _rule("end_before_start", end < start),
            _rule("distance", bad_distance),
        )
    )
    return bronze.select(
        ride_day(start).alias("DATA_INICIO"),
        ride_day(end).alias("DATA_FIM"),
        distance.alias("DISTANCIA"),
        "CATEGORIA",
        "LOCAL_INICIO",
        "LOCAL_FIM",
        "PROPOSITO",
        rules.alias("failed_rules"),
    )


def repair_swapped_columns(bronze: DataFrame) -> DataFrame:
    """Put distance and purpose back in their columns where a whole file has them swapped.

    A file is swapped if more of its rows have a number as purpose and none as
    distance than the other way round. In all its rows the two values change
    places, as they are. ``repaired`` marks these rows; repaired again, nothing
    changes.
    """
    number = {name: F.coalesce(parse_distance(F.col(name)).isNotNull(), F.lit(False)) for name in ("DISTANCIA", "PROPOSITO")}
    swapped, right = number["PROPOSITO"] & ~number["DISTANCIA"], number["DISTANCIA"] & ~number["PROPOSITO"]
    votes = bronze.groupBy("source_file").agg(F.count_if(swapped).alias("swapped"), F.count_if(right).alias("right"))
    files = votes.where("swapped > right").select(F.col("source_file").alias("_file"), F.lit(True).alias("_swapped"))
    marked = bronze.join(files, F.col("source_file") == F.col("_file"), "left").withColumn("repaired", F.col("_swapped").isNotNull())
    exchanged = {"DISTANCIA": F.when(F.col("repaired"), F.col("PROPOSITO")).otherwise(F.col("DISTANCIA")), "PROPOSITO": F.when(F.col("repaired"), F.col("DISTANCIA")).otherwise(F.col("PROPOSITO"))}
    return marked.withColumns(exchanged).select(*bronze.columns, "repaired")


def distinct_rides(bronze: DataFrame) -> DataFrame:
    """One row per distinct seven-column ride, NULL equal to NULL."""
    return bronze.select(*RIDE_COLUMNS).dropDuplicates(list(RIDE_COLUMNS))


# ----------------------------------------------------------------------- gold


def gold_partials(silver: DataFrame, category: str = "CATEGORIA", purpose: str = "PROPOSITO") -> DataFrame:
    """Per-day aggregates behind the gold metrics, which ``finalize_gold`` turns into gold rows.

    Sums are exact decimals, so batch, streaming and incremental upserts all
    produce identical rows. Labels are compared in normalized
    form, so 'Negócio', ' negocio ' and decomposed accents all count as
    business. ``category`` names the column tested for business and personal.
    """
    cat = normalize_label(F.col(category))
    purp = normalize_label(F.col(purpose))
    distance = F.col("DISTANCIA")
    exact = distance.try_cast("decimal(38,10)")
    return silver.groupBy(F.col("DATA_INICIO").alias("DT_REFE")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(cat == BUSINESS).alias("business"),
        F.count_if(cat == PERSONAL).alias("personal"),
        F.max(distance).alias("max_distance"),
        F.min(distance).alias("min_distance"),
        F.count(distance).alias("distances"),
        F.sum(distance).alias("distance_sum"),
        F.count(exact).alias("exact_distances"),
        F.try_sum(exact).alias("exact_distance_sum"),
        F.count_if(purp == MEETING).alias("meetings"),
        F.count_if(purp.isNotNull() & (purp != MEETING)).alias("other_purposes"),
    )


def finalize_gold(partials: DataFrame) -> DataFrame:
    """Gold rows from partial aggregates.

    The mean is exact: the decimal sum divided by the count, rounded half-up
    to two places. Only when a distance or the sum does not fit the decimal type
    (magnitudes of 10^28 or more) does it fall back to the double mean.
    """
    exact_mean = F.round(F.col("exact_distance_sum") / F.col("exact_distances"), 2).cast("double")
    double_mean = F.round(F.col("distance_sum") / F.col("distances"), 2)
    is_exact = (F.col("exact_distances") == F.col("distances")) & F.col("exact_distance_sum").isNotNull()
    mean = F.when(is_exact, exact_mean).otherwise(double_mean)
    return partials.select(
        "DT_REFE",
        F.col("rides").alias("QT_CORR"),
        F.col("business").alias("QT_CORR_NEG"),
        F.col("personal").alias("QT_CORR_PESS"),
        F.col("max_distance").alias("VL_MAX_DIST"),
        F.col("min_distance").alias("VL_MIN_DIST"),
        F.when(F.col("distances") > 0, mean).alias("VL_AVG_DIST"),
        F.col("meetings").alias("QT_CORR_REUNI"),
        F.col("other_purposes").alias("QT_CORR_NAO_REUNI"),
    )


def daily_summary(silver: DataFrame, category: str = "CATEGORIA") -> DataFrame:
    """Daily gold metrics keyed by start day ``DT_REFE``; NULL days form one row."""
    return finalize_gold(gold_partials(silver, category))


# -------------------------------------------------------------------- reports


def label_vocabulary(bronze: DataFrame) -> DataFrame:
    """Every raw category and purpose label with its normalized form and ride count."""
    labels = bronze.select(
        F.explode(
            F.array(
                F.struct(F.lit("CATEGORIA").alias("label_column"), F.col("CATEGORIA").alias("raw_value")),
                F.struct(F.lit("PROPOSITO").alias("label_column"), F.col("PROPOSITO").alias("raw_value")),
            )
        ).alias("l")
    ).select("l.*")
    counted = labels.groupBy("label_column", "raw_value").agg(F.count(F.lit(1)).alias("rides"))
    return counted.select(
        "label_column", "raw_value", normalize_label(F.col("raw_value")).alias("normalized"), "rides"
    )


def route_summary(silver: DataFrame) -> DataFrame:
    """Rides and distance per (start place, end place), places normalized."""
    return silver.groupBy(
        normalize_place(F.col("LOCAL_INICIO")).alias("start_place"),
        normalize_place(F.col("LOCAL_FIM")).alias("end_place"),
    ).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count("DISTANCIA").alias("rides_with_distance"),
        F.sum("DISTANCIA").alias("total_distance"),
    ).withColumn("mean_distance", F.col("total_distance") / F.col("rides_with_distance"))


def top_routes(silver: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest routes with both places known, ranked 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``n``), so only ``n`` rows per task reach the final merge.
    """
    routes = (
        silver.where(F.col("LOCAL_INICIO").isNotNull() & F.col("LOCAL_FIM").isNotNull())
        .groupBy(
            normalize_place(F.col("LOCAL_INICIO")).alias("start_place"),
            normalize_place(F.col("LOCAL_FIM")).alias("end_place"),
        )
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    order = [F.col("rides").desc(), F.col("start_place").asc(), F.col("end_place").asc()]
    best = routes.orderBy(*order).limit(n)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "start_place",
        "end_place",
        "rides",
    )


def _timed(bronze: DataFrame) -> DataFrame:
    start = parse_ride_time(F.col("DATA_INICIO"))
    end = parse_ride_time(F.col("DATA_FIM"))
    return bronze.withColumn("_start", start).withColumn("_end", end)


def duration_daily(bronze: DataFrame) -> DataFrame:
    """Per start day: rides, rides with a valid duration and min/max/mean minutes."""
    timed = _timed(bronze).where(F.col("_start").isNotNull())
    minutes = F.when(F.col("_end") >= F.col("_start"), minutes_between(F.col("_start"), F.col("_end")))
    return (
        timed.withColumn("_minutes", minutes)
        .groupBy(ride_day(F.col("_start")).alias("DT_REFE"))
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count("_minutes").alias("timed_rides"),
            F.min("_minutes").alias("min_minutes"),
            F.max("_minutes").alias("max_minutes"),
            F.avg("_minutes").alias("mean_minutes"),
        )
    )


def overnight_rides(bronze: DataFrame) -> DataFrame:
    """Rides that end on a later calendar day than they start."""
    timed = _timed(bronze)
    return timed.where(F.to_date("_end") > F.to_date("_start")).select(
        F.col("_start").alias("start_time"),
        F.col("_end").alias("end_time"),
        minutes_between(F.col("_start"), F.col("_end")).alias("minutes"),
        "CATEGORIA",
        "LOCAL_INICIO",
        "LOCAL_FIM",
        "source_file",
    )


def weekday_category(silver: DataFrame) -> DataFrame:
    """Rides per ISO weekday (1 Monday .. 7 Sunday) and category class."""
    day = F.to_date("DATA_INICIO")
    return (
        silver.where(F.col("DATA_INICIO").isNotNull())
        .groupBy(
            (F.weekday(day) + 1).cast("int").alias("weekday"),
            category_class(F.col("CATEGORIA")).alias("category"),
        )
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count("DISTANCIA").alias("distance_rides"),
            F.avg("DISTANCIA").alias("mean_distance"),
        )
    )


def monthly_rollup(silver: DataFrame) -> DataFrame:
    """Rides and distance per day, with month subtotals and a grand total (ROLLUP)."""
    dated = silver.where(F.col("DATA_INICIO").isNotNull()).select(
        F.substring("DATA_INICIO", 1, 7).alias("month"),
        F.col("DATA_INICIO").alias("day"),
        "DISTANCIA",
    )
    rolled = dated.rollup("month", "day").agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("DISTANCIA").alias("total_distance"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "day").when(F.col("_gid") == 1, "month").otherwise("total")
    return rolled.select(level.alias("level"), "month", "day", "rides", "total_distance")


def duplicate_report(bronze: DataFrame) -> DataFrame:
    """Rides present two or more times, with copies, files and the first file."""
    return (
        bronze.groupBy(*RIDE_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.min("source_file").alias("first_file"),
        )
        .where(F.col("copies") >= 2)
    )


def start_place_daily(silver: DataFrame) -> DataFrame:
    """Rides and business rides per normalized start place and start day."""
    return silver.groupBy(
        normalize_place(F.col("LOCAL_INICIO")).alias("start_place"),
        F.col("DATA_INICIO").alias("DT_REFE"),
    ).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(normalize_label(F.col("CATEGORIA")) == BUSINESS).alias("business_rides"),
    )


def running_totals(silver: DataFrame) -> DataFrame:
    """Daily rides and distance with running totals in day order.

    The running window sees one row per calendar day (the daily aggregate),
    so its single ordered partition is bounded by the number of days.
    """
    daily = (
        silver.where(F.col("DATA_INICIO").isNotNull())
        .groupBy(F.col("DATA_INICIO").alias("DT_REFE"))
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.coalesce(F.sum("DISTANCIA"), F.lit(0.0)).alias("distance"),
        )
    )
    upto = Window.orderBy("DT_REFE").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "DT_REFE",
        "rides",
        "distance",
        F.sum("rides").over(upto).alias("cumulative_rides"),
        F.sum("distance").over(upto).alias("cumulative_distance"),
    )


def longest_per_day(silver: DataFrame) -> DataFrame:
    """Every ride whose distance equals its start day's maximum (ties kept).

    The per-day maximum is an aggregate joined back on (day, distance), so
    no task ever holds a whole day of rides.
    """
    rides = silver.where(
        F.col("DATA_INICIO").isNotNull() & F.col("DISTANCIA").isNotNull() & ~F.isnan("DISTANCIA")
    ).withColumnRenamed("DATA_INICIO", "DT_REFE")
    longest = rides.groupBy("DT_REFE").agg(F.max("DISTANCIA").alias("DISTANCIA"))
    return rides.join(longest, ["DT_REFE", "DISTANCIA"], "left_semi").select(
        "DT_REFE", "DISTANCIA", "CATEGORIA", "LOCAL_INICIO", "LOCAL_FIM", "PROPOSITO"
    )


def hourly_profile(bronze: DataFrame) -> DataFrame:
    """Rides per start hour (0-23) and category class."""
    start = parse_ride_time(F.col("DATA_INICIO"))
    return (
        bronze.withColumn("_start", start)
        .where(F.col("_start").isNotNull())
        .groupBy(F.hour("_start").cast("int").alias("hour"), category_class(F.col("CATEGORIA")).alias("category"))
        .agg(F.count(F.lit(1)).alias("rides"))
    )


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def distance_outliers(silver: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Rides more than ``sigmas`` population standard deviations from their category mean.

    The per-category statistics have at most four rows (the category
    classes), so the join back is a broadcast of a proven-tiny table.
    """
    rides = silver.where(_finite(F.col("DISTANCIA"))).withColumn(
        "category", category_class(F.col("CATEGORIA"))
    )
    stats = rides.groupBy("category").agg(
        F.avg("DISTANCIA").alias("category_mean"),
        F.stddev_pop("DISTANCIA").alias("category_stddev"),
    )
    joined = rides.join(F.broadcast(stats), "category")
    far = F.abs(F.col("DISTANCIA") - F.col("category_mean")) > sigmas * F.col("category_stddev")
    return joined.where((F.col("category_stddev") > 0) & far).select(
        "category",
        F.col("DATA_INICIO").alias("DT_REFE"),
        "DISTANCIA",
        "LOCAL_INICIO",
        "LOCAL_FIM",
        "category_mean",
        "category_stddev",
    )


def purpose_share(silver: DataFrame) -> DataFrame:
    """Per category class: meetings, other purposes and no purpose, as counts and shares."""
    purp = normalize_label(F.col("PROPOSITO"))
    klass = F.when(purp.isNull(), "none").when(purp == MEETING, "meeting").otherwise("other")
    counts = silver.groupBy(
        category_class(F.col("CATEGORIA")).alias("category"), klass.alias("purpose_class")
    ).agg(F.count(F.lit(1)).alias("rides"))
    per_category = Window.partitionBy("category")
    return counts.withColumn("share", F.col("rides") / F.sum("rides").over(per_category))


def distance_quantiles(silver: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 90th percentile of distance per category class.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so
    the hot category is summarized in every task before the shuffle. Its rank
    error is at most ``n / accuracy``: the default keeps it within 0.1% of the
    rows while each group's sketch stays a few thousand entries.
    """
    rides = silver.where(_finite(F.col("DISTANCIA")))
    q = F.percentile_approx("DISTANCIA", [0.5, 0.9], accuracy)
    return (
        rides.groupBy(category_class(F.col("CATEGORIA")).alias("category"))
        .agg(F.count(F.lit(1)).alias("rides"), q.alias("_q"))
        .select("category", "rides", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def late_files(records: DataFrame, min_lag_days: int = 7) -> DataFrame:
    """Files that arrived more than ``min_lag_days`` after their latest ride.

    ``records`` are ride records with ``source_file`` and ``arrived_at``.
    Ride times are wall-clock; the arrival instant is read as UTC wall-clock.
    """
    start = parse_ride_time(F.col("DATA_INICIO"))
    per_file = (
        records.withColumn("_start", start)
        .where(F.col("_start").isNotNull())
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(
            F.max("arrived_at").alias("arrived_at"),
            F.max("_start").alias("last_start"),
            F.count_distinct(ride_day(F.col("_start"))).alias("days"),
            F.min(ride_day(F.col("_start"))).alias("earliest_day"),
        )
    )
    start_micros = (
        F.unix_date(F.to_date("last_start")).cast("long") * 86_400_000_000
        + (F.hour("last_start") * 3600 + F.minute("last_start") * 60).cast("long") * 1_000_000
    )
    lag = F.floor((F.unix_micros("arrived_at") - start_micros) / F.lit(86_400_000_000))
    return (
        per_file.withColumn("lag_days", lag.cast("long"))
        .where(F.col("lag_days") > min_lag_days)
        .select("file_name", "arrived_at", "last_start", "lag_days", "days", "earliest_day")
    )


def place_components(silver: DataFrame) -> DataFrame:
    """Places grouped into areas connected by rides, directly or through chains.

    Places are normalized as in the route summary; a ride with both places
    links them. ``component`` is the least place name of the area and
    ``component_size`` its number of places.
    """
    routes = silver.select(
        normalize_place(F.col("LOCAL_INICIO")).alias("src"), normalize_place(F.col("LOCAL_FIM")).alias("dst")
    )
    nodes = (
        routes.select(F.col("src").alias("node"))
        .unionByName(routes.select(F.col("dst").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    links = routes.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    return connected_components(nodes, links).withColumnRenamed("node", "place")


def bronze_file_summary(bronze: DataFrame) -> DataFrame:
    """Per ingested file: rows, distinct and repeated rides, start-day span, unparsed starts.

    Rides are compared on their seven raw columns, NULL equal to NULL, by
    grouping on them first (a plain distinct count would skip rows holding a
    NULL); the second aggregation is then per file over those groups.
    """
    per_ride = bronze.groupBy("source_file", *RIDE_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"), F.max("ingested_at").alias("_ingested")
    )
    day = ride_day(parse_ride_time(F.col("DATA_INICIO")))
    return per_ride.groupBy("source_file").agg(
        F.max("_ingested").alias("ingested_at"),
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rides"),
        (F.sum("_n") - F.count(F.lit(1))).alias("repeated_rows"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.coalesce(F.sum(F.when(day.isNull(), F.col("_n"))), F.lit(0)).alias("unparsed_starts"),
    )
