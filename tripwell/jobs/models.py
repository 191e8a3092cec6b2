"""Jobs that fit models on trip data to detect faulty files and anomalous records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    when,
    zeroifnull,
)

from tripwell.feed import FHVHV, FILE_MONTH, METERED_CATEGORIES, YELLOW, Category
from tripwell.functions.regression import fit_linear_regression
from tripwell.functions.times import seconds_between
from tripwell.models.anomalies import score_anomalies
from tripwell.models.clustering import with_cluster_numbers
from tripwell.models.durations import DurationModel
from tripwell.session import materialize
from tripwell.sources.archive import Archive

# Trips outside these limits are treated as recording errors and excluded from training.
_MAX_MILES = 100
_MAX_FARE = 500
_MIN_SECONDS, _MAX_SECONDS = 60, 3 * 3600
_MIN_TRIPS_PER_FARE_MODEL = 20


def _read_trips_with_duration(
    archive: Archive, categories: Sequence[Category], *columns: str
) -> DataFrame:
    trips = archive.trips(
        "pickup_at", "dropoff_at", "miles", *columns, categories=categories
    )
    return trips.withColumn("seconds", seconds_between("pickup_at", "dropoff_at"))


def _is_plausible_trip() -> Column:
    miles, seconds = col("miles"), col("seconds")
    return (
        (miles > 0)
        & (miles <= _MAX_MILES)
        & seconds.between(_MIN_SECONDS, _MAX_SECONDS)
    )


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the standard base fare, per-mile and per-minute rates per yellow and green file."""
    trips = _read_trips_with_duration(
        Archive(spark, data_dir), METERED_CATEGORIES, FILE_MONTH, "fare", "ratecodeid"
    )
    fare = col("fare")
    model = when(col("trips") >= _MIN_TRIPS_PER_FARE_MODEL, col("plane"))
    return (
        trips.where((col("ratecodeid") == 1) & (fare > 0) & (fare <= _MAX_FARE))
        .where(_is_plausible_trip())
        .withColumn("minutes", col("seconds") / 60)
        .groupBy("category", FILE_MONTH)
        .agg(
            F.count("*").alias("trips"),
            fit_linear_regression("fare", "miles", "minutes").alias("plane"),
        )
        .select(
            "category",
            FILE_MONTH,
            "trips",
            model["intercept"].alias("base_fare"),
            model["slope1"].alias("per_mile"),
            model["slope2"].alias("per_minute"),
            model["rmse"].alias("rmse"),
        )
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, first_checked_month: str = "2025-01-01"
) -> DataFrame:
    """Train on earlier yellow files and predict later durations, with a constant-speed baseline."""
    trips = _read_trips_with_duration(
        Archive(spark, data_dir), [YELLOW], "row_id", FILE_MONTH, "pickup_zone"
    )
    trips = trips.where(_is_plausible_trip())
    is_training = col(FILE_MONTH) < first_checked_month
    holdout = trips.where(~is_training)
    baseline = predicted = lit(None).cast("double")
    if model := DurationModel.fit(trips.where(is_training)):
        holdout = model.with_predictions(holdout)
        baseline = col("miles") * model.seconds_per_mile
        predicted = col("predicted_seconds")
    return holdout.select(
        "row_id",
        col("seconds").alias("actual_seconds"),
        baseline.alias("baseline_seconds"),
        predicted.alias("predicted_seconds"),
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip with a fare by how inconsistent its distance, duration and fare are."""
    columns = ("row_id", FILE_MONTH, "fare", "ratecodeid")
    scored = score_anomalies(
        _read_trips_with_duration(
            Archive(spark, data_dir), (*METERED_CATEGORIES, FHVHV), *columns
        )
    )
    score_columns = ("duration_z", "fare_z", "anomaly_score", "verdict")
    return scored.select(
        "category", "row_id", FILE_MONTH, "miles", "seconds", "fare", *score_columns
    )


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster zones with k-means on the distribution of their pickups by hour of day."""
    archive = Archive(spark, data_dir)
    counts_by_hour = map_from_entries(collect_list(struct("hour", "count")))
    hours = sequence(lit(0), lit(23))
    profiles = materialize(
        archive.trips("pickup_at", "pickup_zone")
        .where(isnotnull("pickup_at"))
        .groupBy(
            col("pickup_zone").alias("location_id"), F.hour("pickup_at").alias("hour")
        )
        .count()
        .join(archive.table("zones"), "location_id", "left_semi")
        .groupBy("location_id")
        .agg(F.sum("count").alias("trips"), counts_by_hour.alias("by_hour"))
        .withColumn(
            "hourly", transform(hours, lambda hour: zeroifnull(col("by_hour")[hour]))
        )
        .select(
            "location_id",
            "trips",
            (array_position("hourly", array_max("hourly")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("hourly", lambda count: count / col("trips")).alias("profile"),
        )
    )
    return with_cluster_numbers(profiles, "profile", "location_id", clusters).drop(
        "profile"
    )
