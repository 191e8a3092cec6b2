"""Recurring reports on revenue, demand and ride providers.

Trips are aggregated by zone ID before joining the zone lookup, so busy zones cause no join skew.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    count_if,
    dayofmonth,
    hour,
    isnotnull,
    lit,
    nullif,
    translate,
    trim,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tripwell.feed import FHV, FHVHV, PICKUP_MONTH
from tripwell.functions.numbers import sum_money
from tripwell.functions.times import month_index, month_start, seconds_between
from tripwell.operators.intervals import daily_peak_overlap
from tripwell.sources.archive import Archive


def _read_pickup_zones(archive: Archive) -> DataFrame:
    return archive.table("zones").withColumnRenamed("location_id", "pickup_zone")


def _count_trips_by_borough(archive: Archive, **periods: Column) -> DataFrame:
    """Count trips per category, pickup borough and given periods, excluding null pickup times."""
    return (
        archive.trips("pickup_at", "pickup_zone")
        .where(isnotnull("pickup_at"))
        .withColumns(periods)
        .groupBy("category", "pickup_zone", *periods)
        .count()
        .join(_read_pickup_zones(archive), "pickup_zone", "left")
        .groupBy("category", "borough", *periods)
        .agg(F.sum("count").alias("trips"))
    )


def zone_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and revenue per pickup zone and month from merged yellow/green trips."""
    archive = Archive(spark, data_dir)
    amounts = {
        "fares": "fare",
        "tips": "tip",
        "tolls": "tolls_amount",
        "revenue": "total_amount",
    }
    return (
        archive.merged_trips("pickup_zone", *amounts.values())
        .groupBy(
            "category", month_start("pickup_at").alias(PICKUP_MONTH), "pickup_zone"
        )
        .agg(
            count("*").alias("trips"),
            *(sum_money(amount).alias(name) for name, amount in amounts.items()),
        )
        .join(_read_pickup_zones(archive), "pickup_zone", "left")
        .select(
            "category",
            PICKUP_MONTH,
            "pickup_zone",
            "borough",
            "zone_name",
            "trips",
            *amounts,
        )
    )


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of pickups by hour of the week, per category and borough."""
    hourly_counts = _count_trips_by_borough(
        Archive(spark, data_dir),
        iso_weekday=weekday("pickup_at") + 1,
        pickup_hour=hour("pickup_at"),
    )
    total_trips = F.sum("trips").over(Window.partitionBy("category", "borough"))
    return hourly_counts.withColumn("week_share", col("trips") / total_trips)


def category_share_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's monthly market share and year-over-year trip ratio per borough."""
    monthly_counts = _count_trips_by_borough(
        Archive(spark, data_dir), pickup_month=month_start("pickup_at")
    )
    market_window = Window.partitionBy(PICKUP_MONTH, "borough")
    month_window = Window.partitionBy("borough", "category").orderBy(
        month_index(PICKUP_MONTH)
    )
    return monthly_counts.select(
        PICKUP_MONTH,
        "borough",
        "category",
        "trips",
        (col("trips") / F.sum("trips").over(market_window)).alias("market_share"),
        zeroifnull(F.sum("trips").over(month_window.rangeBetween(-12, -12))).alias(
            "trips_year_before"
        ),
    ).withColumn("year_ratio", try_divide("trips", "trips_year_before"))


def ride_wait_and_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wait time, shared rides, fares and driver pay per high-volume service and month."""
    trips = Archive(spark, data_dir).raw(FHVHV).where(isnotnull(FHVHV.pickup))
    wait_seconds = col("wait")
    return (
        trips.withColumn("wait", seconds_between("request_datetime", FHVHV.pickup))
        .groupBy("hvfhs_license_num", month_start(FHVHV.pickup).alias(PICKUP_MONTH))
        .agg(
            count("*").alias("trips"),
            count_if(trim("shared_request_flag").isin("Y", "y")).alias("shared_trips"),
            avg(when(wait_seconds >= 0, wait_seconds)).alias("mean_wait_seconds"),
            sum_money("base_passenger_fare").alias("fares"),
            sum_money("driver_pay").alias("pay"),
        )
        .withColumn("pay_share", try_divide(col("pay").cast("double"), "fares"))
    )


def _clean_base_number(column: str) -> Column:
    """Trim the value and uppercase ASCII letters only. Return null if the result is empty."""
    normalized = translate(trim(column), string.ascii_lowercase, string.ascii_uppercase)
    return nullif(normalized, lit(""))


def base_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly activity and reporting completeness for each for-hire base."""
    trips = Archive(spark, data_dir).raw(FHV).where(isnotnull(FHV.pickup))
    base = col("base_number")
    affiliated_base = _clean_base_number("affiliated_base_number")
    # Track the month's active days in a bitmask to avoid a second distinct count.
    day_bit = call_function("shiftleft", lit(1), dayofmonth(FHV.pickup) - 1)
    base_pair_stats = (
        trips.withColumn("base_number", _clean_base_number("dispatching_base_num"))
        .groupBy(
            base,
            month_start(FHV.pickup).alias(PICKUP_MONTH),
            when(base.isNotNull(), nullif(affiliated_base, base)).alias("other_base"),
        )
        .agg(
            count("*").alias("trips"),
            bit_or(day_bit).alias("days"),
            count_if(isnotnull("pulocationid") & isnotnull("dolocationid")).alias(
                "located"
            ),
        )
    )
    other_base_trips = when(isnotnull("other_base"), col("trips")).otherwise(0)
    return base_pair_stats.groupBy(base, PICKUP_MONTH).agg(
        F.sum("trips").alias("trips"),
        bit_count(bit_or("days")).cast("bigint").alias("active_days"),
        F.sum("located").alias("located_trips"),
        F.sum(other_base_trips).alias("other_base_trips"),
        count("other_base").alias("other_bases"),
    )


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily peak number of concurrent trips, a proxy for active fleet size."""
    trips = Archive(spark, data_dir).trips("pickup_at", "dropoff_at")
    peaks = daily_peak_overlap(trips, "category", "pickup_at", "dropoff_at")
    return peaks.toDF("category", "pickup_date", "trips", "peak_trips", "peak_at")
