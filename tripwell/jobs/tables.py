"""Cleaned and combined tables, published for analysts to query."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tripwell.feed import FHV, FHVHV, FILE_MONTH
from tripwell.jobs.dataset import JobDataset
from tripwell.operators.dedup import drop_repeats
from tripwell.operators.joins import broadcast_if_small
from tripwell.sinks.writes import write_replace
from tripwell.sources.archive import ARRIVAL_ORDER


def keyless_repeat_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and publish the high-volume feed, keeping each record's first occurrence."""
    dataset = JobDataset(spark, data_dir)
    records = drop_repeats(
        dataset.archive.raw(FHVHV),
        ARRIVAL_ORDER,
        count("*").alias("copies"),
        F.max(FILE_MONTH).alias("last_file_month"),
    )
    table = dataset.table("fhvhv_records")
    write_replace(records.hint("rebalance", FILE_MONTH), table)
    trip_columns = ("hvfhs_license_num", FHVHV.pickup, "base_passenger_fare")
    return table.read().select(
        "row_id", FILE_MONTH, *trip_columns, "copies", "last_file_month"
    )


def unified_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four categories as one table with a common schema, enriched with boroughs."""
    dataset = JobDataset(spark, data_dir)
    archive = dataset.archive
    time_columns = ("pickup_at", "dropoff_at")
    zone_columns = ("pickup_zone", "dropoff_zone")
    measures = ("miles", "fare", "tip")
    metered_trips = archive.merged_trips(*zone_columns, *measures).drop("vendor_id")
    keyless_trips = archive.trips(
        *ARRIVAL_ORDER, *time_columns, *zone_columns, *measures, categories=(FHV, FHVHV)
    )
    trips = metered_trips.hint("rebalance", FILE_MONTH).unionByName(keyless_trips)

    boroughs = broadcast_if_small(
        archive.table("zones").select("location_id", "borough")
    )
    for prefix in ("pickup", "dropoff"):
        trips = trips.join(
            boroughs.toDF(f"{prefix}_zone", f"{prefix}_borough"),
            f"{prefix}_zone",
            "left",
        )
    columns = (
        *time_columns,
        *zone_columns,
        "pickup_borough",
        "dropoff_borough",
        *measures,
    )
    table = dataset.table("trips")
    write_replace(trips.select("category", "row_id", FILE_MONTH, *columns), table)
    return table.read()
