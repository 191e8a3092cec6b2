"""Streaming jobs that process all available data in the archive's raw tables, then stop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripwell.feed import FILE_MONTH, GREEN, YELLOW
from tripwell.jobs.dataset import JobDataset
from tripwell.operators.validation import VIOLATIONS
from tripwell.plans.staging import quarantine_table
from tripwell.streaming.batches import run_available_now
from tripwell.streaming.readers import read_raw_stream
from tripwell.streaming.rows import upsert_zone_daily_totals, route_by_validity

# The fields required for a usable green trip. The full model would reject every trip.
CORE_GREEN_FIELDS = (
    "vendorid",
    "lpep_pickup_datetime",
    "lpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "fare_amount",
    "total_amount",
    "trip_type",
)


def stream_validate_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream green records into accepted and quarantine tables and return each record's outcome."""
    dataset = JobDataset(spark, data_dir)
    accepted_name = GREEN.name
    quarantine_name = quarantine_table(GREEN.name)
    run_available_now(
        route_by_validity(
            read_raw_stream(spark, GREEN, dataset.archive.pattern(GREEN)),
            GREEN.model.only(CORE_GREEN_FIELDS),
            dataset.table(accepted_name),
            dataset.table(quarantine_name),
            dataset.checkpoint,
        )
    )
    accepted = dataset.read(accepted_name).select(
        "row_id",
        FILE_MONTH,
        lit("accepted").alias("outcome"),
        lit("").alias(VIOLATIONS),
    )
    quarantined = dataset.read(quarantine_name).select(
        "row_id", FILE_MONTH, lit("quarantined"), VIOLATIONS
    )
    return accepted.union(quarantined)


def stream_zone_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream yellow trips into a table of daily trip counts and revenue per pickup zone."""
    dataset = JobDataset(spark, data_dir)
    trips = read_raw_stream(
        spark, YELLOW, dataset.archive.pattern(YELLOW)
    ).withColumnsRenamed({YELLOW.pickup: "pickup_at", "pulocationid": "pickup_zone"})
    table = dataset.table("zone_daily_totals")
    run_available_now(
        upsert_zone_daily_totals(
            trips, dataset.archive.table("zones"), table, dataset.checkpoint
        )
    )
    return table.read().select(
        "pickup_date", "pickup_zone", "borough", "trips", "revenue"
    )
