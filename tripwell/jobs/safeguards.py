"""Load jobs that handle interruptions, null keys and invalid records."""

import logging
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, isnull, lit, when

from tripwell.errors import NullKeyError
from tripwell.feed import FHV, FHVHV, FILE_MONTH, FILENAME, GREEN, LOAD_NO, YELLOW
from tripwell.functions.times import in_months
from tripwell.jobs.dataset import FIRST_MONTH, LAST_MONTH, JobDataset
from tripwell.operators.validation import VIOLATIONS
from tripwell.plans.ingest import resume
from tripwell.plans.report import TableReport
from tripwell.plans.staging import quarantine_table, reject_table
from tripwell.session import create_small_dataframe
from tripwell.sinks.catalog import CatalogDestination
from tripwell.sources.base import with_source_file
from tripwell.sources.manifest import has_success_status, list_files

logger = logging.getLogger(__name__)

HALF_YEARS = (
    ("2023-01", "2023-06"),
    ("2023-07", "2023-12"),
    ("2024-01", "2024-06"),
    ("2024-07", "2024-12"),
    ("2025-01", "2025-06"),
)
# The fields required for a usable yellow trip. The full model would reject most trips.
CORE_YELLOW_FIELDS = (
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecode_id",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
    "total_amount",
)


def load_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a three-table load after its first table, then resume it from persisted state.

    The result matches an uninterrupted load: no rows are lost and no keyless rows are duplicated,
    even when the load is resumed twice.
    """
    categories = (FHV, YELLOW, FHVHV)
    dataset = JobDataset(spark, data_dir)
    dataset.load(categories, "2023-01", "2023-12")

    def interrupt_load(report: TableReport) -> None:
        raise InterruptedError(f"stopped after publishing {report.category}")

    with suppress(InterruptedError):
        dataset.load(categories, "2024-01", "2025-06", after_table=interrupt_load)
    for _ in range(2):
        resume(CatalogDestination(spark, dataset.folder.uri), dataset.name)
    columns = ("category", "row_id", LOAD_NO, FILENAME, "pickup_at", "dropoff_at")
    return dataset.rows(categories, *columns)


def load_null_key_refusal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge green trips by half-year and report each load. A null key rejects the entire load."""
    dataset = JobDataset(spark, data_dir)
    results = []
    for load_no, period in enumerate(HALF_YEARS, start=1):
        try:
            [report] = dataset.load([GREEN], *period, refuse_null_keys=True).tables
            outcome = ("loaded", report.rows_read, 0)
        except NullKeyError as error:
            logger.warning("Load %d was refused: %s", load_no, error)
            outcome = ("refused", error.rows_read, error.null_key_rows)
        results.append((load_no, *outcome, dataset.read(GREEN.name).count()))
    counts_schema = "rows_read bigint, null_key_rows bigint, table_rows bigint"
    return create_small_dataframe(
        spark, results, f"load_no int, outcome string, {counts_schema}"
    )


def load_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge green trips and return each rejected row with the names of its null key columns."""
    dataset = JobDataset(spark, data_dir)
    dataset.load_served([GREEN])
    null_key_columns = concat_ws(",", *(when(isnull(name), name) for name in GREEN.key))
    return dataset.read(reject_table(GREEN.name)).select(
        "row_id", FILENAME, null_key_columns.alias("null_key_columns"), "total_amount"
    )


def load_validated_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge yellow trips, validating the core fields, and return the outcome of each input row.

    A row in neither the target nor the quarantine table was superseded by a later valid row.
    """
    dataset = JobDataset(spark, data_dir)
    dataset.load(
        [YELLOW], validate={YELLOW.name: YELLOW.model.only(CORE_YELLOW_FIELDS)}
    )
    loaded = dataset.read(YELLOW.name).select(
        "row_id", lit("loaded").alias("outcome"), lit("").alias(VIOLATIONS)
    )
    quarantined = dataset.read(quarantine_table(YELLOW.name)).select(
        "row_id", lit("quarantined"), VIOLATIONS
    )

    manifest = dataset.archive.checked_manifest([YELLOW.name], FIRST_MONTH, LAST_MONTH)
    files = list_files(manifest.where(has_success_status()))
    in_available_file = in_months(FILE_MONTH, (file.file_month for file in files))
    source_rows = (
        dataset.archive.raw(YELLOW)
        .where(in_available_file)
        .select("row_id", FILE_MONTH)
    )
    outcomes = source_rows.join(loaded.union(quarantined), "row_id", "left")
    return (
        with_source_file(outcomes, files)
        .select("row_id", FILENAME, "outcome", VIOLATIONS)
        .fillna({"outcome": "superseded", VIOLATIONS: ""})
    )
