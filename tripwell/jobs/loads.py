"""Standard load jobs: backfills, incremental loads, full refreshes and trial runs."""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, zeroifnull

from tripwell.feed import (
    FHV,
    FHVHV,
    FILE_MONTH,
    FILENAME,
    GREEN,
    LOAD_NO,
    METERED_CATEGORIES,
    PICKUP_MONTH,
    TAXI_FEED,
    YELLOW,
)
from tripwell.functions.names import snake_case
from tripwell.functions.numbers import sum_money
from tripwell.jobs.dataset import JobDataset
from tripwell.operators.validation import conform_schema
from tripwell.plans.report import report_frame
from tripwell.session import create_small_dataframe
from tripwell.sinks.folder import FolderDestination


def ingest_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Q1 2023 yellow and green trips, then aggregate trips and revenue per source file."""
    dataset = JobDataset(spark, data_dir)
    dataset.load(METERED_CATEGORIES, "2023-01-01", "2023-03-01")
    return (
        dataset.rows(METERED_CATEGORIES, "category", FILE_MONTH, "total_amount")
        .groupBy("category", FILE_MONTH)
        .agg(count("*").alias("trips"), sum_money("total_amount").alias("revenue"))
    )


def load_yellow_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all yellow trips into a catalog table, with one row per key and its source file."""
    dataset = JobDataset(spark, data_dir)
    dataset.load([YELLOW])
    return dataset.rows([YELLOW], "row_id", FILENAME, *YELLOW.table_columns)


def load_green_to_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge green trips into a Parquet folder: recent months first, then an overlapping backfill.

    The later load takes precedence, so the backfill overwrites keys present in both loads.
    """
    dataset = JobDataset(spark, data_dir, FolderDestination)
    dataset.load([GREEN], "2024-01", "2025-06")
    dataset.load([GREEN], "2023-01", "2024-03")
    return dataset.rows([GREEN], "row_id", LOAD_NO, FILENAME, *GREEN.table_columns)


def backfill_keeps_newer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest year of green trips, then backfill older files, keeping newer corrections.

    On a key conflict the row from the later file is kept, so load order does not matter.
    """
    dataset = JobDataset(spark, data_dir)
    first_month, last_month = dataset.served_period()
    cutoff_month = max(first_month, last_month.replace(year=last_month.year - 1))
    dataset.load([GREEN], cutoff_month, last_month)
    dataset.load([GREEN], first_month, cutoff_month, later_file_wins=True)
    return dataset.rows([GREEN], "row_id", FILENAME, *GREEN.table_columns)


def load_fhv_keyless_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge two overlapping periods of FHV trips. With no key, the overlap is duplicated."""
    dataset = JobDataset(spark, data_dir)
    dataset.load([FHV], "2023-01", "2024-06")
    dataset.load([FHV], "2024-04", "2025-06")
    return dataset.rows([FHV], LOAD_NO, "row_id", FILENAME, *FHV.table_columns)


def load_fhvhv_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy all high-volume FHV rows and columns into a Parquet folder without a shuffle."""
    dataset = JobDataset(spark, data_dir, FolderDestination)
    dataset.load([FHVHV])
    return dataset.rows([FHVHV], "row_id", FILENAME, *FHVHV.table_columns)


def load_append_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two overlapping periods of yellow trips. Append mode does not deduplicate by key."""
    dataset = JobDataset(spark, data_dir)
    dataset.load([YELLOW], "2023-01", "2024-06", mode="append")
    dataset.load([YELLOW], "2024-04", "2025-06", mode="append")
    columns = (
        LOAD_NO,
        "row_id",
        FILENAME,
        *YELLOW.key,
        "pu_location_id",
        "total_amount",
    )
    return dataset.rows([YELLOW], *columns)


def load_replace_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three tables, then fully refresh two. A replace with no source files is a no-op."""
    categories = (YELLOW, GREEN, FHV)
    dataset = JobDataset(spark, data_dir)
    dataset.load(categories, mode="append")
    dataset.load([YELLOW], "2024-07", "2025-06", mode="replace")
    dataset.load([FHV], "2025-05", "2025-06", mode="replace")
    columns = ("category", "row_id", LOAD_NO, FILENAME, "pickup_at", "dropoff_at")
    return dataset.rows(categories, *columns)


def load_open_ended_top_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental merges of yellow and green trips, each up to the month of `now`."""
    dataset = JobDataset(spark, data_dir)
    dataset.load(METERED_CATEGORIES, "2023-01-01", end=None, now="2025-03-15")
    dataset.load(METERED_CATEGORIES, "2025-03-01", end=None, now="2025-05-20")
    dataset.load(METERED_CATEGORIES, "2025-05-01", end=None, now="2025-09-10")
    key_columns = ("category", "vendor_id", "pickup_at", "dropoff_at")
    return dataset.rows(
        METERED_CATEGORIES, *key_columns, "row_id", "total_amount", FILENAME, LOAD_NO
    )


def load_new_files_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three overlapping high-volume FHV loads, each appending only files not yet loaded."""
    dataset = JobDataset(spark, data_dir)
    for period in (
        ("2023-07", "2024-06"),
        ("2024-01", "2025-06"),
        ("2023-01", "2025-06"),
    ):
        dataset.load([FHVHV], *period, mode="append", new_files_only=True)
    trip_columns = (
        "hvfhs_license_num",
        FHVHV.pickup,
        FHVHV.dropoff,
        "base_passenger_fare",
    )
    return dataset.rows([FHVHV], "row_id", LOAD_NO, FILENAME, *trip_columns)


def load_exclusive_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill high-volume FHV trips in consecutive periods. Exclusive ends prevent duplicates."""
    dataset = JobDataset(spark, data_dir)
    for period in pairwise(("2023-01-01", "2024-01-01", "2025-01-01", "2025-06-15")):
        dataset.load([FHVHV], *period, end_inclusive=False)
    trip_columns = (
        "hvfhs_license_num",
        FHVHV.pickup,
        FHVHV.dropoff,
        "pu_location_id",
        "do_location_id",
    )
    return dataset.rows(
        [FHVHV], "row_id", LOAD_NO, FILENAME, *trip_columns, "base_passenger_fare"
    )


def load_conformed_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all green trips, casting columns to the types declared in the record model.

    Values that cannot be cast become null, and undeclared columns are dropped.
    """
    dataset = JobDataset(spark, data_dir)
    [table_report] = dataset.load_served(
        [GREEN], conform={GREEN.name: GREEN.model}
    ).tables
    trips = dataset.read(GREEN.name)
    model = GREEN.model.respelled(snake_case)
    if not table_report.files_loaded:
        return conform_schema(trips, model, keep=("row_id", FILENAME))
    return trips.select("row_id", FILENAME, *model.rules)


def load_trial_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial load of two five-row batches per file into a new development dataset."""
    dataset = JobDataset(spark, data_dir)
    report = dataset.load(
        TAXI_FEED.categories, dev_mode=True, max_items=2, chunk_size=5
    )
    dataset.name = report.load.dataset
    columns = ("category", "row_id", FILENAME, "pickup_at", "dropoff_at")
    return dataset.rows(TAXI_FEED.categories, *columns)


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report two runs of the same full load: keyed tables keep their size, keyless ones double."""
    dataset = JobDataset(spark, data_dir)
    reports, table_sizes = [], []
    for _ in range(2):
        reports.append(dataset.load(TAXI_FEED.categories))
        counts = (
            dataset.rows(TAXI_FEED.categories, "category").groupBy("category").count()
        )
        table_sizes += [(reports[-1].load.load_no, *row) for row in counts.collect()]
    table_rows = create_small_dataframe(
        spark, table_sizes, "load_no int, category string, table_rows bigint"
    )
    return (
        report_frame(spark, reports)
        .join(table_rows, [LOAD_NO, "category"], "left")
        .select(
            LOAD_NO,
            "category",
            "load_id",
            "write_mode",
            "files_loaded",
            "files_skipped",
            "rows_read",
            "rows_rejected",
            "rows_written",
            zeroifnull("table_rows").alias("table_rows"),
        )
    )


def compact_after_top_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge green trips year by year, then compact pickup months fragmented by late-arriving data.

    Returns each month's folder count before and after, with its unchanged trip count and revenue.
    """
    dataset = JobDataset(spark, data_dir, FolderDestination)
    first_month, last_month = dataset.served_period()
    for year in range(first_month.year, last_month.year + 1):
        dataset.load([GREEN], date(year, 1, 1), date(year, 12, 1))
    table = dataset.table(GREEN.name)
    folders_before = table.version().folders_per_month(PICKUP_MONTH)
    table.compact(PICKUP_MONTH, GREEN.key)
    folders_after = table.version().folders_per_month(PICKUP_MONTH)
    folder_counts = create_small_dataframe(
        spark,
        (
            (date.fromisoformat(month), folders_before[month], folders_after[month])
            for month in folders_before
        ),
        "pickup_month date, folders_before int, folders_after int",
    )
    trips_by_month = dataset.read(GREEN.name).groupBy(PICKUP_MONTH)
    totals = trips_by_month.agg(
        count("*").alias("trips"), sum_money("total_amount").alias("revenue")
    )
    return folder_counts.join(totals, PICKUP_MONTH)
