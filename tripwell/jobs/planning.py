"""Load planning jobs: resolve requests to source files and check which files are available."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    nullifzero,
    size,
    struct,
    try_multiply,
    when,
    zeroifnull,
)

from tripwell.feed import FILE_MONTH, TAXI_FEED
from tripwell.functions.times import month_index
from tripwell.plans.request import review_requests
from tripwell.session import new_work_folder
from tripwell.sources.archive import Archive
from tripwell.sources.manifest import (
    expand_requests,
    list_files,
    month_count,
    warn_about_skipped,
)

logger = logging.getLogger(__name__)


def _count_rows_per_file(archive: Archive) -> DataFrame:
    trips_by_file = archive.trips(FILE_MONTH).groupBy("category", FILE_MONTH)
    return trips_by_file.agg(count("*").alias("row_count"))


def _get_rejected_requests(requests: DataFrame, reason: Column) -> DataFrame:
    return requests.where(reason.isNotNull()).select(
        "request_id", reason.alias("reason")
    )


def refused_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logged requests that fail validation, each with its first rejection reason."""
    requests = review_requests(Archive(spark, data_dir).table("load_requests"))
    return _get_rejected_requests(requests, coalesce("scope_problem", "option_problem"))


def request_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the logged requests into a manifest of monthly files.

    Requests with invalid categories or an invalid period produce no files. Their number is
    unbounded, so they are written with their reasons to a Parquet folder whose path is logged.
    """
    requests = review_requests(Archive(spark, data_dir).table("load_requests"))
    folder = new_work_folder(spark) / "refused_requests"
    observation = Observation()
    rejected_requests = _get_rejected_requests(requests, col("scope_problem"))
    rejected_requests.observe(observation, count("*").alias("rows")).write.parquet(
        folder.uri
    )
    if rejected_count := observation.get["rows"]:
        logger.warning(
            "Refused %d requests; each is listed with its reason in %s",
            rejected_count,
            folder,
        )
    manifest = expand_requests(requests.where(isnull("scope_problem")))
    return manifest.select(
        "request_id", "resource_key", "category", "file_name", "at_end"
    )


def request_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the planned write mode, file counts and row count per valid request and category.

    Each category's available files form an array with at most one entry per calendar month.
    Requests filter that array, so even a very long date range is never exploded into rows.
    """
    archive = Archive(spark, data_dir)
    file_stats = struct(
        month_index(FILE_MONTH).alias("month"), zeroifnull("row_count").alias("rows")
    )
    served_files = (
        archive.served_files()
        .join(_count_rows_per_file(archive), ["category", FILE_MONTH], "left")
        .groupBy("category")
        .agg(collect_list(file_stats).alias("served"))
    )
    valid_requests = (
        review_requests(archive.table("load_requests"))
        .where(isnull("scope_problem") & isnull("option_problem"))
        .withColumns(
            {
                "first_month": month_index("start_at"),
                "months": month_count(col("start_at"), col("end_at")).cast("bigint"),
                "row_limit": nullifzero(try_multiply("max_items", "chunk_size")),
            }
        )
        .withColumn("category", explode("categories"))
    )
    files_in_period = F.filter(
        coalesce("served", array()),
        lambda file: (file["month"] - col("first_month")).between(0, col("months") - 1),
    )
    rows_read = aggregate(
        "files",
        lit(0).cast("bigint"),
        lambda acc, file: acc + least(file["rows"], col("row_limit")),
    )
    keyless_categories = [
        category.name for category in TAXI_FEED.categories if not category.key
    ]
    is_keyless_merge = (col("write_mode") == "merge") & col("category").isin(
        keyless_categories
    )
    return (
        valid_requests.join(broadcast(served_files), "category", "left")
        .withColumn("files", files_in_period)
        .select(
            "request_id",
            "category",
            when(is_keyless_merge, "append")
            .otherwise(col("write_mode"))
            .alias("write_mode"),
            size("files").cast("bigint").alias("files_loaded"),
            (col("months") - size("files")).alias("files_skipped"),
            rows_read.alias("rows_read"),
        )
    )


def file_availability(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2022-12",
    last_month: str = "2025-09",
) -> DataFrame:
    """Report the availability, skip reason (if any) and row count of each file in a period."""
    archive = Archive(spark, data_dir)
    manifest = archive.checked_manifest(
        TAXI_FEED.category_names, first_month, last_month
    )
    warn_about_skipped(list_files(manifest))
    return manifest.join(
        _count_rows_per_file(archive), ["category", FILE_MONTH], "left"
    ).select(
        "category",
        FILE_MONTH,
        "file_name",
        "url",
        "http_status",
        "outcome",
        zeroifnull("row_count").alias("row_count"),
    )
