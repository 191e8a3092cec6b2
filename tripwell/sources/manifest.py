"""Build manifests, with one row per requested monthly file, and check file availability."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    isnull,
    lit,
    regexp_extract,
    sequence,
    when,
)

from tripwell.feed import FILE_MONTH, TAXI_FEED, Feed
from tripwell.functions.times import add_months, month_index, format_month, month_start

logger = logging.getLogger(__name__)

AVAILABLE = "available"
LISTING_COLUMNS = "file_name string, url string, http_status int"


class SourceFile(NamedTuple):
    """A manifest row with the result of its availability check."""

    category: str
    file_month: date
    file_name: str
    url: str | None
    http_status: int | None
    outcome: str


def has_success_status() -> Column:
    """Check for a 2xx HTTP status. Redirects and server errors are skipped like a 404."""
    return col("http_status").between(200, 299)


def build_file_name(feed: Feed, category: Column, month: Column) -> Column:
    prefix, separator, suffix = map(lit, feed.file_pattern.split("%s"))
    return concat(prefix, category, separator, format_month(month), suffix)


def parse_file_names(files_df: DataFrame, feed: Feed = TAXI_FEED) -> DataFrame:
    """Keep rows whose `file_name` matches the feed, and extract `category` and `file_month`."""
    pattern = rf"^{feed.file_name_regex}\z"
    return files_df.where(col("file_name").rlike(pattern)).withColumns(
        {
            "category": regexp_extract("file_name", pattern, 1),
            FILE_MONTH: regexp_extract("file_name", pattern, 2).try_cast("date"),
        }
    )


def month_count(start: Column, end: Column) -> Column:
    """Count the timestamps `start` + 0, 1, 2, ... months that are at or before `end`."""
    month_diff = month_index(end) - month_index(start)
    return month_diff + (add_months(start, month_diff) <= end).cast("int")


def expand_requests(requests_df: DataFrame, feed: Feed = TAXI_FEED) -> DataFrame:
    """Explode each request into one row per category and month.

    Expects valid `categories`, `start_at` and `end_at` columns. Months are generated in one-month
    steps from the start timestamp, so January 15 to March 1 yields January and February.
    `at_end` flags a step that equals the end timestamp.
    """
    start, end = col("start_at"), col("end_at")
    category = col("category")
    month = col(FILE_MONTH)
    step_ts = add_months(start, col("_step"))
    return (
        requests_df.withColumn(
            "_step", explode(sequence(lit(0), month_count(start, end) - 1))
        )
        .withColumns({FILE_MONTH: month_start(step_ts), "at_end": step_ts == end})
        .withColumn("category", explode("categories"))
        .withColumns(
            {
                "resource_key": concat_ws(":", category, format_month(month)),
                "file_name": build_file_name(feed, category, month),
            }
        )
        .drop("_step", "categories", "start_at", "end_at")
    )


def build_partition_manifest(
    spark: SparkSession,
    categories: Sequence[str],
    start: datetime,
    end: datetime,
    *,
    feed: Feed = TAXI_FEED,
    end_inclusive: bool = True,
) -> DataFrame:
    """Build the manifest for one request. Expects naive datetimes with `start` <= `end`."""
    request_df = spark.range(1, numPartitions=1).select(
        lit(list(categories)).alias("categories"),
        lit(start.isoformat()).cast("timestamp_ntz").alias("start_at"),
        lit(end.isoformat()).cast("timestamp_ntz").alias("end_at"),
    )
    manifest_df = expand_requests(request_df, feed)
    return (manifest_df if end_inclusive else manifest_df.where(~col("at_end"))).drop(
        "at_end"
    )


def build_month_range_manifest(
    spark: SparkSession,
    categories: Sequence[str],
    first: str,
    last: str,
    feed: Feed = TAXI_FEED,
) -> DataFrame:
    """Build the manifest for months `first` through `last`, both formatted as YYYY-MM."""
    start, end = (datetime.strptime(month, "%Y-%m") for month in (first, last))
    return build_partition_manifest(spark, categories, start, end, feed=feed)


def with_outcome(manifest_df: DataFrame) -> DataFrame:
    """Add an `outcome` column derived from each file's `http_status`."""
    outcome = when(has_success_status(), AVAILABLE).when(
        isnull("http_status"), "unlisted"
    )
    return manifest_df.withColumn("outcome", outcome.otherwise("skipped"))


def check_partition_availability(
    manifest_df: DataFrame, listing_df: DataFrame
) -> DataFrame:
    """Left join to a listing on `file_name`, adding `url`, `http_status` and `outcome`."""
    status_df = listing_df.select("file_name", "url", "http_status")
    return with_outcome(manifest_df.join(status_df, "file_name", "left"))


def list_files(manifest_df: DataFrame) -> list[SourceFile]:
    """Collect one request's checked manifest as a sorted list, one file per category and month."""
    return sorted(
        SourceFile(*row) for row in manifest_df.select(*SourceFile._fields).collect()
    )


def warn_about_skipped(files: Iterable[SourceFile]) -> None:
    for file in files:
        if file.outcome != AVAILABLE:
            reason = (
                f"status {file.http_status}" if file.http_status else "not published"
            )
            month = file.file_month.isoformat()[:7]
            logger.warning(
                "Skipping %s:%s (%s): %s", file.category, month, file.file_name, reason
            )


def route_by_category(files: Iterable[SourceFile]) -> dict[str, list[SourceFile]]:
    """Group the available files by category, which determines their target table."""
    files_by_category: dict[str, list[SourceFile]] = {}
    for file in files:
        if file.outcome == AVAILABLE:
            files_by_category.setdefault(file.category, []).append(file)
    return files_by_category
