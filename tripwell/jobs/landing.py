"""Copy a category's files to a shared landing zone before loading, and inspect the landed files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when, zeroifnull

from tripwell.feed import Category
from tripwell.jobs.dataset import FIRST_MONTH, LAST_MONTH
from tripwell.session import create_small_dataframe
from tripwell.sources.manifest import SourceFile, build_month_range_manifest
from tripwell.sources.remote import RemoteSource
from tripwell.storage import Location, escape_glob


def land_files(
    source: RemoteSource,
    category: Category,
    first_month: str = FIRST_MONTH,
    last_month: str = LAST_MONTH,
) -> list[SourceFile]:
    """Fetch the files for a month range and return all of them, including unavailable ones."""
    manifest = build_month_range_manifest(
        source.spark, [category.name], first_month, last_month, source.feed
    )
    return source.fetch_partitions(manifest)


def describe_landed_files(
    landing_dir: Location, files: Sequence[SourceFile]
) -> DataFrame:
    """Report whether each file landed, with the size, row count and `row_id` range of its copy."""
    spark = landing_dir.spark
    path = escape_glob(landing_dir.uri)
    file_name = col("_metadata.file_name").alias("file_name")
    file_sizes = spark.read.format("binaryFile").load(path).select(file_name, "length")
    row_stats = (
        spark.read.schema("row_id bigint")
        .parquet(path)
        .groupBy(file_name)
        .agg(
            count("*").alias("rows"),
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
        )
    )
    is_landed = isnotnull("length")
    return (
        create_small_dataframe(
            spark, ((file.file_name,) for file in files), "file_name string"
        )
        .join(file_sizes, "file_name", "left")
        .join(row_stats, "file_name", "left")
        .select(
            "file_name",
            when(is_landed, "landed").otherwise("skipped").alias("outcome"),
            when(is_landed, zeroifnull("rows")).alias("row_count"),
            "first_row_id",
            "last_row_id",
            col("length").alias("size_bytes"),
        )
    )
