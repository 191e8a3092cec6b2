"""Read a feed from a folder of raw Parquet tables, each stored as `<name>.parquet`.

- `<category>_trips` holds the rows from all of a category's files, with lowercase column names,
  the source `file_month` and a unique `row_id` that preserves the row order within each file.
- `feed_files` holds the publisher's response for each file: `file_name`, `url`, `http_status`.
- `yellow_reissues`, `file_columns`, `zones` and `load_requests` are read by some jobs.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripwell.feed import (
    FILE_MONTH,
    METERED_CATEGORIES,
    POSITION,
    TAXI_FEED,
    Category,
    Feed,
)
from tripwell.functions.times import in_months
from tripwell.operators.dedup import dedup_by_key, has_non_null_key
from tripwell.operators.limits import limit_per_partition
from tripwell.operators.schemas import to_ddl, normalize_columns, with_column_types
from tripwell.session import materialize, create_small_dataframe
from tripwell.sources.base import Source
from tripwell.sources.manifest import (
    LISTING_COLUMNS,
    SourceFile,
    check_partition_availability,
    has_success_status,
    build_month_range_manifest,
    parse_file_names,
)
from tripwell.storage import Location, escape_glob

# Maps each common column name used by cross-category jobs to its candidate raw columns.
_COMMON_COLUMNS = {
    "vendor_id": ("vendorid",),
    "pickup_at": ("tpep_pickup_datetime", "lpep_pickup_datetime", "pickup_datetime"),
    "dropoff_at": (
        "tpep_dropoff_datetime",
        "lpep_dropoff_datetime",
        "dropoff_datetime",
    ),
    "pickup_zone": ("pulocationid",),
    "dropoff_zone": ("dolocationid",),
    "miles": ("trip_distance", "trip_miles"),
    "fare": ("fare_amount", "base_passenger_fare"),
    "tip": ("tip_amount", "tips"),
}
LOOKUP_TABLES = {
    "feed_files": LISTING_COLUMNS,
    "file_columns": "file_name string, column_no int, spelled_name string, stored_type string",
    "zones": "location_id bigint, borough string, zone_name string, service_zone string",
}
TRIP_KEY = ("vendor_id", "pickup_at", "dropoff_at")
# When rows share a key, a merge keeps the last one in this sort order.
ARRIVAL_ORDER = (FILE_MONTH, "row_id")


def raw_columns(category: Category) -> dict[str, str]:
    """Return the declared column names and types of a category's raw table."""
    lowercase_columns = {
        name.lower(): dtype for name, dtype in category.columns.items()
    }
    return {"row_id": "bigint", FILE_MONTH: "date"} | lowercase_columns


def with_source_column_names(raw_df: DataFrame, category: Category) -> DataFrame:
    """Rename raw columns to match those produced by loading the publisher's original files."""
    source_names = {name.lower(): name for name in category.columns}
    return normalize_columns(
        raw_df.toDF(*(source_names.get(name, name) for name in raw_df.columns))
    )


def dedup_trips(trips_df: DataFrame) -> DataFrame:
    """Drop null keys and deduplicate trips as a merge would. Expects the common column names."""
    return dedup_by_key(
        trips_df.where(has_non_null_key(TRIP_KEY)),
        (*TRIP_KEY, "category"),
        ARRIVAL_ORDER,
    )


class Archive:
    """Reader for the raw tables in `folder`."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._tables: dict[str, DataFrame] = {}

    def _path(self, name: str) -> str:
        return escape_glob((self.folder / f"{name}.parquet").uri)

    def table(self, name: str) -> DataFrame:
        """Read a table, using the declared schema for lookup tables and inferring it otherwise."""
        if name not in self._tables:
            schema = LOOKUP_TABLES.get(name)
            reader = self.spark.read.schema(schema) if schema else self.spark.read
            self._tables[name] = reader.parquet(self._path(name))
        return self._tables[name]

    def served_files(self) -> DataFrame:
        """Return the `category` and `file_month` of each available file.

        Files are monthly, so the result stays small.
        """
        available_df = self.table("feed_files").where(has_success_status())
        return parse_file_names(available_df).select("category", FILE_MONTH)

    def checked_manifest(
        self, categories: Sequence[str], first: str, last: str
    ) -> DataFrame:
        """Build the manifest for months `first` through `last`, with each file's availability."""
        manifest_df = build_month_range_manifest(self.spark, categories, first, last)
        return check_partition_availability(manifest_df, self.table("feed_files"))

    def raw(self, category: Category) -> DataFrame:
        return self.table(f"{category.name}_trips")

    def trips(
        self, *columns: str, categories: Sequence[Category] = TAXI_FEED.categories
    ) -> DataFrame:
        """Union trips across categories, selecting `category` and the given common or raw columns.

        Columns missing from a category are filled with nulls.
        """
        return reduce(
            DataFrame.union,
            (self._project(category, columns) for category in categories),
        )

    def merged_trips(self, *columns: str) -> DataFrame:
        """Return yellow and green trips, deduplicated as if all files had been merged.

        Apart from the key and ordering columns, only `columns` are shuffled.
        """
        return dedup_trips(
            self.trips(
                *ARRIVAL_ORDER, *TRIP_KEY, *columns, categories=METERED_CATEGORIES
            )
        )

    def _project(self, category: Category, columns: Sequence[str]) -> DataFrame:
        schema = raw_columns(category)

        def resolve_column(column: str) -> str:
            candidates = _COMMON_COLUMNS.get(column, (column,))
            return next((name for name in candidates if name in schema), "NULL")

        raw_df = self.spark.read.schema(to_ddl(schema)).parquet(
            self._path(f"{category.name}_trips")
        )
        return raw_df.selectExpr(
            f"'{category.name}' AS category",
            *(f"{resolve_column(name)} AS {name}" for name in columns),
        )

    def pattern(self, category: Category) -> str:
        """Return a glob that matches a category's raw table, whether it is a file or a folder."""
        return f"{escape_glob(self.folder.uri)}/{{{category.name}_trips.parquet}}"


class ArchiveSource(Source):
    """Source that treats each archived `file_month` as a file, with its status in `feed_files`."""

    def __init__(self, archive: Archive, feed: Feed = TAXI_FEED):
        super().__init__(archive.spark, feed)
        self.archive = archive

    def __str__(self) -> str:
        return self.archive.folder.uri

    def listing(self) -> DataFrame:
        return self.archive.table("feed_files")

    def raw(self, category: Category) -> DataFrame:
        return self.archive.raw(category)

    def probe(self, manifest_df: DataFrame) -> DataFrame:
        return check_partition_availability(manifest_df, self.listing())

    def scan_partitions(
        self,
        files: Sequence[SourceFile],
        row_limit: int | None = None,
        column_types: Mapping[str, str] | None = None,
    ) -> DataFrame:
        category = self.feed.category(files[0].category)
        raw_df = self.raw(category).where(
            in_months(FILE_MONTH, (file.file_month for file in files))
        )
        if row_limit is not None:
            raw_df = materialize(
                limit_per_partition(raw_df, FILE_MONTH, "row_id", row_limit)
            )
        df = with_source_column_names(raw_df, category).withColumn(
            POSITION, col("row_id")
        )
        return with_column_types(df, column_types or {})


class EditionSource(ArchiveSource):
    """Source that exposes every file in a single raw table, such as a category's reissues."""

    def __init__(self, archive: Archive, category: Category, table: str):
        super().__init__(archive)
        self.category = category
        self.table = table
        months = archive.table(table).select(FILE_MONTH).distinct().collect()
        self.months: list[date] = sorted(month for (month,) in months)

    def __str__(self) -> str:
        return f"{self.archive.folder}/{self.table}"

    def listing(self) -> DataFrame:
        file_names = (
            self.feed.file_name(self.category.name, month) for month in self.months
        )
        entries = ((name, name, 200) for name in file_names)
        return create_small_dataframe(self.spark, entries, LISTING_COLUMNS)

    def raw(self, category: Category) -> DataFrame:
        return self.archive.table(self.table)
