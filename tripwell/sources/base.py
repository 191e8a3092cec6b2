"""Base interface for sources of monthly files."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tripwell.feed import FILE_MONTH, FILENAME, Feed
from tripwell.functions.names import quote_sql_string
from tripwell.sources.manifest import SourceFile


class Source(ABC):
    def __init__(self, spark: SparkSession, feed: Feed):
        self.spark = spark
        self.feed = feed

    @abstractmethod
    def __str__(self) -> str:
        """Return the source location, used to distinguish a restarted load from a new one."""

    @abstractmethod
    def probe(self, manifest_df: DataFrame) -> DataFrame:
        """Add each file's `url`, `http_status` and `outcome` without reading its rows."""

    @abstractmethod
    def scan_partitions(
        self,
        files: Sequence[SourceFile],
        row_limit: int | None = None,
        column_types: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read the given available files of one category, up to `row_limit` rows per file.

        Columns have snake_case names and consistent types across files; `column_types` resolves
        type conflicts. Each row also includes its `file_month` and its position in the file.
        Rows are not filtered by trip timestamp.
        """


def with_source_file(df: DataFrame, files: Sequence[SourceFile]) -> DataFrame:
    """Add a `filename` column with the URL of each row's source file.

    The URL is derived from `file_month`, so loads add it last to shuffle a date instead of a URL.
    """
    map_entries = ", ".join(
        f"DATE '{file.file_month}', {quote_sql_string(file.url)}" for file in files
    )
    url_by_month = expr(f"CAST(map({map_entries}) AS map<date, string>)")
    return df.withColumn(FILENAME, url_by_month[col(FILE_MONTH)])
