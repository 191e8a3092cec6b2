"""Streaming readers for files added to a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tripwell.feed import Category
from tripwell.operators.schemas import to_ddl
from tripwell.sources.archive import raw_columns


def file_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that picks up every new file, regardless of its age.

    By default, Spark skips files that are more than a week older than the newest file.
    """
    return spark.readStream.option("maxFileAge", "36500d")


def read_raw_stream(
    spark: SparkSession,
    category: Category,
    path_glob: str,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream a category's raw rows from matching Parquet paths, using its declared schema.

    `bytes_per_batch` splits a backlog into multiple micro-batches without dropping any data.
    """
    reader = file_reader(spark).schema(to_ddl(raw_columns(category)))
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(path_glob)
