"""Read monthly files from a base URL. Executors probe them and download them to shared storage."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from urllib.request import BaseHandler

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import LongType, StructField, StructType

from tripwell.feed import TAXI_FEED, Feed
from tripwell.session import create_small_dataframe
from tripwell.sources import transfer
from tripwell.sources.folder import FolderSource
from tripwell.sources.manifest import (
    AVAILABLE,
    SourceFile,
    list_files,
    warn_about_skipped,
    with_outcome,
)

# This is the only Python code that executors run. Pickle it by value so they need no install.
cloudpickle.register_pickle_by_value(transfer)


class RemoteSource(FolderSource):
    """Source that downloads files to `landing_dir` first, since Parquet scans need seekable input.

    Rows keep the original URL as their `filename`. Concurrent requests are capped at
    `connections`, regardless of cluster size.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_url: str,
        landing_dir: str,
        feed: Feed = TAXI_FEED,
        *,
        connections: int = 32,
        handlers: Sequence[BaseHandler] = (),
    ):
        super().__init__(spark, landing_dir, feed)
        self.base_url = base_url.rstrip("/") + "/"
        self.connections = connections
        self.handlers = tuple(handlers)

    def __str__(self) -> str:
        return self.base_url

    def probe(self, manifest_df: DataFrame) -> DataFrame:
        """Check availability. An error status skips the file; a connection error fails the job."""
        urls_df = manifest_df.withColumn("url", concat(lit(self.base_url), "file_name"))
        status_df = self._per_file(
            urls_df, "http_status", lambda client, file: client.head(file["url"]).status
        )
        return with_outcome(status_df)

    def fetch_partitions(self, manifest_df: DataFrame) -> list[SourceFile]:
        """Download a manifest's available files without loading them; return all its entries."""
        files = list_files(self.probe(manifest_df))
        warn_about_skipped(files)
        self.fetch([file for file in files if file.outcome == AVAILABLE])
        return files

    def fetch(self, files: Sequence[SourceFile]) -> dict[str, int]:
        """Download available files, skipping up-to-date copies, and return their sizes by name."""
        self.folder.create_folder()
        landing_url = self.folder.as_url()
        files_df = create_small_dataframe(
            self.spark,
            ((file.file_name, file.url) for file in files),
            "name string, url string",
        )

        def download(client: transfer.Client, file: dict) -> int:
            return client.land(file["url"], f"{landing_url}/{file['name']}")

        return {
            row["name"]: row["size"]
            for row in self._per_file(files_df, "size", download).collect()
        }

    def scan_partitions(
        self,
        files: Sequence[SourceFile],
        row_limit: int | None = None,
        column_types: Mapping[str, str] | None = None,
    ) -> DataFrame:
        self.fetch(files)
        return super().scan_partitions(files, row_limit, column_types)

    def _per_file(
        self,
        files_df: DataFrame,
        output_col: str,
        request_fn: Callable[[transfer.Client, dict], int],
    ) -> DataFrame:
        """Run `request_fn` for each file on the executors and add its result as `output_col`."""
        handlers = self.handlers

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            client = transfer.Client(handlers)
            for batch in batches:
                results = [request_fn(client, file) for file in batch.to_pylist()]
                yield batch.append_column(output_col, pa.array(results, pa.int64()))

        num_partitions = min(
            self.connections, self.spark.sparkContext.defaultParallelism
        )
        schema = StructType([*files_df.schema, StructField(output_col, LongType())])
        return files_df.repartition(num_partitions).mapInArrow(process_batches, schema)
