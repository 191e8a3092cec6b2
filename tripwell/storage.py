"""Read and write small files and list folders on any file system that Spark supports."""

import json
import posixpath
import re
import uuid
from functools import cached_property
from itertools import accumulate
from typing import Any

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A file or folder, addressed by a local path or a URI such as `s3a://bucket/prefix`."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> "Location":
        """Return this location with a fully qualified URI, including the scheme."""
        return Location(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def as_url(self) -> str:
        """Return this location as a percent-encoded URL, as non-Hadoop tools expect."""
        return self.qualified().hadoop_path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def names(self) -> list[str]:
        """List this folder's non-hidden entry names, sorted; empty if the folder does not exist."""
        return sorted(self._entries())

    def empty_files(self) -> list[str]:
        """List the names of this folder's zero-byte files, which Spark's readers silently skip."""
        entries = self._entries().items()
        return sorted(
            name for name, entry in entries if entry.getLen() == 0 and entry.isFile()
        )

    def _entries(self) -> dict[str, Any]:
        entries = self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        named_entries = ((entry.getPath().getName(), entry) for entry in entries)
        return {
            name: entry
            for name, entry in named_entries
            if not name.startswith((".", "_"))
        }

    def parquet_layout(self) -> str:
        """Return the schema in a Parquet file's footer as text, without running a Spark job."""
        return (
            self._parquet_footer("SKIP_ROW_GROUPS")
            .getFileMetaData()
            .getSchema()
            .toString()
        )

    def has_more_parquet_rows_than(self, limit: int) -> bool:
        """Check whether the row count in a Parquet file's footer exceeds `limit`."""
        row_groups = self._parquet_footer("NO_FILTER").getBlocks()
        return any(
            total > limit
            for total in accumulate(group.getRowCount() for group in row_groups)
        )

    def _parquet_footer(self, metadata_filter: str):
        jvm = self.spark._jvm
        converter = getattr(
            jvm, "org.apache.parquet.format.converter.ParquetMetadataConverter"
        )
        return getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").readFooter(
            self.spark._jsc.hadoopConfiguration(),
            self.hadoop_path,
            getattr(converter, metadata_filter),
        )

    def read_json(self) -> Any:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def create_json(self, content: Any) -> None:
        self.create(json.dumps(content))

    def create(self, content: str | bytes) -> None:
        """Create the file atomically, so readers never see a partial write. Never overwrites."""
        temp_file = (
            Location(self.spark, posixpath.dirname(self.uri))
            / f".{uuid.uuid4().hex}.draft"
        )
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.exists() or not self.file_system.rename(
            temp_file.hadoop_path, self.hadoop_path
        ):
            self.file_system.delete(temp_file.hadoop_path, False)
            raise FileExistsError(self.uri)
