"""Every write takes two steps: stage rows as Parquet, then publish the staged batch.

Staging does the heavy work and is invisible to readers, so it can safely fail or be retried.
Publishing is atomic and happens at most once per `WriteId`.
"""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Container, Sequence
from dataclasses import dataclass, replace
from enum import StrEnum
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from tripwell.errors import InvalidRequestError
from tripwell.feed import FILE_MONTH, FILENAME
from tripwell.functions.names import quoted
from tripwell.operators.schemas import unify_schemas
from tripwell.storage import Location, escape_glob

# Spark ignores folders that start with an underscore. Reading a table's folder directly
# therefore fails, instead of silently mixing current rows with superseded ones.
DATA_FOLDER = "_data"
BATCH = "write_batch"
# The month partition value of a scanned row, whichever column its batch is partitioned by.
FOLDER_MONTH = "_folder_month"
# The file that contains a scanned row, and the row's index within that file.
FILE_ID = "_file_id"
FILE_ROW = "_file_row"
# Spark's partition value for rows whose month is null.
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
_PARQUET_OPTIONS = {
    "maxRecordsPerFile": "20000000",
    # Comparing a URL per row costs more than writing it, and `file_month` prunes just as well.
    f"parquet.column.statistics.enabled#{FILENAME}": "false",
}


class WriteMode(StrEnum):
    """How incoming rows are combined with existing rows."""

    APPEND = "append"  # keep all existing rows
    REPLACE = "replace"  # overwrite the table
    MERGE = "merge"  # upsert by key
    RELOAD = "reload"  # overwrite the rows from the incoming source files


class WriteId(NamedTuple):
    """Idempotency key for a write across restarts. A writer's sequence numbers must increase."""

    writer: str
    sequence: int


@dataclass(frozen=True)
class Batch:
    """An immutable set of Parquet files written by one job and partitioned by month."""

    batch_id: str
    columns: str
    month_column: str
    months: Sequence[str]

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def month_folder(self, month: str) -> str:
        return f"{DATA_FOLDER}/{BATCH}={self.batch_id}/{self.month_column}={month}"

    def within(self, partitions: Container[tuple[str, str]]) -> "Batch":
        """Return this batch restricted to the given (batch ID, month) partitions."""
        return replace(
            self, months=[m for m in self.months if (self.batch_id, m) in partitions]
        )

    def without(self, partitions: Container[tuple[str, str]]) -> "Batch":
        return replace(
            self,
            months=[m for m in self.months if (self.batch_id, m) not in partitions],
        )


@dataclass(frozen=True)
class Change:
    """A staged batch and how to publish it.

    `file_months` identifies its source files, including empty ones. The files were read in full
    unless `whole_files` is False.
    """

    mode: WriteMode
    batch: Batch
    write_id: WriteId | None = None
    key: Sequence[str] = ()
    file_months: Sequence[str] = ()
    whole_files: bool = True

    @property
    def key_fixes_month(self) -> bool:
        """Whether the key determines the month, so that a merge can prune other partitions.

        The same key can occur in two files, so the file month cannot be used for pruning. Any
        other month column that a merge is partitioned by must be derived from the key.
        """
        return self.batch.month_column != FILE_MONTH

    @classmethod
    def from_dict(cls, data: dict) -> "Change":
        write_id = data["write_id"] and WriteId(*data["write_id"])
        parsed = {"mode": WriteMode(data["mode"]), "batch": Batch(**data["batch"])}
        return cls(**(data | parsed | {"write_id": write_id}))


class Table(ABC):
    """A destination table. Its batches are staged under `folder`."""

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self.folder = folder

    @abstractmethod
    def schema(self) -> StructType | None:
        """Return the published schema, or None before the first write."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the published rows."""

    @abstractmethod
    def loaded_files(self) -> dict[str, bool]:
        """Map each published source file's ISO `file_month` to whether it was fully loaded."""

    @abstractmethod
    def has_applied(self, write_id: WriteId | None) -> bool:
        """Return whether the write is known to be published, so that staging can be skipped."""

    @abstractmethod
    def publish(self, change: Change, replaced_keys: DataFrame | None = None) -> None:
        """Apply a change, unless its write has already been applied.

        A caller that knows exactly which existing keys a merge replaces can pass them,
        deduplicated, as `replaced_keys`. This avoids a join against all incoming keys.
        """

    def schema_after(self, incoming: StructType, mode: WriteMode) -> StructType:
        """Return the table schema after a write. Raises if the incoming schema is incompatible."""
        existing = self.schema()
        return unify_schemas([incoming] if existing is None else [existing, incoming])

    def stage(
        self, df: DataFrame, month_column: str, sort_by: Sequence[str] = ()
    ) -> Batch:
        """Write `df` to a new batch folder, sorted within each file. This does not shuffle."""
        batch_id = uuid.uuid4().hex[:16]
        folder = self.folder / DATA_FOLDER / f"{BATCH}={batch_id}"
        sorted_df = df.sortWithinPartitions(month_column, *sort_by) if sort_by else df
        sorted_df.write.options(**_PARQUET_OPTIONS).partitionBy(month_column).parquet(
            folder.uri
        )
        months = [name.partition("=")[2] for name in folder.names()]
        return Batch(batch_id, unify_schemas([df.schema]).toDDL(), month_column, months)

    def stage_month(self, df: DataFrame, month_column: str, month: str) -> Batch:
        """Write a single month partition directly, avoiding the sort that `partitionBy` adds."""
        schema_ddl = unify_schemas([df.schema]).toDDL()
        batch = Batch(uuid.uuid4().hex[:16], schema_ddl, month_column, [month])
        folder = self.folder / batch.month_folder(month)
        df.drop(month_column).write.options(**_PARQUET_OPTIONS).parquet(folder.uri)
        return batch

    def scan(self, *batches: Batch, with_folder: bool = False) -> DataFrame:
        """Read batches that share a schema and month column in a single scan."""
        schema = batches[0].schema
        month_column = batches[0].month_column
        paths = [
            escape_glob(f"{self.folder}/{batch.month_folder(month)}")
            for batch in batches
            for month in batch.months
        ]
        reader = self.spark.read.schema(
            StructType(list(schema)).add(BATCH, StringType())
        )
        if paths:
            reader = reader.option("basePath", (self.folder / DATA_FOLDER).uri)
        columns = list(map(quoted, schema.names))
        if with_folder:
            columns += [
                BATCH,
                f"{quoted(month_column)} AS {FOLDER_MONTH}",
                f"xxhash64(_metadata.file_path) AS {FILE_ID}",
                f"_metadata.row_index AS {FILE_ROW}",
            ]
        return reader.parquet(*paths).selectExpr(*columns)


def check_name(name: str) -> str:
    """Validate that a dataset or table name is safe as a folder name and SQL identifier."""
    if not re.fullmatch("[A-Za-z][A-Za-z0-9_]*", name):
        raise InvalidRequestError(
            f"{name!r} must be a letter followed by letters, digits or _"
        )
    return name


class Destination(ABC):
    """A store of datasets and their tables. Staged files and journals go in `root/<dataset>`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root).qualified()

    def dataset_folder(self, dataset: str) -> Location:
        return self.root / check_name(dataset)

    def table_folder(self, dataset: str, name: str) -> Location:
        return self.dataset_folder(dataset) / check_name(name)

    @abstractmethod
    def table(self, dataset: str, name: str) -> Table:
        """Return a handle to a table, which need not exist yet."""
