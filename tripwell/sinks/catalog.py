"""Parquet tables that SQL can query as `<dataset>.<table>` through the Spark catalog."""

import hashlib
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from tripwell.errors import TableNotFoundError
from tripwell.functions.names import quote_sql_string, quoted
from tripwell.session import run_concurrently
from tripwell.sinks.base import BATCH, DATA_FOLDER, NO_MONTH, Batch, Change, WriteId
from tripwell.sinks.folder import (
    FolderDestination,
    FolderTable,
    Version,
    group_batches_for_scan,
)
from tripwell.storage import Location

# A query planned against the view remains valid for at least this many subsequent writes.
_VERSIONS_IN_CATALOG = 20


def _type_sql(column: StructField) -> str:
    return StructType([StructField("c", column.dataType)]).toDDL().removeprefix("c ")


class CatalogTable(FolderTable):
    """A folder table registered in the Spark catalog.

    A catalog cannot swap several partitions atomically, but it can replace a view. The table is
    therefore a view that selects the current partitions from external tables, one for each
    schema that the files were written with. Filters on the month still prune partitions.
    """

    def __init__(
        self, folder: Location, dataset_folder: Location, dataset: str, name: str
    ):
        super().__init__(folder)
        self.dataset_folder = dataset_folder
        self.dataset = dataset
        self.name = name

    @property
    def sql_name(self) -> str:
        return f"{quoted(self.dataset)}.{quoted(self.name)}"

    def read(self) -> DataFrame:
        if not self.spark.catalog.tableExists(self.sql_name):
            self.register()
        return self.spark.table(self.sql_name)

    def has_applied(self, write_id: WriteId | None) -> bool:
        """Check if the write was applied. If so, sync the catalog in case the run stopped first."""
        if applied := super().has_applied(write_id):
            self.register()
        return applied

    def publish(self, change: Change, replaced_keys: DataFrame | None = None) -> None:
        super().publish(change, replaced_keys)
        self.register()

    def restore(self, version: Version) -> None:
        super().restore(version)
        self.register()

    def compact(self, month_column: str, sort_by: Sequence[str] = ()) -> None:
        super().compact(month_column, sort_by)
        self.register()

    def register(self) -> None:
        """Point the catalog at the current version. This also recreates a missing catalog entry."""
        version = self.version()
        schema = version.schema
        if schema is None:
            raise TableNotFoundError(
                f"nothing has been published to {self.dataset}.{self.name}"
            )
        # Dropping a database deletes its location, so keep that separate from the data.
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.dataset)} "
            f"LOCATION {quote_sql_string(f'{self.dataset_folder}/_catalog')}"
        )
        selects = [
            self._select(group, version)
            for group in group_batches_for_scan(version.batches)
        ]
        query = (
            " UNION ALL ".join(selects)
            or f"SELECT {_aligned_select_list(StructType(), schema)} LIMIT 0"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name} AS {query}")

    def unregister(self) -> None:
        """Drop the view and its underlying external tables without deleting any files."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self.sql_name}")
        show_tables_sql = (
            f"SHOW TABLES IN {quoted(self.dataset)} LIKE '{self.name}__files_*'"
        )
        for table in self.spark.sql(show_tables_sql).collect():
            self.spark.sql(
                f"DROP TABLE {quoted(self.dataset)}.{quoted(table.tableName)}"
            )

    def _select(self, batches: Sequence[Batch], version: Version) -> str:
        """Register the batches' new partitions and return the query that reads the batches."""
        file_schema = batches[0].schema
        month_column = quoted(batches[0].month_column)
        layout = f"{self.folder} {batches[0].columns} {month_column}"
        digest = hashlib.sha256(layout.encode()).hexdigest()[:12]
        table = f"{quoted(self.dataset)}.{quoted(f'{self.name}__files_{digest}')}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({file_schema.toDDL()}, {BATCH} string) USING parquet "
            f"PARTITIONED BY ({BATCH}, {month_column}) "
            f"LOCATION {quote_sql_string(f'{self.folder}/{DATA_FOLDER}')}"
        )
        registered = {
            tuple(segment.partition("=")[2] for segment in name.split("/"))
            for (name,) in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        if missing := _partitions(batches) - registered:
            specs = " ".join(_partition_specs(missing, month_column))
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {specs}")
        if version.number % _VERSIONS_IN_CATALOG == 0:
            recent = map(
                self.version,
                range(version.number - _VERSIONS_IN_CATALOG, version.number),
            )
            if stale := registered.difference(
                *(_partitions(v.batches) for v in (*recent, version))
            ):
                specs = ", ".join(_partition_specs(stale, month_column))
                self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
        predicate = " OR ".join(
            _batch_predicate(batch, month_column) for batch in batches
        )
        return f"SELECT {_aligned_select_list(file_schema, version.schema)} FROM {table} WHERE {predicate}"


def _partitions(batches: Sequence[Batch]) -> set[tuple[str, str]]:
    return {(batch.batch_id, month) for batch in batches for month in batch.months}


def _partition_specs(
    partitions: Collection[tuple[str, str]], month_column: str
) -> list[str]:
    return [
        f"PARTITION ({BATCH} = '{batch_id}', {month_column} = "
        f"{'NULL' if month == NO_MONTH else quote_sql_string(month)})"
        for batch_id, month in sorted(partitions)
    ]


def _batch_predicate(batch: Batch, month_column: str) -> str:
    """Build a predicate on the raw partition columns that can be pushed down to the metastore."""
    dates = ", ".join(f"DATE '{month}'" for month in batch.months if month != NO_MONTH)
    conditions = [f"{month_column} IN ({dates})"] if dates else []
    conditions += [f"{month_column} IS NULL"] if NO_MONTH in batch.months else []
    return f"{BATCH} = '{batch.batch_id}' AND ({' OR '.join(conditions)})"


def _aligned_select_list(source_schema: StructType, target_schema: StructType) -> str:
    """Build a select list that aligns the source schema with the target schema."""

    def to_select_expr(column: StructField) -> str:
        name = quoted(column.name)
        if column.name not in source_schema.names:
            return f"CAST(NULL AS {_type_sql(column)}) AS {name}"
        if source_schema[column.name].dataType != column.dataType:
            return f"CAST({name} AS {_type_sql(column)}) AS {name}"
        return name

    return ", ".join(map(to_select_expr, target_schema))


class CatalogDestination(FolderDestination):
    """Parquet tables under `root`, with one catalog database per dataset."""

    def table(self, dataset: str, name: str) -> CatalogTable:
        folder = self.table_folder(dataset, name)
        return CatalogTable(folder, self.dataset_folder(dataset), dataset, name)

    def attach(self, dataset: str) -> list[str]:
        """Register all tables of a stored dataset in this catalog and return their names.

        Only version files are read; no data is copied.
        """
        names = self.table_names(dataset)
        run_concurrently(
            self.spark, lambda name: self.table(dataset, name).register(), names
        )
        return names

    def detach(self, dataset: str) -> None:
        """Unregister the dataset's tables. Their files are kept, so they can be attached again."""
        if self.spark.catalog.databaseExists(quoted(dataset)):
            for name in self.table_names(dataset):
                self.table(dataset, name).unregister()
