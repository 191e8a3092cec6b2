"""ClickHouse tables ordered by key. The server reads staged Parquet files directly from storage.

Spark stages the rows and sends only SQL statements. ClickHouse has no reliable transactions, so a
load fills a staging table first and every step is retryable: a replace swaps the whole table, a
merge swaps one partition at a time, and an append first deletes the rows of any earlier attempt.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StructField,
    StructType,
)

from tripwell.errors import InvalidRequestError, SchemaConflictError
from tripwell.feed import FILE_MONTH, PICKUP_MONTH
from tripwell.sinks.base import NO_MONTH, Change, Destination, WriteMode
from tripwell.sinks.database import Database
from tripwell.sinks.jdbc import WarehouseTable, sql_text
from tripwell.storage import Location

TABLE_ENGINES = {
    "merge_tree": "MergeTree",
    "replicated_merge_tree": "ReplicatedMergeTree",
}
_WRITE_ID = "_write_id"
_LEDGER_COLUMNS = "table_name String, file_month String, whole UInt8"
# Spark's scalar types and their ClickHouse counterparts.
_SCALAR_TYPES = {
    "boolean": "Bool",
    "tinyint": "Int8",
    "smallint": "Int16",
    "int": "Int32",
    "bigint": "Int64",
    "float": "Float32",
    "double": "Float64",
    "string": "String",
    "binary": "String",
    "date": "Date32",
    "timestamp": "DateTime64(6, 'UTC')",
    "timestamp_ntz": "DateTime64(6, 'UTC')",
}


def to_clickhouse_type(data_type: DataType) -> str:
    """Convert a Spark type to a ClickHouse type. Only scalars can be nullable in ClickHouse."""
    if isinstance(data_type, ArrayType):
        return f"Array({to_clickhouse_type(data_type.elementType)})"
    if isinstance(data_type, MapType):
        return f"Map({_scalar_type(data_type.keyType)}, {to_clickhouse_type(data_type.valueType)})"
    if isinstance(data_type, StructType):
        fields = ", ".join(
            f'"{field.name}" {to_clickhouse_type(field.dataType)}'
            for field in data_type
        )
        return f"Tuple({fields})"
    return f"Nullable({_scalar_type(data_type)})"


def _scalar_type(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        return f"Decimal({data_type.precision}, {data_type.scale})"
    if data_type.simpleString() not in _SCALAR_TYPES:
        raise SchemaConflictError(
            f"ClickHouse has no counterpart of {data_type.simpleString()}"
        )
    return _SCALAR_TYPES[data_type.simpleString()]


def parquet_table_function(folder_uri: str) -> str:
    """Build the table function that reads a staged folder using the server's own credentials."""
    scheme, _, path = folder_uri.partition(":")
    if scheme in ("s3", "s3a"):
        function, location = "s3", f"s3:{path}"
    elif scheme in ("gs", "hdfs"):
        function = {"gs": "gcs", "hdfs": "hdfs"}[scheme]
        location = folder_uri
    elif scheme == "file":
        function = "file"
        location = "/" + path.lstrip("/")
    else:
        raise InvalidRequestError(
            f"ClickHouse cannot read staged files from {folder_uri}"
        )
    return f"{function}({sql_text(f'{location}/*.parquet')}, 'Parquet')"


@dataclass(frozen=True)
class TableOptions:
    """`engine` is a key of `TABLE_ENGINES`. With `cluster`, tables are created on all its hosts."""

    engine: str = "merge_tree"
    cluster: str | None = None

    def __post_init__(self):
        if self.engine not in TABLE_ENGINES:
            raise InvalidRequestError(
                f"the table engine must be one of {list(TABLE_ENGINES)}"
            )

    @property
    def on_cluster(self) -> str:
        return f" ON CLUSTER {sql_text(self.cluster)}" if self.cluster else ""


class ClickHouseTable(WarehouseTable):
    def __init__(
        self,
        folder: Location,
        database: Database,
        dataset: str,
        name: str,
        options: TableOptions,
    ):
        super().__init__(folder, database, dataset, name)
        self.options = options

    def _publish(self, change: Change) -> None:
        staging_table = self.database.quote(
            self.dataset, f"{self.name}__{change.batch.batch_id}"
        )
        ledger_table = self.database.quote(self.dataset, "_loaded_files")
        on_cluster = self.options.on_cluster
        statements = [
            *self._define(change),
            f"DROP TABLE IF EXISTS {staging_table}{on_cluster} SYNC",
            f"CREATE TABLE {staging_table}{on_cluster} AS {self.sql_name}",
            *(
                self._bulk_insert(staging_table, change, month)
                for month in change.batch.months
            ),
            *self._apply(staging_table, change),
            f"DROP TABLE {staging_table}{on_cluster} SYNC",
            f"CREATE TABLE IF NOT EXISTS {ledger_table}{on_cluster} ({_LEDGER_COLUMNS}) "
            f"ENGINE = {TABLE_ENGINES[self.options.engine]} ORDER BY table_name",
            *self._record_files(change),
        ]
        with self.database.connect() as connection:
            for statement in statements:
                connection.execute(statement)

    def _column_type(self, column: StructField) -> str:
        return to_clickhouse_type(column.dataType)

    def _define(self, change: Change) -> Iterator[str]:
        """Yield the DDL statements that create the table, or add and widen its columns."""
        quote = self.database.quote
        on_cluster = self.options.on_cluster
        old_schema = self.schema() or StructType()
        new_schema = self.schema_after(change.batch.schema, change.mode)
        definitions = {
            column.name: f"{quote(column.name)} {to_clickhouse_type(column.dataType)}"
            for column in new_schema
        } | {_WRITE_ID: f"{_WRITE_ID} LowCardinality(String)"}
        yield f"CREATE DATABASE IF NOT EXISTS {quote(self.dataset)}{on_cluster}"
        yield (
            f"CREATE TABLE IF NOT EXISTS {self.sql_name}{on_cluster} "
            f"({', '.join(definitions.values())}) ENGINE = {TABLE_ENGINES[self.options.engine]} "
            f"PARTITION BY {_partition_key(change)} "
            f"ORDER BY tuple({self._column_list(change.key)}) SETTINGS allow_nullable_key = 1"
        )
        alter_clauses = [
            (
                f"MODIFY COLUMN {definitions[column.name]}"
                if column.name in old_schema.names
                else f"ADD COLUMN IF NOT EXISTS {definitions[column.name]}"
            )
            for column in new_schema
            if column.name not in old_schema.names
            or column.dataType != old_schema[column.name].dataType
        ]
        if alter_clauses:
            yield f"ALTER TABLE {self.sql_name}{on_cluster} {', '.join(alter_clauses)}"

    def _bulk_insert(self, staging_table: str, change: Change, month: str) -> str:
        """Build a partition's INSERT. The month is only in the path, so it is added as a literal."""
        batch = change.batch
        data_columns = [
            name for name in batch.schema.names if name != batch.month_column
        ]
        columns = self._column_list(data_columns)
        month_literal = "NULL" if month == NO_MONTH else f"toDate32({sql_text(month)})"
        return (
            f"INSERT INTO {staging_table} ({columns}, {self.database.quote(batch.month_column)}, "
            f"{_WRITE_ID}) SELECT {columns}, {month_literal}, {_write_label(change)} "
            f"FROM {parquet_table_function(f'{self.folder}/{batch.month_folder(month)}')}"
        )

    def _apply(self, staging_table: str, change: Change) -> Iterator[str]:
        target = self.sql_name
        if change.mode in (WriteMode.APPEND, WriteMode.RELOAD):
            yield f"DELETE FROM {target} WHERE {_delete_predicate(change)}"
            yield f"INSERT INTO {target} SELECT * FROM {staging_table} SETTINGS insert_deduplicate = 0"
        elif change.mode is WriteMode.MERGE and change.key_fixes_month:
            for partition in map(_partition_id, change.batch.months):
                yield self._copy_survivors(
                    staging_table, change, f"{_partition_key(change)} = {partition}"
                )
                yield f"ALTER TABLE {target} REPLACE PARTITION {partition} FROM {staging_table}"
        else:
            if change.mode is WriteMode.MERGE:
                yield self._copy_survivors(staging_table, change, "true")
            yield f"EXCHANGE TABLES {staging_table} AND {target}{self.options.on_cluster}"

    def _copy_survivors(
        self, staging_table: str, change: Change, predicate: str
    ) -> str:
        """Build an INSERT that stages existing rows matching `predicate` but no incoming key."""
        key = self._column_list(change.key)
        return (
            f"INSERT INTO {staging_table} SELECT * FROM {self.sql_name} WHERE {predicate} AND ({key}) NOT IN "
            f"(SELECT {key} FROM {staging_table} WHERE {predicate}) SETTINGS transform_null_in = 1"
        )


def _partition_key(change: Change) -> str:
    """Return the partition expression, which uses the pickup month if present in any write mode."""
    has_pickup_month = PICKUP_MONTH in change.batch.schema.names
    return f"ifNull(toYYYYMM({PICKUP_MONTH if has_pickup_month else change.batch.month_column}), 0)"


def _partition_id(month: str) -> int:
    return 0 if month == NO_MONTH else int(month[:7].replace("-", ""))


def _write_label(change: Change) -> str:
    parts = change.write_id or (change.batch.batch_id,)
    return sql_text(":".join(map(str, parts)))


def _delete_predicate(change: Change) -> str:
    """Build the predicate for rows to delete before an append or reload inserts new ones."""
    if change.mode is WriteMode.RELOAD:
        return f"{FILE_MONTH} IN ({', '.join(map(sql_text, change.file_months))})"
    return f"{_WRITE_ID} = {_write_label(change)}"


class ClickHouseDestination(Destination):
    """One ClickHouse database per dataset. The server must be able to read `staging_root`."""

    def __init__(
        self, database: Database, staging_root: str, options: TableOptions | None = None
    ):
        super().__init__(database.spark, staging_root)
        self.database = database
        self.options = options or TableOptions()

    def table(self, dataset: str, name: str) -> ClickHouseTable:
        folder = self.table_folder(dataset, name)
        return ClickHouseTable(folder, self.database, dataset, name, self.options)


class Script(Database):
    """Collects a load's statements instead of sending them, for a server that Spark cannot reach.

    Run `text` with any ClickHouse client afterwards. It adds missing columns but does not widen
    existing ones.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, "jdbc:clickhouse:")
        self.statements: list[str] = []

    @property
    def text(self) -> str:
        return "".join(f"{statement};\n" for statement in self.statements)

    @contextmanager
    def connect(self, transaction: bool = False) -> Iterator["Script"]:
        yield self

    def quote(self, *names: str) -> str:
        return ".".join(f'"{name}"' for name in names)

    def execute(self, sql: str) -> None:
        self.statements.append(sql)

    def has_table(self, schema: str, table: str) -> bool:
        return False
