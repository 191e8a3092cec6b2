"""Read monthly Parquet files from a folder on a file system or object store."""

import re
from collections.abc import Mapping, Sequence
from itertools import chain

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col
from pyspark.sql.types import IntegralType, StructField

from tripwell.errors import (
    InvalidRequestError,
    SchemaConflictError,
    UnreadableFileError,
)
from tripwell.feed import (
    FILE_MONTH,
    FILENAME,
    LOAD_NO,
    PICKUP_MONTH,
    POSITION,
    TAXI_FEED,
    Feed,
)
from tripwell.functions.names import quoted
from tripwell.operators.schemas import (
    normalize_names,
    union_partitions,
    with_column_types,
)
from tripwell.session import run_concurrently, create_small_dataframe
from tripwell.sources.base import Source
from tripwell.sources.manifest import (
    LISTING_COLUMNS,
    SourceFile,
    check_partition_availability,
)
from tripwell.storage import Location, escape_glob

_ADDED_COLUMNS = (FILENAME, FILE_MONTH, PICKUP_MONTH, LOAD_NO, POSITION)
# Matches the Parquet footer entry for an all-null column that was written without a type.
_UNTYPED_COLUMN = re.compile(r"^  optional int32 (.+) \(UNKNOWN\)", re.MULTILINE)
_NANOSECOND_COLUMN = re.compile(
    r"^  \w+ int64 (.+) \(TIMESTAMP\(NANOS,(\w+)\)\)", re.MULTILINE
)


class FolderSource(Source):
    """Source that reads files in place, using the schema in each file's Parquet footer."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed = TAXI_FEED):
        super().__init__(spark, feed)
        self.folder = Location(spark, folder)

    def __str__(self) -> str:
        return self.folder.uri

    def probe(self, manifest_df: DataFrame) -> DataFrame:
        """Check availability, marking missing files as unlisted. Raise if the folder is missing.

        Zero-byte files count as available, so they fail the scan like any other corrupt file.
        """
        if not self.folder.exists():
            raise InvalidRequestError(f"the source folder {self.folder} does not exist")
        folder = self.folder.qualified()
        listing = ((name, f"{folder}/{name}", 200) for name in folder.names())
        return check_partition_availability(
            manifest_df, create_small_dataframe(self.spark, listing, LISTING_COLUMNS)
        )

    def scan_partitions(
        self,
        files: Sequence[SourceFile],
        row_limit: int | None = None,
        column_types: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Scan files grouped by schema and union the results; one scan cannot mix numeric types."""
        files_by_schema: dict[str, list[SourceFile]] = {}
        for file, footer_schema in zip(
            files, run_concurrently(self.spark, self._layout, files)
        ):
            files_by_schema.setdefault(footer_schema, []).append(file)
        scans = run_concurrently(
            self.spark,
            lambda group: self._scan_alike(*group, row_limit),
            files_by_schema.items(),
        )
        typed_dfs = (with_column_types(df, column_types or {}) for df in chain(*scans))
        return union_partitions(list(typed_dfs))

    def _layout(self, file: SourceFile) -> str:
        try:
            return (self.folder / file.file_name).parquet_layout()
        except (Py4JJavaError, PySparkException) as error:
            raise UnreadableFileError(file.url) from error

    def _scan_alike(
        self, footer_schema: str, files: Sequence[SourceFile], row_limit: int | None
    ) -> list[DataFrame]:
        """Return one scan for all files read in full, plus one for each file over `row_limit`.

        Untyped columns are dropped so that their type comes from the files that contain values.
        """
        locations = [self.folder / file.file_name for file in files]
        nanos_columns = {
            name: is_utc == "true"
            for name, is_utc in _NANOSECOND_COLUMN.findall(footer_schema)
        }
        session = (
            _session_with_nanos_as_long(self.spark) if nanos_columns else self.spark
        )
        try:
            sample_df = session.read.parquet(escape_glob(locations[0].uri))
            schema = sample_df.drop(*_UNTYPED_COLUMN.findall(footer_schema)).schema
            normalized_names = normalize_names(schema.names, reserved=_ADDED_COLUMNS)
        except (AnalysisException, SchemaConflictError) as error:
            raise SchemaConflictError(f"{files[0].file_name}: {error}") from None
        cast_exprs = (_cast_expression(field, nanos_columns) for field in schema)
        month_suffix_len = len("YYYY-MM" + self.feed.file_pattern.rpartition("%s")[2])
        select_exprs = [
            *(
                f"{expr} AS {quoted(name)}"
                for expr, name in zip(cast_exprs, normalized_names)
            ),
            f"date(substring(_metadata.file_name, -{month_suffix_len}, 7)) AS {FILE_MONTH}",
            f"_metadata.row_index AS {POSITION}",
        ]

        def read_files(*file_locations: Location) -> DataFrame:
            reader = self.spark.read.options(
                ignoreCorruptFiles=False, ignoreMissingFiles=False
            )
            paths = (escape_glob(loc.uri) for loc in file_locations)
            return reader.schema(schema).parquet(*paths).selectExpr(*select_exprs)

        over_limit = [
            loc
            for loc in locations
            if row_limit and loc.has_more_parquet_rows_than(row_limit)
        ]
        # Keep this scan even if empty: Spark runs a union of only single-task inputs as one task.
        full_scan_df = read_files(*(loc for loc in locations if loc not in over_limit))
        return [
            full_scan_df,
            *(_read_first_rows(read_files(loc), row_limit) for loc in over_limit),
        ]


def _read_first_rows(file_df: DataFrame, row_limit: int) -> DataFrame:
    """Read a file's first `row_limit` rows in a single task, without opening later row groups.

    Spark reads splits in file order but does not guarantee it, hence the assertion.
    """
    order_check = assert_true(
        col(POSITION) < row_limit, "a file's splits were read out of order"
    )
    return file_df.coalesce(1).limit(row_limit).where(order_check.isNull())


def _cast_expression(field: StructField, nanos_columns: Mapping[str, bool]) -> str:
    """Build the SQL expression that normalizes a column's type.

    Integers are widened to bigint so that most source type changes never affect the table.
    `nanos_columns` maps each nanosecond timestamp column to whether it is timezone-aware. These
    are floored to microseconds and never rounded up, even for timestamps before 1970.
    """
    column = quoted(field.name)
    if field.name not in nanos_columns:
        return (
            f"bigint({column})" if isinstance(field.dataType, IntegralType) else column
        )
    micros_expr = f"({column} DIV 1000 - int({column} % 1000 < 0))"
    if nanos_columns[field.name]:
        return f"timestamp_micros({micros_expr})"
    return f"timestampadd(MICROSECOND, {micros_expr}, TIMESTAMP_NTZ '1970-01-01')"


def _session_with_nanos_as_long(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that can infer schemas containing nanosecond timestamps."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    return session
