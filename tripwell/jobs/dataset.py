"""Create an empty target dataset for a job, load data into it and read its tables."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripwell.errors import TableNotFoundError
from tripwell.feed import (
    FILE_MONTH,
    FILENAME,
    LOAD_NO,
    PICKUP_MONTH,
    TAXI_FEED,
    Category,
)
from tripwell.operators.schemas import to_ddl
from tripwell.operators.validation import VIOLATIONS, find_column
from tripwell.plans.ingest import AfterTableCallback, ingest
from tripwell.plans.report import LoadReport
from tripwell.plans.request import Instant, LoadRequest
from tripwell.session import create_small_dataframe, new_work_folder
from tripwell.sinks.base import Destination, Table
from tripwell.sinks.catalog import CatalogDestination
from tripwell.sources.archive import Archive, ArchiveSource, EditionSource
from tripwell.sources.base import Source

# Default backfill date range.
FIRST_MONTH = "2023-01"
LAST_MONTH = "2025-06"

_COLUMN_TYPES = {
    "row_id": "bigint",
    FILE_MONTH: "date",
    PICKUP_MONTH: "date",
    FILENAME: "string",
    LOAD_NO: "int",
    VIOLATIONS: "string",
    "request_id": "bigint",
    "requested_at": "timestamp_ntz",
} | {
    name: dtype
    for category in TAXI_FEED.categories
    for name, dtype in category.table_columns.items()
}


class JobDataset:
    """A uniquely named dataset, by default loaded from the archive and stored in the catalog."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        destination: Callable[[SparkSession, str], Destination] = CatalogDestination,
    ):
        self.spark = spark
        self.archive = Archive(spark, data_dir)
        self.folder = new_work_folder(spark)
        self.destination = destination(spark, self.folder.uri)
        self.name = f"trips_{uuid.uuid4().hex[:12]}"
        self.checkpoint = (self.folder / "checkpoint").uri

    def load(
        self,
        categories: Sequence[Category],
        start: Instant = FIRST_MONTH,
        end: Instant | None = LAST_MONTH,
        *,
        source: Source | str | None = None,
        now: Instant | None = None,
        after_table: AfterTableCallback | None = None,
        **options,
    ) -> LoadReport:
        """Run one load. `options` are passed to `LoadRequest`."""
        category_names = [category.name for category in categories]
        request = LoadRequest(start, end, category_names, dataset=self.name, **options)
        source = source or ArchiveSource(self.archive)
        return ingest(
            source, self.destination, request, now=now, after_table=after_table
        )

    def load_served(self, categories: Sequence[Category], **options) -> LoadReport:
        """Load all files available from the publisher for the categories, regardless of month."""
        return self.load(categories, *self.served_period(), **options)

    def served_period(self) -> tuple[date, date]:
        """Return the first and last month with an available file, or today for both if none."""
        months = [month for _, month in self.archive.served_files().collect()] or [
            date.today()
        ]
        return min(months), max(months)

    def load_edition(
        self, category: Category, table_name: str, **options
    ) -> LoadReport:
        """Load all files in a raw archive table, whether or not the publisher serves them."""
        source = EditionSource(self.archive, category, table_name)
        months = source.months or [FIRST_MONTH]
        return self.load([category], months[0], months[-1], source=source, **options)

    def table(self, name: str) -> Table:
        return self.destination.table(self.name, name)

    def read(self, name: str, **options) -> DataFrame:
        """Read a published table, or return an empty DataFrame if no files were loaded into it."""
        try:
            return self.table(name).read(**options)
        except TableNotFoundError:
            return create_small_dataframe(self.spark, [], to_ddl(_COLUMN_TYPES))

    def rows(self, categories: Sequence[Category], *columns: str) -> DataFrame:
        """Union the given columns across category tables, filling missing columns with null.

        Also supports the derived columns `category`, `pickup_at`, `dropoff_at`,
        `pickup_zone` and `file_name` (the base name of `filename`).
        """
        return reduce(
            DataFrame.union,
            (self._project(category, columns) for category in categories),
        )

    def _project(self, category: Category, columns: Sequence[str]) -> DataFrame:
        df = self.read(category.name)
        aliases: Mapping[str, str] = {
            "pickup_at": category.pickup,
            "dropoff_at": category.dropoff,
            "pickup_zone": "pu_location_id",
        }
        derived_exprs = {
            "category": f"'{category.name}'",
            "file_name": f"substring_index({FILENAME}, '/', -1)",
        }

        def build_cast_expr(name: str) -> str:
            column = find_column(df.schema, name)
            return f"CAST({column.name if column else 'NULL'} AS {_COLUMN_TYPES[name]})"

        exprs = (
            derived_exprs.get(name) or build_cast_expr(aliases.get(name, name))
            for name in columns
        )
        return df.selectExpr(
            *(f"{expr} AS {name}" for expr, name in zip(exprs, columns))
        )
