"""Load reports with per-table file and row counts."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from tripwell.session import create_small_dataframe

_REPORT_COLUMNS = (
    "pipeline string, dataset string, load_no int, load_id string, category string, "
    "write_mode string, files_loaded bigint, files_skipped bigint, rows_read bigint, "
    "rows_quarantined bigint, rows_rejected bigint, rows_superseded bigint, rows_written bigint"
)


@dataclass(frozen=True)
class Load:
    """A pipeline run. `load_no` is a 1-based sequence per dataset; `load_id` is globally unique."""

    pipeline: str
    dataset: str
    load_no: int
    load_id: str


@dataclass(frozen=True)
class TableReport:
    """Table metrics. Each row read is quarantined, rejected (null key), superseded or written."""

    category: str
    write_mode: str
    files_loaded: int = 0
    files_skipped: int = 0
    rows_read: int = 0
    rows_quarantined: int = 0
    rows_rejected: int = 0
    rows_superseded: int = 0
    rows_written: int = 0


@dataclass(frozen=True)
class LoadReport:
    load: Load
    tables: Sequence[TableReport]


def report_frame(spark: SparkSession, reports: Sequence[LoadReport]) -> DataFrame:
    """Convert reports to a DataFrame with one row per load and table."""
    rows = (
        astuple(report.load) + astuple(table)
        for report in reports
        for table in report.tables
    )
    return create_small_dataframe(spark, rows, _REPORT_COLUMNS)
