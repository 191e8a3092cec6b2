"""Helpers for inspecting results and query plans, plus a minimal feed for ingestion tests."""

import re
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tripwell import Category, Feed, FolderSource

TINY_FEED = Feed(
    "tiny",
    (
        Category("keyed", key=("k",)),
        Category("keyless"),
        Category("timed", key=("k", "at"), pickup="at"),
    ),
    file_pattern="%s.%s.parquet",
)


class FeedFileWriter:
    """Writes monthly Parquet files for `TINY_FEED` to a folder."""

    def __init__(self, spark, folder: Path):
        folder.mkdir(exist_ok=True)
        self.folder = folder
        self.source = FolderSource(spark, str(folder), TINY_FEED)

    def put(self, category: str, month: str, **columns) -> Path:
        path = self.folder / (TINY_FEED.file_pattern % (category, month))
        pq.write_table(pa.table(columns), path, row_group_size=1000)
        return path


def corrupt_column_chunks(path: Path, column: str, first_row_group: int = 0) -> None:
    """Overwrite a column's Parquet pages with invalid bytes so that decoding fails."""
    metadata = pq.read_metadata(path)
    content = bytearray(path.read_bytes())
    for row_group in map(
        metadata.row_group, range(first_row_group, metadata.num_row_groups)
    ):
        chunk = row_group.column(metadata.schema.names.index(column))
        start = chunk.dictionary_page_offset or chunk.data_page_offset
        content[start : start + chunk.total_compressed_size] = (
            b"\xff" * chunk.total_compressed_size
        )
    path.write_bytes(content)
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def row_order(row: tuple) -> tuple:
    """Return a sort key with non-floats first, so float rounding errors do not change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    rows = (frame.select(*columns) if columns else frame).collect()
    return sorted(map(tuple, rows), key=row_order)


@contextmanager
def settings(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def plan_of(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    """Count shuffles on the plan's main branch, excluding broadcast subtrees listed after it."""
    return len(re.findall(r"\bExchange\b", plan.partition("BroadcastExchange")[0]))
