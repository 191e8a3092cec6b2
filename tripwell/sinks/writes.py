"""Write any DataFrame to a table in one call, partitioned by the date column `month_column`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripwell.feed import FILE_MONTH
from tripwell.sinks.base import Change, Table, WriteId, WriteMode


def write_append(
    df: DataFrame,
    table: Table,
    month_column: str = FILE_MONTH,
    write_id: WriteId | None = None,
) -> None:
    """Append `df` to the table, adding new columns and widening numeric types as needed."""
    if not table.has_applied(write_id):
        table.publish(Change(WriteMode.APPEND, table.stage(df, month_column), write_id))


def write_replace(df: DataFrame, table: Table, month_column: str = FILE_MONTH) -> None:
    """Overwrite the table with `df`. Existing rows stay readable until the write completes."""
    table.publish(Change(WriteMode.REPLACE, table.stage(df, month_column)))


def write_merge(
    df: DataFrame,
    table: Table,
    key_columns: Sequence[str],
    month_column: str = FILE_MONTH,
    write_id: WriteId | None = None,
    replaced_keys: DataFrame | None = None,
) -> None:
    """Upsert `df` into the table. `df` must be unique on `key_columns`.

    A `month_column` other than the file month must be derived from the key. The merge then scans
    only the month partitions present in `df`; otherwise it scans the keys of the whole table.
    """
    if not table.has_applied(write_id):
        batch = table.stage(
            df.hint("rebalance", month_column), month_column, key_columns
        )
        table.publish(
            Change(WriteMode.MERGE, batch, write_id, key_columns), replaced_keys
        )
