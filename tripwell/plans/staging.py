"""Stage a category's source files as batches that are ready to publish.

    scan -> validate -> conform -> reject null keys -> deduplicate -> add lineage -> Parquet

Only a keyed merge shuffles. If the key includes the pickup time, a single range repartition on it
both co-locates each key's rows and produces well-sized files for each pickup month.

Reject and quarantine tables follow the main table's write mode for append and replace. In other
modes they keep only the rows from the latest read of each file, so reruns add no duplicates.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit

from tripwell.errors import NullKeyError, SchemaConflictError
from tripwell.feed import FILE_MONTH, LOAD_NO, PICKUP_MONTH, POSITION, ROW_ID, Category
from tripwell.functions.names import snake_case
from tripwell.functions.times import partition_month
from tripwell.operators.dedup import (
    dedup_by_key,
    has_non_null_key,
    drop_superseded_rows,
)
from tripwell.operators.validation import conform_schema, split_valid
from tripwell.plans.report import Load, TableReport
from tripwell.plans.request import LoadRequest
from tripwell.session import run_concurrently
from tripwell.sinks.base import Change, Destination, Table, WriteId, WriteMode
from tripwell.sources.base import Source, with_source_file
from tripwell.sources.manifest import SourceFile


def reject_table(category: str) -> str:
    return f"{category}_rejected"


def quarantine_table(category: str) -> str:
    return f"{category}_quarantine"


@dataclass(frozen=True)
class StagedCategory:
    """Staged changes to a category's main and side tables, keyed by table name."""

    report: TableReport
    changes: dict[str, Change]

    def publish(self, destination: Destination, dataset: str) -> None:
        for name, change in self.changes.items():
            destination.table(dataset, name).publish(change)


class _Output(NamedTuple):
    rows: DataFrame
    month_column: str = FILE_MONTH
    key: Sequence[str] = ()


def stage_category(
    source: Source,
    destination: Destination,
    request: LoadRequest,
    load: Load,
    category: Category,
    files: Sequence[SourceFile],
    files_skipped: int = 0,
    partially_loaded: bool = False,
) -> StagedCategory:
    """Stage the given files. If there are none, the table is unchanged, even in replace mode.

    If any were `partially_loaded`, an append replaces the files' existing rows to avoid duplicates.
    """
    mode = request.mode_for(category)
    if not files:
        return StagedCategory(
            TableReport(category.name, mode.value, 0, files_skipped), {}
        )
    get_table = partial(destination.table, load.dataset)
    df = source.scan_partitions(files, request.row_limit, request.column_types)
    newer_df = None
    if request.later_file_wins and mode is WriteMode.MERGE:
        newer_df = _read_newer_stored_rows(get_table(category.name), files)
    # Only a merge drops or shuffles rows and so needs an input count. Counting decodes no columns.
    rows_read = df.count() if mode is WriteMode.MERGE else 0
    outputs = _route_outputs(df, rows_read, request, category, newer_df)
    if mode in (WriteMode.REPLACE, WriteMode.RELOAD):
        side_tables = (quarantine_table(category.name), reject_table(category.name))
        stale_tables = [
            name for name in side_tables if get_table(name).schema() is not None
        ]
        outputs = dict.fromkeys(stale_tables, _Output(df.limit(0))) | outputs

    main_mode = (
        WriteMode.RELOAD if partially_loaded and mode is WriteMode.APPEND else mode
    )
    side_mode = WriteMode.RELOAD if mode is WriteMode.MERGE else main_mode
    write_id = WriteId(load.load_id, load.load_no)
    file_months = [file.file_month.isoformat() for file in files]
    output_counts: Counter[str] = Counter()

    def stage(name: str) -> Change:
        output, table = outputs[name], get_table(name)
        write_mode = main_mode if name == category.name else side_mode
        # Observe after the last shuffle so that task retries cannot double-count rows.
        observation = Observation()
        observed_df = output.rows.drop(POSITION).observe(
            observation, F.count("*").alias("rows")
        )
        output_df = with_source_file(observed_df, files).withColumn(
            LOAD_NO, lit(load.load_no)
        )
        table.schema_after(output_df.schema, write_mode)
        sort_by = output.key if write_mode is WriteMode.MERGE else ()
        batch = table.stage(output_df, output.month_column, sort_by)
        output_counts[name] = observation.get["rows"]
        return Change(
            write_mode, batch, write_id, output.key, file_months, not request.row_limit
        )

    staged = run_concurrently(source.spark, stage, outputs)
    changes = dict(zip(outputs, staged))
    rows_read = rows_read or output_counts.total()
    report = TableReport(
        category=category.name,
        write_mode=mode.value,
        files_loaded=len(files),
        files_skipped=files_skipped,
        rows_read=rows_read,
        rows_quarantined=output_counts[quarantine_table(category.name)],
        rows_rejected=output_counts[reject_table(category.name)],
        rows_superseded=rows_read - output_counts.total(),
        rows_written=output_counts[category.name],
    )
    return StagedCategory(report, changes)


def _read_newer_stored_rows(
    table: Table, files: Sequence[SourceFile]
) -> DataFrame | None:
    """Read the existing rows whose file month is later than the earliest incoming file's."""
    min_month = min(file.file_month for file in files)
    return (
        None
        if table.schema() is None
        else table.read().where(col(FILE_MONTH) > min_month)
    )


def _route_outputs(
    df: DataFrame,
    row_count: int,
    request: LoadRequest,
    category: Category,
    newer_df: DataFrame | None,
) -> dict[str, _Output]:
    """Route rows to their target tables. Side tables come first, so they are published first."""
    mode = request.mode_for(category)
    outputs = {}
    if model := request.validate.get(category.name):
        df, invalid_df = split_valid(df, model)
        outputs[quarantine_table(category.name)] = _Output(
            invalid_df.hint("rebalance", FILE_MONTH)
        )
    if model := request.conform.get(category.name):
        lineage_columns = [
            name for name in (ROW_ID, FILE_MONTH, POSITION) if name in df.columns
        ]
        df = conform_schema(df, model.respelled(snake_case), keep=lineage_columns)

    if mode is WriteMode.MERGE:
        if missing := [name for name in category.key if name not in df.columns]:
            raise SchemaConflictError(
                f"the {category.name} files lack the key columns {missing}"
            )
        has_key = has_non_null_key(category.key)
        if request.refuse_null_keys:
            _require_non_null_keys(df, category)
        else:
            rejected_df = df.where(~has_key).hint("rebalance", FILE_MONTH)
            outputs[reject_table(category.name)] = _Output(rejected_df)
        df = df.where(has_key)

    month_column = FILE_MONTH
    if category.keyed_by_pickup and category.pickup in df.columns:
        df = df.withColumn(PICKUP_MONTH, partition_month(df, category.pickup))
    if mode is WriteMode.MERGE:
        month_column = PICKUP_MONTH if category.keyed_by_pickup else FILE_MONTH
        df = _dedup_for_merge(df, row_count, category.key, month_column, newer_df)
    return outputs | {category.name: _Output(df, month_column, category.key)}


def _dedup_for_merge(
    df: DataFrame,
    row_count: int,
    key: Sequence[str],
    month_column: str,
    newer_df: DataFrame | None,
) -> DataFrame:
    """Deduplicate rows for a merge, partitioning them so that each task writes to few months."""
    order_by = (FILE_MONTH, POSITION)
    if month_column == PICKUP_MONTH and newer_df is None:
        return dedup_by_key(df, key, order_by, PICKUP_MONTH, row_count)
    df = dedup_by_key(df, key, order_by)
    if newer_df is not None:
        df = drop_superseded_rows(df, newer_df, key, FILE_MONTH)
    return df.hint("rebalance", month_column)


def _require_non_null_keys(df: DataFrame, category: Category) -> None:
    """Raise `NullKeyError` if any row has a null key. Reads only the key columns."""
    null_count_exprs = (count_if(isnull(name)) for name in category.key)
    row_count, null_key_count, *null_counts = df.agg(
        F.count("*"), count_if(~has_non_null_key(category.key)), *null_count_exprs
    ).first()
    if null_key_count:
        null_columns = [name for name, count in zip(category.key, null_counts) if count]
        raise NullKeyError(category.name, null_columns, null_key_count, row_count)
