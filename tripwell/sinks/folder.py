"""Tables stored as plain Parquet under `root/<dataset>/<table>`, readable without a catalog.

    _data/write_batch=<id>/<month column>=<month>/*.parquet    immutable staged data
    _versions/<n>.json                                         manifest of the table's partitions

Parquet has no transactions, so a write is committed by adding the next version file. The highest
version is the current one. This module never deletes data, which keeps concurrent readers safe.
"""

from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    shiftright,
    when,
)
from pyspark.sql.types import StructType

from tripwell.errors import ConcurrentWriteError, TableNotFoundError
from tripwell.feed import FILE_MONTH
from tripwell.functions.names import quoted
from tripwell.functions.times import in_months
from tripwell.operators.dedup import flag_keys
from tripwell.operators.joins import MAX_BROADCAST_BYTES, estimate_row_bytes
from tripwell.operators.schemas import union_partitions, unify_schemas
from tripwell.session import run_concurrently, create_small_dataframe
from tripwell.sinks.base import (
    BATCH,
    DATA_FOLDER,
    FILE_ID,
    FILE_ROW,
    FOLDER_MONTH,
    NO_MONTH,
    Batch,
    Change,
    Destination,
    Table,
    WriteId,
    WriteMode,
)
from tripwell.storage import Location

_OUTGOING = "_outgoing"
_ROW_LOCATION_COLUMNS = {
    BATCH: "string",
    FOLDER_MONTH: "date",
    FILE_ID: "long",
    FILE_ROW: "long",
}
# A deletion mask covers 64 consecutive rows of a file, with a bit set for each deleted row.
_MASK_COLUMNS = ("_mask_file", "_mask_no", "_mask_bits")
# Identifies a partition by batch ID and month.
_PartitionId = tuple[str, str]
# A month that retains more rows than this is rewritten in its own job, which avoids a sort.
_LARGE_MONTH_ROWS = 250_000


class _PartitionDeletes(NamedTuple):
    """Statistics for a partition that a merge or reload deletes rows from."""

    mask_bytes: int
    rows_kept: int


class _RewriteJob(NamedTuple):
    """Partitions rewritten by a single job. If `month` is set, they all belong to that month."""

    folders: set[_PartitionId]
    mask_bytes: int
    month: str | None


@dataclass(frozen=True)
class Version:
    """A published snapshot of the table.

    `file_months` lists fully loaded source files and `partial_months` those that a limit may have
    truncated. `writes` holds the last sequence number applied for each writer. After a compaction
    or rollback, `same_rows_as` refers to the earlier version with identical rows.
    """

    number: int = 0
    columns: str | None = None
    batches: Sequence[Batch] = ()
    file_months: Sequence[str] = ()
    partial_months: Sequence[str] = ()
    writes: dict[str, int] = field(default_factory=dict)
    same_rows_as: int | None = None

    @cached_property
    def schema(self) -> StructType | None:
        return self.columns and StructType.fromDDL(self.columns)

    @property
    def files(self) -> dict[str, bool]:
        return dict.fromkeys(self.partial_months, False) | dict.fromkeys(
            self.file_months, True
        )

    @property
    def origin(self) -> int:
        """The number of the version that originally produced this version's rows."""
        return self.number if self.same_rows_as is None else self.same_rows_as

    def folders_per_month(self, month_column: str) -> Counter[str]:
        matching_batches = (
            batch for batch in self.batches if batch.month_column == month_column
        )
        return Counter(month for batch in matching_batches for month in batch.months)

    def includes(self, write_id: WriteId | None) -> bool:
        return (
            write_id is not None
            and self.writes.get(write_id.writer, -1) >= write_id.sequence
        )


def group_batches_for_scan(batches: Sequence[Batch]) -> list[list[Batch]]:
    """Group batches by schema and month column, so that each group can be read in one scan."""
    groups: dict[tuple[str, str], list[Batch]] = {}
    for batch in batches:
        groups.setdefault((batch.columns, batch.month_column), []).append(batch)
    return list(groups.values())


def _split_batches_by_months(
    batches: Sequence[Batch], month_column: str, months: Collection[str]
) -> tuple[list[Batch], list[Batch]]:
    """Split batches into partitions that may contain rows for `months` and those that cannot."""
    candidates, pruned = [], []
    for batch in batches:
        if batch.month_column != month_column:
            candidates.append(batch)
            continue
        candidates.append(
            replace(batch, months=[m for m in batch.months if m in months])
        )
        pruned.append(
            replace(batch, months=[m for m in batch.months if m not in months])
        )
    return [batch for batch in candidates if batch.months], pruned


class FolderTable(Table):
    """A versioned Parquet table. Staged batches are published in place, without being copied."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self._latest_seen = 0

    def version(self, number: int | None = None) -> Version:
        """Load the given version, or the latest by default. Version 0 precedes the first write."""
        number = self._latest_number() if number is None else number
        if number == 0:
            return Version()
        manifest = self._version_file(number).read_json()
        return Version(
            **(
                manifest
                | {"batches": [Batch(**batch) for batch in manifest["batches"]]}
            )
        )

    def schema(self) -> StructType | None:
        return self.version().schema

    def schema_after(self, incoming: StructType, mode: WriteMode) -> StructType:
        if mode is WriteMode.REPLACE:
            return unify_schemas([incoming])
        return super().schema_after(incoming, mode)

    def read(self) -> DataFrame:
        return self.read_version(self.version())

    def read_version(self, version: Version) -> DataFrame:
        """Read the table as of `version`. Later writes do not affect the result."""
        if version.schema is None:
            raise TableNotFoundError(f"nothing has been published to {self.folder}")
        return self._rows(version.batches, version.schema)

    def loaded_files(self) -> dict[str, bool]:
        return self.version().files

    def has_applied(self, write_id: WriteId | None) -> bool:
        return self.version().includes(write_id)

    def publish(self, change: Change, replaced_keys: DataFrame | None = None) -> None:
        current = self.version()
        if current.includes(change.write_id):
            return
        schema = self.schema_after(change.batch.schema, change.mode)
        batches = [
            *self._surviving(current.batches, schema, change, replaced_keys),
            change.batch,
        ]
        files = {} if change.mode is WriteMode.REPLACE else current.files
        files |= {
            month: change.whole_files or files.get(month)
            for month in change.file_months
        }
        next_version = Version(
            number=current.number + 1,
            columns=schema.toDDL(),
            batches=batches,
            file_months=sorted(
                month for month, is_complete in files.items() if is_complete
            ),
            partial_months=sorted(
                month for month, is_complete in files.items() if not is_complete
            ),
            writes=current.writes | dict([change.write_id] if change.write_id else []),
        )
        self._commit(next_version)

    def compact(self, month_column: str, sort_by: Sequence[str] = ()) -> None:
        """Compact each month that spans several batches into one partition. Rows are unchanged."""
        current = self.version()
        fragmented = {
            month
            for month, n in current.folders_per_month(month_column).items()
            if n > 1
        }
        affected, unaffected = _split_batches_by_months(
            current.batches, month_column, fragmented
        )
        if affected:
            df = self._rows(affected, current.schema).hint("rebalance", month_column)
            batches = [*unaffected, self.stage(df, month_column, sort_by)]
            compacted = replace(current, batches=batches, same_rows_as=current.origin)
            self._commit(replace(compacted, number=current.number + 1))

    def version_before(self, write_id: WriteId) -> Version | None:
        """Return the version to restore to roll back a write, or None if there is nothing to undo.

        Raises if the rows have changed since that write, because a rollback would lose the change.
        """
        current = previous = self.version()
        while previous.includes(write_id):
            previous = self.version(previous.number - 1)
        if current.origin == previous.origin:
            return None
        if current.origin != previous.number + 1:
            raise ConcurrentWriteError(f"{self.folder} has been written to since")
        return previous

    def restore(self, version: Version) -> None:
        """Republish an earlier version without copying data. Version 0 empties the table."""
        current = self.version()
        restored = replace(
            version,
            number=current.number + 1,
            columns=version.columns or current.columns,
            writes=current.writes,
            same_rows_as=version.origin,
        )
        self._commit(restored)

    def unused_folders(self) -> list[str]:
        """List partition folders that the current version does not reference, for a retention job.

        They are safe to delete once no load is running or interrupted and older readers are done.
        After they are deleted, earlier loads can no longer be rolled back.
        """
        batches = self.version().batches
        referenced_paths = {
            batch.month_folder(month) for batch in batches for month in batch.months
        }
        stored_paths = (
            f"{DATA_FOLDER}/{batch}/{month}"
            for batch in (self.folder / DATA_FOLDER).names()
            for month in (self.folder / DATA_FOLDER / batch).names()
        )
        return [
            f"{self.folder}/{path}"
            for path in stored_paths
            if path not in referenced_paths
        ]

    def _latest_number(self) -> int:
        """Return the latest version number. Lists versions only once, as streams can add many."""
        if not self._latest_seen:
            names = (self.folder / "_versions").names()
            self._latest_seen = int(names[-1].removesuffix(".json")) if names else 0
        while self._version_file(self._latest_seen + 1).exists():
            self._latest_seen += 1
        return self._latest_seen

    def _commit(self, version: Version) -> None:
        manifest = replace(
            version, batches=[batch for batch in version.batches if batch.months]
        )
        try:
            self._version_file(version.number).create_json(asdict(manifest))
        except FileExistsError:
            raise ConcurrentWriteError(
                f"{self.folder} changed while it was being written"
            ) from None

    def _version_file(self, number: int) -> Location:
        return self.folder / "_versions" / f"{number:010d}.json"

    def _rows(self, batches: Sequence[Batch], schema: StructType) -> DataFrame:
        """Read batches with the types they were written with, then widen them to `schema`."""
        if not batches:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        with_location = FOLDER_MONTH in schema.names
        scans = [
            self.scan(*group, with_folder=with_location)
            for group in group_batches_for_scan(batches)
        ]
        return union_partitions(scans, schema)

    def _surviving(
        self,
        existing: Sequence[Batch],
        schema: StructType,
        change: Change,
        replaced_keys: DataFrame | None,
    ) -> list[Batch]:
        """Return batches holding the existing rows that remain after applying `change`.

        Most partitions are pruned by month. For the others, only the filter or key columns are read
        at first: a partition with no deletes is kept as is, and a fully deleted one is omitted.
        The rest are rewritten without the deleted rows, which bitmasks identify by position.
        """
        incoming = change.batch
        if change.mode is WriteMode.REPLACE:
            return []
        if change.mode is WriteMode.RELOAD:
            affected, unaffected = _split_batches_by_months(
                existing, FILE_MONTH, change.file_months
            )
            affected = [batch for batch in affected if batch.month_column != FILE_MONTH]
        elif change.mode is WriteMode.APPEND or not incoming.months:
            affected, unaffected = [], list(existing)
        elif change.key_fixes_month:
            affected, unaffected = _split_batches_by_months(
                existing, incoming.month_column, incoming.months
            )
        else:
            affected, unaffected = existing, []
        if not affected:
            return unaffected

        if change.mode is WriteMode.RELOAD:
            existing_df = self._located(affected, schema)
            flagged_df = existing_df.withColumn(
                _OUTGOING, in_months(FILE_MONTH, change.file_months)
            )
        else:
            flagged_df = self._flag_replaced(affected, schema, change, replaced_keys)
        masks_df = _build_deletion_masks(flagged_df).persist()

        def rewrite_partitions(job: _RewriteJob) -> Batch:
            job_batches = [
                subset
                for batch in affected
                if (subset := batch.within(job.folders)).months
            ]
            job_masks_df = _filter_masks_by_batches(masks_df, job_batches)
            job_masks_df = (
                broadcast(job_masks_df)
                if job.mask_bytes <= MAX_BROADCAST_BYTES
                else job_masks_df
            )
            retained_df = _apply_deletion_masks(
                self._located(job_batches, schema), job_masks_df
            )
            if job.month and job.mask_bytes <= MAX_BROADCAST_BYTES:
                return self.stage_month(retained_df, incoming.month_column, job.month)
            if any(
                subset.month_column != incoming.month_column for subset in job_batches
            ):
                retained_df = retained_df.hint("rebalance", incoming.month_column)
            return self.stage(retained_df, incoming.month_column, change.key)

        try:
            deletes = _collect_partition_deletes(masks_df)
            aligned_batch_ids = {
                b.batch_id for b in affected if b.month_column == incoming.month_column
            }
            rewritten = run_concurrently(
                self.spark,
                rewrite_partitions,
                _plan_rewrite_jobs(deletes, aligned_batch_ids),
            )
        finally:
            masks_df.unpersist()
        return [
            *unaffected,
            *(batch.without(deletes) for batch in affected),
            *rewritten,
        ]

    def _flag_replaced(
        self,
        affected: Sequence[Batch],
        schema: StructType,
        change: Change,
        replaced_keys: DataFrame | None,
    ) -> DataFrame:
        """Return each existing row's location and a flag for whether the merge replaces it.

        A few late-arriving rows affect a whole month. The keys of such months are broadcast, so
        that only the existing keys of months with many incoming rows may need a shuffle.
        """
        incoming, key_columns = change.batch, change.key

        def flag_matches(batches: Sequence[Batch], keys_df: DataFrame) -> DataFrame:
            existing_df = self._located(batches, schema).select(
                *_ROW_LOCATION_COLUMNS, *key_columns
            )
            return flag_keys(existing_df, keys_df, key_columns, _OUTGOING)

        keys_df = self.scan(incoming) if replaced_keys is None else replaced_keys
        if replaced_keys is not None or not change.key_fixes_month:
            return flag_matches(affected, keys_df)
        broadcast_months = _select_broadcast_months(
            keys_df, incoming.month_column, key_columns
        ) & set(incoming.months)
        shuffle_batches, broadcast_batches = _split_batches_by_months(
            affected, incoming.month_column, set(incoming.months) - broadcast_months
        )
        flagged_dfs = (
            [flag_matches(shuffle_batches, keys_df)] if shuffle_batches else []
        )
        if broadcast_batches := [batch for batch in broadcast_batches if batch.months]:
            broadcast_keys_df = self.scan(
                replace(incoming, months=sorted(broadcast_months))
            )
            flagged_dfs.append(
                flag_matches(broadcast_batches, broadcast(broadcast_keys_df))
            )
        return reduce(DataFrame.union, flagged_dfs)

    def _located(self, batches: Sequence[Batch], schema: StructType) -> DataFrame:
        schema_with_location = StructType(list(schema))
        for name, data_type in _ROW_LOCATION_COLUMNS.items():
            schema_with_location.add(name, data_type)
        return self._rows(batches, schema_with_location)


def _single_row_mask() -> tuple[Column, Column, Column]:
    """Return the file ID, mask index and bit that identify a single row."""
    return (
        col(FILE_ID),
        shiftright(FILE_ROW, 6),
        expr(f"shiftleft(1L, int({FILE_ROW} & 63))"),
    )


def _build_deletion_masks(flagged_df: DataFrame) -> DataFrame:
    """Build each partition's deletion masks, plus a null-mask row that counts its retained rows."""
    file_id, mask_index, bit = (
        when(col(_OUTGOING), column) for column in _single_row_mask()
    )
    masks_df = flagged_df.groupBy(BATCH, FOLDER_MONTH, file_id, mask_index).agg(
        bit_or(bit), F.count("*")
    )
    return masks_df.toDF(BATCH, FOLDER_MONTH, *_MASK_COLUMNS, "_rows")


def _month_partition_value(column: str) -> Column:
    """Format a month column as the value used in its partition folder name."""
    return coalesce(col(quoted(column)).cast("string"), lit(NO_MONTH))


def _select_broadcast_months(
    df: DataFrame, month_column: str, key_columns: Sequence[str]
) -> set[str]:
    """Select the smallest months whose combined keys fit within the broadcast limit."""
    key_bytes = F.sum(estimate_row_bytes(df.select(*key_columns)))
    bytes_by_month = dict(
        df.groupBy(_month_partition_value(month_column)).agg(key_bytes).collect()
    )
    months = sorted(bytes_by_month, key=bytes_by_month.get)
    cumulative_bytes = accumulate(map(bytes_by_month.get, months))
    return {
        month
        for month, total in zip(months, cumulative_bytes)
        if total <= MAX_BROADCAST_BYTES
    }


def _filter_masks_by_batches(
    masks_df: DataFrame, batches: Sequence[Batch]
) -> DataFrame:
    month = _month_partition_value(FOLDER_MONTH)
    partitions = [f"{batch.batch_id}/{m}" for batch in batches for m in batch.months]
    return masks_df.where(concat_ws("/", BATCH, month).isin(partitions)).select(
        *_MASK_COLUMNS
    )


def _apply_deletion_masks(df: DataFrame, masks_df: DataFrame) -> DataFrame:
    (row_file, row_mask_index, row_bit), (mask_file, mask_index, mask_bits) = (
        _single_row_mask(),
        map(col, _MASK_COLUMNS),
    )
    is_deleted = (
        (row_file == mask_file)
        & (row_mask_index == mask_index)
        & (row_bit.bitwiseAND(mask_bits) != 0)
    )
    return df.join(masks_df, is_deleted, "left_anti").drop(*_ROW_LOCATION_COLUMNS)


def _collect_partition_deletes(
    masks_df: DataFrame,
) -> dict[_PartitionId, _PartitionDeletes]:
    """Collect the mask size and retained row count of each partition that has deletes."""
    is_mask = col("_mask_bits").isNotNull()
    mask_bytes = F.sum(
        when(is_mask, estimate_row_bytes(masks_df.select(*_MASK_COLUMNS)))
    )
    rows_kept = F.sum(when(is_mask, 0).otherwise(col("_rows")))
    stats = (
        masks_df.groupBy(BATCH, _month_partition_value(FOLDER_MONTH))
        .agg(mask_bytes, rows_kept)
        .collect()
    )
    return {
        (batch_id, month): _PartitionDeletes(size, count)
        for batch_id, month, size, count in stats
        if size
    }


def _plan_rewrite_jobs(
    deletes: Mapping[_PartitionId, _PartitionDeletes],
    aligned_batch_ids: Collection[str],
) -> Iterator[_RewriteJob]:
    """Plan the jobs that rewrite partially deleted partitions.

    Small months share jobs. So do batches that are not in `aligned_batch_ids`, which lists those
    already partitioned by the target month column.
    """
    partial_deletes = {
        partition: stats for partition, stats in deletes.items() if stats.rows_kept
    }
    retained_counts: Counter[str] = Counter()
    for (batch_id, month), stats in partial_deletes.items():
        if batch_id in aligned_batch_ids:
            retained_counts[month] += stats.rows_kept
    sizes_by_month: dict[str | None, dict[_PartitionId, int]] = {}
    for (batch_id, month), stats in partial_deletes.items():
        needs_own_job = (
            batch_id in aligned_batch_ids and retained_counts[month] > _LARGE_MONTH_ROWS
        )
        sizes_by_month.setdefault(month if needs_own_job else None, {})[
            batch_id, month
        ] = stats.mask_bytes
    for month, mask_sizes in sizes_by_month.items():
        yield from (
            _RewriteJob(partitions, size, month)
            for partitions, size in _group_for_broadcast(mask_sizes)
        )


def _group_for_broadcast(
    mask_sizes: Mapping[_PartitionId, int],
) -> Iterator[tuple[set[_PartitionId], int]]:
    """Yield partition groups and their sizes. Only a group of one can exceed the broadcast limit."""
    group, total_bytes = set(), 0
    for partition in sorted(mask_sizes, key=mask_sizes.get):
        if group and total_bytes + mask_sizes[partition] > MAX_BROADCAST_BYTES:
            yield group, total_bytes
            group, total_bytes = set(), 0
        group.add(partition)
        total_bytes += mask_sizes[partition]
    if group:
        yield group, total_bytes


class FolderDestination(Destination):
    """Parquet tables on a file system or object store."""

    def table(self, dataset: str, name: str) -> FolderTable:
        return FolderTable(self.table_folder(dataset, name))

    def table_names(self, dataset: str) -> list[str]:
        """List the dataset's published tables, including auxiliary ones, directly from storage."""
        folder = self.dataset_folder(dataset)
        return [
            name for name in folder.names() if (folder / name / "_versions").names()
        ]
