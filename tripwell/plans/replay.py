"""Compute a table's final state from a log of load requests without running them sequentially.

Requests before the last replace are ignored. After it, the last merge for a key replaces all of
that key's rows with a single row, and each later append adds a copy of every row it reads. The
cost therefore scales with the number of retained rows, not the length of the log.

Row limits are converted to file positions and applied as filters. Keyed rows are shuffled once,
before being expanded per read; rows without a key are not shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    first,
    lead,
    lit,
    nullifzero,
    row_number,
    struct,
    try_multiply,
    when,
)

from tripwell.feed import FILE_MONTH, FILENAME, PICKUP_MONTH, POSITION, Category
from tripwell.functions.times import month_index, partition_month
from tripwell.operators.dedup import (
    find_hot_keys,
    has_non_null_key,
    repartition_by_key_range,
    semi_join_null_safe,
)
from tripwell.operators.joins import broadcast_if_small
from tripwell.operators.ranking import values_at_ranks
from tripwell.session import (
    materialize,
    materialize_with_aggregates,
    create_small_dataframe,
)
from tripwell.sinks.base import Change, Table, WriteMode
from tripwell.sources.base import Source, with_source_file
from tripwell.sources.manifest import SourceFile, month_count

_NO_LIMIT = 2**63 - 1


def replay_requests(
    requests_df: DataFrame, source: Source, files: Sequence[SourceFile], table: Table
) -> None:
    """Overwrite `table` with the result of replaying the requests against an empty table.

    `requests_df` holds the valid rows from `review_requests`, applied in order of `requested_at`,
    then `request_id`. `files` are the available files of one category. Each output row records its
    source file and the request that wrote it. If no request reads a file, the table is unchanged.
    """
    category = source.feed.category(files[0].category)
    fully_read_month = when(col("_limit") == _NO_LIMIT, col(FILE_MONTH))
    reads_df, months, fully_read_months = materialize_with_aggregates(
        _get_effective_reads(requests_df, category, files),
        collect_set(FILE_MONTH),
        collect_set(fully_read_month),
    )
    if not months:
        return
    files = [file for file in files if file.file_month in months]
    source_df = source.scan_partitions(files)
    reads_df = _with_last_positions(reads_df, source_df)
    df, month_column = source_df, None
    if category.keyed_by_pickup:
        month_column = PICKUP_MONTH
        df = df.withColumn(month_column, partition_month(df, category.pickup))
    if category.key:
        df = _apply_merges(df, source_df.count(), reads_df, category.key, month_column)
    else:
        df = _expand_rows_per_read(df, reads_df)

    columns = filter(None, [*source_df.columns, "_request.*", FILENAME, month_column])
    output_df = with_source_file(df, files).select(*columns).drop(POSITION)
    batch = table.stage(output_df, month_column or FILE_MONTH, category.key)
    file_months = [file.file_month.isoformat() for file in files]
    fully_loaded = len(fully_read_months) == len(months)
    table.publish(
        Change(WriteMode.REPLACE, batch, None, category.key, file_months, fully_loaded)
    )


def _get_effective_reads(
    requests_df: DataFrame, category: Category, files: Sequence[SourceFile]
) -> DataFrame:
    """Return one row per (file, `_request`) read, starting at the last replace to read a file."""
    file_rows = ((category.name, file.file_month) for file in files)
    months_df = create_small_dataframe(
        requests_df.sparkSession, file_rows, f"category string, {FILE_MONTH} date"
    )
    offset = month_index(FILE_MONTH) - month_index("start_at")
    limit = coalesce(
        nullifzero(try_multiply("max_items", "chunk_size")), lit(_NO_LIMIT)
    )
    request = struct("requested_at", "request_id").alias("_request")
    reads_df = (
        requests_df.withColumn("category", explode("categories"))
        .join(broadcast(months_df), "category")
        .where((offset >= 0) & (offset < month_count(col("start_at"), col("end_at"))))
        .select(FILE_MONTH, "write_mode", request, limit.alias("_limit"))
    )
    last_replace = (
        reads_df.where("write_mode = 'replace'").select(F.max("_request")).scalar()
    )
    return reads_df.where(_is_true_or_null(col("_request") >= last_replace))


def _with_last_positions(reads_df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Replace `_limit` with `_last`, the last file position included in each read."""
    limited_df = reads_df.where(col("_limit") < _NO_LIMIT)
    if limited_df.isEmpty():
        return reads_df.withColumnRenamed("_limit", "_last")
    end_positions_df = values_at_ranks(
        source_df, [FILE_MONTH], POSITION, limited_df, "_limit"
    )
    last_position = coalesce(POSITION, lit(_NO_LIMIT)).alias("_last")
    joined_df = reads_df.join(end_positions_df, [FILE_MONTH, "_limit"], "left")
    return materialize(
        joined_df.select(FILE_MONTH, "write_mode", "_request", last_position)
    )


def _expand_rows_per_read(df: DataFrame, reads_df: DataFrame) -> DataFrame:
    """Emit each row once for every read that includes its file position."""
    in_range = col(POSITION) <= col("_last")
    return (
        df.join(broadcast_if_small(reads_df), FILE_MONTH).where(in_range).drop("_last")
    )


def _apply_merges(
    df: DataFrame,
    row_count: int,
    reads_df: DataFrame,
    key: Sequence[str],
    month_column: str | None,
) -> DataFrame:
    """Return the row upserted by each key's last merge, plus appends that no merge supersedes."""
    # Row limits split a file into segments whose rows all share the same last merge.
    is_merge = col("write_mode") == "merge"
    longest_first = Window.partitionBy(FILE_MONTH).orderBy(desc("_last"))
    segments_df = materialize(
        reads_df.groupBy(FILE_MONTH, "_last")
        .agg(F.max(when(is_merge, col("_request"))).alias("_request"))
        .withColumn("_merge", F.max("_request").over(longest_first))
        .withColumn("_after", lead("_last").over(longest_first))
    )
    in_segment = _is_true_or_null(col(POSITION) > col("_after"))
    tagged_df = (
        _expand_rows_per_read(df, segments_df.drop("_request"))
        .where(in_segment)
        .drop("_after")
    )

    merges_df = segments_df.where("_request = _merge").withColumn(
        "write_mode", lit("merge")
    )
    writes_df = reads_df.where(~is_merge).unionByName(
        merges_df.select(reads_df.columns)
    )
    request = col("_request")
    last_merge = col("_last_merge")
    is_retained = when(is_merge, col("_wins") & (request == last_merge))
    is_retained = is_retained.otherwise(_is_true_or_null(request > last_merge))
    return _expand_rows_per_read(
        _with_last_merge(tagged_df, row_count, key, month_column), writes_df
    ).where(is_retained)


def _with_last_merge(
    df: DataFrame, row_count: int, key: Sequence[str], month_column: str | None
) -> DataFrame:
    """Add `_last_merge`, the latest `_merge` per key, and `_wins`, which flags the row it keeps.

    To avoid skew, hot keys are pre-aggregated from the key columns. Their rows, like those with a
    null in the key, then need not share a partition and are salted by position.
    """
    write_order = when(has_non_null_key(key), struct("_merge", FILE_MONTH, POSITION))
    hot_rows_df = semi_join_null_safe(df, broadcast(find_hot_keys(df, key)), key)
    hot_latest_df = materialize(
        hot_rows_df.groupBy(*key).agg(F.max(write_order).alias("_settled"))
    )
    salt = when(col("_settled").isNotNull() | ~has_non_null_key(key), col(POSITION))
    df = df.join(broadcast(hot_latest_df), list(key), "left").withColumn("_lane", salt)

    latest_first = (
        Window.partitionBy(*filter(None, [month_column]), *key, "_lane")
        .orderBy(*map(desc, ("_merge", FILE_MONTH, POSITION)))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = coalesce("_settled", first(write_order).over(latest_first))
    ranked_df = repartition_by_key_range(
        df, month_column, [*key, "_lane"], row_count
    ).withColumns({"_latest": latest, "_place": row_number().over(latest_first)})
    is_latest = (col("_place") == 1) & (write_order == col("_latest"))
    return ranked_df.withColumns(
        {"_last_merge": col("_latest._merge"), "_wins": is_latest}
    )


def _is_true_or_null(condition: Column) -> Column:
    return coalesce(condition, lit(True))
