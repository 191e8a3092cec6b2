"""Write streams of trip rows to tables. Results do not depend on batch size or arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, lit, struct, to_date
from pyspark.sql.streaming import DataStreamWriter

from tripwell.feed import FILE_MONTH, PICKUP_MONTH, TAXI_FEED, Category, Feed
from tripwell.functions.numbers import sum_money
from tripwell.functions.times import in_months, month_start, partition_month
from tripwell.operators.dedup import dedup_by_key, has_non_null_key, anti_join_null_safe
from tripwell.operators.validation import RecordModel, split_valid
from tripwell.session import materialize, run_concurrently
from tripwell.sinks.base import Table, WriteId
from tripwell.sinks.writes import write_append, write_merge
from tripwell.sources.manifest import build_file_name
from tripwell.streaming.batches import for_each_batch


def append_to_folder(
    stream_df: DataFrame,
    category: Category,
    folder: str,
    checkpoint: str,
    feed: Feed = TAXI_FEED,
) -> DataStreamWriter:
    """Append rows with their `file_name` to Parquet exactly once, without requiring a key.

    Spark's file sink keeps a commit log in the folder and skips batches that are already committed.
    """
    file_name = build_file_name(feed, lit(category.name), col(FILE_MONTH))
    writer = stream_df.withColumn("file_name", file_name).writeStream.format("parquet")
    return writer.options(path=folder, checkpointLocation=checkpoint)


def merge_by_key(
    stream_df: DataFrame,
    category: Category,
    order_by: Sequence[str],
    table: Table,
    rejects_table: Table,
    checkpoint: str,
) -> DataStreamWriter:
    """Upsert the latest row per key according to `order_by`, even if rows arrive out of order.

    Rows with a null in any key column are written to `rejects_table`.
    """
    key_cols = category.key

    def upsert_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        if table.has_applied(write_id):
            return
        month = partition_month(batch_df, category.pickup)
        updates_df = batch_df.where(has_non_null_key(key_cols)).withColumn(
            PICKUP_MONTH, month
        )
        replaced_keys_df = None
        if (existing_df := _read_matching_months(updates_df, table)) is not None:
            # A single join on the key finds both stale incoming rows and existing rows to replace.
            incoming_df = updates_df.groupBy(*key_cols).agg(
                F.max(struct(*order_by)).alias("_order")
            )
            is_newer = every(col("_order") > struct(*order_by)).alias("_is_newer")
            matched_df = materialize(
                incoming_df.join(existing_df, list(key_cols))
                .groupBy(*key_cols)
                .agg(is_newer)
            )
            updates_df = anti_join_null_safe(
                updates_df, matched_df.where("NOT _is_newer"), key_cols
            )
            replaced_keys_df = matched_df.where("_is_newer")
        write_merge(
            dedup_by_key(updates_df, key_cols, order_by),
            table,
            key_cols,
            PICKUP_MONTH,
            write_id,
            replaced_keys_df,
        )

    def write_rejects(batch_df: DataFrame, write_id: WriteId) -> None:
        null_key_df = batch_df.where(~has_non_null_key(key_cols)).hint(
            "rebalance", FILE_MONTH
        )
        write_append(null_key_df, rejects_table, write_id=write_id)

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda fn: fn(batch_df, write_id),
            (upsert_batch, write_rejects),
        )

    return for_each_batch(stream_df, checkpoint, write_batch)


def route_by_validity(
    stream_df: DataFrame,
    model: RecordModel,
    valid_table: Table,
    quarantine_table: Table,
    checkpoint: str,
) -> DataStreamWriter:
    """Append valid rows to `valid_table` and the rest, with violations, to `quarantine_table`."""

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        routes = zip(split_valid(batch_df, model), (valid_table, quarantine_table))
        run_concurrently(
            batch_df.sparkSession,
            lambda route: write_append(*route, write_id=write_id),
            routes,
        )

    return for_each_batch(stream_df, checkpoint, write_batch)


def append_deduplicated(
    stream_df: DataFrame, pickup_col: str, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Append each distinct row once, no matter how late its duplicates arrive.

    Stateful deduplication would have to retain every row ever seen. The target table already
    does, so each batch is anti-joined against it instead, reading only the batch's pickup months.
    """

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        incoming_df = batch_df.withColumn(
            PICKUP_MONTH, partition_month(batch_df, pickup_col)
        )
        new_rows_df = incoming_df.distinct()
        if (existing_df := _read_matching_months(incoming_df, table)) is not None:
            new_rows_df = anti_join_null_safe(
                new_rows_df, existing_df, batch_df.columns
            )
        write_append(
            new_rows_df.hint("rebalance", PICKUP_MONTH), table, PICKUP_MONTH, write_id
        )

    return for_each_batch(stream_df, checkpoint, write_batch)


def upsert_zone_daily_totals(
    trips_df: DataFrame, zones_df: DataFrame, table: Table, checkpoint: str
) -> DataStreamWriter:
    """Maintain daily trip counts and revenue per pickup zone.

    Requires the `pickup_at`, `pickup_zone` and `total_amount` columns. Streaming state holds one
    entry per day and zone, and each batch upserts only the totals that changed.
    """
    key_cols = ("pickup_date", "pickup_zone")
    totals_df = (
        trips_df.where(col("pickup_at").isNotNull())
        .groupBy(to_date("pickup_at").alias("pickup_date"), "pickup_zone")
        .agg(count("*").alias("trips"), sum_money("total_amount").alias("revenue"))
    )
    boroughs_df = zones_df.select(col("location_id").alias("pickup_zone"), "borough")

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        if table.has_applied(write_id):
            # Already applied, but Spark only commits a batch's state if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        enriched_df = batch_df.join(boroughs_df, "pickup_zone", "left")
        updates_df = enriched_df.withColumn(PICKUP_MONTH, month_start("pickup_date"))
        write_merge(updates_df, table, key_cols, PICKUP_MONTH, write_id)

    return for_each_batch(totals_df, checkpoint, write_batch).outputMode("update")


def _read_matching_months(df: DataFrame, table: Table) -> DataFrame | None:
    """Read the table's rows for the pickup months in `df`; return None before its first write."""
    if table.schema() is None:
        return None
    months = df.select(col(PICKUP_MONTH).cast("string")).distinct().collect()
    return table.read().where(in_months(PICKUP_MONTH, (month for (month,) in months)))
