"""Count overlapping time intervals without a self-join or a sort of the full history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, stack, struct, when

_SLOT_SECONDS = 600


def daily_peak_overlap(
    intervals: DataFrame, group_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Return `starts`, the `peak` overlap and its earliest time `peak_at` per group and `day`.

    Days on which no interval starts are omitted. Intervals are half-open, [start, end), and may
    span any number of days; empty ones are ignored. The overlap is a running sum of +1 per start
    and -1 per end. It is rolled up from timestamps to ten-minute slots to days, so no task sorts
    more than the timestamps of one slot.
    """
    deltas = stack(lit(2), start_col, lit(1), end_col, lit(-1)).alias("peak_at", "step")
    slot = expr(f"bigint(peak_at - TIMESTAMP_NTZ '0001-01-01') div {_SLOT_SECONDS}")
    events = (
        intervals.where(col(end_col) > col(start_col))
        .select(group_col, deltas)
        .groupBy("peak_at", group_col)
        .agg(F.sum("step").alias("net"), count_if(col("step") > 0).alias("starts"))
        .withColumns({"peak": when(col("starts") > 0, col("net")), "slot": slot})
    )
    slots = _aggregate_spans(events, ["slot", group_col], "peak_at")
    day = expr(f"date_add(DATE '0001-01-01', int(slot div {86_400 // _SLOT_SECONDS}))")
    days = _aggregate_spans(slots.withColumn("day", day), ["day", group_col], "slot")
    peaks = _add_carryover_to_peaks(days, [group_col], "day").where(col("starts") > 0)
    return peaks.select(group_col, "day", "starts", "peak", "peak_at")


def _add_carryover_to_peaks(
    spans: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Add to each span's peak the intervals still open from earlier spans in its group."""
    running_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return spans.withColumn(
        "peak", col("peak") + F.sum("net").over(running_window) - col("net")
    )


def _aggregate_spans(
    spans: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Roll up each group's consecutive spans into a net change, start count and earliest peak."""
    peak = col("peak")
    earliest_peak = F.min(when(peak.isNotNull(), struct(-peak, "peak_at")))
    return (
        _add_carryover_to_peaks(spans, group_cols, order_col)
        .groupBy(*group_cols)
        .agg(
            F.sum("net").alias("net"),
            F.sum("starts").alias("starts"),
            F.max(peak).alias("peak"),
            earliest_peak["peak_at"].alias("peak_at"),
        )
    )
