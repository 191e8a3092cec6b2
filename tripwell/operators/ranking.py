"""Running totals, ranks and quantiles for groups too large to sort in a single task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    row_number,
    shiftright,
    when,
    zeroifnull,
)

from tripwell.operators.dedup import has_non_null_key
from tripwell.operators.joins import broadcast_if_small
from tripwell.session import materialize

_BLOCK_COUNT_BITS = 16
_MIN_BLOCK_BITS = 14


def _preceding_rows_window(
    group_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def integer_blocks(df: DataFrame, column: str) -> Column:
    """Bin an integer column into equal-width blocks, whether its values are dense or sparse.

    The width is based on the 1st to 99th percentile range, so a few outliers do not force all
    other values into one block.
    """
    low, high = df.approxQuantile(column, [0.01, 0.99], 0.001) or (0, 0)
    block_bits = int(high - low).bit_length() - _BLOCK_COUNT_BITS
    return shiftright(column, max(block_bits, _MIN_BLOCK_BITS))


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    block: Column,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the cumulative sum of `amount` per group, including the current row.

    `block` splits a group into contiguous ranges and must be non-decreasing along `order_cols`.
    Rows are summed within their block, and only the block subtotals are summed across the group,
    so a large group is distributed over as many tasks as it has blocks. Neither the group columns
    nor `block` may be null.
    """
    binned = df.withColumn("_block", block)
    block_key = [*group_cols, "_block"]
    block_offsets = (
        binned.groupBy(*block_key)
        .agg(F.sum(amount).alias("_subtotal"))
        .select(
            *block_key,
            F.sum("_subtotal")
            .over(_preceding_rows_window(group_cols, ["_block"]))
            .alias("_carried"),
        )
        .where(col("_carried").isNotNull())
    )
    block_running_total = (
        zeroifnull(F.sum(amount).over(_preceding_rows_window(block_key, order_cols)))
        + amount
    )
    return (
        binned.withColumn(output_col, block_running_total)
        .join(block_offsets, block_key, "left")
        .withColumn(output_col, col(output_col) + zeroifnull("_carried"))
        .drop("_block", "_carried")
    )


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    target_ranks: DataFrame,
    rank_col: str,
) -> DataFrame:
    """Return the integer `value_col` at each distinct group and 1-based rank in `target_ranks`.

    Block sizes determine which block contains each rank, and only the values in those blocks are
    shuffled and sorted. A rank greater than its group's size produces no row.
    """
    block_key = [*group_cols, "_block"]
    binned = df.select(
        *group_cols, value_col, integer_blocks(df, value_col).alias("_block")
    )
    preceding_count = zeroifnull(
        F.sum("_size").over(_preceding_rows_window(group_cols, ["_block"]))
    )
    target_positions = materialize(
        binned.groupBy(*block_key)
        .agg(count("*").alias("_size"))
        .withColumn("_before", preceding_count)
        .join(target_ranks.select(*group_cols, rank_col).distinct(), list(group_cols))
        .withColumn("_place", col(rank_col) - col("_before"))
        .where(col("_place").between(1, col("_size")))
    )
    return (
        binned.join(
            broadcast_if_small(target_positions.select(block_key)),
            block_key,
            "left_semi",
        )
        .withColumn(
            "_place",
            row_number().over(Window.partitionBy(*block_key).orderBy(value_col)),
        )
        .join(target_positions, [*block_key, "_place"])
        .select(*group_cols, rank_col, value_col)
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    block_width: float,
) -> DataFrame:
    """Return each group's `count` n and, for each quantile q, the value at rank ceil(q * n).

    Equal values are counted before any shuffle. The distinct values are ranked in blocks of width
    `block_width`, so no task holds all values of a group. Rows with a null group column or value
    are excluded.
    """
    block_key = [*group_cols, "_block"]
    value_counts = (
        df.withColumn("_block", floor(col(value_col) / block_width))
        .where(has_non_null_key(block_key))
        .groupBy(*block_key, value_col)
        .agg(count("*").alias("_ties"))
    )
    running_window = Window.partitionBy(*group_cols).orderBy("_block")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_stats = (
        value_counts.groupBy(*block_key)
        .agg(F.sum("_ties").alias("_size"))
        .select(
            *block_key,
            (F.sum("_size").over(running_window) - col("_size")).alias("_before"),
            F.sum("_size").over(group_window).alias("count"),
        )
    )
    last_position = col("_before") + F.sum("_ties").over(
        Window.partitionBy(*block_key).orderBy(value_col)
    )
    ranked = value_counts.join(block_stats, block_key).withColumn(
        "_last_position", last_position
    )

    def compute_quantile(q: Fraction) -> Column:
        reaches_quantile = (
            col("_last_position") * q.denominator >= col("count") * q.numerator
        )
        return F.min(when(reaches_quantile, col(value_col)))

    return ranked.groupBy(*group_cols, "count").agg(
        *(compute_quantile(q).alias(name) for name, q in quantiles.items())
    )
