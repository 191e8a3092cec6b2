"""Deduplication operators. Each task prunes its rows map-side before the shuffle, so a hot key
reaches its reducer as one row per input split."""

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, row_number, struct

from tripwell.functions.names import quoted

_SAMPLE_FRACTION = 0.001
# A key that appears this often in the sample has roughly 10,000 rows.
_HOT_KEY_SAMPLE_THRESHOLD = 10
# Keys beyond this frequency rank have too small a share of the rows to cause a straggler task.
_MAX_HOT_KEYS = 10_000
# Roughly 256 MB at eight bytes per value, which a task can sort in memory.
_VALUES_PER_TASK = 32_000_000


def has_non_null_key(key_cols: Sequence[str]) -> Column:
    """Return a condition that is true when all key columns are non-null."""
    return reduce(and_, (col(name).isNotNull() for name in key_cols))


def dedup_by_key(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    month_col: str | None = None,
    row_count: int = 0,
) -> DataFrame:
    """Return the latest row for each key, ordered by `order_cols`, with all its columns intact.

    Spark plans a filter on row number 1 as a window group limit on both sides of the shuffle.

    If `month_col` is given, it must be determined by the key. The output is then sorted by month
    and key, so it can be written to month partitions without a second shuffle. In that case,
    sample-based hot key pruning replaces the map-side limit, and `row_count`, if known, sizes the
    shuffle.
    """
    partition_cols = _order_time_columns_first(df, key_cols)
    if month_col:
        df = repartition_by_key_range(
            _prune_hot_key_rows(df, key_cols, order_cols),
            month_col,
            key_cols,
            row_count,
        )
        partition_cols = [month_col, *key_cols]
    latest_first = Window.partitionBy(*partition_cols).orderBy(*map(desc, order_cols))
    ranked = df.withColumn("_place", row_number().over(latest_first))
    return ranked.where(col("_place") == 1).drop("_place")


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Detect hot keys from a sample. The result is small enough to broadcast.

    `aggregations` are computed over each key's sampled rows. Use the result only to mitigate skew,
    because the detected keys vary with the partitioning.
    """
    return (
        df.sample(_SAMPLE_FRACTION, seed=0)
        .groupBy(*key_cols)
        .agg(count("*").alias("_sampled"), *aggregations)
        .where(col("_sampled") >= _HOT_KEY_SAMPLE_THRESHOLD)
        .orderBy(desc("_sampled"))
        .limit(_MAX_HOT_KEYS)
        .drop("_sampled")
    )


def repartition_by_key_range(
    df: DataFrame, month_col: str | None, key_cols: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Range-partition by `month_col`, if given, then by key. The key must determine the month.

    Each task gets all rows for its keys and only adjacent months, so a single shuffle serves both
    a window over the key and a write partitioned by month.

    Adaptive execution coalesces small ranges but never splits large ones. More partitions are used
    if the estimated `row_count` is too large to sort in the session's shuffle partitions.
    """
    range_cols = [*filter(None, [month_col]), *_order_time_columns_first(df, key_cols)]
    n_partitions = ceil(row_count * len(df.columns) / _VALUES_PER_TASK)
    if n_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartitionByRange(n_partitions, *range_cols)
    return df.repartitionByRange(*range_cols)


def drop_repeats(
    df: DataFrame, lineage_cols: Sequence[str], *aggregations: Column
) -> DataFrame:
    """Deduplicate on all columns except `lineage_cols`.

    Keeps the first row by `lineage_cols`. `aggregations` are computed over each set of duplicates.
    """
    record_cols = [name for name in df.columns if name not in lineage_cols]
    # Grouping normalizes -0.0 to 0.0, so take floating-point columns from the retained row.
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    first_row_cols = list(dict.fromkeys([*lineage_cols, *float_cols]))
    grouped = df.groupBy(*record_cols).agg(
        F.min(struct(*first_row_cols)).alias("_first"), *aggregations
    )
    return grouped.selectExpr(
        *(
            f"_first.{quoted(name)}" if name in first_row_cols else quoted(name)
            for name in df.columns
        ),
        *map(quoted, grouped.columns[len(record_cols) + 1 :]),
    )


def flag_keys(
    df: DataFrame, other_df: DataFrame, key_cols: Sequence[str], flag_col: str
) -> DataFrame:
    """Add `flag_col`, true if the row's key exists in `other_df`, which must have unique keys."""
    flags = _select_with_other_prefix(other_df, key_cols).withColumn(
        flag_col, lit(True)
    )
    joined = df.join(flags, _null_safe_join_conditions(df, key_cols), "left")
    return joined.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def semi_join_null_safe(
    df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in `other_df`, using null-safe equality."""
    return df.join(
        _select_with_other_prefix(other_df, key_cols),
        _null_safe_join_conditions(df, key_cols),
        "left_semi",
    )


def anti_join_null_safe(
    df: DataFrame, other_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in `other_df`, using null-safe equality."""
    return df.join(
        _select_with_other_prefix(other_df, key_cols),
        _null_safe_join_conditions(df, key_cols),
        "left_anti",
    )


def drop_superseded_rows(
    df: DataFrame, other_df: DataFrame, key_cols: Sequence[str], version_col: str
) -> DataFrame:
    """Drop the rows whose key exists in `other_df` with a greater `version_col`."""
    superseded_conditions = [
        *_null_safe_join_conditions(df, key_cols),
        col(version_col) < col(f"_other_{version_col}"),
    ]
    return df.join(
        _select_with_other_prefix(other_df, [*key_cols, version_col]),
        superseded_conditions,
        "left_anti",
    )


def _prune_hot_key_rows(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Drop rows older than each hot key's latest sampled row, leaving about 1,000 per hot key."""
    sort_key = struct(*order_cols)
    hot_keys = find_hot_keys(df, key_cols, F.max(sort_key).alias("_arrival"))
    hot_keys_table = hot_keys.toArrow()
    if not hot_keys_table.num_rows:
        return df
    cutoffs = broadcast(
        df.sparkSession.createDataFrame(hot_keys_table, hot_keys.schema)
    )
    versioned = df.withColumn("_arrival", sort_key)
    return drop_superseded_rows(versioned, cutoffs, key_cols, "_arrival").drop(
        "_arrival"
    )


def _select_with_other_prefix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).toDF(*(f"_other_{name}" for name in columns))


def _null_safe_join_conditions(df: DataFrame, key_cols: Sequence[str]) -> list[Column]:
    return [
        col(name).eqNullSafe(col(f"_other_{name}"))
        for name in _order_time_columns_first(df, key_cols)
    ]


def _order_time_columns_first(df: DataFrame, key_cols: Sequence[str]) -> list[str]:
    """Put timestamps first: Spark sorts fastest when the first column decides most comparisons."""
    dtypes = dict(df.dtypes)
    return sorted(key_cols, key=lambda name: not dtypes[name].startswith("timestamp"))
