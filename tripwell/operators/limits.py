"""Per-file row limits for trial loads."""

from collections.abc import Mapping
from datetime import date
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, shiftright

_HISTOGRAM_BITS = 14


class _RankSearch(NamedTuple):
    """Search state: the target is the `rank`-th smallest position in [`low`, `high`]."""

    low: int
    high: int
    rank: int


def limit_per_partition(
    df: DataFrame, month_col: str, position_col: str, limit: int
) -> DataFrame:
    """Keep the first `limit` rows by `position_col` for each value of the date column `month_col`.

    Positions are integers, unique within a month, and may have gaps. Each month is one file, so
    there are few months and each may be very large. To avoid sorting a file in one task, the cutoff
    is found with successively finer histograms of the position column. The result is a plain
    filter, which lets a Parquet scan skip the pages beyond the cutoff.
    """
    month_stats = (
        df.groupBy(month_col)
        .agg(F.count("*"), F.min(position_col), F.max(position_col))
        .collect()
    )
    searches = {
        month: _RankSearch(low, high, limit)
        for month, count, low, high in month_stats
        if count > limit
    }
    if not searches:
        return df
    while any(search.low < search.high for search in searches.values()):
        searches = _narrow_search_ranges(df, month_col, position_col, searches)
    cutoffs = {month: high for month, _, _, high in month_stats}
    cutoffs |= {month: search.high for month, search in searches.items()}
    cutoff_literals = [
        (f"DATE '{month}'", f"{cutoff}L") for month, cutoff in cutoffs.items()
    ]
    # Two equivalent predicates: the lookup is fast per row, but only comparisons are pushed down.
    lookup_predicate = (
        f"{position_col} <= map({', '.join(chain(*cutoff_literals))})[{month_col}]"
    )
    pushdown_predicate = " OR ".join(
        f"{month_col} = {month} AND {position_col} <= {cutoff}"
        for month, cutoff in cutoff_literals
    )
    return df.where(f"{lookup_predicate} AND ({pushdown_predicate})")


def _narrow_search_ranges(
    df: DataFrame,
    month_col: str,
    position_col: str,
    searches: Mapping[date, _RankSearch],
) -> dict[date, _RankSearch]:
    """Narrow each search range to the histogram bucket that contains the target position."""
    max_width = max(search.high - search.low for search in searches.values())
    shift = max(0, max_width.bit_length() - _HISTOGRAM_BITS)
    search = _lookup_search(month_col, searches)
    preceding_count = F.sum("count").over(
        Window.partitionBy(month_col).orderBy("bucket")
    ) - col("count")
    target_buckets = (
        df.where(col(position_col).between(search["low"], search["high"]))
        .groupBy(
            month_col,
            shiftright(col(position_col).cast("bigint"), shift).alias("bucket"),
        )
        .count()
        .withColumn("rank", search["rank"] - preceding_count)
        .where(col("rank").between(1, col("count")))
        .select(month_col, "bucket", "rank")
    )
    return {
        month: _RankSearch(bucket << shift, ((bucket + 1) << shift) - 1, rank)
        for month, bucket, rank in target_buckets.collect()
    }


def _lookup_search(month_col: str, searches: Mapping[date, _RankSearch]) -> Column:
    """Return the search state for each row's month, or null if the month is within the limit."""
    entries = (
        f"DATE '{month}', struct({low}L AS low, {high}L AS high, {rank}L AS rank)"
        for month, (low, high, rank) in searches.items()
    )
    return expr(f"map({', '.join(entries)})")[col(month_col)]
