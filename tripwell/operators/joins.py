"""Helpers for joins on potentially skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, zeroifnull
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tripwell.functions.names import quoted
from tripwell.session import materialize

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 16


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's size in a hash table: a fixed slot per column plus variable-length data."""
    size_bytes = lit(_ROW_OVERHEAD_BYTES + 8 * len(df.columns))
    for field in df.schema:
        value = col(quoted(field.name))
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_bytes += zeroifnull(octet_length(value))
        elif not isinstance(field.dataType, AtomicType):
            size_bytes += zeroifnull(octet_length(value.cast("string")))
    return size_bytes


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to `df` if its estimated size is at most `max_bytes`.

    Estimating the size evaluates `df` once, so it should be a table or cheap to compute. A larger
    input is returned unchanged and uses a shuffle join, where adaptive execution splits hot keys.
    """
    size_bytes = df.agg(F.sum(estimate_row_bytes(df))).first()[0] or 0
    return broadcast(df) if size_bytes <= max_bytes else df


def materialize_matching_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join `df` to the distinct keys in `keys_df` and materialize the result for later use.

    Adaptive execution splits a hot key across tasks only if no aggregation before or after the
    join shares its partitioning. Materializing the keys and the result isolates the join. It also
    gives Spark size statistics for the keys, so it can broadcast them if they are small.
    """
    return materialize(df.join(materialize(keys_df), keys_df.columns, "left_semi"))
