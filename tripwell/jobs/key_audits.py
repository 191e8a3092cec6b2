"""Audit which rows a merge by primary key keeps and drops.

Keys can be heavily skewed, for example when meters reset their clocks, so none of these jobs
sorts or collects all rows for a key in a single task.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tripwell.feed import FILE_MONTH, METERED_CATEGORIES, YELLOW
from tripwell.functions.numbers import (
    cents_to_decimal,
    to_cents,
    is_finite,
    sum_cents,
    sum_money,
)
from tripwell.operators.dedup import has_non_null_key
from tripwell.operators.joins import materialize_matching_rows
from tripwell.operators.ranking import integer_blocks, running_total
from tripwell.sources.archive import (
    ARRIVAL_ORDER,
    TRIP_KEY,
    Archive,
    dedup_trips,
    raw_columns,
)

_FILE_KEY = ["category", FILE_MONTH]
# 2^14 registers give a standard error of 0.8% for at most 16 KB per sketch.
_SKETCH_BITS = 14


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yellow and green row counts (skipped, rejected, superseded, kept) and amounts."""
    archive = Archive(spark, data_dir)
    trips = archive.trips(
        *ARRIVAL_ORDER, *TRIP_KEY, "total_amount", categories=METERED_CATEGORIES
    )
    # Small enough to broadcast: at most one row per category and calendar month.
    served_files = broadcast(archive.served_files().withColumn("served", lit(True)))
    source_totals = trips.groupBy(*_FILE_KEY).agg(
        F.count("*").alias("source_rows"),
        count_if(has_non_null_key(TRIP_KEY)).alias("keyed_rows"),
        sum_money("total_amount").alias("source_amount"),
    )
    deduped_totals = (
        dedup_trips(trips.join(served_files, _FILE_KEY, "left_semi"))
        .groupBy(*_FILE_KEY)
        .agg(
            F.count("*").alias("kept_rows"),
            sum_money("total_amount").alias("kept_amount"),
        )
    )

    def zero_unless_served(count: Column) -> Column:
        return when(col("served"), count).otherwise(0)

    source_rows = col("source_rows")
    keyed_rows = col("keyed_rows")
    kept_rows = zeroifnull("kept_rows")
    return (
        source_totals.join(served_files, _FILE_KEY, "left")
        .join(deduped_totals, _FILE_KEY, "left")
        .select(
            *_FILE_KEY,
            source_rows,
            (source_rows - zero_unless_served(source_rows)).alias("skipped_rows"),
            zero_unless_served(source_rows - keyed_rows).alias("rejected_rows"),
            zero_unless_served(keyed_rows - kept_rows).alias("superseded_rows"),
            kept_rows.alias("kept_rows"),
            "source_amount",
            zeroifnull("kept_amount").alias("kept_amount"),
        )
    )


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys. One version means exact duplicates; more means a merge loses data."""
    time_columns = (
        name
        for category in METERED_CATEGORIES
        for name in (category.pickup, category.dropoff)
    )
    all_columns = {
        name for category in METERED_CATEGORIES for name in raw_columns(category)
    }
    value_columns = sorted(all_columns - {*ARRIVAL_ORDER, "vendorid", *time_columns})
    trips = Archive(spark, data_dir).trips(
        *ARRIVAL_ORDER, *TRIP_KEY, *value_columns, categories=METERED_CATEGORIES
    )
    key_columns = ["category", *TRIP_KEY]
    amount_cents = zeroifnull(to_cents("total_amount"))
    keyed_trips = trips.where(has_non_null_key(TRIP_KEY))
    duplicate_keys = (
        keyed_trips.groupBy(key_columns)
        .count()
        .where(col("count") > 1)
        .select(key_columns)
    )
    latest_record = F.max(struct(*ARRIVAL_ORDER, amount_cents.alias("amount")))
    return (
        materialize_matching_rows(keyed_trips, duplicate_keys)
        .groupBy(key_columns)
        .agg(
            F.count("*").alias("row_count"),
            # The set is bounded by the number of calendar months, even for a skewed key.
            size(collect_set(FILE_MONTH)).cast("bigint").alias("file_count"),
            count_distinct(struct(*value_columns)).alias("versions"),
            latest_record["row_id"].alias("winner_row_id"),
            cents_to_decimal(sum_cents(amount_cents) - latest_record["amount"]).alias(
                "dropped_amount"
            ),
        )
    )


def reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each yellow reversal to the charge it cancels, and report which row a merge keeps.

    Within a key and amount, the nth reversal cancels the nth charge. Grouping by that sequence
    number forms the pairs and avoids a quadratic self-join on the key.
    """
    key_columns = list(TRIP_KEY)
    amount = col("total_amount")
    archive = Archive(spark, data_dir)
    trips = archive.trips(
        *ARRIVAL_ORDER, *key_columns, "total_amount", categories=[YELLOW]
    )
    reversals = trips.where(
        has_non_null_key(key_columns) & is_finite(amount) & (amount < 0)
    )
    candidates = materialize_matching_rows(
        trips, reversals.select(key_columns).distinct()
    )
    latest_records = dedup_trips(candidates).select(
        "row_id", lit(True).alias("is_kept")
    )

    transactions = candidates.where(is_finite(amount) & (amount != 0))
    block = struct(FILE_MONTH, integer_blocks(transactions, "row_id"))
    ranked = running_total(
        transactions, [*key_columns, "total_amount"], ["row_id"], block, lit(1), "nth"
    )
    kept_row_type = when(
        col("is_kept"), when(amount < 0, "reversal").otherwise("charge")
    )
    return (
        ranked.join(latest_records, "row_id", "left")
        .groupBy(*key_columns, F.abs(amount).alias("amount"), "nth")
        .agg(
            F.max(when(amount < 0, col("row_id"))).alias("reversal_row_id"),
            F.max(when(amount > 0, col("row_id"))).alias("charge_row_id"),
            coalesce(F.max(kept_row_type), lit("other")).alias("merge_keeps"),
        )
        .where(isnotnull("reversal_row_id"))
        .select("reversal_row_id", "charge_row_id", "amount", "merge_keeps")
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-file and cumulative distinct key counts without shuffling the keys.

    Builds one HyperLogLog sketch per file; their running union estimates the table's cardinality.
    """
    trips = Archive(spark, data_dir).trips(
        FILE_MONTH, *TRIP_KEY, categories=METERED_CATEGORIES
    )
    key_hash = when(has_non_null_key(TRIP_KEY), xxhash64(*TRIP_KEY))
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("category").orderBy(FILE_MONTH)
    )
    return (
        trips.groupBy(*_FILE_KEY)
        .agg(
            F.count(key_hash).alias("keyed_rows"),
            hll_sketch_agg(key_hash, _SKETCH_BITS).alias("sketch"),
        )
        .select(
            *_FILE_KEY,
            "keyed_rows",
            hll_sketch_estimate("sketch").alias("file_keys"),
            hll_sketch_estimate(cumulative_sketch).alias("table_keys"),
        )
    )
