"""Data quality checks on the monthly files. Each check aggregates the trips first, so the input
to its joins and windows scales with the date range rather than the number of trips."""

from datetime import date, timedelta
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    to_date,
    weekday,
    when,
    zeroifnull,
)

from tripwell.feed import (
    FHVHV,
    FILE_MONTH,
    METERED_CATEGORIES,
    PICKUP_MONTH,
    TAXI_FEED,
    YELLOW,
)
from tripwell.functions.numbers import (
    cents_to_decimal,
    to_cents,
    finite_or_null,
    is_finite,
    sum_cents,
)
from tripwell.functions.times import month_index, month_start
from tripwell.sources.archive import Archive, raw_columns

# The charges that make up a yellow trip's total amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)
CODE_COLUMNS = ("vendorid", "payment_type", "store_and_fwd_flag", "pulocationid")
QUANTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
_FILE_KEY = ["category", FILE_MONTH]
_LOOKBACK_WEEKS = 4
# The maximum rank error of a quantile is the value count divided by this accuracy.
_QUANTILE_ACCURACY = 10_000


def out_of_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips whose pickup time is null or outside the file month. Loads keep these rows."""
    counts = (
        Archive(spark, data_dir)
        .trips(FILE_MONTH, "pickup_at")
        .groupBy(*_FILE_KEY, month_start("pickup_at").alias(PICKUP_MONTH))
        .agg(count("*").alias("trips"))
    )
    return counts.withColumns(
        {
            "months_late": month_index(FILE_MONTH) - month_index(PICKUP_MONTH),
            "file_share": col("trips")
            / F.sum("trips").over(Window.partitionBy(*_FILE_KEY)),
        }
    ).where(~col(PICKUP_MONTH).eqNullSafe(col(FILE_MONTH)))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each measure column in each yellow file.

    Reports null, non-finite, zero, negative and exact distinct counts, plus the min and max.
    """
    measures = [
        name for name, dtype in raw_columns(YELLOW).items() if dtype == "double"
    ]
    frequencies = (
        Archive(spark, data_dir)
        .trips(FILE_MONTH, *measures, categories=[YELLOW])
        .unpivot(FILE_MONTH, measures, "column_name", "value")
        .groupBy(FILE_MONTH, "column_name", "value")
        .count()
    )
    value = col("value")
    finite_value = finite_or_null(value)
    conditions = {
        "null_count": value.isNull(),
        "non_finite_count": ~is_finite(value),
        "zero_count": finite_value == 0,
        "negative_count": finite_value < 0,
    }
    return frequencies.groupBy(FILE_MONTH, "column_name").agg(
        F.sum("count").alias("row_count"),
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
        count(finite_value).alias("distinct_count"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
    )


def daily_volume_gaps(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2025, 6, 30),
) -> DataFrame:
    """Count loadable trips per day and flag days below half the weekday's trailing 4-week mean."""
    archive = Archive(spark, data_dir)
    lookback_start = first_day - timedelta(weeks=_LOOKBACK_WEEKS)
    counts = (
        archive.trips(FILE_MONTH, "pickup_at")
        .withColumn("pickup_date", to_date("pickup_at"))
        .where(col("pickup_date").between(lookback_start, last_day))
        .groupBy(*_FILE_KEY, "pickup_date")
        .count()
        .join(archive.served_files(), _FILE_KEY, "left_semi")
    )
    date_spine = (
        spark.range(1, numPartitions=1)
        .select(explode(lit(TAXI_FEED.category_names)).alias("category"))
        .withColumn(
            "pickup_date", explode(sequence(lit(lookback_start), lit(last_day)))
        )
    )
    weekday_window = Window.partitionBy("category", weekday("pickup_date")).orderBy(
        "pickup_date"
    )
    lookback_window = weekday_window.rowsBetween(-_LOOKBACK_WEEKS, -1)
    return (
        counts.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("category", "pickup_date")
        .agg(zeroifnull(F.sum("count")).alias("trips"))
        .withColumn("usual_trips", avg("trips").over(lookback_window))
        .withColumn("is_gap", col("trips") < col("usual_trips") / 2)
        .where(col("pickup_date") >= first_day)
    )


def fare_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total amounts against the sum of their charges, per yellow file and vendor.

    Rows with a null total or an invalid monetary amount are counted as unchecked and excluded
    from the net gap.
    """
    trips = Archive(spark, data_dir).trips(
        FILE_MONTH, "vendor_id", "total_amount", *CHARGE_COLUMNS, categories=[YELLOW]
    )
    total, charged = col("total"), col("charged")
    is_checked = total.isNotNull() & charged.isNotNull()
    charges_sum = reduce(
        add, (to_cents(zeroifnull(charge)) for charge in CHARGE_COLUMNS)
    )
    net_gap = sum_cents(when(is_checked, total)) - sum_cents(when(is_checked, charged))
    return (
        trips.withColumns({"total": to_cents("total_amount"), "charged": charges_sum})
        .groupBy(FILE_MONTH, "vendor_id")
        .agg(
            count("*").alias("row_count"),
            count_if(~is_checked).alias("unchecked_rows"),
            count_if(total > charged).alias("over_rows"),
            count_if(total < charged).alias("under_rows"),
            cents_to_decimal(net_gap).alias("net_gap"),
        )
    )


def zone_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by pickup or dropoff zone ID that is null or missing from the zone lookup."""
    archive = Archive(spark, data_dir)
    zone_columns = [
        col("pickup_zone").alias("pickup"),
        col("dropoff_zone").alias("dropoff"),
    ]
    zone_counts = (
        archive.trips(FILE_MONTH, "pickup_zone", "dropoff_zone")
        .unpivot(_FILE_KEY, zone_columns, "trip_end", "location_id")
        .groupBy("category", "trip_end", "location_id")
        .agg(
            count("*").alias("trips"),
            F.min(FILE_MONTH).alias("first_file_month"),
            F.max(FILE_MONTH).alias("last_file_month"),
        )
    )
    # Safe to broadcast: one row per category. The counts come from the file footers.
    category_counts = archive.trips().groupBy("category").count()
    return (
        zone_counts.join(archive.table("zones"), "location_id", "left_anti")
        .join(broadcast(category_counts), "category")
        .select(
            *zone_counts.columns, (col("trips") / col("count")).alias("category_share")
        )
    )


def monthly_code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the distribution of codes and pickup zones between consecutive files.

    `mix_shift` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    archive = Archive(spark, data_dir)
    file_window = Window.partitionBy("category").orderBy(FILE_MONTH)
    # Safe to broadcast: at most one row per category and calendar month.
    files = (
        archive.trips(FILE_MONTH, categories=METERED_CATEGORIES)
        .groupBy(*_FILE_KEY)
        .agg(count("*").alias("file_rows"))
        .withColumn("before", lag(FILE_MONTH).over(file_window))
        .withColumn("after", lead(FILE_MONTH).over(file_window))
    )
    codes = [col(name).cast("string").alias(name) for name in CODE_COLUMNS]
    shares = (
        archive.trips(FILE_MONTH, *CODE_COLUMNS, categories=METERED_CATEGORIES)
        .unpivot(_FILE_KEY, codes, "column_name", "value")
        .groupBy(*_FILE_KEY, "column_name", "value")
        .count()
        .join(broadcast(files), _FILE_KEY)
        .withColumn("share", col("count") / col("file_rows"))
    )
    # Emit each share twice: as `new` for its own file and as `old` for the next file.
    stacked_shares = shares.selectExpr(
        "category",
        "column_name",
        "value",
        "stack(2, file_month, before, share, 0D, after, file_month, 0D, share) "
        "AS (file_month, previous_month, new, old)",
    )
    comparison_key = [*_FILE_KEY, "column_name", "previous_month"]
    new, old = col("new"), col("old")
    return (
        stacked_shares.dropna(subset=comparison_key)
        .groupBy(*comparison_key, "value")
        .agg(F.sum(new).alias("new"), F.sum(old).alias("old"))
        .groupBy(*comparison_key)
        .agg(
            least(F.sum(F.abs(new - old)) / 2, lit(1.0)).alias("mix_shift"),
            count_if(old == 0).alias("new_values"),
            count_if(new == 0).alias("lost_values"),
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the finite fares and distances per file using mergeable sketches."""
    estimates = percentile_approx("value", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    return (
        Archive(spark, data_dir)
        .trips(FILE_MONTH, "fare", "miles", categories=(*METERED_CATEGORIES, FHVHV))
        .unpivot(_FILE_KEY, ["fare", "miles"], "measure_name", "value")
        .where(is_finite(col("value")))
        .groupBy(*_FILE_KEY, "measure_name")
        .agg(
            count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
