"""Jobs that handle monthly files reissued by the publisher."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, count_if, struct, when

from tripwell.feed import FILE_MONTH, LOAD_NO, PICKUP_MONTH, YELLOW
from tripwell.functions.numbers import sum_money
from tripwell.functions.times import in_months
from tripwell.jobs.dataset import JobDataset
from tripwell.operators.dedup import dedup_by_key, has_non_null_key
from tripwell.sinks.folder import FolderDestination
from tripwell.sources.archive import TRIP_KEY, Archive

_RAW_KEY = ("vendorid", YELLOW.pickup, YELLOW.dropoff)


def merge_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reissued files into the yellow table, leaving other existing rows unchanged."""
    dataset = JobDataset(spark, data_dir)
    dataset.load_edition(YELLOW, "yellow_trips")
    dataset.load_edition(YELLOW, "yellow_reissues")
    return dataset.rows([YELLOW], LOAD_NO, "row_id", FILE_MONTH, *YELLOW.table_columns)


def reload_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload reissued files into an append-mode table. Unlike a merge, this drops withdrawn rows.

    The table is partitioned by source file, so the reload does not read or rewrite existing rows.
    """
    dataset = JobDataset(spark, data_dir)
    dataset.load_edition(YELLOW, "yellow_trips", mode="append")
    dataset.load_edition(YELLOW, "yellow_reissues", mode="reload")
    trip_columns = (*YELLOW.key, "do_location_id", "tip_amount", "total_amount")
    return dataset.rows([YELLOW], LOAD_NO, "row_id", FILE_MONTH, *trip_columns)


def merge_by_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reissues and summarize changes per pickup month. Unaffected files are not rewritten."""
    dataset = JobDataset(spark, data_dir, FolderDestination)
    dataset.load_edition(YELLOW, "yellow_trips")
    stats_before = (
        dataset.read(YELLOW.name)
        .groupBy(PICKUP_MONTH)
        .agg(count("*").alias("rows_before"))
    )
    reissue_load = dataset.load_edition(YELLOW, "yellow_reissues").load
    stats_after = (
        dataset.read(YELLOW.name)
        .groupBy(PICKUP_MONTH)
        .agg(
            count("*").alias("rows_after"),
            count_if(col(LOAD_NO) == reissue_load.load_no).alias("rows_merged"),
            sum_money("total_amount").alias("revenue"),
        )
    )
    rows_inserted = col("rows_after") - col("rows_before")
    return (
        stats_after.join(stats_before, PICKUP_MONTH, "left")
        .fillna({"rows_before": 0})
        .select(
            PICKUP_MONTH,
            "rows_before",
            (col("rows_merged") - rows_inserted).alias("rows_updated"),
            rows_inserted.alias("rows_inserted"),
            "rows_after",
            (col("rows_merged") > 0).alias("touched"),
            "revenue",
        )
    )


def reissue_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips each reissue inserted, deleted or updated, with the changed columns."""
    archive = Archive(spark, data_dir)
    reissues = archive.table("yellow_reissues")
    months = [month for (month,) in reissues.select(FILE_MONTH).distinct().collect()]
    originals = archive.raw(YELLOW).where(in_months(FILE_MONTH, months))
    key = [FILE_MONTH, *_RAW_KEY]
    value_columns = sorted(set(reissues.columns) - {"row_id", *key})

    def build_snapshot(df: DataFrame, name: str) -> DataFrame:
        latest = dedup_by_key(df.where(has_non_null_key(key)), key, ["row_id"])
        row_id = col("row_id").alias(f"{name}_row_id")
        return latest.select(*key, row_id, struct(*value_columns).alias(name))

    old, new = col("old"), col("new")
    changed_columns = (
        when(~old[name].eqNullSafe(new[name]), name) for name in value_columns
    )
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        build_snapshot(originals, "old")
        .join(build_snapshot(reissues, "new"), key, "full")
        .where(~old.eqNullSafe(new))
        .select(
            FILE_MONTH,
            *(col(raw_name).alias(name) for raw_name, name in zip(_RAW_KEY, TRIP_KEY)),
            change_kind.alias("change_kind"),
            when(change_kind == "updated", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            "old_row_id",
            "new_row_id",
            old["total_amount"].alias("old_total"),
            new["total_amount"].alias("new_total"),
        )
    )
