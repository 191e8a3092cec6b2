"""Jobs that compare schemas across the monthly files, using the archive's `file_columns` table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    every,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from tripwell.functions.names import snake_case_values
from tripwell.sources.archive import Archive
from tripwell.sources.manifest import parse_file_names


def _read_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read column metadata for the feed's files, adding `column_name` as a case-insensitive key."""
    columns = parse_file_names(Archive(spark, data_dir).table("file_columns"))
    return columns.withColumn("column_name", lower("spelled_name"))


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized name each column gets on load, flagging collisions within a file."""
    columns = Archive(spark, data_dir).table("file_columns")
    normalized = columns.withColumn(
        "normal_name", snake_case_values(col("spelled_name"))
    )
    name_count = count("*").over(Window.partitionBy("file_name", "normal_name"))
    return normalized.select(
        "file_name",
        "column_no",
        "spelled_name",
        "normal_name",
        (name_count > 1).alias("collides"),
    )


def unified_table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve a common type for each column across a category's files, or flag a conflict."""
    columns = _read_feed_columns(spark, data_dir)
    stored_type = col("stored_type")
    unified_type = (
        when(F.min(stored_type) == F.max(stored_type), F.min(stored_type))
        .when(every(stored_type.isin("int", "bigint")), "bigint")
        .when(every(stored_type.isin("int", "bigint", "double")), "double")
    )
    file_counts = columns.groupBy("category").agg(
        count_distinct("file_name").alias("files")
    )
    return (
        columns.groupBy("category", "column_name")
        .agg(
            count_distinct("file_name").alias("files_with"),
            F.min("file_name").alias("first_file"),
            unified_type.alias("unified_type"),
        )
        .join(file_counts, "category")
        .select(
            "category",
            "column_name",
            "files_with",
            (col("files") - col("files_with")).alias("files_without"),
            "first_file",
            "unified_type",
            isnull("unified_type").alias("has_conflict"),
        )
    )


def schema_drift_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """List columns added, dropped, or changed in type or name casing between consecutive files."""
    columns = _read_feed_columns(spark, data_dir)
    file_window = Window.partitionBy("category").orderBy("file_name")
    adjacent_files = (
        columns.select("category", "file_name")
        .distinct()
        .select(
            "file_name",
            lag("file_name").over(file_window).alias("previous_file"),
            lead("file_name").over(file_window).alias("next_file"),
        )
    )
    schemas = (
        columns.groupBy("file_name", "column_name")
        .agg(min_by(struct("spelled_name", "stored_type"), "column_no").alias("column"))
        .join(adjacent_files, "file_name")
    )
    old_schemas = schemas.where(isnotnull("next_file")).select(
        col("next_file").alias("file_name"), "column_name", col("column").alias("old")
    )
    new_schemas = schemas.where(isnotnull("previous_file")).select(
        "file_name", "column_name", col("column").alias("new")
    )

    old, new = col("old"), col("new")
    change_rules = (
        ("added", old.isNull(), "stored_type"),
        ("dropped", new.isNull(), "stored_type"),
        ("retyped", old["stored_type"] != new["stored_type"], "stored_type"),
        ("respelled", old["spelled_name"] != new["spelled_name"], "spelled_name"),
    )
    changes = (
        when(
            condition,
            struct(
                lit(change_kind).alias("change_kind"),
                old[field].alias("old_value"),
                new[field].alias("new_value"),
            ),
        )
        for change_kind, condition, field in change_rules
    )
    return old_schemas.join(new_schemas, ["file_name", "column_name"], "full").select(
        "file_name", "column_name", inline(array_compact(array(*changes)))
    )
