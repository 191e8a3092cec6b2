"""Jobs that preview the effect of enforcing the declared record models on the feed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, replace, when

from tripwell.feed import FILE_MONTH, GREEN, TAXI_FEED, YELLOW, Category
from tripwell.functions.names import snake_case
from tripwell.operators.validation import (
    VIOLATIONS,
    conform_schema,
    find_column,
    validate_records,
)
from tripwell.sources.archive import Archive


def conform_to_declared_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform green trips to the model's schema, replacing incompatible values with null."""
    green_trips = Archive(spark, data_dir).raw(GREEN)
    return conform_schema(
        green_trips, GREEN.model.respelled(snake_case), keep=("row_id", FILE_MONTH)
    )


def validate_declared_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each yellow record against the full model and list the fields that fail."""
    yellow_trips = Archive(spark, data_dir).raw(YELLOW)
    is_valid = col(VIOLATIONS) == ""
    comma_count = octet_length(VIOLATIONS) - octet_length(replace(VIOLATIONS, lit(",")))
    return validate_records(yellow_trips, YELLOW.model.respelled(str.lower)).select(
        "row_id",
        VIOLATIONS,
        when(is_valid, 0).otherwise(comma_count + 1).alias("violation_count"),
        is_valid.alias("is_valid"),
    )


def declared_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, valid and invalid rows per category and declared field."""
    archive = Archive(spark, data_dir)
    return reduce(
        DataFrame.union,
        (
            _count_validation_results(archive.raw(category), category)
            for category in TAXI_FEED.categories
        ),
    )


def _count_validation_results(rows: DataFrame, category: Category) -> DataFrame:
    """Count results for all of a category's fields in one pass, then unpivot to a row per field."""
    checks, stack_entries = [], []
    for name in category.model.rules:
        if column := find_column(rows.schema, name):
            checks.append(category.model.accepts(rows.schema, name).alias(f"{name}_ok"))
            non_null_sql = f"count({column.name})"
            valid_sql = f"sum(int({name}_ok))"
        else:
            non_null_sql = valid_sql = "0L"
        stack_entries.append(
            f"'{name}', {column is not None}, count(*), {non_null_sql}, ifnull({valid_sql}, 0)"
        )
    counts = rows.select("*", *checks).selectExpr(
        f"stack({len(stack_entries)}, {', '.join(stack_entries)})"
    )
    return counts.toDF(
        "field_name", "has_column", "total", "present", "valid_rows"
    ).selectExpr(
        f"'{category.name}' AS category",
        "field_name",
        "has_column",
        "total - present AS null_rows",
        "valid_rows",
        "present - valid_rows AS invalid_rows",
    )
