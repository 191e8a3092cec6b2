"""Jobs that load trip data into a SQL warehouse.

JDBC URLs are configured with `spark.tripwell.warehouse.url` and `spark.tripwell.clickhouse.url`.
If the first is unset, jobs fall back to an embedded database, which only works in local mode. If
the second is unset, the ClickHouse statements are saved next to the staged files, not executed.
"""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tripwell.errors import InvalidRequestError
from tripwell.feed import (
    FHV,
    FHVHV,
    FILE_MONTH,
    FILENAME,
    GREEN,
    LOAD_NO,
    METERED_CATEGORIES,
)
from tripwell.jobs.dataset import JobDataset
from tripwell.plans.journal import Journal
from tripwell.session import create_small_dataframe
from tripwell.sinks.clickhouse import ClickHouseDestination, Script, TableOptions
from tripwell.sinks.database import Database, embedded_database
from tripwell.sinks.jdbc import JdbcDestination
from tripwell.storage import Location

logger = logging.getLogger(__name__)

WAREHOUSE_URL_KEY = "spark.tripwell.warehouse.url"
CLICKHOUSE_URL_KEY = "spark.tripwell.clickhouse.url"


def _create_warehouse_destination(spark: SparkSession, root: str) -> JdbcDestination:
    if url := spark.conf.get(WAREHOUSE_URL_KEY, None):
        return JdbcDestination(Database(spark, url), root)
    scheme, _, path = Location(spark, root).qualified().uri.partition(":")
    if scheme != "file":
        raise InvalidRequestError(
            f"set {WAREHOUSE_URL_KEY} to a warehouse that the executors can reach"
        )
    return JdbcDestination(embedded_database(spark, f"{path}/_warehouse"), root)


def load_warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two overlapping periods of green taxi trips into a warehouse table by primary key."""
    dataset = JobDataset(spark, data_dir, _create_warehouse_destination)
    dataset.load([GREEN], "2023-01", "2024-06")
    dataset.load([GREEN], "2024-04", "2025-06")
    loaded_df = dataset.read(GREEN.name, split_by="row_id")
    return loaded_df.select("row_id", LOAD_NO, FILENAME, *GREEN.table_columns)


def load_warehouse_append_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run append, replace and append warehouse loads of for-hire trips, preserving all text."""
    dataset = JobDataset(spark, data_dir, _create_warehouse_destination)
    dataset.load([FHV], "2023-01", "2023-12", mode="append")
    dataset.load([FHV], "2023-04", "2024-12", mode="replace")
    dataset.load([FHV], "2024-11", "2025-06", mode="append")
    loaded_df = dataset.read(FHV.name, split_by="row_id")
    return loaded_df.select(LOAD_NO, "row_id", FILENAME, *FHV.table_columns)


def load_warehouse_replicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all categories for a ClickHouse bulk load and return row counts per table and file.

    Tables with a key use the replicated MergeTree engine; the rest use plain MergeTree. `outcome`
    is `loaded` if a server executed the statements and `scripted` if they were only saved.
    """
    url = spark.conf.get(CLICKHOUSE_URL_KEY, None)
    database = Database(spark, url) if url else Script(spark)
    dataset = JobDataset(spark, data_dir)
    schema = "category string, table_engine string, sort_key string, file_month date"
    staged_dfs = [create_small_dataframe(spark, [], schema)]
    for categories, engine in (
        (METERED_CATEGORIES, "replicated_merge_tree"),
        ((FHV, FHVHV), "merge_tree"),
    ):
        options = TableOptions(engine)
        dataset.destination = ClickHouseDestination(
            database, dataset.folder.uri, options
        )
        dataset.load_served(categories)
        for staged in Journal(dataset.destination, dataset.name).latest().staged():
            category = staged.report.category
            if change := staged.changes.get(category):
                batch_df = dataset.table(category).scan(change.batch)
                metadata_cols = map(lit, (category, engine, ",".join(change.key)))
                staged_dfs.append(batch_df.select(*metadata_cols, FILE_MONTH))
    if not url:
        script_path = dataset.folder / "bulk_load.sql"
        script_path.create(database.text)
        logger.warning(
            "%s is not set; the bulk load is saved as %s",
            CLICKHOUSE_URL_KEY,
            script_path,
        )
    return (
        reduce(DataFrame.union, staged_dfs)
        .groupBy("category", FILE_MONTH, "table_engine", "sort_key")
        .agg(count("*").alias("staged_rows"))
        .withColumn("outcome", lit("loaded" if url else "scripted"))
    )
