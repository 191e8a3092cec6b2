"""Dataset recovery jobs: reattach stored tables, roll back loads and replay the request log."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by, struct

from tripwell.feed import FILE_MONTH, LOAD_NO, TAXI_FEED, YELLOW
from tripwell.functions.times import month_start
from tripwell.jobs.dataset import JobDataset
from tripwell.plans.replay import replay_requests
from tripwell.plans.request import review_requests
from tripwell.plans.staging import reject_table
from tripwell.plans.undo import undo_last_load
from tripwell.session import run_concurrently
from tripwell.sinks.catalog import CatalogDestination
from tripwell.sinks.writes import write_replace
from tripwell.sources.archive import ArchiveSource
from tripwell.sources.manifest import SourceFile, list_files, route_by_category

logger = logging.getLogger(__name__)


def attach_stored_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two loads, detaching and reattaching the tables after each, then query them in SQL.

    Returns the accepted and rejected row counts and the pickup time range for each source file.
    """
    dataset = JobDataset(spark, data_dir)
    first_month, last_month = dataset.served_period()
    june, july = date(2024, 6, 1), date(2024, 7, 1)
    for period in ((min(first_month, june), june), (july, max(last_month, july))):
        dataset.load(TAXI_FEED.categories, *period)
        dataset.destination.detach(dataset.name)
        dataset.destination = CatalogDestination(spark, dataset.folder.uri)
        attached_tables = dataset.destination.attach(dataset.name)

    projections = {}
    for category in TAXI_FEED.categories:
        name = category.name
        projections[name] = f"'{name}', file_month, true, {category.pickup}"
        projections[reject_table(name)] = f"'{name}', file_month, false, NULL"
    empty_query = (
        "SELECT string(NULL), date(NULL), true, CAST(NULL AS timestamp_ntz) WHERE false"
    )
    queries = [
        f"SELECT {projections[name]} FROM {dataset.name}.{name}"
        for name in attached_tables
    ]
    return spark.sql(f"""SELECT category, file_month, count_if(kept) AS trips,
                count_if(NOT kept) AS rejected_rows,
                min(pickup_at) AS first_pickup_at, max(pickup_at) AS last_pickup_at
            FROM ({" UNION ALL ".join(queries) or empty_query})
                AS stored (category, file_month, kept, pickup_at)
            GROUP BY category, file_month""")


def roll_back_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back an accidental replace of the yellow table, then the merge that preceded it.

    Returns a snapshot of the table after each rollback.
    """
    dataset = JobDataset(spark, data_dir)
    dataset.load_edition(YELLOW, "yellow_trips")
    dataset.load_edition(YELLOW, "yellow_reissues")
    dataset.load_edition(YELLOW, "yellow_reissues", mode="replace")
    trip_columns = ("passenger_count", "do_location_id", "tip_amount", "total_amount")
    snapshots = []
    for _ in range(2):
        rolled_back = undo_last_load(
            CatalogDestination(spark, dataset.folder.uri), dataset.name
        )
        trips = dataset.rows(
            [YELLOW], *YELLOW.key, LOAD_NO, "row_id", FILE_MONTH, *trip_columns
        )
        snapshots.append(
            trips.select(lit(rolled_back.load.load_no).alias("undone_load"), "*")
        )
    return reduce(DataFrame.union, snapshots)


def rebuild_from_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tables by replaying the request log, and count the copies of each stored row.

    Invalid requests are written to the `refused_requests` table with their rejection reasons.
    """
    dataset = JobDataset(spark, data_dir)
    requests = review_requests(dataset.archive.table("load_requests"))
    reason = coalesce("scope_problem", "option_problem")
    rejected_requests = requests.where(reason.isNotNull()).select(
        "request_id",
        reason.alias("reason"),
        month_start("requested_at").alias("request_month"),
    )
    write_replace(rejected_requests, dataset.table("refused_requests"), "request_month")
    if count := dataset.read("refused_requests").count():
        logger.warning(
            "Refused %d requests; %s.refused_requests says why", count, dataset.name
        )

    def rebuild_table(files: list[SourceFile]) -> None:
        source = ArchiveSource(dataset.archive)
        table = dataset.table(files[0].category)
        replay_requests(requests.where(reason.isNull()), source, files, table)

    period = (month.isoformat()[:7] for month in dataset.served_period())
    files = list_files(
        dataset.archive.checked_manifest(TAXI_FEED.category_names, *period)
    )
    run_concurrently(spark, rebuild_table, route_by_category(files).values())
    last_request_id = max_by("request_id", struct("requested_at", "request_id"))
    return (
        dataset.rows(
            TAXI_FEED.categories, "category", "row_id", "requested_at", "request_id"
        )
        .groupBy("category", "row_id")
        .agg(F.count("*").alias("copies"), last_request_id.alias("last_request_id"))
    )
