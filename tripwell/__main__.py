"""CLI entry point. Run `python -m tripwell` or pass this file to `spark-submit`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripwell.errors import InvalidRequestError, LoadError
from tripwell.feed import TAXI_FEED
from tripwell.jobs.registry import JOBS
from tripwell.plans.ingest import ingest, resume
from tripwell.plans.journal import Journal
from tripwell.plans.report import report_frame
from tripwell.plans.request import DEFAULT_CHUNK_SIZE, LoadRequest
from tripwell.plans.undo import undo_last_load
from tripwell.session import create_session
from tripwell.sinks.base import Destination, WriteMode
from tripwell.sinks.catalog import CatalogDestination
from tripwell.sinks.clickhouse import TABLE_ENGINES, ClickHouseDestination, TableOptions
from tripwell.sinks.database import Database
from tripwell.sinks.folder import FolderDestination
from tripwell.sinks.jdbc import JdbcDestination


def _build_parser() -> argparse.ArgumentParser:
    target = argparse.ArgumentParser(add_help=False)
    target.add_argument(
        "--root", required=True, help="folder for tables, staging and the journal"
    )
    target.add_argument(
        "--destination",
        choices=("catalog", "folder", "jdbc", "clickhouse"),
        default="catalog",
    )
    target.add_argument("--dataset", default=TAXI_FEED.name)
    target.add_argument("--jdbc-url", help="for the jdbc and clickhouse destinations")
    target.add_argument("--table-engine", choices=TABLE_ENGINES, default="merge_tree")

    parser = argparse.ArgumentParser(prog="tripwell")
    commands = parser.add_subparsers(dest="command", required=True)
    load = commands.add_parser("ingest", parents=[target], help="load monthly files")
    load.add_argument("categories", nargs="*", help="all by default")
    load.add_argument(
        "--source", required=True, help="folder or HTTP base URL of the files"
    )
    load.add_argument(
        "--start", required=True, help="YYYY-MM, or an ISO 8601 date or time"
    )
    load.add_argument("--end", help="included; the current month by default")
    load.add_argument("--exclude-end", dest="end_inclusive", action="store_false")
    load.add_argument(
        "--mode", choices=[mode.value for mode in WriteMode], default="merge"
    )
    load.add_argument("--max-items", type=int, help="batches to read from each file")
    load.add_argument(
        "--chunk-size", type=int, default=DEFAULT_CHUNK_SIZE, help="rows per batch"
    )
    load.add_argument(
        "--new-files-only", action="store_true", help="skip files already loaded"
    )
    load.add_argument(
        "--dev-mode", action="store_true", help="load into a new, suffixed dataset"
    )
    load.add_argument("--pipeline-name")
    commands.add_parser("resume", parents=[target], help="finish a load that stopped")
    abandon = commands.add_parser(
        "abandon", parents=[target], help="give up a load that stopped"
    )
    abandon.add_argument("--reason", required=True)
    commands.add_parser("history", parents=[target], help="show a dataset's loads")
    commands.add_parser("undo", parents=[target], help="take back the latest load")
    sql = commands.add_parser(
        "sql", parents=[target], help="query a stored dataset's tables"
    )
    sql.add_argument("statement")
    commands.add_parser("jobs", help="list the jobs")
    job = commands.add_parser("run", help="run a job over an archive of raw tables")
    job.add_argument("job", choices=JOBS, metavar="job")
    job.add_argument("--archive", required=True, help="folder of the raw tables")
    job.add_argument(
        "--output", help="new Parquet folder for the result, instead of a preview"
    )
    return parser


def _create_destination(
    spark: SparkSession, options: argparse.Namespace
) -> Destination:
    if options.destination == "catalog":
        return CatalogDestination(spark, options.root)
    if options.destination == "folder":
        return FolderDestination(spark, options.root)
    if not options.jdbc_url:
        raise InvalidRequestError(
            f"the {options.destination} destination needs --jdbc-url"
        )
    database = Database(spark, options.jdbc_url)
    if options.destination == "jdbc":
        return JdbcDestination(database, options.root)
    return ClickHouseDestination(
        database, options.root, TableOptions(options.table_engine)
    )


def _run_loads(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    destination = _create_destination(spark, options)
    journal = Journal(destination, options.dataset)
    if options.command == "history":
        reports = [entry.report() for entry in journal.entries()]
    elif options.command == "abandon":
        latest_entry = journal.latest()
        if not (latest_entry and latest_entry.unpublished()):
            raise InvalidRequestError(f"{options.dataset} has no stopped load")
        latest_entry.abandon(options.reason)
        reports = [latest_entry.report()]
    elif options.command == "resume":
        reports = [resume(destination, options.dataset)]
    elif options.command == "undo":
        reports = [undo_last_load(destination, options.dataset)]
    else:
        request_params = inspect.signature(LoadRequest).parameters
        kwargs = {
            name: value
            for name, value in vars(options).items()
            if name in request_params
        }
        reports = [ingest(options.source, destination, LoadRequest(**kwargs))]
    return report_frame(spark, [report for report in reports if report])


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        print(
            "\n".join(
                f"{name:32}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
            )
        )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripwell").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session()
    try:
        if options.command == "sql":
            CatalogDestination(spark, options.root).attach(options.dataset)
            spark.sql(options.statement).show(truncate=False)
        elif options.command != "run":
            report_df = _run_loads(spark, options)
            report_df.show(report_df.count(), truncate=False)
        elif options.output:
            JOBS[options.job](spark, options.archive).write.parquet(options.output)
        else:
            JOBS[options.job](spark, options.archive).show(truncate=False)
    except LoadError as error:
        parser.exit(1, f"tripwell: {error}\n")


if __name__ == "__main__":
    main()
